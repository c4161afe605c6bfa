"""Test encoding, decoding and token counting against the reference tokenizer libraries."""

import json
import sys
from functools import cache

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from reelrank.llm import jobs, workers
from reelrank.llm.prefix_bpe import ByteBpe, BatchCodec, PrefixTable
from reelrank.llm.sentence_pieces import SentencePieceBpe, SentencePieceModel
from reelrank.llm.token_counts import (
    SentencePieceCounter,
    TokenCounter,
    count_tokens,
    find_single_piece_strings,
    find_single_token_strings,
)
from reelrank.llm.tokenizer import Bpe, Tokenizer
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    pack_token_ids,
    library_encoding,
    reference_token_ids,
    library_pieces,
    make_edge_case_documents,
    generate_text,
    ranks_of,
    sha256,
    read_documents,
    table,
    vocabulary,
    with_conflicting_columns,
)

RANK_FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
JSON_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *"  \n\t\r'.,-0aeST\u00a0\u2003\u3000\x85\x1cé\u0301ßİΣ日👩",
    "the",
    "'ll",
    "ing",
    "<|endoftext|>",
    "=" * 30,
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(max_codepoint=0x52F), max_size=30
).map("".join)


@cache
def coder(name):
    return BatchCodec(vocabulary(name))


@cache
def bpe_and_counter(name):
    bpe = Bpe(vocabulary(name))
    return bpe, TokenCounter(vocabulary(name), find_single_token_strings(bpe))


@cache
def piece_counter():
    model_proto = library_pieces().serialized_model_proto()
    return SentencePieceCounter(
        model_proto, find_single_piece_strings(SentencePieceBpe(model_proto))
    )


@pytest.mark.parametrize("name", RANK_FILES)
@settings(max_examples=300)
@given(texts=st.lists(TEXTS, max_size=5))
def test_prefix_encoding_matches_reference_and_round_trips(name, texts):
    ids = coder(name).encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        pack_token_ids(library_encoding(name).encode_ordinary(text)) for text in texts
    ]
    assert coder(name).decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_matches_reference_across_unicode_versions():
    # A contraction is a pre-token after a letter or number, and part of the run of symbols after anything else.
    characters = [
        chr(code_point)
        for code_point in [
            0x209E,
            0xAB6C,
            *range(0, 0xD800, 37),
            *range(0xE000, sys.maxunicode, 101),
        ]
    ]
    texts = [
        f"{character}'s a{character}'ll 1{character}.." for character in characters
    ]
    ids = coder(RANK_FILES[0]).encode(pa.array(texts))
    assert ids.to_pylist() == [
        pack_token_ids(library_encoding(RANK_FILES[0]).encode_ordinary(text))
        for text in texts
    ]


def test_prefix_table_encodes_every_prefix():
    unsplit_encoding = library_encoding(pattern="(?s).+")
    text = "unbelievably aaaaaaaaa ======= 1000000 interesting"
    prefix_table = PrefixTable(ranks_of(RANK_FILES[0]))
    for start in range(0, len(text), 7):
        prefix_table.append(text[start : start + 7].encode())
    for end in range(len(text) + 1):
        assert prefix_table.ids(end) == unsplit_encoding.encode_ordinary(text[:end])


@settings(max_examples=500)
@given(before=TEXTS, deleted=TEXTS, after=TEXTS, inserted=TEXTS)
@example(before="", deleted="", after="ing on", inserted="go")
def test_incremental_edit_matches_full_reencoding(before, deleted, after, inserted):
    old_ids, new_ids = (
        pack_token_ids(library_encoding().encode_ordinary(before + middle + after))
        for middle in (deleted, inserted)
    )
    assert (
        coder(RANK_FILES[0]).edit(
            old_ids, len(before.encode()), len(deleted.encode()), inserted.encode()
        )
        == new_ids
    )


@pytest.mark.parametrize("name", JSON_FILES)
@settings(max_examples=200)
@given(texts=st.lists(TEXTS, max_size=5))
def test_token_ids_and_counts_match_reference(name, texts):
    bpe, counter = bpe_and_counter(name)
    column = pa.array(texts, pa.string())
    expected = [reference_token_ids(text, name) for text in texts]
    ids, offsets = bpe.encode(column)
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert counter.count(column).tolist() == list(map(len, expected))


def test_latin_character_preprocessing_matches_reference():
    text = " ".join(f"{c} a{c}b .{c}1 '{c} {c}{c}" for c in map(chr, range(0x370)))
    assert bpe_and_counter(JSON_FILES[0])[0].encode(pa.array([text]))[
        0
    ].tolist() == reference_token_ids(text)


def test_vocab_entry_unreachable_by_merges_is_not_counted_as_single_token():
    spec = json.loads(vocabulary(JSON_FILES[0]))
    base_vocab = {
        token: token_id
        for token, token_id in spec["model"]["vocab"].items()
        if token_id < 512
    }
    spec["added_tokens"] = []
    spec["model"]["vocab"] = base_vocab | {"ab": 512, "bc</w>": 513, "abc</w>": 514}
    spec["model"]["merges"] = [["a", "b"], ["b", "c</w>"], ["a", "bc</w>"]]
    tokenizer_json = json.dumps(spec)
    single_token_strings = find_single_token_strings(Bpe(tokenizer_json))
    assert b"bc" in single_token_strings and b"abc" not in single_token_strings
    assert len(tokenizers.Tokenizer.from_str(tokenizer_json).encode("abc bc").ids) == 3
    assert TokenCounter(tokenizer_json, single_token_strings).count(
        pa.array(["abc bc"])
    ).tolist() == [3]


@settings(max_examples=300)
@given(
    parts=st.lists(
        TEXTS | st.sampled_from(["▁", " " * 17, "<s>", "<0x41>", "<unk>"]), max_size=5
    )
)
def test_sentencepiece_counts_match_reference(parts):
    texts = [*parts, "".join(parts), " ".join(parts)]
    assert piece_counter().count(pa.array(texts)).tolist() == [
        len(library_pieces().encode(text)) for text in texts
    ]


def test_control_and_byte_piece_names_are_not_counted_as_single_tokens():
    single_piece_strings = find_single_piece_strings(
        SentencePieceBpe(library_pieces().serialized_model_proto())
    )
    assert "▁the".encode() in single_piece_strings and not single_piece_strings & {
        b"<s>",
        b"<unk>",
        b"<0x41>",
    }


def test_rejects_sentencepiece_model_with_cross_word_merges(spark, tmp_path):
    # Append a synthetic piece to the model in protobuf wire format.
    piece = "▁of▁the".encode()
    field = bytes([0x0A, len(piece) + 2, 0x0A, len(piece)]) + piece
    (tmp_path / "phrases.model").write_bytes(
        library_pieces().serialized_model_proto() + field
    )
    with pytest.raises(ValueError, match="not supported"):
        SentencePieceModel(spark, str(tmp_path / "phrases.model"))


def test_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(workers, "_MEMO_ENTRIES", 20)
    codec = BatchCodec(vocabulary(RANK_FILES[0]))
    for text in (generate_text(seed, 50) for seed in range(3)):
        assert codec.encode(pa.array([text])).to_pylist() == [
            pack_token_ids(library_encoding().encode_ordinary(text))
        ]


@pytest.mark.parametrize(
    "documents", [make_edge_case_documents(), []], ids=["odd", "empty"]
)
def test_encode_append_and_count_handle_edge_cases(spark, documents):
    docs_df = with_conflicting_columns(table(spark, documents))
    bpe = ByteBpe(spark)
    encode = library_encoding().encode_ordinary
    texts = [(doc_id, text or "") for doc_id, text in documents]
    encoded_df = bpe.encode(docs_df)
    assert_same_rows(
        collect_rows(
            bpe.decode(encoded_df).select("doc_id", "ids", "n_tokens", "decoded", "key")
        ),
        [
            (
                doc_id,
                pack_token_ids(encode(text)),
                len(encode(text)),
                text.encode(),
                "extra",
            )
            for doc_id, text in texts
        ],
    )
    assert_same_rows(
        collect_rows(bpe.append(encoded_df, lit("s and more")).select("ids")),
        [(pack_token_ids(encode(text + "s and more")),) for _, text in texts],
    )
    assert_same_rows(
        collect_rows(
            count_tokens(docs_df, Tokenizer(spark)).select(
                "doc_id", "n_bytes", "n_tokens", "key"
            )
        ),
        [
            (doc_id, len(text.encode()), len(reference_token_ids(text)), "extra")
            for doc_id, text in texts
        ],
    )
    assert_same_rows(
        collect_rows(
            count_tokens(docs_df, SentencePieceModel(spark)).select(
                "doc_id", "n_tokens", "key"
            )
        ),
        [
            (doc_id, len(library_pieces().encode(text)), "extra")
            for doc_id, text in texts
        ],
    )


def test_tokenizer_jobs_match_reference(spark, small_dir):
    documents = [(doc_id, text or "") for doc_id, text in read_documents(small_dir)]
    tokenized_docs = [
        (doc_id, text, library_encoding().encode_ordinary(text))
        for doc_id, text in documents
    ]
    assert_same_rows(
        collect_rows(jobs.bpe_round_trip(spark, small_dir)),
        [
            (doc_id, len(ids), sha256(pack_token_ids(ids)), sha256(text.encode()))
            for doc_id, text, ids in tokenized_docs
        ],
    )
    expected_counts = [
        (doc_id, len(text.encode()), len(reference_token_ids(text)))
        for doc_id, text in documents
    ]
    assert_same_rows(
        collect_rows(jobs.token_counts(spark, small_dir)),
        [(*row, row[2] > 2048) for row in expected_counts],
    )
    assert_same_rows(
        collect_rows(
            jobs.token_counts(
                spark, small_dir, tokenizer_file="piece_bpe_32k.model"
            ).select("doc_id", "n_tokens")
        ),
        [(doc_id, len(library_pieces().encode(text))) for doc_id, text in documents],
    )


def test_bare_filename_requires_tokenizer_dir(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        Tokenizer(spark)
