"""Test Huffman coding and Huffman-compressed token files."""

import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelrank.llm import jobs
from reelrank.llm.huffman import HuffmanCode, compute_code_lengths
from reelrank.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from reelrank.llm.tokenizer import Tokenizer
from reelrank.llm.workers import lengths_to_offsets
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    pack_token_ids,
    sort_documents,
    reference_token_ids,
    make_edge_case_documents,
    read_documents,
    table,
    with_conflicting_columns,
)


def expected_records(documents):
    tokenized_docs = [
        (doc_id, [*reference_token_ids(text), 2])
        for doc_id, text in sort_documents(documents)
    ]
    offsets = accumulate((len(ids) for _, ids in tokenized_docs), initial=0)
    return [
        (doc_id, start, len(ids), pack_token_ids(ids))
        for (doc_id, ids), start in zip(tokenized_docs, offsets)
    ]


@given(st.lists(st.integers(1, 1000), min_size=1, max_size=6))
def test_code_lengths_are_optimal_within_length_limit(counts):
    lengths = compute_code_lengths(np.array([0, *counts]), 3).tolist()
    valid_lengths = [
        candidate
        for candidate in product((1, 2, 3), repeat=len(counts))
        if sum(8 >> n for n in candidate) <= 8
    ]
    assert lengths[0] == 0 and tuple(lengths[1:]) in valid_lengths
    assert np.dot(lengths[1:], counts) == min(
        np.dot(candidate, counts) for candidate in valid_lengths
    )


def test_codes_are_canonical():
    code = HuffmanCode(np.array([2, 1, 3, 3], np.uint8), block_tokens=2)
    data, _, checkpoints, _ = code.encode(np.array([0, 1, 2, 3]), np.array([0, 4]))
    assert data.tolist() == [0b10_0_110_11, 0b1_0000000] and checkpoints.tolist() == [
        0,
        3,
    ]


@given(
    st.lists(st.lists(st.integers(0, 29), max_size=40), max_size=6), st.integers(1, 9)
)
def test_encode_decode_round_trip(documents, block_tokens):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(30), 17), block_tokens)
    ids = np.array(sum(documents, []), np.int64)
    doc_lengths = np.array(list(map(len, documents)), np.int64)
    data, byte_offsets, checkpoints, _ = code.encode(
        ids, lengths_to_offsets(doc_lengths)
    )
    assert (
        code.decode(data, byte_offsets, checkpoints, doc_lengths).tolist()
        == ids.tolist()
    )


@pytest.mark.parametrize(
    "documents",
    [make_edge_case_documents(), [(1, None)], []],
    ids=["odd", "one id", "empty"],
)
def test_token_files_store_documents_in_order(spark, tmp_path, documents):
    docs_df = with_conflicting_columns(table(spark, documents))
    output_dir = str(tmp_path)
    expected = expected_records(documents)
    write_token_files(
        docs_df, output_dir, Tokenizer(spark), block_tokens=16, shard_tokens=5000
    )
    assert_same_rows(collect_rows(read_token_files(spark, output_dir)), expected)
    offsets_by_shard = [
        pq.read_table(file)["start"].to_pylist()
        for file in sorted(tmp_path.glob("shards/*.parquet"))
    ]
    assert sum(offsets_by_shard, []) == [record[1] for record in expected]

    stream = b"".join(record[3] for record in expected)
    for start, stop in [(0, 1), (37, 1203), (10**6, 10**7)]:
        actual = sorted(
            read_token_range(spark, output_dir, start, stop)
            .select("start", "ids")
            .collect()
        )
        assert b"".join(row.ids for row in actual) == stream[4 * start : 4 * stop]
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, Tokenizer(spark))


def test_token_files_job_round_trips_and_compresses(spark, medium_dir, tmp_path):
    expected = expected_records(read_documents(medium_dir))
    actual = collect_rows(jobs.token_files(spark, medium_dir, str(tmp_path)))
    assert_same_rows(
        actual, [(*record[:3], zlib.crc32(record[3])) for record in expected]
    )
    n_bits = 8 * sum(
        file.stat().st_size for file in tmp_path.glob("tokens/shards/*.parquet")
    )
    assert n_bits < 12 * sum(record[2] for record in expected)
