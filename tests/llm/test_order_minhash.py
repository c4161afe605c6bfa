"""Test Order MinHash against a pure-Python reference and check its sensitivity to text changes."""

import random
import re
import struct
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from reelrank.llm.order_minhash import OrderMinHash, fingerprint_documents
from reelrank.sources.storage import create_small_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def xxhash64_high_bits(values):
    """Return the upper 32 bits of Spark's xxhash64, which seeds each value's hash with the previous hash."""
    state = 42
    for value in values:
        state = xxh64_intdigest(value, state)
    return state >> 32


def reference_words(text):
    for word in map(bytes.decode, (text or "").encode().split()):
        tokens = (
            [word[i : i + 5] for i in range(len(word) - 4)]
            if len(word) > 24
            else [word]
        )
        yield from map(str.encode, tokens)


def reference_fingerprint(text, settings):
    words = list(reference_words(text))
    kmer_counts = Counter()
    occurrences = []
    for start in range(max(len(words) - settings.k, 0) + 1):
        kmer = xxhash64_high_bits(words[start : start + settings.k]) << 31
        occurrences.append(
            (
                xxhash64_high_bits(
                    [struct.pack("<q", kmer), struct.pack("<i", kmer_counts[kmer])]
                )
                << 31,
                start,
            )
        )
        kmer_counts[kmer] += 1
    fingerprint = ""
    for index in range(settings.n_components):
        origin = (index << 63) // settings.n_components
        ranked = sorted(occurrences, key=lambda item: (sum(item) - origin) % (1 << 63))
        selected = sorted(
            (ranked * settings.tuple_size)[: settings.tuple_size],
            key=lambda item: item[1],
        )
        fingerprint += (
            f"{xxhash64_high_bits(struct.pack('<q', kmer) for kmer, _ in selected):08x}"
        )
    return fingerprint


def likeness(spark, pairs, settings=OrderMinHash(n_components=256)):
    pairs_df = create_small_df(spark, pairs, "a string, b string")
    fingerprints_df = pairs_df.select(
        *(settings.fingerprint(col(name)).alias(name) for name in "ab")
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            settings.likeness(col("a"), col("b"))
        ).collect()
    ]


@pytest.mark.parametrize(
    "settings", [OrderMinHash(), OrderMinHash(k=1, tuple_size=3, n_components=5)]
)
@pytest.mark.parametrize(
    "documents", [make_edge_case_documents(), []], ids=["odd", "empty"]
)
def test_fingerprints_match_reference(spark, documents, settings):
    result_df = fingerprint_documents(
        with_conflicting_columns(table(spark, documents)).withColumn(
            "fingerprint", lit(1)
        ),
        settings,
    )
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(
        collect_rows(result_df.select("doc_id", "fingerprint", "key")),
        [
            (doc_id, reference_fingerprint(text, settings), "extra")
            for doc_id, text in documents
        ],
    )


def test_similarity_decreases_with_edit_distance(spark):
    words = generate_text(1, 800).split()
    replacements = generate_text(2, 800).split()
    scores = likeness(
        spark,
        [
            (" ".join(words), " ".join(replacements[:n] + words[n:]))
            for n in (0, 20, 150, 400, 800)
        ],
    )
    assert (
        scores == sorted(set(scores), reverse=True)
        and scores[0] == 1
        and scores[1] > 0.8
        and scores[-1] == 0
    )


def test_similarity_is_sensitive_to_kmer_order_and_repetition(spark):
    first = generate_text(1, 400)
    second = generate_text(2, 400)
    swapped, repeated = likeness(
        spark, [(f"{first} {second}", f"{second} {first}"), (first, f"{first} " * 4)]
    )
    assert 0.35 < swapped < 0.65 and repeated < 0.2


@pytest.mark.parametrize(
    "alphabet",
    [[chr(0x4E00 + n) for n in range(500)], '{}[]":,0123456789'],
    ids=["han", "data"],
)
def test_long_unspaced_text_stays_similar_after_small_edit(spark, alphabet):
    # Synthetic texts of random characters.
    text, other = (
        "".join(random.Random(seed).choices(alphabet, k=2000)) for seed in (1, 2)
    )
    variants = [text[:1000] + "?" + text[1000:], text[:1500] + other[:500], other]
    edited, rewritten, unrelated = likeness(
        spark, [(text, variant) for variant in variants]
    )
    assert edited > 0.9 and 0.2 < rewritten < 0.6 and unrelated < 0.05


def test_splits_long_words_on_code_point_boundaries(spark):
    multibyte_word = "".join(chr(0x20000 + n) for n in range(25))
    texts = [
        multibyte_word[:24],
        multibyte_word,
        f"a {multibyte_word} é\x85{multibyte_word} b",
        generate_text(1, 400).replace(" ", ""),
    ]
    result_df = fingerprint_documents(table(spark, list(enumerate(texts)))).select(
        "doc_id", "fingerprint"
    )
    assert_same_rows(
        collect_rows(result_df),
        [
            (n, reference_fingerprint(text, OrderMinHash()))
            for n, text in enumerate(texts)
        ],
    )


def test_character_kmers_handle_text_without_spaces(spark):
    text = generate_text(1, 200).replace(" ", "")
    assert (
        likeness(
            spark,
            [(text, text[:500] + "?" + text[500:])],
            OrderMinHash(k=8, by_character=True),
        )[0]
        > 0.8
    )
