"""Test suffix sorting, and check substring deduplication against brute-force sliding-window counts."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import jobs
from reelrank.llm.difference_cover import build_suffix_array
from reelrank.llm.substring_dedup import remove_repeated_substrings
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    sha256,
    read_documents,
    table,
    with_conflicting_columns,
)


def reference_substring_dedup(documents, window_size):
    """Yield the ID, size in bytes, removed spans and remaining bytes of each document."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    window_counts = Counter(
        data[pos : pos + window_size]
        for _, data in encoded_docs
        for pos in range(len(data) - window_size + 1)
    )
    for doc_id, data in encoded_docs:
        duplicate_mask = np.zeros(len(data), bool)
        for pos in range(len(data) - window_size + 1):
            if window_counts[data[pos : pos + window_size]] > 1:
                duplicate_mask[pos : pos + window_size] = True
        runs = (
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        )
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield doc_id, len(data), spans, np.frombuffer(data, np.uint8)[
            ~duplicate_mask
        ].tobytes()


@settings(max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=25), st.integers(1, 6))
def test_suffix_array_is_sorted(pattern, repeats):
    text = pattern * repeats
    assert build_suffix_array(np.array(text, np.int64)).tolist() == sorted(
        range(len(text)), key=lambda pos: text[pos:]
    )


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd", "empty"])
def test_handles_edge_cases_and_window_size_boundary(spark, is_empty):
    shared, below_threshold = (
        generate_text(size, 99).encode("ascii", "ignore").decode()[:size]
        for size in (198, 199)
    )
    boundary_docs = [
        (20, f"é{shared}é"),
        (21, f"©{shared}è!"),
        (22, f"a{below_threshold}b"),
        (23, f"c{below_threshold}d"),
    ]
    documents = (
        []
        if is_empty
        else [
            *make_edge_case_documents(),
            *boundary_docs,
            (24, f"{generate_text(24, 9000)} " * 2),
        ]
    )
    result_df = remove_repeated_substrings(
        with_conflicting_columns(table(spark, documents))
    )
    rows = collect_rows(
        result_df.select("doc_id", "n_bytes", "spans", "kept_bytes", "text", "key")
    )
    assert_same_rows(
        [row[:4] for row in rows], reference_substring_dedup(documents, 200)
    )
    if not is_empty:
        text_by_id = {row[0]: row[4] for row in rows}
        assert [text_by_id[doc_id] for doc_id in (1, 2, 20, 21, 22)] == [
            None,
            "",
            "",
            "!",
            boundary_docs[2][1],
        ]
        assert {row[5] for row in rows} == {"extra"}


def test_repartitions_shards_skewed_by_frequent_passage(spark):
    rng = random.Random(1)
    noise = ["".join(rng.choices("abc", k=rng.randint(0, 25))) for _ in range(400)]
    documents = [
        (
            n,
            noise[2 * n]
            + generate_text(n % 2, 9)[: 30 + n % 2 * 15]
            + noise[2 * n + 1],
        )
        for n in range(200)
    ]
    result_df = remove_repeated_substrings(table(spark, documents), 34, shard_bytes=150)
    assert_same_rows(
        collect_rows(result_df.select("doc_id", "n_bytes", "spans", "kept_bytes")),
        reference_substring_dedup(documents, 34),
    )


def test_substring_dedup_job_matches_reference(spark, small_dir):
    expected = [
        (doc_id, n_bytes, n_bytes - len(kept_bytes), len(spans), sha256(kept_bytes))
        for doc_id, n_bytes, spans, kept_bytes in reference_substring_dedup(
            read_documents(small_dir), 200
        )
    ]
    assert_same_rows(collect_rows(jobs.substring_dedup(spark, small_dir)), expected)
