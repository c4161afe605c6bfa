"""Test near-duplicate clustering against an all-pairs Jaccard similarity reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from reelrank.llm import jobs, near_dedup
from reelrank.llm.bottom_k import SimilarityConfig
from reelrank.llm.near_dedup import find_near_duplicates, spanning_links
from reelrank.sources.storage import create_small_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    sort_documents,
    make_edge_case_documents,
    generate_text,
    read_documents,
    table,
    with_conflicting_columns,
)


def reference_near_dedup(documents):
    documents = sort_documents(documents)
    doc_words = [(text or "").encode().lower().split() for _, text in documents]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in doc_words
    ]
    components = np.arange(len(shingles))
    for a, b in combinations(range(len(shingles)), 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            components[components == max(components[a], components[b])] = min(
                components[a], components[b]
            )
    doc_ids = [doc_id for doc_id, _ in documents]
    return [
        (doc_ids[i], len(shingles[i]), doc_ids[root], i == root)
        for i, root in enumerate(components.tolist())
    ]


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}"
    return " ".join(words)


def test_links_pairs_at_threshold_but_not_below():
    for seed in range(300):
        words = [f"{seed}-{n}".encode() for n in range(804)]
        for n_words, expected in ((604, [(0, 1)]), (603, [])):
            assert (
                list(
                    SimilarityConfig().links(
                        [b" ".join(words), b" ".join(words[:n_words])], np.arange(2)
                    )
                )
                == expected
            )


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd", "empty"])
def test_clusters_edge_cases_and_transitive_duplicates(spark, is_empty):
    short_docs = [
        (20, "Hello  WORLD"),
        (21, "hello\nworld"),
        (22, "world hello"),
        (23, "É b"),
        (24, "é b"),
        (None, "É b"),
    ]
    chained_docs = [
        (100 - n, " ".join(generate_text(30, 1500).split()[30 * n : 30 * n + 300]))
        for n in range(40)
    ]
    documents = (
        [] if is_empty else [*make_edge_case_documents(), *short_docs, *chained_docs]
    )
    result_df = find_near_duplicates(with_conflicting_columns(table(spark, documents)))
    assert_same_rows(
        collect_rows(
            result_df.select("doc_id", "n_shingles", "component_id", "kept", "key")
        ),
        [(*row, "extra") for row in reference_near_dedup(documents)],
    )


def test_preserves_links_across_tiles_of_large_cluster(spark):
    variants = [
        apply_random_edits(generate_text(1, 200), seed % 9, seed) for seed in range(120)
    ]
    edited_variants = [
        apply_random_edits(text, 3, 1000 + seed)
        for seed, text in enumerate(variants[::4])
    ]
    templated = [
        f"{generate_text(2, 60)} {generate_text(2000 + n, n % 30)}" for n in range(90)
    ]
    documents = list(enumerate(variants + edited_variants + templated))
    result_df = find_near_duplicates(table(spark, documents), block_size=8)
    assert_same_rows(
        collect_rows(result_df.drop("text")), reference_near_dedup(documents)
    )


def test_avoids_all_pairs_comparison_for_templated_pages(spark, monkeypatch):
    def make_page(key, n_unique_words):
        return key, " ".join(
            [
                *(f"menu{n}" for n in range(64)),
                *(f"own{key}-{n}" for n in range(n_unique_words)),
            ]
        )

    def spy_spanning_links(members, similarity):
        member_counts.append(members.count())
        return spanning_links(members, similarity)

    # Two pages sharing 60 shingles match with at most 20 unshared shingles in total. The last two have exactly 20.
    documents = [
        *(make_page(key, 11 + key % 15) for key in range(300)),
        make_page(300, 10),
        make_page(301, 10),
    ]
    member_counts = []
    monkeypatch.setattr(near_dedup, "spanning_links", spy_spanning_links)
    result_df = find_near_duplicates(table(spark, documents), block_size=4)
    assert collect_rows(
        result_df.filter("NOT kept").select("doc_id", "component_id")
    ) == [(301, 300)]
    assert sum(member_counts) < 3 * len(documents)


def test_tile_links_are_independent_of_row_order(spark):
    members = [
        (0, key, key, apply_random_edits(generate_text(1, 200), 1, key))
        for key in range(12)
    ]
    input_dfs = (
        create_small_df(
            spark, members[::step], "tile long, key long, label long, text string"
        )
        for step in (1, -1)
    )
    forward_links, reverse_links = (
        sorted(collect_rows(spanning_links(df, SimilarityConfig()))) for df in input_dfs
    )
    assert forward_links == reverse_links == [(0, key) for key in range(1, 12)]


def test_near_duplicates_job_matches_reference(spark, medium_dir):
    assert_same_rows(
        collect_rows(jobs.near_duplicates(spark, medium_dir)),
        reference_near_dedup(read_documents(medium_dir)),
    )
