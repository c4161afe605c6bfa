"""Test the line suffix array and line deduplication against a brute-force pairwise reference."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, takewhile
from os.path import commonprefix

import pytest

from reelrank.llm import jobs, line_suffixes
from reelrank.llm.line_dedup import remove_repeated_lines
from reelrank.sources.storage import create_small_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    sort_documents,
    make_edge_case_documents,
    read_documents,
    table,
    with_conflicting_columns,
)

COLUMNS = ("doc_id", "text", "n_lines", "n_removed_lines", "longest_repeat")


def reference_line_dedup(documents, min_lines=2, long_line=50, min_copies=3):
    documents = sort_documents(documents)
    nonblank_lines = [
        [line for line in (text or "").split("\n") if line.encode().split()]
        for _, text in documents
    ]
    occurrences = defaultdict(list)
    for doc_idx, lines in enumerate(nonblank_lines):
        for pos, line in enumerate(lines):
            occurrences[line].append((doc_idx, pos))
    for doc_idx, ((doc_id, text), lines) in enumerate(zip(documents, nonblank_lines)):
        removed, longest_repeat = set(), 0
        for pos, line in enumerate(lines):
            for other_idx, other_pos in set(occurrences[line]) - {(doc_idx, pos)}:
                lcp = len(
                    commonprefix([lines[pos:], nonblank_lines[other_idx][other_pos:]])
                )
                longest_repeat = max(longest_repeat, lcp)
                if (other_idx, other_pos) < (doc_idx, pos):
                    is_long = (
                        long_line is not None
                        and len("".join(lines[pos : pos + lcp])) >= long_line
                    )
                    is_frequent = (
                        min_copies is not None and len(occurrences[line]) >= min_copies
                    )
                    removed.update(
                        range(
                            pos,
                            pos + (lcp if lcp >= min_lines or is_long else is_frequent),
                        )
                    )
        output_lines, pos = [], -1
        for line in (text or "").split("\n"):
            pos += bool(line.encode().split())
            output_lines += [] if pos in removed else [line]
        yield doc_id, "\n".join(output_lines) if removed else text, len(lines), len(
            removed
        ), longest_repeat


def test_suffix_ranks_and_lcp_match_reference(spark, monkeypatch):
    monkeypatch.setattr(line_suffixes, "BLOCK", 6)
    rng = random.Random(2)
    texts = ["".join(rng.choices("aab", k=size)) for size in range(15)] + [
        "ab" * 20 + "Xab",
        "ab" * 18 + "b",
    ]
    rows = [
        (key, pos, letter)
        for key, text in enumerate(texts)
        for pos, letter in enumerate(text)
    ]
    suffix_array = line_suffixes.sort_suffixes(
        create_small_df(spark, rows, "key long, position int, digest string")
    )

    actual = suffix_array.suffixes.collect()
    line_ids = {texts[row.key][row.position]: row.line_id for row in actual}
    suffixes = [
        tuple(
            line_ids[letter]
            for letter in takewhile(line_ids.__contains__, texts[r.key][r.position :])
        )
        for r in actual
    ]
    sorted_suffixes = sorted(suffixes)
    assert len(actual) == len(rows) - 1
    for row, suffix in zip(actual, suffixes):
        assert (row.rank, row["size"], row.length) == (
            sorted_suffixes.index(suffix),
            sorted_suffixes.count(suffix),
            len(suffix),
        )
    expected = [
        (sorted_suffixes.index(b), len(commonprefix([a, b])))
        for a, b in pairwise([(), *Counter(sorted_suffixes)])
    ]
    assert_same_rows(collect_rows(suffix_array.buckets.select("rank", "lcp")), expected)


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd", "empty"])
def test_deduplicates_edge_cases_and_known_examples(spark, is_empty):
    expected_texts = {
        (20, "a\nb\nc\nd\ne"): "a\nb\nc\nd\ne",
        (21, "\nx\nb\n\nc\nd\n \ny\n"): "\nx\ny\n",
        (22, "a\nb\nz\nd\ne"): "z",
        (23, "q\nq\nq\nq\nq"): "q",
        (
            24,
            f"{'w' * 50}\n{'v' * 49}\nu\n{'w' * 50}\n{'v' * 49}",
        ): f"{'w' * 50}\n{'v' * 49}\nu",
        (
            25,
            f"{'s' * 50}\n{'t' * 49}\nr\n{'t' * 49}\n{'s' * 50}",
        ): f"{'s' * 50}\n{'t' * 49}\nr\n{'t' * 49}",
    }
    boilerplate_docs = [
        (100 + n, f"home\nnews\n{'shop' if n % 3 else n}\npage {n}") for n in range(300)
    ]
    documents = (
        []
        if is_empty
        else [*make_edge_case_documents(), *expected_texts, *boilerplate_docs]
    )
    actual = collect_rows(
        remove_repeated_lines(with_conflicting_columns(table(spark, documents))).select(
            *COLUMNS, "rank"
        )
    )
    assert_same_rows(
        actual, [(*row, "extra") for row in reference_line_dedup(documents)]
    )
    assert is_empty or {
        (doc_id, text) for (doc_id, _), text in expected_texts.items()
    } <= {row[:2] for row in actual}


def test_keeps_only_first_occurrence_of_short_boilerplate_and_two_line_runs(spark):
    documents = [
        (1, "menu\none\na\nb"),
        (2, "two\nmenu\nyes"),
        (3, "yes\nthree\nmenu"),
        (4, "a\nb\nfour"),
    ]
    result_df = remove_repeated_lines(table(spark, documents)).select("doc_id", "text")
    assert_same_rows(
        collect_rows(result_df),
        [documents[0], (2, "two\nyes"), (3, "yes\nthree"), (4, "four")],
    )


@pytest.mark.parametrize(
    "long_line, n_removed", [(50, [2, 2, 2, 0, 3]), (None, [0, 0, 0, 0, 3])]
)
def test_runs_below_min_lines_use_total_character_count(spark, long_line, n_removed):
    runs = [
        f"{'a' * 50}\nb",
        f"c\n{'d' * 50}",
        f"{'e' * 25}\n{'é' * 25}",
        f"{'n' * 25}\n{'ñ' * 24}",
        "x\ny\nz",
    ]
    documents = list(enumerate(runs * 3))
    actual = collect_rows(
        remove_repeated_lines(table(spark, documents), 3, long_line, None).select(
            *COLUMNS
        )
    )
    assert_same_rows(actual, reference_line_dedup(documents, 3, long_line, None))
    assert [row[3] for row in sorted(actual)] == [0] * len(runs) + n_removed * 2


def test_line_dedup_job_matches_reference(spark, small_dir):
    result_df = jobs.line_dedup(spark, small_dir).select(*COLUMNS)
    assert_same_rows(
        collect_rows(result_df), reference_line_dedup(read_documents(small_dir))
    )
