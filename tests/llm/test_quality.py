"""Test quality signals against a pure-Python reference, plus rule ordering and short-circuiting."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import aggregate, assert_true, length, lit, sequence, sha2

from reelrank.llm import jobs
from reelrank.llm.quality import (
    STANDARD_RULES,
    QualityRule,
    apply_quality_rules,
    profile_rules,
    apply_rules_in_order,
)
from tests.comparing import assert_same_rows, run_query, collect_rows
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    read_documents,
    table,
    with_conflicting_columns,
)

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
EDGE_CASE_DOCUMENTS = [
    *make_edge_case_documents(),
    (20, "a a a a"),
    (21, "a\n \n \na\na "),
]


def reference_signals(text):
    words = (text or "").encode().split()
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.mark.parametrize("documents", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_signals_match_reference_for_edge_cases(spark, documents):
    result_df = apply_quality_rules(
        with_conflicting_columns(table(spark, documents)), report=SIGNALS
    )
    assert_same_rows(
        collect_rows(result_df.select("doc_id", *SIGNALS, "words")),
        [(doc_id, *reference_signals(text), "extra") for doc_id, text in documents],
    )
    assert result_df.filter("n_words < 50 AND kept").isEmpty()


def test_each_rule_rejects_expected_document_regardless_of_order(spark):
    # Synthetic texts, keyed by the rule that should reject them.
    texts = {
        None: generate_text(1, 80),
        "too_few_words": generate_text(1, 49),
        "repeated_phrases": f"{generate_text(1, 20)} " * 4,
        "word_length": " ".join(word * 4 for word in generate_text(1, 80).split()),
        "symbols": generate_text(1, 80).replace(" ", "# "),
        "few_letters": " ".join([generate_text(1, 60), *map(str, range(1000, 1020))]),
        "repeated_lines": generate_text(1, 80) + "\nmenu" * 5,
        "bullet_lines": "\n".join(f"- {generate_text(seed, 9)}" for seed in range(9)),
        "ellipsis_lines": "\n".join(
            f"{generate_text(seed, 9)}..." for seed in range(9)
        ),
    }
    docs_df = table(spark, list(enumerate(texts.values())))
    for rules in (STANDARD_RULES, STANDARD_RULES[::-1]):
        actual = collect_rows(
            apply_rules_in_order(docs_df, rules).select("doc_id", "rejected_by", "kept")
        )
        assert_same_rows(
            actual,
            [
                (doc_id, rule_name, rule_name is None)
                for doc_id, rule_name in enumerate(texts)
            ],
        )


def test_rules_short_circuit_after_first_rejection(spark):
    asserting_rule = QualityRule(
        "trap", lambda doc: assert_true(doc["n_words"] >= 50).isNotNull()
    )
    result_df = apply_rules_in_order(
        table(spark, [(1, "short"), (2, generate_text(1, 60))]),
        [STANDARD_RULES[0], asserting_rule],
    )
    assert_same_rows(
        collect_rows(result_df.select("doc_id", "kept")), [(1, False), (2, True)]
    )


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def slow_predicate(doc):
        digest = aggregate(
            sequence(lit(0), lit(5000)), doc.text, lambda acc, _: sha2(acc, 256)
        )
        return length(digest) - 14 > doc["n_words"]

    rules = [
        QualityRule("idle", lambda doc: doc["n_words"] < 0),
        QualityRule("slow", slow_predicate),
        STANDARD_RULES[0],
    ]
    profiles = profile_rules(
        table(spark, [(n, generate_text(n, n)) for n in range(100)]), rules
    )
    assert [(p.rule.name, p.rejected) for p in profiles] == [
        ("too_few_words", 0.5),
        ("slow", 0.5),
        ("idle", 0),
    ]


def test_quality_job_matches_reference_and_labels_without_udfs_or_shuffles(
    spark, medium_dir
):
    report_df = jobs.quality_report(spark, medium_dir)
    assert not re.search(
        "Python|Arrow|Exchange",
        report_df._jdf.queryExecution().executedPlan().toString(),
    )
    report_by_id = {row[0]: row[1:] for row in collect_rows(report_df)}
    for doc_id, text in read_documents(medium_dir):
        signals = reference_signals(text)
        assert report_by_id[doc_id][:6] == (
            *signals,
            signals[0] < 50 or 100 * signals[4] > 50 * signals[0],
        )
    for doc_id, is_high_quality in run_query(
        medium_dir, "SELECT doc_id, quality = 1 FROM labels"
    ):
        *_, base_failed, is_kept = report_by_id[doc_id]
        assert is_kept == (is_high_quality and not base_failed)
