"""Rule-based document quality filtering, implemented entirely in Spark SQL.

Evaluation short-circuits at the first rule that rejects a document. Each rule's cost and rejection rate are profiled
on a sample, and the rules with the most rejections per unit of cost run first. Rule order affects run time and which
rule a rejection is attributed to, but never whether a document is kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    isnull,
    length,
    lit,
    octet_length,
    regexp_count,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from reelrank.llm.corpus import (
    materialize_to_scratch,
    text_or_empty,
    with_struct_fields,
)
from reelrank.llm.expressions import (
    has_word,
    hash_of,
    evaluate_once,
    unpack_position,
    pack_hash_and_position,
    split_into_words,
)
from reelrank.sources.storage import cached, scratch_scope

# Floor on a rule's cost, as a fraction of the time to scan the sample. Anything smaller is lost in timing noise.
_MIN_COST_FRACTION = 0.05


class QualitySignals:
    """Quality metrics for one text. Each is computed lazily, at the point where a rule uses it."""

    def __init__(
        self, text: Column, words: Column, known: dict[str, Column] | None = None
    ):
        self.text = text
        self.words = words
        self._known = known or {}

    @classmethod
    def from_columns(cls, names: Sequence[str] = ()) -> QualitySignals:
        """Read the named signals from precomputed columns. Other signals require ``text`` and ``words`` columns."""
        return cls(col("text"), col("words"), {name: col(name) for name in names})

    def __getitem__(self, name: str) -> Column:
        return (
            self._known[name]
            if name in self._known
            else SIGNALS[name](self).cast("long")
        )

    @property
    def lines(self) -> Column:
        """The lines that contain at least one word."""
        return F.filter(split(self.text, r"\n"), has_word)


class QualityRule(NamedTuple):
    name: str
    rejects: Callable[[QualitySignals], Column]


class RuleProfile(NamedTuple):
    """A rule's rejection rate and run time per document, measured on a sample."""

    rule: QualityRule
    rejected: float
    seconds: float


def _count_matches(items: Column, pattern: str) -> Column:
    return size(F.filter(items, lambda item: item.rlike(pattern)))


def _find_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return (key(item) == key(get(sorted_items, index - 1))) | (
                key(item) == key(get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return evaluate_once(sort_array(items), keep_duplicates)


def _count_repeated_ngram_words(words: Column, ngram_size: int = 3) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting the n-gram hashes finds a small set of candidates, which are then verified by comparing their words.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(ngram_size)]

    def resolve_ngram(packed_hash: Column) -> Column:
        return struct(
            concat_ws(" ", *ngram_at(unpack_position(packed_hash))).alias("words"),
            unpack_position(packed_hash).alias("start"),
        )

    packed_hashes = transform(
        sequence(lit(0), size(words) - ngram_size),
        lambda start: pack_hash_and_position(xxhash64(*ngram_at(start)), start),
    )
    duplicates = _find_duplicate_items(
        transform(_find_duplicate_items(packed_hashes, hash_of), resolve_ngram),
        lambda item: item["words"],
    )
    word_positions = transform(
        duplicates["start"],
        lambda start: array(*(start + offset for offset in range(ngram_size))),
    )
    return when(
        size(words) > ngram_size, size(array_distinct(flatten(word_positions)))
    ).otherwise(0)


SIGNALS: dict[str, Callable[[QualitySignals], Column]] = {
    "n_words": lambda doc: size(doc.words),
    "word_chars": lambda doc: length(concat_ws("", doc.words)),
    "n_symbols": lambda doc: regexp_count(doc.text, lit("[#*$%&|<>]")),
    "n_letter_words": lambda doc: _count_matches(doc.words, r"\p{L}"),
    "n_repeat_words": lambda doc: _count_repeated_ngram_words(doc.words),
    "n_lines": lambda doc: size(doc.lines),
    "n_dup_lines": lambda doc: evaluate_once(
        doc.lines, lambda lines: size(lines) - size(array_distinct(lines))
    ),
    "n_bullet_lines": lambda doc: _count_matches(doc.lines, r"\A\s*[-*•‣◦]\s"),
    "n_ellipsis_lines": lambda doc: size(
        F.filter(
            doc.lines,
            lambda line: rtrim(line).endswith("...") | rtrim(line).endswith("…"),
        )
    ),
}


def _exceeds_percent(
    doc: QualitySignals, numerator: str, percent: int, denominator: str
) -> Column:
    """Check whether the ratio of two signals exceeds ``percent``. Skips the denominator when the numerator is 0."""
    return evaluate_once(
        doc[numerator],
        lambda count: (count > 0) & (100 * count > percent * doc[denominator]),
    )


BASE_RULES = (
    QualityRule("too_few_words", lambda doc: doc["n_words"] < 50),
    QualityRule(
        "repeated_phrases",
        lambda doc: _exceeds_percent(doc, "n_repeat_words", 50, "n_words"),
    ),
)
# Adapted from the Gopher rules (Rae et al., 2021), excluding the English-specific ones.
STANDARD_RULES = (
    *BASE_RULES,
    QualityRule(
        "word_length",
        lambda doc: evaluate_once(
            try_divide(doc["word_chars"], doc["n_words"]),
            lambda mean_length: ~mean_length.between(3, 10),
        ),
    ),
    QualityRule(
        "symbols", lambda doc: _exceeds_percent(doc, "n_symbols", 10, "n_words")
    ),
    QualityRule(
        "few_letters", lambda doc: 100 * doc["n_letter_words"] < 80 * doc["n_words"]
    ),
    QualityRule(
        "repeated_lines",
        lambda doc: _exceeds_percent(doc, "n_dup_lines", 50, "n_lines"),
    ),
    QualityRule(
        "bullet_lines",
        lambda doc: _exceeds_percent(doc, "n_bullet_lines", 90, "n_lines"),
    ),
    QualityRule(
        "ellipsis_lines",
        lambda doc: _exceeds_percent(doc, "n_ellipsis_lines", 30, "n_lines"),
    ),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = STANDARD_RULES,
    *,
    report: Sequence[str] = (),
    sample_rows: int = 500,
) -> DataFrame:
    """Add a ``kept`` flag, the ``rejected_by`` rule name, and a column for each signal in ``report``.

    Reported signals are computed for every document and reused by the rules. Up to ``sample_rows`` documents are
    sampled to order the rules, then every document is evaluated on its full text with no shuffle. Null or empty text
    has no words. Document ids and duplicate rows have no effect, and existing output columns are overwritten.
    """
    ordered_rules = [
        profile.rule
        for profile in profile_rules(
            docs, rules, report=report, sample_rows=sample_rows
        )
    ]
    return apply_rules_in_order(docs, ordered_rules, report=report)


def apply_rules_in_order(
    docs: DataFrame, rules: Sequence[QualityRule], *, report: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`apply_quality_rules`, but run the rules in the given order. A null rule result counts as a pass."""

    def evaluate_rules(words: Column, values: Column) -> Column:
        doc = QualitySignals(
            text_or_empty(),
            words,
            {name: values[index] for index, name in enumerate(report)},
        )
        rejections = (when(rule.rejects(doc), rule.name) for rule in rules)
        first_rejection = coalesce(*rejections, lit(None).cast("string"))
        return struct(
            *(doc[name].alias(name) for name in report),
            first_rejection.alias("rejected_by"),
        )

    def evaluate_document(words: Column) -> Column:
        reported_signals = array(
            *(QualitySignals(text_or_empty(), words)[name] for name in report)
        )
        return evaluate_once(
            reported_signals, lambda values: evaluate_rules(words, values)
        )

    return with_struct_fields(
        docs, evaluate_once(split_into_words(text_or_empty()), evaluate_document)
    ).withColumn("kept", isnull("rejected_by"))


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    *,
    report: Sequence[str] = (),
    sample_rows: int = 500,
) -> list[RuleProfile]:
    """Profile each rule on a random sample of the whole table and sort by rejections per second, descending."""
    if sample_rows < 1:
        raise ValueError(f"sample_rows must be positive, got {sample_rows}")
    texts = docs.select(text_or_empty().alias("text"))
    sampled_texts = texts.sample(
        min(1.0, sample_rows / max(texts.count(), 1)), seed=0
    ).limit(sample_rows)
    lazy_signals = QualitySignals.from_columns()
    doc = QualitySignals.from_columns(report)

    with scratch_scope(docs.sparkSession):
        with_words = (
            materialize_to_scratch(sampled_texts)
            .coalesce(1)
            .withColumn("words", split_into_words(col("text")))
        )
        with cached(
            with_words.select("*", *(lazy_signals[name].alias(name) for name in report))
        ) as sample:
            n_sampled = max(sample.count(), 1)
            _, scan_seconds = _timed_count(
                sample, size(doc.words) > octet_length(doc.text)
            )
            measurements = [_timed_count(sample, rule.rejects(doc)) for rule in rules]
    profiles = [
        RuleProfile(
            rule,
            n_rejected / n_sampled,
            max(seconds - scan_seconds, _MIN_COST_FRACTION * scan_seconds) / n_sampled,
        )
        for rule, (n_rejected, seconds) in zip(rules, measurements)
    ]
    return sorted(
        profiles,
        key=lambda profile: (-profile.rejected / profile.seconds, profile.seconds),
    )


def _timed_count(sample: DataFrame, condition: Column) -> tuple[int, float]:
    """Return the matching row count and the best time of two runs, since the first includes compilation."""
    runs = []
    for _ in range(2):
        start_time = time.perf_counter()
        runs.append(
            (
                sample.agg(count_if(condition)).first()[0],
                time.perf_counter() - start_time,
            )
        )
    return min(runs)
