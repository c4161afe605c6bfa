"""Jobs that run each operator over a full table and return compact results that can be compared across runs.

Raw bytes and token ids are reported as digests.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from reelrank.llm import quality
from reelrank.llm.bottom_k import SimilarityConfig
from reelrank.llm.corpus import read_table
from reelrank.llm.line_dedup import remove_repeated_lines
from reelrank.llm.near_dedup import find_near_duplicates
from reelrank.llm.order_minhash import OrderMinHash, fingerprint_documents
from reelrank.llm.packing import chunk_documents, assign_chunks_to_sequences
from reelrank.llm.prefix_bpe import ByteBpe
from reelrank.llm.sentence_pieces import SentencePieceModel
from reelrank.llm.substring_dedup import remove_repeated_substrings
from reelrank.llm.token_counts import count_tokens
from reelrank.llm.token_files import read_token_files, write_token_files
from reelrank.llm.tokenizer import Tokenizer
from reelrank.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules
from reelrank.sources.tables import Output

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, ranks_file: str = "byte_bpe_50k.tiktoken"
) -> DataFrame:
    """Encode and decode each document with byte-level BPE."""
    round_tripped = ByteBpe(spark, ranks_file).round_trip(read_table(spark, data_dir))
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return round_tripped.select("doc_id", "n_tokens", *digests)


def packing_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_file: str = "word_bpe_49k.json",
    sequence_length: int = 4096,
) -> DataFrame:
    """Assign each document chunk to a training sequence."""
    chunks = chunk_documents(
        read_table(spark, data_dir), Tokenizer(spark, tokenizer_file), sequence_length
    )
    checksummed_chunks = chunks.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
    return assign_chunks_to_sequences(checksummed_chunks, sequence_length)


def url_verdicts(
    spark: SparkSession, data_dir: str, *, rules: Sequence[Sequence[str]] = URL_RULES
) -> DataFrame:
    """Allow or block each page using the longest matching URL rule."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"), [UrlRule(*rule) for rule in rules]
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_file: str = "word_bpe_49k.json",
) -> DataFrame:
    """Write the corpus as Huffman-coded token files, then read them back and summarize each document."""
    tokens_dir = Output(spark, output_dir).path("tokens")
    write_token_files(
        read_table(spark, data_dir), tokens_dir, Tokenizer(spark, tokenizer_file)
    )
    return read_token_files(spark, tokens_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_file: str = "word_bpe_49k.json",
    limit: int = 2048,
) -> DataFrame:
    """Count tokens per document with a ``.json`` or ``.model`` tokenizer and flag documents over the context limit."""
    tokenizer_cls = (
        SentencePieceModel if tokenizer_file.endswith(".model") else Tokenizer
    )
    counts = count_tokens(
        read_table(spark, data_dir), tokenizer_cls(spark, tokenizer_file)
    )
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality signals and whether it passes the quality rules."""
    signal_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = quality.apply_quality_rules(
        read_table(spark, data_dir), report=signal_names
    )
    signals = quality.QualitySignals.from_columns(signal_names)
    base_failed = reduce(or_, (rule.rejects(signals) for rule in quality.BASE_RULES))
    return results.select(
        "doc_id", *signal_names, base_failed.alias("base_failed"), "kept"
    )


def line_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    min_lines: int = 2,
    long_line: int | None = 50,
    min_copies: int | None = 3,
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and return each document's remaining text."""
    cleaned = remove_repeated_lines(
        read_table(spark, data_dir), min_lines, long_line, min_copies
    )
    n_runs = size("removed_runs").cast("long").alias("n_removed_runs")
    return cleaned.select(
        "doc_id", "text", "n_lines", "n_removed_lines", n_runs, "longest_repeat"
    )


def substring_dedup(
    spark: SparkSession, data_dir: str, *, min_bytes: int = 200
) -> DataFrame:
    """Remove long duplicate substrings and report removal counts and a digest of the remaining bytes."""
    return remove_repeated_substrings(
        read_table(spark, data_dir), min_bytes
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept_bytes) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Label each document with the smallest id in its near-duplicate cluster, which is the id to keep."""
    components = find_near_duplicates(read_table(spark, data_dir), similarity)
    return components.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def fingerprints(
    spark: SparkSession, data_dir: str, *, settings: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Compute each document's Order MinHash fingerprint, which is sensitive to edit distance."""
    return fingerprint_documents(read_table(spark, data_dir), settings).select(
        "doc_id", "fingerprint"
    )
