"""Small document datasets and shared test helpers. All texts are synthetic."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from collections.abc import Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelrank.llm.prefix_bpe import SPLIT_PATTERN
from reelrank.sources.storage import create_small_df

Document = tuple[int | None, str | None]

# Column names that could collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "key row rank ids start length words block kept n_tokens n_shingles spans runs cut others a.b".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tho",
        "us",
        "é",
        "an",
        "pel",
        "di",
        "or",
        "ñu",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def make_edge_case_documents() -> list[Document]:
    """Return documents covering nulls, blanks, duplicate rows and IDs, boundary IDs, long texts and special characters."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, generate_text(4, 80)),
        (4, generate_text(4, 80)),
        (4, generate_text(5, 70)),
        (None, generate_text(6, 60)),
        (None, None),
        (-(1 << 63), "one"),
        ((1 << 63) - 1, generate_text(4, 80)),
        (
            7,
            "It's  2024!\r\nWe'LL   go\u00a0on,\u2003ΟΔΟΣ İx e\u0301 J\u030c 日本語。 👩‍👩‍👧 \x00\x1c\x85 ²½  ",
        ),
        (8, "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> </w>"),
        (9, "\n".join(generate_text(seed, 150) for seed in range(100, 140))),
        (10, "x" * 3000 + " " * 300 + "ab" * 900),
        (11, "again and " * 300),
    ]


def table(spark: SparkSession, documents: Sequence[Document]) -> DataFrame:
    return create_small_df(spark, documents, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS),
        lit(None).cast("int").alias("blank"),
    )


def sort_documents(documents: Sequence[Document]) -> list[Document]:
    return sorted(
        documents,
        key=lambda row: (row[0] is None, row[0] or 0, sha256((row[1] or "").encode())),
    )


def read_documents(data_dir: str) -> list[Document]:
    arrow_table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def pack_token_ids(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def vocabulary(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


@cache
def library_pieces(
    name: str = "piece_bpe_32k.model",
) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


@cache
def library_tokenizer(name: str = "word_bpe_49k.json") -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_str(vocabulary(name))


def reference_token_ids(text: str | None, name: str = "word_bpe_49k.json") -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def ranks_of(name: str) -> dict[bytes, int]:
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, vocabulary(name).splitlines())
    }


@cache
def library_encoding(
    name: str = "byte_bpe_50k.tiktoken", pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks_of(name), special_tokens={}
    )
