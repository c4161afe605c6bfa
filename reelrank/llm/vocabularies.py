"""Locate and read tokenizer vocabulary files."""

from __future__ import annotations

import os
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from reelrank.sources import storage

# Limit the file size because the vocabulary is broadcast to every worker.
_MAX_VOCABULARY_BYTES = 64 << 20


def read_vocabulary(spark: SparkSession, file: str) -> str:
    return read_vocabulary_bytes(spark, file).decode()


def read_vocabulary_bytes(spark: SparkSession, file: str) -> bytes:
    """Read a vocabulary from a bare filename in ``$TOKENIZER_DIR``, a local path, or a Spark-readable URI."""
    if not os.path.dirname(file):
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Give a path to {file}, or name its folder in the environment variable TOKENIZER_DIR"
            )
        file = os.path.join(os.environ["TOKENIZER_DIR"], file)
    uri = file if urlsplit(file).scheme else f"file://{os.path.abspath(file)}"
    if (size := storage.size_in_bytes(spark, uri)) > _MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{file} has {size} bytes, and at most {_MAX_VOCABULARY_BYTES} can be broadcast"
        )
    return storage.read_bytes(spark, uri)
