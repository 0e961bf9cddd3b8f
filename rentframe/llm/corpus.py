"""Shared helpers for corpus operators."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def read_tokenizer(name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file, resolving relative names against ``folder`` or ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ.get("TOKENIZER_DIR", ""), name).read_bytes()
