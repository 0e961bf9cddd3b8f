"""Tests for landing archived files unchanged, exactly once. All bodies, valid or not, are synthetic."""

import pytest

from rentframe.runtime import get_mounted_path
from rentframe.sources import landing
from tests.support import table

BODIES = [
    (-7, b"<a/>"),
    (0, None),
    (1, b""),
    (2**63 - 2, "é\r\n".encode() * 99_999),
    (12, b"\xff"),
]


def archive(spark, rows):
    files_df = table(spark, "doc_id bigint, body binary", rows)
    return files_df.selectExpr("doc_id", "string(body) AS body")


def test_get_mounted_path_resolves_only_file_uris(spark, tmp_path):
    assert get_mounted_path(spark, f"file:{tmp_path}/a b") == f"{tmp_path}/a b"
    assert get_mounted_path(spark, "http://files.example/landing") is None
