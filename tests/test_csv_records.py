"""Tests for reading large CSV files in blocks. All files, valid or malformed, are synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from rentframe.sources.csv_files import read_external_csv, validate_records
from rentframe.sources.csv_records import read_records
from tests.support import sum_operator_metric


def session_with_block_size(spark, size: int, lines_per_batch: int = 10_000):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", size)
    session.conf.set("spark.sql.files.maxPartitionNum", 12)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", lines_per_batch)
    return session


def reference_records(content: bytes) -> list[tuple[int, str]]:
    """Parse a CSV file byte by byte and return the byte offset and text of each data record."""
    records, start, state = [], 0, "field start"
    for offset, byte in enumerate(content):
        if state == "quoted":
            state = "quote seen" if byte == ord('"') else state
        elif byte == ord('"'):
            state = "plain" if state == "plain" else "quoted"
        else:
            state = "field start" if byte in b",\n" else "plain"
            if byte == ord("\n"):
                records.append((start, content[start:offset]))
                start = offset + 1
    records.append((start, content[start:].removesuffix(b"\n")))
    decoded = ((start, text.decode().removesuffix("\r")) for start, text in records)
    return [(start, text) for start, text in decoded if text][1:]


@pytest.mark.parametrize(
    "block_bytes, lines_per_batch", [(41, 50), (300, 3), (1 << 20, 7)]
)
def test_records_are_independent_of_block_boundaries(
    spark, tmp_path, block_bytes, lines_per_batch
):
    rng = random.Random(block_bytes)
    tokens = ['"', '""', ',"', '",', ",", "\n", "\n", "\r\n", "\r", "é", "text"]
    contents = ["".join(rng.choices(tokens, k=400)) for _ in range(4)]
    contents += [
        "\n\r\n" * 200 + '"head\n' + "er\n" * 200 + '"\nfirst\n',
        '"\n' * 401,
        "\n" * 99,
    ]
    for file_id, content in enumerate(contents):
        (tmp_path / f"{file_id}.csv").write_bytes(content.encode())
    (tmp_path / f"{len(contents)}.csv.gz").write_bytes(
        gzip.compress(contents[0].encode())
    )
    expected = [
        (file_id, *record)
        for file_id, content in enumerate([*contents, contents[0]])
        for record in reference_records(content.encode())
    ]
    records_df = read_records(
        session_with_block_size(spark, block_bytes, lines_per_batch), str(tmp_path)
    )
    assert (
        sorted(records_df.select("file_id", "byte_offset", "record").collect())
        == expected
    )


def test_large_file_is_read_in_parallel_without_shuffling_lines(spark, tmp_path):
    rows = [
        (str(n), f'Court {n}\n"East",\nwing' if n % 3 else f"Court {n}")
        for n in range(30_000)
    ]
    csv.writer(buffer := io.StringIO()).writerows([("id", "project"), *rows])
    (tmp_path / "1.csv").write_text(buffer.getvalue(), newline="")
    num_blocks = 10
    session = session_with_block_size(spark, len(buffer.getvalue()) // num_blocks + 1)
    records_df = read_external_csv(session, str(tmp_path), "id string, project string")
    assert len(records_df.inputFiles()) == num_blocks
    assert records_df.select(F.spark_partition_id()).distinct().count() >= num_blocks
    assert (
        0
        < sum_operator_metric(records_df, "Exchange", "shuffleRecordsWritten")
        <= 3 * num_blocks
    )
    valid_df, malformed_df = validate_records(records_df)
    assert sorted(valid_df.drop("file_id").collect()) == sorted(rows)
    assert malformed_df.isEmpty()


def test_unterminated_quote_is_quarantined_in_bounded_chunks(spark, tmp_path):
    unterminated = '2,"open\n' + "\n".join(f"{n},fits" for n in range(3, 5000))
    (tmp_path / "1.csv").write_text(content := f"a,b\n1,sound\n{unterminated}")
    session = session_with_block_size(spark, 9000, lines_per_batch=100)
    valid_df, malformed_df = validate_records(
        read_external_csv(
            session, str(tmp_path), "a string, b string", runaway_bytes=4000
        )
    )
    assert valid_df.collect() == [(1, "1", "sound")]
    chunks = sorted(malformed_df.select("byte_offset", "malformed_record").collect())
    assert "\n".join(text for _, text in chunks) == unterminated
    assert all(
        len(text) < 5000 and content.startswith(text, offset) for offset, text in chunks
    )
