"""Read and write WARC files compressed with a shared, trained Zstandard dictionary.

Each record is a separate frame, so it can be read independently. The dictionary, stored in a
skippable frame at the start of each file, recovers most of the compression lost to small frames.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentframe.llm.kernels.warc_records import (
    EMPTY_FRAME,
    build_dictionary_frame,
    serialize_page,
    read_pages,
)
from rentframe.llm.kernels.words import bounded_batches
from rentframe.operators.joins import lookup_join
from rentframe.runtime import change_extensions

EXTENSION = ".warc.zst"
ARCHIVE_BYTES = 32 << 20
DICTIONARY_BYTES = 110 << 10
DICTIONARY_RECORDS = 2000
BATCH_BYTES = 4 << 20

_SAMPLED_PAYLOAD_BYTES = 16 << 10
_MIN_DICTIONARY_SAMPLES = 16
_RECORDS_SCHEMA = (
    "page_id bigint, url string, record_id string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary, archive string"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    level: int = 6,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per page to ``.warc.zst`` files of about ``archive_bytes`` in a new folder.

    The payload is the UTF-8 encoded ``html``, or empty if that is null. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` gets the
    response record and the others get revisit records. The dictionary is trained on a hash-based
    sample of up to ``DICTIONARY_RECORDS`` records.

    Duplicate rows each get a record. A page with a null id becomes a revisit of an identical page
    that has an id, if any. URL bytes that are invalid in a header are percent-encoded, and a null
    or empty URL reads back as null. Empty input produces a folder with no archives.
    """
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.selectExpr(
        "bigint(page_id)",
        "make_valid_utf8(url) AS url",
        "coalesce(binary(html), X'') AS payload",
    )
    dictionary = _train_dictionary(pages, date)

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compression_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            level, compression_dict, write_checksum=True
        )
        frames = bytearray()
        for batch in bounded_batches(batches, BATCH_BYTES, "payload"):
            for page in batch.to_pylist():
                frames += compressor.compress(serialize_page(page, date))
                if len(frames) >= archive_bytes:
                    yield pa.record_batch(
                        {"archive": [build_dictionary_frame(dictionary) + frames]}
                    )
                    frames.clear()
        if frames:
            yield pa.record_batch(
                {"archive": [build_dictionary_frame(dictionary) + frames]}
            )

    # Spark's text writer preserves arbitrary bytes, supports every file system and commits each
    # task once. It always appends a line separator, so use a frame that readers skip.
    (
        _with_revisit_references(pages, min_revisit_bytes)
        .mapInArrow(build_archives, "archive binary")
        .selectExpr("string(archive)")
        .write.option("maxRecordsPerFile", 1)
        .text(folder, compression="none", lineSep=EMPTY_FRAME.decode())
    )
    change_extensions(pages.sparkSession, folder, ".txt", EXTENSION)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from all ``.warc.zst`` files in a folder.

    Returns ``page_id``, ``url``, ``record_id``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (base32 SHA-1), ``payload`` (null for revisits) and ``archive`` (file path).
    Files are limited to 2 GB each. A corrupt record fails the job.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for page in read_pages(content.as_py()):
                    rows.append(page | {"archive": path})
                    buffered_bytes += len(page["payload"] or b"") + 512
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.load(folder, "binaryFile", pathGlobFilter=f"*{EXTENSION}")
    return (
        files.where("length > 0")
        .select("path", "content")
        .mapInArrow(parse_archives, _RECORDS_SCHEMA)
    )


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``refers_to``, each revisit's original page. The lookup shuffles digests, not payloads."""
    pages = pages.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    originals = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
        .selectExpr(
            "digest", "original.page_id AS original", "original.url AS refers_to_url"
        )
    )
    return lookup_join(pages, originals, ["digest"]).selectExpr(
        "page_id",
        "url",
        "payload",
        "nullif(original, page_id) AS refers_to",
        "refers_to_url",
    )


def _train_dictionary(pages: DataFrame, date: str) -> bytes:
    n_buckets = pages.count() // DICTIONARY_RECORDS + 1
    sample = (
        pages.where(F.pmod(F.xxhash64("page_id", "url"), n_buckets) == 0)
        .withColumn("payload", F.substring("payload", 1, _SAMPLED_PAYLOAD_BYTES))
        .limit(DICTIONARY_RECORDS)
        .toArrow()
        .to_pylist()
    )
    # Training fails with too few samples, so pad with empty records, which still supply headers.
    padding_ids = range(len(sample), _MIN_DICTIONARY_SAMPLES)
    sample += [
        {"page_id": page_id, "url": None, "payload": b""} for page_id in padding_ids
    ]
    records = [serialize_page(page, date) for page in sample]
    return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=512, d=8).as_bytes()
