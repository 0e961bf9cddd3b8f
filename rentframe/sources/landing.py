"""Landing zone layout and writers for the raw input that the jobs read.

Each JSON feed response is stored as one JSON Lines record: the raw body plus metadata that the body
lacks (the requested quarter and slice, the fetch time and the HTTP status). These files are
splittable and can hold any number of responses. XML and CSV files are landed as is.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentframe.functions.quarters import quarter_partition
from rentframe.kernels.named_files import write_missing
from rentframe.runtime import get_mounted_path, touch

QUARTER_FOLDER = "quarter"
UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)
RESPONSE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    **UNLIMITED_JSON_OPTIONS,
}

# Spark skips zero-byte files, so an empty body is written as a blank line.
EMPTY_FILE_CONTENT = "\n"

_UNNUMBERED_FILE_ID = 2**63 - 1


def land_responses(responses: DataFrame, folder: str) -> None:
    """Append feed responses to a landing folder, partitioned by quarter if they have one."""
    writer = responses.write
    if "ref_period" in responses.columns:
        with_quarter = responses.withColumn(
            QUARTER_FOLDER, quarter_partition(F.col("ref_period"))
        )
        writer = with_quarter.write.partitionBy(QUARTER_FOLDER)
    writer.options(**RESPONSE_OPTIONS).json(folder, mode="append")


def land_response_files(
    spark: SparkSession, download_folder: str, landing_folder: str
) -> None:
    """Land successful responses that were saved as raw JSON files, one body per file.

    The quarter of a lease response is parsed from the file or folder name, e.g. ``2023Q1.json``.
    The slice is parsed from a folder such as ``slice_id=7`` and defaults to 0. The file modification
    time is used as the fetch time. Landing a file twice counts as a duplicate delivery.
    """
    files = spark.read.text(download_folder, wholetext=True, recursiveFileLookup=True)
    path_col = "_metadata.file_path"
    mtime_col = "_metadata.file_modification_time"
    responses = files.selectExpr(
        f"xxhash64({path_col}, {mtime_col}) AS doc_id",
        rf"regexp_extract({path_col}, r'.*(\d{{4}}Q[1-4])', 1) AS ref_period",
        rf"bigint('0' || regexp_extract({path_col}, r'/slice_id=(\d+)/')) AS slice_id",
        f"cast({mtime_col} AS timestamp_ntz) AS fetched_at",
        "200 AS http_status",
        "value AS body",
    )
    land_responses(responses, landing_folder)


def land_files(files: DataFrame, id_column: str, folder: str) -> None:
    """Write one file per distinct id, containing its ``body`` and a trailing newline.

    On a mounted folder, which all executors must share, tasks write ``<id>.txt`` without a shuffle.
    Otherwise Spark's writer picks the file names, so each file goes to an ``<id_column>=<id>`` partition.
    """
    if mounted_path := get_mounted_path(files.sparkSession, folder):
        named_files = files.select(
            F.concat_ws(
                ".", F.nvl(id_column, F.lit(_UNNUMBERED_FILE_ID)), F.lit("txt")
            ).alias("name"),
            F.concat_ws("", "body", F.lit(EMPTY_FILE_CONTENT))
            .cast("binary")
            .alias("content"),
        )
        touch(files.sparkSession, f"{folder}/_STARTED")
        write_counts = named_files.mapInArrow(
            partial(write_missing, folder=mounted_path), "written bigint"
        )
        write_counts.write.format("noop").mode("append").save()
        return
    num_partitions = files.sparkSession.sparkContext.defaultParallelism
    repartitioned = files.select(id_column, "body").repartition(
        num_partitions, id_column
    )
    repartitioned.dropDuplicates([id_column]).write.partitionBy(id_column).mode(
        "append"
    ).text(folder)


def file_identity_columns(id_column: str) -> list[Column]:
    """Return the id and ``path`` columns of a row's source file, which form the file sort key.

    The id is parsed from a partition folder like ``doc_id=7``, falling back to the last number in
    a file name like ``stops_7.xml``. Files without an id sort last.
    """
    path = F.col("_metadata.file_path")
    file_name = F.url_decode("_metadata.file_name")
    patterns = [
        (path, rf"/{id_column}=(-?[0-9]+)/[^/]*\z"),
        (file_name, r"((?:\A-)?[0-9]+)[^0-9]*?(?:\.[A-Za-z][^.]*)*\z"),
    ]
    candidate_ids = (
        F.regexp_extract(column, pattern, 1).try_cast("long")
        for column, pattern in patterns
    )
    return [
        F.coalesce(*candidate_ids, F.lit(_UNNUMBERED_FILE_ID)).alias(id_column),
        path.alias("path"),
    ]
