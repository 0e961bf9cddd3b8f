"""Read and write RFC 4180 CSV, preserving text values exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentframe import schemas
from rentframe.functions.expressions import with_pushdown_barrier
from rentframe.operators.rows import ValidationResult
from rentframe.sources.csv_records import FIELD_PATTERN, MAX_RECORD_BYTES, read_records

# Quotes are escaped by doubling and backslashes are literal. An explicit line separator stops Spark
# from normalising line breaks inside quoted fields.
_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
_CSV_OPTIONS = {"header": True, "lineSep": "\n", **_QUOTE_OPTIONS}

# Spark's built-in reader can't split multiline CSV files, so this limits the size of a read task.
RECORDS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, folder: str) -> None:
    """Overwrite a folder with CSV files. Nulls and empty strings both become empty fields."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE).csv(
        folder,
        mode="overwrite",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a folder written by ``write_csv``, failing on records that don't match the schema."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(folder, multiLine=True, mode="FAILFAST")


def read_external_csv(
    spark: SparkSession,
    folder: str,
    text_schema: str,
    runaway_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read external CSV files of any size as strings, allowing LF or CRLF endings and blank lines.

    Adds ``file_id`` and ``byte_offset`` to each record. If a record has the wrong field count, or a
    quote left open for more than ``runaway_bytes``, its fields are null and its raw text is stored
    in ``malformed_record``; see ``validate_records``. Records are split before reaching Spark's
    parser, which would confuse quoted and unquoted line endings and fail on very wide records.
    """
    num_fields = len(schemas.column_names(text_schema))
    has_expected_fields = F.col("record").rlike(
        rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{num_fields - 1}}}\z"
    )
    fields = F.when(
        F.col("is_whole"), F.from_csv("record", text_schema, _QUOTE_OPTIONS)
    )
    malformed_sql = "if(is_whole, NULL, record) AS malformed_record"
    return (
        read_records(spark, folder, runaway_bytes)
        .withColumn("is_whole", ~F.col("is_partial") & has_expected_fields)
        .withColumn("fields", with_pushdown_barrier(fields))
        .selectExpr("file_id", "fields.*", "byte_offset", malformed_sql)
    )


def validate_records(records_df: DataFrame) -> ValidationResult:
    """Split the output of ``read_external_csv`` into well-formed and malformed records."""
    return ValidationResult(
        records_df.filter("malformed_record IS NULL").drop(
            "byte_offset", "malformed_record"
        ),
        records_df.filter("malformed_record IS NOT NULL"),
    )
