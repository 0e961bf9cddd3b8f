"""Split CSV files with multiline quoted fields into records, using multiple tasks per file.

Spark splits a file into blocks at line boundaries, and whether a block starts inside quotes depends
on the preceding blocks. Each block is therefore read once and scanned for both quote states (Ge et
al. 2019, "Speculative distributed CSV data parsing for big data analytics"). A running total over
one summary row per block then resolves the actual state. Lines are only shuffled for records that
span blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentframe.kernels.csv_blocks import (
    BLOCK_KEY,
    EARLIER_BLOCK,
    FRAGMENT_SCHEMA,
    cut_blocks,
)
from rentframe.operators.joins import lookup_join
from rentframe.runtime import materialise_as_table
from rentframe.sources.landing import file_identity_columns

# A field is only quoted if its first character is a quote.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'

# Without a limit, an unclosed quote would turn the rest of the file into one unbounded record.
MAX_RECORD_BYTES = 128 << 20


def read_records(
    spark: SparkSession, folder: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Return each raw ``record`` without its line ending, skipping headers and blank lines.

    Each row includes its ``file_id`` and ``byte_offset``. A record whose lines extend beyond
    ``max_record_bytes`` is split into rows of roughly that size, flagged ``is_partial``.
    """
    fragments_df = materialise_as_table(
        _lines(spark, folder).mapInArrow(cut_blocks, FRAGMENT_SCHEMA)
    )
    record_start_sql = f"before + nullif(record_start[entry], {EARLIER_BLOCK})"
    resolved_df = _with_block_context(fragments_df).selectExpr(
        "file_id",
        "file",
        f"coalesce({record_start_sql}, open_start) AS start",
        "before + offset AS byte_offset",
        "ends_inside[entry] AS runs_on",
        "header_start",
        "string(text) AS record",
    )
    resolved_df = resolved_df.filter("start != header_start")
    is_complete = F.expr("start = byte_offset AND NOT runs_on")
    complete_df = resolved_df.filter(is_complete & ~F.col("record").isin("", "\r"))
    reassembled_df = (
        resolved_df.filter(~is_complete)
        .withColumn(
            "part", F.expr(f"(byte_offset - start) div {int(max_record_bytes)}")
        )
        .groupBy("file_id", "file", "start", "part")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(byte_offset, runs_on, record))) AS own"
            )
        )
        .selectExpr(
            "file_id",
            "own[0].byte_offset",
            "part > 0 OR element_at(own, -1).runs_on",
            r"array_join(own.record, '\n')",
        )
    )
    records_df = complete_df.selectExpr(
        "file_id", "byte_offset", "false AS is_partial", "record"
    )
    return records_df.union(reassembled_df).withColumn(
        "record", F.regexp_replace("record", r"\r\z", "")
    )


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines and flag whether each ends inside quotes, for both initial quote states."""
    file_id, path = file_identity_columns("file_id")
    line = F.col("value")
    record_pattern = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
    return spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        file_id,
        F.xxhash64(path).alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        line.cast("binary").alias("line"),
        line.isin("", "\r").alias("is_blank"),
        (line.contains('"') & ~line.rlike(record_pattern)).alias("opens"),
        (~line.contains('"') | ~F.concat(F.lit('"'), line).rlike(record_pattern)).alias(
            "stays_open"
        ),
    )


def _with_block_context(fragments_df: DataFrame) -> DataFrame:
    """Add cross-block context to each fragment, with byte offsets relative to the file start.

    Adds the block's initial quote state (``entry``), the total size of the preceding blocks
    (``before``), the header offset (``header_start``) and the offset of any record continuing from
    an earlier block (``open_start``).
    """
    defaults = {
        "entry": "0",
        "before": "0L",
        "open_start": "0L",
        "header_start": "first_text",
    }
    if not fragments_df.agg(F.max("block")).first()[0]:
        return fragments_df.withColumns(
            {name: F.expr(sql) for name, sql in defaults.items()}
        )

    summary_df = fragments_df.groupBy(*BLOCK_KEY).agg(
        F.max("end_offset").alias("size"),
        F.max("first_text").alias("first_text"),
        F.expr("max_by(ends_inside[0], offset) AS opens"),
        F.expr("max_by(ends_inside[1], offset) AS stays_open"),
        F.expr("array(max(record_start[0]), max(record_start[1])) AS last_start"),
    )
    # Like a line, a block either preserves, toggles or overwrites the quote state.
    file_window = Window.partitionBy("file_id", "file")
    preceding_window = file_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    base_state = F.last(
        F.expr("if(opens = stays_open, int(opens) - flips, NULL)"), ignorenulls=True
    )
    last_record_start = F.expr(f"before + nullif(last_start[entry], {EARLIER_BLOCK})")
    context_df = (
        summary_df.withColumn(
            "flips",
            F.count_if(F.expr("opens AND NOT stays_open")).over(preceding_window),
        )
        .withColumn(
            "before", F.coalesce(F.sum("size").over(preceding_window), F.lit(0))
        )
        .withColumn("origin", base_state.over(preceding_window))
        .withColumn("entry", F.expr("int((coalesce(origin, 0) + flips) % 2)"))
        .withColumn("open_start", F.max(last_record_start).over(preceding_window))
        .withColumn(
            "header_start", F.min(F.expr("before + first_text")).over(file_window)
        )
        .withColumn("blocks", F.count("*").over(file_window))
        .filter("blocks > 1")
        .select(*BLOCK_KEY, *defaults)
    )
    context_columns = {
        name: F.coalesce(name, F.expr(sql)) for name, sql in defaults.items()
    }
    return lookup_join(fragments_df, context_df, BLOCK_KEY).withColumns(context_columns)
