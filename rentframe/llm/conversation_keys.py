"""Encode conversations as binary keys: big-endian 128-bit turn ids concatenated in turn order.

A turn id is the truncated SHA-256 digest of its role and text, so text is never shuffled. Very long
conversations are split into segments so that no task has to hold one entirely in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentframe.llm.corpus import sanitize_text
from rentframe.operators.joins import Lookup
from rentframe.operators.ranking import with_running_total
from rentframe.runtime import materialise_as_table

ID_BYTES = 16
SEGMENT_KEY = ["conv_id", "segment"]


def build_conversation_keys(
    turns: DataFrame, conversations: DataFrame | None, segment_turns: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return keys for conversations under ``segment_turns`` turns, and for segments of any others.

    Both DataFrames have ``conv_id``, ``segment`` (zero-based), ``key`` and the text ``sizes`` in
    bytes. Every full segment is followed by another, which may be empty. Each segment after the
    first starts with a prefix id of size 0 that represents all preceding turns.
    """
    encoded = materialise_as_table(_encode_turns(turns, conversations))
    counts = encoded.groupBy("conv_id").agg(F.count("step").alias("turns"))
    long_ids = Lookup(
        counts.filter(F.col("turns") >= segment_turns).select("conv_id"), ["conv_id"]
    )
    short_keys = _keys(
        long_ids.join(encoded, "left_anti").withColumn("segment", F.expr("0L"))
    )
    if long_ids.rows.isEmpty():
        return short_keys, None

    long_conv_turns = long_ids.join(encoded.filter("step IS NOT NULL"), "left_semi")
    numbered = with_running_total(long_conv_turns, ["conv_id"], ["step"], F.lit(1))
    segmented = numbered.selectExpr(
        "conv_id", f"(running_total - 1) div {segment_turns}", "step"
    )
    last_segments = counts.filter(F.col("turns") >= segment_turns)
    last_segments = last_segments.selectExpr(
        "conv_id", f"turns div {segment_turns}", "NULL"
    )
    segments = materialise_as_table(
        _keys(segmented.union(last_segments).toDF(*SEGMENT_KEY, "step")),
        large_rows=True,
    )
    return short_keys, _with_prefix_ids(segments)


def _encode_turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    role = sanitize_text("role")
    text = sanitize_text()
    digest = F.sha2(F.concat_ws(":", F.length(role), role, text), 256)
    turn_struct = F.struct(
        "turn",
        F.unhex(F.substring(digest, 1, 2 * ID_BYTES)).alias("id"),
        F.octet_length(text).alias("size"),
    )
    conv_id = F.col("conv_id").cast("long")
    encoded = turns.select(conv_id, turn_struct.alias("step"))
    if conversations is not None:
        encoded = encoded.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    return encoded.filter("conv_id IS NOT NULL")


def _keys(turns: DataFrame) -> DataFrame:
    grouped = turns.groupBy(*SEGMENT_KEY).agg(
        F.sort_array(F.collect_list("step")).alias("steps")
    )
    key_expr = "unhex(array_join(transform(steps.id, id -> hex(id)), '')) AS key"
    return grouped.selectExpr(*SEGMENT_KEY, key_expr, "steps.size AS sizes")


def _with_prefix_ids(segments: DataFrame) -> DataFrame:
    """Prepend prefix ids: the XOR of the digests of all preceding (segment index, key) pairs."""
    window = Window.partitionBy("conv_id").orderBy("segment")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    words = (
        f"bigint(conv(substr(digest, {pos}, 8), 16, 10))"
        for pos in range(1, 2 * ID_BYTES, 8)
    )
    running_xors = [F.bit_xor(F.expr(word)).over(window) for word in words]
    prefix_hex = F.format_string("%08x" * len(running_xors), *running_xors)
    digests = segments.selectExpr(
        *SEGMENT_KEY, "sha2(binary(segment || ':') || key, 256) AS digest"
    )
    prefix_ids = digests.select(*SEGMENT_KEY, F.unhex(prefix_hex).alias("opening"))
    return segments.join(prefix_ids, SEGMENT_KEY).selectExpr(
        *SEGMENT_KEY,
        "if(segment = 0, key, opening || key) AS key",
        "if(segment = 0, sizes, array_prepend(sizes, 0)) AS sizes",
    )
