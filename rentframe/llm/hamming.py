"""64-bit SimHash fingerprints and exact search by Hamming distance, in native Spark functions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentframe.runtime import materialise_as_table

BITS = 64
BUCKET_FINGERPRINTS = 512
MAX_WEIGHT = 24

# Each sum packs the counters for four bits into 16-bit lanes. Run length is capped to avoid overflow.
_LANE_BITS = 16
_LANES = sum(1 << shift for shift in range(0, BITS, _LANE_BITS))
_TERMS_PER_RUN = (2 ** (_LANE_BITS - 1) - 1) // MAX_WEIGHT


class HashTable(NamedTuple):
    """An index on the bits of ``mask``.

    A pair may match in many tables. To reduce duplicates, a table only reports pairs that also
    differ in at least one bit of each mask in ``differing``.
    """

    mask: int
    differing: tuple[int, ...] = ()


# Maps a radius to hash tables such that every pair within it is reported by at least one table.
IndexScheme = Callable[[int], Iterator[HashTable]]


def explode_shingles(rows: DataFrame, length: int) -> DataFrame:
    """Explode ``words`` into one space-joined ``shingle`` per position (``place``).

    A row with fewer than ``length`` words yields one shingle, which is empty if it has no words.
    """
    count_sql = f"greatest(size(words) - {length - 1}, 1)"
    slices_sql = ", ".join(
        f"slice(words, {offset + 1}, {count_sql})" for offset in range(length)
    )
    words_sql = ", ".join(f"col.`{offset}`" for offset in range(length))
    key_cols = rows.drop("words").columns
    return rows.selectExpr(
        *key_cols, f"posexplode_outer(arrays_zip({slices_sql}))"
    ).selectExpr(
        *key_cols,
        "coalesce(pos, 0) AS place",
        f"concat_ws(' ', {words_sql}) AS shingle",
    )


def simhash(terms: DataFrame, weight: Column) -> DataFrame:
    """Compute each document's SimHash ``fingerprint`` from the output of ``explode_shingles``.

    Each shingle adds its ``weight`` (at most ``MAX_WEIGHT``) to the bits set in its XXH64 hash and
    subtracts it from the rest. Bits with a positive total are set in the fingerprint. All columns
    other than ``place`` and ``shingle`` form the document key.
    """
    run_sql = f"place div {_TERMS_PER_RUN} AS run"
    hash_sql = "xxhash64(shingle) AS hash"
    key_cols = terms.drop("place", "shingle").columns
    hashed_df = terms.withColumn("weight", weight).selectExpr(
        *key_cols, run_sql, hash_sql, "weight"
    )
    packed_sums = (
        F.expr(f"sum((shiftright(hash, {bit}) & {_LANES}L) * weight) AS ayes_{bit}")
        for bit in range(_LANE_BITS)
    )
    runs_df = hashed_df.groupBy(*key_cols, "run").agg(
        F.sum("weight").alias("votes"), *packed_sums
    )

    bit_exprs = []
    for bit in range(BITS):
        lane, field = divmod(bit, _LANE_BITS)
        lane_sql = (
            f"(shiftright(ayes_{field}, {lane * _LANE_BITS}) & {2**_LANE_BITS - 1})"
        )
        bit_exprs.append(
            f"IF(sum(2 * {lane_sql} - votes) > 0, {_long_literal_sql(1 << bit)}, 0L)"
        )
    return runs_df.groupBy(*key_cols).agg(
        F.expr(" | ".join(bit_exprs)).alias("fingerprint")
    )


def to_hex(fingerprint: str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.format_string("%016x", fingerprint)


def split_bits(num_parts: int) -> list[list[int]]:
    """Split a fingerprint's bits into contiguous parts of nearly equal size."""
    bounds = [BITS * part // num_parts for part in range(num_parts + 1)]
    return [
        [1 << bit for bit in range(start, end)]
        for start, end in zip(bounds, bounds[1:])
    ]


def find_close_pairs(
    fingerprints_df: DataFrame, radius: int, scheme: IndexScheme
) -> DataFrame:
    """Return all ``fingerprint`` pairs ``low < high`` with a Hamming ``distance`` up to ``radius``.

    Fingerprints are self-joined on their key in each table and then verified. Skewed keys are
    excluded from this join to avoid quadratic cost. Their fingerprints use a meet-in-the-middle
    join on bit-flipped variants instead, which has no false positives. This keeps buckets small
    without missing any pairs.
    """
    if not 0 <= radius < BITS // 2:
        raise ValueError(f"radius must lie between 0 and {BITS // 2 - 1}")
    tables = list(scheme(radius))
    join_keys = ["table", "key"]
    masks_sql = _array_literal_sql(table.mask for table in tables)
    index_df = (
        _distinct_fingerprints(fingerprints_df.dropna(subset="fingerprint"))
        .selectExpr(f"posexplode({masks_sql}) AS (`table`, mask)", "fingerprint")
        .selectExpr("`table`", "fingerprint & mask AS key", "fingerprint")
    )
    num_variants = sum(
        math.comb(BITS, flips) for flips in range(radius - radius // 2 + 1)
    )
    limit = max(BUCKET_FINGERPRINTS, num_variants // len(tables))
    hot_keys_df = materialise_as_table(
        index_df.groupBy(join_keys).count().filter(F.col("count") > limit)
    )

    if hot_keys_df.isEmpty():
        pairs_df = _join_and_verify_pairs(index_df, tables, radius)
    else:
        pairs_df = _join_and_verify_pairs(
            index_df.join(hot_keys_df, join_keys, "left_anti"), tables, radius
        )
        skewed_df = _distinct_fingerprints(
            index_df.join(hot_keys_df, join_keys, "left_semi")
        )
        low_df = _explode_bit_variants(skewed_df, radius // 2).toDF("low", "halfway")
        high_df = _explode_bit_variants(skewed_df, radius - radius // 2).toDF(
            "high", "halfway"
        )
        pairs_df = pairs_df.union(
            low_df.join(high_df, "halfway").filter("low < high").select("low", "high")
        )
    return pairs_df.distinct().withColumn("distance", F.expr("bit_count(low ^ high)"))


def _distinct_fingerprints(rows: DataFrame) -> DataFrame:
    """Deduplicate fingerprints using an explicit partition count.

    Each fingerprint later expands to dozens of rows, so input size must not determine parallelism.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.select("fingerprint").repartition(num_partitions, "fingerprint").distinct()
    )


def _join_and_verify_pairs(
    index_df: DataFrame, tables: list[HashTable], radius: int
) -> DataFrame:
    low_df, high_df = (
        index_df.withColumnRenamed("fingerprint", name) for name in ("low", "high")
    )
    predicates = ["low < high", f"bit_count(low ^ high) <= {radius}"]
    for masks in zip_longest(
        *(table.differing for table in tables), fillvalue=2**BITS - 1
    ):
        predicates.append(f"((low ^ high) & {_array_literal_sql(masks)}[`table`]) != 0")
    candidates_df = low_df.join(high_df.hint("merge"), ["key", "table"])
    return candidates_df.filter(" AND ".join(predicates)).select("low", "high")


def _explode_bit_variants(values: DataFrame, max_flips: int) -> DataFrame:
    """Pair each ``fingerprint`` with every ``variant`` that differs in up to ``max_flips`` bits."""
    variants_df = values.selectExpr(
        "fingerprint", "fingerprint AS variant", f"{BITS} AS bit"
    )
    for _ in range(max_flips):
        # Bits are flipped in descending order; -1 means no further flips.
        next_bit = F.expr("explode(sequence(-1, greatest(bit - 1, -1)))")
        flipped = F.expr("IF(bit < 0, variant, variant ^ shiftleft(1L, bit))")
        variants_df = variants_df.withColumn("bit", next_bit).withColumn(
            "variant", flipped
        )
    return variants_df.drop("bit").hint("merge")


def _long_literal_sql(bits: int) -> str:
    return f"({bits - (bits >> BITS - 1 << BITS)}L)"


def _array_literal_sql(masks: Iterable[int]) -> str:
    return f"array({', '.join(map(_long_literal_sql, masks))})"
