"""Equi-joins between lookup tables of any size and fact tables with potentially skewed keys."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from rentframe import schemas
from rentframe.functions.expressions import name_sql
from rentframe.runtime import materialise

log = logging.getLogger(__name__)

BROADCAST_BYTES = 64 * 2**20
PAIRS_PER_TASK = 2_000_000

# Only the hottest keys are salted. Any other key accounts for under 1 / MAX_HOT_KEYS of the work.
MAX_HOT_KEYS = 100_000

_FACT_IDS = (["lease_id"], schemas.column_names(schemas.FEED_POSITION))


def _bytes_sql(field: StructField) -> str:
    name = name_sql(field.name)
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({name}), 0)"
    if isinstance(data_type, AtomicType):
        return "8L"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24L + 8L * coalesce(array_size({name}), 0)"
    return f"24L + 8L * coalesce(octet_length(string({name})), 0)"


def measure_size_bytes(rows: DataFrame) -> int:
    """Compute the in-memory size of ``rows`` by scanning the data, not from plan statistics."""
    row_bytes = " + ".join(_bytes_sql(field) for field in rows.schema)
    return rows.selectExpr(f"coalesce(sum(16L + {row_bytes}), 0L)").collect()[0][0]


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{name_sql(key)} <=> {name_sql(alias)}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


class Lookup:
    """A lookup table that is materialised and sized once, then reused across joins.

    Tables up to ``BROADCAST_BYTES`` are broadcast to avoid shuffling the facts. Larger tables use
    a shuffle join, with hot keys salted across multiple tasks.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.rows, self._keys = materialise(rows), keys
        size_bytes = measure_size_bytes(self.rows)
        self._is_small = size_bytes <= BROADCAST_BYTES
        log.info(
            "lookup on %s has %d bytes; broadcast: %s",
            list(keys),
            size_bytes,
            self._is_small,
        )

    def join(self, facts: DataFrame, how: str = "left") -> DataFrame:
        """Join to ``facts`` ('left', 'inner', 'left_semi' or 'left_anti').

        The join is null-safe, and duplicate lookup keys fan out the matching fact rows.
        """
        if self._is_small:
            return null_safe_join(facts, F.broadcast(self.rows), self._keys, how)
        return salted_join(facts, self.rows, self._keys, how)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Build a single-use ``Lookup`` and join it to ``facts``."""
    return Lookup(lookup, keys).join(facts, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a shuffle join, salting each hot key in proportion to its number of joined row pairs.

    The salt is a hash of the fact's id, so it is deterministic across task retries. Without id
    columns, all columns are hashed, so duplicate rows share a salt.
    """
    key_hash = F.xxhash64(*keys)
    id_columns = next(
        (ids for ids in _FACT_IDS if set(ids) <= set(facts.columns)), facts.columns
    )
    row_hash = F.xxhash64(*map(name_sql, id_columns))
    facts, lookup = facts.withColumn("_key", key_hash), lookup.withColumn(
        "_key", key_hash
    )
    hot_keys = F.broadcast(materialise(_find_hot_keys(facts, lookup)))
    n_salts = F.coalesce("_salts", F.lit(1))

    facts = facts.join(hot_keys, "_key", "left").withColumn(
        "_salt", F.pmod(row_hash, n_salts)
    )
    exploded_salts = F.explode(F.sequence(F.lit(0).cast("long"), n_salts - 1))
    lookup = lookup.join(hot_keys, "_key", "left").withColumn("_salt", exploded_salts)
    return null_safe_join(
        facts.drop("_key", "_salts"),
        lookup.drop("_key", "_salts").hint("merge"),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def _find_hot_keys(facts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` key hashes that need multiple tasks, with their salt counts."""
    all_keys = facts.selectExpr("_key", "true AS is_fact").union(
        lookup.selectExpr("_key", "false")
    )
    pair_count_sql = "double(count_if(is_fact)) * greatest(count_if(NOT is_fact), 1)"
    n_salts = F.expr(
        f"least(ceil({pair_count_sql} / {PAIRS_PER_TASK}), count_if(is_fact))"
    )
    return (
        all_keys.groupBy("_key")
        .agg(n_salts.alias("_salts"))
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"), "_key")
        .limit(MAX_HOT_KEYS)
    )
