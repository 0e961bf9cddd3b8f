"""An exact k-nearest-neighbour join that avoids an all-pairs comparison.

The indexed points (members) are partitioned into cells with roughly equal row counts. Each query
first searches its own cell to bound the distance to its neighbours, then searches only the other
cells within that bound (Lu et al. 2012, "Efficient processing of k nearest neighbor joins using
MapReduce"). Members that fit in ``BROADCAST_BYTES`` are broadcast as a single cell instead, which
avoids shuffling the queries.

Points are shuffled in a sparse encoding. Each task holds one cell's members in memory and streams
its queries.
"""

from __future__ import annotations

import copy
import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructField, StructType

from rentframe.functions.expressions import name_sql
from rentframe.kernels.arrays import (
    coalesce_batches,
    to_list_array,
    matrix,
    matrix_to_list_array,
    vector,
    combine_chunks,
)
from rentframe.kernels.nearest import (
    KDTree,
    Cell,
    SearchParams,
    answer_visits,
    cell_bounds,
    find_neighbour_cells,
)
from rentframe.kernels.points import packed, points_of
from rentframe.operators.joins import measure_size_bytes
from rentframe.operators.ranking import with_running_total
from rentframe.runtime import materialise, create_small_dataframe

log = logging.getLogger(__name__)

BROADCAST_BYTES = 32 * 2**20
MEMBERS_PER_TASK = 50_000
QUERIES_PER_TASK = 50_000

# These limit the size of the sample used to choose cell boundaries and of the routing tree sent to
# each task. An oversized cell is split across several tasks.
MAX_CELLS = 8192
SAMPLE_PER_CELL = 32

# A range needs at least MIN_RANGE_MEMBERS members to justify its own task. It extends on each side
# by OVERLAP_FRACTION of its size, and by at least MIN_OVERLAP members.
MIN_RANGE_MEMBERS = 2000
OVERLAP_FRACTION = 1 / 8
MIN_OVERLAP = 128

# Aggregates each query's lists of neighbour labels and distances into a list of numbers.
Summary = Callable[[pa.Array, pa.Array], pa.Array]
_SUMMARY_TYPE = ArrayType(DoubleType())


class NeighbourIndex(ABC):
    """An index over member points for nearest-neighbour and radius queries.

    A neighbour is a struct of ``order``, ``id``, ``distance`` and ``label``. Neighbours are sorted
    by ``order``, the squared Euclidean distance to ten decimals, and then by ``id``.
    """

    def __init__(self, members: DataFrame, k: int):
        self.k = k
        self._result_type = _neighbours_type(members)

    @staticmethod
    def build(members: DataFrame, k: int) -> NeighbourIndex:
        """Build a kNN index from rows of ``id``, ``features``, ``label`` and optional ``fold``."""
        can_broadcast = measure_size_bytes(members) <= BROADCAST_BYTES
        return (
            _BroadcastIndex(members, k)
            if can_broadcast
            else _PartitionedIndex(members, k)
        )

    def with_fewer(self, k: int) -> NeighbourIndex:
        """Return a shallow copy with a smaller ``k`` that shares this index's members."""
        if not 1 <= k <= self.k:
            raise ValueError(f"k must be from 1 to {self.k}")
        index_copy = copy.copy(self)
        index_copy.k = k
        return index_copy

    def nearest(
        self,
        queries: DataFrame,
        slack: float = 0.0,
        other_folds: bool = False,
        summary: Summary | None = None,
    ) -> DataFrame:
        """Add ``neighbours``, the ``k`` members nearest to each query's ``features``.

        If ``other_folds`` is set, members in the query's own ``fold`` are excluded. If ``slack`` is
        positive, a neighbour may be farther than the true one by up to that fraction. If
        ``summary`` is given, ``neighbours`` holds its output instead; unlike a UDF applied to the
        result, it needs no second Python worker alongside the one running the search.
        """
        request = SearchParams(self.k, slack, other_folds)
        if summary:
            return self._summaries(queries, request, summary)
        return self._whole_answers(queries, request)

    def within(self, queries: DataFrame) -> DataFrame:
        """Return one row per query and ``neighbour`` within the query's ``radius``.

        Among members with identical features, only the ``k`` lowest ids are guaranteed to appear.
        """
        results = self._partial_answers(queries, SearchParams(None))
        return results.withColumn("neighbour", F.explode("neighbours")).drop(
            "neighbours", "_query"
        )

    def _answered(self, queries: DataFrame) -> StructType:
        return StructType(
            [*queries.schema, StructField("neighbours", self._result_type)]
        )

    def _summaries(
        self, queries: DataFrame, request: SearchParams, summary: Summary
    ) -> DataFrame:
        """Return one row per query, with ``neighbours`` replaced by the output of ``summary``."""

        def summarise(labels: pa.Array, distances: pa.Array) -> pa.Array:
            return summary(labels, distances)

        summary_col = F.arrow_udf(summarise, _SUMMARY_TYPE)(
            "neighbours.label", "neighbours.distance"
        )
        return self._whole_answers(queries, request).withColumn(
            "neighbours", summary_col
        )

    @abstractmethod
    def _whole_answers(self, queries: DataFrame, request: SearchParams) -> DataFrame:
        """Return one row per query, with its complete list of ``neighbours``."""

    @abstractmethod
    def _partial_answers(self, queries: DataFrame, request: SearchParams) -> DataFrame:
        """Return one row per query and task, with the ``neighbours`` found by that task."""


class _BroadcastIndex(NeighbourIndex):
    def __init__(self, members: DataFrame, k: int):
        super().__init__(members, k)
        table = members.toArrow()
        self._members = (
            members.sparkSession.sparkContext.broadcast(table) if len(table) else None
        )

    def _whole_answers(self, queries: DataFrame, request: SearchParams) -> DataFrame:
        if self._members is None:
            return queries.withColumn("neighbours", F.array().cast(self._result_type))
        return self._search(
            queries, request, self._result_type, lambda neighbours: neighbours
        )

    def _summaries(
        self, queries: DataFrame, request: SearchParams, summary: Summary
    ) -> DataFrame:
        if self._members is None:
            return super()._summaries(queries, request, summary)

        def summarise(neighbours: pa.Array) -> pa.Array:
            flattened = neighbours.flatten()
            counts = vector(neighbours.value_lengths())
            return summary(
                *(
                    to_list_array(flattened.field(name), counts)
                    for name in ("label", "distance")
                )
            )

        return self._search(queries, request, _SUMMARY_TYPE, summarise)

    def _search(
        self,
        queries: DataFrame,
        request: SearchParams,
        result_type: DataType,
        postprocess: Callable,
    ) -> DataFrame:
        """Find each query's ``neighbours`` and apply ``postprocess`` in the same Python worker."""
        members, k = self._members, self.k

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (first_batch := next(batches, None)) is not None:
                for result in Cell(members.value, k).answers(
                    chain([first_batch], batches), request
                ):
                    last_index = result.num_columns - 1
                    processed = postprocess(combine_chunks(result[last_index]))
                    yield from result.set_column(
                        last_index, "neighbours", processed
                    ).to_batches()

        schema = StructType([*queries.schema, StructField("neighbours", result_type)])
        return queries.mapInArrow(search_partition, schema)

    def _partial_answers(self, queries: DataFrame, request: SearchParams) -> DataFrame:
        return self._whole_answers(queries, request)


class _PartitionedIndex(NeighbourIndex):
    def __init__(self, members: DataFrame, k: int):
        super().__init__(members, k)

        def pack(features: pa.Array) -> pa.Array:
            return packed(matrix(features))

        members = members.withColumn(
            "features", F.arrow_udf(pack, "binary")("features")
        )
        members = materialise(_limit_duplicates(members, k))
        self._router = router = _build_partition_tree(members)

        def assign_cell(features: pa.Array) -> pa.Array:
            return pa.array(router.home_numbers(points_of(features)))

        assigned_members = members.withColumn(
            "_cell", F.arrow_udf(assign_cell, "int")("features")
        )
        self._members = materialise(assigned_members)

        axes = range(len(router.root.low))
        bounds = self._members.select("_cell", "features").mapInArrow(
            partial(cell_bounds, router=router),
            "_cell bigint, size bigint, low array<double>, high array<double>",
        )
        cell_stats = bounds.groupBy("_cell").agg(
            F.expr(f"ceil(sum(size) / {2 * MEMBERS_PER_TASK}) AS parts"),
            F.expr(f"array({', '.join(f'min(low[{axis}])' for axis in axes)}) AS low"),
            F.expr(
                f"array({', '.join(f'max(high[{axis}])' for axis in axes)}) AS high"
            ),
        )
        cell_ids, bucket_counts, lower_bounds, upper_bounds = (
            cell_stats.toArrow().columns
        )
        router.widen(vector(cell_ids), matrix(lower_bounds), matrix(upper_bounds))
        self._parts = dict(zip(cell_ids.to_pylist(), bucket_counts.to_pylist()))
        log.info(
            "members are too large to broadcast, and lie in %d cells", len(self._parts)
        )

    def _placed(self, queries: DataFrame) -> DataFrame:
        """Assign each query an id and its containing ``_cell``, and pack its features."""
        router = self._router

        def pack_and_assign_cell(features: pa.Array) -> pa.Array:
            points = matrix(features)
            fields = [packed(points), router.home_numbers(points)]
            return pa.StructArray.from_arrays(fields, ["point", "cell"])

        assignment = F.arrow_udf(pack_and_assign_cell, "point binary, cell int")(
            "features"
        )
        fields = {"features": F.col("_home.point"), "_cell": F.col("_home.cell")}
        return _with_query_ids(
            queries.withColumn("_home", assignment).withColumns(fields).drop("_home")
        )

    def _partial_answers(self, queries: DataFrame, request: SearchParams) -> DataFrame:
        router = self._router

        def find_other_cells(features: pa.Array, radius: pa.Array) -> pa.Array:
            return find_neighbour_cells(
                router, pa.table({"features": features, "radius": radius}), request
            )

        other_cells = F.arrow_udf(find_other_cells, "array<int>")("features", "radius")
        cells = F.explode(F.array_append(other_cells, F.col("_cell")))
        results = self._meet(self._placed(queries).withColumn("_cell", cells), request)
        return _unpack_features(queries, results)

    def _nearest_of_all(self) -> Column:
        return F.expr(
            f"slice(sort_array(flatten(collect_list(neighbours))), 1, {self.k})"
        )

    def _at_home(self, queries: DataFrame, request: SearchParams) -> DataFrame:
        """Search each query's own cell, adding ``neighbours``, ``_radius`` and ``_cells``.

        ``_radius`` bounds the neighbour distance, and ``_cells`` lists the other cells within it.
        Every bucket of an oversized cell yields a valid bound, so the smallest is used.
        """
        results = self._meet(self._placed(queries), request, onward=True)
        if max(self._parts.values()) == 1:
            return results
        return results.groupBy("_query").agg(
            *(F.first(name_sql(name)).alias(name) for name in queries.columns),
            self._nearest_of_all().alias("neighbours"),
            F.min("_radius").alias("_radius"),
            F.min_by("_cells", "_radius").alias("_cells"),
        )

    def _whole_answers(self, queries: DataFrame, request: SearchParams) -> DataFrame:
        """Search in two phases. Most queries only need their own cell and skip further shuffles."""
        columns = [name_sql(name) for name in queries.columns]
        own_cell_results = materialise(self._at_home(queries, request))
        complete, pending = (
            own_cell_results.where(f"size(_cells) {op} 0") for op in "=>"
        )

        fold_columns = ["fold"] if request.other_folds else []
        routing_exprs = "_radius AS radius", "explode(_cells) AS _cell"
        other_cell_results = (
            self._meet(
                pending.selectExpr("_query", "features", *fold_columns, *routing_exprs),
                request,
            )
            .where("size(neighbours) > 0")
            .groupBy("_query")
            .agg(self._nearest_of_all().alias("_more"))
        )
        merge_sql = f"coalesce(slice(sort_array(concat(neighbours, _more)), 1, {self.k}), neighbours)"
        joined = pending.join(other_cell_results.hint("merge"), "_query", "left")
        results = complete.select(*columns, "neighbours").union(
            joined.selectExpr(*columns, merge_sql)
        )
        return _unpack_features(queries, results)

    def _meet(
        self, queries: DataFrame, request: SearchParams, onward: bool = False
    ) -> DataFrame:
        """Search each query row's ``_cell``, returning one row per input row and member bucket.

        To handle skew, a cell's members and queries are hashed into ``_parts`` and ``_shifts``
        buckets respectively, and each task processes one pair of buckets. The bucket counts are
        broadcast as one row per cell. If ``onward`` is set, the same task also returns the other
        cells that the query still needs to search.
        """
        queries, task_plan, n_tasks = materialise(queries), [], 0
        for cell, count in queries.groupBy("_cell").count().collect():
            n_query_buckets = math.ceil(count / QUERIES_PER_TASK)
            n_member_buckets = self._parts[cell]
            task_plan.append((cell, n_query_buckets, n_member_buckets, n_tasks))
            n_tasks += n_query_buckets * n_member_buckets
        schema = "_cell int, _shifts int, _parts int, _first_task int"
        task_plan = F.broadcast(
            create_small_dataframe(queries.sparkSession, task_plan, schema)
        )

        def assign_tasks(
            df: DataFrame, side: str, key: str, salt_col: str, explode_col: str
        ) -> DataFrame:
            columns = [name_sql(name) for name in df.columns if name != "_cell"]
            task_id = F.expr("int(_first_task + _shift * _parts + _part) AS _task")
            return (
                df.join(task_plan, "_cell")
                .withColumn(salt_col, F.expr(f"pmod(xxhash64({key}), {salt_col}s)"))
                .withColumn(
                    explode_col, F.expr(f"explode(sequence(0, {explode_col}s - 1))")
                )
                .select(task_id, F.struct(*columns).alias(side))
            )

        salted_queries = assign_tasks(
            queries, "visit", "_query", salt_col="_shift", explode_col="_part"
        )
        salted_members = assign_tasks(
            self._members, "member", "id", salt_col="_part", explode_col="_shift"
        )
        output_schema = self._answered(queries.drop("_cell"))
        router = None
        if onward:
            routing_schema = StructType.fromDDL("_radius double, _cells array<int>")
            output_schema = StructType([*output_schema, *routing_schema])
            router = self._router
        return (
            salted_members.unionByName(salted_queries, allowMissingColumns=True)
            .repartitionById(max(n_tasks, 1), "_task")
            .sortWithinPartitions(F.asc_nulls_first("visit.features"))
            .drop("_task")
            .mapInArrow(
                partial(answer_visits, k=self.k, request=request, router=router),
                output_schema,
            )
        )


def approximate_knn_by_sort_order(
    points: DataFrame,
    sort_keys: Sequence[Column],
    features: Column,
    k: int,
    n_members: int,
    ranges: int | None = None,
) -> DataFrame:
    """Return the ``id`` and approximate ``neighbours`` of each point flagged ``is_query``.

    Each of the ``sort_keys`` should preserve locality. For each key, the members are partitioned
    into equal-sized, overlapping ranges, and a query searches the range it falls in. The k nearest
    across all keys are kept (Zhang, Li and Jestes 2012, "Efficient parallel kNN joins for large
    data in MapReduce"). No index is built, and nothing is collected to the driver. By default,
    ``ranges`` is large enough to use all cores and to limit the number of members per task.
    """
    cores = points.sparkSession.sparkContext.defaultParallelism
    target_ranges = min(
        math.ceil(cores / len(sort_keys)), n_members // MIN_RANGE_MEMBERS
    )
    ranges = ranges or max(n_members // MEMBERS_PER_TASK + 1, target_ranges)
    range_size = max(math.ceil(n_members / ranges), 1)
    overlap = (
        f"if(is_query, 0, {max(round(range_size * OVERLAP_FRACTION), MIN_OVERLAP, k)})"
    )
    first_range = f"greatest(running_total - 1 - {overlap}, 0) div {range_size}"
    last_range = f"least(greatest(running_total - 1 + {overlap}, 0) div {range_size}, {ranges - 1})"

    keyed_points = points.select(
        "*", F.posexplode(F.array(*sort_keys)).alias("_order", "_key")
    )
    is_member = (~F.col("is_query")).cast("long")
    ranked = with_running_total(
        keyed_points, ["_order"], ["_key", F.xxhash64("id"), "id"], is_member
    )
    partitioned = (
        ranked.withColumn(
            "_range", F.expr(f"explode(sequence({first_range}, {last_range}))")
        )
        .selectExpr(
            *map(name_sql, points.columns), f"int(_order * {ranges} + _range) AS _task"
        )
        .repartitionById(len(sort_keys) * ranges, "_task")
        .sortWithinPartitions("is_query")
        .select("id", "label", "is_query", features)
    )
    result_type = _neighbours_type(points)
    arrow_type = to_arrow_type(result_type)
    batch_size = QUERIES_PER_TASK

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, cell = [], None
        for batch in coalesce_batches(batches, batch_size):
            is_query = vector(batch["is_query"])
            members += batch.filter(~is_query).to_batches()
            if len(queries := batch.filter(is_query)):
                neighbours = pa.array([[]] * len(queries), arrow_type)
                if any(map(len, members)):
                    cell = cell or Cell(pa.Table.from_batches(members), k)
                    neighbours = cell.answer(queries, SearchParams(k))["neighbours"]
                yield pa.record_batch(
                    {
                        "id": combine_chunks(queries["id"]),
                        "neighbours": combine_chunks(neighbours),
                    }
                )

    schema = StructType([points.schema["id"], StructField("neighbours", result_type)])
    results = partitioned.mapInArrow(search_partition, schema)
    if len(sort_keys) == 1:
        return results
    deduplicate_sql = (
        "filter(found, (one, place) -> array_position(found.id, one.id) = place + 1)"
    )
    return (
        results.groupBy("id")
        .agg(F.expr("sort_array(flatten(collect_list(neighbours))) AS found"))
        .selectExpr("id", f"slice({deduplicate_sql}, 1, {k}) AS neighbours")
    )


def _neighbours_type(members: DataFrame) -> DataType:
    label_type = members.schema["label"].dataType.simpleString()
    fields = f"order: double, id: bigint, distance: double, label: {label_type}"
    return DataType.fromDDL(f"array<struct<{fields}>>")


def _with_query_ids(queries: DataFrame) -> DataFrame:
    """Add unique query ids. ``_meet`` materialises them immediately, so retries can't change them."""
    return queries.withColumn("_query", F.monotonically_increasing_id())


def _unpack_features(queries: DataFrame, results: DataFrame) -> DataFrame:
    """Unpack ``features`` to its type in ``queries``. Spark prunes this if the column is unused."""

    def unpack(features: pa.Array) -> pa.Array:
        return matrix_to_list_array(points_of(features))

    features = F.arrow_udf(unpack, "array<double>")("features")
    return results.withColumn(
        "features", features.cast(dict(queries.dtypes)["features"])
    )


def _limit_duplicates(members: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` lowest ids per feature vector and fold; the rest can never be in the top k.

    Spark applies the window limit before the shuffle, so even a large group of duplicates shuffles
    only k rows per task.
    """
    keys = [name for name in ("features", "fold") if name in members.columns]
    row_number = F.row_number().over(
        Window.partitionBy(F.xxhash64(*keys), *keys).orderBy("id")
    )
    return (
        members.withColumn("_copy_no", row_number)
        .where(f"_copy_no <= {k}")
        .drop("_copy_no")
    )


def _build_partition_tree(members: DataFrame) -> KDTree:
    """Choose cell boundaries from a sample. Sampling affects cell balance, never the results."""
    n_members = members.count()
    cores = members.sparkSession.sparkContext.defaultParallelism
    sample_size = SAMPLE_PER_CELL * min(
        max(math.ceil(n_members / MEMBERS_PER_TASK), cores), MAX_CELLS
    )
    sample = (
        members.select("features")
        .sample(min(sample_size / n_members, 1.0), seed=0)
        .limit(2 * sample_size)
    )
    return KDTree(points_of(sample.toArrow()["features"]), SAMPLE_PER_CELL)
