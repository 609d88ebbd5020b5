"""Exact k-nearest-neighbour join between two tables.

The space is partitioned into cells with roughly equal numbers of targets, and both tables are shuffled by cell. The
first pass searches each query's home cell. The k-th distance found there is an upper bound on the true one, so the
second pass searches only the other cells whose bounding boxes lie within that radius. Each task holds at most one
cell's targets and a comparable number of queries, regardless of skew or duplicates.

Bounding boxes prune poorly on high-cardinality categorical columns: most neighbours differ in such a column, but any
cell may contain a match. :func:`find_k_nearest` therefore runs one search among the targets that match on the column,
and another among all targets, treating the column as a mismatch.

A ``point`` is an array of finite doubles: numeric values, followed by one code for each categorical column of the
:class:`Metric`.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_repeat,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    flatten,
    floor,
    get,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from cohortspark.batches import to_matrix, register_pickle_by_value
from cohortspark.functions.names import quote_columns
from cohortspark.operators import box_tree
from cohortspark.operators.box_tree import NO_ID, Box, Metric, grow, find_nearest_points
from cohortspark.session import get_parallelism
from cohortspark.workspace import prepare_lookup_table, materialize

register_pickle_by_value(__name__, box_tree.__name__)

CELL_TARGETS = 50_000
# The tree is built from at most this many sampled coordinates. If that leaves too many targets per
# leaf, every leaf is sharded into several cells that share its bounding box.
MAX_SAMPLED_COORDINATES = 20_000_000

_MANY_CODES = 32
_SAMPLED_PER_LEAF = 64
_MIN_QUERIES_PER_TASK = 4096
_TASKS_PER_CORE = 2
# An approximate query limits its search radius to this fraction of its k-th distance.
_ROUGH_REACH = 0.25
_NEIGHBOURS = "neighbours array<struct<rounded: double, id: long, distance: double>>"


def find_k_nearest(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    metric: Metric = Metric(),
    cell_targets: int = CELL_TARGETS,
) -> DataFrame:
    """Replace each query's ``point`` with ``neighbours``: the ``id`` and ``distance`` of the ``k`` nearest targets.

    Neighbours are sorted by distance, with ties broken by lowest id. Fewer than ``k`` are returned if there are not
    enough targets. Targets must have a ``point`` and a unique ``id`` below the maximum 64-bit integer.
    """
    if k < 1:
        raise ValueError(f"At least one neighbour is needed, not {k}")
    targets = targets.select("point", col("id").cast("long"))
    if not (
        high_cardinality_indices := _find_high_cardinality_columns(
            targets, metric, cell_targets
        )
    ):
        return _NeighbourSearch(k, metric, cell_targets).run(
            queries, _limit_duplicate_points(targets, k), lit(1.0)
        )
    indexed_queries = materialize(
        queries.withColumn("_asker", monotonically_increasing_id()), "askers"
    )
    query_views = indexed_queries.select(
        "_asker",
        _build_search_views(high_cardinality_indices, metric.n_codes, blank=-1.0),
    )
    target_views = _limit_duplicate_points(
        targets.select(
            _build_search_views(high_cardinality_indices, metric.n_codes, blank=0.0),
            "id",
        ),
        k,
    )
    keyed_metric = replace(metric, n_codes=metric.n_codes + 2, n_keys=2)
    view_results = _NeighbourSearch(k, keyed_metric, cell_targets).run(
        query_views, target_views, lit(1.0)
    )
    return (
        indexed_queries.drop("point")
        .join(_merge_view_results(view_results, k), "_asker")
        .drop("_asker")
    )


def two_nearest(
    queries: DataFrame,
    targets: DataFrame,
    is_rough: Column | None = None,
    cell_targets: int = CELL_TARGETS,
    metric: Metric = Metric(),
) -> DataFrame:
    """Replace each query's ``point`` with ``d1`` and ``d2``, the distances to its two nearest targets.

    Duplicate targets count separately, and a distance is null if there are too few targets. Queries matching
    ``is_rough`` are approximate: to limit cost, they search only the closest parts of their home cell, so their
    distances are upper bounds.
    """
    reach = (
        lit(1.0) if is_rough is None else when(is_rough, _ROUGH_REACH).otherwise(1.0)
    )
    candidates = _keep_two_per_point(targets).withColumn(
        "id", monotonically_increasing_id()
    )
    distances = {
        name: get("neighbours.distance", index)
        for index, name in enumerate(("d1", "d2"))
    }
    return (
        _NeighbourSearch(2, metric, cell_targets)
        .run(queries, candidates, reach)
        .withColumns(distances)
        .drop("neighbours")
    )


@dataclass(frozen=True)
class _NeighbourSearch:
    k: int
    metric: Metric
    cell_targets: int

    def run(self, queries: DataFrame, targets: DataFrame, reach: Column) -> DataFrame:
        passthrough_columns = [name for name in queries.columns if name != "point"]
        queries = queries.withColumns(
            {"query": monotonically_increasing_id(), "reach": reach}
        )
        targets = materialize(targets, "targets")
        n_targets, n_dims = targets.agg(count("*"), F.max(array_size("point"))).first()
        per_task = max(_MIN_QUERIES_PER_TASK, min(n_targets // 4, self.cell_targets))
        search = partial(_search_cells, per_task=per_task, k=self.k, metric=self.metric)

        if n_targets <= self.cell_targets:
            assigned_queries = materialize(
                queries.withColumn("cell", lit(0)), "queries"
            )
            return search(
                assigned_queries.withColumn("radius", lit(math.inf)),
                targets.withColumn("cell", lit(0)),
                passthrough_columns,
            )
        tree, shards = self._plan_cells(targets, n_targets, n_dims)
        targets = materialize(_assign_cells(targets, tree, shards), "placed-targets")
        assigned_queries = materialize(
            _assign_cells(queries, tree, shards), "placed-queries"
        )
        first_pass = search(
            assigned_queries.withColumn("radius", lit(math.inf)),
            targets,
            assigned_queries.columns,
        )
        first_pass = materialize(
            first_pass.withColumn("point", when(col("reach") == 1, col("point"))),
            "home-distances",
        )
        tree.widen(_compute_leaf_bounds(targets, shards))
        second_pass = search(
            materialize(self._detours(first_pass, tree, shards), "detours"),
            targets,
            ["query"],
        )
        return self._keep_nearest(
            first_pass, second_pass.filter(size("neighbours") > 0)
        ).select(*quote_columns(passthrough_columns), "neighbours")

    def _plan_cells(
        self, targets: DataFrame, n_targets: int, n_dims: int
    ) -> tuple[Box, int]:
        """Build a tree from a sample of the targets and return it with the number of shards (cells) per leaf."""
        desired_sample_size = _SAMPLED_PER_LEAF * math.ceil(
            n_targets / self.cell_targets
        )
        shards = math.ceil(desired_sample_size * n_dims / MAX_SAMPLED_COORDINATES)
        fraction = min(1.0, desired_sample_size / shards / n_targets)
        sample = to_matrix(targets.sample(fraction, seed=0).toArrow()["point"])
        return (
            grow(sample, math.ceil(fraction * shards * self.cell_targets), self.metric)[
                0
            ],
            shards,
        )

    def _detours(self, first: DataFrame, tree: Box, shards: int) -> DataFrame:
        """Return one row per exact query and non-home cell that may contain a target within its k-th distance."""
        radius = coalesce(get("neighbours.distance", self.k - 1), lit(math.inf)).alias(
            "radius"
        )
        exact_queries = first.filter(col("reach") == 1).select(
            "query", "point", radius, "reach", "cell"
        )
        return exact_queries.mapInArrow(
            partial(_detour_batches, tree, shards, self.metric), exact_queries.schema
        )

    def _keep_nearest(self, first: DataFrame, second: DataFrame) -> DataFrame:
        """Merge the first- and second-pass results, keeping the ``k`` nearest neighbours of each query."""
        other_cell_results = second.groupBy("query").agg(
            flatten(collect_list("neighbours")).alias("elsewhere")
        )
        ranked = sort_array(concat("neighbours", coalesce("elsewhere", array())))
        return first.join(other_cell_results, "query", "left").withColumn(
            "neighbours", F.slice(ranked, 1, self.k)
        )


def _find_high_cardinality_columns(
    targets: DataFrame, metric: Metric, cell_targets: int
) -> list[int]:
    """Return the indices of the categorical codes that warrant a separate search, highest cardinality first."""
    if not metric.n_codes or len(metric.steps) or metric.n_keys:
        return []
    codes = [
        element_at("point", index - metric.n_codes) for index in range(metric.n_codes)
    ]
    n_targets, *cardinalities = targets.agg(
        count("*"), *[approx_count_distinct(code, 0.2) for code in codes]
    ).first()
    indices = [
        index
        for index, cardinality in enumerate(cardinalities)
        if cardinality > _MANY_CODES and n_targets > cell_targets
    ]
    return sorted(indices, key=cardinalities.__getitem__, reverse=True)


def _build_search_views(
    high_cardinality_indices: list[int], n_codes: int, blank: float
) -> Column:
    """Explode ``point`` into one view per high-cardinality column, keyed by its code, plus one with constant keys.

    Each view masks the preceding high-cardinality columns with ``blank``, which must differ between queries and
    targets. No view therefore underestimates a distance, and a pair's distance is exact in the view of its first
    matching column, or in the final view if none match. A true neighbour is always among the nearest in that view.
    """
    numeric_values = F.slice("point", 1, array_size("point") - n_codes)
    codes = [element_at("point", index - n_codes) for index in range(n_codes)]
    views = []
    for view_id, index in enumerate(high_cardinality_indices):
        views.append(
            concat(numeric_values, array(*codes, lit(float(view_id)), codes[index]))
        )
        codes[index] = lit(blank)
    views.append(
        concat(
            numeric_values,
            array(*codes, lit(float(len(high_cardinality_indices))), lit(0.0)),
        )
    )
    return explode(array(*views)).alias("point")


def _merge_view_results(view_results: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` ``neighbours`` per ``_asker``, deduplicating targets across views by minimum distance."""
    candidates = view_results.repartition("_asker").select(
        "_asker", inline("neighbours")
    )
    min_distances = candidates.groupBy("_asker", "id").agg(
        *[F.min(name).alias(name) for name in ("rounded", "distance")]
    )
    ranked = sort_array(collect_list(struct("rounded", "id", "distance")))
    return min_distances.groupBy("_asker").agg(
        F.slice(ranked, 1, k).alias("neighbours")
    )


def _limit_duplicate_points(targets: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` lowest ids per point, since further duplicates can never be among the ``k`` nearest.

    For small ``k``, Spark applies the limit before the shuffle. For large ``k``, a salted pass reduces the rows first.
    """
    # Array comparisons are slow; a leading hash resolves nearly all of them.
    point_keys = [xxhash64("point"), "point"]
    partition_specs = [point_keys]
    if k > int(
        targets.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        partition_specs.insert(
            0,
            [*point_keys, pmod(xxhash64("id"), get_parallelism(targets.sparkSession))],
        )
    for partition_keys in partition_specs:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy("id")
        )
        targets = (
            targets.withColumn("copy", row_number).filter(col("copy") <= k).drop("copy")
        )
    return targets


def _keep_two_per_point(targets: DataFrame) -> DataFrame:
    """Keep at most two rows per point. Further duplicates never rank in the top two, and no split can separate them."""
    n_copies = least(col("count"), lit(2)).cast("int")
    return (
        targets.groupBy("point")
        .count()
        .select(explode(array_repeat("point", n_copies)).alias("point"))
    )


def _assign_cells(df: DataFrame, tree: Box, shards: int) -> DataFrame:
    schema = StructType(list(df.schema)).add("cell", "long")
    return df.mapInArrow(partial(_assign_batches, tree, shards), schema)


def _assign_batches(
    tree: Box, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = np.arange(batch.num_rows) % shards
        for leaf, row_indices in tree.homes(to_matrix(batch["point"])):
            cells[row_indices] += leaf * shards
        yield batch.append_column("cell", pa.array(cells))


def _compute_leaf_bounds(
    targets: DataFrame, shards: int
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    min_max = Summarizer.metrics("min", "max").summary(array_to_vector("point"))
    leaf_bounds = targets.groupBy(floor(col("cell") / shards)).agg(min_max)
    return {
        leaf: (low.toArray(), high.toArray())
        for leaf, (low, high) in leaf_bounds.collect()
    }


def _detour_batches(
    tree: Box, shards: int, metric: Metric, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaf_matches = list(
            tree.within(
                to_matrix(batch["point"]),
                metric.with_ties(batch["radius"].to_numpy()),
                metric,
            )
        )
        if not leaf_matches:
            continue
        row_indices = np.concatenate([indices for _, indices in leaf_matches])
        leaves = np.concatenate(
            [np.full(len(indices), leaf) for leaf, indices in leaf_matches]
        )
        for shard in range(shards):
            cells = leaves * shards + shard
            is_other_cell = cells != batch["cell"].to_numpy()[row_indices]
            yield batch.drop_columns("cell").take(
                row_indices[is_other_cell]
            ).append_column("cell", pa.array(cells[is_other_cell]))


def _search_cells(
    visits: DataFrame,
    targets: DataFrame,
    kept: list[str],
    per_task: int,
    k: int,
    metric: Metric,
) -> DataFrame:
    """For each (query, cell) row of ``visits``, return the ``kept`` columns and the ``neighbours`` in that cell.

    Hot cells are salted into buckets of about ``per_task`` queries, and their targets are replicated to each bucket.
    """
    salt_counts = prepare_lookup_table(
        visits.groupBy("cell").agg(ceil(count("*") / per_task).alias("lanes"))
    )
    # Buckets are small but compute-heavy, so fix the partition count to stop Spark from coalescing them.
    num_partitions = _TASKS_PER_CORE * get_parallelism(visits.sparkSession)

    def group_by_cell_and_salt(df: DataFrame, salt: Column) -> GroupedData:
        salted_df = df.join(salt_counts, "cell").withColumn("lane", salt).drop("lanes")
        # Re-alias the columns, or Spark treats the two sides' shared lineage as an ambiguous self-join.
        return (
            salted_df.toDF(*salted_df.columns)
            .repartition(num_partitions, "cell", "lane")
            .groupBy("cell", "lane")
        )

    def search_group(query_table: pa.Table, target_table: pa.Table) -> pa.Table:
        distances = np.zeros((query_table.num_rows, 0))
        ids = np.zeros((query_table.num_rows, 0), np.int64)
        if query_table.num_rows and target_table.num_rows:
            points = to_matrix(query_table["point"]), to_matrix(target_table["point"])
            limits = query_table["radius"].to_numpy(), query_table["reach"].to_numpy()
            distances, ids = find_nearest_points(
                *points, target_table["id"].to_numpy(), k, metric, *limits
            )
        is_found = ids != NO_ID
        fields = {
            "rounded": metric.rounded(distances[is_found]),
            "id": ids[is_found],
            "distance": distances[is_found],
        }
        offsets = pa.array(np.append(0, is_found.sum(axis=1).cumsum()), pa.int32())
        neighbours = pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )
        return pa.table(
            {**{name: query_table[name] for name in kept}, "neighbours": neighbours}
        )

    grouped_queries = group_by_cell_and_salt(
        visits, pmod(xxhash64("query"), col("lanes"))
    )
    grouped_targets = group_by_cell_and_salt(
        targets, explode(sequence(lit(0), col("lanes") - 1))
    )
    schema = StructType(
        [*(visits.schema[name] for name in kept), *StructType.fromDDL(_NEIGHBOURS)]
    )
    return grouped_queries.cogroup(grouped_targets).applyInArrow(search_group, schema)
