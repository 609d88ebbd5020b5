"""Connected components of an edge table, using only DataFrame operations.

Implements the alternating large-star/small-star algorithm (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014). The edge count never exceeds that of the input, and long chains converge in logarithmically many steps.
A node's neighbours are only ever aggregated to their minimum, so no task has to hold them in memory, and the edges of
hubs (high-degree nodes) are salted across all tasks when that minimum is joined back.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from cohortspark.operators.joins import merge
from cohortspark.operators.skew import get_hot_key_threshold
from cohortspark.workspace import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two columns of the same orderable type. Self-loops, duplicates and edges with a null end are ignored.
    """
    src, dst = col("one"), col("other")
    oriented_cols = greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    parent_edges = materialize(
        edges.toDF("one", "other").filter(src != dst).select(*oriented_cols).distinct(),
        "links",
    )
    while True:
        converged, has_hubs = _check_convergence_and_skew(parent_edges)
        if converged:
            return parent_edges.withColumnRenamed("parent", "root")
        parent_edges = materialize(
            _small_star_step(_large_star_step(parent_edges, has_hubs), has_hubs),
            "links",
        )


def with_roots(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node`` to the materialised ``df``, and materialise the result."""
    joined_df = merge(df, find_component_roots(edges), "node", salt_hot_keys=True)
    return materialize(joined_df.withColumn("root", coalesce("root", "node")), "rooted")


def with_component_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``, the smallest id among the rows that have the same ``root``."""
    component_ids = df.groupBy("root").agg(F.min(id_column).alias("component_id"))
    return merge(df, component_ids, "root", salt_hot_keys=True)


def _with_min_parent(edges: DataFrame, join_key: str, has_hubs: bool) -> DataFrame:
    """Add ``lowest``, the minimum parent of the node in each edge's ``join_key`` column, or null if it has none."""
    min_parents = edges.groupBy(col("node").alias(join_key)).agg(
        F.min("parent").alias("lowest")
    )
    return merge(
        edges, min_parents, join_key, match_nulls=False, salt_hot_keys=has_hubs
    )


def _large_star_step(edges: DataFrame, has_hubs: bool) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    with_grandparent = _with_min_parent(edges, "parent", has_hubs)
    return with_grandparent.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star_step(edges: DataFrame, has_hubs: bool) -> DataFrame:
    """Keep only each node's minimum parent, and reattach its other parents to that minimum."""
    if has_hubs:
        edges = materialize(edges, "links")
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return (
        _with_min_parent(edges, "node", has_hubs)
        .select(child, "lowest")
        .toDF("node", "parent")
        .distinct()
    )


def _check_convergence_and_skew(edges: DataFrame) -> tuple[bool, bool]:
    """Return whether every child node has exactly one edge, and whether any degree reaches the hot key threshold."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("degree")
    )
    is_internal = (col("is_child") == 1) & (col("degree") > 1)
    is_hub = col("degree") >= get_hot_key_threshold(edges)
    n_internal, n_hubs = degrees.agg(count_if(is_internal), count_if(is_hub)).first()
    return n_internal == 0, n_hubs > 0
