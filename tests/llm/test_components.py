import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from cohortspark.llm.components import _with_min_parent, find_component_roots
from cohortspark.llm.tiles import SpanningForest
from cohortspark.operators.skew import HOT_KEY_THRESHOLD_CONFIG_KEY
from tests.llm.support import connected_components
from tests.support import collect_sorted, settings, table


def test_component_root_is_min_node_for_chains_stars_and_cycles(any_skew):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *((900, leaf) for leaf in range(100, 400)),
        (500, 501),
        (501, 502),
        (502, 500),
    ]
    degenerate_edges = [(7, 7), (None, 3), (600, None), (501, 500)]
    expected = connected_components({node for edge in edges for node in edge}, edges)
    actual = collect_sorted(
        find_component_roots(table("a long, b long", *edges, *degenerate_edges))
    )
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize(
    "ends",
    [("node", "parent"), ("parent", "node")],
    ids=["many parents", "many children"],
)
def test_hub_edges_are_split_across_partitions(spark, ends):
    cluster_config = {
        HOT_KEY_THRESHOLD_CONFIG_KEY: 2000,
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    edges = (
        spark.range(0, 30_000, numPartitions=16)
        .selectExpr("if(id % 3 = 0, -1, id)", "id + 1")
        .toDF(*ends)
    )
    with settings(cluster_config):
        joined = _with_min_parent(edges, ends[0], has_hubs=True)
        partition_stats = (
            joined.groupBy(spark_partition_id())
            .agg(count("*").alias("n"), F.max("lowest"))
            .collect()
        )
    assert (
        sum(row.n for row in partition_stats) == 30_000
        and max(row.n for row in partition_stats) < 5000
    )


def test_spanning_forest_matches_reference_components():
    rng = np.random.default_rng(0)
    nodes = np.arange(-300, 300, 3)
    edges = rng.choice(nodes, (150, 2))
    forest = SpanningForest(nodes[:120], nodes[80:])
    for batch in np.array_split(edges, 4):
        forest.link(*batch.T)
    assert dict(zip(nodes, forest.roots_of(nodes))) == connected_components(
        nodes, edges
    )
