"""Near-duplicate detection for embeddings using collision counting over sorted random projections.

The projected distance between two unit vectors is their Euclidean distance times a standard normal variable. A pair
collides on a projection if one vector falls in a window centred on the other (Huang et al., "Query-Aware
Locality-Sensitive Hashing", 2015). Similar pairs collide on most projections and dissimilar pairs on few, so cosine
similarity is only computed for pairs that reach a minimum collision count, calibrated to the target recall.

Exact duplicates are collapsed first, and the remaining vectors are compared in blocks (tiles). Each comparison emits
link counts and a spanning forest, never the pairs themselves. Random-hyperplane LSH
(:mod:`~cohortspark.llm.projection_cuts`) buckets the vectors, both to form the tiles and within them, and collisions
are only counted within a bucket. The calibration accounts for this bucketing, so the recall holds at any data size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat_ws,
    count,
    exists,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cohortspark.batches import to_matrix
from cohortspark.llm.components import with_component_ids, with_roots
from cohortspark.llm.corpus import hash_to_unit_interval
from cohortspark.llm.projection_cuts import SAMPLE_ROWS, Cuts, Placement
from cohortspark.llm.tasks import Batches, Columns, map_batches, map_groups
from cohortspark.llm.tiles import SpanningForest, with_tiles
from cohortspark.llm.vectors import is_finite_vector
from cohortspark.operators.joins import merge
from cohortspark.session import get_parallelism
from cohortspark.workspace import prepare_lookup_table, materialize

Pairs = tuple[np.ndarray, np.ndarray]

_CELL_KEYS = ["label", "division", "cell"]
# Window half-width, as a multiple of the distance between two vectors at the similarity threshold.
_WINDOW_WIDTH = 1.5
# Number of pairs processed per batch, sized to fit in the CPU cache.
_PAIRS_PER_STEP = 1 << 15
# Cost of assigning a vector to a bucket within a task, relative to counting collisions for one pair.
_PLACEMENT_COST_IN_PAIRS = 64
_TILE_COMPONENTS = 1 << 22
# Bucket ids use one bit per hyperplane and must fit in a 32-bit integer.
_MAX_CUTS = 30
_MAX_BROADCAST_CENTRES = 1024
# Separate seeds keep the random projections of the three stages independent.
_FOR_COUNTING, _FOR_TILES, _WITHIN_TILES = range(3)


@dataclass(frozen=True)
class QueryWindows:
    """Per-projection index of each vector's rank and the start rank and width of each query's window."""

    ranks: np.ndarray
    firsts: np.ndarray
    widths: np.ndarray
    needed: int

    def colliding(
        self, query_idx: np.ndarray, vector_idx: np.ndarray
    ) -> Iterator[Pairs]:
        """Yield the index pairs that collide on at least ``needed`` projections, one batch of queries at a time."""
        ranks = self.ranks.take(vector_idx, axis=1)[:, None]
        batch_size = max(_PAIRS_PER_STEP // len(vector_idx), 1)
        for start in range(0, len(query_idx), batch_size):
            batch = query_idx[start : start + batch_size]
            # Ranks are unsigned, so a rank before the window wraps around to a large value.
            in_window = (
                ranks - self.firsts.take(batch, axis=1)[..., None]
                < self.widths.take(batch, axis=1)[..., None]
            )
            collisions = in_window.view(np.uint8).sum(axis=0, dtype=np.uint8)
            rows, columns = np.divmod(
                np.flatnonzero(collisions >= self.needed), len(vector_idx)
            )
            if len(rows):
                yield batch[rows], vector_idx[columns]


@dataclass(frozen=True)
class CollisionSearch:
    """LSH search that finds a pair at cosine similarity ``threshold`` with probability at least ``recall``.

    More similar pairs are found with higher probability. ``lines`` is the number of projections; increasing it reduces
    false-positive candidates. Tiles are capped at roughly ``tile_rows`` vectors, or fewer if they would otherwise
    exceed about four million vector components.
    """

    threshold: float
    recall: float = 0.999999
    lines: int = 32
    tile_rows: int = 32_768
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1 and 0 < self.recall < 1 and 0 < self.lines < 256
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and lines be from 1 to 255"
            )

    @property
    def reach(self) -> float:
        """The search radius: the Euclidean distance between two unit vectors at the similarity threshold."""
        return math.sqrt(2 - 2 * self.threshold)

    def collisions_needed(self) -> int:
        """Return the highest collision cutoff that uses at most half the false-negative budget, ``1 - recall``."""
        p = math.erf(_WINDOW_WIDTH / math.sqrt(2))
        n = self.lines
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(
            miss_prob <= (1 - self.recall) / 2 for miss_prob in accumulate(binomial_pmf)
        )

    def cuts(self, stage: int) -> Cuts:
        """Return the hyperplane LSH for one of the two bucketing stages, each using 1/4 of the false-negative budget."""
        return Cuts(self.reach, (1 - self.recall) / 4, (self.seed, stage))

    def windows(self, queries: np.ndarray, unit_vectors: np.ndarray) -> QueryWindows:
        directions = np.random.default_rng([self.seed, _FOR_COUNTING]).normal(
            size=(self.lines, unit_vectors.shape[1])
        )
        points, centres, half_width = (
            directions @ unit_vectors.T,
            directions @ queries.T,
            _WINDOW_WIDTH * self.reach,
        )
        order = np.argsort(points, axis=1)
        rank_type = np.min_scalar_type(len(unit_vectors))
        ranks, points = np.argsort(order, axis=1).astype(rank_type), np.take_along_axis(
            points, order, 1
        )
        starts = np.array(
            [np.searchsorted(*args) for args in zip(points, centres - half_width)],
            rank_type,
        )
        widths = (
            np.array(
                [np.searchsorted(*args) for args in zip(points, centres + half_width)],
                rank_type,
            )
            - starts
        )
        return QueryWindows(ranks, starts, widths, self.collisions_needed())

    def place(self, vectors: np.ndarray, n_queries: int) -> Placement:
        """Assign buckets to ``vectors``, which holds ``n_queries`` queries followed by the vectors to search."""
        scan_cost = min(n_queries, len(vectors) - n_queries) / _PLACEMENT_COST_IN_PAIRS
        sample = vectors[:: math.ceil(len(vectors) / SAMPLE_ROWS)]
        return (
            self.cuts(_WITHIN_TILES)
            .fitted(sample, scan_cost, int(scan_cost / 2).bit_length())
            .place(vectors)
        )

    def close_pairs(
        self, queries: np.ndarray, unit_vectors: np.ndarray
    ) -> Iterator[Pairs]:
        """Yield the distinct (query, vector) index pairs that meet the collision cutoff and similarity threshold."""
        stacked = np.vstack([queries, unit_vectors])
        windows = self.windows(queries, unit_vectors)
        placement = self.place(stacked, len(queries))
        for table_idx, bucket_queries, bucket_vectors in placement.meetings(
            len(queries)
        ):
            for left_idx, right_idx in windows.colliding(
                bucket_queries, bucket_vectors - len(queries)
            ):
                is_match = (
                    _cosine_similarities(queries, unit_vectors, left_idx, right_idx)
                    >= self.threshold
                )
                left_idx, right_idx = placement.new_in(
                    table_idx, left_idx[is_match], right_idx[is_match] + len(queries)
                )
                if len(left_idx):
                    yield left_idx, right_idx - len(queries)


def find_near_duplicate_vectors(
    embeddings: DataFrame, search: CollisionSearch
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Takes ``vec_id``, ``embedding`` and ``label``, and returns ``vec_id``, ``n_links``, ``component_id`` and ``kept``
    for every input row. Two rows are linked if they have the same label and their double-precision cosine similarity
    meets the search threshold. ``component_id`` is the smallest vec_id in the component, and rows with that id are
    marked as kept.

    A row has no links if its label or vector is null, or if the vector is empty, all zeros or contains a null or
    non-finite value. Vectors of different dimensions are never linked. Duplicate rows link to each other. The component
    id is null only if all ids in the component are null. Other columns are dropped, and empty input gives empty output.
    """
    is_valid = (
        isnotnull("label")
        & is_finite_vector("embedding")
        & exists("embedding", lambda value: value != 0)
    )
    label = concat_ws(":", size("embedding"), col("label").cast("string"))
    content_hash = struct(xxhash64(label, "embedding"), xxhash64("embedding", label))
    hashed_df = embeddings.select(
        col("vec_id").cast("long"), label, "embedding", when(is_valid, content_hash)
    )
    hashed_df = hashed_df.toDF("vec_id", "label", "vector", "content")
    vectors_df = materialize(
        hashed_df.withColumn("row", monotonically_increasing_id()), "vectors"
    )

    valid_df = vectors_df.filter(isnotnull("content"))
    deduped_df = valid_df.groupBy("content").agg(
        F.min("row").alias("node"), count("*").alias("copies")
    )
    nodes_df = materialize(
        deduped_df.join(
            vectors_df.select(col("row").alias("node"), "label", "vector"), "node"
        ),
        "nodes",
    )
    links_df = materialize(_find_links(nodes_df, search), "links")

    node_links_df = nodes_df.join(
        links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    degrees_df = node_links_df.select(
        "content", "node", (col("copies") - 1 + zeroifnull("links")).alias("n_links")
    )
    members_df = merge(
        valid_df.select("vec_id", "content"), degrees_df, "content", salt_hot_keys=True
    ).drop("content")
    invalid_df = vectors_df.filter(isnull("content")).select("vec_id", "row", lit(0))
    roots_df = with_roots(
        materialize(members_df.union(invalid_df), "members"),
        links_df.select("node", "root"),
    )
    is_kept = col("vec_id").eqNullSafe(col("component_id"))
    return with_component_ids(roots_df, "vec_id").select(
        "vec_id", "n_links", "component_id", is_kept.alias("kept")
    )


def _find_links(nodes_df: DataFrame, search: CollisionSearch) -> DataFrame:
    """Return the linked nodes of each tile pair, with their ``links`` count and spanning-forest ``root`` in that pair."""
    nodes_df = nodes_df.drop("content")
    dimension = F.max(size("vector"))
    tile_rows = least(lit(search.tile_rows), ceil(_TILE_COMPONENTS / dimension))
    sizes_df = nodes_df.groupBy("label").agg(
        count("*").alias("rows"), (count("*") / tile_rows).alias("tiles")
    )
    sample = nodes_df.join(
        prepare_lookup_table(sizes_df.filter(col("tiles") > 1)), "label"
    )
    sample = sample.filter(
        hash_to_unit_interval(col("vector"), lit(search.seed)) * col("rows")
        < SAMPLE_ROWS
    )
    plans_df = map_groups(
        sample.groupBy("label"),
        partial(_plan_cuts, search),
        "label string, depth int, centre array<double>",
    )
    plans_df = prepare_lookup_table(plans_df, _MAX_BROADCAST_CENTRES)

    single_bucket_df = nodes_df.join(plans_df, "label", "left_anti").select(
        *nodes_df.columns, array(lit(0)).alias("cells")
    )
    schema = nodes_df.select("*", lit(None).cast("array<int>").alias("cells")).schema
    bucketed_df = map_batches(
        nodes_df.join(plans_df, "label"),
        partial(_assign_cells, search, nodes_df.columns),
        schema,
    )
    exploded_df = bucketed_df.union(single_bucket_df).select(
        *nodes_df.columns, posexplode("cells").alias("division", "cell")
    )

    partner_tile = explode(sequence(lit(0), col("tiles") - 1))
    paired_df = with_tiles(exploded_df, _CELL_KEYS, tile_rows).withColumn(
        "partner", partner_tile
    )
    paired_df = paired_df.withColumns(
        {"first": least("tile", "partner"), "second": greatest("tile", "partner")}
    )
    pair_keys = [*_CELL_KEYS, "first", "second"]
    # Join the centres after repartitioning; joining them first would double the shuffle size.
    shuffled_df = paired_df.repartition(
        get_parallelism(nodes_df.sparkSession), *pair_keys
    ).join(plans_df, "label", "left")
    return map_groups(
        shuffled_df.groupBy(*pair_keys),
        partial(_compare_tiles, search),
        "node long, links long, root long",
    )


def _plan_cuts(search: CollisionSearch, sample: pa.Table) -> Iterator[Columns]:
    """Yield the LSH depth and centre that minimise a label's tile pairs per vector, or nothing if that depth is 0."""
    cuts = search.cuts(_FOR_TILES).fitted(
        _normalize_vectors(sample["vector"]), sample["tiles"][0].as_py(), _MAX_CUTS
    )
    if cuts.depth:
        yield [sample["label"][0].as_py()], [cuts.depth], [cuts.centre]


def _load_planned_cuts(
    search: CollisionSearch, rows: pa.Table | pa.RecordBatch
) -> Cuts:
    centre = rows["centre"][0].as_py()
    depth = rows["depth"][0].as_py()
    return replace(
        search.cuts(_FOR_TILES), centre=np.array(centre or 0.0), depth=depth or 0
    )


def _assign_cells(
    search: CollisionSearch, names: list[str], batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        for label in batch["label"].unique():
            rows = batch.filter(pc.equal(batch["label"], label))
            placement = _load_planned_cuts(search, rows).place(
                _normalize_vectors(rows["vector"])
            )
            yield *rows.select(names).columns, pa.ListArray.from_arrays(
                placement.starts, placement.cells
            )


def _compare_tiles(search: CollisionSearch, tiles: pa.Table) -> Iterator[Columns]:
    # Sort for determinism, so that a retried task samples the same vectors and fits the same hyperplanes.
    left, right = (
        tiles.filter(pc.equal(tiles["tile"], tiles[side])).sort_by("node")
        for side in ("first", "second")
    )
    if not (len(left) and len(right)):
        return
    table_idx, left_tile, right_tile = (
        tiles[name][0].as_py() for name in ("division", "first", "second")
    )
    rows = left if left_tile == right_tile else pa.concat_tables([left, right])
    nodes = rows["node"].to_numpy()
    copy_counts = rows["copies"].to_numpy()
    unit_vectors = _normalize_vectors(rows["vector"])
    placement = _load_planned_cuts(search, rows).place(unit_vectors)
    right_start = len(rows) - len(right)

    forest = SpanningForest(nodes, nodes)
    link_counts = np.zeros(len(rows), np.int64)
    for left_idx, right_idx in search.close_pairs(
        unit_vectors[: len(left)], unit_vectors[right_start:]
    ):
        is_ordered = left_idx < right_idx + right_start
        left_idx, right_idx = placement.new_in(
            table_idx, left_idx[is_ordered], right_idx[is_ordered] + right_start
        )
        np.add.at(link_counts, left_idx, copy_counts[right_idx])
        np.add.at(link_counts, right_idx, copy_counts[left_idx])
        forest.link(nodes[left_idx], nodes[right_idx])
    yield nodes[link_counts > 0], link_counts[link_counts > 0], forest.roots_of(
        nodes[link_counts > 0]
    )


def _cosine_similarities(
    queries: np.ndarray,
    unit_vectors: np.ndarray,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
) -> np.ndarray:
    (rows, row_inverse), (columns, column_inverse) = (
        np.unique(idx, return_inverse=True) for idx in (left_idx, right_idx)
    )
    return (queries[rows] @ unit_vectors[columns].T)[row_inverse, column_inverse]


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = to_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
