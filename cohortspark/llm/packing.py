"""Pack tokenized documents into as few training sequences as possible, without splitting documents that fit in one.

The packing plan is computed from the histogram of piece lengths alone (:mod:`~cohortspark.llm.packing_plan`). Pieces of
equal length are interchangeable, so each is assigned a slot from its length and its row number within that length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    flatten,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cohortspark.llm.packing_plan import Configuration, plan_sequences
from cohortspark.llm.tiles import hash_bucket
from cohortspark.workspace import materialize, create_small_table

# A slot assigns pieces numbered [first, past) to consecutive sequences starting at ``sequence``, with ``each`` pieces
# per sequence beginning at ``offset``.
_SLOT_SCHEMA = (
    "length long, first long, past long, each long, sequence long, offset long"
)
_ROWS_PER_SALT = 1 << 16


def split_into_pieces(encoded_df: DataFrame, capacity: int, end_id: int) -> DataFrame:
    """Append ``end_id`` to each row's ``ids`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. Only documents longer than ``capacity`` are split,
    and every piece but the first is full. Null and empty arrays produce a single piece containing only ``end_id``.
    Memory use is linear in the array length. Null and duplicate doc_ids are passed through, other columns are dropped,
    and empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    terminated_ids = array_append(coalesce("ids", array()), end_id)
    n_tokens = size("ids").cast("long")

    def build_piece(
        piece_idx: Column, start: Column, end: Column, ids: Column
    ) -> Column:
        return struct(
            piece_idx.alias("piece"),
            start.alias("start"),
            (end - start).alias("length"),
            ids.alias("ids"),
        )

    def slice_piece(piece_idx: Column) -> Column:
        end = (n_tokens - 1) % capacity + 1 + piece_idx * capacity
        start = greatest(end - capacity, lit(0))
        return build_piece(
            piece_idx, start, end, F.slice("ids", start + 1, end - start)
        )

    # Slice before exploding, otherwise every output row would carry the document's full ids array.
    slices = transform(
        sequence(lit(0), floor((n_tokens - 1) / capacity).cast("int")), slice_piece
    )
    pieces = when(n_tokens > capacity, slices).otherwise(
        array(build_piece(lit(0), lit(0), n_tokens, col("ids")))
    )
    return encoded_df.select("doc_id", terminated_ids.alias("ids")).select(
        "doc_id", inline(pieces)
    )


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Add or overwrite ``sequence_id`` and ``offset`` on a DataFrame with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Every row, including duplicates, gets its own
    position. Rows whose length is null or not between 1 and ``capacity`` get null in both columns. Pieces of equal
    length are assigned in an order determined by a hash of ``doc_id`` and ``piece``. Empty input gives empty output.
    """
    spark = pieces_df.sparkSession
    row_struct = struct(pieces_df.drop("sequence_id", "offset")["*"]).alias("row")
    length = (
        when(col("length").between(1, capacity), col("length"))
        .otherwise(0)
        .cast("long")
        .alias("length")
    )
    keyed_df = materialize(
        pieces_df.select(row_struct, length, xxhash64("doc_id", "piece").alias("key")),
        "pieces",
    )
    demand = np.zeros(capacity + 1, np.int64)
    for piece_length, count in keyed_df.groupBy("length").count().collect():
        demand[piece_length] = count

    # The plan is small enough to broadcast: it grows with the capacity, but only logarithmically with corpus size.
    plan = plan_sequences(np.where(np.arange(capacity + 1) > 0, demand, 0))
    slots_df = broadcast(create_small_table(spark, _generate_slots(plan), _SLOT_SCHEMA))
    numbered_df = _with_row_numbers(keyed_df, demand)
    join_condition = (
        (numbered_df.length == slots_df.length)
        & (col("number") >= col("first"))
        & (col("number") < slots_df.past)
    )
    index_in_slot = col("number") - col("first")
    return numbered_df.join(slots_df, join_condition, "left").select(
        "row.*",
        (slots_df.sequence + floor(index_in_slot / slots_df.each)).alias("sequence_id"),
        (col("offset") + index_in_slot % slots_df.each * slots_df.length).alias(
            "offset"
        ),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences_df = (
        packed_df.filter(isnotnull("sequence_id")).groupBy("sequence_id").agg(pieces)
    )
    columns = "sequence_id", flatten("pieces.ids"), "pieces.doc_id", "pieces.offset"
    return sequences_df.select(*columns).toDF(
        "sequence_id", "ids", "doc_ids", "offsets"
    )


def _generate_slots(plan: Counter[Configuration]) -> Iterator[tuple[int, ...]]:
    sequence_id, assigned = 0, Counter()
    for configuration, n_sequences in plan.items():
        offset = 0
        for length, count in configuration:
            yield length, assigned[length], assigned[
                length
            ] + n_sequences * count, count, sequence_id, offset
            assigned[length] += n_sequences * count
            offset += length * count
        sequence_id += n_sequences


def _with_row_numbers(df: DataFrame, demand: np.ndarray) -> DataFrame:
    """Number the rows of each length from 0, salting frequent lengths to avoid skew and offsetting by per-salt counts."""
    rows_per_salt = int(np.clip(demand.sum() // len(demand), 16, _ROWS_PER_SALT))
    salt_counts_df = create_small_table(
        df.sparkSession,
        enumerate((demand // rows_per_salt + 1).tolist()),
        "length long, lanes long",
    )
    salted_df = df.join(broadcast(salt_counts_df), "length").withColumn(
        "lane", hash_bucket(col("key"), col("lanes"))
    )
    salt_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    offsets_df = (
        salted_df.groupBy("length", "lane")
        .count()
        .select("length", "lane", salt_offset.alias("opening"))
    )
    index_in_salt = (
        row_number().over(Window.partitionBy("length", "lane").orderBy("key")) - 1
    )
    indexed_df = salted_df.withColumn("within", index_in_salt).join(
        offsets_df, ["length", "lane"]
    )
    return indexed_df.select(
        "row", "length", (col("opening") + col("within")).alias("number")
    )
