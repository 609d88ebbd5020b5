"""A blocked Bloom filter over a table's keys, built and applied using only built-in Spark functions.

All bits for a key are in one 64-bit word, so testing a row takes one hash and one lookup. The words are grouped into
the rows of a small table, which is broadcast-joined to the data being scanned.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    broadcast,
    collect_list,
    expr,
    get,
    isnotnull,
    lit,
    sequence,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructField

from cohortspark.functions.names import Names, col, require_columns
from cohortspark.workspace import materialize, get_row_count

FILTER_BYTES_CONFIG_KEY = "spark.cohortspark.keyFilterBytes"
DEFAULT_FILTER_BYTES = 128 << 20

# Target and minimum bits per key, giving false positive rates of about 0.5% and 20% respectively.
_WANTED_BITS, _LEAST_BITS = 16, 4
_BITS_PER_KEY = 5
_BLOCK_WORDS = 64
_BLOCK_BYTES = 8 * _BLOCK_WORDS
_HASH = "_filter_hash"
_BLOCK = "_filter_block"
_WORDS = "_filter_words"


@dataclass(frozen=True)
class KeyFilter:
    """A null-safe Bloom filter with no false negatives and few false positives. All rows pass if ``blocks`` is None."""

    keys: Sequence[StructField]
    n_blocks: int
    blocks: DataFrame | None

    @classmethod
    def of(cls, keys_df: DataFrame, keys: Names) -> "KeyFilter":
        """Build a filter sized by the row count of ``keys_df``, which is read twice and so should be materialized.

        The size is capped at ``spark.cohortspark.keyFilterBytes``. If that is too small for a useful filter, nothing
        is built or broadcast, and the caller's exact join does all the filtering.
        """
        fields = [keys_df.schema[key] for key in require_columns(keys_df, keys)]
        n_keys = get_row_count(keys_df)
        max_blocks = (
            int(
                keys_df.sparkSession.conf.get(
                    FILTER_BYTES_CONFIG_KEY, str(DEFAULT_FILTER_BYTES)
                )
            )
            // _BLOCK_BYTES
        )
        n_blocks = min(
            max(1, math.ceil(n_keys * _WANTED_BITS / 8 / _BLOCK_BYTES)), max_blocks
        )
        if not n_blocks or n_blocks * _BLOCK_BYTES * 8 < n_keys * _LEAST_BITS:
            return cls(fields, 0, None)
        block, word, bitmask = _compute_bit_address(n_blocks)
        word_indices = sequence(lit(0), lit(_BLOCK_WORDS - 1))
        blocks = (
            _add_key_hash(keys_df, fields)
            .groupBy(block.alias(_BLOCK), word.alias("word"))
            .agg(bit_or(bitmask).alias("bits"))
            .groupBy(_BLOCK)
            .agg(
                collect_list("word").alias("words"), collect_list("bits").alias("bits")
            )
            .select(_BLOCK, transform(word_indices, _get_word_bits).alias(_WORDS))
        )
        return cls(fields, n_blocks, blocks)

    @property
    def n_bytes(self) -> int:
        return self.n_blocks * _BLOCK_BYTES

    def stored(self) -> "KeyFilter":
        """Return the filter materialized for reuse across jobs."""
        return (
            self
            if self.blocks is None
            else replace(self, blocks=materialize(self.blocks, "key-filter"))
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass the filter, without a shuffle. Key column names must match the filter's."""
        return df if self.blocks is None else self._joined(df, "left_semi")

    def marked(self, df: DataFrame, output: str) -> DataFrame:
        """Add a boolean column indicating whether each row passes the filter."""
        if self.blocks is None:
            return df.withColumn(output, lit(True))
        return (
            self._joined(df, "left")
            .withColumn(output, isnotnull(_BLOCK))
            .drop(_BLOCK, _WORDS)
        )

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        block, word, bitmask = _compute_bit_address(self.n_blocks)
        might_contain = (block == F.col(_BLOCK)) & get(_WORDS, word).bitwiseAND(
            bitmask
        ).eqNullSafe(bitmask)
        return (
            _add_key_hash(df, self.keys)
            .join(broadcast(self.blocks), might_contain, how)
            .drop(_HASH)
        )


def _add_key_hash(df: DataFrame, keys: Sequence[StructField]) -> DataFrame:
    return df.withColumn(
        _HASH, xxhash64(*[col(key.name).try_cast(key.dataType) for key in keys])
    )


def _compute_bit_address(n_blocks: int) -> tuple[Column, Column, Column]:
    """Derive a key's block index, word index and bitmask from disjoint bit ranges of its hash."""
    *bit_positions, word = (
        f"int(shiftrightunsigned({_HASH}, {6 * i}) & 63)"
        for i in range(_BITS_PER_KEY + 1)
    )
    block = f"shiftrightunsigned({_HASH}, {6 * (_BITS_PER_KEY + 1)}) % {n_blocks}"
    return (
        expr(block),
        expr(word),
        expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions)),
    )


def _get_word_bits(word: Column) -> Column:
    return zeroifnull(get("bits", (array_position("words", word) - 1).cast("int")))
