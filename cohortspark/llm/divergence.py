"""Auditing the divergence between the term distributions of each language's sources, in exact integer arithmetic.

Within a group (one source in one language), all terms with the same count have the same share. The divergence of two
groups therefore depends only on their contingency table: how many terms have count c in one and d in the other. The
term ids for each group and count are stored as a bitset, and a joint cell is the popcount of the AND of two bitsets.
The zero-count cells, which hold most terms, are derived from the marginals.

Bitsets are stored sparsely as their non-zero 64-bit words, so the ANDs are a join on the word index. Term ids are
assigned in frequency order, so a group has few distinct counts within each word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cohortspark.llm.arrays import binary_array, to_bytes_and_offsets
from cohortspark.llm.corpus import text_bytes
from cohortspark.llm.tasks import Batches, Columns, iter_chunks, map_batches
from cohortspark.session import get_parallelism
from cohortspark.workspace import prepare_lookup_table, materialize

# Shares are in parts per billion. A divergence is at most about the square of this scale, so it fits in 64 bits.
SHARE_SCALE = 10**9

_GROUP = ["lang", "source"]
_IS_LETTER = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(256)])
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_CHUNK_BYTES = 8 << 20
_LANE_SOURCES = 64


def audit_sources(
    documents: DataFrame,
    min_documents: int = 3,
    smoothing: int = 1,
    top_terms: int = 200,
) -> DataFrame:
    """Return two rankings of ``item`` by ``value`` for each ``lang`` and ``source``, distinguished by ``part``.

    Part ``pair`` is :meth:`SourceProfiles.pair_divergences` and part ``term`` is :meth:`SourceProfiles.marked_terms`.
    ``rank`` starts at 1 in descending order of value, with ties broken by item in UTF-8 order. See
    :meth:`SourceProfiles.fit` for how nulls, duplicates and other edge cases are handled.
    """
    profiles = SourceProfiles.fit(documents, min_documents, smoothing)
    pairs = profiles.pair_divergences().withColumn("part", lit("pair"))
    terms = profiles.marked_terms(top_terms).withColumn("part", lit("term"))
    return pairs.unionByName(terms).select(*_GROUP, "part", "item", "value", "rank")


@dataclass(frozen=True)
class SourceProfiles:
    """Term frequencies of each group over its language's vocabulary.

    Given a vocabulary of V terms that occur N times in total in a group, a term's share in that group is
    ``1 + floor(SHARE_SCALE * (count + smoothing) / (N + smoothing * V))``. The divergence of share p from share q is
    ``floor((p - q)^2 / q)``.
    """

    smoothing: int
    # One row per group and vocabulary term it uses: ``term``, ``term_id``, ``count`` and the language's ``lang_count``.
    uses: DataFrame
    # One row per group, ``count`` and ``word``: ``bits`` is the bitmask of the 64 term ids starting at ``64 * word``.
    bitsets: DataFrame
    # One row per group: its ``mass`` N + smoothing * V, and its language's ``lang_mass``, ``n_terms`` and ``lanes``.
    groups: DataFrame

    @classmethod
    def fit(
        cls, documents: DataFrame, min_documents: int = 3, smoothing: int = 1
    ) -> "SourceProfiles":
        """Count terms over the full texts, keeping those found in at least ``min_documents`` rows of a language.

        Terms are runs of ASCII letters and non-ASCII characters; only A to Z are lowercased. A null ``text``, ``lang``
        or ``source`` is treated as an empty string, and groups without terms are retained. Duplicate rows count as
        separate documents, other columns are ignored, and empty input produces no groups.
        """
        if smoothing < 1:
            raise ValueError("The smoothing is a whole number from 1 on")
        group_cols = [
            coalesce(col(name).cast("string"), lit("")).alias(name) for name in _GROUP
        ]
        term_counts = materialize(
            _aggregate_term_counts(documents.select(*group_cols, text_bytes())),
            "term-counts",
        )
        vocabulary = materialize(
            _build_vocabulary(term_counts, min_documents), "kept-terms"
        )
        group_terms = materialize(
            term_counts.drop("n_documents").join(
                vocabulary.hint("merge"), ["lang", "term"]
            ),
            "term-uses",
        )
        term_bit = call_function(
            "shiftleft", lit(1).cast("long"), (col("term_id") % 64).cast("int")
        )
        grouped = group_terms.groupBy(
            *_GROUP, "count", shiftright("term_id", 6).alias("word")
        )
        bitsets = materialize(grouped.agg(bit_or(term_bit).alias("bits")), "bitsets")
        return cls(
            smoothing,
            group_terms,
            bitsets,
            prepare_lookup_table(
                _compute_group_stats(
                    documents.select(*group_cols), group_terms, vocabulary, smoothing
                )
            ),
        )

    def pair_divergences(self) -> DataFrame:
        """Return each group's divergence from every other source in its language, summed over the vocabulary.

        The sum starts from a baseline in which every term has a zero count in both groups. Marginal corrections then
        account for the terms each group uses, and joint corrections for the terms that both groups use.
        """
        p, p0, q, q0 = (
            col(name)
            for name in ("share", "zero_share", "other_share", "other_zero_share")
        )
        bitset_shares = self._with_shares(self.bitsets)
        bitset_sizes = self.bitsets.groupBy(*_GROUP, "count").agg(
            F.sum(bit_count("bits")).alias("size")
        )
        groups = self.groups.withColumn("zero_share", self._share(lit(0), "mass"))

        def build_row(source_col: str, item_col: str, value: Column) -> Column:
            return struct(
                col(source_col).alias("source"),
                col(item_col).alias("item"),
                value.alias("value"),
            )

        baseline_rows = [
            build_row(
                "source", "other_source", col("n_terms") * _chi_square_term(p0, q0)
            )
        ]
        marginal_rows = [
            build_row(
                "source",
                "other_source",
                col("size") * (_chi_square_term(p, q0) - _chi_square_term(p0, q0)),
            ),
            build_row(
                "other_source",
                "source",
                col("size") * (_chi_square_term(q0, p) - _chi_square_term(q0, p0)),
            ),
        ]
        n_shared = bit_count(col("bits").bitwiseAND(col("other_bits")))
        correction = (
            _chi_square_term(p, q)
            - _chi_square_term(p, q0)
            - _chi_square_term(p0, q)
            + _chi_square_term(p0, q0)
        )
        joint_rows = [build_row("source", "other_source", n_shared * correction)]
        contributions = [
            (_join_other_groups(groups, groups), baseline_rows),
            (
                _join_other_groups(self._with_shares(bitset_sizes), groups),
                marginal_rows,
            ),
            (
                _join_other_groups(bitset_shares, bitset_shares, "word").filter(
                    n_shared > 0
                ),
                joint_rows,
            ),
        ]
        baseline_df, marginal_df, joint_df = (
            pairs.select("lang", inline(array(*rows))) for pairs, rows in contributions
        )
        return _rank_within_groups(
            baseline_df.union(marginal_df)
            .union(joint_df)
            .groupBy(*_GROUP, "item")
            .agg(F.sum("value").alias("value"))
        )

    def marked_terms(self, top_n: int) -> DataFrame:
        """Return each group's ``top_n`` most divergent terms among those overrepresented relative to its language."""
        share = col("share")
        lang_share = self._share(col("lang_count"), "lang_mass")
        overrepresented_df = self._with_shares(self.uses).filter(share > lang_share)
        scored_df = overrepresented_df.select(
            *_GROUP,
            col("term").alias("item"),
            _chi_square_term(share, lang_share).alias("value"),
        )
        return _rank_within_groups(scored_df).filter(col("rank") <= top_n)

    def _with_shares(self, df: DataFrame) -> DataFrame:
        shares = {
            "share": self._share(col("count"), "mass"),
            "zero_share": self._share(lit(0), "mass"),
        }
        return df.join(self.groups, _GROUP).withColumns(shares)

    def _share(self, count: Column, mass_col: str) -> Column:
        """Compute the smoothed share. Decimals are slow, so they are used only if the scaled count overflows 64 bits."""
        smoothed = count.cast("long") + self.smoothing
        divisor = greatest(mass_col, lit(1))
        fast_path = when(
            smoothed < (1 << 63) // SHARE_SCALE,
            _integer_divide(smoothed * SHARE_SCALE, divisor),
        )
        return 1 + fast_path.otherwise(
            _integer_divide(smoothed.cast("decimal(19,0)") * SHARE_SCALE, divisor)
        )


def _aggregate_term_counts(documents: DataFrame) -> DataFrame:
    partial_counts = map_batches(
        documents,
        _count_terms,
        "lang string, source string, term binary, count long, n_documents long",
    )
    totals = [F.sum(name).alias(name) for name in ("count", "n_documents")]
    return partial_counts.groupBy(
        *_GROUP, col("term").cast("string").alias("term")
    ).agg(*totals)


def _count_terms(batches: Batches) -> Iterator[Columns]:
    """Pre-aggregate each chunk of texts to one row per group and term, so frequent terms are not emitted repeatedly."""
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        terms, row_indices = _split_terms(chunk["text"])
        if not len(terms):
            continue
        dict_encoded = pc.dictionary_encode(terms)
        packed_keys, counts = np.unique(
            row_indices << 32 | dict_encoded.indices.to_numpy(), return_counts=True
        )
        lang_codes, source_codes = (
            pc.dictionary_encode(chunk[name]).indices.to_numpy().astype(np.int64)
            for name in _GROUP
        )
        _, first_rows, group_ids = np.unique(
            lang_codes << 32 | source_codes, return_index=True, return_inverse=True
        )
        by_document = pa.table(
            {
                "cell": first_rows[group_ids][packed_keys >> 32] << 32
                | packed_keys & 0xFFFFFFFF,
                "n": counts,
            }
        )
        by_group = by_document.group_by("cell", use_threads=False).aggregate(
            [("n", "sum"), ("n", "count")]
        )
        packed_keys, counts, n_documents = (
            by_group[name].to_numpy() for name in ("cell", "n_sum", "n_count")
        )
        group_cols = [chunk[name].take(packed_keys >> 32) for name in _GROUP]
        yield *group_cols, dict_encoded.dictionary.take(
            packed_keys & 0xFFFFFFFF
        ), counts, n_documents


def _split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split the texts into terms, returning the terms and the row index of each."""
    data, offsets = to_bytes_and_offsets(texts)
    is_letter = _IS_LETTER[data]
    follows_letter = np.append(False, is_letter)
    follows_letter[offsets] = False
    is_term_start = is_letter & ~follows_letter[:-1]
    term_bytes = _LOWER_CASE[data[is_letter]]
    terms = binary_array(
        term_bytes, np.append(np.flatnonzero(is_term_start[is_letter]), len(term_bytes))
    )
    return terms, np.repeat(
        np.arange(len(texts)),
        np.diff(np.searchsorted(np.flatnonzero(is_term_start), offsets)),
    )


def _build_vocabulary(term_counts: DataFrame, min_documents: int) -> DataFrame:
    """Filter terms by document frequency and assign ids per partition, since gaps between ids cost nothing."""
    return (
        term_counts.groupBy("lang", "term")
        .agg(
            F.sum("count").alias("lang_count"),
            F.sum("n_documents").alias("n_documents"),
        )
        .filter(col("n_documents") >= min_documents)
        .sortWithinPartitions("lang", "lang_count", "term")
        .select(
            "lang", "term", "lang_count", monotonically_increasing_id().alias("term_id")
        )
    )


def _compute_group_stats(
    names: DataFrame, group_terms: DataFrame, kept: DataFrame, smoothing: int
) -> DataFrame:
    counts = group_terms.select(*_GROUP, "count").unionByName(
        names.withColumn("count", lit(0))
    )
    vocabulary_sizes = kept.groupBy("lang").agg(F.count("*").alias("n_terms"))
    lang_window = Window.partitionBy("lang")
    n_terms = zeroifnull("n_terms")
    return (
        counts.groupBy(*_GROUP)
        .agg(F.sum("count").alias("total"))
        .join(vocabulary_sizes, "lang", "left")
        .select(
            *_GROUP,
            n_terms.alias("n_terms"),
            (col("total") + smoothing * n_terms).alias("mass"),
            (F.sum("total").over(lang_window) + smoothing * n_terms).alias("lang_mass"),
            ceil(F.count("*").over(lang_window) / _LANE_SOURCES).alias("lanes"),
        )
    )


def _join_other_groups(
    left: DataFrame, right: DataFrame, *extra_keys: str
) -> DataFrame:
    """Join each group's rows to those of the language's other groups, whose non-key columns get an ``other_`` prefix.

    Languages with many sources are salted on ``lane``. The join is compute-heavy despite its small input, so the
    partition count is fixed to prevent coalescing.
    """
    join_keys = ["lang", *extra_keys, "lane"]
    n_partitions = get_parallelism(left.sparkSession)
    salted_df = left.withColumn("lane", pmod(xxhash64("source"), col("lanes")))
    replicated_df = right.withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )
    replicated_df = replicated_df.toDF(
        *[
            name if name in join_keys else f"other_{name}"
            for name in replicated_df.columns
        ]
    )
    joined_df = salted_df.repartition(n_partitions, *join_keys).join(
        replicated_df.repartition(n_partitions, *join_keys).hint("merge"), join_keys
    )
    return joined_df.filter(col("source") != col("other_source"))


def _rank_within_groups(values: DataFrame) -> DataFrame:
    return values.withColumn(
        "rank",
        row_number().over(Window.partitionBy(*_GROUP).orderBy(desc("value"), "item")),
    )


def _chi_square_term(share: Column, expected_share: Column) -> Column:
    return _integer_divide(
        (share - expected_share) * (share - expected_share), expected_share
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
