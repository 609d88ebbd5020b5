"""Group rare spelling variants under more frequent words at edit distance 1.

Candidates are found by neighbourhood generation over a reduced alphabet (Boytsov, "Indexing Methods for Approximate
Dictionary Searching", 2011). Letters are hashed to a small set of symbols, so all strings within one edit of a reduced
word can be enumerated for any script. These are joined to the reduced vocabulary, and the candidate pairs are verified
against the original words. One edit to a word is at most one edit to its reduced form, so there are no false negatives.

The join key is a polynomial hash of the reduced word, from which each neighbour's hash is derived in constant time.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    lit,
    log2,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    sequence,
    struct,
    translate,
    when,
    zeroifnull,
)

from cohortspark.llm.arrays import list_array, lengths_to_offsets
from cohortspark.llm.corpus import doc_id
from cohortspark.llm.tasks import Batches, Columns, iter_chunks, map_batches
from cohortspark.operators.joins import merge, prefilter_by_keys
from cohortspark.workspace import materialize

LATIN_LETTERS = r"A-Za-zÀ-ÿ"

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MIN_SYMBOLS, _MAX_SYMBOLS = 3, 32
# Target ratio of possible reduced words to actual words of each length, used to size the alphabet.
_SPARSENESS = 64
# At this word length and above, the minimum alphabet size is sufficient for any vocabulary size.
_LONG_WORD = 48
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
_CHUNK_BYTES = 1 << 17


def extract_words(documents: DataFrame, letters: str = LATIN_LETTERS) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of ``letters`` in the full text, with A-Z lowercased.

    Null and empty texts produce no rows. Duplicate input rows produce duplicate words, and other columns are dropped.
    """
    token = col("run")
    tokens = documents.select(
        doc_id(),
        explode(regexp_extract_all("text", lit(f"[{letters}]+"), 0)).alias("run"),
    )
    lowercased = when(octet_length(token) == F.length(token), lower(token))
    return tokens.select(
        "doc_id",
        lowercased.otherwise(translate(token, _CAPITALS, _CAPITALS.lower())).alias(
            "word"
        ),
    )


def group_variants(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5, min_ratio: int = 5
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and ``min_count`` occurrences (``n``).

    Two words are neighbours if they differ by one code point insertion, deletion or substitution, and ``n_near`` is
    the neighbour count. ``form`` is the most frequent neighbour, with ties broken by code point order, provided its
    count ``form_n`` is at least ``min_ratio`` times the word's count. Otherwise both are null. ``root`` is the
    canonical word reached by following ``form`` transitively.

    Null and empty words are excluded, word length is unlimited, other columns are ignored, and empty input produces
    empty output.
    """
    if min_ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variants, or following forms might never end"
        )
    words = materialize(
        _count_frequent_words(occurrences, max(min_length, 1), max(min_count, 1)),
        "words",
    )

    best_neighbour = F.min(
        struct((-col("near_n")).alias("minus_n"), "near_word", "near_id")
    ).alias("best")
    neighbour_stats = (
        find_near_pairs(words)
        .groupBy("word_id")
        .agg(F.count("*").alias("n_near"), best_neighbour)
    )
    form = when(-col("best.minus_n") >= min_ratio * col("n"), col("best"))
    forms = words.join(neighbour_stats.hint("merge"), "word_id", "left").select(
        "word_id",
        "word",
        form["near_word"].alias("form"),
        "n",
        zeroifnull("n_near").alias("n_near"),
        (-form["minus_n"]).alias("form_n"),
        coalesce(form["near_id"], "word_id").alias("root_id"),
        coalesce(form["near_word"], "word").alias("root"),
    )
    resolved = _resolve_roots(materialize(forms, "forms"), min_ratio)
    return resolved.select("word", "form", "root", "n", "n_near", "form_n")


def find_near_pairs(words: DataFrame) -> DataFrame:
    """Return all word pairs at edit distance 1, in both directions.

    ``words`` must be a materialized table of distinct ``word`` values with ``word_id`` and ``n``. The result has
    ``word_id`` and the neighbour's ``near_id``, ``near_word`` and ``near_n``.
    """
    alphabets = ReducedAlphabets.fit(words)
    word_keys = map_batches(
        words,
        alphabets.own_keys,
        "near_id long, near_word string, near_n long, key long",
    )
    reduced = materialize(word_keys, "reduced-words")
    key_lists = map_batches(
        words.select("word_id", "word"),
        alphabets.neighbour_keys,
        "word_id long, keys array<long>",
    )
    neighbours = key_lists.select("word_id", explode("keys").alias("key"))
    # Most generated neighbours are not in the vocabulary, so drop them with a Bloom filter before the shuffle.
    probes = materialize(prefilter_by_keys(neighbours, reduced, ["key"]), "probes")
    matches = merge(
        probes,
        reduced.hint("merge"),
        "key",
        "inner",
        match_nulls=False,
        salt_hot_keys=True,
    )
    candidates = matches.filter(col("word_id") != col("near_id")).join(
        words.hint("merge"), "word_id"
    )
    verified = candidates.filter(_is_one_edit_apart(col("word"), col("near_word")))
    return verified.select("word_id", "near_id", "near_word", "near_n")


@dataclass(frozen=True)
class ReducedAlphabets:
    """Reduced alphabet size for each word length. Affects the number of candidate pairs, but never the result."""

    symbols: Mapping[int, int]

    @classmethod
    def fit(cls, words: DataFrame) -> "ReducedAlphabets":
        length_counts = (
            words.filter(F.length("word") < _LONG_WORD)
            .groupBy(F.length("word"))
            .count()
            .collect()
        )
        target_sizes = {
            length: math.ceil((_SPARSENESS * count) ** (1 / length))
            for length, count in length_counts
        }
        return cls(
            {
                length: min(max(size, _MIN_SYMBOLS), _MAX_SYMBOLS)
                for length, size in target_sizes.items()
            }
        )

    def own_keys(self, batches: Batches) -> Iterator[Columns]:
        for rows, code_points in _group_by_length(batches):
            keys = _prefix_hashes(self._reduced(code_points, code_points.shape[1]))[
                :, -1
            ]
            yield rows["word_id"], rows["word"], rows["n"], keys.astype(np.int64)

    def neighbour_keys(self, batches: Batches) -> Iterator[Columns]:
        """For each word, yield the distinct keys of all reduced words within one edit, including its own key."""
        for rows, code_points in _group_by_length(batches):
            edit_keys = (
                self._deleted(code_points),
                self._replaced(code_points),
                self._inserted(code_points),
            )
            keys = np.sort(
                np.hstack(
                    [array.reshape(len(code_points), -1) for array in edit_keys]
                ).view(np.int64)
            )
            is_first = np.ones(keys.shape, bool)
            is_first[:, 1:] = keys[:, 1:] != keys[:, :-1]
            yield rows["word_id"], list_array(
                keys[is_first], lengths_to_offsets(is_first.sum(axis=1))
            )

    def _deleted(self, code_points: np.ndarray) -> np.ndarray:
        prefixes = _prefix_hashes(self._reduced(code_points, code_points.shape[1] - 1))
        return prefixes[:, :-1] + (prefixes[:, -1:] - prefixes[:, 1:]) * np.uint64(
            _INVERSE_BASE
        )

    def _replaced(self, code_points: np.ndarray) -> np.ndarray:
        length = code_points.shape[1]
        prefixes = _prefix_hashes(self._reduced(code_points, length))
        return (prefixes[:, -1:] - np.diff(prefixes))[:, :, None] + self._every_term(
            length
        )

    def _inserted(self, code_points: np.ndarray) -> np.ndarray:
        length = code_points.shape[1] + 1
        prefixes = _prefix_hashes(self._reduced(code_points, length))
        return (prefixes + (prefixes[:, -1:] - prefixes) * np.uint64(_BASE))[
            :, :, None
        ] + self._every_term(length)

    def _reduced(self, code_points: np.ndarray, length: int) -> np.ndarray:
        """Map code points to 1-based symbols in the reduced alphabet for words of the given ``length``."""
        return code_points % np.uint64(
            self.symbols.get(length, _MIN_SYMBOLS)
        ) + np.uint64(1)

    def _every_term(self, length: int) -> np.ndarray:
        """Return the polynomial hash term for each combination of position and symbol."""
        return np.outer(
            _hash_base_powers(length),
            np.arange(1, self.symbols.get(length, _MIN_SYMBOLS) + 1, dtype=np.uint64),
        )


def _count_frequent_words(
    occurrences: DataFrame, min_length: int, min_count: int
) -> DataFrame:
    """Count frequent words. Short words are set to null, since a filter would make Spark compute each word twice."""
    word = when(F.length("word") >= min_length, make_valid_utf8("word"))
    word_counts = (
        occurrences.select(word.alias("word"))
        .groupBy("word")
        .agg(F.count("word").alias("n"))
    )
    return word_counts.filter(col("n") >= min_count).withColumn(
        "word_id", monotonically_increasing_id()
    )


def _group_by_length(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of equal-length words, each with its matrix of code points."""
    for chunk in iter_chunks(batches, "word", _CHUNK_BYTES):
        lengths = pc.utf8_length(chunk["word"]).to_numpy()
        for length in np.unique(lengths):
            rows = chunk.filter(lengths == length)
            utf32_bytes = "".join(rows["word"].to_pylist()).encode("utf-32-le")
            yield rows, np.frombuffer(utf32_bytes, "<u4").reshape(
                len(rows), length
            ).astype(np.uint64)


def _hash_base_powers(count: int) -> np.ndarray:
    return np.cumprod(np.full(count, _BASE, np.uint64))


def _prefix_hashes(reduced: np.ndarray) -> np.ndarray:
    """Return the polynomial hash (mod 2**64) of every prefix of each row, starting with the empty prefix."""
    return np.pad(
        np.cumsum(reduced * _hash_base_powers(reduced.shape[1]), axis=1),
        ((0, 0), (1, 0)),
    )


def _is_one_edit_apart(left: Column, right: Column) -> Column:
    """Check whether two distinct words are at edit distance 1.

    Finds the common prefix by binary search, because ``levenshtein`` is quadratic in word length.
    """
    max_length = greatest(F.length(left), F.length(right))

    def extend_prefix(prefix_length: Column, exponent: Column) -> Column:
        new_length = prefix_length + call_function("shiftleft", lit(1), exponent)
        return when(
            F.left(left, new_length) == F.left(right, new_length), new_length
        ).otherwise(prefix_length)

    def suffixes_match(prefix_length: Column) -> Column:
        suffix_length = max_length - prefix_length - 1
        return F.right(left, suffix_length) == F.right(right, suffix_length)

    exponents = sequence(log2(max_length).cast("int") + 1, lit(0), lit(-1))
    return (F.abs(F.length(left) - F.length(right)) <= 1) & aggregate(
        exponents, lit(0), extend_prefix, suffixes_match
    )


def _resolve_roots(forms: DataFrame, min_ratio: int) -> DataFrame:
    """Resolve each word's root by pointer jumping, doubling the number of hops on each pass.

    Counts grow by a factor of at least ``min_ratio`` per hop, which bounds the chain length.
    """
    min_n, max_n = (
        forms.filter(isnotnull("form")).agg(F.min("n"), F.max("form_n")).first()
    )
    hops = 1
    while max_n and min_n * min_ratio ** (hops + 1) <= max_n:
        parents = (
            forms.select("word_id", "root_id", "root")
            .toDF("root_id", "next_id", "root")
            .hint("merge")
        )
        joined = merge(
            forms.drop("root"),
            parents,
            "root_id",
            "inner",
            match_nulls=False,
            salt_hot_keys=True,
        )
        forms = materialize(
            joined.drop("root_id").withColumnRenamed("next_id", "root_id"), "forms"
        )
        hops = 2 * hops
    return forms
