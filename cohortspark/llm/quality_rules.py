"""Quality rules that can be read: a fixed base rule, then a decision list learnt from labelled documents.

Measuring, learning and judging use built-in functions only. A text is measured within its own row, so it is never
shuffled, and the cost grows with its length times the logarithm of that.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cohortspark.functions.lookup import let_bind
from cohortspark.llm.corpus import doc_id
from cohortspark.llm.decision_list import Rule, SequentialCovering, first_matching_rule
from cohortspark.operators.joins import merge
from cohortspark.workspace import materialize

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
BASE_RULE = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
)
# The statistics that learnt rules test, each the quotient of two counts, or 0 if the second is.
STATISTICS = {
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
}

_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_CHAR_COUNT_PATTERNS = {
    "n_symbols": "[#*$%&|<>]",
    "n_exclamations": "!",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
}
_WINDOW_WORDS = 3
_POSITION_BITS = 31


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id``, the counts and the ``STATISTICS`` of every row's whole text, however long.

    Words are the runs between ASCII white space, and ``word_chars`` their code points. ``n_lines`` counts the lines
    with a word, and ``n_dup_lines`` those of them that equal an earlier one. ``n_repeat_words`` counts the words in
    windows of three that the text has twice or more. All are 0 for a null or empty text. Null and repeated doc_ids
    pass through, other columns are dropped, and an empty table stays empty.
    """
    return _select_with_statistics(documents, doc_id())


@dataclass(frozen=True)
class QualityRules:
    """The rules that reject a document, tried in order after the ``BASE_RULE``."""

    rules: tuple[Rule, ...]

    @classmethod
    def fit(
        cls,
        measured: DataFrame,
        labels: DataFrame,
        covering: SequentialCovering = SequentialCovering(),
    ) -> "QualityRules":
        """Learn from all rows of :func:`measure` that pass the base rule and that ``labels`` marks 0 (poor) or 1.

        Other and null values of ``quality`` are ignored, and so are null doc_ids. Repeated rows and labels count
        repeatedly. Ties between conditions go to the wider margin, so the layout of the rows does not matter. Unless
        there are examples of both classes, no rule is learnt.
        """
        quality = col("quality")
        votes = labels.groupBy(doc_id()).agg(
            count_if(quality == 0).alias("positives"),
            count_if(quality == 1).alias("negatives"),
        )
        passed = measured.filter(~expr(BASE_RULE)).select("doc_id", *STATISTICS)
        known = votes.filter(col("positives") + col("negatives") > 0).hint("merge")
        examples = merge(
            passed, known, "doc_id", "inner", match_nulls=False, salt_hot_keys=True
        )
        return cls(
            covering.learn(
                materialize(examples.withColumnRenamed("doc_id", "key"), "examples"),
                [*STATISTICS],
            )
        )

    def judge(self, measured: DataFrame) -> DataFrame:
        """Add ``base_failed``, ``kept`` and ``rejected_by``, the first rule that holds, to rows of :func:`measure`."""
        failed = expr(BASE_RULE)
        reason = when(failed, BASE_RULE).otherwise(first_matching_rule(self.rules))
        return measured.withColumns(
            {"base_failed": failed, "kept": reason.isNull(), "rejected_by": reason}
        )

    def keep_good(self, documents: DataFrame) -> DataFrame:
        """The rows, with all their columns and repeats, that no rule rejects. Null and empty texts go."""
        measured = _select_with_statistics(
            documents, struct(documents["*"]).alias("row")
        )
        return self.judge(measured).filter("kept").select("row.*")


def _select_with_statistics(documents: DataFrame, carried: Column) -> DataFrame:
    text = coalesce(col("text"), lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_CHAR_PATTERN))

    def counts(words: Column, filled: Column) -> Column:
        found = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            **{
                name: regexp_count(text, lit(pattern))
                for name, pattern in _CHAR_COUNT_PATTERNS.items()
            },
            "n_lines": size(filled),
            "n_dup_lines": size(filled) - size(array_distinct(filled)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in found.items()]
        )

    split = array(regexp_extract_all(text, lit(f"{_WORD_CHAR_PATTERN}+"), 0))
    # Counts that come out of a generator are not computed again for each condition that tests them.
    counted = inline(
        transform(
            split, lambda words: let_bind(lines, lambda filled: counts(words, filled))
        )
    )
    quotients = {
        name: col(part) / greatest(whole, lit(1))
        for name, (part, whole) in STATISTICS.items()
    }
    return documents.select(carried, counted).withColumns(quotients)


def _count_repeated_words(words: Column) -> Column:
    """Sorting numbers is cheap, so windows are sorted by hash first, and as text only where hashes meet."""

    def window(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(_WINDOW_WORDS)]

    def hashed(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*window(start)), _POSITION_BITS).bitwiseOR(start)

    def spelled(code: Column) -> Column:
        start = code.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("text"), start.alias("start")
        )

    first_words = F.slice(words, 1, greatest(size(words) - _WINDOW_WORDS + 1, lit(0)))
    suspects = _filter_duplicates(
        transform(first_words, hashed), lambda code: shiftright(code, _POSITION_BITS)
    )
    repeats = _filter_duplicates(
        transform(suspects, spelled), lambda suspect: suspect["text"]
    )
    covered = transform(
        repeats,
        lambda repeat: sequence(repeat["start"], repeat["start"] + _WINDOW_WORDS - 1),
    )
    return size(array_distinct(flatten(covered)))


def _filter_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items that share their ``key``, by which they must sort, with another one."""

    def beside_a_twin(ordered: Column) -> Column:
        def has_twin(item: Column, place: Column) -> Column:
            return key(item).isin(
                key(get(ordered, place - 1)), key(get(ordered, place + 1))
            )

        return F.filter(ordered, has_twin)

    return let_bind(sort_array(items), beside_a_twin)
