import random
import re
from collections import Counter

import pytest

from cohortspark.llm import queries
from cohortspark.llm.decision_list import (
    Condition,
    Rule,
    SequentialCovering,
    first_matching_rule,
)
from cohortspark.llm.quality_rules import (
    BASE_RULE,
    QualityRules,
    compute_text_statistics,
)
from tests.llm.support import documents, prose, read_rows, with_clashing_columns
from tests.support import data_dir, get_physical_plan, collect_sorted, table

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
EXAMPLES_SCHEMA = "key long, x double, y double, positives long, negatives long"


def reference_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_on_edge_case_texts(any_mode):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \t\n",
        "a",
        "a a",
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "x\n\n \nx\nx\r\n \nx",
        "😀 é <b>|",
    ]
    texts += [
        "".join(
            rng.choices(["a", "b", "#", " ", " ", "\n", "\v"], k=rng.randint(0, 200))
        )
        for _ in range(200)
    ]
    texts += [prose(1, 150_000), "one " * 100_000, "z" * 1_000_000]
    rows = [*enumerate(texts), (3, "a"), (None, "b c")]
    result = compute_text_statistics(documents(*rows)).select("doc_id", *COUNT_COLUMNS)
    assert Counter(map(tuple, result.collect())) == Counter(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )


def test_sequential_covering_learns_conjunction_and_second_rule_regardless_of_partitioning():
    rng = random.Random(1)
    points = [(rng.randrange(20) / 2, rng.randrange(20) / 2) for _ in range(1500)]
    labels = [(x > 6 and y <= 3) or y > 8.5 for x, y in points]
    examples = table(
        EXAMPLES_SCHEMA,
        *[
            (key, *points[key], int(is_bad), int(not is_bad))
            for key, is_bad in enumerate(labels)
        ],
    )
    rules = SequentialCovering().learn(examples, ["x", "y"])
    assert sorted(len(rule.conditions) for rule in rules) == [1, 2]
    assert [
        row[1]
        for row in collect_sorted(
            examples.select("key", first_matching_rule(rules).isNotNull())
        )
    ] == labels
    assert SequentialCovering().learn(examples.repartition(7), ["x", "y"]) == rules


def test_pruning_removes_conditions_that_only_fit_noise():
    rng = random.Random(2)
    rows = []
    for key in range(3000):
        x = rng.randrange(10)
        is_bad = (x >= 7) != (rng.random() < 0.08)
        rows.append((key, x, rng.random(), int(is_bad), int(not is_bad)))
    assert SequentialCovering().learn(table(EXAMPLES_SCHEMA, *rows), ["x", "y"]) == (
        Rule((Condition("x", True, 6.5),)),
    )


def test_first_matching_rule_is_reported_as_valid_sql():
    rules = [
        Rule((Condition("x", True, 1.5), Condition("y", False, 2e-05))),
        Rule((Condition("x", True, 0.5),)),
    ]
    df = table("x double, y double", (0, 0), (2, 0), (2, 1))
    assert [
        row[2] for row in collect_sorted(df.select("*", first_matching_rule(rules)))
    ] == [None, *map(str, rules)]
    assert collect_sorted(df.filter(str(rules[0]))) == [(2, 0)]


def test_learned_rules_preserve_columns_and_filter_without_udfs_or_shuffles(any_skew):
    # The low-quality documents are synthetic.
    texts = {doc_id: prose(doc_id, 80) for doc_id in range(60)}
    texts |= {
        doc_id: prose(doc_id, 80).replace(" ", "### ") for doc_id in range(60, 80)
    }
    labels = [(doc_id, int(doc_id < 60)) for doc_id in texts if doc_id % 4]
    labels_df = table(
        "doc_id long, quality int",
        *labels,
        labels[0],
        (None, 0),
        (4, None),
        (8, 7),
        (999, 0),
    )
    docs_df = documents(
        *texts.items(), *[(1, texts[1])] * 4, (None, texts[2]), (80, None), (81, "")
    )
    docs_df = with_clashing_columns(
        docs_df, ["n_words", "base_failed", "symbols_per_word", "positives"]
    )
    filtered_df = QualityRules.fit(
        compute_text_statistics(docs_df), labels_df
    ).keep_good(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        [*range(60), 1, 1, 1, 1, None]
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(filtered_df))


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)]])
def test_only_base_rule_applies_when_a_class_is_missing(labels):
    stats_df = compute_text_statistics(
        documents((1, prose(1, 60)), (2, prose(2, 49)), (3, "a b c d " * 20))
    )
    rules = QualityRules.fit(stats_df, table("doc_id long, quality int", *labels))
    verdicts = collect_sorted(
        rules.judge(stats_df).select("doc_id", "base_failed", "kept", "rejected_by")
    )
    assert verdicts == [
        (1, False, True, None),
        (2, True, False, BASE_RULE),
        (3, True, False, BASE_RULE),
    ]


def test_empty_input_returns_no_rules_or_rows():
    rules = QualityRules.fit(
        compute_text_statistics(documents()), table("doc_id long, quality int", (1, 0))
    )
    assert rules.rules == () and rules.keep_good(documents()).count() == 0


def test_query_has_exact_counts_and_high_recall_on_held_out_documents(spark):
    result = queries.rule_verdicts(spark, data_dir("sf0.01")).withColumn(
        "held_out", queries.is_held_out()
    )
    rows_by_id = {row.doc_id: row for row in result.collect()}
    expected = {
        row["doc_id"]: reference_counts(row["text"]) for row in read_rows("documents")
    }
    assert {
        doc_id: tuple(row[name] for name in COUNT_COLUMNS)
        for doc_id, row in rows_by_id.items()
    } == expected
    labelled_rows = [
        (rows_by_id[row["doc_id"]], row["quality"]) for row in read_rows("labels")
    ]
    held_out = [
        (row.kept, quality)
        for row, quality in labelled_rows
        if row.held_out and not row.base_failed
    ]
    for label in (0, 1):
        is_correct = [
            predicted == label for predicted, quality in held_out if quality == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0
