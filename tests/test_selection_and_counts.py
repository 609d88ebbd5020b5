import math
import random

import numpy as np
import pytest

from cohortspark.operators import counts, selection
from cohortspark.operators.percentiles import (
    approximate_percentiles,
    column_percentiles,
)
from tests.support import collect_sorted, table


def test_select_features_is_strict_by_default():
    df = table("a int, `b.c` int", (1, 2))
    assert selection.select_features(df, ["b.c", "x", "a"], strict=False).columns == [
        "b.c",
        "a",
    ]
    with pytest.raises(KeyError, match="'x'"):
        selection.select_features(df, ["b.c", "x"])


def test_only_null_and_nan_are_missing():
    df = table(
        "`a.b` double, t string",
        (math.inf, ""),
        (0.0, "nan"),
        (math.nan, "x"),
        (1.0, None),
    )
    assert collect_sorted(selection.drop_missing(df)) == [(0.0, "nan"), (math.inf, "")]
    assert selection.drop_missing(df, "a.b").count() == 3
    assert selection.keep_finite(df, "a.b").count() == 2


@pytest.mark.parametrize(
    ("text", "match_type", "expected"),
    [
        ("BMI", "startswith", "ab"),
        ("(kg/m2)", "endswith", "bc"),
        ("BMI", "full_match", "a"),
        ("B%", "startswith", ""),
    ],
)
def test_retrieve_values_matches_names_literally(text, match_type, expected):
    names = ["BMI", "BMI (kg/m2)", "bmi (kg/m2)", " BMI", None]
    readings_df = table("result_name string, result_value string", *zip(names, "abcde"))
    result_df = selection.retrieve_values(readings_df, text, match_type)
    assert result_df.columns == [text]
    assert collect_sorted(result_df) == list(zip(expected))


def test_retrieve_values_rejects_unknown_match_type():
    with pytest.raises(ValueError, match="match type"):
        selection.retrieve_values(
            table("result_name string, result_value string"), "BMI", "contains"
        )


def test_find_unique_ids_matches_by_prefix_or_exact_code():
    rows = [(1, "I509"), (1, "4280"), (2, "I25"), (None, "I50"), (3, "i50"), (4, "428")]
    diagnoses_df = table("id int, code string", *rows)
    assert collect_sorted(
        selection.find_unique_ids(diagnoses_df, ["I50", "428"], "code", "id", 3)
    ) == [(1,), (4,)]
    assert collect_sorted(
        selection.find_unique_ids(diagnoses_df, ["I50", "428"], "code", "id")
    ) == [(4,)]


def test_preview_numbers_rows_with_nulls_last():
    df = table("a int, b string", (None, "x"), (2, None), (2, "y"), (1, "z"))
    assert collect_sorted(selection.preview(df, ["a", "b"], 3)) == [
        (1, 1, "z"),
        (2, 2, "y"),
        (3, 2, None),
    ]
    assert selection.preview(df.limit(0), "a").count() == 0


def test_count_by_counts_non_missing_values_of_first_non_key_column():
    df = table(
        "k int, v double, w int",
        (1, 1.0, 1),
        (1, math.nan, 1),
        (2, None, 1),
        (None, 1.0, 1),
    )
    assert collect_sorted(counts.count_by(df, "k", "n")) == [(1, 1), (2, 0)]
    assert collect_sorted(counts.count_by(df, "k", "n", counted="w")) == [
        (1, 2),
        (2, 1),
    ]
    assert collect_sorted(counts.count_by(df.select("k"), "k", "n")) == [(1, 2), (2, 1)]


def test_class_counts_report_missing_values_separately():
    df = table("flag int, `a.b` string", (1, None), (1, None), (0, None), (None, None))
    assert collect_sorted(counts.class_counts(df, df.columns)) == [
        ("flag", "0", 1, 2, 1),
        ("flag", "1", 2, 2, 1),
    ]


def test_crosstab_includes_empty_cells_by_default():
    df = table("a string, b int", ("x", 1), ("x", 1), ("y", 2), ("z", None), (None, 3))
    assert collect_sorted(counts.crosstab(df, "a", "b")) == [
        ("x", 1, 2),
        ("x", 2, 0),
        ("y", 1, 0),
        ("y", 2, 1),
    ]
    assert collect_sorted(counts.crosstab(df, "a", "b", empty_cells=False)) == [
        ("x", 1, 2),
        ("y", 2, 1),
    ]
    assert collect_sorted(counts.crosstab(df.limit(0), "a", "b")) == []


def test_column_profile_reports_types_and_counts():
    df = table("`a.b` double, t string", (math.nan, "nan"), (1.0, ""), (1.0, None))
    assert collect_sorted(counts.column_profile(df, distinct=True)) == [
        ("a.b", 1, "double", 3, 2, 1),
        ("t", 2, "string", 3, 2, 2),
    ]


def test_percentiles_match_numpy(any_skew):
    rng = random.Random(0)
    rows = [
        (
            rng.gauss(0, 1),
            rng.choice([1, 1, 1, 2, 50]),
            None,
            7.0 if n == 0 else math.inf,
        )
        for n in range(501)
    ]
    df = table("smooth double, tied int, none double, single double", *rows)
    percentiles = [0, 0.1, 33.3, 50, 99, 100]
    actual = {
        (row.feature, row.percentile): row
        for row in column_percentiles(df, df.columns, percentiles).collect()
    }
    for pct in percentiles:
        assert actual["smooth", pct].percentile_value == pytest.approx(
            np.percentile([row[0] for row in rows], pct)
        )
        assert actual["tied", pct].percentile_value == pytest.approx(
            np.percentile([row[1] for row in rows], pct)
        )
        assert actual["none", pct][2:] == (0, None)
        assert actual["single", pct][2:] == (1, 7.0)


def test_approximate_percentiles_stay_within_rank_error_bound(spark):
    df = spark.range(200_000).selectExpr("id % 2 AS kind", "double(id div 2) AS x")
    estimates = approximate_percentiles(df, "x", "kind").collect()
    assert len(estimates) == 10
    for row in estimates:
        assert row.n_values == 100_000
        assert abs(row.estimate / row.n_values - row.percentile / 100) <= 0.0003


def test_rejects_out_of_range_percentiles():
    with pytest.raises(ValueError, match="between 0 and 100"):
        column_percentiles(table("x int"), "x", [101])
