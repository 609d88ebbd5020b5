import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from cohortspark.operators import neighbours
from cohortspark.operators.box_tree import Metric, find_nearest_points
from cohortspark.operators.neighbours import two_nearest
from cohortspark.quality import association, correlation, privacy
from cohortspark.quality.constraints import constraint_score
from cohortspark.quality.utility import training_utility
from cohortspark.queries import quality as queries
from cohortspark.sources.schemas import STUDY_RECORDS_SCHEMA
from cohortspark.streaming.records import RuleMonitorJob
from tests import brute_force
from tests.support import data_dir, collect_sorted, run_sql, table


def make_point_clouds(
    kind: str, n_queries: int, n_targets: int
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    size = n_queries + n_targets
    points = {
        "smooth": rng.normal(size=(size, 5)),
        "grid with ties": rng.integers(6, size=(size, 4)).astype(float),
        "indicators": np.hstack(
            [rng.normal(size=(size, 3)), 4 * np.eye(6)[rng.geometric(0.6, size) % 6]]
        ),
        "far from the origin": 1e9 * rng.integers(2, size=(size, 1))
        + rng.normal(size=(size, 3)) / 1000,
        "one third copies": rng.normal(size=(size, 3))
        * (rng.random((size, 1)) > 1 / 3),
    }[kind]
    points[:20] = points[-20:]
    return points[:n_queries], points[n_queries:]


POINT_CLOUD_KINDS = [
    "smooth",
    "grid with ties",
    "indicators",
    "far from the origin",
    "one third copies",
]


def search_single_cell(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
    no_limits = np.full(len(queries), np.inf), np.ones(len(queries))
    return find_nearest_points(
        queries, targets, np.arange(len(targets)), 2, Metric(), *no_limits
    )[0]


def search_on_spark(queries: np.ndarray, targets: np.ndarray, **options) -> np.ndarray:
    distances_df = two_nearest(
        table("id int, point array<double>", *enumerate(queries.tolist())),
        table("point array<double>", *zip(targets.tolist())),
        **options,
    )
    return np.array(collect_sorted(distances_df), dtype=float)[:, 1:]


@pytest.mark.parametrize("kind", POINT_CLOUD_KINDS)
def test_single_cell_search_matches_brute_force(kind):
    queries, targets = make_point_clouds(kind, 1200, 5000)
    actual = search_single_cell(queries, targets)
    np.testing.assert_allclose(
        actual, brute_force.two_nearest_distances(queries, targets), rtol=1e-12
    )


@pytest.mark.parametrize("kind", POINT_CLOUD_KINDS)
def test_multi_cell_search_matches_brute_force(kind):
    queries, targets = make_point_clouds(kind, 7000, 1500)
    actual = search_on_spark(queries, targets, cell_targets=100)
    np.testing.assert_allclose(
        actual, brute_force.two_nearest_distances(queries, targets), rtol=1e-12
    )


def test_search_is_exact_when_leaves_are_split_across_cells(monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_SAMPLED_COORDINATES", 1500)
    queries, targets = make_point_clouds("smooth", 500, 1500)
    actual = search_on_spark(queries, targets, cell_targets=100)
    np.testing.assert_allclose(
        actual, brute_force.two_nearest_distances(queries, targets), rtol=1e-12
    )


def test_approximate_search_returns_upper_bounds_and_keeps_other_queries_exact():
    queries, targets = make_point_clouds("smooth", 2000, 3000)
    actual = search_on_spark(
        queries, targets, is_rough=col("id") < 1000, cell_targets=800
    )
    exact = brute_force.two_nearest_distances(queries, targets)
    assert (actual >= exact * (1 - 1e-12)).all() and (actual > exact * 1.01).any()
    np.testing.assert_allclose(actual[1000:], exact[1000:], rtol=1e-12)


def test_search_returns_nulls_with_too_few_targets():
    query = np.array([[0.0, 0.0]])
    np.testing.assert_equal(
        search_on_spark(query, np.array([[3.0, 4.0]])), [[5, np.nan]]
    )
    np.testing.assert_equal(
        search_on_spark(query, np.empty((0, 2))), [[np.nan, np.nan]]
    )


def line(*values):
    return table("x double", *zip(values))


def test_nndr_score_matches_known_values():
    score_df = privacy.nndr_score(
        line(0, 2, None, math.nan), line(4, 5), line(0, 10, 30), [], [50, 0]
    )
    assert score_df.columns == ["score", "Percentile 0", "Percentile 50"]
    medians = {row.score: row["Percentile 50"] for row in score_df.collect()}
    assert medians == pytest.approx(
        {"NNDR train": 0.125, "NNDR holdout": 5 / 6, "NNDR ratio": 0.15}
    )


def test_undefined_ratio_propagates_null_in_exact_nndr_and_is_skipped_in_approximate_nndr():
    dfs = line(0, 8), line(4), line(0, 0, 10)
    assert collect_sorted(privacy.nndr(*dfs, [], [50])) == [(50, None, 1.0, None)]
    assert collect_sorted(privacy.approximate_nndr(*dfs, [], [50])) == [
        (50, 0.25, 1.0, 2, 1, 3)
    ]
    assert collect_sorted(privacy.nndr(line(), line(4), line(0, 12), [], [50])) == [
        (50, None, 0.5, None)
    ]
    assert collect_sorted(
        privacy.approximate_nndr(line(1), line(), line(0), [], [50])
    ) == [(50, None, None, 1, 0, 1)]


def test_approximate_nndr_is_close_to_exact(spark):
    input_dir = data_dir("sf0.01")
    exact = (
        run_sql(queries.DISTANCE_RATIOS_SQL, input_dir)
        .to_pandas()
        .set_index("percentile")
    )
    estimate = (
        queries.distance_ratio_estimates(spark, input_dir)
        .toPandas()
        .set_index("percentile")
    )
    assert ((estimate - exact)[["nndr_train", "nndr_holdout"]].abs() < 0.005).all(
        axis=None
    )


def test_multi_cell_approximate_nndr_is_within_one_percentile_of_exact(spark):
    rng = np.random.default_rng(0)
    train, holdout, synthetic = (
        rng.normal(size=(size, 6)) for size in (40_000, 20_000, 3000)
    )
    train[:3000] = synthetic + rng.normal(size=synthetic.shape) / 8
    dfs = [
        spark.createDataFrame(pd.DataFrame(points).add_prefix("x"))
        for points in (train, holdout, synthetic)
    ]
    estimate = privacy.approximate_nndr(
        *dfs, [], audited_records=5000, cell_targets=150
    ).toPandas()
    for split, points in {"train": train, "holdout": holdout}.items():
        scale = train.std(axis=0)
        nearest, second_nearest = search_single_cell(
            points / scale, synthetic / scale
        ).T
        low, high = (
            np.percentile(nearest / second_nearest, estimate.percentile + shift)
            for shift in (-1, 1)
        )
        assert estimate[f"nndr_{split}"].between(low - 0.02, high + 0.02).all()
        assert (
            estimate[f"nndr_{split}"].is_monotonic_increasing
            and (estimate[f"n_{split}"] == len(points)).all()
        )


def test_training_utility_is_null_for_single_class_source():
    real_df = table("x double, y int", (0.0, 0), (1.0, 0), (2.0, 1), (3.0, 1))
    result_df = training_utility(
        {"real": real_df, "lopsided": real_df.where("y = 0")}, real_df, "y"
    )
    assert collect_sorted(result_df) == [("lopsided", 2, 4, None), ("real", 4, 4, 1.0)]


def collect_correlations(df, discrete, drop_incomplete=True):
    pairs = correlation.compute_mixed_correlations(
        df, discrete, drop_incomplete
    ).collect()
    return {(row.feature_a, row.feature_b): row.correlation for row in pairs}


def test_correlations_match_known_values(any_mode):
    df = table(
        "`x.1` int, y double, flat double, a string, same string, cross string, one int",
        (1, 1.0, 0.1, "a", None, "x", 7),
        (2, 2.0, 0.1, "a", None, "y", 7),
        (2, 3.0, 0.1, "b", "null", "x", 7),
        (3, 4.0, 0.1, "b", "null", "y", 7),
        (9, math.nan, 5.0, "c", "left out", "z", 8),
    )
    actual = collect_correlations(df, ["a", "same", "cross", "one"])
    expected = {
        ("x.1", "y"): 0.9486833,
        ("y", "y"): 1,
        ("a", "same"): 1,
        ("a", "cross"): 0,
        ("a", "y"): 0.8,
        ("flat", "y"): None,
        ("one", "a"): None,
        ("a", "flat"): 0,
        ("one", "y"): 0,
    }
    assert {pair: actual[pair] for pair in expected} == pytest.approx(expected)
    assert len(actual) == 49 and all(actual[a, b] == actual[b, a] for a, b in actual)


def test_without_drop_incomplete_nan_nullifies_its_pairs_and_infinity_its_mixed_pairs():
    rows = [
        (1.0, -math.inf, 1.0, "a"),
        (2.0, 0.0, math.nan, "a"),
        (3.0, math.inf, 2.0, "b"),
        (4.0, math.inf, 3.0, "b"),
    ]
    df = table("x double, wild double, gappy double, kind string", *rows)
    actual = collect_correlations(df, "kind", drop_incomplete=False)
    expected = {
        ("x", "wild"): 0.9486833,
        ("x", "kind"): 0.8,
        ("wild", "kind"): None,
        ("kind", "kind"): 1,
    }
    assert {pair: actual[pair] for pair in expected} == pytest.approx(expected)
    assert {value for pair, value in actual.items() if "gappy" in pair} == {None}


def test_correlation_matrix_is_all_null_without_complete_rows():
    matrix_df = correlation.correlation_matrix(
        table("feature double, a string", (None, "a")), "a"
    )
    assert matrix_df.columns == ["feature__2", "feature", "a"]
    assert collect_sorted(matrix_df) == [("a", None, None), ("feature", None, None)]


def make_skewed_data(size: int) -> pd.DataFrame:
    rng = np.random.default_rng(0)
    base = rng.normal(size=size)
    columns = {
        "smooth": base,
        "tail": np.exp(3 * base + rng.normal(size=size)),
        "steps": np.round(-base / 2),
    }
    return pd.DataFrame(
        {
            **columns,
            "rare": (base > np.sort(base)[-4]) * base,
            "flat": np.full(size, 0.1),
        }
    )


def test_spearman_matches_pandas_when_ranks_exceed_broadcast_limit(
    spark, monkeypatch, any_skew
):
    monkeypatch.setattr(association, "MAX_BROADCAST_RANKS", 10)
    pdf = make_skewed_data(2000).drop(columns="flat")
    expected = pdf.rank().corr()
    for row in association.spearman(spark.createDataFrame(pdf), list(pdf)).collect():
        assert row.correlation == pytest.approx(
            expected.loc[row.feature_a, row.feature_b]
        )


def test_approximate_spearman_handles_ties_and_heavy_tails(spark):
    pdf = make_skewed_data(30_000)
    expected = pdf.rank().corr()
    df = spark.createDataFrame(pdf)
    for row in association.approximate_spearman(df, list(pdf)).collect():
        exact = expected.loc[row.feature_a, row.feature_b]
        assert row.n_rows == 30_000
        assert row.correlation == (
            None if math.isnan(exact) else pytest.approx(exact, abs=0.002)
        )
    empty_input_result = association.approximate_spearman(df.limit(0), list(pdf))
    assert {row[2:] for row in empty_input_result.collect()} == {(0, None)}


@pytest.mark.parametrize(
    ("rule", "share"),
    [
        ("x > 0", 0.4),
        ("x != 1", 0.4),
        ("-1 < x<=2 & 130 >= Blood Pressure > x", 0.2),
        ("~(0 < x < 2)", 0.8),
        ("Blood Pressure > x & Blood Pressure_1 == 80", 0.2),
        ("`Blood Pressure` >= 100 | ~(x < 2)", 0.8),
        ("note = 'x & Blood Pressure' or abs(x) between 1.5 and 3", 0.4),
    ],
)
def test_constraint_score_is_fraction_of_rows_satisfying_rule(any_mode, rule, share):
    df = table(
        "x double, `Blood Pressure` string, `Blood Pressure_1` int, note string",
        (1.0, "120", 80, "a"),
        (-1.0, "95", 60, "x & Blood Pressure"),
        (None, "100", 80, None),
        (math.nan, None, None, None),
        (2.0, "refused", 80, None),
    )
    assert constraint_score(df, rule, text_columns="note").first()[0] == share


PATIENTS = [(10, 20.0, "F"), (50, math.nan, "F"), (130, None, "M"), (140, 90.0, "M")]
EXPECTED_RULE_SCORES = {
    "not 18 <= anchor_age < 120": 0.75,
    "not (bmi > 80)": 0.75,
    "BMI > 80": 0.25,
    "gender == 'F'": 0.5,
    "0 < anchor_age - bmi < 100": 0.25,
    "~ bmi between 10 and 30 & anchor_age>-1": 0.75,
    "'M' = gender and not greatest(bmi, 1) * (2 - 1) in (90, 91)": 0.25,
    "gender not in ('M', 'a)') or bmi is not null": 0.75,
}


@pytest.mark.parametrize(("rule", "share"), EXPECTED_RULE_SCORES.items())
def test_comparison_with_missing_value_is_false_in_batch_and_streaming(
    spark, tmp_path, rule, share
):
    df = table("anchor_age int, bmi double, gender string", *PATIENTS)
    assert constraint_score(df, rule).first()[0] == share
    table(STUDY_RECORDS_SCHEMA).unionByName(df, allowMissingColumns=True).coalesce(
        1
    ).write.parquet(f"{tmp_path}/inbox")
    assert (
        RuleMonitorJob(spark, f"{tmp_path}/job", rule)
        .catch_up(f"{tmp_path}/inbox")
        .first()
        .score
        == share
    )


@pytest.mark.parametrize(
    "rule", ["lower(gender) = 'f'", "case when bmi > 1 then 1 end = 1"]
)
def test_rejects_rule_that_cannot_be_parsed_safely(rule):
    with pytest.raises(ValueError, match="text_columns|CASE"):
        constraint_score(table("bmi double, gender string"), rule)


def test_constraint_score_is_null_for_empty_input():
    assert collect_sorted(constraint_score(table("x int"), "x > 0")) == [(None,)]
