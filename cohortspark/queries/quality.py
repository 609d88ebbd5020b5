"""Fidelity, plausibility and privacy metrics for the synthetic records."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortspark.operators.reshape import union_with_label
from cohortspark.operators.selection import keep_finite
from cohortspark.quality import association, correlation, privacy
from cohortspark.quality.constraints import SCORE_COLUMN, rule_scores
from cohortspark.queries.sql_parts import (
    ALL_FINITE_SQL,
    NUMBERS_SQL,
    unpivot_numeric_sql,
    nan_to_null_sql,
)
from cohortspark.session import map_concurrently
from cohortspark.sources.hospital import read_table
from cohortspark.sources.parquet import write_parquet
from cohortspark.sources.schemas import (
    DEATH_FLAG,
    STUDY_CATEGORICAL_COLUMNS,
    STUDY_NUMERIC_COLUMNS,
)
from cohortspark.workspace import new_temp_path

DISCRETE_COLUMNS = (*STUDY_CATEGORICAL_COLUMNS, DEATH_FLAG)
RECORD_TABLES = ("train_records", "holdout_records", "synthetic_records")
CLINICAL_RULES = {
    "pressure": "bp_systolic > bp_diastolic",
    "adult": "anchor_age >= 18",
    "bmi_range": "bmi >= 10 and bmi <= 80",
    "treated": "los_days > 0 and (n_medications > 0 or los_days < 1)",
}


def clinical_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study table's pass rate for four clinical rules, writing each score as a one-row partition."""
    scores_by_table = {
        name: rule_scores(read_table(spark, data_dir, name), CLINICAL_RULES)
        for name in RECORD_TABLES
    }
    scores = union_with_label(scores_by_table, "table_name").withColumnRenamed(
        "score", SCORE_COLUMN
    )
    written_df = write_parquet(
        scores,
        new_temp_path(spark, "rule-scores"),
        partition_by=["table_name", "rule_name"],
    )
    return written_df.withColumnRenamed(SCORE_COLUMN, "score")


WITHOUT_NAN_SQL = ", ".join(
    f"{nan_to_null_sql(name)} AS {name}" for name in STUDY_NUMERIC_COLUMNS
)
CLINICAL_RULE_SCORES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS rule_name, count(*) AS n_rows,
        count(*) FILTER ({rule}) AS n_satisfied, n_satisfied / nullif(n_rows, 0) AS score
    FROM (SELECT {WITHOUT_NAN_SQL} FROM {table})"""
    for table, (name, rule) in product(RECORD_TABLES, CLINICAL_RULES.items())
)


def train_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write correlation matrices for complete cases and for all training records, and return both in long format."""
    records = _features(spark, data_dir, "train_records")

    def compute_and_write_correlations(drop_incomplete: bool) -> DataFrame:
        pairs = correlation.compute_mixed_correlations(
            records, DISCRETE_COLUMNS, drop_incomplete
        )
        write_parquet(
            correlation.to_correlation_matrix(pairs, records.columns),
            new_temp_path(spark, "correlation-matrix"),
        )
        return pairs

    complete_case_corr, all_rows_corr = map_concurrently(
        spark, compute_and_write_correlations, (True, False)
    )
    all_rows_corr = all_rows_corr.withColumnRenamed(
        "correlation", "all_rows_correlation"
    )
    return complete_case_corr.join(all_rows_corr, ["feature_a", "feature_b", "method"])


def _unpivot_categories_sql(table: str, passthrough_columns: str) -> str:
    category_exprs = ", ".join(
        f"coalesce('=' || {name}, 'null')" for name in DISCRETE_COLUMNS
    )
    return f"(SELECT {passthrough_columns}, unnest({list(DISCRETE_COLUMNS)}) AS feature, unnest([{category_exprs}]) AS category FROM {table})"


def _correlations_sql(table: str, condition: str = ALL_FINITE_SQL) -> str:
    """Build SQL for pairwise correlations, omitting numeric columns with any null or non-finite selected value."""
    return f"""
WITH used AS (SELECT * FROM {table} WHERE {condition}),
numbers AS (
    SELECT *, x - avg(x) OVER (PARTITION BY feature) AS centred,
        rank() OVER (PARTITION BY feature ORDER BY x) + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS mean_rank
    FROM {unpivot_numeric_sql("used", "record_id")}
    QUALIFY count(*) OVER (PARTITION BY feature) = (SELECT count(*) FROM used)),
categories AS {_unpivot_categories_sql("used", "record_id")},
cells AS (
    SELECT a.feature AS fa, b.feature AS fb, a.category AS ca, b.category AS cb, count(*) AS n
    FROM categories a JOIN categories b USING (record_id) GROUP BY ALL),
mixed AS (
    SELECT fa, fb, 'correlation_ratio', coalesce(sum(between_squares) / nullif(sum(squares), 0), 0) AS share FROM (
        SELECT a.feature AS fa, b.feature AS fb, category, count(*) * avg(centred) ^ 2 AS between_squares,
            sum(centred ^ 2) AS squares
        FROM categories a JOIN numbers b USING (record_id) GROUP BY ALL)
    GROUP BY ALL)
SELECT a.feature AS feature_a, b.feature AS feature_b, 'spearman' AS method,
    {nan_to_null_sql("corr(a.mean_rank, b.mean_rank)")} AS correlation
FROM numbers a JOIN numbers b USING (record_id) GROUP BY ALL
UNION ALL SELECT fa, fb, 'cramers_v',
    sqrt(greatest(sum(term) - 1, 0) / nullif(least(count(DISTINCT ca), count(DISTINCT cb)) - 1, 0))
FROM (SELECT *, n / sum(n) OVER (PARTITION BY fa, fb, ca) * n / sum(n) OVER (PARTITION BY fa, fb, cb) AS term
    FROM cells)
GROUP BY ALL
UNION ALL SELECT * FROM mixed
UNION ALL SELECT fb, fa, 'correlation_ratio', share FROM mixed"""


TRAIN_CORRELATIONS_SQL = f"""
SELECT c.*, a.correlation AS all_rows_correlation
FROM ({_correlations_sql("train_records")}) c
LEFT JOIN ({_correlations_sql("train_records", "true")}) a USING (feature_a, feature_b)"""


def synthetic_correlation_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute difference between the real and synthetic correlation of each column pair."""
    real, synthetic = (
        _features(spark, data_dir, name)
        for name in ("train_records", "synthetic_records")
    )
    return correlation.correlation_gap(real, synthetic, DISCRETE_COLUMNS)


SYNTHETIC_CORRELATION_GAP_SQL = f"""
SELECT feature_a, feature_b, method, r.correlation AS real_value, s.correlation AS synthetic_value,
    abs(real_value - synthetic_value) AS gap
FROM ({_correlations_sql("train_records")}) r
JOIN ({_correlations_sql("synthetic_records")}) s USING (feature_a, feature_b, method)
WHERE feature_a < feature_b"""


def rank_correlation_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate Spearman correlations for all pairs of numeric columns in the training records."""
    records = keep_finite(
        read_table(spark, data_dir, "train_records"), STUDY_NUMERIC_COLUMNS
    )
    return association.approximate_spearman(records, STUDY_NUMERIC_COLUMNS).filter(
        col("feature_a") < col("feature_b")
    )


def closest_synthetic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training record's exact distances to its two nearest synthetic neighbours, to detect leakage."""
    real, synthetic = (
        read_table(spark, data_dir, name)
        for name in ("train_records", "synthetic_records")
    )
    return privacy.find_closest_records(
        real, synthetic, STUDY_NUMERIC_COLUMNS, "record_id"
    )


CLOSEST_SYNTHETIC_RECORDS_SQL = f"""
WITH targets AS (SELECT [{NUMBERS_SQL}]::DOUBLE[] AS target FROM synthetic_records WHERE {ALL_FINITE_SQL}),
queries AS (SELECT record_id, [{NUMBERS_SQL}]::DOUBLE[] AS point FROM train_records WHERE {ALL_FINITE_SQL})
SELECT record_id, d[1] AS d1, d[2] AS d2, d[1] / nullif(d[2], 0) AS ratio
FROM (SELECT record_id, (SELECT min(list_distance(target, point), 2) FROM targets) AS d FROM queries)"""


def distance_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exact nearest-neighbour distance ratio (NNDR) privacy score and return it by percentile."""
    output_dir = new_temp_path(spark, "nndr")
    scores = privacy.nndr(
        *[_features(spark, data_dir, name) for name in RECORD_TABLES], DISCRETE_COLUMNS
    )
    by_percentile = write_parquet(scores, f"{output_dir}/by_percentile.parquet")
    write_parquet(privacy.to_score_table(by_percentile), f"{output_dir}/score.parquet")
    return by_percentile


DISTANCE_RATIOS_SQL = f"""
WITH used AS (
    SELECT * FROM (
        SELECT 'train' AS side, * FROM train_records UNION ALL SELECT 'holdout', * FROM holdout_records
        UNION ALL SELECT 'synthetic', * FROM synthetic_records)
    WHERE {ALL_FINITE_SQL}),
categories AS {_unpivot_categories_sql("used", "side, record_id")},
coordinates AS (
    SELECT * FROM {unpivot_numeric_sql("used", "side, record_id")}
    UNION ALL SELECT feature || f.category, (c.category = f.category)::DOUBLE, side, record_id
    FROM categories c JOIN (SELECT DISTINCT feature, category FROM categories) f USING (feature)),
scales AS (
    SELECT feature, coalesce(nullif(stddev_pop(x), 0), 1) AS scale FROM coordinates WHERE side = 'train' GROUP BY 1),
points AS MATERIALIZED (
    SELECT side, record_id, list(x / scale ORDER BY feature) AS point
    FROM coordinates JOIN scales USING (feature) GROUP BY ALL),
sides AS (
    SELECT side, unnest([1, 2, 10, 25, 50]) AS percentile, min(d[2]) > 0 AS defined,
        unnest(quantile_cont(d[1] / d[2], [0.01, 0.02, 0.1, 0.25, 0.5])) AS ratio
    FROM (
        SELECT side, (SELECT min(list_distance(t.point, q.point), 2) FROM points t WHERE t.side = 'synthetic') AS d
        FROM points q WHERE side <> 'synthetic')
    GROUP BY side)
SELECT percentile, max(ratio) FILTER (side = 'train' AND defined) AS nndr_train,
    max(ratio) FILTER (side = 'holdout' AND defined) AS nndr_holdout, nndr_train / nullif(nndr_holdout, 0) AS nndr_ratio
FROM sides GROUP BY percentile"""


def distance_ratio_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the NNDR privacy score for datasets too large for an exact nearest-neighbour search."""
    return privacy.approximate_nndr(
        *[_features(spark, data_dir, name) for name in RECORD_TABLES], DISCRETE_COLUMNS
    )


def _features(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table(spark, data_dir, table).drop("record_id")
