from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, expr

from cohortspark.operators import ticket_counts
from cohortspark.operators.sampling import (
    add_stratified_folds,
    add_train_test_split,
    train_test_split,
    undersample,
)
from cohortspark.operators.skew import HOT_KEY_THRESHOLD_CONFIG_KEY
from cohortspark.queries import sampling as queries
from tests.support import data_dir, collect_sorted, settings, table


def make_labelled_df(**class_sizes):
    labels = [
        None if label == "none" else label
        for label, size in class_sizes.items()
        for _ in range(size)
    ]
    return table("id long, label string", *enumerate(labels))


@pytest.mark.parametrize(
    ("n", "share", "expected"),
    [(0, 0.7, 0), (1, 0.7, 0), (90, 0.7, 63), (300_001, 0.7, 210_000), (50, 50, 50)],
)
def test_split_sizes_are_exact(spark, n, share, expected):
    train_df, test_df = train_test_split(spark.range(n), share, key="id")
    assert (train_df.count(), test_df.count(), train_df.intersect(test_df).count()) == (
        expected,
        n - expected,
        0,
    )


def test_split_depends_on_seed_but_not_on_partitioning(spark):
    def collect_train(df, seed):
        return collect_sorted(train_test_split(df, seed=seed, key="id")[0])

    df = spark.range(2000)
    assert (
        collect_train(df, 0)
        == collect_train(df.repartition(3).sortWithinPartitions(desc("id")), 0)
        != collect_train(df, 1)
    )


def test_split_is_uniform_across_ids(spark):
    train_df, _ = train_test_split(spark.range(40_000), key="id")
    for grouping in ("id % 4", "id div 10000"):
        assert all(
            abs(row["count"] - 7000) < 200
            for row in train_df.groupBy(expr(grouping)).count().collect()
        )


def test_stratified_split_uses_largest_remainder_allocation():
    train_df, _ = train_test_split(make_labelled_df(a=14, b=6), 0.5, "label", key="id")
    assert Counter(row.label for row in train_df.collect()) == {"a": 7, "b": 3}
    train_df, _ = train_test_split(
        make_labelled_df(a=12, b=7, none=1), 0.7, "label", key="id"
    )
    assert Counter(row.label for row in train_df.collect()) == {"a": 8, "b": 5, None: 1}


def test_stratified_split_is_exact_with_many_large_strata(spark):
    df = spark.range(2_001_500).withColumn("label", col("id") % 2000)
    train_counts = dict(
        train_test_split(df, 0.7, "label", key="id")[0]
        .groupBy("label")
        .count()
        .collect()
    )
    assert Counter(train_counts[label] for label in range(1500)) == {
        701: 1050,
        700: 450,
    }
    assert {train_counts[label] for label in range(1500, 2000)} == {700}


def test_skew_handling_does_not_change_split_of_many_equal_sized_classes(spark):
    def collect_train() -> list[tuple]:
        return collect_sorted(
            train_test_split(
                spark.range(3000).withColumn("y", col("id") % 1000), 0.7, "y", key="id"
            )[0]
        )

    with settings({HOT_KEY_THRESHOLD_CONFIG_KEY: 100}):
        skew_handled_rows = collect_train()
    assert len(skew_handled_rows) == 2100 and skew_handled_rows == collect_train()


@pytest.mark.parametrize(
    "draw",
    [
        lambda df: add_train_test_split(df, "id", "label"),
        lambda df: add_stratified_folds(df, "fold", "id", "label"),
    ],
    ids=["split", "folds"],
)
def test_low_cardinality_fast_path_gives_same_assignment_with_fewer_jobs(
    spark, monkeypatch, request, draw
):
    def run_and_count_jobs(max_classes: int) -> tuple[list[tuple], int]:
        monkeypatch.setattr(ticket_counts, "MAX_LISTED_CLASSES", max_classes)
        sc = spark.sparkContext
        job_group = f"{request.node.name}-{max_classes}"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        assigned_df = draw(make_labelled_df(a=1001, b=1001, c=1001, d=1, none=1001))
        sc.setLocalProperty("spark.jobGroup.id", None)
        return collect_sorted(assigned_df), len(
            sc.statusTracker().getJobIdsForGroup(job_group)
        )

    (fast_path_rows, fast_path_jobs), (fallback_rows, fallback_jobs) = (
        run_and_count_jobs(5),
        run_and_count_jobs(4),
    )
    assert fast_path_rows == fallback_rows and fast_path_jobs <= 8 < fallback_jobs


def test_split_without_key_distributes_duplicate_rows(spark):
    df = spark.range(30_000).selectExpr(
        "if(id < 25000, NULL, id % 3) AS a", "if(id < 25000, 1, NULL) AS b"
    )
    train_df, test_df = train_test_split(df)
    assert (train_df.count(), test_df.count()) == (21_000, 9000)
    assert train_df.union(test_df).exceptAll(df).isEmpty()
    assert abs(train_df.where("b = 1").count() - 17_500) < 200


def test_split_without_key_preserves_signed_zero():
    train_df, test_df = train_test_split(
        table("x double", (0.0,), (-0.0,), (-0.0,), (1.5,))
    )
    assert sorted(str(row.x) for row in train_df.union(test_df).collect()) == [
        "-0.0",
        "-0.0",
        "0.0",
        "1.5",
    ]


def test_split_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="not unique"):
        train_test_split(table("id int", *[(1,)] * 10), key="id")


@pytest.mark.parametrize("size", [0, 1.0, -0.2, 11])
def test_split_rejects_invalid_sizes(spark, size):
    with pytest.raises(ValueError):
        train_test_split(spark.range(10), size, key="id")


def test_undersampling_keeps_all_cases(spark):
    label = expr(
        "CASE WHEN id < 70 THEN 1 WHEN id < 900 THEN 0 WHEN id < 950 THEN 2 END"
    )
    df = spark.range(1000).withColumn("y", label)
    assert Counter(row.y for row in undersample(df, "y", key="id").collect()) == {
        0: 70,
        1: 70,
    }
    assert Counter(row.y for row in undersample(df.drop("id"), "y").collect()) == {
        0: 70,
        1: 70,
    }
    assert undersample(df.where("id >= 70"), "y", key="id").isEmpty()
    with pytest.raises(ValueError, match="70 cases with only 30 controls"):
        undersample(df.where("id < 100"), "y", key="id")


def test_folds_are_balanced_within_classes_and_overall():
    df = make_labelled_df(a=23, b=13, c=2)
    counts = Counter(
        map(
            tuple,
            add_stratified_folds(df, "fold", "id", "label")
            .select("label", "fold")
            .collect(),
        )
    )
    sizes_by_class = [[counts[label, fold] for fold in range(1, 6)] for label in "abc"]
    assert [sum(fold_sizes) for fold_sizes in sizes_by_class] == [23, 13, 2]
    assert all(
        max(fold_sizes) - min(fold_sizes) <= 1
        for fold_sizes in [*sizes_by_class, list(map(sum, zip(*sizes_by_class)))]
    )


def test_sampling_queries_split_and_balance_admissions(spark):
    input_dir = data_dir("sf0.01")
    random_pdf, stratified_pdf = (
        query(spark, input_dir).toPandas()
        for query in (queries.random_split, queries.stratified_split)
    )
    for split in (random_pdf, stratified_pdf):
        assert (
            split.hadm_id.is_unique
            and len(split)
            == spark.read.parquet(f"{input_dir}/admissions.parquet").count()
        )
        assert (split.subset == "train").sum() == len(split) * 7 // 10
    for _, stratum in stratified_pdf.groupby("hospital_expire_flag", dropna=False):
        assert (
            abs(
                (stratum.subset == "train").sum()
                - len(stratified_pdf) * 7 // 10 * len(stratum) / len(stratified_pdf)
            )
            < 1
        )
    balanced_pdf = queries.balanced_admissions(spark, input_dir).toPandas()
    assert (
        balanced_pdf.groupby("hospital_expire_flag").kept.sum().tolist()
        == [balanced_pdf.hospital_expire_flag.sum()] * 2
    )
