"""Tests for table-backed category dictionaries: fitting, persistence, encoding and model training."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, size
from pyspark.sql.classic.dataframe import DataFrame

from cohortspark.ml import sparse_logistic
from cohortspark.ml.inputs import Inputs
from cohortspark.ml.models import Model, TooFewClassesError, train_model
from cohortspark.ml.sparse_logistic import (
    BroadcastLogisticModel,
    DistributedLogisticModel,
    fit_sparse_logistic,
)
from cohortspark.operators import dictionary as dictionaries
from cohortspark.operators.dictionary import CategoryDictionary, explode_categories
from cohortspark.operators.encoding import (
    MAX_CATEGORIES_CONFIG_KEY,
    SparseEncoder,
    auto_encode,
    one_hot,
)
from cohortspark.plans.code_mortality import (
    DIAGNOSIS_CODE,
    DRUG_REGIMEN,
    run_code_mortality,
)
from tests import brute_force
from tests.support import data_dir, get_physical_plan, collect_sorted, settings, table


@pytest.fixture
def fetched(monkeypatch) -> list[int]:
    """Record the row count of every result collected to the driver."""
    row_counts = []

    def track_row_count(method):
        def wrapper(df):
            row_counts.append(len(rows := method(df)))
            return rows

        return wrapper

    for name in ("collect", "toArrow"):
        monkeypatch.setattr(DataFrame, name, track_row_count(getattr(DataFrame, name)))
    return row_counts


def test_million_categories_are_saved_encoded_and_trained_without_collecting(
    spark, tmp_path, fetched
):
    facts_df = spark.range(1_000_000).selectExpr(
        "id % 2000 AS visit", "concat('c', id) AS code"
    )
    CategoryDictionary.fit(explode_categories(facts_df, ["code"])).stored_at(
        str(tmp_path / "dictionary")
    )
    dictionary = CategoryDictionary.load(spark, str(tmp_path / "dictionary"))
    assert dictionary.entries.agg(count_distinct("index"), F.max("index")).first() == (
        1_000_000,
        999_999,
    )

    visits_df = spark.range(2000).selectExpr("id AS visit", "id % 2 AS label")
    train_df = dictionary.encode_sets(
        visits_df, explode_categories(facts_df, ["code"], "visit"), "visit"
    )
    train_df.write.parquet(str(tmp_path / "train"))
    model = fit_sparse_logistic(
        spark.read.parquet(str(tmp_path / "train")), "label", dictionary.size
    )
    test_df = spark.range(990_000, 1_010_000).selectExpr(
        "id % 10 AS visit", "concat('c', id) AS code"
    )
    encoded_df = dictionary.encode_sets(
        visits_df.where("visit < 10"),
        explode_categories(test_df, ["code"], "visit"),
        "visit",
    )
    scored_df = model.predict(encoded_df).select(
        "label", size("indices"), "n_unseen", F.round("probability", 2)
    )
    assert (
        collect_sorted(scored_df) == [(0, 1000, 1000, 0)] * 5 + [(1, 1000, 1000, 1)] * 5
    )
    assert max(fetched) < 100 and "SortMergeJoin [_source" in get_physical_plan(
        scored_df
    )


@pytest.mark.parametrize("broadcast_rows", [100, 0], ids=["broadcast", "shuffled"])
def test_encode_sets_matches_exactly_and_ignores_duplicates(
    monkeypatch, any_skew, broadcast_rows
):
    monkeypatch.setattr(dictionaries, "MAX_BROADCAST_ROWS", broadcast_rows)
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", "null"),
        ("a", ""),
        ("A", ""),
        ("a,b", "c"),
        ("a", "b,c"),
        (None, None),
    ]
    rows = [(visit, "hot", "hot") for visit in (1, 1, 2, 3, 4)] + [
        (1, *pair) for pair in pairs
    ]
    facts_df = table(
        "visit int, `x.y` string, z string", *rows, (2, "new", None), (2, "new", None)
    )
    categories_df = explode_categories(facts_df, [["x.y", "z"]], "visit")
    dictionary = CategoryDictionary.fit(categories_df.where("visit = 1"))
    encoded_df = dictionary.encode_sets(
        table("visit int", (1,), (2,), (5,)), categories_df, "visit"
    )
    assert collect_sorted(encoded_df) == [
        (1, list(range(9)), 0),
        (2, [0], 1),
        (5, [], 0),
    ]


def test_empty_dictionary_encodes_to_empty_vector():
    df = table("id int, kind string", (1, "a"))
    dictionary = CategoryDictionary.fit(explode_categories(df.limit(0), ["kind"]))
    assert (
        dictionary.size == 0
        and dictionary.encode_rows(df, "kind").first().indicators.size == 0
    )


def test_encoders_fall_back_to_sparse_vector_above_max_categories(spark, fetched):
    df = spark.range(500).selectExpr(
        "id", "if(id = 7, 'unknown', string(id / 4)) AS days", "'nan' AS note"
    )
    with settings({MAX_CATEGORIES_CONFIG_KEY: 20}):
        encoded = auto_encode(df)
        one_hot_df = one_hot(df, ["days", "note"])
    assert max(fetched) <= 21
    assert (
        encoded.table.columns == one_hot_df.columns == ["id", "indicators"]
        and encoded.dictionary.size == 501
    )
    categories = {
        entry["index"]: entry.category[0]
        for entry in encoded.dictionary.entries.collect()
    }
    assert {
        categories[index]
        for index in encoded.table.where("id = 7").first().indicators.indices
    } == {"unknown", "nan"}


def test_in_memory_and_saved_dictionary_encoders_give_same_predictions(spark, tmp_path):
    df = spark.range(0, 300, numPartitions=2).selectExpr(
        "id", "sin(id) AS x", "string(nullif(id % 9, 0)) AS kind"
    )
    df = df.withColumn("y", expr("int(x + id % 9 / 4 + cos(7 * id) > 1)"))
    in_memory_inputs = Inputs.fit(df.where("id % 9 < 8"), "x", "kind")
    with settings({MAX_CATEGORIES_CONFIG_KEY: 3}):
        sparse_inputs = Inputs.fit(df.where("id % 9 < 8"), "x", "kind")
    assert (
        isinstance(sparse_inputs.encoder, SparseEncoder)
        and sparse_inputs.width == in_memory_inputs.width == 9
    )
    train_model(df, "y", sparse_inputs).save(spark, str(tmp_path / "model"))
    models = train_model(df, "y", in_memory_inputs), Model.load(
        spark, str(tmp_path / "model")
    )
    np.testing.assert_allclose(
        *([row[-1] for row in collect_sorted(model.predict(df))] for model in models),
        atol=1e-8,
    )


@pytest.mark.parametrize(
    ("budget", "kind"),
    [(1 << 20, BroadcastLogisticModel), (8, DistributedLogisticModel)],
)
def test_broadcast_and_distributed_models_converge_to_same_optimum(budget, kind):
    rng = np.random.default_rng(0)
    x = (rng.random((60, 12)) < 0.1).astype(float)
    y = (x[:, :4].sum(axis=1) + rng.random(60) > 0.8).astype(int)
    rows = [
        (i, np.flatnonzero(indicators).tolist(), int(label))
        for i, (indicators, label) in enumerate(zip(x, y))
    ]
    encoded_df = table("id int, indices array<long>, y int", *rows).coalesce(1)
    with settings({sparse_logistic.BROADCAST_BYTES_CONFIG_KEY: budget}):
        model = fit_sparse_logistic(encoded_df, "y", 12, c=0.5)
    expected = brute_force.sigmoid(
        brute_force.add_intercept(x) @ brute_force.fit_logistic(x, y, c=0.5)
    )
    assert isinstance(model, kind)
    np.testing.assert_allclose(
        [row[-1] for row in collect_sorted(model.predict(encoded_df))],
        expected,
        atol=3e-4,
    )


def test_sparse_logistic_rejects_invalid_labels_and_single_class():
    df = table("indices array<long>, y int", ([0], 1), ([], 1), ([0], None))
    with pytest.raises(ValueError, match="1 training rows"):
        fit_sparse_logistic(df, "y", 1)
    with pytest.raises(TooFewClassesError):
        fit_sparse_logistic(df.dropna(), "y", 1)


def test_code_mortality_matches_dense_regression(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    result = run_code_mortality(spark, input_dir, str(tmp_path)).toPandas()
    codes_by_visit = {visit: set() for visit in result.hadm_id}
    for name, columns in (
        ("diagnoses_icd", DIAGNOSIS_CODE),
        ("prescriptions", DRUG_REGIMEN),
    ):
        for visit, *values in (
            pd.read_parquet(f"{input_dir}/{name}.parquet")[["hadm_id", *columns]]
            .to_numpy()
            .tolist()
        ):
            codes_by_visit.get(visit, set()).add(repr(values))
    is_train = (result.subset == "train").to_numpy()
    vocabulary = set().union(
        *(codes_by_visit[visit] for visit in result.hadm_id[is_train])
    )
    assert (
        is_train.sum() == len(result) * 7 // 10
        and (result.n_categories == len(vocabulary)).all()
    )
    expected_counts = [
        [len(codes & vocabulary), len(codes - vocabulary)]
        for codes in codes_by_visit.values()
    ]
    assert result[["n_known", "n_unseen"]].to_numpy().tolist() == expected_counts

    x = np.array(
        [
            [category in codes for category in vocabulary]
            for codes in codes_by_visit.values()
        ],
        float,
    )
    # The weights lie in the span of the training rows, so the regression can be fitted in that subspace.
    x = x @ np.linalg.svd(x[is_train], full_matrices=False).Vh.T
    logits = brute_force.add_intercept(x) @ brute_force.fit_logistic(
        x[is_train], result.label[is_train]
    )
    np.testing.assert_allclose(
        result.probability, brute_force.sigmoid(logits), atol=2e-3
    )
    expected_auc = brute_force.auc(
        result.label[~is_train], result.probability[~is_train]
    )
    np.testing.assert_allclose(
        [*result.roc_auc, *pd.read_parquet(tmp_path / "score.parquet").ROCAUC],
        expected_auc,
    )
    assert len(pd.read_parquet(tmp_path / "dictionary.parquet")) == len(vocabulary)
