"""Tests for encoders, crosstabs and models on a high-cardinality column (12,000 categories)."""

import pytest
from pyspark.sql.functions import col, format_string

from cohortspark.ml.inputs import Inputs
from cohortspark.ml.models import train_model
from cohortspark.operators.counts import crosstab
from cohortspark.operators.encoding import CategoryIndex, Encoder, auto_encode
from tests.support import collect_sorted, settings

N_CATEGORIES = 12_000


@pytest.fixture(scope="module")
def codes(spark):
    return spark.range(0, N_CATEGORIES, numPartitions=2).select(
        "id", format_string("c%05d", "id").alias("code")
    )


def test_crosstab(codes):
    counts_df = crosstab(codes.withColumn("third", col("id") % 3), "third", "code")
    assert collect_sorted(counts_df) == [
        (group, f"c{n:05d}", int(n % 3 == group))
        for group in range(3)
        for n in range(N_CATEGORIES)
    ]


def test_category_index(codes):
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        index = CategoryIndex.fit(codes, "code")
    assert index.transform(codes, "place").where("place = id").count() == N_CATEGORIES


def test_one_hot_storage_round_trip(codes, tmp_path):
    encoded = Encoder.fit(codes, "code", nan_is_missing=True).encode(
        codes.where("id IN (7, 11999)").coalesce(1)
    )
    long_pdf = encoded.stored_at(str(tmp_path / "wide")).long_form("id").toPandas()
    nonzero_rows = (
        long_pdf[long_pdf.feature_value == 1]
        .sort_values("id")[["id", "ordinal", "feature"]]
        .values.tolist()
    )
    assert len(long_pdf) == 2 * N_CATEGORIES and nonzero_rows == [
        [7, 7, "code_c00007"],
        [11999, 11999, "code_c11999"],
    ]


def test_auto_encode_with_single_non_numeric_value(codes):
    encoded = auto_encode(
        codes.selectExpr("if(id = 0, 'Infinity', string(id)) AS days")
    )
    assert (
        len(encoded.table.columns) == N_CATEGORIES
        and encoded.table.columns[-1] == "days_Infinity"
    )
    assert list(encoded.table.first()) == [0.0] * (N_CATEGORIES - 1) + [1.0]


def test_model_trains_on_sparse_vectors(codes):
    train_df = codes.withColumn("y", col("id") % 2)
    inputs = Inputs.fit(train_df, [], "code")
    assert inputs.vectorized(train_df, "vector").where(
        "id = 5"
    ).first().vector.indices.tolist() == [5]
    predictions_df = train_model(train_df, "y", inputs).predict(train_df)
    assert (
        predictions_df.where((col("probabilities")[1] > 0.5) == (col("y") == 1)).count()
        == N_CATEGORIES
    )
