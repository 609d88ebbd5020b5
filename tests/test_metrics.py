import subprocess
import sys
from pathlib import Path

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from cohortspark.ml import metrics
from cohortspark.ml.search import macro_f1
from tests import brute_force
from tests.support import collect_sorted, table


def test_roc_counts_ties_as_half_and_excludes_invalid_rows(any_mode):
    rows = [
        (0, 0.1),
        (0, 0.4),
        (1, 0.4),
        (1, 0.8),
        (2, 0.9),
        (None, 0.9),
        (0, math.nan),
        (0, None),
    ]
    scored_df = table("y int, `s.1` double", *rows)
    assert collect_sorted(metrics.roc_auc(scored_df, "s.1", "y")) == [
        ("s.1", 2, 2, 0.875)
    ]
    curve = collect_sorted(metrics.roc_curve(scored_df, "s.1", "y"))
    assert curve == [(0.1, 2, 2, 1, 1), (0.4, 2, 1, 1, 0.5), (0.8, 1, 0, 0.5, 0)]


def test_roc_auc_equals_fraction_of_concordant_pairs(any_skew):
    rng = np.random.default_rng(0)
    labels = rng.random(3000) < 0.2
    scores = np.where(
        rng.random(3000) < 1 / 3, -0.0, np.round(rng.normal(size=3000) - labels, 2)
    )
    result = metrics.roc_auc(
        table("y boolean, s double", *zip(labels.tolist(), scores.tolist())), "s", "y"
    ).first()
    assert result.roc_auc == pytest.approx(brute_force.auc(labels, scores))


def test_missing_class_gives_null_auc_and_rates(any_mode):
    scored_df = table("y int, s double, none double", (1, 0.5, None))
    assert collect_sorted(metrics.roc_auc(scored_df, ["s", "none"], "y")) == [
        ("none", 0, 0, None),
        ("s", 1, 0, None),
    ]
    assert collect_sorted(metrics.roc_curve(scored_df, "s", "y")) == [
        (0.5, 1, 0, 1.0, None)
    ]


def test_classification_report_includes_classes_seen_only_in_predictions(any_mode):
    predictions_df = table(
        "y string, p string",
        ("a", "a"),
        ("a", "c"),
        ("a", "a"),
        ("b", "a"),
        (None, "a"),
    )
    report = {
        row.row_name: row[1:]
        for row in metrics.classification_report(predictions_df, "y", "p").collect()
    }
    assert report == {
        "a": pytest.approx((2 / 3, 2 / 3, 2 / 3, 3)),
        "b": (0, 0, 0, 1),
        "c": (0, 0, 0, 0),
        "accuracy": (0.5, 0.5, 0.5, 4),
        "macro avg": pytest.approx((2 / 9, 2 / 9, 2 / 9, 4)),
        "weighted avg": pytest.approx((0.5, 0.5, 0.5, 4)),
    }
    assert metrics.classification_report(predictions_df.limit(0), "y", "p").isEmpty()


def test_f1_and_rmse(any_mode):
    predictions_df = table("y int, p int", (1, 1), (1, 0), (0, 1), (0, 1), (0, 0))
    metric_exprs = [
        metrics.f1_score(col("y"), col("p")),
        metrics.rmse(col("y"), col("p")),
    ]
    assert predictions_df.agg(*metric_exprs).first()[:] == pytest.approx(
        (0.4, math.sqrt(0.6))
    )
    assert predictions_df.filter("y + p = 0").agg(*metric_exprs).first()[:] == (0, 0)


def test_macro_f1_skips_absent_classes():
    assert macro_f1(np.array([[3, 0], [0, 0]])) == 1
    assert macro_f1(np.array([[1, 1], [0, 0]])) == pytest.approx(1 / 3)


FIRST_CALL_SCRIPT = """
import sys
from pyspark.sql import SparkSession
from cohortspark.ml import metrics

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
print(max(getattr(metrics, sys.argv[1])(spark.read.parquet(sys.argv[2]), "s", "y").collect())[-2:])
"""


@pytest.mark.parametrize(
    ("function", "ending"), [("roc_auc", (2, 0.875)), ("roc_curve", (0.5, 0.0))]
)
def test_metric_works_as_first_call_in_new_process(tmp_path, function, ending):
    pq.write_table(
        pa.table({"y": [0, 0, 1, 1], "s": [0.1, 0.5, 0.5, 0.9]}),
        tmp_path / "scores.parquet",
    )
    command = [
        sys.executable,
        "-c",
        FIRST_CALL_SCRIPT,
        function,
        str(tmp_path / "scores.parquet"),
    ]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.stdout.strip().endswith(str(ending)), result.stderr[-2000:]
