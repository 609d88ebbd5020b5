"""End-to-end CLI tests for jobs and operators that read and write files."""

from datetime import datetime

import pandas as pd
import pytest

from cohortspark.cli import main
from cohortspark.operators.encoding import MAX_CATEGORIES_CONFIG_KEY
from cohortspark.session import RECOMMENDED_SETTINGS
from cohortspark.sources.parquet import read_parquet
from tests.support import collect_sorted, settings, table


@pytest.fixture
def run(tmp_path):
    """Return a CLI runner that expands ``@`` to a temporary directory containing the ``rows`` table."""
    rows = [(i, float(i), "ab"[i % 2], 2.0 * i, int(i > 3)) for i in range(8)]
    table("id long, x double, kind string, days double, died int", *rows).coalesce(
        1
    ).write.parquet(f"{tmp_path}/rows")

    def run_command(command_line: str) -> None:
        with settings(RECOMMENDED_SETTINGS):
            main([arg.replace("@", str(tmp_path)) for arg in command_line.split()])

    return run_command


@pytest.mark.parametrize(
    ("fit", "apply"),
    [
        ("fit_dictionary", "apply_dictionary --columns kind"),
        ("fit_encoder", "apply_encoder"),
    ],
)
def test_encoding_is_saved_and_applied_above_max_categories(
    spark, run, tmp_path, fit, apply
):
    with settings({MAX_CATEGORIES_CONFIG_KEY: 1}):
        run(f"{fit} --inputs @/rows --outputs @/state --columns kind")
        run(f"{apply} --inputs @/rows @/state --outputs @/encoded")
    encoded_rows = read_parquet(spark, f"{tmp_path}/encoded").collect()
    assert len(encoded_rows) == 8 and all(
        row.indicators.indices.tolist() == [row.id % 2] for row in encoded_rows
    )


def test_interpretable_models_write_rules_and_weights(run, tmp_path):
    run(
        "boosted_rules --train-path @/rows --test-path @/rows --output-folder @/a --target died --key id days"
    )
    rules = pd.read_parquet(tmp_path / "a" / "rules.parquet")
    assert rules[["feature", "threshold", "roc_auc"]].to_numpy().tolist() == [
        ["x", 3.5, 1.0]
    ]
    options = '--key id died --quantiles 0.5 --settings {"alpha":0.01}'
    run(
        f"quantile_weights --train-path @/rows --test-path @/rows --output-folder @/b --target days {options}"
    )
    weights = (
        pd.read_parquet(tmp_path / "b" / "weights.parquet").set_index("feature").weight
    )
    assert dict(weights) == pytest.approx(
        {"x": 21**0.5, "kind_a": 0, "kind_b": 0, "intercept": 7}, abs=1e-3
    )


def test_risk_groups_are_written_with_rules(run, tmp_path):
    run(
        "risk_groups --train-path @/rows --test-path @/rows --output-folder @/a --target died --key id days"
    )
    groups = pd.read_parquet(tmp_path / "a" / "groups.parquet").to_numpy().tolist()
    assert groups == [
        [1, "x > 3.5", 4, 1.0, 4, 1.0, 1.0],
        [2, "x <= 3.5", 4, 0.0, 4, 0.0, 1.0],
    ]


def test_table_is_clustered_and_partitioned_by_period_in_place(spark, run, tmp_path):
    rows = [(1, datetime(2150, 1, 1)), (2, None)]
    table("id long, starttime timestamp_ntz", *rows).write.parquet(f"{tmp_path}/orders")
    run(
        "cluster_table --input-path @/orders --output-path @/orders --order starttime --looked-up id"
    )
    run("store_by_period --input-path @/orders --table-path @/orders")
    (tmp_path / "late.csv").write_text("id,starttime\n3,never\n")
    run(
        "reload_periods --table-path @/orders --delivery-path @/late.csv --missing never"
    )
    assert collect_sorted(read_parquet(spark, f"{tmp_path}/orders")) == [
        (*rows[0], 2150),
        (3, None, None),
    ]
