import json
from pathlib import Path

import pytest

from cohortspark.cli import build_parser, main
from cohortspark.plans.chain import run_chain
from cohortspark.plans.steps import FINGERPRINT_FILE
from cohortspark.session import RECOMMENDED_SETTINGS
from tests.support import data_dir, collect_sorted, settings, table


@pytest.fixture
def chain(tmp_path):
    (tmp_path / "readings.csv").write_text(
        "id,bp\n1,120/80\n2,130/85\n3,refused\n4,110/70\n5,100/60\n"
    )

    def make_step(operator, inputs, outputs, **params):
        return {
            "operator": operator,
            "inputs": inputs,
            "outputs": outputs,
            "params": params,
        }

    steps = [
        make_step("ingest", "readings.csv", "raw"),
        make_step("expand_feature", "raw", "work", feature="bp", separator="/"),
        make_step("to_numeric", "work", "work", columns=["bp_0", "bp_1"]),
        make_step("drop_missing", "work", "work"),
        make_step(
            "train_test_split", "work", ["work", "test"], train_size=0.5, key="id"
        ),
    ]
    return {"folder": str(tmp_path), "steps": steps}


def read_both_splits(spark, chain):
    return collect_sorted(
        spark.read.parquet(f"{chain['folder']}/work", f"{chain['folder']}/test")
    )


EXPECTED_ROWS = [(1, 120, 80), (2, 130, 85), (4, 110, 70), (5, 100, 60)]


def test_restart_skips_completed_steps_including_in_place_overwrites(spark, chain):
    assert len(run_chain(spark, chain, stop_after=3)) == 3
    assert [step.operator for step in run_chain(spark, chain)] == [
        "drop_missing",
        "train_test_split",
    ]
    assert run_chain(spark, chain) == []
    assert read_both_splits(spark, chain) == EXPECTED_ROWS


def test_changed_step_is_recomputed_from_last_valid_table(spark, chain):
    run_chain(spark, chain)
    chain["steps"][-1]["params"]["train_size"] = 0.75
    assert len(run_chain(spark, chain)) == 4
    assert spark.read.parquet(f"{chain['folder']}/work").count() == 3
    assert read_both_splits(spark, chain) == EXPECTED_ROWS


def test_partially_written_output_is_recomputed(spark, chain):
    run_chain(spark, chain, stop_after=1)
    partial_output_dir = Path(chain["folder"]) / "work"
    partial_output_dir.mkdir()
    # Simulate an interrupted write with a deliberately corrupt Parquet file.
    (partial_output_dir / "part-0.parquet").write_bytes(b"PAR1")
    assert len(run_chain(spark, chain)) == 4
    assert (partial_output_dir / FINGERPRINT_FILE).exists() and read_both_splits(
        spark, chain
    ) == EXPECTED_ROWS


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"operator": "explode"}, "Unknown operator"),
        (
            {"operator": "one_hot", "outputs": "x", "params": {}},
            "missing a required argument",
        ),
        ({"params": {"size": 1}}, "unexpected keyword"),
        ({"outputs": "x"}, "2 output path"),
        ({"output": "x"}, "has the keys"),
    ],
)
def test_invalid_config_is_rejected_before_any_step_runs(
    spark, chain, change, complaint
):
    chain["steps"][-1].update(change)
    with pytest.raises(ValueError, match=complaint):
        run_chain(spark, chain)
    assert [path.name for path in Path(chain["folder"]).iterdir()] == ["readings.csv"]


@pytest.fixture
def command():
    with settings(RECOMMENDED_SETTINGS):
        yield lambda *args: main([str(arg) for arg in args])


def test_cli_runs_chain(spark, chain, command, tmp_path):
    (tmp_path / "chain.json").write_text(json.dumps(chain))
    command("chain", "--settings-path", tmp_path / "chain.json")
    assert read_both_splits(spark, chain) == EXPECTED_ROWS


def test_cli_runs_operator(spark, command, tmp_path):
    table("`Blood Pressure_0` string", ("120",), ("90",)).write.parquet(
        str(tmp_path / "in")
    )
    path_args = ["--inputs", tmp_path / "in", "--outputs", tmp_path / "out"]
    command("domain_constraint", *path_args, "--rule", "Blood Pressure_0 > 100")
    assert spark.read.parquet(str(tmp_path / "out")).first().asDict() == {
        "Domain Constraint Score": 0.5
    }


def test_cli_runs_job(spark, command, tmp_path):
    flags = [
        f"--no-with-{group}" for group in ("readings", "admissions", "demographics")
    ]
    path_args = ["--data-path", data_dir("sf0.001"), "--output-path", tmp_path / "out"]
    command("disease_cohort", *path_args, "--icd-code", "N18", *flags)
    cohort_df = spark.read.parquet(str(tmp_path / "out"))
    assert (
        cohort_df.columns == ["subject_id", "hadm_id", "n_diagnoses", "n_medications"]
        and not cohort_df.isEmpty()
    )


def test_cli_parses_options_by_type():
    def parse(command_line):
        return build_parser().parse_args(command_line.split())

    privacy_args = parse(
        "nndr --inputs a b c --outputs d --discrete gender 1 --percentiles 1 2.5"
    )
    assert (privacy_args.discrete, privacy_args.percentiles) == (
        ["gender", "1"],
        [1, 2.5],
    )
    model_args = parse(
        'ml_experiment --inputs a b --outputs c --target y --settings {"C":2} --standardize'
    )
    assert (model_args.settings, model_args.standardize, model_args.exclude) == (
        {"C": 2},
        True,
        None,
    )
    assert parse(
        "find_unique_ids --inputs a --outputs b --codes 038 --code-column c --id-columns i"
    ).codes == ["038"]


def test_known_tables_accept_custom_timestamp_formats(spark, tmp_path):
    (tmp_path / "admissions.csv").write_text("subject_id,admittime\n1,03.01.2150\n")
    (tmp_path / "omr.csv").write_text(
        "subject_id,chartdate,result_value\n1,01/02/2150,near\n1,03/01/2150,far\n"
    )
    join_params = {
        "left_time": "admittime",
        "right_time": "chartdate",
        "on": "subject_id",
    }
    params = {
        **join_params,
        "left_time_format": "dd.MM.yyyy",
        "right_time_format": "MM/dd/yyyy",
    }
    step = {
        "operator": "asof_join",
        "inputs": ["admissions.csv", "omr.csv"],
        "outputs": "out",
        "params": params,
    }
    run_chain(spark, {"folder": str(tmp_path), "steps": [step]})
    assert spark.read.parquet(str(tmp_path / "out")).first().result_value == "near"
