import gzip
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import col, raise_error, when

from cohortspark.plans.ingest import (
    HOSPITAL_TABLES,
    ingest_crosswalk,
    ingest_file,
    ingest_hospital,
    read_export,
)
from cohortspark.sources.delimited import read_csv, read_delimited, write_csv
from cohortspark.sources.filesystem import Location
from cohortspark.sources.hospital import Hospital
from cohortspark.sources.parquet import read_parquet, write_parquet
from cohortspark.sources.publish import archive_output
from cohortspark.workspace import (
    clearing_intermediates,
    materialize,
    new_temp_path,
    get_shared_folder,
)
from tests.support import get_physical_plan, collect_sorted, settings, table


def write_text_file(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode()
    )
    return str(path)


def test_known_table_maps_columns_by_header_and_is_named_after_source_file(
    spark, tmp_path
):
    text = 'icd_code,note,hadm_id,seq_num\r\n0389,"a ""q""\nb",20000000001,NA\r\n NA,N/A,2,1.0\r\n'
    source_path = write_text_file(tmp_path / "v2.0" / "diagnoses_icd.csv.gz", text)
    ingest_file(spark, source_path, str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path / "diagnoses_icd.parquet"))
    assert collect_sorted(stored_df) == [
        (" NA", None, 2, 1),
        ("0389", 'a "q"\nb', 20000000001, None),
    ]
    assert ingest_file(
        spark, source_path, str(tmp_path), ["hadm_id", "icd_code"]
    ).columns == ["icd_code", "hadm_id"]


def test_infers_schema_for_unknown_table(spark, tmp_path):
    text = "n\tx\tcode\tword\tnone\thuge\n1\t0.5\t0389\t1d\t\t99999999999999999999\nNA\t2\t428\t2\t\t1\n"
    df = read_delimited(spark, write_text_file(tmp_path / "other.txt", text))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
        "string",
        "string",
    ]


def test_ingestion_rejects_invalid_files_without_writing_output(spark, tmp_path):
    # Synthetic, deliberately invalid input files.
    output_dir = str(tmp_path / "out")
    with pytest.raises(ValueError, match="csv or txt"):
        ingest_file(
            spark, write_text_file(tmp_path / "patients.json", "{}"), output_dir
        )
    with pytest.raises(KeyError, match="height"):
        ingest_file(
            spark,
            write_text_file(tmp_path / "patients.csv", "subject_id\n1\n"),
            output_dir,
            ["height"],
        )
    with pytest.raises(Exception, match="Cannot cast column 'subject_id'"):
        ingest_file(
            spark,
            write_text_file(tmp_path / "patients.txt", "subject_id\npending\n"),
            output_dir,
        )
    with pytest.raises(Exception, match="MALFORMED"):
        ingest_file(
            spark,
            write_text_file(
                tmp_path / "omr.csv", "subject_id,result_name\n1,BMI,extra\n"
            ),
            output_dir,
        )
    assert not list(Path(output_dir).glob("*.parquet"))


_EDGE_CASE_TEXT = st.text(
    st.sampled_from("a ,\"\\\t\r\n#'é確💊\x00﻿"), max_size=6
) | st.sampled_from(["N/A", "nan"])


@examples(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.none() | _EDGE_CASE_TEXT, _EDGE_CASE_TEXT), min_size=80),
    st.sampled_from(["csv", "txt.gz"]),
)
def test_csv_round_trip_preserves_text(spark, rows, extension):
    path = f"{new_temp_path(spark, 'test')}/text.{extension}"
    source_df = table("a string, `b.c` string", *rows)
    write_csv(source_df, path)
    expected_df = table(source_df.schema, *[(a or None, b or None) for a, b in rows])
    assert collect_sorted(read_csv(spark, path, source_df.schema)) == collect_sorted(
        expected_df
    )


def test_csv_round_trip_preserves_other_types_and_empty_tables(spark, tmp_path):
    row = (
        2**62 + 1,
        0.1 + 0.2,
        datetime(2021, 3, 28, 2, 30, 0, 1),
        date(2150, 1, 2),
        True,
        "x" * 50_000,
    )
    source_df = table(
        "a long, b double, c timestamp_ntz, d date, e boolean, f string",
        row,
        (None,) * 6,
    )
    path = str(tmp_path / "typed.csv")
    for df in (source_df, source_df.limit(0), source_df.select("a")):
        write_csv(df, path)
        assert collect_sorted(read_csv(spark, path, df.schema)) == collect_sorted(df)


def test_crosswalk_preserves_row_order_and_codes(spark, tmp_path):
    text = "diagnosis_code\tdiagnosis_description\ticd9cm\ticd10cm\n"
    text += '038\t"É\tI\n""X"" "\t0389\tNA\n\t\t\t\n038\tB\t038\tA41\n'
    stored_df = ingest_crosswalk(
        spark,
        write_text_file(tmp_path / "map.txt", text),
        str(tmp_path / "map.parquet"),
    )
    assert collect_sorted(stored_df) == [
        (1, "038", 'é\ti\n"x" ', "0389", None),
        (2, *[None] * 4),
        (3, "038", "b", "038", "A41"),
    ]
    for name in ("map.txt", "map.parquet"):
        crosswalk_df = Hospital(spark, str(tmp_path), str(tmp_path / name)).crosswalk
        assert crosswalk_df.columns[0] == "line_no" and collect_sorted(
            crosswalk_df
        ) == collect_sorted(stored_df)


def test_reads_legacy_export_layout_and_renames_ethnicity_to_race(spark, tmp_path):
    write_text_file(
        tmp_path / "core" / "admissions.csv.gz", "ethnicity,hadm_id\nASIAN,1\n"
    )
    visit = Hospital(spark, str(tmp_path), version="1.0").admissions.first()
    assert visit.asDict() == {"hadm_id": 1, "race": "ASIAN"}
    with pytest.raises(FileNotFoundError, match="admissions"):
        Hospital(spark, str(tmp_path)).admissions.first()
    table("hadm_id long, ethnicity string", (2, "WHITE")).write.parquet(
        str(tmp_path / "admissions.parquet")
    )
    assert Hospital(spark, str(tmp_path)).admissions.first().race == "WHITE"


def test_single_files_are_ingested_in_multiple_partitions(spark, tmp_path):
    extensions = dict.fromkeys(HOSPITAL_TABLES, "csv") | {"admissions": "csv.gz"}
    source_paths = {}
    for name, extension in extensions.items():
        note = '"two\nlines"' if name == "prescriptions" else '"a, ""b"""'
        lines = "".join(f"{i * 7919},{note}\n" for i in range(20_000))
        source_paths[name] = write_text_file(
            tmp_path / "hosp" / f"{name}.{extension}", "subject_id,note\n" + lines
        )
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "100k",
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(small_partition_conf):
        stored_tables = ingest_hospital(spark, str(tmp_path), str(tmp_path / "out"))
        shuffled_tables = {
            name
            for name, path in source_paths.items()
            if "Exchange" in get_physical_plan(read_export(spark, path))
        }
    assert shuffled_tables == {"admissions", "prescriptions"}
    for name, df in stored_tables.items():
        assert len(df.inputFiles()) >= 3
        note = "two\nlines" if name == "prescriptions" else 'a, "b"'
        assert collect_sorted(df.groupBy("note").sum("subject_id")) == [
            (note, 7919 * sum(range(20_000)))
        ]


def test_write_parquet_can_overwrite_its_input_path(spark, tmp_path):
    path = str(tmp_path / "with space" / "t.parquet")
    stored_df = write_parquet(spark.range(10), path)
    assert (
        write_parquet(stored_df.filter("id < 4"), path).count()
        == spark.read.parquet(path).count()
        == 4
    )
    (archived_path,) = (tmp_path / "with space" / "_versions" / "t.parquet").iterdir()
    assert spark.read.parquet(str(archived_path)).count() == 10


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    path = str(tmp_path / "t")
    stored_df = write_parquet(spark.range(10), path)
    with pytest.raises(Exception, match="broken"):
        write_parquet(
            stored_df.select(when(col("id") == 7, raise_error("broken")).otherwise(1)),
            path,
        )
    assert spark.read.parquet(path).count() == 10


@pytest.mark.parametrize(
    ("renames_before_the_stop", "rows_found"), [(0, 10), (1, 10), (2, 4)]
)
def test_interrupted_swap_leaves_a_complete_table(
    spark, tmp_path, monkeypatch, renames_before_the_stop, rows_found
):
    path = str(tmp_path / "t")
    stored_df = write_parquet(spark.range(10), path)
    original_rename = Location.rename_to
    allowed_renames = iter(range(renames_before_the_stop))

    def rename_or_interrupt(source, target):
        if next(allowed_renames, None) is None:
            raise InterruptedError
        original_rename(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "rename_to", rename_or_interrupt)
        write_parquet(stored_df.filter("id < 4"), path)
    assert read_parquet(spark, path).count() == rows_found
    write_parquet(read_parquet(spark, path).filter("id < 4"), path)
    assert spark.read.parquet(path).count() == 4


def test_only_published_outputs_are_archived(spark, tmp_path):
    unmanaged_path = write_text_file(tmp_path / "theirs.csv", "a\n")
    write_parquet(spark.range(1), str(tmp_path / "ours"))
    for path in (unmanaged_path, tmp_path / "ours", tmp_path / "absent"):
        archive_output(spark, str(path))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "_versions",
        "theirs.csv",
    ]


def test_cleanup_deletes_only_intermediates_created_in_scope(spark):
    existing_df = materialize(spark.range(3), "earlier")
    with clearing_intermediates():
        intermediate_df = materialize(existing_df, "passing")
        output_df = write_parquet(intermediate_df, new_temp_path(spark, "output"))
    assert not any(
        Location(spark, file).exists() for file in intermediate_df.inputFiles()
    )
    assert existing_df.count() == output_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:/work/"}, sparkContext=spark_context
    )
    assert get_shared_folder(configured_session) == "hdfs:/work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
