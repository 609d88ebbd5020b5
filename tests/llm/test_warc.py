import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard
from pyspark.sql.functions import spark_partition_id

from cohortspark.llm.warc import (
    read_archives,
    resolve_revisits,
    with_responses,
    write_archives,
)
from cohortspark.llm.warc_format import read_frames
from tests.llm.support import prose, with_clashing_columns
from tests.support import collect_sorted, settings, table

# All URLs and pages in this module are synthetic test data.


def pages(*rows):
    return with_clashing_columns(table("page_id long, url string, html string", *rows))


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> Path:
    rows = [
        (
            page_id,
            f"http://example.org/{page_id}",
            f"<nav>{prose(0, 60)}</nav>{prose(page_id, 80)}",
        )
        for page_id in range(300)
    ]
    output_dir = tmp_path_factory.mktemp("crawl") / "archives"
    captured_at = datetime(2020, 1, 2, tzinfo=UTC)
    write_archives(
        pages(*rows).coalesce(2),
        str(output_dir),
        captured_at=captured_at,
        archive_bytes=30_000,
    )
    return output_dir


def test_each_record_decompresses_independently_with_header_dictionary(spark, folder):
    records = read_archives(spark, str(folder)).collect()
    assert len(records) == 300 and len({record.archive for record in records}) > 2
    size_without_dictionary = 0
    for record in records:
        archive = (folder / Path(record.archive).name).read_bytes()
        magic, dictionary_size = struct.unpack_from("<II", archive)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + dictionary_size])
        )
        frame = archive[record.offset : record.offset + record.stored_bytes]
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        decompressed = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert decompressed.startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        ) and decompressed.endswith(record.payload + b"\r\n\r\n")
        assert b"\r\nWARC-Date: 2020-01-02T00:00:00Z\r\n" in decompressed
        size_without_dictionary += len(zstandard.compress(decompressed))
    assert (
        sum(record.stored_bytes for record in records) < 0.6 * size_without_dictionary
    )


def test_truncated_archive_raises(folder):
    with pytest.raises(ValueError, match="ends inside"):
        list(read_frames(next(folder.glob("*.warc.zst")).read_bytes()[:-30]))


def test_edge_case_rows_and_revisits_round_trip(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = prose(1, 400_000) + "\r\n\r\nWARC/1.1\r\n\r\n\0"
    rows = [
        (None, "a", large_html),
        (1, "b", large_html),
        (1, "b", large_html),
        (2, None, None),
        (3, "c d\r\nWARC-Type: x", ""),
    ]
    rows += [
        (4, "e", small_html),
        (5, "f", small_html),
        (6, "g", huge_html),
        (9, "h", large_html),
        (9, "h", large_html),
    ]
    write_archives(pages(*rows), str(tmp_path / "archives"))
    records_df = resolve_revisits(
        read_archives(spark, str(tmp_path / "archives")), ["payload"]
    )
    actual = collect_sorted(
        records_df.select(
            "page_id",
            "url",
            records_df.payload.cast("string"),
            "record_type",
            "response_page_id",
        )
    )
    assert [(row[0], row[2]) for row in actual] == [
        (page_id, html or "") for page_id, _, html in rows
    ]
    assert [row[3:] for row in actual] == [("revisit", 9)] * 3 + [
        ("response", None)
    ] * 7
    assert [row[1] for row in actual[3:5]] == [
        "about:blank",
        "c%20d%0D%0AWARC-Type:%20x",
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, "", "")]], ids=["no pages", "one empty page"]
)
def test_handles_insufficient_data_for_dictionary_training(spark, tmp_path, rows):
    write_archives(pages(*rows), str(tmp_path / "archives"))
    assert len(list((tmp_path / "archives").glob("*.warc.zst"))) == len(rows)
    assert read_archives(spark, str(tmp_path / "archives")).count() == len(rows)


def test_non_revisit_pages_stay_in_input_partition(spark):
    payload_expr = "binary(repeat(string(if(id % 10 = 0, 0, id)), 1000)) AS payload"
    pages_df = spark.range(0, 5000, numPartitions=2).selectExpr(
        "id AS page_id", "'http://example.org' AS url", payload_expr
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual = (
            with_responses(pages_df, 1000)
            .select("page_id", "response.page_id", spark_partition_id())
            .collect()
        )
    assert {
        page_id: response_id for page_id, response_id, _ in actual if response_id
    } == dict.fromkeys(range(0, 4990, 10), 4990)
    in_input_partition = [
        partition_id == page_id // 2500
        for page_id, response_id, partition_id in actual
        if not response_id
    ]
    assert len(actual) == 5000 and sum(in_input_partition) > 0.98 * len(
        in_input_partition
    )
