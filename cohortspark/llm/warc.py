"""Read and write WARC archives whose records are compressed individually with a shared Zstandard dictionary.

Per-record compression allows random access, but cannot exploit redundancy across records. A dictionary trained on a
sample of the records recovers most of the lost compression, and is embedded in every archive.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    length,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)

from cohortspark.llm import warc_format
from cohortspark.llm.corpus import bounded_sample
from cohortspark.llm.tasks import Batches, Columns, iter_chunks, map_batches
from cohortspark.operators.bloom import KeyFilter
from cohortspark.operators.joins import merge
from cohortspark.session import map_concurrently
from cohortspark.sources.filesystem import Location
from cohortspark.workspace import materialize

SUFFIX = ".warc.zst"
RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_DEFAULT_URL = "about:blank"
_RECORD_SCHEMA = (
    "archive string, offset long, stored_bytes long, record_id string, record_type string, "
    "page_id long, url string, refers_to string, payload binary"
)
_CHUNK_BYTES = 4 << 20
# Dictionary training limits: maximum payload bytes per sample, and minimum number of samples.
_SAMPLE_BYTES, _LEAST_SAMPLES = 32 << 10, 16


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    sample_records: int = 2000,
    dictionary_bytes: int = 112_640,
    archive_bytes: int = 64 << 20,
    level: int = 3,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to ``folder``, which must not exist yet.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest page_id is stored as a response
    and the others as revisits of it. All other pages are responses. Rows with the same id and payload get the same
    record type, and null ids sort first. Null html is treated as empty, and html is never truncated. A null or empty
    URL is written as ``about:blank``, and spaces and control characters in a URL are percent-encoded. Empty input
    produces no archives.

    The dictionary is trained on at most ``sample_records`` records, using the first 32 KB of each payload. An
    archive is closed once it reaches ``archive_bytes``. Files are committed by Spark's own writer, so task retries
    leave no duplicates.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    truncated_pages = pages.withColumn(
        "payload", substring("payload", 1, _SAMPLE_BYTES)
    )
    sample = bounded_sample(truncated_pages, "page_id", sample_records).collect()
    dictionary = _train_dictionary(
        [_build_record(date, *page) for page in sample], dictionary_bytes, level
    )

    annotated_pages = with_responses(pages, min_revisit_bytes)
    compress = partial(
        _build_archives,
        date=date,
        dictionary=dictionary,
        archive_bytes=archive_bytes,
        level=level,
    )
    archives = map_batches(annotated_pages, compress, "archive binary").select(
        col("archive").cast("string")
    )
    archives.write.option("maxRecordsPerFile", 1).text(
        folder, compression="none", lineSep="\n"
    )
    _rename_archives(Location(pages.sparkSession, folder))


def with_responses(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add a ``response`` column to ``page_id``, ``url`` and ``payload``: the page that a revisit refers to, or null.

    A Bloom filter on the revisit ids lets nearly all other pages bypass the join, so their payloads are not shuffled.
    """
    hashed_pages = pages.withColumn("digest", unhex(sha2("payload", 256)))
    revisits = _find_revisits(hashed_pages, min_revisit_bytes)
    flagged_pages = (
        KeyFilter.of(revisits, "page_id").stored().marked(hashed_pages, "is_suspect")
    )
    candidates = merge(
        flagged_pages.filter("is_suspect"), revisits, ["page_id", "digest"]
    )
    annotated_pages = flagged_pages.filter(~col("is_suspect")).unionByName(
        candidates, allowMissingColumns=True
    )
    return annotated_pages.select(*pages.columns, "response")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per response or revisit with its location, header fields and ``payload`` (null for a revisit).

    ``refers_to`` is the ``record_id`` of a revisit's response. A corrupt archive raises an error.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    return map_batches(files.select("path", "content"), _read_records, _RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Copy ``columns`` to each revisit from its response, and add that response's page id as ``response_page_id``."""
    records = materialize(records, "records")
    original = first(struct("page_id", *columns)).alias("original")
    responses = records.filter(col("record_type") == RESPONSE)
    revisits = records.filter(col("record_type") == REVISIT)
    referenced_responses = responses.join(
        revisits.select(col("refers_to").alias("record_id")).distinct(), "record_id"
    )
    originals = referenced_responses.groupBy(col("record_id").alias("refers_to")).agg(
        original
    )
    inherited_columns = {name: col("original")[name] for name in columns} | {
        "response_page_id": col("original.page_id")
    }
    resolved = (
        merge(revisits, originals, "refers_to", salt_hot_keys=True)
        .withColumns(inherited_columns)
        .drop("original")
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``page_id``, ``digest`` and ``response`` of each revisit, shuffling digests instead of payloads."""
    digests = materialize(
        pages.filter(length("payload") >= min_bytes).drop("payload"), "digests"
    )
    latest = digests.groupBy("digest").agg(
        F.max(struct("page_id", "url")).alias("response"), count("*").alias("n")
    )
    duplicates = merge(
        digests, latest.filter(col("n") > 1), "digest", how="inner", salt_hot_keys=True
    )
    revisits = duplicates.filter(~col("page_id").eqNullSafe(col("response.page_id")))
    return materialize(
        revisits.select("page_id", "digest", "response").distinct(), "revisits"
    )


def _train_dictionary(records: list[bytes], dictionary_bytes: int, level: int) -> bytes:
    if len(records) < _LEAST_SAMPLES:
        records = (records or [_HTTP_HEADER_TEMPLATE.encode()]) * _LEAST_SAMPLES
    return zstandard.train_dictionary(
        dictionary_bytes, records, k=256, d=8, split_point=1.0, level=level
    ).as_bytes()


def _build_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    response: dict | None = None,
) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {
        "WARC-Type": REVISIT if response else RESPONSE,
        "WARC-Record-ID": _record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if response:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                response["page_id"], response["url"], digest, date
            ),
            "WARC-Refers-To-Target-URI": _escape_uri(response["url"]),
            "WARC-Refers-To-Date": date,
        }
    return warc_format.format_record(
        fields,
        _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
        + (b"" if response else payload),
    )


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _escape_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or _DEFAULT_URL
    )


def _build_archives(
    pages: Batches, date: str, dictionary: bytes, archive_bytes: int, level: int
) -> Iterator[Columns]:
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    header = warc_format.build_dictionary_frame(dictionary)
    frames = bytearray()
    # The text writer appends a newline to each file; this trailer wraps it in a skippable frame.
    trailer = warc_format.build_extension_header(1)
    for chunk in iter_chunks(pages, "payload", _CHUNK_BYTES):
        for page in chunk.to_pylist():
            frames += compressor.compress(_build_record(date, **page))
            if len(frames) >= archive_bytes:
                yield [[header + frames + trailer]]
                frames.clear()
    if frames:
        yield [[header + frames + trailer]]


def _rename_archives(folder: Location) -> None:
    """Give output files the WARC suffix, skipping the empty file that Spark writes if its first task has no rows."""

    def rename(name: str) -> None:
        if (folder / name).size():
            (folder / name).rename_to(folder / (name.removesuffix(".txt") + SUFFIX))

    map_concurrently(
        folder.spark,
        rename,
        [name for name in folder.child_names() if name.endswith(".txt")],
    )


def _read_records(files: Batches) -> Iterator[Columns]:
    for batch in files:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            yield from _parse_archive(path, content)


def _parse_archive(path: str, archive: pa.BinaryScalar) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for offset, stored_bytes, record in warc_format.read_frames(archive.as_py()):
        fields, block = warc_format.parse_record(record)
        record_type = fields["warc-type"]
        page_id = fields.get("warc-page-id")
        if record_type in (RESPONSE, REVISIT):
            payload = (
                warc_format.extract_http_payload(block)
                if record_type == RESPONSE
                else None
            )
            metadata = (
                record_type,
                page_id and int(page_id),
                fields["warc-target-uri"],
                fields.get("warc-refers-to"),
            )
            rows.append(
                (
                    path,
                    offset,
                    stored_bytes,
                    fields["warc-record-id"],
                    *metadata,
                    payload,
                )
            )
            buffered_bytes += len(record)
        if buffered_bytes >= _CHUNK_BYTES:
            yield map(list, zip(*rows))
            rows, buffered_bytes = [], 0
    if rows:
        yield map(list, zip(*rows))
