"""Overwrite an output without exposing a partial write or losing the previous version.

Spark's overwrite mode deletes the target before it reads the input, which destroys a table that is
rewritten in place. Here an output is written to a staging directory and renamed to the target when complete.
Nothing is deleted: previous versions stay under ``<parent>/_versions/<name>/`` until their owner
removes them. The swap requires atomic directory renames and a single writer per output.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from cohortspark.sources.filesystem import Location

VERSIONS_FOLDER = "_versions"
_OUTGOING_FOLDER = "outgoing"


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[Location]:
    """Yield a staging location that is renamed to ``path`` if the block exits without an error."""
    target = Location(spark, path)
    staging_dir = _versions(target) / _make_timestamped_name("staged")
    yield staging_dir
    _recover_interrupted_swap(target)
    try:
        if target.exists():
            target.rename_to(_versions(target) / _OUTGOING_FOLDER)
        staging_dir.rename_to(target)
    finally:
        _recover_interrupted_swap(target)


def resolve_current_version(spark: SparkSession, path: str) -> Location:
    """Return the location to read: ``path``, or the outgoing version if a swap was interrupted between renames."""
    target = Location(spark, path)
    if target.exists():
        return target
    outgoing_dir = _versions(target) / _OUTGOING_FOLDER
    return outgoing_dir if outgoing_dir.exists() else target


def archive_output(spark: SparkSession, path: str) -> None:
    """Move a previous run's output to the versions directory. Use when the current run does not produce it."""
    target = Location(spark, path)
    if not _versions(target).exists():
        return
    _recover_interrupted_swap(target)
    if target.exists():
        target.rename_to(_versions(target) / _make_timestamped_name("replaced"))


def _recover_interrupted_swap(target: Location) -> None:
    """Archive the outgoing version if the new one was published, otherwise restore it."""
    versions_dir = _versions(target)
    outgoing_dir = versions_dir / _OUTGOING_FOLDER
    if outgoing_dir.exists():
        outgoing_dir.rename_to(
            versions_dir / _make_timestamped_name("replaced")
            if target.exists()
            else target
        )


def _versions(target: Location) -> Location:
    return target.parent / VERSIONS_FOLDER / target.name


def _make_timestamped_name(prefix: str) -> str:
    return f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
