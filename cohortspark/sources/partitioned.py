"""A partitioned Parquet table that overwrites a subset of partitions atomically, leaving the others untouched.

Spark's dynamic partition overwrite swaps partitions one by one, so a failure leaves a mix of old and new data. Here each
load writes to its own directory, then commits with a single rename a manifest that maps each partition to its load.
Nothing is deleted: the table owner may remove partition directories that the latest manifest does not reference.
"""

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohortspark.functions.names import col, quote_columns, require_columns
from cohortspark.sources.filesystem import Location

PARTITION_STATUSES = ("kept", "replaced", "added")

# Hidden from Spark's readers, so a read that bypasses the manifest finds no data rather than multiple versions.
_LISTS, _LOADS = "_lists", "_loads"


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer table whose partitions are identified by directory name, such as ``period=2150``."""

    folder: Location

    def exists(self) -> bool:
        return not self.folder.is_file() and bool(self._list_names())

    def read(
        self, partitions: Iterable[str] | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the current version of all partitions, or only the given ones. Supports partition pruning."""
        manifest = self._latest()
        loads_dir = self.folder / _LOADS
        load_by_partition = manifest["partitions"]
        schema = schema or StructType.fromJson(manifest["schema"])
        paths = [
            (loads_dir / load_by_partition[name] / name).path
            for name in (load_by_partition if partitions is None else partitions)
        ]
        reader = self.folder.spark.read.schema(schema)
        return (
            (reader.option("basePath", loads_dir.path) if paths else reader)
            .parquet(*paths)
            .select(*quote_columns(schema.names))
        )

    def replace(self, df: DataFrame, partition_column: str) -> dict[str, list[str]]:
        """Overwrite the partitions of ``partition_column`` that are present in ``df``.

        The first load creates the table and sets its schema. Returns the partition names grouped by status.
        """
        require_columns(df, partition_column)
        manifest = (
            self._latest()
            if self.exists()
            else dict(
                column=partition_column, schema=df.schema.jsonValue(), partitions={}
            )
        )
        schema = StructType.fromJson(manifest["schema"])
        if partition_column != manifest["column"] or dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(
                f"{self.folder.path} holds {schema.simpleString()} by {manifest['column']}"
            )
        load_dir = self.folder / _LOADS / f"_load={uuid.uuid4().hex}x"
        df.hint("rebalance", col(partition_column)).write.parquet(
            load_dir.path, partitionBy=partition_column
        )

        existing = set(manifest["partitions"])
        written = {name for name in load_dir.child_names() if "=" in name}
        new_manifest = manifest | {
            "partitions": manifest["partitions"]
            | dict.fromkeys(sorted(written), load_dir.name)
        }
        version = (
            max(
                (int(name.removesuffix(".json")) for name in self._list_names()),
                default=0,
            )
            + 1
        )
        (self.folder / _LISTS / f"{version:010d}.json").publish_text(
            json.dumps(new_manifest, indent=2)
        )
        return dict(
            zip(
                PARTITION_STATUSES,
                map(
                    sorted, (existing - written, existing & written, written - existing)
                ),
            )
        )

    def _list_names(self) -> list[str]:
        return [
            name
            for name in (self.folder / _LISTS).child_names()
            if name.endswith(".json")
        ]

    def _latest(self) -> dict:
        if not (manifest_names := self._list_names()):
            raise FileNotFoundError(f"No partitioned table at {self.folder.path}")
        return json.loads((self.folder / _LISTS / manifest_names[-1]).read_text())
