"""File and directory operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import re
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory on local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._hadoop_path.getName()

    @property
    def qualified(self) -> "Location":
        """This location as a fully qualified path, including the file system scheme."""
        return Location(
            self.spark, self._files.makeQualified(self._hadoop_path).toString()
        )

    @property
    def parent(self) -> "Location":
        return Location(self.spark, self.qualified._hadoop_path.getParent().toString())

    def lies_in(self, directory: "Location") -> bool:
        return f"{self.qualified.path}/".startswith(f"{directory.qualified.path}/")

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._files.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._hadoop_path).getLen()

    def child_names(self) -> list[str]:
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._hadoop_path)
        )

    def as_pattern(self) -> str:
        """Return a glob pattern that matches only this location."""
        return (
            self.parent / ("{" + re.sub(r"([\\{}\[\]*?,])", r"\\\1", self.name) + "}")
        ).path

    def rename_to(self, target: "Location") -> None:
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete this location recursively. Only use on directories created by the current run."""
        self._files.delete(self._hadoop_path, True)

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create the file atomically by writing a temporary file and renaming it."""
        temp_file = self.parent / f".{uuid.uuid4().hex}.draft"
        temp_file.write_text(text)
        temp_file.rename_to(self)

    def read_text(self) -> str:
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
