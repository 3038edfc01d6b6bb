"""Path utilities for any file system the Spark session can access, using the Hadoop client."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Metadata that identifies a version of a file. `file` is a percent-encoded URI.
FILE_METADATA_SCHEMA = "file string, bytes bigint, modified timestamp"


@dataclass(frozen=True)
class Location:
    """A file or folder path. Only `own_files` uses it to delete files."""

    uri: str
    _file_system: Any
    _path_class: Any

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> Location:
        """Resolve `path` the way the session's readers and writers would."""
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = path_class(str(path))
        file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        return cls(
            file_system.makeQualified(hadoop_path).toString(), file_system, path_class
        )

    def __truediv__(self, child: str) -> Location:
        return self.resolve(f"{self.uri}/{child}")

    def resolve(self, uri: str) -> Location:
        """Return the location of a fully qualified URI on the same file system."""
        return Location(uri, self._file_system, self._path_class)

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        """The parent folder."""
        return self.resolve(self.uri.rpartition("/")[0])

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._path())

    def size_in_bytes(self) -> int:
        """Return the size of this file, or the total size of all files under this folder."""
        return self._file_system.getContentSummary(self._path()).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this folder that match a glob."""
        statuses = self._file_system.globStatus((self / pattern)._path()) or []
        depth = pattern.partition(",")[0].count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def find_all(self, patterns: Collection[str]) -> list[str]:
        """Find paths matching any of the globs in one call. The globs must have equal depth."""
        return sorted({*self.find("{" + ",".join(patterns) + "}")}) if patterns else []

    def find_first(self, pattern: str) -> Location | None:
        """Return one glob match or None, following only the first match at each path level."""
        location = self
        for segment in pattern.strip("/").split("/"):
            if not (
                statuses := self._file_system.globStatus((location / segment)._path())
            ):
                return None
            location = location / statuses[0].getPath().getName()
        return location

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._path())

    def move_to(self, target: Location) -> None:
        """Rename to `target`, which must not exist yet."""
        target.parent.make_folder()
        if target.exists() or not self._file_system.rename(
            self._path(), target._path()
        ):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def create(self, content: bytes = b"") -> None:
        """Write a small new file."""
        stream = self._file_system.create(self._path(), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read(self) -> bytes:
        """Read a small file into memory."""
        stream = self._file_system.open(self._path())
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def delete_file(self) -> None:
        """Delete this file. Fails on a non-empty folder."""
        self._file_system.delete(self._path(), False)

    def _path(self) -> Any:
        return self._path_class(self.uri)


def file_metadata_columns() -> list[Column]:
    """Return the `FILE_METADATA_SCHEMA` columns for each row's source file."""
    metadata_fields = {
        "file": "file_path",
        "bytes": "file_size",
        "modified": "file_modification_time",
    }
    return [
        col(f"_metadata.{field}").alias(name) for name, field in metadata_fields.items()
    ]


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list data files as `FILE_METADATA_SCHEMA` rows, without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load([without_globs(path) for path in paths]).select(
        *file_metadata_columns()
    )


def literal_path(file: str) -> str:
    """Convert a metadata `file` URI to a path that Spark's readers match to that file only."""
    return without_globs(unquote(file))


def without_globs(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def empty_parquet(schema: StructType) -> bytes:
    """Return the bytes of an empty Parquet file with the given schema."""
    return to_parquet_bytes(to_arrow_schema(schema).empty_table())


def to_parquet_bytes(table: pa.Table) -> bytes:
    """Serialize a small Arrow table to Parquet in memory."""
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink)
    return sink.getvalue().to_pybytes()
