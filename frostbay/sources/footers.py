"""Read the schemas of many Parquet files from their footers on the executors."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, lit

from frostbay.sources.files import list_files, literal_path


class StoredColumn(NamedTuple):
    """A column's name as stored in a file, and its Arrow type name."""

    name: str
    kind: str


def group_files_by_schema(
    spark: SparkSession, folders: Sequence[str]
) -> dict[tuple[StoredColumn, ...], list[str]]:
    """Recursively find the non-empty Parquet files in `folders` and group them by schema.

    Each footer takes one small PyArrow read. If PyArrow cannot access a file, e.g. because only
    the Spark session has the URI scheme or credentials, Spark reads the entire file instead.
    """
    files_df = list_files(spark, folders).where(col("file").endswith(".parquet"))
    groups = _group_by_footer_schema(files_df, lit(None).cast("binary"))
    if unreachable_files := groups.pop(None, None):
        binary_df = spark.read.format("binaryFile").load(
            [literal_path(file) for file in unreachable_files]
        )
        content_df = binary_df.select(
            "content", col("_metadata.file_path").alias("file")
        )
        for schema_json, files in _group_by_footer_schema(
            content_df, col("content")
        ).items():
            groups.setdefault(schema_json, []).extend(files)
    return {
        tuple(StoredColumn(*column) for column in json.loads(schema_json)): sorted(
            files
        )
        for schema_json, files in groups.items()
        if schema_json
    }


def _group_by_footer_schema(
    files_df: DataFrame, content: Column
) -> dict[str | None, list[str]]:
    """Group files by JSON schema, with unreachable files under None and empty files under "".

    The helpers are nested so they are pickled by value and run on workers without this package.
    """

    def read_schema(file: str, data: bytes | None) -> str | None:
        try:
            if data is not None:
                footer = pq.read_metadata(pa.BufferReader(data))
            else:
                file_system, path = FileSystem.from_uri(
                    file.replace("s3a://", "s3://", 1)
                )
                footer = pq.read_metadata(path, filesystem=file_system)
        except (OSError, pa.ArrowException) as error:
            if data is None:
                return None
            raise ValueError(f"{file} is not a Parquet file") from error
        int96_columns = {
            column.name for column in footer.schema if column.physical_type == "INT96"
        }
        columns = [
            (
                field.name,
                "timestamp[us]" if field.name in int96_columns else str(field.type),
            )
            for field in footer.schema.to_arrow_schema()
            if not pa.types.is_null(field.type)
        ]
        return json.dumps(sorted(columns)) if footer.num_rows else ""

    def read_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schemas = map(
                read_schema, batch["file"].to_pylist(), batch["content"].to_pylist()
            )
            yield pa.record_batch(
                {"file": batch["file"], "columns": pa.array(schemas, pa.string())}
            )

    input_df = files_df.select("file", content.alias("content"))
    schemas_df = input_df.mapInArrow(read_schemas, "file string, columns string")
    return dict(schemas_df.groupBy("columns").agg(collect_list("file")).collect())
