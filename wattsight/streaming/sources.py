"""Streaming sources with declared schemas."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattsight.session import is_directory, table_path
from wattsight.sources.tables import SCHEMAS


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path`` with a declared schema.

    ``path`` may be a folder that receives files, or one Parquet file; a file
    is streamed by watching its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, name = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of table ``name`` of ``tables_dir``."""
    return file_stream(spark, table_path(tables_dir, name), SCHEMAS[name], max_files_per_trigger)
