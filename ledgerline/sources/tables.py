"""Typed scans of the store's tables.

A table ``name`` under ``location`` is the Parquet data at
``{location}/{name}.parquet`` (a file or a folder of files).  Scans always use
the fixed schema from :mod:`ledgerline.schemas`, so column pruning and filter
pushdown reach the Parquet reader and no job pays for schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schemas import TABLES


def table_path(location: str, name: str) -> str:
    """Location of table ``name`` under ``location``."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Batch scan of one table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(location, name))


def read_stream(spark: SparkSession, location: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of one table: every Parquet file that lands in the table's
    folder (or the single file itself) becomes input of the next micro-batch."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A file source needs a folder or a pattern; this pattern matches only the table itself,
    # be it a folder or a single file, in any file system.
    path = table_path(location, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
