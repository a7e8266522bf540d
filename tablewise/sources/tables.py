"""Readers for a folder of tables stored as ``<name>.parquet``.

Every read declares its schema, so a file with a drifted type fails loudly
instead of silently changing a query's arithmetic. Catalyst prunes columns and
pushes filters into these scans, so callers select only what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewise.sources.schemas import FILM_SCHEMAS, SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def read_film_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The fifteen film rental tables of folder ``root``, with declared schemas."""
    return {name: spark.read.schema(schema).parquet(table_path(root, name))
            for name, schema in FILM_SCHEMAS.items()}


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None):
    """Read table ``name`` as a stream of parquet files.

    ``root/name.parquet`` may be a single file or a folder that keeps receiving
    files; a bracket glob lets the file source watch either.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
