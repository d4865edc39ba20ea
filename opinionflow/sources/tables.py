"""Landed input tables, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opinionflow import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table ``<tables_dir>/<name>.parquet``.

    Project tables are read with their declared schema so that a drifting
    file fails loudly instead of changing types downstream.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = schemas.TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
