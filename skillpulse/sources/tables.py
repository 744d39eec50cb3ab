"""Reading the project's Parquet tables with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skillpulse.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder``, stored as ``<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; known tables get their declared schema, so types never drift."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
