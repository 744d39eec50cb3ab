"""The technology dictionary: technology, keyword and group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skillpulse.schemas import TECH_KEYWORDS


def load_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read the dictionary from Parquet or from a CSV with a header row; values unchanged."""
    if path.lower().endswith(".csv"):
        return spark.read.csv(path, header=True, schema=TECH_KEYWORDS)
    return spark.read.schema(TECH_KEYWORDS).parquet(path).select("technology", "keyword", "tech_group")
