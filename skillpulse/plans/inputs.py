"""The project's input tables, read from one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skillpulse.sources.tables import read_table


# Session settings every job needs: a snapshot day is a UTC calendar day, and a JSON
# object with a repeated key keeps the last value, as common JSON parsers do.
JOB_CONF = {"spark.sql.session.timeZone": "UTC", "spark.sql.variant.allowDuplicateKeys": "true"}


def use_job_settings(spark: SparkSession) -> None:
    """Set the session up as every job needs it."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


@dataclass(frozen=True)
class Tables:
    """Lazy readers for the tables stored as ``<name>.parquet`` in ``folder``."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        use_job_settings(self.spark)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def paged_snapshots(self) -> DataFrame:
        return self.read("paged_snapshots")

    @property
    def flat_snapshots(self) -> DataFrame:
        return self.read("flat_snapshots")

    @property
    def tech_keywords(self) -> DataFrame:
        return self.read("tech_keywords")

    @property
    def feed_sources(self) -> DataFrame:
        return self.read("feed_sources")

    @property
    def board_pages(self) -> DataFrame:
        return self.read("board_pages")

    @property
    def board_dumps(self) -> DataFrame:
        return self.read("board_dumps")
