"""Histories, load counts and demand, stored as Parquet.

A load writes the days it changes and its counts as a new version of both tables. They take
effect together, once the version's name is added to the commits beside the tables; what an
interrupted load wrote is never read. Of a day that several versions hold, the latest counts.

The demand table is rebuilt from the histories at any time, so there whole day partitions are
simply overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


READY_MARKER = "_READY"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when anything has been written to ``path``."""
    fs, written = _fs_path(spark, path)
    return bool(fs.exists(written))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` has completed.

    The marker is this library's own: a dynamic partition overwrite does not keep the
    committer's ``_SUCCESS`` file, and a crashed first write must not count as a table.
    """
    fs, marker = _fs_path(spark, f"{path}/{READY_MARKER}")
    return bool(fs.exists(marker))


def mark_ready(spark: SparkSession, path: str) -> None:
    """Record that a write to ``path`` completed."""
    fs, marker = _fs_path(spark, f"{path}/{READY_MARKER}")
    fs.create(marker, True).close()


def _by_day(df: DataFrame) -> DataFrame:
    # Small days share a task and a large one (an archive import) is split by size.
    return df.hint("rebalance", "snapshot_date")


def write_table(df: DataFrame, path: str) -> None:
    """Write the whole table, replacing any earlier one, and mark it ready."""
    (_by_day(df).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("snapshot_date").parquet(path))
    mark_ready(df.sparkSession, path)


def overwrite_days(df: DataFrame, path: str, days: DataFrame) -> None:
    """Replace the day partitions of ``days``, also those that ``df`` has no rows for; other days stay.

    A dynamic overwrite leaves a day without new rows as it was, so each day also gets one
    row that holds nothing but the day. ``read_stored`` leaves these rows out.
    """
    marked = df.unionByName(days.select("snapshot_date").distinct(), allowMissingColumns=True)
    (_by_day(marked).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date").parquet(path))
    mark_ready(df.sparkSession, path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType, key: str) -> DataFrame:
    """Read the rows of a stored table; ``key`` is a column that every row fills."""
    return spark.read.schema(schema).parquet(path).where(F.col(key).isNotNull())


def stored_days(spark: SparkSession, path: str) -> DataFrame:
    """The days that a stored table has written, empty ones included."""
    return spark.read.schema("snapshot_date date").parquet(path).distinct()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """The names in a folder, sorted; none if it does not exist."""
    fs, path = _fs_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(path)) if fs.exists(path) else []


def add_name(spark: SparkSession, folder: str, name: str) -> None:
    """Add an empty file, which appears at once or not at all."""
    fs, path = _fs_path(spark, f"{folder}/{name}")
    fs.create(path, True).close()


def _commits(path: str) -> str:
    return f"{path.rsplit('/', 1)[0]}/_commits"


def new_version(spark: SparkSession, path: str, run: str = "") -> str:
    """A name for the next version of the table and of those beside it; versions of later runs sort behind."""
    return f"{run}.{len(names_in(spark, _commits(path))):08}.{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, path: str, version: str) -> None:
    """Let a version of the table and of those beside it take effect."""
    add_name(spark, _commits(path), version)


def versions(spark: SparkSession, path: str, before: str | None = None) -> list[str]:
    """The table's committed versions, oldest first; with ``before`` only those of earlier runs."""
    written = {name.removeprefix("version=") for name in names_in(spark, path)}
    return [v for v in names_in(spark, _commits(path)) if v in written and (before is None or v < before)]


def latest_of_runs(found: list[str]) -> list[str]:
    """Of a named run that was repeated, only the last attempt; of loads without a run, all."""
    return [v for v, after in zip(found, [*found[1:], ""]) if v.startswith(".") or v.split(".")[0] != after.split(".")[0]]


def write_version(df: DataFrame, path: str, version: str) -> None:
    """Write a version of a table that grows with each of them, such as load counts."""
    df.write.parquet(f"{path}/version={version}")


def write_days(df: DataFrame, path: str, version: str, days: DataFrame) -> None:
    """Write a version that replaces ``days``, also those that ``df`` has no rows for."""
    marked = df.unionByName(days.select("snapshot_date").distinct(), allowMissingColumns=True)
    _by_day(marked).write.partitionBy("snapshot_date").parquet(f"{path}/version={version}")


def read_versions(spark: SparkSession, path: str, found: list[str], schema: T.StructType) -> DataFrame:
    """All rows of the versions ``found``, with the column ``version``."""
    whole = T.StructType([f for f in schema.fields if f.name != "snapshot_date"] + [T.StructField("version", T.StringType()), T.StructField("snapshot_date", T.DateType())])
    return spark.read.schema(whole).option("basePath", path).parquet(*(f"{path}/version={v}" for v in found))


def latest_of_days(rows: DataFrame) -> DataFrame:
    """Each day with the latest version that holds it: one row per day."""
    return rows.groupBy("snapshot_date").agg(F.max("version").alias("version"))


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a stored table (quarantine and load-stat logs)."""
    df.write.mode("append").parquet(path)
