"""Tables and files that a job stores in the cluster's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpulse.session import new_run_dir

#: Most rows of a key list that is copied to every executor: 5 million longs, about 40 MB.
BROADCAST_KEYS = 5_000_000


def use_small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers a thousand rows and 16 MB at a time, which bounds their memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    It cuts the lineage, so lost executors cost no earlier work, and fixes values that
    a second evaluation could give differently, such as generated row ids.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _by_keys(df: DataFrame, keys: DataFrame, column: str, how: str) -> DataFrame:
    small = keys.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS
    return df.join(F.broadcast(keys) if small else keys, column, how)


def keep_keys(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows of ``df`` whose ``column`` is in ``keys`` (stored, one column of that name).

    A key list of at most ``BROADCAST_KEYS`` rows is broadcast, so that wide rows are not
    shuffled; a longer one is joined by a shuffle. The result is the same.
    """
    return _by_keys(df, keys, column, "left_semi")


def drop_keys(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows of ``df`` whose ``column`` is null or not in ``keys``; joined as in ``keep_keys``."""
    return _by_keys(df, keys, column, "left_anti")
