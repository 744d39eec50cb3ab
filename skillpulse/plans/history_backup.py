"""Encrypted backups of the raw snapshot histories, each proved by restoring from it.

Every row is encrypted with AES-GCM: its payload as it is, its other columns as one JSON
object. The key reaches the tasks through a one-row table, so it is in no query plan or log.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpulse.plans.history_jobs import stage_table
from skillpulse.plans.inputs import Tables
from skillpulse.schemas import RAW_SNAPSHOTS
from skillpulse.session import new_run_dir

HISTORIES = ["paged_snapshots", "flat_snapshots"]
_ROW = "raw_id bigint, source string, source_job_id string, snapshot_date date, loaded_at bigint, run_id string"


class BackupError(Exception):
    """A backup does not give back the rows it was made from."""


def _row_text() -> Column:
    """All columns but the payload as JSON, the load time in microseconds."""
    return F.to_json(F.struct("raw_id", "source", "source_job_id", "snapshot_date", F.unix_micros("loaded_at").alias("loaded_at"), "run_id"))


def _key_column(spark: SparkSession, key: bytes) -> Column:
    return spark.createDataFrame([(bytearray(key),)], "key binary").scalar()


def write_backup(raw: DataFrame, path: str, key: bytes) -> None:
    """Write all rows of a raw history to ``path``, encrypted with a key of 16, 24 or 32 bytes."""
    secret = _key_column(raw.sparkSession, key)
    raw.select(F.aes_encrypt(_row_text().cast("binary"), secret).alias("row"),
               F.aes_encrypt(F.col("payload").cast("binary"), secret).alias("payload")).write.parquet(path)


def read_backup(spark: SparkSession, path: str, key: bytes) -> DataFrame:
    """The rows of a backup, as they were; a wrong key fails."""
    secret = _key_column(spark, key)
    row = F.from_json(F.aes_decrypt("row", secret).cast("string"), _ROW)
    rows = spark.read.schema("row binary, payload binary").parquet(path).select(row.alias("r"), F.aes_decrypt("payload", secret).cast("string").alias("payload"))
    return rows.select("r.*", "payload").withColumn("loaded_at", F.timestamp_micros("loaded_at")).select(*RAW_SNAPSHOTS.names)


def check_equal(original: DataFrame, restored: DataFrame) -> None:
    """Fail unless both hold the same rows equally often; only digests of rows are shuffled."""
    def digests(df: DataFrame, side: int) -> DataFrame:
        return df.select(F.sha2(_row_text(), 256).alias("row"), F.sha2("payload", 256).alias("payload"), F.lit(side).alias("side"))

    both = digests(original, 1).unionByName(digests(restored, -1))
    if not both.groupBy("row", "payload").agg(F.sum("side").alias("more")).where("more <> 0").isEmpty():
        raise BackupError("the restored rows differ from the original ones")


def backup_and_restore(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """Back up both raw histories, restore them from the backup alone, and return the restored rows.

    Without ``key`` a new one is made, and only this call can read the backup.
    """
    t, root, key = Tables(spark, folder), new_run_dir(spark, "backup"), key or secrets.token_bytes(32)
    restored = []
    for name in HISTORIES:
        write_backup(t.read(name), f"{root}/{name}", key)
        rows = stage_table(spark, read_backup(spark, f"{root}/{name}", key), f"{root}/restored/{name}")
        check_equal(t.read(name), rows)
        restored.append(rows.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, restored)
