"""Histories with one row per unchanged stretch of days, and the daily rows they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillpulse.operators.history import HISTORY_KEY, payload_fields


class CompactionError(Exception):
    """A compact history does not give back the daily history it was made from."""


def _state(payload: Column) -> Column:
    """A hash that equal payloads share; one that is no JSON object equals only its own text."""
    fields = payload_fields(payload)
    return F.when(fields.isNull(), F.xxhash64(payload)).otherwise(F.xxhash64(F.array_sort(F.map_entries(fields))))


def compact_history(current: DataFrame) -> DataFrame:
    """One row per posting and longest run of successive days with equal payloads.

    ``current`` has one row per posting and day. The payload is that of the run's first day. A
    posting has at most one row a day, so no window holds more than the calendar.
    """
    posting = Window.partitionBy("source", "source_job_id")
    by_day = posting.orderBy("snapshot_date")
    rows = current.select(*HISTORY_KEY, "payload", _state(F.col("payload")).alias("state"))
    rows = rows.select("*", F.lag("snapshot_date").over(by_day).alias("day_before"), F.lag("state").over(by_day).alias("state_before"),
                       F.max("snapshot_date").over(posting).alias("last_day"))
    goes_on = (F.datediff("snapshot_date", "day_before") == 1) & (F.col("state") == F.col("state_before"))
    starts = rows.where(~F.coalesce(goes_on, F.lit(False)))
    # A run ends on the posting's last listed day before the next run starts.
    end = F.coalesce(F.lead("day_before").over(by_day), "last_day")
    return starts.select("source", "source_job_id", F.col("snapshot_date").alias("valid_from"), end.alias("valid_to"), "payload")


def daily_history(compact: DataFrame) -> DataFrame:
    """The daily rows that a compact history stands for."""
    return compact.select("source", "source_job_id", F.explode(F.sequence("valid_from", "valid_to")).alias("snapshot_date"), "payload")


def check_rebuilt(current: DataFrame, rebuilt: DataFrame) -> None:
    """Fail unless both hold the same posting days, each once and with equal payloads."""
    def states(df: DataFrame, side: int) -> DataFrame:
        return df.select(*HISTORY_KEY, _state(F.col("payload")).alias("state"), F.lit(side).alias("side"))

    both = states(current, 1).unionByName(states(rebuilt, -1))
    wrong = both.groupBy(*HISTORY_KEY, "state").agg(F.sum("side").alias("more")).where("more <> 0")
    if not wrong.isEmpty():
        raise CompactionError("the days rebuilt from the compact history differ from the current rows")
