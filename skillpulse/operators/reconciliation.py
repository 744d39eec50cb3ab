"""Comparing a stored history with what the landed responses should have left there."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpulse.operators.history import HISTORY_KEY, changed_keys, latest_rows, payload_fields

#: Payload fields that hold a point in time.
INSTANTS = ("date", "pub_date", "expiry_date")


def expected_rows(batches: list[DataFrame]) -> DataFrame:
    """Per posting and day, the ``fields`` of the record that loading all ``batches`` would leave.

    Batches are stored history rows with their ``_order``. Only hashes of field values are
    shuffled, not the payloads.
    """
    rows = reduce(DataFrame.unionByName, (b.select(*HISTORY_KEY, payload_fields(F.col("payload"), INSTANTS).alias("fields"), "_order") for b in batches))
    return latest_rows(rows, HISTORY_KEY, ["_order"]).drop("_order")


def reconcile(expected: DataFrame, current: DataFrame) -> DataFrame:
    """Posting days that are missing from the history, unexpected there, or stored with other values.

    Only days on which a source has expected rows are judged. ``changed_fields`` names the
    differing payload fields of changed rows and is empty for the others.
    """
    # One row per source and day: bounded by the calendar, safe to broadcast.
    judged = F.broadcast(expected.select("source", "snapshot_date").distinct())
    stored = current.join(judged, ["source", "snapshot_date"], "left_semi")
    stored = stored.select(*HISTORY_KEY, F.struct(payload_fields(F.col("payload"), INSTANTS).alias("fields")).alias("stored"))
    both = expected.select(*HISTORY_KEY, F.struct("fields").alias("expected")).join(stored, HISTORY_KEY, "full")
    status = F.when(F.col("stored").isNull(), "missing").when(F.col("expected").isNull(), "unexpected").otherwise("changed")
    # A stored payload that is no JSON object has no fields, so all expected ones differ.
    known = F.coalesce("stored.fields", F.create_map().cast("map<string,bigint>"))
    changed = F.when(status == "changed", changed_keys(F.col("expected.fields"), known)).otherwise(F.array().cast("array<string>"))
    out = both.select("source", "source_job_id", "snapshot_date", status.alias("status"), changed.alias("changed_fields"))
    return out.where((F.col("status") != "changed") | (F.size("changed_fields") > 0))
