"""Snapshot history: the current row per posting and day, and analytics over listed days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HISTORY_KEY = ["source", "source_job_id", "snapshot_date"]
RAW_ORDER = ["loaded_at", "raw_id"]


def latest_rows(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    A ``row_number() = 1`` window: Spark plans a per-group limit before the shuffle, so
    repeated keys and exact copies shrink map-side, and one sort serves the pick. Keys are
    per posting and day, so no group is hot.
    """
    latest_first = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(latest_first)).where(F.col("_rn") == 1).drop("_rn")


def current_snapshots(raw: DataFrame) -> DataFrame:
    """One row per (source, source_job_id, snapshot_date): the latest load, ties by raw_id.

    Rows with a null run_id are kept; exact copies collapse to one row.
    """
    return latest_rows(raw, HISTORY_KEY, RAW_ORDER)


def posting_lifetimes(current: DataFrame) -> DataFrame:
    """Per (source, source_job_id): first and last listed day, days listed and days missed."""
    out = current.groupBy("source", "source_job_id").agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.count_distinct("snapshot_date").cast("int").alias("days_listed"))
    return out.withColumn(
        "missing_days",
        (F.datediff("last_seen", "first_seen") + 1 - F.col("days_listed")).cast("int"))


def daily_posting_churn(current: DataFrame) -> DataFrame:
    """Per feed and day: postings listed, appearing for the first time, returning and dropped.

    Each posting-day row learns, by a window over the posting's own days, whether it was
    listed on the feed's previous snapshot day and whether it was seen before; drops are
    counted on the day after a posting's listed day when that next feed day misses it.
    The windows partition by posting, so no feed-wide group is ever held in one task.
    """
    listed = current.select("source", "source_job_id", "snapshot_date").distinct()
    feed_days = listed.select("source", "snapshot_date").distinct()
    day_order = Window.partitionBy("source").orderBy("snapshot_date")
    feed_days = feed_days.select(
        "source", "snapshot_date",
        F.lag("snapshot_date").over(day_order).alias("prev_feed_day"),
        F.lead("snapshot_date").over(day_order).alias("next_feed_day"))
    # One row per feed and day: bounded by the calendar, safe to broadcast.
    rows = listed.join(F.broadcast(feed_days), ["source", "snapshot_date"])
    by_posting = Window.partitionBy("source", "source_job_id").orderBy("snapshot_date")
    rows = rows.select(
        "*",
        F.lag("snapshot_date").over(by_posting).alias("prev_listed"),
        F.lead("snapshot_date").over(by_posting).alias("next_listed"))
    per_day = rows.groupBy("source", "snapshot_date").agg(
        F.count("*").alias("listed"),
        F.count_if(F.col("prev_listed").isNull()).alias("appeared"),
        F.count_if(F.col("prev_listed").isNotNull()
                   & (F.col("prev_listed") != F.col("prev_feed_day"))).alias("returned"))
    drops = (rows.where(F.col("next_feed_day").isNotNull()
                        & (F.col("next_listed").isNull() | (F.col("next_listed") != F.col("next_feed_day"))))
             .groupBy("source", F.col("next_feed_day").alias("snapshot_date"))
             .agg(F.count("*").alias("dropped")))
    return (per_day.join(drops, ["source", "snapshot_date"], "left")
            .select("source", "snapshot_date", "listed", "appeared", "returned",
                    F.coalesce("dropped", F.lit(0)).cast("bigint").alias("dropped")))


def payload_fields(payload: Column, instants: tuple[str, ...] = ()) -> Column:
    """Each top-level key of a payload with a hash of its value; NULL if the payload is no JSON object.

    Equal JSON values have equal hashes, however they are spaced, ordered or spelled. The fields
    ``instants`` hold points in time, which are equal in any spelling and offset.
    """
    def digest(key, value):
        canonical = _canonical_json(value)
        if not instants:
            return F.xxhash64(canonical)
        at = F.unix_micros(F.try_variant_get(value, "$", "string").try_cast("timestamp"))
        return F.xxhash64(F.when(key.isin(*instants), F.coalesce(F.concat(F.lit("at "), at), canonical)).otherwise(canonical))

    return F.transform_values(F.try_variant_get(F.try_parse_json(payload), "$", "map<string,variant>"), digest)


def changed_keys(fields: Column, others: Column) -> Column:
    """The keys, ascending, whose values differ or that only one of two ``payload_fields`` has."""
    keys = F.array_union(F.map_keys(fields), F.map_keys(others))
    return F.array_sort(F.filter(keys, lambda k: ~F.coalesce(fields[k] == others[k], F.lit(False))))


def posting_changes(current: DataFrame) -> DataFrame:
    """Rows whose payload differs from the posting's previous listed row, with changed keys.

    Payloads compare as parsed JSON: each top-level value is re-serialized from its
    variant, so key order, spacing and number spelling do not matter. Only a hash of each
    value is shuffled, not the payload.
    """
    canon = current.select(*HISTORY_KEY, payload_fields(F.col("payload")).alias("fields"))
    w = Window.partitionBy("source", "source_job_id").orderBy("snapshot_date")
    paired = canon.select("*", F.lag("fields").over(w).alias("prev_fields"),
                          F.lag("snapshot_date").over(w).alias("prev_date"))
    paired = paired.where(F.col("prev_date").isNotNull())
    changed = changed_keys(F.col("fields"), F.col("prev_fields"))
    out = paired.select("source", "source_job_id", "snapshot_date", "prev_date",
                        changed.alias("changed_fields"))
    return out.where(F.size("changed_fields") > 0)


_DOUBLE = r"^(FLOAT|DOUBLE)$"
# A string, which stays, or a whole number that is written with a fraction of 0.
_WHOLE_DOUBLE = r'("(?:[^"\\]|\\.)*+")|(?<![0-9.])([0-9]++)\.0(?![0-9eE])'


def _canonical_scalar(value):
    """Text of a JSON value in which equal numbers look alike, however they were spelled.

    Integers and decimals keep all their digits. Only a number with an exponent is a double;
    it is written as a decimal where that loses nothing.
    """
    double = F.try_variant_get(value, "$", "double")
    exact = double.try_cast("decimal(38,18)")
    plain = F.when(exact.cast("double") == double, F.regexp_replace(exact.cast("string"), r"\.?0+$", ""))
    return F.when(F.schema_of_variant(value).rlike(_DOUBLE), F.coalesce(plain, double.cast("string"))).otherwise(
        F.regexp_replace(F.to_json(value), _WHOLE_DOUBLE, "$1$2"))


def _canonical_json(value):
    """Canonical text of a top-level payload value; arrays are canonicalized per element."""
    elements = F.try_variant_get(value, "$", "array<variant>")
    return (F.when(elements.isNotNull(), F.to_json(F.transform(elements, _canonical_scalar)))
            .otherwise(_canonical_scalar(value)))
