"""Data-quality checks: model not-null tests, raw-table constraints, quarantine, attribution."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpulse.functions.json import field, is_json
from skillpulse.operators.validate import checked_flat_records, checked_paged_records, record_id_text
from skillpulse.schemas import FLAT_SOURCE, PAGED_SOURCE


def check_not_null(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """(model, column_name, failures, passed) for each column, from one aggregate pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    long = counts.unpivot([], columns, "column_name", "failures")
    return long.select(F.lit(model).alias("model"), "column_name", "failures",
                       (F.col("failures") == 0).alias("passed"))


def run_model_tests(stg_paged: DataFrame, stg_flat: DataFrame, tags: DataFrame, demand: DataFrame) -> DataFrame:
    """The thirteen not-null tests over staged postings, tags and the demand table."""
    parts = [
        check_not_null(stg_paged, "stg_paged", ["source_job_id", "snapshot_date", "title"]),
        check_not_null(stg_flat, "stg_flat", ["source_job_id", "snapshot_date", "title"]),
        check_not_null(tags, "tags", ["source_job_id", "snapshot_date", "category"]),
        check_not_null(demand, "demand", ["snapshot_date", "technology", "tech_group", "job_count"]),
    ]
    return reduce(DataFrame.unionByName, parts)


RAW_REQUIRED = ["source", "source_job_id", "snapshot_date", "loaded_at", "payload"]


def check_raw_constraints(raw: DataFrame, table_name: str) -> DataFrame:
    """Violations of the raw table's unique key, unique row id and required columns."""
    dup_keys = (raw.groupBy("source_job_id", "snapshot_date").count().where("count > 1")
                .agg(F.count("*").cast("bigint").alias("violations"))
                .select(F.lit("unique_key").alias("check_name"), "violations"))
    dup_ids = (raw.groupBy("raw_id").count().where("count > 1")
               .agg(F.count("*").cast("bigint").alias("violations"))
               .select(F.lit("unique_raw_id").alias("check_name"), "violations"))
    null_checks = [f"not_null_{c}" for c in RAW_REQUIRED]
    nulls = raw.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"not_null_{c}")
                      for c in RAW_REQUIRED]).unpivot([], null_checks, "check_name", "violations")
    return dup_keys.unionByName(dup_ids).unionByName(nulls).select(
        F.lit(table_name).alias("table_name"), "check_name", "violations")


def with_attribution(raw: DataFrame, sources: DataFrame) -> DataFrame:
    """Each raw row with its source's name, homepage, attribution flag and attribution line.

    A row whose source is missing from the registry fails the query.
    """
    registry = sources.select("source", "name", "homepage", "attribution_required", F.lit(True).alias("_known"))
    joined = raw.join(registry, "source", "left")
    # A filter, unlike a column, is evaluated whatever the caller selects or counts.
    missing = F.raise_error(F.concat(F.lit("source missing from the registry: "), F.coalesce("source", F.lit("NULL"))))
    joined = joined.where(F.coalesce(F.col("_known"), missing.cast("boolean")))
    return joined.select(
        "raw_id", "source", "source_job_id", "snapshot_date", "name", "homepage", "attribution_required",
        F.concat(F.lit("Data from "), F.col("name"), F.lit(" ("), F.col("homepage"), F.lit(")"))
        .alias("attribution"))


def _bad_bodies(df: DataFrame, source: str, file_id: str) -> DataFrame:
    return df.where(~is_json(F.col("body"))).select(
        F.lit(source).alias("source"), F.col(file_id).alias("file_id"), "snapshot_date",
        F.lit(None).cast("int").alias("element_index"), F.lit(None).cast("string").alias("record_id"),
        F.lit("body").alias("reason"), F.col("body").alias("raw_text"))


def paged_rejects(pages: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Unreadable paged-feed bodies and invalid records of any page, with their raw text.

    ``checked`` holds the pages' records where they have been judged already.
    """
    records = (checked_paged_records(pages) if checked is None else checked).where(~F.col("valid")).select(
        F.lit(PAGED_SOURCE).alias("source"), F.col("page_id").alias("file_id"), "snapshot_date",
        "element_index", record_id_text(field(F.col("rec"), "guid")).alias("record_id"),
        F.lit("record").alias("reason"), F.to_json("rec").alias("raw_text"))
    return _bad_bodies(pages, PAGED_SOURCE, "page_id").unionByName(records)


def flat_rejects(dumps: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Unreadable flat-feed bodies and invalid records, with their raw text; ``checked`` as above."""
    records = (checked_flat_records(dumps) if checked is None else checked).where(~F.col("valid")).select(
        F.lit(FLAT_SOURCE).alias("source"), F.col("dump_id").alias("file_id"), "snapshot_date",
        "element_index", record_id_text(field(F.col("rec"), "id")).alias("record_id"),
        F.lit("record").alias("reason"), F.to_json("rec").alias("raw_text"))
    return _bad_bodies(dumps, FLAT_SOURCE, "dump_id").unionByName(records)


def rejected_records(pages: DataFrame, dumps: DataFrame) -> DataFrame:
    """Everything either feed cannot load: unreadable bodies and invalid records.

    Columns: source, file_id, snapshot_date, element_index, record_id, reason, and
    raw_text, the body or record as landed, for the quarantine table.
    """
    return paged_rejects(pages).unionByName(flat_rejects(dumps))
