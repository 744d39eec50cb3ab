"""Staging: typed columns unpacked from the current snapshot payloads of each feed.

Payload fields are parsed before the current row per posting and day is chosen, so the
shuffle that picks it carries only the requested staged columns, never the payload text.
The result equals choosing the current rows first and parsing them afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpulse.functions.json import payload_struct, text_array_or_empty
from skillpulse.operators.history import HISTORY_KEY, RAW_ORDER, latest_rows

ROW_COLUMNS = ["source_job_id", "snapshot_date", "loaded_at"]
SALARIES = ("min_salary", "max_salary")

# Paged payload: text fields, then array fields, as staged.
PAGED_TEXT = ["title", "company_name", "company_slug", "employment_type", "salary_period",
              "min_salary", "max_salary", "currency", "excerpt", "application_link", "pub_date",
              "expiry_date"]
PAGED_ARRAYS = ["categories", "seniority", "location_restrictions"]
STAGE_PAGED_COLUMNS = ["title", "company_name", "company_slug", "employment_type", "salary_period",
                       "min_salary", "max_salary", "currency", "categories", "seniority",
                       "location_restrictions", "excerpt", "application_link", "pub_date"]

# Flat payload keys and the common staging names they take.
FLAT_RENAMES = {"position": "title", "company": "company_name", "slug": "company_slug",
                "salary_min": "min_salary", "salary_max": "max_salary", "location": "location",
                "url": "application_link", "date": "pub_date"}
FLAT_ARRAYS = {"tags": "categories"}
STAGE_FLAT_COLUMNS = ["title", "company_name", "company_slug", "categories", "min_salary",
                      "max_salary", "location", "application_link", "pub_date"]


def _typed(name: str, parsed: Column) -> Column:
    if name in ("pub_date", "expiry_date"):
        return parsed.try_cast("timestamp").alias(name)
    return parsed.alias(name)


def _stage(raw: DataFrame, fields: dict[str, str], arrays: dict[str, str],
           columns: list[str], deduplicate: bool) -> DataFrame:
    wanted_text = [k for k, v in fields.items() if v in columns and v not in SALARIES]
    salaries = tuple(k for k, v in fields.items() if v in columns and v in SALARIES)
    wanted_arrays = [k for k, v in arrays.items() if v in columns]
    parsed = payload_struct(F.col("payload"), wanted_text, wanted_arrays, salaries).alias("_p")
    staged_cols = []
    for key, name in fields.items():
        if name in columns:
            staged_cols.append(_typed(name, F.col(f"_p.{key}")))
    for key, name in arrays.items():
        if name in columns:
            staged_cols.append(text_array_or_empty(F.col(f"_p.{key}")).alias(name))
    if not deduplicate:
        return raw.select(*ROW_COLUMNS, parsed).select(*ROW_COLUMNS, *staged_cols)
    narrow = raw.select(*HISTORY_KEY, "raw_id", "loaded_at", parsed).select(
        *HISTORY_KEY, "raw_id", "loaded_at", *staged_cols)
    current = latest_rows(narrow, HISTORY_KEY, RAW_ORDER)
    return current.select(*ROW_COLUMNS, *columns)


def stage_paged(raw: DataFrame, columns: list[str] | None = None, deduplicate: bool = True) -> DataFrame:
    """Staged paged-feed postings, one per current (source_job_id, snapshot_date) row.

    Text columns are the payload's text, NULL when absent or JSON null; salaries are exact
    decimals; array columns hold the elements as text, or [] when the value is not an array.
    ``columns`` limits the staged columns computed (default: all staged columns). A stored
    history that already holds one row per key is staged with ``deduplicate=False``.
    """
    cols = list(columns) if columns is not None else STAGE_PAGED_COLUMNS
    fields = {k: k for k in PAGED_TEXT}
    arrays = {k: k for k in PAGED_ARRAYS}
    return _stage(raw, fields, arrays, cols, deduplicate)


def stage_flat(raw: DataFrame, columns: list[str] | None = None, deduplicate: bool = True) -> DataFrame:
    """Staged flat-feed postings under the common staging names, one per current row."""
    cols = list(columns) if columns is not None else STAGE_FLAT_COLUMNS
    return _stage(raw, FLAT_RENAMES, FLAT_ARRAYS, cols, deduplicate)


def union_feeds(staged_paged: DataFrame, staged_flat: DataFrame) -> DataFrame:
    """Both feeds stacked on (source_job_id, snapshot_date, categories); the feed is dropped."""
    cols = ["source_job_id", "snapshot_date", "categories"]
    return staged_paged.select(*cols).unionByName(staged_flat.select(*cols))
