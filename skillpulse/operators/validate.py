"""Validation of feed records against the feed models.

The rules follow the models: required text fields must be JSON strings, optional ones
may be null, salaries may be numbers or numeric text, lists must hold the right element
type, and dates must be epoch numbers (paged) or ISO-8601 text (flat).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpulse.functions.dates import from_iso
from skillpulse.functions.json import (field, json_kind, kind, kind_columns, number_list_ok, text_list_ok,
                                       text_of, value)
from skillpulse.operators.normalize import (FLAT_DEFAULT_EMPTY, FLAT_TEXT, PAGED_NUMBER_LISTS,
                                            PAGED_OPTIONAL_TEXT, PAGED_REQUIRED_TEXT, PAGED_SALARIES,
                                            PAGED_TEXT_LISTS, with_flat_fields, with_paged_fields)
from skillpulse.functions.numbers import text_to_double
from skillpulse.sources.feeds import assemble_fetches, flat_elements, paged_records, taken_pages


def _all(checks: list[Column]) -> Column:
    return F.coalesce(reduce(lambda a, b: a & b, checks), F.lit(False))


def _nullish(name: str) -> Column:
    """Absent or JSON null."""
    return value(name).isNull() | (kind(name) == "null")


def _salary_ok(name: str) -> Column:
    numeric_text = (kind(name) == "string") & \
        text_to_double(F.try_variant_get(value(name), "$", "string")).isNotNull()
    return _nullish(name) | (kind(name) == "number") | numeric_text


def paged_valid() -> Column:
    """True when a record satisfies the paged model; over ``with_paged_fields`` output."""
    checks = [kind(n) == "string" for n in PAGED_REQUIRED_TEXT]
    checks += [_nullish(n) | (kind(n) == "string") for n in PAGED_OPTIONAL_TEXT]
    checks += [_salary_ok(n) for n in PAGED_SALARIES]
    checks += [value(n).isNull() | text_list_ok(n) for n in PAGED_TEXT_LISTS]
    checks += [value(n).isNull() | number_list_ok(n) for n in PAGED_NUMBER_LISTS]
    checks.append(kind("pub_date") == "number")
    checks.append(_nullish("expiry_date") | (kind("expiry_date") == "number"))
    return _all(checks)


def flat_valid() -> Column:
    """True when a record satisfies the flat model; over ``with_flat_fields`` output."""
    checks = [kind("guid") == "string"]
    checks += [kind(n) == "string" for n in FLAT_TEXT]
    checks.append(from_iso(text_of("date")).isNotNull())
    checks.append(value("tags").isNull() | text_list_ok("tags"))
    checks += [value(n).isNull() | (kind(n) == "string") for n in FLAT_DEFAULT_EMPTY]
    checks += [_salary_ok(n) for n in ("salary_min", "salary_max")]
    return _all(checks)


def with_paged_validity(records: DataFrame) -> DataFrame:
    """Paged records (column ``rec``) with a ``valid`` column."""
    checked = with_paged_fields(records)
    return checked.withColumn("valid", paged_valid()).drop(*kind_columns(checked))


def with_flat_validity(elements: DataFrame) -> DataFrame:
    """Flat records (column ``rec``) with a ``valid`` column."""
    checked = with_flat_fields(elements)
    return checked.withColumn("valid", flat_valid()).drop(*kind_columns(checked))


def record_id_text(id_value: Column) -> Column:
    """An id as text: a string as is, a number's digits, NULL when absent or null."""
    k = json_kind(id_value)
    return F.when(k == "string", F.try_variant_get(id_value, "$", "string")) \
        .when(k.isin("number", "boolean", "array", "object"), F.to_json(id_value))


def checked_paged_records(pages: DataFrame) -> DataFrame:
    """Every paged-feed record with its validity."""
    return with_paged_validity(paged_records(pages))


def checked_flat_records(dumps: DataFrame) -> DataFrame:
    """Every flat-feed record with its validity."""
    return with_flat_validity(flat_elements(dumps, records_only=True))


def fetch_outcomes(pages: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Per fetch: the assembly, the records in taken pages, the invalid ones, and passed."""
    assembled = assemble_fetches(pages)
    checked = records if records is not None else checked_paged_records(pages)
    taken = taken_pages(assembled)
    in_taken = checked.join(taken, ["fetch_id", "page_id"], "left_semi")
    counts = in_taken.groupBy("fetch_id").agg(
        F.count("*").alias("records"), F.count_if(~F.col("valid")).alias("invalid_records"))
    out = assembled.join(counts, "fetch_id", "left")
    n_records = F.coalesce("records", F.lit(0)).cast("bigint")
    n_invalid = F.coalesce("invalid_records", F.lit(0)).cast("bigint")
    return out.select(
        "fetch_id", "snapshot_date", "first_landed_at", "expected", "received", "pages", "broken",
        "complete", "taken_pages", n_records.alias("records"), n_invalid.alias("invalid_records"),
        ((n_invalid == 0) & ~F.col("broken")).alias("passed"))


def validate_strict(pages: DataFrame) -> DataFrame:
    """Per paged-feed fetch: records taken, invalid records, and whether the whole fetch passes."""
    return fetch_outcomes(pages).select("fetch_id", "snapshot_date", "records", "invalid_records", "passed")


def validate_lenient(elements: DataFrame) -> DataFrame:
    """Per flat-feed record (column ``rec``): its id as text and whether it is valid."""
    checked = with_flat_validity(elements)
    return checked.select("dump_id", "element_index", record_id_text(field(F.col("rec"), "id")).alias("record_id"),
                         "valid")
