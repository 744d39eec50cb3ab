"""Normalizing feed records (variants) into typed postings under the model field names.

Each model field's JSON value, schema and kind are computed once per record
(``with_field_kinds``); normalization and validation both read those columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skillpulse.functions.dates import from_epoch, from_iso
from skillpulse.functions.json import (field, first_present, kind, number_of, text_list_ok, text_of, value,
                                       with_field_kinds)
from skillpulse.functions.numbers import text_to_double, zero_to_null

# Paged feed model fields and the JSON keys tried for each, in order: camelCase first,
# then the snake_case field name; pubDate is read only under its own key.
PAGED_KEYS = {
    "guid": ["guid"], "title": ["title"],
    "company_name": ["companyName", "company_name"],
    "company_slug": ["companySlug", "company_slug"],
    "company_logo": ["companyLogo", "company_logo"],
    "employment_type": ["employmentType", "employment_type"],
    "seniority": ["seniority"],
    "min_salary": ["minSalary", "min_salary"],
    "max_salary": ["maxSalary", "max_salary"],
    "salary_period": ["salaryPeriod", "salary_period"],
    "currency": ["currency"],
    "categories": ["categories"],
    "parent_categories": ["parentCategories", "parent_categories"],
    "location_restrictions": ["locationRestrictions", "location_restrictions"],
    "timezone_restrictions": ["timezoneRestrictions", "timezone_restrictions"],
    "excerpt": ["excerpt"],
    "description_html": ["description", "description_html"],
    "application_link": ["applicationLink", "application_link"],
    "pub_date": ["pubDate"],
    "expiry_date": ["expiryDate", "expiry_date"],
}
# The 20 paged model fields in model order, as stored in the payload.
PAGED_MODEL_FIELDS = list(PAGED_KEYS)
PAGED_REQUIRED_TEXT = ["guid", "title", "company_name", "company_slug", "application_link"]
PAGED_OPTIONAL_TEXT = ["company_logo", "employment_type", "salary_period", "currency", "excerpt",
                       "description_html"]
PAGED_TEXT_LISTS = ["seniority", "categories", "parent_categories", "location_restrictions"]
PAGED_NUMBER_LISTS = ["timezone_restrictions"]
PAGED_SALARIES = ["min_salary", "max_salary"]
PAGED_DATES = ["pub_date", "expiry_date"]

# The 12 flat model fields in model order, as stored in the payload; guid is read from id.
FLAT_KEYS = {"guid": "id", "slug": "slug", "position": "position", "company": "company", "tags": "tags",
             "date": "date", "location": "location", "description": "description",
             "apply_url": "apply_url", "url": "url", "salary_min": "salary_min", "salary_max": "salary_max"}
FLAT_MODEL_FIELDS = list(FLAT_KEYS)
FLAT_TEXT = ["slug", "position", "company", "apply_url", "url"]
FLAT_DEFAULT_EMPTY = ["location", "description"]


def with_paged_fields(records: DataFrame, rec: str = "rec") -> DataFrame:
    """Paged records with the value, schema and kind of each model field."""
    return with_field_kinds(records, {n: first_present(F.col(rec), *keys) for n, keys in PAGED_KEYS.items()})


def with_flat_fields(elements: DataFrame, rec: str = "rec") -> DataFrame:
    """Flat records with the value, schema and kind of each model field."""
    return with_field_kinds(elements, {n: field(F.col(rec), key) for n, key in FLAT_KEYS.items()})


def _list_or_default(name: str, element_type: T.DataType) -> Column:
    """[] when absent, NULL when present but not an array, else the array's elements."""
    array_type = T.ArrayType(element_type)
    return (F.when(value(name).isNull(), F.array().cast(array_type))
            .when(kind(name) == "array", F.try_variant_get(value(name), "$", array_type.simpleString())))


def paged_model_columns() -> list[Column]:
    """Typed paged model columns, in model order, over ``with_paged_fields`` output."""
    cols: dict[str, Column] = {}
    for name in PAGED_REQUIRED_TEXT + PAGED_OPTIONAL_TEXT:
        cols[name] = text_of(name)
    for name in PAGED_TEXT_LISTS:
        cols[name] = _list_or_default(name, T.StringType())
    for name in PAGED_NUMBER_LISTS:
        cols[name] = _list_or_default(name, T.DoubleType())
    for name in PAGED_SALARIES:
        cols[name] = number_of(name)
    for name in PAGED_DATES:
        cols[name] = F.when(kind(name) == "number", from_epoch(F.try_variant_get(value(name), "$", "double")))
    return [cols[name].alias(name) for name in PAGED_MODEL_FIELDS]


def _flat_salary(name: str) -> Column:
    return (F.when(kind(name) == "number", zero_to_null(F.try_variant_get(value(name), "$", "double")))
            .when(kind(name) == "string", text_to_double(F.try_variant_get(value(name), "$", "string"))))


def flat_model_columns() -> list[Column]:
    """Typed flat model columns, in model order, over ``with_flat_fields`` output."""
    cols: dict[str, Column] = {"guid": text_of("guid")}
    for name in FLAT_TEXT:
        cols[name] = text_of(name)
    cols["tags"] = (F.when(value("tags").isNull(), F.array().cast(T.ArrayType(T.StringType())))
                    .when(text_list_ok("tags"), F.try_variant_get(value("tags"), "$", "array<string>")))
    cols["date"] = from_iso(text_of("date"))
    for name in FLAT_DEFAULT_EMPTY:
        cols[name] = F.when(value(name).isNull(), F.lit("")).otherwise(text_of(name))
    cols["salary_min"] = _flat_salary("salary_min")
    cols["salary_max"] = _flat_salary("salary_max")
    return [cols[name].alias(name) for name in FLAT_MODEL_FIELDS]


def normalize_paged(records: DataFrame) -> DataFrame:
    """Typed postings of paged-feed records (column ``rec``), keyed by page and position."""
    return with_paged_fields(records).select("page_id", "element_index", *paged_model_columns())


def normalize_flat(elements: DataFrame) -> DataFrame:
    """Typed postings of flat-feed records (column ``rec``), keyed by response and position."""
    return with_flat_fields(elements).select("dump_id", "element_index", *flat_model_columns())

