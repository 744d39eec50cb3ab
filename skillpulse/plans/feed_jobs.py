"""Feed reading, normalization and validation jobs over the landed responses of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skillpulse.operators import normalize as nz
from skillpulse.operators import validate as vd
from skillpulse.plans.inputs import Tables
from skillpulse.sources import feeds as fd

# Records kept per flat-feed response by the limit_feed job; None keeps them all.
DEFAULT_FEED_LIMIT = None


def read_paged_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every posting record of every landed paged-feed page."""
    return fd.read_paged_feed(Tables(spark, folder).board_pages)


def assemble_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per paged-feed fetch: expected against received records."""
    return fd.assemble_pages(Tables(spark, folder).board_pages)


def read_flat_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every element of every landed flat-feed response."""
    return fd.read_flat_feed(Tables(spark, folder).board_dumps)


def drop_feed_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Flat-feed elements that are posting records."""
    return fd.drop_feed_metadata(Tables(spark, folder).board_dumps)


def limit_feed(spark: SparkSession, folder: str, limit: int | None = DEFAULT_FEED_LIMIT) -> DataFrame:
    """The first ``limit`` records of each flat-feed response."""
    return fd.limit_feed(Tables(spark, folder).board_dumps, limit)


def normalize_paged(spark: SparkSession, folder: str) -> DataFrame:
    """Typed paged-feed postings."""
    return nz.normalize_paged(fd.paged_records(Tables(spark, folder).board_pages))


def normalize_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Typed flat-feed postings."""
    return nz.normalize_flat(fd.flat_elements(Tables(spark, folder).board_dumps, records_only=True))


def validate_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Per paged-feed fetch: whether the whole fetch may load."""
    return vd.validate_strict(Tables(spark, folder).board_pages)


def validate_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Per flat-feed record: its id and whether it may load."""
    return vd.validate_lenient(fd.flat_elements(Tables(spark, folder).board_dumps, records_only=True))
