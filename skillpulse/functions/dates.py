"""Date and time helpers. All instants are UTC; a snapshot day is a UTC calendar day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO-8601 calendar date with an optional time and offset; special words such as
# "today" or "yesterday", which a plain cast would accept, never match.
ISO_DATETIME = (r"^\d{4}-\d{2}-\d{2}"
                r"([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|z|[+-]\d{2}(:?\d{2})?)?)?$")


def from_epoch(seconds: Column) -> Column:
    """Epoch seconds (integer or fractional) to a UTC instant."""
    return F.timestamp_seconds(seconds)


def from_iso(text: Column) -> Column:
    """ISO-8601 text, with its offset applied, to an instant; NULL when not ISO-8601."""
    # The cast wants seconds before an offset and a capital Z.
    full = F.regexp_replace(F.regexp_replace(text, "z$", "Z"), r"^(.{10}[T ]\d{2}:\d{2})(?=[Z+-])", "$1:00")
    return F.when(text.rlike(ISO_DATETIME), full.try_cast(T.TimestampType()))


def iso_week_start(day: Column) -> Column:
    """Monday of the ISO week holding ``day``."""
    return F.date_trunc("week", day).cast(T.DateType())
