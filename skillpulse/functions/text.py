"""Text helpers for tags and keywords."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that make a keyword a pattern rather than a literal.
WILDCARDS = "[%_]"


def clean_tag(tag: Column) -> Column:
    """Trim U+0020 spaces only; tabs and other white space stay."""
    return F.trim(tag)


def is_pattern_keyword(keyword: Column) -> Column:
    """True when the keyword holds a wildcard: % or _."""
    return keyword.rlike(WILDCARDS)


def keyword_hit(tag: Column, tag_lower: Column, keyword_lower: Column, pattern: Column,
                is_pattern: Column) -> Column:
    """Case-insensitive substring test of a keyword in a tag.

    Literal keywords use a plain substring search on lower-cased text; keywords with
    wildcards use ILIKE against ``%keyword%``.
    """
    return F.when(is_pattern, F.ilike(tag, pattern)).otherwise(F.contains(tag_lower, keyword_lower))


def tag_normal_form(tag: Column) -> Column:
    """Lower case, hyphens and underscores as spaces, white-space runs collapsed, ends trimmed."""
    spaced = F.translate(F.lower(tag), "-_", "  ")
    return F.trim(F.regexp_replace(spaced, r"\s+", " "))
