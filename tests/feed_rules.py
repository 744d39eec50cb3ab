"""Plain-Python statements of the feed rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|z|[+-]\d{2}(:?\d{2})?)?)?$")
MISSING = object()


def loads(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return MISSING


def is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def is_text(v):
    return isinstance(v, str)


def numeric_text(v):
    if not isinstance(v, str):
        return False
    try:
        float(v)
        return True
    except ValueError:
        return False


def pick(rec, *keys):
    for k in keys:
        if isinstance(rec, dict) and k in rec:
            return rec[k]
    return MISSING


PAGED_OPTIONAL_TEXT = [("companyLogo", "company_logo"), ("employmentType", "employment_type"),
                       ("salaryPeriod", "salary_period"), ("currency",), ("excerpt",),
                       ("description", "description_html")]
PAGED_LISTS = [("seniority",), ("categories",), ("parentCategories", "parent_categories"),
               ("locationRestrictions", "location_restrictions")]


def paged_valid(rec) -> bool:
    if not isinstance(rec, dict):
        return False
    for keys in [("guid",), ("title",), ("companyName", "company_name"), ("companySlug", "company_slug"),
                 ("applicationLink", "application_link")]:
        if not is_text(pick(rec, *keys)):
            return False
    for keys in PAGED_OPTIONAL_TEXT:
        v = pick(rec, *keys)
        if v is not MISSING and v is not None and not is_text(v):
            return False
    for keys in [("minSalary", "min_salary"), ("maxSalary", "max_salary")]:
        v = pick(rec, *keys)
        if v is not MISSING and v is not None and not (is_num(v) or numeric_text(v)):
            return False
    for keys in PAGED_LISTS:
        v = pick(rec, *keys)
        if v is not MISSING and not (isinstance(v, list) and all(is_text(e) for e in v)):
            return False
    v = pick(rec, "timezoneRestrictions", "timezone_restrictions")
    if v is not MISSING and not (isinstance(v, list) and all(is_num(e) for e in v)):
        return False
    if not is_num(pick(rec, "pubDate")):
        return False
    v = pick(rec, "expiryDate", "expiry_date")
    return v is MISSING or v is None or is_num(v)


def flat_valid(rec) -> bool:
    if not is_text(rec.get("id", MISSING)):
        return False
    for k in ("slug", "position", "company", "apply_url", "url"):
        if not is_text(rec.get(k, MISSING)):
            return False
    d = rec.get("date", MISSING)
    if not (is_text(d) and ISO.match(d) and parse_iso(d) is not None):
        return False
    t = rec.get("tags", MISSING)
    if t is not MISSING and not (isinstance(t, list) and all(is_text(e) for e in t)):
        return False
    for k in ("location", "description"):
        v = rec.get(k, MISSING)
        if v is not MISSING and not is_text(v):
            return False
    for k in ("salary_min", "salary_max"):
        v = rec.get(k, MISSING)
        if v is not MISSING and v is not None and not (is_num(v) or numeric_text(v)):
            return False
    return True


def parse_iso(text):
    try:
        value = dt.datetime.fromisoformat(text.replace("z", "Z"))
    except ValueError:
        return None
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def assemble(pages):
    """pages: dicts of page_id, page_offset, landed_at, body. Returns the fetch summary."""
    best = {}
    for p in pages:
        k = p["page_offset"]
        if k not in best or (p["landed_at"], p["page_id"]) > (best[k]["landed_at"], best[k]["page_id"]):
            best[k] = p
    expected = None
    first = best.get(0)
    if first is not None:
        doc = loads(first["body"])
        if doc is not MISSING and isinstance(doc, dict):
            expected = doc.get("totalCount") if isinstance(doc.get("totalCount"), int) else None
    received, taken, broken, offset = 0, [], False, 0
    while True:
        page = best.get(offset)
        if page is None:
            break
        doc = loads(page["body"])
        if doc is MISSING:
            broken = True
            break
        jobs = doc.get("jobs") if isinstance(doc, dict) else None
        if not isinstance(jobs, list) or not jobs:
            break
        taken.append(page["page_id"])
        received += len(jobs)
        offset = received
        if expected is None or received >= expected:
            break
    complete = (not broken) and expected is not None and received >= expected
    return {"expected": expected, "received": received, "pages": len(taken), "broken": broken,
            "complete": complete, "taken": taken}


def same_instant(text, expected):
    got = parse_iso(text) if isinstance(text, str) else None
    return got == expected


def close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
