"""Plain-Python statements of the feed and hash-store rules, one record at a time.

They restate the documented rules independently of the Spark expressions,
so the tests can check the Spark jobs record by record.
"""

from __future__ import annotations

import math
import re

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
DIGITS = re.compile(r"[0-9]+")


def is_number_text(x: str) -> bool:
    return bool(NUMBER.fullmatch(x)) and math.isfinite(float(x))


def feed_reason(key, value):
    """The first rule a feed record breaks, or None when it is valid."""
    if key is None:
        return "no_key"
    v = value.strip()
    if v == "":
        return "empty"
    if "Timestamp" in v:
        return "header"
    if "NaN" in v:
        return "nan"
    fields = [f.strip() for f in v.split(",")]
    if len(fields) != 8:
        return "field_count"
    if not DIGITS.fullmatch(fields[0]):
        return "bad_epoch"
    if not all(is_number_text(f) for f in fields[1:]):
        return "bad_number"
    return None


def feed_fields(value):
    return [f.strip() for f in value.strip().split(",")]


def kv_measures(value):
    """The seven measure texts of a hash value in either form, or None."""
    m = re.fullmatch(r"MinuteBar\(([0-9]+)((,[^,]*){7})\)", value)
    if m:
        parts = m.group(2)[1:].split(",")
    elif re.fullmatch(r"[0-9]+(,[^,]*){7}", value):
        parts = value.split(",")[1:]
    else:
        return None
    parts = [p.strip() for p in parts]
    return parts if all(is_number_text(p) for p in parts) else None


def kv_line(value):
    """A hash value as a plain bar line with epoch seconds first."""
    m = re.fullmatch(r"MinuteBar\(([0-9]+)((,[^,]*){7})\)", value)
    if m:
        ms = int(m.group(1))
        sec = str(ms // 1000) if ms % 1000 == 0 else repr(ms / 1000)
        return sec + m.group(2)
    return value
