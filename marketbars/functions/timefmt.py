"""Time expressions: labels, epochs and calendar parts.

All of them assume the session time zone is UTC, which
:func:`marketbars.session.build_session` and every job runner set.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday labels indexed by Spark's dayofweek (Sunday = 1): Sunday is "周日"
# and Monday to Saturday are "周1" to "周6", so that Monday sorts first.
WEEKDAY_LABELS = ("周日", "周1", "周2", "周3", "周4", "周5", "周6")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minute_label(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm`` of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm")


def day_label(ts: Column | str) -> Column:
    """``yyyy-MM-dd`` of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def epoch_seconds(ts: Column | str) -> Column:
    return F.unix_seconds(_col(ts))


def epoch_millis(ts: Column | str) -> Column:
    return F.unix_millis(_col(ts))


def iso_weekday(ts: Column | str) -> Column:
    """Day of week with Monday = 1 and Sunday = 7."""
    return F.weekday(_col(ts)) + 1


def weekday_label(ts: Column | str, labels: tuple[str, ...] = WEEKDAY_LABELS) -> Column:
    """Label of the day of week; ``labels`` is indexed from Sunday."""
    return F.element_at(F.array(*[F.lit(x) for x in labels]), F.dayofweek(_col(ts)))


def shifted_by_zone(ts: Column | str, zone: str) -> Column:
    """Wall-clock time of a UTC timestamp in ``zone`` (e.g. ``UTC+8``)."""
    return F.from_utc_timestamp(_col(ts), zone)
