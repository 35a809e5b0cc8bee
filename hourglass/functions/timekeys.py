"""Integer time keys, interval labels and time-zone arithmetic as Column expressions.

Every function here returns a built-in Spark expression, so it runs inside
whole-stage code generation and needs no Python on the executors.

Key conventions (all integers):

* date key      ``yyyyMMdd``
* hour key      ``0 .. 23``
* date-hour key ``yyyyMMddHH`` (date key x 100 + hour)
* month key     ``yyyyMM01`` -- the first day of the month, not ``yyyyMM``
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = "UTC"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_sid(ts: Column | str) -> Column:
    """``yyyyMMdd`` of a timestamp or date, as an int."""
    ts = _c(ts)
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def hour_sid(ts: Column | str) -> Column:
    return F.hour(_c(ts)).cast("int")


def datehour_sid(ts: Column | str) -> Column:
    """``yyyyMMddHH`` of a timestamp, as an int."""
    return (date_sid(ts) * 100 + hour_sid(ts)).cast("int")


def month_sid(ts: Column | str) -> Column:
    """``yyyyMM01`` of a timestamp or date, as an int."""
    ts = _c(ts)
    return (F.year(ts) * 10000 + F.month(ts) * 100 + 1).cast("int")


def day_start(ts: Column | str) -> Column:
    """Midnight of the timestamp's day, as ``timestamp_ntz``."""
    return F.to_date(_c(ts)).cast("timestamp_ntz")


def month_start(ts: Column | str) -> Column:
    """First midnight of the timestamp's month, as ``timestamp_ntz``."""
    return F.trunc(F.to_date(_c(ts)), "month").cast("timestamp_ntz")


def sid_to_date(sid: Column | str) -> Column:
    """Inverse of :func:`date_sid` / :func:`month_sid`: ``yyyyMMdd`` int to date."""
    return F.to_date(_c(sid).cast("string"), "yyyyMMdd")


# Interval labels. A label is valid only when it matches its shape exactly and
# names a real instant; anything else parses to NULL with a NULL grain.
LABEL_FORMATS = (
    # (grain, shape, datetime pattern)
    ("hour", r"^\d{4}-\d{2}-\d{2}_\d{2}$", "yyyy-MM-dd_HH"),
    ("day", r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    ("full", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
)


def _parse_as(label: Column, shape: str, pattern: str) -> Column:
    return F.when(
        label.rlike(shape),
        F.try_to_timestamp(label, F.lit(pattern)).cast("timestamp_ntz"),
    )


def parse_interval(label: Column | str) -> Column:
    """Instant named by an hourly, daily or full timestamp label; NULL if invalid."""
    label = _c(label)
    return F.coalesce(*[_parse_as(label, s, p) for _, s, p in LABEL_FORMATS])


def interval_grain(label: Column | str) -> Column:
    """``'hour'``, ``'day'`` or ``'full'`` for a valid label, else NULL."""
    label = _c(label)
    expr = None
    for grain, shape, pattern in LABEL_FORMATS:
        parsed = _parse_as(label, shape, pattern)
        expr = (F.when(parsed.isNotNull(), F.lit(grain)) if expr is None
                else expr.when(parsed.isNotNull(), F.lit(grain)))
    return expr


# Time zones. Timestamps are zone-less wall times, UTC by convention; a zone
# column may hold any IANA name, and NULL means UTC.

def zone_or_utc(zone: Column | str) -> Column:
    return F.coalesce(_c(zone), F.lit(UTC))


def utc_to_local(ts: Column | str, zone: Column | str) -> Column:
    """Wall time in ``zone`` of a UTC wall time."""
    return F.convert_timezone(F.lit(UTC), _c(zone), _c(ts))


def local_to_utc(ts: Column | str, zone: Column | str) -> Column:
    """UTC wall time of a wall time in ``zone``."""
    return F.convert_timezone(_c(zone), F.lit(UTC), _c(ts))


def local_day_start_utc(local_date: Column | str, zone: Column | str) -> Column:
    """UTC instant of a local date's midnight in ``zone``."""
    return local_to_utc(_c(local_date).cast("timestamp_ntz"), zone)


def local_day_end_utc(local_date: Column | str, zone: Column | str) -> Column:
    """UTC instant of the next local midnight after ``local_date`` in ``zone``."""
    return local_day_start_utc(F.date_add(_c(local_date), 1), zone)


def local_month_end_utc(local_date: Column | str, zone: Column | str) -> Column:
    """UTC instant of the first local midnight of the month after ``local_date``."""
    next_month = F.add_months(F.trunc(_c(local_date), "month"), 1)
    return local_day_start_utc(next_month, zone)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Whole hours from ``start`` to ``end``, rounded down."""
    seconds = F.unix_timestamp(_c(end).cast("timestamp")) - F.unix_timestamp(_c(start).cast("timestamp"))
    return F.floor(seconds / 3600).cast("long")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end`` (exact for whole-minute inputs)."""
    seconds = F.unix_timestamp(_c(end).cast("timestamp")) - F.unix_timestamp(_c(start).cast("timestamp"))
    return F.floor(seconds / 60).cast("long")


# Day spines and retention cutoffs.

def day_pairs(first: Column | str, last: Column | str, step_days: int) -> Column:
    """Array of ``struct(pair_start, pair_end)`` covering ``[first, last]``.

    Pairs start every ``step_days`` days; the last one ends at ``last`` and may
    be shorter.  A one-day span gives no pair.
    """
    first, last = _c(first), _c(last)
    starts = F.sequence(first, F.greatest(first, F.date_sub(last, 1)), F.expr(f"INTERVAL {int(step_days)} DAYS"))
    pairs = F.transform(
        starts,
        lambda s: F.struct(
            s.alias("pair_start"),
            F.least(F.date_add(s, int(step_days)), last).alias("pair_end"),
        ),
    )
    return F.when(first < last, pairs).otherwise(F.filter(pairs, lambda _: F.lit(False)))


def retention_days(policy: str) -> int:
    """Days covered by a policy such as ``'2 days'`` or ``'3 months'``.

    A month counts as 31 days, so a month policy never removes data that a
    calendar-month reading would keep.
    """
    import re

    match = re.fullmatch(r"\s*(\d+)\s*(day|days|month|months)\s*", policy.lower())
    if not match:
        raise ValueError(f"unrecognised retention policy: {policy!r}")
    count, unit = int(match.group(1)), match.group(2)
    return count * (31 if unit.startswith("month") else 1)
