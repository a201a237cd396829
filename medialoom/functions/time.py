"""Date and time expressions.

Three meanings of time occur in the data: UTC instants (``timestamp``),
UTC wall clocks (``timestamp_ntz`` cast from an instant in a UTC session) and
source wall clocks whose offset is dropped, not applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch(c: Column | str) -> Column:
    """Epoch seconds (number or quoted number) to a UTC wall-clock timestamp."""
    v = _c(c).try_cast("bigint")
    return F.timestamp_seconds(v).cast("timestamp_ntz")


def wall_clock(c: Column | str) -> Column:
    """``2020-05-01T00:00:00-0700`` -> ``2020-05-01 00:00:00``: the offset is dropped."""
    return _c(c).try_cast("timestamp_ntz")


def parse_timestamp(c: Column | str) -> Column:
    """Date or date-time text to ``timestamp_ntz``; blank or invalid gives NULL."""
    return _c(c).try_cast("timestamp_ntz")


def utc_wall(c: Column | str) -> Column:
    """A UTC instant as its UTC wall clock (the session zone is UTC)."""
    return _c(c).cast("timestamp_ntz")


def truncate_millis(c: Column | str) -> Column:
    """Cut a wall-clock value to millisecond precision, keeping ``timestamp_ntz``."""
    return F.date_trunc("MILLISECOND", _c(c)).cast("timestamp_ntz")


def day_spine(start: Column | str, end: Column | str | None = None) -> Column:
    """Inclusive days from start to end (end defaults to start); reversed is empty."""
    s = _c(start)
    e = s if end is None else _c(end)
    return F.when(s <= e, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))


def month_spine(start: Column | str, end: Column | str) -> Column:
    """Inclusive first-of-month dates."""
    s = F.trunc(_c(start), "month")
    e = F.trunc(_c(end), "month")
    return F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>")
    )
