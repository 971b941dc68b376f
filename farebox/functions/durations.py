"""Elapsed-time helpers on wall-clock (``timestamp_ntz``) columns.

They never consult the session time zone: wall-clock times are compared as
they are written, which is how the trip files record them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(c: str | Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a wall-clock time."""
    return F.timestamp_diff("SECOND", F.expr(_EPOCH), _col(c))


def whole_seconds(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from start to end; negative when end is earlier."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def whole_hours(start: str | Column, end: str | Column) -> Column:
    """Whole hours from start to end, truncated toward zero."""
    return F.timestamp_diff("HOUR", _col(start), _col(end))


def minutes_crossed(start: str | Column, end: str | Column) -> Column:
    """Minute boundaries crossed between start and end.

    Both ends are cut to the minute first, so 00:00:59 to 00:01:01 is 1.
    """
    return F.floor(epoch_seconds(end) / 60) - F.floor(epoch_seconds(start) / 60)


def utc_instant(c: str | Column) -> Column:
    """A zoned timestamp holding a wall-clock time read as UTC.

    Streaming watermarks and session windows need zoned timestamps; this
    conversion does not depend on the session time zone.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), _col(c)))
