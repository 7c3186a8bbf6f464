"""Workflow durations in whole units, computed on wall-clock timestamps.

Subtracting two ``timestamp_ntz`` values gives a day-time interval measured
on the wall clock, independent of the session time zone (01:30 to 02:30 on a
daylight-saving day is 60 minutes). Casting that interval to a single unit
truncates toward zero, so 10:00:50 to 10:01:10 is 0 minutes and 10:01:30 to
10:00:00 is -1. Null in, null out. Everything stays a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero."""
    return (_col(end) - _col(start)).cast("interval minute").cast("bigint")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return (_col(end) - _col(start)).cast("interval second").cast("bigint")


def to_start(order_time: str | Column = "order_time",
             start: str | Column = "exam_start_dttm") -> Column:
    """Minutes from the order to the start of the scan."""
    return minutes_between(order_time, start)


def scan(start: str | Column = "exam_start_dttm", end: str | Column = "exam_end_dttm") -> Column:
    """Minutes the scan took, from its start to its end."""
    return minutes_between(start, end)


def to_end(order_time: str | Column = "order_time", end: str | Column = "exam_end_dttm") -> Column:
    """Minutes from the order to the end of the exam (the turnaround)."""
    return minutes_between(order_time, end)
