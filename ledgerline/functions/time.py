"""Timestamp parsing and calendar parts, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms of timestamps inside payloads.
WHOLE_SECOND = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
OPTIONAL_FRACTION = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

# First cursor position of every document load, and the open end of a
# validity interval.
CURSOR_START = "2022-01-01 00:00:00"
OPEN_END = "2099-12-31 00:00:00"


def _ts(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def parse_whole_second(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` to TIMESTAMP_NTZ; NULL for any other form or an
    impossible date."""
    return _ts(text, WHOLE_SECOND)


def parse_with_fraction(text: Column) -> Column:
    """Same, also accepting a fraction of up to 6 digits."""
    return _ts(text, OPTIONAL_FRACTION)


def ts_literal(moment: str | dt.datetime) -> Column:
    """A constant time without a zone.  It goes through text, as a datetime given
    to Spark as it is would move with the time zone of the Python process."""
    return F.lit(str(moment)).cast("timestamp_ntz")


def open_end() -> Column:
    return ts_literal(OPEN_END)


def time_of_day(ts: Column) -> Column:
    return F.date_format(ts, "HH:mm:ss")


def whole_second_text(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
