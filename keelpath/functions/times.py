"""Timestamp helpers that give the same answer in any session time zone.

Spark renders and parses timestamps in the session zone.  The job works in UTC, so these
helpers go through explicit offsets or epoch seconds instead of relying on that setting.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of the report time in the daily files: two-digit day, month, hour, minute and
# second, four-digit year.
REPORT_TIME_PATTERN = "dd/MM/yyyy HH:mm:ss"


def parse_utc(text: Column, pattern: str = REPORT_TIME_PATTERN) -> Column:
    """Parse text in ``pattern`` as a UTC instant; NULL for any other form or a date that
    does not exist (``31/02/2021``).  Never raises, also in ANSI mode."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of an instant in UTC."""
    s = F.unix_seconds(ts)
    day = utc_date(ts).cast("string")
    sod = F.pmod(s, F.lit(86400))
    hms = F.format_string(
        "%02d:%02d:%02d",
        (sod / 3600).cast("int"),
        (F.pmod(sod, F.lit(3600)) / 60).cast("int"),
        F.pmod(sod, F.lit(60)).cast("int"),
    )
    return F.concat_ws(" ", day, hms)


def instant(value: _dt.datetime) -> Column:
    """A timestamp literal for an aware datetime, independent of the session zone."""
    if value.tzinfo is None:
        raise ValueError("instant() needs a timezone-aware datetime")
    micros = int(round(value.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))
