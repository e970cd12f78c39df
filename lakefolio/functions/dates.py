"""Date and time helpers over the string dates the snapshots carry."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(value: _dt.datetime) -> Column:
    """An exact timestamp literal, independent of the session time zone."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int(round(value.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def api_to_iso(c: str | Column) -> Column:
    """``yyyyMMdd`` feed date to the ``yyyy-MM-dd`` snapshot date."""
    c = F.col(c) if isinstance(c, str) else c
    return F.concat_ws("-", F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2))


def iso_to_api(value: str) -> str:
    return value.replace("-", "")


def day_before(run_date: str) -> str:
    d = _dt.date.fromisoformat(run_date)
    return (d - _dt.timedelta(days=1)).isoformat()


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds, as a double with microsecond precision."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(e) - F.unix_micros(s)) / F.lit(1_000_000.0)


def utc_day(c: str | Column) -> Column:
    """The UTC date of a timestamp, independent of the session time zone."""
    ts = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int"))
