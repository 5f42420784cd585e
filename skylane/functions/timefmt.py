"""Epoch-second conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch(seconds: Column | str) -> Column:
    """Epoch seconds to a zone-less timestamp of the UTC wall clock; null stays null."""
    return F.timestamp_add("SECOND", _col(seconds), F.expr(_EPOCH_NTZ))


def epoch_hour(seconds: Column | str) -> Column:
    """Start of the clock hour containing ``seconds``, as a zone-less UTC timestamp."""
    s = _col(seconds)
    return from_epoch(s - F.pmod(s, F.lit(3600)))


def epoch_day(seconds: Column | str) -> Column:
    """UTC calendar date of ``seconds``."""
    s = _col(seconds)
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(s / 86400).cast("int"))


def clock_time(ts: Column | str) -> Column:
    """24-hour time of day ``HH:MM:SS`` of a zone-less timestamp."""
    return F.substring(_col(ts).cast("string"), 12, 8)
