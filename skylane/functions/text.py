"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skylane.schema import MESSAGE_KEY_PREFIX


def strip_label(c: Column | str) -> Column:
    """Remove surrounding white space of any Unicode kind (``trim`` only strips spaces)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col.cast("string"), r"(?U)^\s+|\s+$", "")


def message_key(icao24: Column | str) -> Column:
    """UTF-8 bytes of ``ICAO_`` + address; a missing address is written as ``None``."""
    col = F.col(icao24) if isinstance(icao24, str) else icao24
    return F.encode(F.concat(F.lit(MESSAGE_KEY_PREFIX), F.coalesce(col, F.lit("None"))), "UTF-8")
