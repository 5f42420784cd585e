"""Comparison helpers: Spark results against DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from datetime import date, datetime

import duckdb

TABLES = ["position_states", "feed_messages", "feed_snapshots", "airspace_features"]


class Expected:
    """Rows and column names of a DuckDB result."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows

    def __len__(self) -> int:
        return len(self.rows)


def duck_query(data_dir: str, sql: str) -> Expected:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Expected(cols, cur.fetchall())


def _norm(v, digits: int):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (6, v)
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, float(f"{v:.{digits}g}"))
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (3, bytes(v).hex())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x, digits) for x in v))
    if isinstance(v, datetime):
        return (5, v.replace(tzinfo=None).isoformat())
    if isinstance(v, date):
        return (5, v.isoformat())
    return (7, str(v))


def normalized(rows, digits: int) -> list[tuple]:
    return sorted(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_df, expected: Expected, digits: int = 12) -> None:
    """Same column names and the same multiset of rows (floats to ``digits`` significant digits)."""
    assert spark_df.columns == expected.columns, (spark_df.columns, expected.columns)
    a = normalized([tuple(r) for r in spark_df.collect()], digits)
    b = normalized(expected.rows, digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, e.g. {diffs[:3]}"
