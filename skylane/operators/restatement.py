"""Hourly region traffic as it was known when each hour ended, to compare with the final figures.

A landed write is what the tables showed for its report from the hour it came in until the hour a later
write of the same report came in. With this span of hours on every write, one pass over the table
answers for all hours at once, instead of one pass for each hour. An hour's first report also needs the
label before it, as known by then. For that, each hour of an aircraft shrinks to its last report per
span, and one small sweep per aircraft goes through these.
"""

from __future__ import annotations

from collections.abc import Callable
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylane.functions.text import strip_label
from skylane.operators.labelling import enrich
from skylane.operators.spatial import CellIndex
from skylane.operators.traffic import hourly_traffic

_ALWAYS = 1 << 40
_REPORT = ["icao24", "last_contact"]


def known_spans(landed: DataFrame) -> DataFrame:
    """Every write with the hours (since 1970) whose end it was current at: from ``since`` until before ``until``.

    Writes that no hour's end saw are left out. Of copies of one message the first to come in counts.
    """
    place = ["msg_offset", "msg_partition"]
    came = F.floor(F.unix_seconds(F.col("ingested_at").cast("timestamp")) / 3600)
    writes = landed.groupBy(*_REPORT, *place).agg(
        F.min(came).alias("since"), *(F.first(c).alias(c) for c in ("time_position", "longitude", "latitude"))
    )
    later = Window.partitionBy(*_REPORT).orderBy(*(F.col(c).desc() for c in place)).rowsBetween(Window.unboundedPreceding, -1)
    return (
        writes.withColumn("until", F.coalesce(F.min("since").over(later), F.lit(_ALWAYS)))
        .filter(F.col("since") < F.col("until"))
        .drop(*place)
    )


def labels_before(lasts: pd.DataFrame) -> pd.DataFrame:
    """For each hour in which an aircraft has reports known by its end: the label before the first of them.

    ``lasts`` holds the last report of each ``hour`` and span (``since``, ``until``) of one aircraft. Reports
    without a time come first and have no hour. Hours without an earlier report are left out.
    """
    lasts = lasts.sort_values(["time_position", "last_contact", "IDENT"], na_position="first")
    hour = lasts["hour"].fillna(-_ALWAYS).astype("int64").to_numpy()
    since, until, label = (lasts[c].to_numpy() for c in ("since", "until", "label"))
    asked = sorted(set(hour[(since <= hour) & (hour < until)].tolist()))
    # Latest report on top; one is known, and earlier than the hour asked for, from hour ``ready`` on.
    ready = sorted((max(int(s), int(h) + 1), k) for k, (s, h) in enumerate(zip(since, hour)))
    at, heap, found = 0, [], []
    for h in asked:
        while at < len(ready) and ready[at][0] <= h:
            heappush(heap, -ready[at][1])
            at += 1
        while heap and until[-heap[0]] <= h:
            heappop(heap)
        if heap:
            found.append((lasts["icao24"].iloc[0], h, label[-heap[0]]))
    return pd.DataFrame(found, columns=["icao24", "hour", "_before"])


def fresh_hourly_traffic(landed: DataFrame, index: CellIndex, hold: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Entrances and exits per label and hour, each hour from the rows that had come in before its end.

    ``hold`` keeps the labelled writes, which are read twice. Columns as in ``traffic.hourly_traffic``.
    """
    spans = known_spans(landed)
    rows = hold(
        enrich(spans, index, spans.columns).select(
            *spans.columns, "IDENT", F.floor(F.col("time_position") / 3600).alias("hour"), strip_label("IDENT").alias("label")
        )
    )
    order = ["time_position", "last_contact", "IDENT"]
    lasts = (
        rows.groupBy("icao24", "hour", "since", "until")
        .agg(F.max(F.struct(*order, "label")).alias("_last"))
        .select("icao24", "hour", "since", "until", "_last.*")
    )
    before = lasts.groupBy("icao24").applyInPandas(labels_before, "icao24 string, hour long, _before string")
    known = rows.filter((F.col("since") <= F.col("hour")) & (F.col("hour") < F.col("until")))
    moves = (
        known.withColumn("_prev", F.lag("label").over(Window.partitionBy("icao24", "hour").orderBy(*order)))
        .join(before, ["icao24", "hour"], "left")
        .withColumn("IDENT_prev", F.coalesce("_prev", "_before"))
        .filter(F.col("IDENT_prev") != F.col("label"))
    )
    return hourly_traffic(moves.select("time_position", "IDENT_prev", F.col("label").alias("IDENT_new")))


def compared(fresh: DataFrame, final: DataFrame) -> DataFrame:
    """Both versions of ``traffic.hourly_traffic`` side by side, 0 where one has no row."""
    ends = ("entrances", "exits")
    sides = [
        t.withColumnsRenamed({c: f"{c}_{name}" for c in ends}) for name, t in (("fresh", fresh), ("final", final))
    ]
    names = [f"{c}_{name}" for name in ("fresh", "final") for c in ends]
    return sides[0].join(sides[1], ["IDENT", "hour"], "full").select("IDENT", "hour", *(F.coalesce(c, F.lit(0)).alias(c) for c in names))
