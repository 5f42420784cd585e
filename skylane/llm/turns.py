"""Repair of conversations whose turns are missing, repeated, cut off or out of turn.

The roles of a sound conversation are user and assistant in turns, perhaps after one
system turn. The cheapest edits that lead there are a shortest path through a lattice:
a node is a place between two rows and the role before it, an arc is an edit of the
next row (keep, rerole, delete) or an inserted turn.

An auction algorithm finds the prices of all nodes. A path grows from its origin along
the arc that looks cheapest; where the price of its last node is below what lies ahead,
the price is raised and the path shrinks by that node. Origins are taken from the last
row to the first, so a path ends as soon as it meets a node whose price is final. In the
end every price is the cost from there to the end, cheapest paths consist of tight arcs
(price = cost + next price), and following the first letter among them gives the least
of all cheapest lists of edits.

Rows travel as two letters each, in segments of bounded length. A conversation that
fills several segments is solved piece by piece: first the costs between the ends of
each segment, from these the prices at all ends, and then all segments at the same time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylane.session import saved

SPACES = " \t\n\x0b\x0c\r"
SEGMENT_BITS = 12  # at most 4096 rows in a segment

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3  # costs; CUT_OFF is for a truncated turn that stays
STATES = "^sua"  # nothing yet, or the initial of the role before
FOLLOWING = {"^": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
AT_END = (0, 2 * INSERT, INSERT, 0)  # cost of the inserted turns that end a conversation, by state
FAR = 16  # above the difference between any two prices at one place


@lru_cache(None)
def arcs(state: int, row: str) -> list[tuple[str, int, int, int]]:
    """(edit, cost, next state, rows passed) of all edits before or at a row.

    A row is the initial of its role (``_`` for an empty one) and ``x`` if it must go, ``t`` if truncated.
    """
    initial, fault = row
    due = FOLLOWING[STATES[state]]
    out = [("D", DELETE, state, 1), ("I", INSERT, STATES.index(due), 0)]
    if fault != "x":
        extra = CUT_OFF if fault == "t" else 0
        out.append(("R", REROLE + extra, STATES.index(due), 1))
        if initial == "_":
            out.append(("K", KEEP + extra, state, 1))
        elif initial == due or STATES[state] + initial == "^s":
            out.append(("K", KEEP + extra, STATES.index(initial), 1))
    return out


def prices(rows: list[str], beyond: tuple[int, ...]) -> list[list[int]]:
    """Cost from every place and state to the end, given the costs ``beyond`` the last row."""
    price = [[0] * len(STATES) for _ in rows] + [list(beyond)]
    for at in range(len(rows) - 1, -1, -1):
        final = set()
        for origin in range(len(STATES)):
            path = [origin]
            while path[-1] not in final:
                node = path[-1]
                best, passed, to = min((cost + price[at + passed][to], -passed, to) for _, cost, to, passed in arcs(node, rows[at]))
                if price[at][node] < best:
                    price[at][node] = best
                    if len(path) > 1:
                        path.pop()
                elif passed:
                    break
                else:
                    path.append(to)
            final.update(path)
    return price


def trace(rows: list[str], price: list[list[int]], state: int) -> tuple[str, int]:
    """The least string of edits along tight arcs from the first row on, and the state after the last row."""
    at, edits = 0, []
    while at < len(rows):
        tight = (arc for arc in arcs(state, rows[at]) if price[at][state] == arc[1] + price[at + arc[3]][arc[2]])
        edit, _, state, passed = min(tight)
        edits.append(edit)
        at += passed
    return "".join(edits), state


def _pairs(rows: str) -> list[str]:
    return [rows[k : k + 2] for k in range(0, len(rows), 2)]


@lru_cache(5000)
def _crossing(rows: str) -> list[int]:
    """Costs from each state before the rows to each state after them; those above ``FAR`` may be too low, but never decide."""
    ends = [tuple(0 if k == end else FAR for k in range(len(STATES))) for end in range(len(STATES))]
    columns = [prices(_pairs(rows), beyond)[0] for beyond in ends]
    return [column[k] for k in range(len(STATES)) for column in columns]


@lru_cache(5000)
def _solved(rows: str, beyond: tuple[int, ...]) -> tuple[int, list[str], list[int]]:
    """Cost from the start of a conversation, and edits and last state for each first state."""
    price = prices(_pairs(rows), beyond)
    edits, ends = zip(*(trace(_pairs(rows), price, k) for k in range(len(STATES))))
    return price[0][0], list(edits), list(ends)


def _crossings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        costs = pa.array([_crossing(r) for r in batch.column("rows").to_pylist()], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("segment"), costs], ["conv_id", "segment", "costs"])


def _prices_behind(table: pa.Table) -> pa.Table:
    """For each segment of a conversation the costs from its end on."""
    table = table.sort_by([("segment", "descending")])
    out, beyond, width = [], list(AT_END), len(STATES)
    for costs in table.column("costs").to_pylist():
        out.append(beyond)
        beyond = [min(map(sum, zip(costs[k * width : (k + 1) * width], beyond))) for k in range(width)]
    return table.drop_columns("costs").append_column("beyond", pa.array(out, pa.list_(pa.int64())))


def _solutions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.list_(pa.string()), pa.list_(pa.int32())]
    for batch in batches:
        found = [_solved(r, tuple(b or AT_END)) for r, b in zip(batch.column("rows").to_pylist(), batch.column("beyond").to_pylist())]
        columns = [pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("segment"), *columns], ["conv_id", "segment", "cost", "edits", "ends"])


def _states_before(table: pa.Table) -> pa.Table:
    """For each segment of a conversation the state in which the cheapest path enters it."""
    table = table.sort_by("segment")
    out, state = [], 0
    for ends in table.column("ends").to_pylist():
        out.append(state)
        state = ends[state]
    return table.drop_columns("ends").append_column("enters", pa.array(out, pa.int32()))


def _keys(turns: DataFrame) -> DataFrame:
    """Turns with null roles and texts as empty ones, and what orders the rows of one turn: role, opening and a hash.

    Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    told = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role, text)
    return told.withColumns({"opening": F.substring("text", 1, 64), "said": F.xxhash64("role", "text")})


ORDER = ["conv_id", "turn", "role", "opening", "said"]


def segments(turns: DataFrame) -> DataFrame:
    """The rows of all conversations in order, two letters each, in segments; with counts of faults and illegal successions.

    Rows are ordered by ``turn`` (nulls first), then role and text. Each row's first fault
    counts: blank, duplicate (role and text stand earlier in the conversation), truncated
    (the last character that is not a space is not ``.``, ``!`` or ``?``).
    """
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    keys = _keys(turns).select(*ORDER, last.alias("last"), F.monotonically_increasing_id().alias("copy"))
    ranged = keys.repartitionByRange(*ORDER, "copy").sortWithinPartitions(*ORDER).withColumn("place", F.monotonically_increasing_id())
    rows = saved(ranged.select("conv_id", "turn", "place", "said", "last", F.left("role", F.lit(1)).alias("initial")), "turns")

    again = rows.groupBy("conv_id", "said").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    fault = (
        F.when(F.col("last") == "", "blank")
        .when(F.col("place") > F.col("first"), "duplicate")
        .when(~F.col("last").isin(".", "!", "?"), "truncated")
    )
    judged = rows.join(again, ["conv_id", "said"], "left").withColumn("fault", fault)
    initial = F.when(F.col("initial") == "", "_").when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("-")
    letters = F.concat(initial, F.when(F.col("fault") == "truncated", "t").when(F.col("fault").isNotNull(), "x").otherwise("."))
    segment = F.shiftright("place", SEGMENT_BITS).alias("segment")
    count = lambda name: F.count_if(F.col("fault") == name).alias(name)
    cut = judged.groupBy("conv_id", segment).agg(
        F.array_sort(F.collect_list(F.struct("place", letters.alias("row")))).getField("row").alias("rows"),
        *map(count, ("blank", "duplicate", "truncated")),
        F.min("turn").alias("first_turn"),
        F.max("turn").alias("last_turn"),
    )
    before = F.lag(F.right("rows", F.lit(2))).over(Window.partitionBy("conv_id").orderBy("segment"))
    roles = F.regexp_replace(F.concat(F.coalesce(before, F.lit("")), "rows"), "(.).", "$1")
    illegal = F.length(roles) - 1 - F.regexp_count(roles, F.lit("(?=su|ua|au)"))
    turns_seen = rows.where("turn IS NOT NULL").groupBy("conv_id").agg(F.count_distinct("turn").alias("turns"))
    return saved(cut.withColumn("rows", F.array_join("rows", "")).withColumn("illegal", illegal).join(turns_seen, "conv_id", "left"), "turn-segments")


def cheapest_edits(cut: DataFrame) -> DataFrame:
    """``conv_id``, ``cost`` and ``audit`` (one letter for each edit, in order) of the cheapest repair of every conversation.

    ``cut`` comes from ``segments``. Of several cheapest repairs, the one with the least ``audit`` is taken.
    """
    cut = cut.select("conv_id", "segment", "rows")
    split = cut.groupBy("conv_id").agg(F.count("*").alias("n")).where("n > 1").select("conv_id")
    beyond = (
        cut.join(split, "conv_id", "left_semi")
        .mapInArrow(_crossings, "conv_id long, segment long, costs array<long>")
        .groupBy("conv_id")
        .applyInArrow(_prices_behind, "conv_id long, segment long, beyond array<long>")
    )
    solved = saved(
        cut.join(beyond, ["conv_id", "segment"], "left").mapInArrow(
            _solutions, "conv_id long, segment long, cost long, edits array<string>, ends array<int>"
        ),
        "turn-edits",
    )
    entered = (
        solved.join(split, "conv_id", "left_semi")
        .select("conv_id", "segment", "ends")
        .groupBy("conv_id")
        .applyInArrow(_states_before, "conv_id long, segment long, enters int")
    )
    enters = F.coalesce("enters", F.lit(0))
    parts = solved.join(entered, ["conv_id", "segment"], "left").select(
        "conv_id", "segment", "cost", F.get("edits", enters).alias("edits"), F.get("ends", enters).alias("end")
    )
    whole = parts.groupBy("conv_id").agg(
        F.min_by("cost", "segment").alias("cost"),
        F.array_join(F.array_sort(F.collect_list(F.struct("segment", "edits"))).getField("edits"), "").alias("edits"),
        F.max_by("end", "segment").alias("end"),
    )
    inserted = F.get(F.array(*(F.lit("I" * (cost // INSERT)) for cost in AT_END)), F.col("end"))
    return whole.select("conv_id", "cost", F.concat("edits", inserted).alias("audit"))


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out the edits of each conversation, which come before its turns."""
    conv, edits, at, state = None, "", 0, "^"
    out: list[tuple] = []

    def insert() -> None:
        nonlocal at, state
        while edits[at : at + 1] == "I":
            state, at = FOLLOWING[state], at + 1
            out.append((conv, "I", NAMES[state], ""))

    for batch in batches:
        for new, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                conv, edits, at, state = new, audit, 0, "^"
                insert()
                continue
            edit, at = edits[at], at + 1
            if edit != "D":
                role = NAMES[FOLLOWING[state]] if edit == "R" else role
                state = role[:1] or state
                out.append((conv, edit, role, text))
            insert()
        columns = list(zip(*out)) or [()] * 4
        out.clear()
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.string()) for c in columns[1:])], ["conv_id", "edit", "role", "text"])


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns of all conversations after the ``edits`` from ``cheapest_edits``: ``conv_id``, ``edit`` (K, R or I), ``role`` and ``text``.

    The turns of a conversation lie together and in order. They pass through one task
    one after the other, so a very long conversation takes time there but no memory.
    """
    rows = _keys(turns).withColumn("audit", F.lit(None).cast("string"))
    both = rows.unionByName(edits.select("conv_id", "audit"), allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER[1:])
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(_replay, "conv_id long, edit string, role string, text string")


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's ``role:text`` lines, from turns that lie together and in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        done: list[tuple] = []

        def rows() -> pa.RecordBatch:
            ids, sums = zip(*done) if done else ((), ())
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sums, pa.string())], ["conv_id", "sha256"])

        for batch in batches:
            for new, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if digest is not None and new == conv:
                    digest.update(b"\n")
                else:
                    if digest is not None:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = new, hashlib.sha256()
                digest.update(f"{role}:{text}".encode())
            yield rows()
        if digest is not None:
            done.append((conv, digest.hexdigest()))
            yield rows()

    return repaired.mapInArrow(run, "conv_id long, sha256 string")
