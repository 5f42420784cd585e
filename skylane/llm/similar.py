"""Near-duplicate documents: an exact Jaccard join of n-gram sets with prefix trees.

1. The n-grams of all documents are counted in hash bins. What occurs once can't
   be shared, so a document with too few repeated n-grams has no partner. The
   others keep their repeated n-grams, rarest first.
2. In that order two similar sets share one of their first n-grams. Sets that share
   one form a block; blocks are the connected parts of that relation, so no pair of
   similar sets lies in two blocks.
3. In a block the sets are stored in a prefix tree. A set walks down the tree:
   overlaps are counted once for all sets below a node, and a subtree is left out if
   what remains can't reach the overlap that is needed, or if all its sets are
   already connected with the walking set.

Equal sets count as one. A large block is cut into parts, and each pair of parts is
compared apart from the others, so no task holds more than two parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylane.llm import blocks
from skylane.llm.graph import components
from skylane.llm.words import Texts, Words, chunks, lowered, mix, whole_windows, window_hashes
from skylane.session import saved

WORDS = 5
PERCENT = 80
PART = 2000
HASH_BYTES = 5  # beside the bits that name the bin: at least 48 bits


def _all_grams(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of each n-gram of each text, repeats included. A text with fewer words is one n-gram."""
    texts = Texts.of(column)
    words = Words.of(texts)
    hashes = words.hashes(lowered(texts.data))
    first = whole_windows(words.first, size)
    text = np.repeat(np.arange(len(words.counts)), np.maximum(words.counts - size + 1, 0))
    grams = window_hashes(hashes, size)[first] if len(first) else np.zeros(0, np.uint64)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(short):
        whole = np.zeros(len(short), dtype=np.uint64)
        for k in range(size - 1):
            there = words.counts[short] > k
            whole[there] = mix(whole[there] * np.uint64(3) + hashes[words.first[short[there]] + k] + np.uint64(k + 1))
        text, grams = np.concatenate([text, short]), np.concatenate([grams, whole])
    return text, grams


def shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of each distinct n-gram of each text, by text and hash."""
    text, grams = _all_grams(column, size)
    order = np.lexsort((grams, text))
    text, grams = text[order], grams[order]
    fresh = np.ones(len(grams), dtype=bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return text[fresh], grams[fresh]


def _row_groups(rows: np.ndarray, bits: int) -> np.ndarray:
    return (mix(rows.astype(np.uint64)) >> np.uint64(64 - bits)).astype(np.int64)


def _record(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


_DEALT = "group long, grams binary, rows binary, counts binary, texts binary"
_NAMES = ["group", "grams", "rows", "counts", "texts"]
_KINDS = [pa.int64(), *[pa.binary()] * 4]
NO_ID = -(1 << 63)


def sketched(column: pa.Array, size: int, sketch: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``sketch`` of the ``shingles`` of each text: those that come first in an order that is the same for all texts.

    Only the first part of that order is sorted, about twice what is needed. Texts that
    repeat themselves so much that it holds too few n-grams are sorted whole.
    """
    text, grams = _all_grams(column, size)
    rank, total = mix(grams), np.bincount(text, minlength=len(column))

    def first(some: np.ndarray) -> np.ndarray:
        some = some[np.lexsort((rank[some], text[some]))]
        fresh = np.ones(len(some), dtype=bool)
        fresh[1:] = (rank[some[1:]] != rank[some[:-1]]) | (text[some[1:]] != text[some[:-1]])
        some = some[fresh]
        return some[np.arange(len(some)) - np.searchsorted(text[some], text[some]) < sketch]

    whole = total <= 2 * sketch
    reach = np.where(whole, 2.0**63, 2.0**64 * sketch / np.maximum(total / 2, sketch)).astype(np.uint64)
    kept = first(np.flatnonzero(whole[text] | (rank < reach[text])))
    few = ~whole & (np.bincount(text[kept], minlength=len(column)) < sketch)
    if few.any():
        kept = np.concatenate([kept[~few[text[kept]]], first(np.flatnonzero(few[text]))])
        kept = kept[np.argsort(text[kept], kind="stable")]
    return text[kept], grams[kept]


def _deal(size: int, bits: int, sketch: int | None):
    """Deal n-grams over their bins. Rows with ``texts`` hold the id, text hash and set hash of each text, and set sizes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            ids = chunk.column("row").to_numpy()
            text, grams = sketched(chunk.column("text"), size, sketch) if sketch else shingles(chunk.column("text"), size)
            count = np.bincount(text, minlength=len(ids))
            total = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams), dtype=np.uint64)])
            at = np.concatenate([[0], np.cumsum(count)])
            sets = mix(total[at[1:]] - total[at[:-1]] + count.astype(np.uint64)).view(np.int64)
            about = np.column_stack([chunk.column("doc_id").to_numpy(), chunk.column("mark").to_numpy(), sets])
            out = [
                (group, None, blocks.squeeze(ids[part]), blocks.squeeze(count[part]), about[part].tobytes())
                for group, part in blocks.dealt(_row_groups(ids, bits))
            ]
            for group, part in blocks.dealt((grams >> np.uint64(64 - bits)).astype(np.int64)):
                out.append((group, blocks.short(grams[part], HASH_BYTES), blocks.squeeze(ids[text[part]]), None, None))
            yield _record(out, _NAMES, _KINDS)

    return run


def _count(bits: int):
    """Send repeated n-grams with their number of texts back to the groups of their texts."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        bin_ = rows[0]["group"]
        about = [tuple(r[c] for c in _NAMES) for r in rows if r["texts"] is not None]
        rows = [r for r in rows if r["texts"] is None]
        grams = np.concatenate([np.zeros(0, np.uint64), *(blocks.long(r["grams"], HASH_BYTES) for r in rows)])
        owner = np.concatenate([np.zeros(0, np.int64), *(blocks.expand(r["rows"]) for r in rows)])
        order = np.argsort(grams)
        grams, owner = grams[order], owner[order]
        starts = np.flatnonzero(np.diff(grams, prepend=grams[:1] ^ np.uint64(1)))
        count = np.repeat(counts := np.diff(np.append(starts, len(grams))), counts)
        again = count > 1
        grams, owner, count = grams[again] | np.uint64(bin_ << 8 * HASH_BYTES & (1 << 64) - 1), owner[again], count[again]
        order = np.argsort(owner, kind="stable")
        grams, owner, count = grams[order], owner[order], count[order]
        width = min(8, HASH_BYTES + -(-bits // 8))
        out = [
            (group, blocks.short(grams[part], width), blocks.squeeze(owner[part]), blocks.squeeze(count[part]), None)
            for group, part in blocks.dealt(_row_groups(owner, bits))
        ]
        return pa.Table.from_batches([_record([*about, *out], _NAMES, _KINDS)])

    return run


def _sets(bits: int, percent: int):
    """One row per text, with the repeated n-grams of its set, rarest first, if the set can have a partner."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        texts = [r for r in rows if r["texts"] is not None]
        rows = [r for r in rows if r["texts"] is None]
        ids = np.concatenate([blocks.expand(r["rows"]) for r in texts])
        size = np.concatenate([blocks.expand(r["counts"]) for r in texts])
        about = np.concatenate([np.frombuffer(r["texts"], np.int64).reshape(-1, 3) for r in texts])
        order = np.argsort(ids)
        ids, size, about = ids[order], size[order], about[order]
        width = min(8, HASH_BYTES + -(-bits // 8))
        grams = np.concatenate([np.zeros(0, np.uint64), *(blocks.long(r["grams"], width) for r in rows)])
        owner = np.concatenate([np.zeros(0, np.int64), *(blocks.expand(r["rows"]) for r in rows)])
        count = np.concatenate([np.zeros(0, np.int64), *(blocks.expand(r["counts"]) for r in rows)])
        at = np.searchsorted(ids, owner)
        enough = 100 * np.bincount(at, minlength=len(ids)) >= percent * size
        some = np.flatnonzero(enough[at])
        some = some[np.lexsort((grams[some], count[some], at[some]))]
        grams, cuts = grams[some], np.searchsorted(at[some], np.arange(len(ids) + 1))
        packed = [grams[a:b].tobytes() if b > a else None for a, b in zip(cuts[:-1], cuts[1:])]
        doc, mark, set_ = np.ascontiguousarray(about.T)
        return pa.table({"doc_id": pa.array(doc, mask=doc == NO_ID), "mark": mark, "set": set_, "size": size, "grams": pa.array(packed, pa.binary())})

    return run


def _first_grams(percent: int):
    """(n-gram, least set) for the first n-grams of a chunk of sets, and (null, set, least set) where sets share one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "grams"):
            grams = [np.frombuffer(g, np.uint64) for g in chunk.column("grams").to_pylist()]
            size = chunk.column("size").to_numpy()
            once = size - np.array([len(g) for g in grams])
            first = size - -(-percent * size // 100) + 1 - once
            gram = np.concatenate([g[:n] for g, n in zip(grams, first)])
            owner = np.repeat(chunk.column("set").to_numpy(), first)
            order = np.lexsort((owner, gram))
            gram, owner = gram[order], owner[order]
            fresh = np.ones(len(gram), dtype=bool)
            fresh[1:] = gram[1:] != gram[:-1]
            least = owner[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
            links = np.unique(np.column_stack([owner, least])[owner != least], axis=0)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([gram[fresh].view(np.int64), np.zeros(len(links), np.int64)]), mask=np.arange(fresh.sum() + len(links)) >= fresh.sum()),
                    pa.array(np.concatenate([least[fresh], links[:, 0]])),
                    pa.array(np.concatenate([least[fresh], links[:, 1]])),
                ],
                ["gram", "set", "least"],
            )

    return run


@dataclass
class _Node:
    """A run of n-grams shared by all sets below it."""

    grams: np.ndarray
    children: dict[int, "_Node"] = field(default_factory=dict)
    ends: list[int] = field(default_factory=list)  # sets that end here, largest first
    members: set[int] = field(default_factory=set)  # one set of each component below
    shortest: int = 1 << 62  # size of the smallest set below
    longest: int = 0  # most n-grams that can follow this node


def connect(sets: list[np.ndarray], sizes: list[int], percent: int = PERCENT) -> list[int]:
    """For each set the index of a set that stands for its component.

    ``sets`` hold shared n-grams, ``sizes`` the full set sizes. Two sets are linked if
    100 * overlap >= percent * union.
    """
    values, ranks, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.empty(len(values), dtype=np.int64)
    place[np.lexsort((values, -often))] = np.arange(len(values))  # what most sets share comes first: long common beginnings
    ordered = [np.sort(r) for r in np.split(place[ranks], np.cumsum([len(s) for s in sets])[:-1])]
    parent = list(range(len(sets)))

    def top(k: int) -> int:
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    inside = np.zeros(len(values) + 1, dtype=bool)
    root = _Node(np.zeros(0, np.int64))
    for k in sorted(range(len(sets)), key=lambda k: -sizes[k]):
        own, size = ordered[k], sizes[k]
        inside[own] = True
        open_nodes = [(root, 0)]
        while open_nodes:
            node, overlap = open_nodes.pop()
            if len(node.members) > 1:
                node.members = set(map(top, node.members))
            if all(top(m) == top(k) for m in node.members):
                continue
            overlap += int(np.count_nonzero(inside[node.grams]))
            last = int(node.grams[-1]) if len(node.grams) else -1
            rest = min(node.longest, len(own) - int(np.searchsorted(own, last, side="right")))
            if (100 + percent) * (overlap + rest) < percent * (size + node.shortest):
                continue
            near = len(node.ends)
            while near and (100 + percent) * overlap >= percent * (size + sizes[node.ends[near - 1]]):
                near -= 1
                parent[top(node.ends[near])] = top(k)
            del node.ends[near:-1]  # now connected: the smallest of them is in reach of whatever reaches another
            open_nodes += [(child, overlap) for child in node.children.values()]
        inside[own] = False
        _insert(root, own, k, size)
    return [top(k) for k in range(len(sets))]


def _insert(node: _Node, grams: np.ndarray, k: int, size: int) -> None:
    while True:
        node.members.add(k)
        node.shortest = min(node.shortest, size)
        node.longest = max(node.longest, len(grams))
        if not len(grams):
            node.ends.append(k)
            return
        child = node.children.get(int(grams[0]))
        if child is None:
            node.children[int(grams[0])] = _Node(grams, {}, [k], {k}, size)
            return
        length = min(len(grams), len(child.grams))
        differ = np.flatnonzero(grams[:length] != child.grams[:length])
        same = int(differ[0]) if len(differ) else length
        if same < len(child.grams):
            upper = _Node(child.grams[:same], {int(child.grams[same]): child}, [], set(child.members), child.shortest, child.longest + len(child.grams) - same)
            child.grams = child.grams[same:]
            node.children[int(grams[0])] = child = upper
        node, grams = child, grams[same:]


def _compare(percent: int):
    def run(table: pa.Table) -> pa.Table:
        cells: dict[tuple, list[tuple]] = {}
        for row in table.to_pylist():
            cells.setdefault((row["root"], row["low"], row["high"]), []).append((row["set"], row["size"], np.frombuffer(row["grams"], np.uint64)))
        links = []
        for rows in cells.values():
            ids, sizes, grams = zip(*sorted(rows, key=lambda r: r[0]))
            links += [(ids[k], ids[r]) for k, r in enumerate(connect(list(grams), list(sizes), percent)) if r != k]
        return pa.Table.from_batches([_record(links, ["a", "b"], [pa.int64(), pa.int64()])])

    return run


def near_duplicates(
    docs: DataFrame, size: int = WORDS, percent: int = PERCENT, part: int = PART, sketch: int | None = None
) -> DataFrame:
    """Component of every document under "n-gram sets overlap in at least ``percent`` % of their union".

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (least id that links lead to), ``mark`` (hash of the text) and
    ``class`` (the same for all texts of a component, with or without ids).
    Words are compared with A-Z in lower case. A text without words, or null, has an
    empty set and no link. A row without an id links others but never names their component.

    With ``sketch``, only that many n-grams of each text are compared, chosen by hash from the whole
    text. This estimates the overlap of longer texts and moves far less data.
    """
    bits = blocks.bin_bits(docs.sparkSession)
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.xxhash64("text").alias("mark"),
        "text",
    )
    counted = texts.mapInArrow(_deal(size, bits, sketch), _DEALT).groupBy("group").applyInArrow(_count(bits), _DEALT)
    rows = counted.groupBy("group").applyInArrow(_sets(bits, percent), "doc_id long, mark long, set long, size long, grams binary")
    sets = saved(rows, "ngram-sets")

    able = sets.where("grams IS NOT NULL").select("set", "size", "grams")
    first = able.mapInArrow(_first_grams(percent), "gram long, set long, least long")
    meeting = first.where("gram IS NOT NULL").groupBy("gram").agg(F.min("set").alias("least"), F.collect_set("set").alias("sets"))
    sharing = meeting.where("size(sets) > 1").select(F.explode("sets").alias("set"), "least").union(first.where("gram IS NULL").select("set", "least"))

    within = components(sharing)
    parts = within.groupBy("root").agg(F.ceil(F.count("*") / part).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    cells = (
        within.join(parts, "root")
        .select(F.col("node").alias("set"), "root", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("set", "root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    links = (
        able.dropDuplicates(["set"])
        .join(cells, "set")
        .groupBy(F.pmod(F.xxhash64("root", "low", "high"), F.lit(1 << bits)).alias("task"))
        .applyInArrow(_compare(percent), "a long, b long")
    )
    joined = components(links).select(F.col("node").alias("set"), "root")
    classes = sets.drop("grams").join(joined, "set", "left").withColumn("class", F.coalesce("root", "set"))
    least = classes.where("size > 0").groupBy("class").agg(F.min("doc_id").alias("least"))
    return classes.join(least, "class", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"), "mark", "class"
    )


def keep_one(docs: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each component: the one with the least id (then text hash). Texts without words all stay."""
    found = near_duplicates(docs, size, percent).where("n_shingles > 0")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no id"), "doc_id", "mark")).alias("first")
    stays = found.groupBy("class").agg(first).select(F.col("first.doc_id").alias("kept id"), F.col("first.mark").alias("kept mark"))
    worded = F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0d]")
    marked = docs.where(worded).withColumn("own mark", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("kept id")) & (F.col("own mark") == F.col("kept mark"))
    repeat = F.row_number().over(Window.partitionBy("doc_id", "own mark").orderBy(F.lit(1)))
    kept = marked.join(stays, same, "left_semi").withColumn("own repeat", repeat).where("`own repeat` = 1").drop("own mark", "own repeat")
    return kept.union(docs.where(~worded))
