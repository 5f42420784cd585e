"""Licence notices in texts, also with typing errors.

A notice is a short phrase that names a licence. With ``errors`` edits allowed, it is
split into one part more than that, so at least one part stands unchanged in every
occurrence. One automaton finds the parts of all notices; around each find, the
``regex`` library looks for the whole notice with its bounded number of edits and says
where it starts and ends. Short phrases allow no edits and are their own only part.

Texts are compared as words of letters and digits, with A-Z in lower case and one
space between words, so layout and punctuation make no difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.llm.words import chunks

_PLAIN = bytes(c if 48 <= c < 58 or 97 <= c < 123 or c >= 128 else c + 32 if 65 <= c < 91 else 32 for c in range(256))


@dataclass(frozen=True)
class Notice:
    """A phrase (lower-case words with one space between), the label of its licence and how many edits it bears."""

    label: str
    phrase: str
    errors: int = 0

    def parts(self) -> list[tuple[int, str]]:
        """(place, text) of ``errors + 1`` parts that cover the phrase, of nearly the same length.

        A phrase without edits is one part, with the spaces around it.
        """
        if not self.errors:
            return [(-1, f" {self.phrase} ")]
        cuts = np.linspace(0, len(self.phrase), self.errors + 2).astype(int).tolist()
        return [(a, self.phrase[a:b]) for a, b in zip(cuts, cuts[1:])]


# Wordings that licences ask for or that authors commonly use, with about one edit for every ten characters.
NOTICES = [
    Notice("mit", "released under the mit license", 3),
    Notice("mit", "licensed under the mit license", 3),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 7),
    Notice("apache-2", "licensed under the apache license version 2", 4),
    Notice("cc-by-nc", "licensed under cc by nc", 2),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 4),
    Notice("cc-by-sa", "creative commons attribution sharealike", 4),
    Notice("cc0", "dedicated to the public domain under cc0", 3),
    Notice("gpl", "licensed under the gnu general public license", 4),
    Notice("gpl", "under the terms of the gnu general public license", 4),
    Notice("lgpl", "under the terms of the gnu lesser general public license", 5),
    Notice("agpl", "under the terms of the gnu affero general public license", 5),
    Notice("mpl", "subject to the terms of the mozilla public license", 5),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", 8),
    Notice("all-rights-reserved", "all rights reserved", 1),
]


class _Finder:
    """Searches one text at a time for all notices."""

    def __init__(self, notices: list[Notice]):
        self.notices = notices
        uses: dict[str, list[tuple[int, int]]] = {}
        for k, notice in enumerate(notices):
            for place, part in notice.parts():
                uses.setdefault(part, []).append((k, place))
        self.automaton = ahocorasick.Automaton()
        for part, where in uses.items():
            self.automaton.add_word(part, (len(part), where))
        self.automaton.make_automaton()
        self.patterns = [
            regex.compile(f"(?e)(?<= )(?:{regex.escape(n.phrase, literal_spaces=True)}){{e<={n.errors}}}(?= )") for n in notices
        ]

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """(start, notice number, end, edits) in a text with one space before, between and after its words."""
        found = []
        spots: dict[int, list[tuple[int, int]]] = {}
        for last, (size, uses) in self.automaton.iter(text):
            for k, place in uses:
                notice = self.notices[k]
                start = last + 1 - size - place
                end = start + len(notice.phrase)
                if not notice.errors:
                    found.append((start, k, end, 0))
                    continue
                low, high = max(start - notice.errors - 1, 0), end + notice.errors + 1
                near = spots.setdefault(k, [])
                if near and low <= near[-1][1]:  # one search for finds that lie close together
                    before = near.pop()
                    low, high = min(low, before[0]), max(high, before[1])
                near.append((low, high))
        for k, near in spots.items():
            for low, high in near:
                found += [(m.start(), k, m.end(), sum(m.fuzzy_counts)) for m in self.patterns[k].finditer(text, low, high)]
        return sorted(found)


_NOTICE = [("notice", pa.int32()), ("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int64()), ("score", pa.float64())]


def find_notices(docs: DataFrame, notices: list[Notice] = NOTICES) -> DataFrame:
    """Licence notices in every text.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words`` and ``notices``, by start.
    Each notice has its number in the given list (``notice``), ``label``, ``start`` and
    ``end`` (in words, from 0, end exclusive), ``edits`` and ``score`` (the share of
    characters without edits). Of a phrase that bears edits, occurrences are taken from left
    to right without overlap; of one without, all places count. A null text has no words.
    Columns beside ``doc_id`` and ``text`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _Finder(notices)
        for chunk in chunks(batches):
            counts, rows = [], []
            for raw in chunk.column("text").cast(pa.large_binary()).fill_null(b"").to_pylist():
                words = raw.translate(_PLAIN).split()
                text = b" ".join([b"", *words, b""]).decode()
                row, at, number = [], 0, -1
                for start, k, end, edits in finder.find(text):
                    number, at = number + text.count(" ", at, start), start
                    score = max(0.0, 1 - edits / len(notices[k].phrase))
                    row.append((k, notices[k].label, number, number + text.count(" ", start, end) + 1, edits, score))
                counts.append(len(words))
                rows.append([dict(zip(dict(_NOTICE), values)) for values in row])
            columns = [chunk.column("doc_id"), pa.array(counts, pa.int64()), pa.array(rows, pa.list_(pa.struct(_NOTICE)))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "notices"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, notices array<struct<notice:int,label:string,start:long,end:long,edits:long,score:double>>"
    )
