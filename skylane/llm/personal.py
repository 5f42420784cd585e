"""Personal data in plain and disguised form, as spans of the original text.

Plain forms are found as they stand. Texts that show signs of disguise also pass
through transducers that undo it: look-alike characters, spelled digits, and "at"
or "dot" written out. They keep the source span of every character they emit, so
what is found in the plain version maps back to the characters of the source.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.llm.words import chunks

KINDS = ("email", "ip", "card", "phone")

# Characters that look like ASCII ones: Cyrillic, Greek, then punctuation and spaces.
LOOK_ALIKES = {
    "а": "a", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "ӏ": "l", "о": "o", "р": "p", "ԛ": "q", "ѕ": "s", "ԝ": "w", "х": "x", "у": "y",
    "А": "A", "В": "B", "С": "C", "Е": "E", "Н": "H", "І": "I", "Ј": "J", "К": "K", "М": "M", "О": "O", "Р": "P", "Ѕ": "S", "Т": "T", "Х": "X", "У": "Y",
    "α": "a", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "υ": "u", "Α": "A", "Β": "B", "Ε": "E", "Ζ": "Z", "Η": "H", "Ι": "I", "Κ": "K",
    "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T", "Υ": "Y", "Χ": "X",
    "․": ".", "。": ".", "‐": "-", "‑": "-", "‒": "-", "–": "-", "−": "-", "﹫": "@", "\u00a0": " ", "\u2007": " ", "\u2009": " ", "\u202f": " ",
}
# Full-width forms stand at a fixed distance from ASCII; other decimal digits have their value in Unicode.
PLAIN = {chr(code + 0xFEE0): chr(code) for code in range(33, 127)} | LOOK_ALIKES
PLAIN |= {chr(c): str(unicodedata.decimal(chr(c))) for c in range(128, 0x1FC00) if unicodedata.category(chr(c)) == "Nd"}
_TO_PLAIN = str.maketrans(PLAIN)

# Digits as words in English, German, French and Spanish.
DIGIT_WORDS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}
_DIGIT = "(?:" + "|".join(sorted(DIGIT_WORDS, key=len, reverse=True)) + ")"
_BETWEEN = "(?: {1,2}dot {1,2}|[ ,-]{1,2})"
_DOT_LATER = r"(?: {1,2}dot {1,2}| ?[\[({<] ?dot ?[\])}>] ?)[A-Za-z]"

_REWRITE = re.compile(
    rf"""(?P<digits>(?<![^\W_]){_DIGIT}(?:{_BETWEEN}{_DIGIT}){{2,}}(?![^\W_]))
    |(?P<plus>(?<![^\W_])plus[ ]{{1,2}}(?={_DIGIT}(?![^\W_])|[0-9]))
    |(?P<at>[ ]{{0,2}}[\[({{<][ ]?(?:at|@)[ ]?[\])}}>][ ]{{0,2}}|(?<=[A-Za-z0-9])[ ]{{1,2}}at[ ]{{1,2}}(?=[A-Za-z0-9-]{{1,63}}{_DOT_LATER.replace(" ", "[ ]")}))
    |(?P<dot>[ ]{{0,2}}[\[({{<][ ]?(?:dot|\.)[ ]?[\])}}>][ ]{{0,2}}|(?<=[A-Za-z0-9])[ ]{{1,2}}dot[ ]{{1,2}}(?=[A-Za-z0-9]))
    |(?P<gone>[\u00ad\u200b-\u200d\u2060\ufeff])""".replace(_BETWEEN, _BETWEEN.replace(" ", "[ ]", 2).replace("[ ,-]", "[\\ ,-]")),
    re.IGNORECASE | re.VERBOSE,
)
_DIGIT_OR_DOT = re.compile(f"{_DIGIT}|dot", re.IGNORECASE)
#: Signs of disguise; a text without any is read once, as it stands.
SIGNS = (
    "(?i)" + "[" + "".join(re.escape(c) for c in PLAIN if not c.isspace()) + "\u00a0\u2007\u2009\u202f\u00ad\u200b-\u200d\u2060\ufeff]"
    + r"| dot |[\[({<] ?(?:at|dot|@|\.) ?[\])}>]"
    + f"|{_DIGIT}(?:{_BETWEEN}{_DIGIT}){{2}}|plus +(?:{_DIGIT}|[0-9])"
)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every email address, IPv4 address, card number and phone number.

    Matches of a kind are taken from left to right without overlap, and dropped if
    their digits don't fit.
    """
    out = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            out.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
            out.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


def undisguised(text: str) -> tuple[str, list[int], list[int], list[bool]]:
    """The plain version of a text; for each character its source start and end, and whether it was rewritten."""
    even = text.translate(_TO_PLAIN)
    out, start, end, changed = [], [], [], []

    def copy(a: int, b: int) -> None:
        out.append(even[a:b])
        start.extend(range(a, b))
        end.extend(range(a + 1, b + 1))
        changed.extend(x != y for x, y in zip(even[a:b], text[a:b]))

    def emit(char: str, a: int, b: int) -> None:
        out.append(char)
        start.append(a)
        end.append(b)
        changed.append(True)

    at = 0
    for m in _REWRITE.finditer(even):
        copy(at, m.start())
        if m.lastgroup == "digits":
            for word in _DIGIT_OR_DOT.finditer(even, m.start(), m.end()):
                emit(DIGIT_WORDS.get(word[0].lower(), "."), word.start(), word.end())
        elif m.lastgroup != "gone":
            emit({"plus": "+", "at": "@", "dot": "."}[m.lastgroup], m.start(), m.end())
        elif changed:
            changed[-1] = True
        at = m.end()
    copy(at, len(even))
    return "".join(out), start, end, changed


def disguised_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans that only the plain version shows, in positions of ``text``."""
    plain, start, end, changed = undisguised(text)
    return [(start[a], kind, end[b - 1]) for a, kind, b in plain_spans(plain) if any(changed[a:b])]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of personal data for every document, in order of start and kind.

    A span has ``kind`` (email, ip, card or phone), ``start`` and ``end`` (code
    points, end exclusive) and ``disguised``. A null text has none. Columns beside
    ``doc_id`` and ``text`` are ignored.
    """
    fields = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            texts = chunk.column("text").fill_null("")
            spans = []
            for text, sign in zip(texts.to_pylist(), pc.match_substring_regex(texts, SIGNS).to_pylist()):
                found = {span: False for span in plain_spans(text)}
                if sign:
                    found = dict.fromkeys(disguised_spans(text), True) | found
                spans.append([{"kind": KINDS[k], "start": a, "end": b, "disguised": new} for (a, k, b), new in sorted(found.items())])
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(spans, pa.list_(pa.struct(fields)))], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, spans array<struct<kind:string,start:long,end:long,disguised:boolean>>"
    )
