"""Secrets in whole texts: keywords first, expressions only where one stands, checksums last.

An Aho-Corasick automaton reads each text once and stops at keywords and token prefixes.
Only there an expression is tried, anchored at the keyword. Tokens that carry a checksum
of their own (GitHub, npm) count only if it is right. Long hexadecimal runs have no
keyword; they are one character class, searched for directly.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from zlib import crc32

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "github", "npm")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CHECKED = re.compile(r"(?:gh[opurs]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_DIGITS = string.digits + string.ascii_uppercase + string.ascii_lowercase

KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "api_key", "apikey"),
    "access": ("akia",),
    "github": ("gho_", "ghp_", "ghu_", "ghr_", "ghs_"),
    "npm": ("npm_",),
}
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def checksum(body: str) -> str:
    """The six base-62 digits that end a token: the CRC-32 of what stands before them."""
    value, digits = crc32(body.encode()), ""
    while value:
        value, digit = divmod(value, 62)
        digits = _DIGITS[digit] + digits
    return digits.rjust(6, "0")


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            found.add_word(word, (len(word) - 1, kind))
    found.make_automaton()
    return found


def _lowered(text: str) -> str:
    """Lower case with every character in its place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if c.isascii() else c for c in text)


def secrets(text: str | None, keywords: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """Spans ``(start, place of the kind, end)`` in code points, the end exclusive."""
    if not text:
        return []
    found = [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    hits = sorted((end - back, kind) for end, (back, kind) in keywords.iter(_lowered(text)))
    past = dict.fromkeys(KEYWORDS, 0)  # matches of a kind don't overlap, those that fail a length neither
    for start, kind in hits:
        if start < past[kind]:
            continue
        match = (_ASSIGN if kind == "assign" else _ACCESS if kind == "access" else _CHECKED).match(text, start)
        if not match:
            continue
        past[kind] = match.end()
        if (
            len(match[2]) >= 12 if kind == "assign" else match.end() - start >= 18 if kind == "access" else checksum(match[1]) == match[2]
        ):
            found.append((start, KINDS.index(kind), match.end()))
    return sorted(found)


def scan(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` for each row of ``docs``: kind, start and end of every secret.

    Spans are in code points and ordered by start, then kind. A null or empty text has
    none. Columns other than ``doc_id`` and ``text`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keywords = _automaton()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [
                [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secrets(text.as_py(), keywords)] for text in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, spans {SPANS}")
