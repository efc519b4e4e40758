"""Byte-level byte-pair encoding and decoding of whole texts.

The encoder never replays merges. An Aho-Corasick automaton over the vocabulary finds
the longest token that starts at each place of a word. Tokens are then laid from left
to right; a token may follow another only if the merge rules would really leave that
border, which a table of pairs remembers. Where no token fits, the last one is taken
back and a shorter one tried, and the place is marked so that it is never tried again.
The result is the one sequence that merging by rank gives, in linear time.

Decoding copies byte ranges out of one string of all tokens by a table of offsets.
"""

from __future__ import annotations

import gc
import json
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words as byte-level tokenizers split them before merging.
WORD = regex.compile(
    r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?![^\p{White_Space}])|\p{White_Space}+"
)
#: The same for texts of Latin letters, on which the faster module agrees.
LATIN_WORD = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
BEYOND_LATIN = re.compile("[\x1c-\x1f\xb2\xb3\xb9\xbc-\xbe\u0250-\U0010ffff]")
#: Words and pairs a worker remembers at most before it starts afresh.
REMEMBERED = 300_000
VOCABULARY = "byte_bpe_50k.json"


def words(text: str) -> list[str]:
    return (WORD if BEYOND_LATIN.search(text) else LATIN_WORD).findall(text)


def _byte_letters() -> str:
    """The printable letter that stands for each byte in vocabulary files."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return "".join(chr(b) if b in shown else chr(next(spare)) for b in range(256))


class OffsetTable:
    """Strings by number: one block of bytes and where each string begins."""

    def __init__(self, strings: list[bytes]) -> None:
        self.block = np.frombuffer(b"".join(strings), np.uint8)
        self.length = np.array([len(s) for s in strings], np.int64)
        self.start = np.cumsum(self.length) - self.length

    def joined(self, ids: np.ndarray) -> bytes:
        length = self.length[ids]
        shift = self.start[ids] - (np.cumsum(length) - length)
        return self.block[np.repeat(shift, length) + np.arange(length.sum())].tobytes()


class _Words(dict):
    """Encoded words by text; a missing word is encoded on first use."""

    def __init__(self, encode) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        found = self[word] = self.encode(word)
        return found


class Codec:
    """Encodes and decodes by the vocabulary file of a byte-level BPE tokenizer."""

    def __init__(self, vocabulary: bytes) -> None:
        spec = json.loads(vocabulary)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        letters = _byte_letters()
        self.letters = letters
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.rank = {pair: rank for rank, pair in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in reversed(merges)}
        self.longest = ahocorasick.Automaton()
        for token in {*letters, *self.parts}:
            self.longest.add_word(token, len(token) - 1)
        self.longest.make_automaton()
        known = {*letters, *self.parts}
        self.shorter = {
            token: next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in known), None) for token in known
        }
        self.fits: dict[tuple[str, str], bool] = {}
        self.words = _Words(self._word)
        self.code = {token: self.ids[token].to_bytes(4, "little") for token in known}

        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special = special
        self.border = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        byte = {letter: i for i, letter in enumerate(letters)}
        strings = [b""] * (max([*self.ids.values(), *special.values()]) + 1)
        for token, i in self.ids.items():
            strings[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
        for token, i in special.items():
            strings[i] = token.encode()
        self.bytes = OffsetTable(strings)

    def _spine(self, token: str, side: int) -> Iterator[tuple[str, float]]:
        """``token`` and its outermost parts on one side, each with the rank at which it is merged away."""
        until = float("inf")
        while True:
            yield token, until
            if token not in self.parts:
                return
            until = self.rank[self.parts[token]]
            token = self.parts[token][side]

    def _fit(self, left: str, right: str) -> bool:
        """Whether merging leaves a border between these tokens.

        It doesn't if parts that meet at the border merge before either is merged away
        from it; at equal rank the merge further left comes first.
        """
        for a, a_until in self._spine(left, 1):
            for b, b_until in self._spine(right, 0):
                rank = self.rank.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def _word(self, word: str) -> bytes:
        letters = self.letters
        text = "".join([letters[b] for b in word.encode("utf-8", "surrogatepass")])
        size = len(text)
        longest = [0] * (size + 1)
        for end, more in self.longest.iter(text):  # longer tokens of a place end later
            longest[end - more] = more
        dead = bytearray(size + 1)
        fits, shorter = self.fits, self.shorter
        laid: list[str] = []
        at, token = 0, text[: longest[0] + 1]
        while at < size:
            last = laid[-1] if laid else None
            while token is not None:
                if not dead[at + len(token)]:
                    if last is None:
                        break
                    fit = fits.get((last, token))
                    if fit is None:
                        fit = fits[last, token] = self._fit(last, token)
                    if fit:
                        break
                token = shorter[token]
            if token is None:
                dead[at] = 1
                token = laid.pop()
                at -= len(token)
                token = shorter[token]
            else:
                laid.append(token)
                at += len(token)
                token = text[at : at + longest[at] + 1]
        return b"".join([self.code[t] for t in laid])

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        parts, at = [], 0
        for found in self.border.finditer(text) if self.border else ():
            parts += map(self.words.__getitem__, words(text[at : found.start()]))
            parts.append(self.special[found[0]].to_bytes(4, "little"))
            at = found.end()
        parts += map(self.words.__getitem__, words(text[at:] if at else text))
        return np.frombuffer(b"".join(parts), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        return self.bytes.joined(ids).decode("utf-8", "replace")

    def forget(self, most: int = REMEMBERED) -> None:
        """Keep what is remembered within bounds."""
        for memory in (self.words, self.fits):
            if len(memory) > most:
                memory.clear()


_CODECS: dict[bytes, Codec] = {}


def _codec(vocabulary: bytes) -> Codec:
    """One codec per vocabulary and Python process."""
    if vocabulary not in _CODECS:
        _CODECS[vocabulary] = Codec(vocabulary)
        gc.freeze()  # the tables live as long as the process
    return _CODECS[vocabulary]


def encode_decode(docs: DataFrame, vocabulary_path: str | None = None, remembered: int = REMEMBERED) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, its token ``ids`` and their ``decoded`` text.

    ``vocabulary_path`` names a byte-level BPE tokenizer file (JSON); by default the one
    in the folder ``TOKENIZER_DIR``. Special tokens written out in a text are encoded as
    such, none is added. A null text counts as empty and has no tokens. Bytes that are no
    valid UTF-8 after decoding become replacement characters. Other columns are ignored.
    Fewer ``remembered`` words take less memory, which workers keep, and more time.
    """
    with open(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [codec.encode(text.as_py()) for text in part.column(1)]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), ids, pa.array([codec.decode(x) for x in found], pa.string())], ["doc_id", "ids", "decoded"]
                )
                codec.forget(remembered)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text")).mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded string")
