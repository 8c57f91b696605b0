"""Byte-level BPE of many texts at once, encoding each distinct pre-token a single time.

A byte-level tokenizer first splits a text into pre-tokens (a word with the space before
it, a run of digits, ...) and then cuts each pre-token into pieces by itself. A task
therefore keeps the pieces of every pre-token that it has met and looks the rest up, which
gives the library's ids at a fraction of its time. The table is bounded: it starts anew
when it holds ``MOST`` pre-tokens.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from docsync.llm.textbatch import PowerSums, flat_bytes, mixed, ragged

MOST = 1_500_000
LETTER, NUMBER, SPACE, OTHER, UNKNOWN = range(5)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def byte_letters() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class PieceCoder:
    """Encodes texts with the tokenizer whose JSON definition is given, without special
    tokens added; special strings inside texts are handled as the library does."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        rules = json.loads(definition)
        split = rules.get("pre_tokenizer") or {}
        self._special = [t["content"] for t in rules.get("added_tokens") or []]
        # Other kinds of tokenizers are left to the library altogether.
        self._plain = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True)
            and not split.get("add_prefix_space") and not rules.get("normalizer")
            and rules["model"]["type"] == "BPE" and not rules["model"].get("dropout")
            and not rules.get("truncation") and not rules.get("padding")
        )
        self._letters = np.array([ord(c) for c in byte_letters()], np.uint32)
        self._kinds = np.full(0x110000, UNKNOWN, np.uint8)
        self._hash = PowerSums()
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._at = np.zeros(0, np.int64)
        self._n = np.zeros(0, np.int64)
        self._ids = np.zeros(1 << 16, np.uint32)
        self._used = 0

    def _kinds_of(self, points: np.ndarray) -> np.ndarray:
        """Letter, number, space or other, as the library's own splitting treats them."""
        kinds = self._kinds[points]
        if (kinds == UNKNOWN).any():
            parts = self._tokenizer.pre_tokenizer.pre_tokenize_str
            for p in np.unique(points[kinds == UNKNOWN]):
                c = chr(p)
                together = [len(parts(x + c)) == 1 for x in "a1!"]
                self._kinds[p] = together.index(True) if together[0] or together[1] else (
                    OTHER if together[2] else SPACE)
            kinds = self._kinds[points]
        return kinds

    def _starts(self, points: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Where pre-tokens start. ``begins``: where non-empty texts start."""
        n = len(points)
        kinds = self._kinds_of(points)
        first = np.zeros(n + 1, bool)
        first[begins] = True
        first[n] = True
        space = kinds == SPACE
        before = np.empty(n, np.uint8)  # kind of the character before, in the same text
        before[0], before[1:] = UNKNOWN, kinds[:-1]
        before[begins] = UNKNOWN
        blank_before = np.zeros(n, bool)
        blank_before[1:] = points[:-1] == 32
        blank_before[begins] = False
        last_space = np.zeros(n, bool)  # the last of a run of spaces that a text goes on after
        last_space[:-1] = space[:-1] & ~space[1:]
        last_space &= ~first[1:]
        starts = np.where(space, (before != SPACE) | last_space, (kinds != before) & ~blank_before)
        starts |= first[:n]
        quotes = np.flatnonzero((points == 39) & (before != OTHER) & ~blank_before)
        ends = np.append(begins, n)
        limits = ends[np.searchsorted(ends, quotes, side="right")] if len(quotes) else quotes
        for q, limit in zip(quotes.tolist(), limits.tolist(), strict=True):
            after = "".join(map(chr, points[q + 1:min(q + 3, limit)].tolist()))
            if word := next((w for w in CONTRACTIONS if after.startswith(w)), None):
                starts[q + 1:q + 1 + len(word)] = False
                if q + 1 + len(word) < limit:
                    starts[q + 1 + len(word)] = True
        return np.flatnonzero(starts)

    def _look_up(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray,
                 hashes: np.ndarray) -> np.ndarray:
        """Row of each pre-token (bytes from start to stop) in the table, which gains the new ones."""
        distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._keys) + len(distinct) > max(MOST, len(distinct)):
            self._clear()
        at = np.searchsorted(self._keys, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self._keys)
        known[inside] = self._keys[at[inside]] == distinct[inside]
        if not known.all():
            tokenize, new = self._tokenizer.model.tokenize, example[~known]
            letters = self._letters[data].tobytes().decode("utf-32-le")
            pieces = [
                [p.id for p in tokenize(letters[a:b])]
                for a, b in zip(starts[new].tolist(), stops[new].tolist(), strict=True)
            ]
            n = np.fromiter(map(len, pieces), np.int64, len(pieces))
            ids = np.fromiter((i for p in pieces for i in p), np.uint32, int(n.sum()))
            if self._used + len(ids) > len(self._ids):
                self._ids = np.concatenate([self._ids, np.zeros(len(self._ids) + len(ids), np.uint32)])
            self._ids[self._used:self._used + len(ids)] = ids
            put = at[~known]
            self._at = np.insert(self._at, put, self._used + np.cumsum(n) - n)
            self._n = np.insert(self._n, put, n)
            self._keys = np.insert(self._keys, put, distinct[~known])
            self._used += len(ids)
            at = np.searchsorted(self._keys, distinct)
        return at[which]

    def _coded(self, column: pa.Array, with_ids: bool) -> tuple[np.ndarray, np.ndarray | None]:
        data, offsets = flat_bytes(column)
        n_texts = len(column)
        text = data.tobytes().decode("utf-8", "replace")
        if not text:
            return np.zeros(n_texts, np.int64), np.zeros(0, np.uint32) if with_ids else None
        if not self._plain or any(s in text for s in self._special) or "�" in text:
            return self._by_library(column, with_ids)
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        leads = (data & 0xC0) != 0x80
        position = np.zeros(len(data) + 1, np.int64)
        np.cumsum(leads, out=position[1:])
        offsets = position[offsets]
        begins = np.unique(offsets[:-1][offsets[:-1] < offsets[1:]])
        starts = self._starts(points, begins)
        stops = np.append(starts[1:], len(points))
        sums = self._hash.sums(mixed(points.astype(np.uint64) + np.uint64(1)))
        hashes = self._hash.parts(sums, starts, stops) + (stops - starts).astype(np.uint64)
        in_bytes = np.append(np.flatnonzero(leads), len(data))
        rows = self._look_up(data, in_bytes[starts], in_bytes[stops], hashes)
        n = self._n[rows]
        total = np.zeros(len(n) + 1, np.int64)
        np.cumsum(n, out=total[1:])
        lengths = np.diff(total[np.searchsorted(starts, offsets)])
        return lengths, self._ids[ragged(self._at[rows], n)] if with_ids else None

    def _by_library(self, column: pa.Array, with_ids: bool) -> tuple[np.ndarray, np.ndarray | None]:
        """One text at a time: those with special strings by the library, the rest as usual."""
        lengths, ids = np.zeros(len(column), np.int64), []
        for i in range(len(column)):
            raw = column[i].cast(pa.binary()).as_py() or b""
            text = raw.decode("utf-8", "replace")
            if not self._plain or any(s in text for s in self._special) or "�" in text:
                got = self._tokenizer.encode(text, add_special_tokens=False).ids
                lengths[i] = len(got)
                ids.append(np.array(got, np.uint32))
            else:
                n, got = self._coded(column.slice(i, 1), with_ids)
                lengths[i] = n[0]
                ids.append(got)
        return lengths, np.concatenate([*ids, np.zeros(0, np.uint32)]) if with_ids else None

    def counts(self, column: pa.Array) -> np.ndarray:
        """Number of tokens of each text; the ids are never written out."""
        return self._coded(column, False)[0]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens of each text, and all texts' ids in a row."""
        return self._coded(column, True)


@lru_cache(maxsize=2)
def coder(definition: str) -> PieceCoder:
    """The task process's coder, whose table later tasks in the same process go on using."""
    return PieceCoder(definition)
