"""Long byte strings that a corpus repeats, found with suffix arrays.

A bucket keeps its suffixes in a logarithmic family of indexes. A batch of new strings gets a
suffix array of its own, which is scanned against that of every level for matches of the full
window length; two indexes of one level are then merged into the next. So each suffix is
merged a number of times that grows with the logarithm of the number of batches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.llm.stages import stored
from docsync.llm.textbatch import flat_bytes, mixed, ragged
from docsync.llm.windows import HASH, covered, keep_mask, packed, repeated_ranges, super_runs

GRAM = 32
BATCH = 1 << 16  # suffixes that get a suffix array at once


class SuffixIndexes:
    """Suffix arrays of one text in levels of doubling size. Suffixes are compared over their
    first ``window`` bytes; ``repeated`` marks those with an equal among all that were added."""

    def __init__(self, data: np.ndarray, window: int):
        self._windows = np.lib.stride_tricks.sliding_window_view(data, window)
        self._type = f"S{window}"
        self.repeated = np.zeros(len(self._windows), bool)
        self._levels: list[tuple[np.ndarray, np.ndarray] | None] = []

    def add(self, at: np.ndarray) -> None:
        """Indexes the suffixes at the positions ``at``."""
        keys = np.ascontiguousarray(self._windows[at]).view(self._type).ravel()
        order = np.argsort(keys, kind="stable")
        keys, at = keys[order], at[order]
        self._mark(keys, at)
        for keys_there, there in filter(None, self._levels):
            place = np.minimum(np.searchsorted(keys_there, keys), len(there) - 1)
            match = keys_there[place] == keys
            self.repeated[at[match]] = True
            self.repeated[there[place[match]]] = True
        level = 0
        while level < len(self._levels) and self._levels[level]:
            keys_there, there = self._levels[level]
            keys, at = np.concatenate([keys_there, keys]), np.concatenate([there, at])
            order = np.argsort(keys, kind="stable")  # two sorted runs: a merge
            keys, at = keys[order], at[order]
            self._levels[level] = None
            level += 1
        self._levels[level:level + 1] = [(keys, at)]

    def _mark(self, keys: np.ndarray, at: np.ndarray) -> None:
        twin = keys[1:] == keys[:-1]
        self.repeated[at[1:][twin]] = True
        self.repeated[at[:-1][twin]] = True


def remove_repeats(docs: DataFrame, window: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, n_bytes, n_removed, n_spans, kept_sha256 and kept (the remaining bytes).

    A byte goes if a string of ``window`` bytes that covers it starts at another place too,
    in the same text or any other. ``n_spans`` counts the runs of removed bytes. A null text
    is empty. A repeated row counts as another text, so all its strings are repeated.
    """
    def pack(batch: pa.RecordBatch, buckets: int) -> pa.RecordBatch:
        data, offsets = flat_bytes(batch.column("text"))
        symbols = mixed(data + np.uint64(1))
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        first, n, low = super_runs(symbols, owner, window, GRAM)
        stops = first + n + window - 1
        return packed(data.tobytes(), first, stops, HASH.parts(HASH.sums(symbols), first, stops), low,
                      batch.column("key").to_numpy()[owner[first]], first - offsets[owner[first]], buckets)

    def find(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
        n = np.diff(offsets) - window + 1
        at = ragged(offsets[:-1], n)
        string = np.repeat(np.arange(len(n)), n)
        if not len(at):
            return string, at, at
        indexes = SuffixIndexes(data, window)
        for k in range(0, len(at), BATCH):
            indexes.add(at[k:k + BATCH])
        repeated = indexes.repeated[at] | (weights[string] > 1)
        return covered(string[repeated], (at - offsets[string])[repeated], window)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column("text").cast(pa.binary()), batch.column("ranges"), strict=True):
                kept = text.as_py() or b""
                n = len(kept)
                spans = 0
                if ranges.is_valid:
                    keep = keep_mask(n, ranges.as_py())
                    kept = np.frombuffer(kept, np.uint8)[keep].tobytes()
                    spans = int((~keep[1:] & keep[:-1]).sum() + (not keep[0]))
                rows.append((n, n - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
            columns = zip(*rows, strict=True) if rows else [()] * 5
            types = [*[pa.int64()] * 3, pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.xxhash64(id_col, text_col).alias("key"))
    ranges = stored(repeated_ranges(rows.select("key", "text"), pack, find), "repeated-bytes")
    return rows.join(ranges, "key", "left").select("doc_id", "text", "ranges").mapInArrow(
        clean, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    ).withColumnRenamed("doc_id", id_col)
