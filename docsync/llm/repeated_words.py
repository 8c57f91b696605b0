"""Passages of words that a corpus repeats, found through super-k-mers.

Consecutive windows that share a minimiser travel to its bucket as one packed string; there,
sorting the windows of all strings counts each of them exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.llm.stages import stored
from docsync.llm.textbatch import chunks, mixed
from docsync.llm.windows import CHECK, HASH, covered, keep_mask, packed, part_hashes, repeated_ranges, super_runs

GRAM = 6


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of texts in which single spaces stand between words."""
    space = data == 32
    starts = np.unique(np.concatenate([offsets[:-1][offsets[:-1] < offsets[1:]], np.flatnonzero(space) + 1]))
    ends = np.unique(np.concatenate([offsets[1:][offsets[:-1] < offsets[1:]], np.flatnonzero(space)]))
    return starts, ends


def remove_repeats(docs: DataFrame, window: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, n_words, n_removed, kept_sha256 and kept_text.

    A word (a run of characters other than ASCII white space) goes if a window of ``window``
    words that covers it starts at another place too, in the same text or any other. Kept
    words are joined by single spaces. A null text has no words. A repeated row counts as
    another text, so all its windows are repeated.
    """
    def pack(batch: pa.RecordBatch, buckets: int) -> pa.RecordBatch:
        texts = [b" ".join((t.as_py() or b"").split()) for t in batch.column("text").cast(pa.binary())]
        offsets = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))])
        data = b"".join(texts)
        raw = np.frombuffer(data, np.uint8)
        starts, ends = word_bounds(raw, offsets)
        sums = HASH.sums(mixed(raw + np.uint64(1)))
        owner = np.searchsorted(offsets, starts, side="right") - 1
        first, n, low = super_runs(HASH.parts(sums, starts, ends), owner, window, GRAM)
        begins, stops = starts[first], ends[first + n + window - 2]
        before = np.searchsorted(starts, offsets[:-1])
        return packed(data, begins, stops, HASH.parts(sums, begins, stops), low,
                      batch.column("key").to_numpy()[owner[first]], first - before[owner[first]], buckets)

    def find(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
        starts, ends = word_bounds(data, offsets)
        string = np.searchsorted(offsets, starts, side="right") - 1
        at = np.flatnonzero(string[:max(len(starts) - window + 1, 0)] == string[window - 1:])
        hashes, checks = (part_hashes(h, data, offsets, starts[at], ends[at + window - 1]) for h in (HASH, CHECK))
        order = np.argsort(hashes)
        twin = (hashes[order][1:] == hashes[order][:-1]) & (checks[order][1:] == checks[order][:-1])
        repeated = weights[string[at]] > 1
        repeated[order[1:][twin]] = True
        repeated[order[:-1][twin]] = True
        at = at[repeated]
        return covered(string[at], at - np.searchsorted(starts, offsets[:-1])[string[at]], window)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in chunks(whole)):
            rows = []
            for text, ranges in zip(batch.column("text").cast(pa.binary()), batch.column("ranges"), strict=True):
                words = (text.as_py() or b"").split()
                keep = keep_mask(len(words), ranges.as_py())
                kept = b" ".join([w for w, k in zip(words, keep.tolist(), strict=True) if k] if ranges.is_valid else words)
                rows.append((len(words), int((~keep).sum()), hashlib.sha256(kept).hexdigest(), kept))
            n, removed, digest, kept = zip(*rows, strict=True) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(digest, pa.string()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.xxhash64(id_col, text_col).alias("key"))
    ranges = stored(repeated_ranges(rows.select("key", "text"), pack, find), "repeated-words")
    return rows.join(ranges, "key", "left").select("doc_id", "text", "ranges").mapInArrow(
        clean, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    ).withColumnRenamed("doc_id", id_col)
