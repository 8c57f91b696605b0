"""Finding windows of symbols that a corpus holds more than once.

A text is a sequence of symbols (bytes, or words), and a window is a fixed number of them in
a row. Each window is named by its minimiser, the lowest hash among the shorter grams inside
it. Equal windows have the same minimiser, so they meet in the same bucket; and neighbouring
windows mostly share theirs, so a run of them travels as one packed string (a super-k-mer).

Runs that occur more than once among the texts of one task are packed once, with a list of
their places. A bucket then holds each distinct string at most once per task, however often
a passage is copied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.llm.textbatch import PowerSums, chunks, mixed, ragged

BUCKETS = 8  # per shuffle partition; of a bucket, a task holds the strings as bytes only
PIECE = 1 << 21  # bytes of strings that are worked on at once, which takes many times their size
PACKED = "bucket int, strings binary, lengths binary, minimisers binary, string binary, doc binary, start binary"
HASH, CHECK = PowerSums(), PowerSums((0x41C64E6D, 0x19660D35))


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def super_runs(symbols: np.ndarray, owner: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one and the same minimiser: first window, number of windows, minimiser.

    ``owner`` numbers the text of each symbol; no window spans two texts. A run ends where
    its minimiser leaves the window, even if an equal gram follows, so no two windows of a
    run are equal.
    """
    n = len(symbols)
    if n < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sums = HASH.sums(symbols)
    at = np.arange(n - gram + 1)
    grams = HASH.parts(sums, at, at + gram)
    low = lowest(grams, window - gram + 1)
    whole = owner[:len(low)] == owner[window - 1:]
    new = np.ones(len(low), bool)
    new[1:] = (low[1:] != low[:-1]) | (grams[:len(low) - 1] == low[:-1]) | (whole[1:] != whole[:-1]) | (
        owner[1:len(low)] != owner[:len(low) - 1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(low)))
    return first[whole[first]], count[whole[first]], low[first[whole[first]]]


def packed(data: bytes, begins: np.ndarray, ends: np.ndarray, hashes: np.ndarray, minimisers: np.ndarray,
           doc: np.ndarray, start: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row per bucket with the distinct strings data[begin:end] and where each one stood."""
    _, example, string = np.unique(hashes, return_index=True, return_inverse=True)
    order = np.argsort(minimisers[example] % np.uint64(buckets), kind="stable")
    example, rank = example[order], np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    string = rank[string]
    bucket = (minimisers[example] % np.uint64(buckets)).astype(np.int64)
    of_place = np.argsort(string, kind="stable")
    string, doc, start = string[of_place], doc[of_place], start[of_place]
    cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else np.zeros(0, np.int64)
    rows, press = [], zstandard.ZstdCompressor(level=1).compress
    for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(bucket)], strict=True):
        x, y = begins[example[a:b]], ends[example[a:b]]
        p, q = np.searchsorted(string, [a, b])
        text = b"".join([data[i:j] for i, j in zip(x.tolist(), y.tolist(), strict=True)])
        rows.append((int(bucket[a]), press(text), (y - x).tobytes(), minimisers[example[a:b]].tobytes(),
                     (string[p:q] - a).tobytes(), doc[p:q].tobytes(), start[p:q].tobytes()))
    columns = list(zip(*rows, strict=True)) if rows else [()] * 7
    types = [pa.int32(), *[pa.binary()] * 6]
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)],
                                      names=[c.split()[0] for c in PACKED.split(", ")])


def repeated_ranges(texts: DataFrame, pack: Callable[[pa.RecordBatch, int], pa.RecordBatch],
                    find: Callable[..., tuple[np.ndarray, ...]]) -> DataFrame:
    """(key, ranges) for each text with repeated windows; ``texts`` has columns key and text.

    ``pack`` turns a batch of texts into rows of ``PACKED``. ``find(data, offsets, weights)``
    gets distinct strings of a bucket, those that share a minimiser with another, and how
    often each occurs; strings with one minimiser come together. It returns ranges covered by repeated windows: string, first symbol,
    end. A string that occurs twice is covered as a whole: ``find`` sees to that as well.
    """
    n = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, limit=1 << 21):
                yield pack(part, n * BUCKETS)

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*[c.to_pylist() for c in batch.columns], strict=True)

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(rows_of(batches), key=lambda r: r[0]):
            for columns in in_bucket([r[1:] for r in rows], find):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "start", "stop"])

    sent = texts.mapInArrow(send, PACKED).repartition(n, "bucket").sortWithinPartitions("bucket")
    ranges = sent.mapInArrow(receive, "key long, start long, stop long")
    return ranges.groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))


def pieces(lengths: np.ndarray) -> list[slice]:
    """Strings of these lengths in order, in slices of about ``PIECE`` bytes."""
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // PIECE)) + 1
    return [slice(a, b) for a, b in pairwise([0, *cuts.tolist(), len(lengths)])]


def cut_out(data: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The strings that begin at ``begins``, in a row."""
    return np.concatenate([data[ragged(begins[p], lengths[p])] for p in pieces(lengths)])


def part_hashes(hashes: PowerSums, data: np.ndarray, offsets: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the parts [begin, end) of strings that lie in a row; the parts are in order and
    each lies in one string."""
    found = []
    for p in pieces(np.diff(offsets)):
        low, high = offsets[p.start], offsets[p.stop]
        own = slice(*np.searchsorted(begins, [low, high]))
        found.append(hashes.parts(hashes.sums(mixed(data[low:high] + np.uint64(1))), begins[own] - low, ends[own] - low))
    return np.concatenate(found)


def in_bucket(rows: list[tuple], find: Callable[..., tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """The repeated ranges of a bucket as key, start and stop, for some minimisers after the other."""
    expand = zstandard.ZstdDecompressor().decompress
    data = np.frombuffer(b"".join(expand(r[0]) for r in rows), np.uint8)
    lengths, minimisers, string, doc, start = (
        [np.frombuffer(r[c], np.uint64 if c == 2 else np.int64) for r in rows] for c in range(1, 6))
    base = np.cumsum([0, *map(len, lengths[:-1])])
    string = np.concatenate([s + b for s, b in zip(string, base, strict=True)])
    lengths, minimisers, doc, start = map(np.concatenate, (lengths, minimisers, doc, start))
    ends = np.cumsum(lengths)
    # Only strings whose minimiser occurs again, or that stand in two places, can have repeats.
    _, which, often = np.unique(minimisers, return_inverse=True, return_counts=True)
    places = np.bincount(string, minlength=len(lengths))
    chosen = np.flatnonzero((often[which] > 1) | (places > 1))
    chosen = chosen[np.argsort(which[chosen], kind="stable")]
    piece = (np.cumsum(np.bincount(which[chosen], lengths[chosen])) // PIECE)[which[chosen]]
    for own in np.split(chosen, np.flatnonzero(np.diff(piece)) + 1):
        yield in_strings(data, (ends - lengths)[own], lengths[own], places[own], own, (string, doc, start), find)


def in_strings(data: np.ndarray, begins: np.ndarray, lengths: np.ndarray, places: np.ndarray, numbers: np.ndarray,
               stands: tuple[np.ndarray, ...], find: Callable[..., tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Repeated ranges in the strings with these ``numbers``, wherever they stand: ``stands`` has the
    number of a string, a text's key and the string's first symbol there for each place."""
    data = cut_out(data, begins, lengths)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    hashes = part_hashes(HASH, data, offsets, offsets[:-1], offsets[1:])
    _, example, same = np.unique(hashes, return_index=True, return_inverse=True)
    data = cut_out(data, offsets[example], lengths[example])
    offsets = np.concatenate([[0], np.cumsum(lengths[example])])
    of, first, end = find(data, offsets, np.bincount(same, places, len(example)).astype(np.int64))
    # Each place of a string is covered where the string is.
    string, doc, start = stands
    final = np.full(int(string.max(initial=-1)) + 1, -1)
    final[numbers] = same
    found = final[string] >= 0
    string, doc, start = final[string[found]], doc[found], start[found]
    low, high = np.searchsorted(of, string), np.searchsorted(of, string, side="right")
    n, at = high - low, ragged(low, high - low)
    return np.repeat(doc, n), np.repeat(start, n) + first[at], np.repeat(start, n) + end[at]


def covered(string: np.ndarray, at: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Joins the windows that start at ``at`` (rising within each string) where they touch."""
    if not len(at):
        return string, at, at
    new = np.ones(len(at), bool)
    new[1:] = (string[1:] != string[:-1]) | (at[1:] > at[:-1] + window)
    first = np.flatnonzero(new)
    return string[first], at[first], at[np.append(first[1:], len(at)) - 1] + window


def keep_mask(n: int, ranges: list[dict] | None) -> np.ndarray:
    """True for each of ``n`` symbols outside all ranges."""
    change = np.zeros(n + 1, np.int64)
    for r in ranges or ():
        change[r["start"]] += 1
        change[r["stop"]] -= 1
    return np.cumsum(change[:n]) == 0
