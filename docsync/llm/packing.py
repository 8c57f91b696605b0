"""Packing documents into training sequences of a fixed number of tokens.

How many pieces there are of each length is all that a packing needs to know, and that is
a table of at most ``capacity`` rows however large the corpus is. The bins are therefore
laid out once, as patterns with a count, and the pieces then take their places by their
rank among the pieces of equal length. Pieces are counted by the tasks that cut them, so
ranks need no sorting and the token ids move once, when sequences are put together:

1. Pieces of over a third of the capacity share a bin with one other such piece at most.
   They are matched greedily: the largest one takes the largest partner that still fits.
2. Smaller pieces, longest first, go where they leave the smallest gap.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docsync.llm.pretokens import coder
from docsync.llm.stages import stored
from docsync.llm.textbatch import chunks, flat_bytes

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, task int, nth long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's tokens and its end id, as one piece, or cut if over ``capacity``.

    Only the first piece of a cut document may be shorter than ``capacity``. A null text is
    an empty one, whose piece is the end id alone. ``ids`` are the piece's token ids as
    little-endian numbers of 16 bits, or of 32 if the vocabulary needs them, and ``ids_crc32`` is
    their checksum as unsigned 32-bit numbers. ``task`` cut ``nth`` pieces of this length before.
    Store the rows before use: another computation may deal them to other tasks.
    """
    top = max([end_id, *Tokenizer.from_str(tokenizer).get_vocab().values()])
    kind = "<u2" if top < 1 << 16 else "<u4"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, task = coder(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in chunks(batch):
                n, ids = pieces.encode(part.column("text"))
                stops = np.cumsum(n)
                ids = np.insert(ids, stops, end_id).astype("<u4")
                rows, at = [], 0
                for doc, size in enumerate((n + 1).tolist()):
                    first = (size - 1) % capacity + 1
                    cuts = [0, *range(first, size + 1, capacity)]
                    rows += [(doc, k, a, b - a, zlib.crc32(ids[at + a:at + b]))
                             for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
                    at += size
                doc, k, start, length, crc = map(np.array, zip(*rows, strict=True))
                by_length = np.argsort(length, kind="stable")
                same = np.bincount(length, minlength=capacity + 1)
                nth = np.empty(len(length), np.int64)
                nth[by_length] = np.arange(len(length)) - np.repeat(np.cumsum(same) - same, same)
                nth += seen[length]
                seen += same
                # The pieces follow each other without gaps, so their ids are one run, cut at the ends.
                ids = ids.astype(kind)
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * ids.itemsize
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(doc)), pa.array(k, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
                     pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(ids)]),
                     pa.array(np.full(len(length), task), pa.int32()), pa.array(nth)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "ids", "task", "nth"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(cut, PIECES)


def layout(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Bins for ``counts[length]`` pieces of each length: (number of bins, [(length, how many)]).

    Bins of one pattern are laid out alike. Every length must lie between 1 and ``capacity``.
    """
    left = {size: n for size, n in counts.items() if n}
    gaps: dict[int, list[tuple[int, list[tuple[int, int]]]]] = defaultdict(list)
    open_gaps: list[int] = []

    def put(n: int, items: list[tuple[int, int]], gap: int) -> None:
        if n:
            if not gaps[gap]:
                insort(open_gaps, gap)
            gaps[gap].append((n, items))

    large = sorted(size for size in left if 3 * size > capacity)
    while large:
        size = large[-1]
        k = len(large) - 1
        while k >= 0 and large[k] + size > capacity:
            k -= 1
        if k < 0:
            put(left.pop(size), [(size, 1)], capacity - size)
            large.pop()
            continue
        other = large[k]
        if other == size:
            put(left[size] // 2, [(size, 2)], capacity - 2 * size)
            left[size] %= 2
            if left[size]:
                other = large[k - 1] if k else 0
                put(1, [(size, 1), (other, 1)] if other else [(size, 1)], capacity - size - other)
                left[size] = 0
                if other:
                    left[other] -= 1
        else:
            n = min(left[size], left[other])
            put(n, [(size, 1), (other, 1)], capacity - size - other)
            left[size] -= n
            left[other] -= n
        large = [s for s in large if left[s]]
    for size in sorted((s for s in left if 3 * s <= capacity), reverse=True):
        n = left[size]
        while n:
            at = bisect_left(open_gaps, size)
            if at == len(open_gaps):
                gap, bins, items = capacity, -(-n // (capacity // size)), []
            else:
                gap = open_gaps[at]
                bins, items = gaps[gap].pop()
                if not gaps[gap]:
                    open_gaps.pop(at)
            each = gap // size
            full = min(bins, n // each)
            put(full, [*items, (size, each)], gap - each * size)
            n -= full * each
            if full < bins and n:
                put(1, [*items, (size, n)], gap - n * size)
                full, n = full + 1, 0
            if items:
                put(bins - full, items, gap)
    return [x for group in gaps.values() for x in group]


def places(bins: list[tuple[int, list[tuple[int, int]]]]) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, by rank: runs of pieces with the same place in
    consecutive bins, sorted by length and first rank."""
    runs, ranks, sequence = [], defaultdict(int), 0
    for n, items in bins:
        offset = 0
        for size, each in items:
            runs.append((size, ranks[size], sequence, offset, each))
            ranks[size] += n * each
            offset += size * each
        sequence += n
    columns = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return dict(zip(("length", "rank", "sequence", "offset", "each"), columns, strict=True))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Stored ``token_pieces`` with sequence_id and offset in place of task and nth.

    Sequences hold ``capacity`` tokens at most and have no gaps. Only the number of pieces
    of each length reaches the driver. The number of pieces per length and task is a small
    table of its own, whose measured size lets Spark choose how to join it to the pieces.
    """
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    tally = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    tally = stored(tally.withColumn("earlier", earlier), "lengths")
    counts = {r["length"]: r["n"] for r in tally.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = places(layout(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def settle(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        run = np.searchsorted((table["length"] << 44) + table["rank"], (length << 44) + rank, side="right") - 1
        ahead, each = rank - table["rank"][run], table["each"][run]
        return pd.DataFrame({"sequence_id": table["sequence"][run] + ahead // each,
                             "offset": table["offset"][run] + ahead % each * length})

    ranked = pieces.join(tally.drop("n"), ["length", "task"])
    kept = [c for c in pieces.columns if c not in ("task", "nth")]
    return ranked.withColumn("place", settle("length", F.col("nth") + F.col("earlier"))).select(*kept, "place.*")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Tokenizes documents and packs them; one row for each piece, repeated rows included."""
    return pack(stored(token_pieces(docs, tokenizer, capacity), "pieces"), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences of ``packed`` pieces, one row each: sequence_id, the token ids,
    and ``pieces``, which says from where in which document the ids at each offset come."""
    names = ["offset", "length", "doc_id", "piece", "start"]
    parts = F.sort_array(F.collect_list(F.struct(*names, "ids")))
    joined = packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.col("parts.ids").alias("ids"), F.aggregate(
            "parts.length", F.lit(0).cast("long"), lambda total, n: total + n).alias("length"),
        F.transform("parts", lambda p: F.struct(*[p[c].alias(c) for c in names])).alias("pieces"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                data, _ = flat_bytes(batch.column("ids").flatten())
                ends = np.concatenate([[0], np.cumsum(batch.column("length").to_numpy())]).astype(np.int32)
                ids = data.view(f"<u{len(data) // ends[-1]}").astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("sequence_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)),
                     batch.column("pieces")], names=["sequence_id", "ids", "pieces"])

    schema = joined.withColumn("ids", F.array().cast("array<int>")).drop("length").schema
    return joined.mapInArrow(unpack, schema)
