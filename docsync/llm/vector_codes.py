"""Short codes for vectors: each part of a vector is written as the nearest entry of a codebook.

Components are scaled to whole numbers and all arithmetic is exact, so codes depend neither on
the machine nor on how the rows are partitioned. To find the nearest entry, parts and entries
are padded with zeros to a power of two and put through the Walsh-Hadamard transform, which
keeps distances but for a known factor. Most of the difference lies in the slowly changing
functions, so squared differences are summed up in the order of sequency, and an entry is
dropped as soon as its sum exceeds the whole distance of a good candidate.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.llm.stages import stored

SAFE = 1 << 30  # up to here, component times padded length leaves squared sums within 64 bits
LIMB = 32  # bits of a sum that are added up apart from the others
AT_ONCE = 1 << 14  # vectors looked at together


def walsh(size: int) -> np.ndarray:
    """Walsh functions of ``size`` (a power of two) points, by their number of sign changes."""
    at = np.arange(size)
    signs = 1 - 2 * (np.bitwise_count(at[:, None] & at) % 2).astype(np.int64)
    return signs[np.argsort((signs[:, 1:] != signs[:, :-1]).sum(1))]


def whole_numbers(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, in rows of ``width``; shorter vectors end in zeros."""
    lengths = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if np.abs(values).max(initial=0) * scale * width < SAFE:
        values = np.floor(values * scale).astype(np.int64)
    else:  # Python's numbers have no bounds
        values = np.array([math.floor(x * scale) if abs(x) < 1 << 53 else int(x) * scale for x in values.tolist()], object)
    out = np.zeros((len(lengths), width), values.dtype)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry for each part (the lower one of two equally near), and its
    squared distance."""
    width = parts.shape[1]
    size = 1 << (width - 1).bit_length()
    functions = walsh(size)[:, :width].T
    big = any(np.abs(x).max(initial=0) * size >= SAFE for x in (parts, entries))
    parts, entries = (x.astype(object if big else np.int64) @ functions.astype(object if big else np.int64)
                      for x in (parts, entries))
    first = (parts[:, :1] - entries[:, 0]) ** 2
    candidate = first.argmin(1)
    bound = ((parts - entries[candidate]) ** 2).sum(1)
    row, entry = np.divmod(np.arange(first.size), len(entries))
    total = first.ravel()
    for k in range(1, size + 1):
        open_ = (total < bound[row]) | ((total == bound[row]) & (entry <= candidate[row]))
        row, entry, total = row[open_], entry[open_], total[open_]
        if k < size:
            total = total + (parts[row, k] - entries[entry, k]) ** 2
    # Left are, for each part in turn, the candidate and the entries that are no farther.
    order = np.lexsort((entry, total, row)) if not big else np.array(
        sorted(range(len(row)), key=lambda i: (row[i], total[i], entry[i])), np.int64)
    best = order[np.searchsorted(row, np.arange(len(parts)))]
    return entry[best], total[best] // size


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, AT_ONCE):
            yield batch.slice(start, AT_ONCE)


def first_codebooks(kept: DataFrame, parts: int, entries: int, scale: int) -> list[np.ndarray]:
    """One codebook for each part: that part of the vectors with the lowest ids."""
    width = kept.agg(F.max(F.size("vector"))).first()[0]
    if width is None:
        return []
    lowest = [r.id for r in kept.filter("id is not null").select("id").distinct().orderBy("id").limit(entries).collect()]
    rows = kept.filter(F.col("id").isin(lowest)).groupBy("id").agg(F.min("vector").alias("vector")).orderBy("id")
    vectors = [r.vector for r in rows.collect()] or [kept.agg(F.min("vector")).first()[0]]
    width = max(-(-width // parts), 1) * parts
    return np.split(whole_numbers(pa.array(vectors, pa.list_(pa.float64())), width, scale), parts, axis=1)


def improved(kept: DataFrame, codebooks: list[np.ndarray], scale: int) -> list[np.ndarray]:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them.

    Each task sends one sum for each entry and component, so what comes back to be divided
    has the size of the codebooks. An entry that is nearest to no part stays as it is.
    """
    width = codebooks[0].shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, int] = defaultdict(int)
        for batch in _batches(batches):
            vectors = whole_numbers(batch.column("vector"), width * len(codebooks), scale)
            for part, (x, book) in enumerate(zip(np.split(vectors, len(codebooks), axis=1), codebooks, strict=True)):
                which, _ = nearest(x, book)
                for entry in np.unique(which).tolist():
                    own = x[which == entry]
                    for at, value in enumerate([*own.sum(0).tolist(), len(own)]):
                        sums[part, entry, at] += value
        rows = []
        for key, value in sums.items():
            limb = 0
            while value not in (0, -1):  # the last limb carries the sign
                rows.append((*key, limb, value & ((1 << LIMB) - 1)))
                value, limb = value >> LIMB, limb + 1
            rows.append((*key, limb, value))
        columns = zip(*rows, strict=True) if rows else [()] * 5
        types = [*[pa.int32()] * 4, pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                         names=["part", "entry", "at", "limb", "value"])

    rows = kept.select("vector").mapInArrow(add, "part int, entry int, at int, limb int, value long")
    sums: dict[tuple, int] = defaultdict(int)
    for r in rows.groupBy("part", "entry", "at", "limb").agg(F.sum("value").alias("value")).collect():
        sums[r.part, r.entry, r.at] += r.value << LIMB * r.limb
    return [np.array([[sums[part, i, at] // n for at in range(width)] if (n := sums.get((part, i, width))) else old
                      for i, old in enumerate(book.tolist())], object) for part, book in enumerate(codebooks)]


def digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(str(int(x)) for book in codebooks for x in book.ravel()).encode()).hexdigest()


def encode(kept: DataFrame, codebooks: list[np.ndarray], scale: int) -> DataFrame:
    """(id, label, code, error): the nearest entries, two hex digits each, and the squared
    distances to them, summed up; null if that needs more than 64 bits."""
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches):
            vectors = whole_numbers(batch.column("vector"), codebooks[0].shape[1] * len(codebooks), scale)
            found = [nearest(x, book) for x, book in zip(np.split(vectors, len(codebooks), axis=1), codebooks, strict=True)]
            which = np.stack([w for w, _ in found], 1).astype(np.uint8)
            errors = sum(e.astype(object) for _, e in found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array([row.tobytes().hex() for row in which], pa.string()),
                 pa.array([e if e < 1 << 63 else None for e in errors.tolist()], pa.int64())],
                names=["id", "label", "code", "error"])

    schema = kept.select("id", "label").schema.add("code", "string").add("error", "long")
    return kept.select("id", "label", "vector").mapInArrow(codes, schema)


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
             id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Per vector: id, code, error, label_error (the errors of all vectors with its label) and
    the codebooks' digest.

    Codebooks of up to 256 ``entries`` start as the vectors with the lowest ids and are improved
    in ``rounds`` passes. Rows without a vector, or with a component that is null or not
    finite, are left out. Vectors of other lengths end in zeros, up to the longest one's and
    to a multiple of ``parts``. Repeated rows count as often as they occur; a null id starts
    no codebook while others have ids; null labels are one label.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    kept = stored(kept.filter(F.col("vector").isNotNull() & finite), "vectors")
    codebooks = first_codebooks(kept, parts, entries, scale)
    if not codebooks:
        codebooks = [np.zeros((1, 1), np.int64)] * parts
    for _ in range(rounds):
        codebooks = improved(kept, codebooks, scale)
    coded = stored(encode(kept, codebooks, scale), "codes")
    sums = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256"))
