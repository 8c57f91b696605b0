"""Arrow batches of texts as flat numpy arrays, cut into pieces of bounded size.

Functions given to ``mapInArrow`` work on many documents at once; these helpers keep what
they hold in memory bounded by ``CHUNK_BYTES`` (or by one document, if that is longer).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in a row, and the offsets of the texts in them; null is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(batch: pa.RecordBatch, column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch's rows in order, in slices whose texts have ``limit`` bytes together at most;
    a longer text makes a slice of its own."""
    if not batch.num_rows:
        return
    _, offsets = flat_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


PRIME = (1 << 31) - 1


def reduced(x: np.ndarray) -> np.ndarray:
    """Numbers of up to 62 bits modulo ``PRIME``, with ``PRIME`` itself for some zeros: what lies
    above 31 bits is added to the rest."""
    for _ in range(2):
        x = (x & np.uint64(PRIME)) + (x >> np.uint64(31))
    return x


class PowerSums:
    """Hashes of any part of a sequence in constant time each.

    With symbols t[i] and a base R, the part [a, b) has the hash (S[b] - S[a]) / R**a modulo a
    prime, where S are running sums of t[i] * R**i; so equal parts get equal hashes wherever
    they stand. Two bases read one half of each symbol's bits each and give 62 bits together.
    Symbols should have been spread over 62 bits by ``mixed``. (Modulo a power of two, some
    regular strings would collide for every base.)
    """

    def __init__(self, bases: tuple[int, int] = (0x5DEECE66, 0x2545F491)):
        self._factors = [(r, pow(r, -1, PRIME)) for r in bases]
        self._powers = [[np.ones(1, np.uint64)] * 2 for _ in bases]

    def _grow(self, n: int) -> None:
        for factors, powers in zip(self._factors, self._powers, strict=True):
            for k, factor in enumerate(factors):
                while len(powers[k]) < n:
                    step = np.uint64(pow(factor, len(powers[k]), PRIME))
                    powers[k] = np.concatenate([powers[k], reduced(powers[k] * step)])

    def sums(self, symbols: np.ndarray) -> np.ndarray:
        """The running sums of both bases, to be given to ``parts``."""
        n = len(symbols)
        self._grow(n + 1)
        out = np.zeros((2, n + 1), np.uint64)
        for half, (up, _) in enumerate(self._powers):
            own = (symbols >> np.uint64(31 * half)) & np.uint64(PRIME)
            np.cumsum(reduced(own * up[:n]), out=out[half, 1:])
        return out

    def parts(self, sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        first, second = (reduced(reduced(s[stop] - s[start]) * down[start])
                         for s, (_, down) in zip(sums, self._powers, strict=True))
        first[first == PRIME] = 0
        second[second == PRIME] = 0
        return mixed(first << np.uint64(31) | second)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions starts[0], starts[0]+1, ... of each run of ``lengths``, run after run."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)
