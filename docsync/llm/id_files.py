"""Token-id files: one concatenated id array with Elias-Fano coded document boundaries.

A corpus is written as blocks. A block holds the ids of consecutive documents in a row, in
two or four bytes each, and where each document ends. Those ends rise, so they are kept in
Elias-Fano form: the low bits as they are, the high bits as a bit string in which the i-th
end sets bit (end >> low) + i. That takes about 2 + log2(ids / documents) bits a document
instead of 64, and ``BoundaryIndex.select`` still finds any end at once, from a directory
with the position of every 256th set bit.

The blocks are rows of a Parquet table, so that they can be written and read on any storage
that Spark reaches, and a failed task leaves no half-written file behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docsync.llm.pretokens import coder
from docsync.llm.textbatch import chunks

EVERY = 256
BLOCKS = ("part int, block int, doc_ids array<long>, n_ids long, id_bytes int, "
          "low_bits int, lows binary, highs binary, directory binary, ids binary")


class BoundaryIndex:
    """Rising numbers in Elias-Fano form with constant-time access to the i-th."""

    def __init__(self, n: int, low_bits: int, lows: bytes, highs: bytes, directory: bytes):
        self.n, self.low_bits, self.lows, self.highs, self.directory = n, low_bits, lows, highs, directory

    @classmethod
    def of(cls, ends: np.ndarray) -> BoundaryIndex:
        n, most = len(ends), int(ends[-1]) if len(ends) else 0
        low_bits = max(0, (most // max(n, 1)).bit_length() - 1)
        ends = ends.astype(np.int64)
        lows = (ends[:, None] >> np.arange(low_bits)) & 1
        at = (ends >> low_bits) + np.arange(n)
        highs = np.zeros((most >> low_bits) + n + 1, np.uint8)
        highs[at] = 1
        pack = lambda bits: np.packbits(bits, bitorder="little").tobytes()
        return cls(n, low_bits, pack(lows.astype(np.uint8).ravel()), pack(highs), at[::EVERY].astype("<u4").tobytes())

    def select(self, i: int) -> int:
        """The i-th number, counted from 0."""
        at = int(np.frombuffer(self.directory, "<u4")[i // EVERY])
        missing = i % EVERY
        byte, bit = divmod(at, 8)
        word = int.from_bytes(self.highs[byte:byte + 1], "little") >> bit << bit
        while (ones := word.bit_count()) <= missing:
            missing -= ones
            byte += 1
            word = self.highs[byte]
        for _ in range(missing):
            word &= word - 1
        high = byte * 8 + (word & -word).bit_length() - 1 - i
        first, low = i * self.low_bits, 0
        if self.low_bits:
            window = self.lows[first // 8:(first + self.low_bits + 7) // 8]
            low = int.from_bytes(window, "little") >> first % 8 & ((1 << self.low_bits) - 1)
        return high << self.low_bits | low

    def all(self) -> np.ndarray:
        bits = np.unpackbits(np.frombuffer(self.highs, np.uint8), bitorder="little")
        highs = np.flatnonzero(bits) - np.arange(self.n)
        lows = np.unpackbits(np.frombuffer(self.lows, np.uint8), bitorder="little")[:self.n * self.low_bits]
        return (highs << self.low_bits) + lows.reshape(self.n, self.low_bits) @ (1 << np.arange(self.low_bits))


def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
              text_col: str = "text") -> None:
    """Writes each document's ids, then ``end_id``, in ascending id order to ``path``.

    A null text is empty, so its document has the end id alone. Null document ids come
    first; rows that repeat an id follow each other.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, block, part = coder(tokenizer), 0, TaskContext.get().partitionId()
        for batch in batches:
            for rows in chunks(batch):
                n, ids = pieces.encode(rows.column("text"))
                ids = np.insert(ids, np.cumsum(n), end_id)
                width = 2 if ids.max(initial=0) < 1 << 16 else 4
                ends = BoundaryIndex.of(np.cumsum(n + 1))
                values = [part, block, rows.column("doc_id").to_pylist(), len(ids), width, ends.low_bits,
                          ends.lows, ends.highs, ends.directory, ids.astype(f"<u{width}").tobytes()]
                types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.int64(), pa.int32(), pa.int32(),
                         *[pa.binary()] * 4]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], t) for v, t in zip(values, types, strict=True)],
                    names=[c.split()[0] for c in BLOCKS.split(", ")])
                block += 1

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id").mapInArrow(
        encode, BLOCKS).write.parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files at ``path``: doc_id, start (ids of all documents
    before it), n_tokens, and the ids' checksum as little-endian unsigned 32-bit numbers."""
    blocks = spark.read.schema(BLOCKS).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                b = {name: batch.column(name)[row] for name in batch.schema.names}
                doc_ids = b["doc_ids"].values
                index = BoundaryIndex(len(doc_ids), *(b[c].as_py() for c in ("low_bits", "lows", "highs", "directory")))
                ids = np.frombuffer(b["ids"].as_buffer(), f"<u{b['id_bytes'].as_py()}").astype("<u4")
                ends = index.all()
                starts = np.concatenate([[0], ends[:-1]])
                crc = [zlib.crc32(ids[x:y]) for x, y in zip(starts.tolist(), ends.tolist(), strict=True)]
                same = lambda c, n=len(doc_ids): pa.array(np.full(n, b[c].as_py(), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [same("part"), same("block"), doc_ids, pa.array(starts), pa.array(ends - starts),
                     pa.array(crc, pa.int64())],
                    names=["part", "block", "doc_id", "start", "n_tokens", "ids_crc32"])

    rows = blocks.mapInArrow(
        decode, "part int, block int, doc_id long, start long, n_tokens long, ids_crc32 long")
    sizes = blocks.select("part", "block", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before_part"))
    in_part = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")
    bases = sizes.withColumn("before", in_part).join(parts, "part")
    bases = bases.select("part", "block", (F.col("before") + F.col("before_part")).alias("base"))
    return rows.join(bases, ["part", "block"]).select(
        "doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids_crc32")
