"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, so documents alike in most shingles differ in few of them. Two
fingerprints that differ in at most ``MOST_BITS`` = 4 bits agree in at least 8 - 4 = 4 of
their 8 bytes. An inverted index on byte positions therefore finds every such pair: the
positions are put in three groups, and of any four equal positions two lie in one group, so
lists are kept for the values of two bytes of one group at once. Within a list, the equal
bytes of each pair are tallied, pairs under the guaranteed minimum are dropped, and the rest
are verified by their bit distance.

Only distinct fingerprints enter the index, so exact copies add nothing to it. A list returns
the links of a spanning forest of its members, not all pairs, and a list with more than
``LIST`` members is split into blocks, each pair of which is a task's work of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.functions.components import connected_components
from docsync.llm.stages import stored

GROUPS = ((0, 1, 2), (3, 4, 5), (6, 7))
LIST = 1 << 15
AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """Bits that are set in over half of the shingles' hashes. A-Z count as a-z; a text with
    fewer words than a shingle is one shingle, one without words has fingerprint zero."""
    words = b" ".join(text.lower().split())
    if not words:
        return 0
    spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    starts = [0, *(spaces + 1).tolist()]
    stops = [*spaces.tolist(), len(words)][shingle - 1:] or [len(words)]
    counts, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(stops), AT_ONCE):
        ends = stops[i:i + AT_ONCE]
        hashes = np.array([digest(words[a:b], 42) for a, b in zip(starts[i:], ends, strict=False)], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(stops), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, code) per row; ``code`` is the fingerprint as a signed number."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            codes = np.array([fingerprint(t.as_py() or b"", shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(codes)], names=["doc_id", "code"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(work, "doc_id long, code long")


def forest(codes: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links (member, root) that connect all codes which chains of near pairs connect."""
    rest, links = np.unique(codes.astype(np.uint64)), []
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        front = [root]
        while front and len(rest):
            differing = rest ^ front.pop()
            equal_bytes = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(1)
            near = equal_bytes >= 8 - most_bits
            near[near] = np.bitwise_count(differing[near]) <= most_bits
            if near.any():
                front.extend(rest[near])
                links += [(c, root) for c in rest[near]]
                rest = rest[~near]
    return links


def near_links(codes: DataFrame, most_bits: int) -> DataFrame:
    """Links (a, b) between the distinct fingerprints in ``codes`` (code), enough of them to
    connect all that chains of pairs with at most ``most_bits`` (up to 4) differing bits do."""
    if not 0 <= most_bits <= 4:
        raise ValueError("the byte lists find all pairs up to a distance of 4 bits")
    byte = lambda i: F.shiftright("code", 8 * i).bitwiseAND(F.lit(255))
    lists = F.array(*[
        F.lit(k << 16) + byte(i) * 256 + byte(j)
        for k, (i, j) in enumerate(p for g in GROUPS for p in combinations(g, 2))])
    entries = codes.select("code", F.explode(lists).alias("list"))
    # There are 7 * 65,536 lists, so this table of long ones is small however many codes there are.
    long_lists = entries.groupBy("list").agg(F.ceil(F.count("*") / LIST).cast("int").alias("blocks")).filter("blocks > 1")
    entries = entries.join(F.broadcast(long_lists), "list", "left").fillna(1, ["blocks"])
    own, other = F.pmod(F.xxhash64("code"), F.col("blocks")).cast("int"), F.col("other")
    entries = entries.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "code", "list", F.least(own, other).alias("x"), F.greatest(own, other).alias("y"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((0, 4), np.int64)
        for batch in chain(batches, [None]):
            rows = kept if batch is None else np.concatenate(
                [kept, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns], 1)])
            cuts = np.flatnonzero((rows[1:, 1:] != rows[:-1, 1:]).any(1)) + 1
            cuts = [0, *cuts.tolist()] + ([len(rows)] if batch is None else [])
            links = []
            for a, b in zip(cuts, cuts[1:], strict=False):
                if b - a > 1:
                    links += forest(rows[a:b, 0], most_bits)
            kept = rows[cuts[-1]:]
            a, b = np.array(links, np.uint64).reshape(-1, 2).T.astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    n = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return entries.repartition(n, "list", "x", "y").sortWithinPartitions("list", "x", "y").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int, most_bits: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row: id, fingerprint (16 hex digits) and component_id, the smallest id among the
    documents that chains of near fingerprints reach.

    A null text counts as empty; all texts without words share fingerprint zero. Rows that
    repeat an id stay apart; a null id never names a component unless all its ids are null.
    """
    rows = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    codes = rows.groupBy("code").agg(F.min("doc_id").alias("first_id"))
    links = connected_components(near_links(codes.select("code"), most_bits))
    grouped = codes.join(links, codes["code"] == links["node"], "left").select(
        "code", "first_id", F.coalesce("component", "code").alias("component"))
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(grouped.join(first, "component").select("code", "component_id"), "fingerprint-groups")
    return rows.join(named, "code").select(
        F.col("doc_id").alias(id_col), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
