"""How differently the sources of a language use its words.

The terms of a language are numbered in blocks. For each source and each count that a term
can have there, a bitmap says which terms of a block have it. To compare two sources, the
bitmaps of their counts are intersected: the number of common bits says how many terms have
the one count here and the other count there, and each such cell adds its difference of
shares as many times. Terms that a source lacks have no bitmap; how many of them fall into a
cell is what the other cells leave over.

Shares are whole numbers in billionths, so sums do not depend on the order of rows. The
texts are read once, and what is shuffled is one count for each task, source and term.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from docsync.llm.stages import stored

BLOCK = 512  # terms numbered together, about
SMOOTHING = 5  # added to every count, so that absent terms have a share too
WHOLE = 1_000_000_000
HELD = 500_000  # counts that a task holds before it passes them on
AT_ONCE = 1 << 20  # bytes of a text that are cut into terms at once
# ASCII letters in lower case and all bytes of other characters stay; the rest separates terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
BITMAPS = "lang string, block int, source string, n long, bits binary, terms int"


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The text's terms in order, in lists of bounded size."""
    start = 0
    while start < len(text):
        stop = start + AT_ONCE
        part = text[start:stop].translate(TERM_BYTES)
        while stop < len(text) and part[-1] != 32:  # never cut a term
            more = text[stop:stop + AT_ONCE].translate(TERM_BYTES)
            end = more.find(b" ") + 1 or len(more)
            part, stop = part + more[:end], stop + end
        yield part.split()
        start = stop


def term_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """(lang, source, term, n, n_docs): how often a source has a term and in how many documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, among = defaultdict(Counter), defaultdict(Counter)

        def counted() -> pa.RecordBatch:
            rows = [(*group, term, n, among[group][term]) for group, found in often.items() for term, n in found.items()]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            arrays[2] = arrays[2].cast(pa.string())
            often.clear()
            among.clear()
            return pa.RecordBatch.from_arrays(arrays, names=["lang", "source", "term", "n", "n_docs"])

        for batch in batches:
            langs, sources = batch.column("lang").to_pylist(), batch.column("source").to_pylist()
            for group, text in zip(zip(langs, sources, strict=True), batch.column("text").cast(pa.binary()), strict=True):
                own = set()
                for part in terms(text.as_py()):
                    often[group].update(part)
                    own.update(part)
                among[group].update(own)
            if sum(map(len, often.values())) > HELD:
                yield counted()
        yield counted()

    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = docs.select(text(lang_col).alias("lang"), text(source_col).alias("source"), text(text_col).alias("text"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = rows.mapInArrow(count, "lang string, source string, term string, n long, n_docs long")
    return counted.repartition(n, "lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def share(n: Column, size: Column) -> Column:
    """A term's smoothed share of all terms, in billionths, rounded down, plus one. ``size``
    is the number of all terms with their smoothing."""
    whole = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)")
    return F.call_function("div", whole, size.cast("decimal(38,0)")).cast("long") + 1


def in_blocks(rows: DataFrame) -> GroupedData:
    """``rows`` by language and block. They are dealt out by both, as otherwise Spark would leave
    all blocks of a language in the task where a join by language has put them."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n, "lang", "block").groupBy("lang", "block")


def count_bitmaps(kept: DataFrame, languages: DataFrame) -> DataFrame:
    """For each (lang, block, source, n), the block's terms that occur ``n`` times in the source.

    ``terms`` is the number of terms in the block. ``kept`` has lang, term and ``counts``, the
    sources and how often each has the term; ``languages`` has lang and n_terms.
    """
    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        counts = table.column("counts").combine_chunks()
        places = np.repeat(np.arange(len(counts)), counts.value_lengths().to_numpy())
        sources, of = np.unique(np.array(counts.flatten().field("source").to_pylist(), object), return_inverse=True)
        n = counts.flatten().field("n").to_numpy()
        order = np.lexsort((n, of))
        of, n, places = of[order], n[order], places[order]
        first = np.flatnonzero(np.append(True, (of[1:] != of[:-1]) | (n[1:] != n[:-1])))
        bits = np.zeros((len(first), -(-len(counts) // 64) * 64), np.uint8)
        bits[np.repeat(np.arange(len(first)), np.diff(np.append(first, len(n)))), places] = 1
        packed = [row.tobytes() for row in np.packbits(bits, axis=1, bitorder="little")]
        same = lambda value, kind: pa.array([value] * len(first), kind)
        return pa.table({
            "lang": same(key[0].as_py(), pa.string()), "block": same(key[1].as_py(), pa.int32()),
            "source": pa.array(sources[of[first]].tolist(), pa.string()), "n": pa.array(n[first]),
            "bits": pa.array(packed, pa.binary()), "terms": same(len(counts), pa.int32())})

    blocks = F.ceil(F.col("n_terms") / BLOCK)
    blocked = kept.join(languages.select("lang", "n_terms"), "lang").select(
        "lang", F.pmod(F.xxhash64("term"), blocks).cast("int").alias("block"), "counts")
    return in_blocks(blocked).applyInArrow(build, BITMAPS)


def block_distances(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Summed differences of shares over a block's terms, for each two sources of its language.

    ``table`` has the block's bitmaps and, for each source of the language, a row without one
    that holds the source's size.
    """
    table = table.sort_by([("source", "ascending"), ("n", "ascending")])
    rows = table.select(["source", "n", "bits", "size"]).to_pylist()
    names = [r["source"] for r in rows if r["bits"] is None]
    number, sizes = {s: i for i, s in enumerate(names)}, [int(r["size"]) for r in rows if r["bits"] is None]
    levels = [r for r in rows if r["bits"] is not None]
    owner = np.array([number[r["source"]] for r in levels])
    p = lambda n, i: 1 + WHOLE * (n + SMOOTHING) // sizes[i]
    shares = np.array([p(r["n"], i) for r, i in zip(levels, owner.tolist(), strict=True)], np.int64)
    absent = np.array([p(0, i) for i in range(len(names))], np.int64)
    maps = np.frombuffer(b"".join(r["bits"] for r in levels), np.uint64).reshape(len(levels), -1)
    ones = np.bitwise_count(maps).sum(1, dtype=np.int64)
    n_terms = table.column("terms")[0].as_py()
    present = np.bincount(owner, ones, len(names)).astype(np.int64)
    starts = np.searchsorted(owner, np.arange(len(names) + 1))
    found = []
    for i in range(len(names) - 1):
        rest, later = slice(starts[i + 1], None), slice(i + 1, None)
        to = owner[rest] - i - 1
        per_source = lambda x, to=to, k=len(names) - i - 1: np.bincount(to, x, k).astype(np.int64)
        total, both = np.zeros(len(names) - i - 1, np.int64), np.zeros(len(to), np.int64)
        for a in range(starts[i], starts[i + 1]):
            joint = np.bitwise_count(maps[rest] & maps[a]).sum(1, dtype=np.int64)
            both += joint
            total += per_source(joint * np.abs(shares[rest] - shares[a]))
            total += (ones[a] - per_source(joint)) * np.abs(absent[later] - shares[a])
        total += per_source((ones[rest] - both) * np.abs(shares[rest] - absent[i]))
        neither = n_terms - present[i] - present[later] + per_source(both)
        total += neither * np.abs(absent[later] - absent[i])
        found += [(names[i], names[i + 1 + k], v) for k, v in enumerate(total.tolist())]
    left, right, value = zip(*found, strict=True) if found else ([], [], [])
    return pa.table({"lang": pa.array([key[0].as_py()] * len(left), pa.string()), "source": pa.array(left, pa.string()),
                     "item": pa.array(right, pa.string()), "value": pa.array(value, pa.int64())})


def audit_sources(docs: DataFrame, least_docs: int = 30, most_terms: int = 50, text_col: str = "text",
                  lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source apart within its language.

    Terms are runs of letters, with A-Z in lower case; a language keeps those in at least
    ``least_docs`` of its documents. Part ``pair`` compares the source with every other one
    by the summed differences of their terms' shares; part ``term`` lists up to ``most_terms``
    terms whose share is above the language's, by how much. Ranks go by falling value, then
    by item. Null texts, languages and sources count as empty strings. A source without terms
    is compared like any other, and a language without kept terms has distances of zero.
    Repeated rows count as documents of their own.
    """
    counts = term_counts(docs, text_col, lang_col, source_col)
    kept = stored(counts.groupBy("lang", "term").agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("counts")
    ).filter(F.col("n_docs") >= least_docs).drop("n_docs"), "kept-terms")
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    groups = docs.select(text(lang_col).alias("lang"), text(source_col).alias("source")).distinct()
    each = kept.select("lang", "term", F.col("n").alias("n_lang"), F.explode("counts").alias("c")).select(
        "lang", "term", "n_lang", "c.source", "c.n")
    languages = kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("n").alias("n_lang"))
    totals = each.groupBy("lang", "source").agg(F.sum("n").alias("n_source"))
    size = lambda n: F.coalesce(n, F.lit(0)).cast("decimal(38,0)") + SMOOTHING * F.coalesce("n_terms", F.lit(0))
    groups = stored(groups.join(totals, ["lang", "source"], "left").join(languages, "lang", "left").select(
        "lang", "source", "n_terms", size(F.col("n_source")).cast("decimal(38,0)").alias("size"),
        size(F.col("n_lang")).cast("decimal(38,0)").alias("lang_size")), "sources")

    bitmaps = stored(count_bitmaps(kept, languages), "count-bitmaps")
    blocks = bitmaps.groupBy("lang", "block").agg(F.first("terms").alias("terms"))
    sized = blocks.join(groups, "lang").select(
        "lang", "block", "source", F.lit(-1).cast("long").alias("n"), F.lit(None).cast("binary").alias("bits"), "terms", "size")
    both = bitmaps.withColumn("size", F.lit(None).cast("decimal(38,0)")).unionByName(sized)
    sums = in_blocks(both).applyInArrow(
        block_distances, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value"))
    sums = sums.unionByName(sums.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").filter(F.col("source") != F.col("item"))
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0).cast("long")).alias("value"))

    above = each.join(groups, ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        (share(F.col("n"), F.col("size")) - share(F.col("n_lang"), F.col("lang_size"))).alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).unionByName(ranked(above.filter("value > 0")).filter(F.col("rank") <= most_terms))
