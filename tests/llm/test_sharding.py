"""Shards against plain sums: equal sizes, whole rows, and few files opened by a filter."""

import random
import zlib

from pyspark.sql import functions as F

from docsync.llm import sharding


def test_shards_are_even_and_let_readers_skip(spark):
    """Made-up documents: a third come from one source, some have no text or no source."""
    rng = random.Random(5)
    rows = [(i, None if i % 50 == 0 else "é" * rng.randrange(60),
             None if i % 70 == 0 else "hot" if i % 3 == 0 else f"site-{rng.randrange(40):02d}",
             rng.choice(["de", "en", "fr"])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    dimensions = {c: sharding.ordered_cells(docs, c, 32) for c in ("lang", "source")}
    sharded = sharding.curve_shards(docs, 24, dimensions).select(
        "*", sharding.stored_size(F.col("text")).alias("size"), sharding.checksum(F.col("text")).alias("crc")).collect()
    assert sorted(r.doc_id for r in sharded) == list(range(3000))
    texts = {i: (t or "").encode() for i, t, _, _ in rows}
    assert all((r.size, r.crc) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id])) for r in sharded)
    sizes, sources = [0] * 24, [set() for _ in range(24)]
    for r in sharded:
        sizes[r.shard] += r.size
        sources[r.shard] |= {r.source} - {None}
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in sharded)
    held = sum(map(len, sources))
    names = set().union(*sources)
    opened = sum(min(s) <= name <= max(s) for s in sources if s for name in names)
    assert opened <= 1.5 * held < len(names) * 24 / 3


def test_cells_keep_the_order_of_values(spark):
    docs = spark.createDataFrame([(x,) for x in ["b", "a", None, "d", "c", "a", ""]], "x string")
    cells = lambda n: {r.x: r.cell for r in docs.select("x", sharding.ordered_cells(docs, "x", n).alias("cell")).collect()}
    assert cells(5) == {None: 0, "": 0, "a": 1, "b": 2, "c": 3, "d": 4}
    assert cells(2) == {None: 0, "": 0, "a": 0, "b": 0, "c": 1, "d": 1}
    assert docs.limit(0).select(sharding.ordered_cells(docs.limit(0), "x", 4)).count() == 0
