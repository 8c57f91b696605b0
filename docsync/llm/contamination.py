"""Training documents that hold passages of benchmark items.

A spaced seed looks at fixed places of a short token window and skips the others, so a
window still hashes alike after a word at a skipped place was changed. The seeds' hashes of
the benchmark are joined with those of every document window. Each hit takes along the tokens
around it, which are compared with the item's one by one; the document counts as contaminated
if some run of tokens agrees in most places.

The benchmark is the small side and is broadcast in blocks with a fixed number of seeds, so
any number of items can be searched for. Of the documents, only the surroundings of hits are
ever shuffled.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.llm.columns import let
from docsync.llm.stages import stored

# Places that are read, in windows of eight tokens. Between them, the two masks tolerate a
# change at any one place but the first and the last. In an item of ``LONG`` tokens or more,
# each run that agrees well enough has such a window.
MASKS = ((0, 1, 2, 4, 7), (0, 3, 5, 6, 7))
LONG = 12
# A shorter item is cut into one piece more than it may have changes, so one piece is whole.
LEAST = 3  # tokens of an item; fewer are in too many texts to tell anything
BEFORE, AFTER = 8, 12  # tokens that a hit takes along
SEEDS = 500_000  # broadcast at once: some 20 MB


def tokens(text: Column) -> Column:
    """Hashes of the text's lower-cased runs of letters and digits; none for null."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.transform(F.filter(parts, lambda w: w != ""), lambda w: F.xxhash64(w))


def seed(hashes: Column, mask: tuple[int, ...], at: Column) -> Column:
    return F.xxhash64(F.lit(str(mask)), *[F.get(hashes, at + p) for p in mask])


def seeds(hashes: Column, masks: list[tuple[int, ...]]) -> Column:
    """One array of seed hashes for each mask, with an entry for each window that it fits."""
    def through(mask: tuple[int, ...]) -> Column:
        last = F.size(hashes) - 1 - mask[-1]
        starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: seed(hashes, mask, i))

    return F.array(*[through(m) for m in masks])


def cuts(n: int, share: float) -> list[tuple[int, tuple[int, ...]]]:
    """(place, mask) of the pieces of an item with ``n`` tokens, one more than may be changed."""
    parts = n - ceil(share * n) + 1
    ends = [n * k // parts for k in range(parts + 1)]
    return [(a, tuple(range(b - a))) for a, b in pairwise(ends)]


def around(hashes: Column, at: Column) -> Column:
    """The tokens from ``BEFORE`` places before ``at`` to ``AFTER`` after it, null outside the text."""
    return F.transform(F.sequence(F.lit(-BEFORE), F.lit(AFTER)), lambda d: F.get(hashes, at + d))


def agreement(a: Column, b: Column, run: int) -> Column:
    """The most equal tokens in any ``run`` places in a row."""
    equal = F.zip_with(a, b, lambda x, y: F.when(x == y, 1).otherwise(0))
    starts = F.sequence(F.lit(0), F.lit(BEFORE + AFTER + 1 - run))
    return let(equal, lambda e: F.array_max(F.transform(starts, lambda i: reduce(
        lambda x, y: x + y, [F.get(e, i + k) for k in range(run)]))))


def item_seeds(items: DataFrame, share: float) -> DataFrame:
    """(item_id, place, seed): all windows of long items, and the pieces of shorter ones."""
    at = lambda place, mask: F.struct(F.lit(place).alias("place"), seed(F.col("item"), mask, F.lit(place)).alias("seed"))
    short = F.array().cast("array<struct<place:int, seed:bigint>>")
    for n in range(LEAST, LONG):
        short = F.when(F.size("item") == n, F.array(*[at(*c) for c in cuts(n, share)])).otherwise(short)
    long = F.flatten(F.transform(seeds(F.col("item"), list(MASKS)), lambda own: F.transform(
        own, lambda s, i: F.struct(i.alias("place"), s.alias("seed")))))
    return items.select("item_id", F.explode(F.when(F.size("item") >= LONG, long).otherwise(short)).alias("s")).select(
        "item_id", "s.place", "s.seed")


def contaminated(docs: DataFrame, benchmark: DataFrame, run: int = 13, share: float = 0.8,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, item_id, n_equal) for every document and item that overlap.

    They overlap if at least ``share`` of ``run`` tokens in a row are equal, up to 13; an item
    with fewer tokens has to agree over its whole length, and one with fewer than three is not
    searched for. ``n_equal`` is the largest number of equal tokens in such a run. Null texts and
    null item ids match nothing; documents that repeat an id are reported once for each item.
    """
    items = stored(benchmark.select("item_id", tokens(F.col("text")).alias("item")).filter(
        F.col("item_id").isNotNull() & (F.size("item") >= LEAST)), "benchmark")
    places = stored(item_seeds(items, share), "benchmark-seeds")
    lengths = {r.n for r in items.filter(F.size("item") < LONG).select(F.size("item").alias("n")).distinct().collect()}
    short = {mask for n in lengths for _, mask in cuts(n, share)}
    masks = [*MASKS, *sorted(short)]
    blocks = -(-places.count() // SEEDS) or 1
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), tokens(F.col(text_col)).alias("doc"))
    rows = rows.select("doc_id", "doc", F.explode(seeds(F.col("doc"), masks)).alias("own"))
    rows = rows.select("doc_id", "doc", F.posexplode("own").alias("at", "seed"))
    hits = []
    for k in range(blocks):
        block = F.broadcast(places.filter(F.pmod("seed", F.lit(blocks)) == k))
        hits.append(rows.join(block, "seed").select(
            "doc_id", "item_id", "place", around(F.col("doc"), F.col("at")).alias("found")))
    matched = reduce(DataFrame.unionByName, hits).join(items, "item_id").select(
        "doc_id", "item_id", F.least(F.size("item"), F.lit(run)).alias("of"),
        agreement(F.col("found"), around(F.col("item"), F.col("place")), run).alias("n_equal"))
    return matched.filter(F.col("n_equal") >= F.col("of") * share).groupBy("doc_id", "item_id").agg(
        F.max("n_equal").cast("long").alias("n_equal")).withColumnRenamed("doc_id", id_col)
