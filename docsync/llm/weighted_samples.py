"""Fingerprints of texts by consistent weighted sampling.

A text is a set of words, each weighted by how often it occurs. For every sample, each word
draws two gamma variables and a uniform one from its own hash, so it draws the same in every
text. These place a grid on the scale of weights; the word's value depends only on the grid
point below its weight, and the word with the lowest value is the sample (Ioffe, 2010). Two
texts then have a sample in common with a probability that equals their generalised Jaccard
similarity: the sum of the lower weights over the sum of the higher ones.

All work is done by column expressions, and a text moves once: to the task that has its
neighbours in the order of ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsync.llm.columns import let, words_of

SAMPLES = 64
TOGETHER = 4  # samples per row; more would make code that is too long to be compiled
DIGITS = 4  # of each sample in a fingerprint
RUNS = 4  # runs of neighbours for each shuffle partition


def logarithm(x: Column) -> Column:
    """Natural logarithm to about three digits, by square roots, which are quick and exact to
    the last bit on every machine: 16 * ln(root), with a fraction that is close to ln near 1."""
    root = x
    for _ in range(4):
        root = F.sqrt(root)
    return 48 * (root * root - 1) / (root * root + 4 * root + 1)


def uniform(bits: Column, first: int, n: int) -> Column:
    """A number between 0 and 1 from ``n`` bits of a hash."""
    return (F.shiftrightunsigned(bits, first).bitwiseAND(F.lit((1 << n) - 1)).cast("double") + 0.5) * 2.0 ** -n


def weights(text: Column, other: Column) -> Column:
    """An array of (term, n, n_other): each word's hash and how often both texts have it."""
    def marked(t: Column, mark: int) -> Column:
        return F.transform(words_of(t), lambda w: F.shiftleft(F.xxhash64(w), 1).bitwiseOR(F.lit(mark)))

    def counted(terms: Column) -> Column:
        # Sorted, a word's places in the first text follow each other, then those in the other.
        value, word = lambda i: F.get(terms, i), lambda i: F.shiftright(F.get(terms, i), 1)
        cuts = F.filter(F.sequence(F.lit(0), F.size(terms)), lambda i: ~value(i).eqNullSafe(value(i - 1)))

        def entry(cuts: Column, k: Column) -> Column:
            start, stop = F.get(cuts, k), F.get(cuts, k + 1)
            in_other = value(start).bitwiseAND(F.lit(1)) == 1
            n_other = F.when(in_other, stop - start).when(word(start) == word(stop), F.get(cuts, k + 2) - stop).otherwise(0)
            found = F.struct(word(start).alias("term"), F.when(in_other, 0).otherwise(stop - start).alias("n"), n_other.alias("n_other"))
            return F.when(in_other & word(start).eqNullSafe(word(start - 1)), None).otherwise(found)  # counted already

        return let(cuts, lambda c: F.filter(
            F.transform(F.sequence(F.lit(0), F.size(c) - 2), lambda k: entry(c, k)), lambda e: e.isNotNull()))

    both = F.sort_array(F.concat(marked(text, 0), marked(other, 1)))
    return let(both, lambda t: F.when(F.size(t) > 0, counted(t)))


def sampled(rows: DataFrame, keys: list[str], text: Column, other: Column) -> DataFrame:
    """One row per ``keys`` with the fingerprints of two texts, ``own`` and ``changed``.

    What both texts have in common is drawn once. A text without words has a fingerprint of
    zeros. ``rows`` should be partitioned by some of the keys, or they are shuffled for it.
    """
    terms = rows.select(*keys, F.explode_outer(weights(text, other)).alias("w"))
    log_of = lambda n: F.when(n > 0, F.log(n))
    draws = terms.select(*keys, "w.term", log_of(F.col("w.n")).alias("own"), log_of(F.col("w.n_other")).alias("changed"),
                         F.explode(F.sequence(F.lit(0), F.lit(SAMPLES // TOGETHER - 1))).alias("at"))
    each = range(TOGETHER)
    draws = draws.select(*keys, "own", "changed", "at", *[F.xxhash64("term", "at", F.lit(i)).alias(f"h{i}") for i in each])
    draws = draws.select(*keys, "own", "changed", "at", *[c for i in each for h in [F.col(f"h{i}")] for c in (
        (-logarithm(uniform(h, 0, 32) * uniform(h, 32, 32))).alias(f"step{i}"),
        F.xxhash64(h).alias(f"g{i}"))])
    draws = draws.select(*keys, "own", "changed", "at", *[c for i in each for g in [F.col(f"g{i}")] for c in (
        f"step{i}", uniform(g, 48, 16).alias(f"shift{i}"),
        logarithm(-logarithm(uniform(g, 0, 24) * uniform(g, 24, 24))).alias(f"level{i}"))])

    def value(weight: str, i: int) -> Column:
        step, shift = F.col(f"step{i}"), F.col(f"shift{i}")
        return F.col(f"level{i}") - step * (F.floor(F.col(weight) / step + shift) - shift + 1)

    lowest = draws.groupBy(*keys, "at").agg(*[F.min(value(w, i)).alias(f"{w}{i}") for w in ("own", "changed") for i in each])
    digits = lambda c: F.when(c.isNull(), "0" * DIGITS).otherwise(F.lower(F.right(F.hex(F.xxhash64(c)), F.lit(DIGITS))))
    parts = lowest.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("at", *[
        F.concat(*[digits(F.col(f"{w}{i}")) for i in each]).alias(w) for w in ("own", "changed")]))).alias("parts"))
    return parts.select(*keys, *[F.array_join(F.col(f"parts.{w}"), "").alias(w) for w in ("own", "changed")])


def likeness(a: Column, b: Column) -> Column:
    """Share of samples that two fingerprints have in common, from 0 to 1."""
    same = lambda i: F.substring(a, i * DIGITS + 1, DIGITS) == F.substring(b, i * DIGITS + 1, DIGITS)
    return F.size(F.filter(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), same)) / F.lit(float(SAMPLES))


def place_among(bounds: Column, n: int, x: Column) -> Column:
    """Index of the last of ``n`` rising bounds that is not above ``x``."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(n.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step) <= x, at + step).otherwise(at))


def with_next(docs: DataFrame) -> DataFrame:
    """``docs`` (id, text) in runs of ascending ids, each row with the text of the next one.

    Returns run, place (in the run), guest, id, text and next_text. The row after a run's last
    one starts another run; it is a guest in this one too, so that no run needs to look into
    another. The last row of all is followed by the first.
    """
    n = RUNS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Ids at even distances; one for each run comes to the driver.
    cuts = docs.agg(F.array_distinct(F.concat(F.array(F.min("id")), F.percentile_approx(
        "id", [k / n for k in range(1, n)], 100 * n))).alias("ids")).first().ids
    cuts = sorted(x for x in cuts or [0] if x is not None) or [0]
    bounds = F.lit(cuts).cast("array<bigint>")
    rows = docs.withColumn("run", place_among(bounds, len(cuts), F.col("id")))
    before = F.pmod(F.col("run") - 1, F.lit(len(cuts)))
    runs = F.when(F.get(bounds, F.col("run")) == F.col("id"), F.array("run", before)).otherwise(F.array("run"))
    rows = rows.select("id", "text", F.posexplode(runs).alias("guest", "run"))
    order = Window.partitionBy("run").orderBy("guest", "id", F.xxhash64("text"))
    return rows.select("run", F.row_number().over(order).alias("place"), "guest", "id", "text",
                       F.lead("text").over(order).alias("next_text"))


def fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, n_chars, fingerprint, and how it holds against an edit and a neighbour.

    The edited text has its last quarter replaced by as many characters from the start of the
    next document, in ascending order of ids; ``near_edited`` and ``near_next`` say how alike
    the fingerprint is to the edited text's and to the next document's. A null text is empty;
    texts without words are alike. Null ids come first, and rows that repeat an id follow each
    other in the order of their texts' hashes.
    """
    lowest = -(1 << 63)
    rows = with_next(docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(lowest)).alias("id"),
                                 F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")))
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.left("text", n - quarter), F.left(F.coalesce("next_text", F.lit("")), quarter))
    rows = rows.select("run", "place", "guest", "id", n.cast("long").alias("n_chars"), "text", edited.alias("edited"))
    keys = ["run", "place", "guest", "id", "n_chars", "digest"]
    rows = rows.withColumn("digest", F.unhex(F.sha2("edited", 256)))
    found = sampled(rows, keys, F.col("text"), F.col("edited"))
    after = F.lead("own").over(Window.partitionBy("run").orderBy("place"))
    return found.withColumn("after", after).filter("guest = 0").select(
        F.when(F.col("id") != lowest, F.col("id")).alias(id_col), "n_chars", F.lower(F.hex("digest")).alias("edited_sha256"),
        F.col("own").alias("fingerprint"), F.col("changed").alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("after")).alias("near_next"))
