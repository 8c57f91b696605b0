"""Quality rules that compare a document's distributions with its language's.

Two histograms describe a text: how its characters divide into classes, and how its words
divide into the language's most common words and all others. The references come from the
whole corpus, language by language: word shares over all its words, and for the characters
the median document. A document fails if the Jensen-Shannon distance to either reference is
too large. Few words stray further from their language's shares by chance alone, so the limit
for words is wider for short texts. All work is done by column expressions on whole texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsync.llm.columns import let, words_of
from docsync.llm.stages import stored

SYMBOLS = "[#*$%&|<>]"
COMMON = 16  # common words in a language's reference
STEADY = 100  # words from which on the limit for the word distance stays the same
# How much wider the limit is for fewer words, by 1 / sqrt(words): as large a share of the short
# texts as of the long ones lies beyond it.
CHANCE = 1.2


def repeated_words(hashes: Column, window: int) -> Column:
    """How many words lie in a window of ``window`` words that the text has twice or more.

    ``hashes`` has one hash per word. Hashes of neighbouring runs are joined to those of runs
    twice as long, so ``window`` has to be a power of two.
    """
    def doubled(runs: Column, k: int) -> Column:
        later = lambda r: F.slice(r, k + 1, F.greatest(F.size(r) - k, F.lit(0)))
        return let(runs, lambda r: F.zip_with(r, later(r), lambda x, y: F.xxhash64(x, y)))

    runs = reduce(doubled, [1 << i for i in range(window.bit_length() - 1)], hashes)
    whole = F.slice(runs, F.lit(1), F.greatest(F.size(hashes) - window + 1, F.lit(0)))  # the last ones run past the end

    def covered(h: Column) -> Column:
        at = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("start"))))
        twins = let(at, lambda s: F.transform(s, lambda x, i: F.when(
            (F.get(s, i - 1)["hash"] == x["hash"]) | (F.get(s, i + 1)["hash"] == x["hash"]), x["start"])))
        total = F.aggregate(
            F.sort_array(F.filter(twins, lambda x: x.isNotNull())),
            F.struct(F.lit(-window).alias("last"), F.lit(0).alias("n")),
            lambda a, x: F.struct(x.alias("last"), (a["n"] + F.least(F.lit(window), x - a["last"])).alias("n")))
        return total["n"]

    return let(whole, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def uncommon_characters(text: Column) -> Column:
    """The text without white space, small letters, letters without case, and marks."""
    # Most characters fall to the first, plain class, which is several times as fast.
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"[a-z\x20\x09-\x0D]+", "")
    return F.regexp_replace(plain, r"[\p{Ll}\p{Lo}\p{M}]+", "")


def character_classes(text: Column, uncommon: Column, word_chars: Column) -> Column:
    """Counts of upper case letters, digits, symbols, other punctuation, white space, and the rest."""
    counts = [F.regexp_count(uncommon, F.lit(p)) for p in (r"\p{Lu}", r"\p{N}", SYMBOLS)]
    other = reduce(lambda a, b: a - b, counts, F.length(uncommon))
    return F.array(*[c.cast("double") for c in [
        *counts, other, F.length(F.coalesce(text, F.lit(""))) - word_chars, word_chars - F.length(uncommon)]])


def shares(counts: Column) -> Column:
    total = lambda c: F.greatest(F.aggregate(c, F.lit(0.0), lambda a, x: a + x), F.lit(1e-9))
    return let(counts, lambda c: let(total(c), lambda n: F.transform(c, lambda x: x / n)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance between two distributions, from 0 (equal) to 1 (nothing in common)."""
    term = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: (term(x, (x + y) / 2) + term(y, (x + y) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def common_words(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per language: hashes of its common words, and their shares with that of all others last."""
    words = docs.select(F.col(lang_col).alias("ref_lang"), F.explode(words_of(F.col(text_col))).alias("word"))
    counts = stored(words.groupBy("ref_lang", "word").agg(F.count("*").alias("n")), "word-counts")
    totals = counts.groupBy(F.col("ref_lang").alias("of")).agg(F.sum("n").alias("total"))
    rank = F.row_number().over(Window.partitionBy("ref_lang").orderBy(F.desc("n"), "word"))
    top = counts.withColumn("rank", rank).filter(F.col("rank") <= COMMON).groupBy("ref_lang").agg(
        F.sort_array(F.collect_list(F.struct("rank", "word", "n"))).alias("top"))
    top_shares = F.transform("top", lambda x: x["n"] / F.col("total"))
    rest = F.lit(1.0) - F.aggregate(top_shares, F.lit(0.0), lambda a, x: a + x)
    return top.join(totals, F.col("ref_lang").eqNullSafe(F.col("of"))).select(
        "ref_lang", F.transform("top", lambda x: F.xxhash64(x["word"])).alias("ref_words"),
        F.concat(top_shares, F.array(rest)).alias("ref_shares"))


def _with_reference(docs: DataFrame, references: DataFrame, lang_col: str) -> DataFrame:
    """``docs`` with its language's row as struct ``__ref``; one row per language is broadcast."""
    ref = references.select(F.struct("*").alias("__ref"))
    return docs.join(F.broadcast(ref), F.col(lang_col).eqNullSafe(F.col("__ref.ref_lang")), "left")


def measure(docs: DataFrame, common: DataFrame, least_words: int = 20, text_col: str = "text",
            lang_col: str = "lang", name: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``name``: the text's counts, the shares of its character
    classes, and the distance of its words from its language's in ``common`` (null under
    ``least_words`` words). A null text has no words; a null language is one of its own. A
    column of ``docs`` that is called ``name`` is replaced."""
    text = F.col(text_col)

    def word_distance(hashes: Column) -> Column:
        def distance(common: Column) -> Column:
            found = F.filter(hashes, lambda h: F.array_contains(common, h))
            counts = let(found, lambda f: F.concat(
                F.transform(common, lambda c: (F.size(f) - F.size(F.array_remove(f, c))).cast("double")),
                F.array((F.size(hashes) - F.size(f)).cast("double"))))
            return jensen_shannon(shares(counts), F.col("__ref.ref_shares"))

        return let(F.transform("__ref.ref_words", lambda x: x), distance)  # read from the joined row once

    def measured(words: Column, chars: Column, hashes: Column, classes: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"), chars.cast("long").alias("word_chars"),
            classes[2].cast("long").alias("n_symbols"), repeated_lines(text).alias("n_dup_lines"),
            F.when(F.size(words) > 8, repeated_words(hashes, 8)).otherwise(F.lit(0).cast("long")).alias("n_repeat_words"),
            shares(classes).alias("classes"),
            F.when(F.size(words) >= least_words, word_distance(hashes)).alias("word_distance"))

    classes_of = lambda n: let(uncommon_characters(text), lambda u: character_classes(text, u, n))
    result = let(words_of(text), lambda w: let(F.length(F.array_join(w, "")), lambda n: let(
        F.transform(w, lambda x: F.xxhash64(x)), lambda h: let(classes_of(n), lambda c: measured(w, n, h, c)))))
    return _with_reference(docs, common, lang_col).select(
        *[docs[c] for c in docs.columns if c.lower() != name.lower()], result.alias(name))


def judge(measured: DataFrame, most_class_distance: float = 0.3, most_word_distance: float = 0.3,
          least_chars: int = 200, lang_col: str = "lang", name: str = "quality") -> DataFrame:
    """Adds ``class_distance``, ``base_failed`` and the verdict ``kept`` to the measures.

    ``measured`` is read twice, so store it first. Its median share of each character class,
    by language and over all texts with a word, is the reference for the classes; texts with
    fewer than ``least_chars`` characters in words are not held against it. Base rules come
    first: under 20 words, or over 30 % of the words in repeated windows of eight words,
    fails. ``most_word_distance`` holds from ``STEADY`` words on. Rows keep all their columns, repeated rows included.
    """
    m = F.col(name)
    medians = [F.percentile_approx(m["classes"][i], 0.5, 1000) for i in range(6)]
    usual = measured.filter(m["n_words"] > 0).groupBy(F.col(lang_col).alias("ref_lang")).agg(
        shares(F.array(*medians)).alias("ref_classes"))
    distance = F.when(m["word_chars"] >= least_chars, jensen_shannon(m["classes"], F.col("__ref.ref_classes")))
    failed = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
    wider = CHANCE * F.greatest(1 / F.sqrt(F.greatest(m["n_words"], F.lit(1))) - STEADY ** -0.5, F.lit(0.0))
    far = (F.coalesce(distance, F.lit(0.0)) > most_class_distance) | (
        F.coalesce(m["word_distance"], F.lit(0.0)) > most_word_distance + wider)
    verdict = m.withField("class_distance", distance).withField("base_failed", failed).withField("kept", ~failed & ~far)
    return _with_reference(measured, usual, lang_col).select(
        *[measured[c] for c in measured.columns if c != name], verdict.alias(name))
