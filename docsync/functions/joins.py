"""Join helpers that keep key columns unambiguous."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 24  # hashes told apart by likely_in: one bit each


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def join_same(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner",
              null_safe: bool = True) -> DataFrame:
    """Joins on equally named columns, keeping the left copy of each key.

    With ``null_safe`` the keys compare NULL equal to NULL, which is right for keys that
    identify a row of this system (a NULL book is a value of the key), and wrong for codes
    compared across companies, which use :func:`docsync.functions.text.text_key` instead.
    """
    renamed = right.select(
        *[F.col(c).alias(f"__r_{c}") for c in cols],
        *[c for c in right.columns if c not in cols],
    )
    conds = [
        left[c].eqNullSafe(renamed[f"__r_{c}"]) if null_safe else left[c] == renamed[f"__r_{c}"]
        for c in cols
    ]
    out = left.join(renamed, _all(conds), how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return out
    return out.drop(*[f"__r_{c}" for c in cols])


def hashed(side: DataFrame) -> DataFrame:
    """``side`` of a join, to be looked up by its hashes, partition by partition.

    Keys such as (document type, number) are slow to sort, as most rows begin alike, and a join by
    hashes sorts neither side. ``side`` is the smaller one and has few rows for any one key.
    """
    return side.hint("shuffle_hash")


def likely_in(rows: DataFrame, cols: Sequence[Column], keys: DataFrame, key_cols: Sequence[Column]) -> DataFrame:
    """``rows`` without most of those whose ``cols`` equal no ``key_cols`` of ``keys``.

    It goes before a join of a whole table with few keys, so that the table's other rows are not
    shuffled. No match is lost, and the join still has to follow: a row stays if the hash of its
    columns is that of any key. Paired columns have one type. The hashes are marked in 2**18 words of
    64 bits at most, whatever the number of keys.
    """
    slot = lambda values: F.shiftrightunsigned(F.xxhash64(*values), 64 - SLOT_BITS).alias("__slot")
    word, bit = F.shiftright("__slot", 6), F.expr("shiftleft(1L, cast(__slot & 63 as int))")
    marks = keys.select(slot(key_cols)).groupBy(word.alias("__word")).agg(F.bit_or(bit).alias("__marks"))
    return rows.select("*", slot(cols)).join(
        F.broadcast(marks), (word == F.col("__word")) & (F.col("__marks").bitwiseAND(bit) != 0), "left_semi").drop("__slot")
