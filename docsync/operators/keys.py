"""Key assignment: new internal numbers, new header ids and the document key map."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsync.functions.joins import join_same
from docsync.functions.sequence import number_rows
from docsync.functions.text import all_digits, digits_as_long, text_key
from docsync.operators.detect import HEADER_KEY
from docsync.sources.tables import Tables

NUMBER_WIDTH = 8
MAX_NUMBER = 10**NUMBER_WIDTH - 1

KEY_MAP_COLUMNS = [
    *HEADER_KEY,
    "new_internal_no",
    "target_customer_code",
    "target_address_id",
    "new_doc_id",
]


def target_counters(tables: Tables) -> DataFrame:
    """Greatest all-digit internal number per internal type on target headers."""
    return (
        tables.target("stock_docs")
        .select(text_key("internal_type").alias("c_type"), digits_as_long("internal_no").alias("n"))
        .groupBy("c_type")
        .agg(F.max("n").alias("max_no"))
    )


def assign_internal_numbers(tables: Tables, accepted: DataFrame,
                            carry: Sequence[str] = ()) -> DataFrame:
    """Continues each target counter without gaps for the accepted documents.

    Documents of a type are numbered in order of source internal number, then book, then
    document number: the target maximum (0 if none) plus 1, 2, ... written with eight
    digits. A number past 99999999 fails the job rather than wrapping or truncating.
    Also returns ``seq`` (the rank within the type), ``c_type`` (the type's key) and the
    ``carry`` columns of ``accepted``.
    """
    docs = accepted.select(*HEADER_KEY, *carry).withColumn("c_type", text_key("internal_type"))
    numbered = number_rows(docs, ["internal_no", "book", "doc_no"], ["c_type"])
    counters = target_counters(tables)
    joined = join_same(numbered, counters, ["c_type"], "left")
    n = F.coalesce(F.col("max_no"), F.lit(0)) + F.col("seq")
    return joined.select(
        *HEADER_KEY,
        *carry,
        "c_type",
        "seq",
        F.when(
            n > F.lit(MAX_NUMBER),
            F.raise_error(F.concat(F.lit("internal number counter overflow for type "), F.col("c_type"))),
        )
        .otherwise(F.lpad(n.cast("string"), NUMBER_WIDTH, "0"))
        .alias("new_internal_no"),
    )


def new_doc_ids(tables: Tables, numbered: DataFrame) -> DataFrame:
    """Header ids above every existing ``doc_id``, in order of (type, new number).

    Built from the per-type ranks, so it needs only a per-type count table, not a second
    global ordering of the documents.
    """
    base = tables["stock_docs"].agg(F.coalesce(F.max("doc_id"), F.lit(0)).cast("long")).scalar()
    per_type = numbered.groupBy("c_type").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy("c_type")
    # One row per internal type: the window runs over a table of the types only.
    offsets = per_type.select("c_type", (F.sum("n").over(w) - F.col("n")).alias("before"))
    out = join_same(numbered, offsets, ["c_type"], "inner")
    return out.withColumn("new_doc_id", (base + F.col("before") + F.col("seq")).cast("long")).drop("before")


def document_key_map(tables: Tables, decisions: DataFrame) -> DataFrame:
    """One row per accepted document: its source keys and the target's internal number,
    customer, address and header id.

    The finished map is checkpointed: it keeps its numbers and ids when the target's tables
    grow afterwards, and every copy reads the same values.
    """
    accepted = decisions.filter(F.col("accepted"))
    carry = ["target_customer_code", "target_address_id"]
    numbered = new_doc_ids(tables, assign_internal_numbers(tables, accepted, carry))
    return numbered.select(*KEY_MAP_COLUMNS).checkpoint()


def internal_number_capacity(tables: Tables) -> DataFrame:
    """Headroom of each target counter before it reaches eight digits."""
    heads = tables.target("stock_docs").select("internal_type", "internal_no")
    return heads.groupBy("internal_type").agg(
        F.coalesce(F.max(digits_as_long("internal_no")), F.lit(0)).cast("long").alias("max_no"),
        F.count_distinct(F.when(~all_digits("internal_no"), F.col("internal_no"))).alias("non_numeric"),
    ).select(
        "internal_type",
        "max_no",
        (F.lit(MAX_NUMBER) - F.col("max_no")).cast("long").alias("remaining"),
        "non_numeric",
    )


def target_numbering_gaps(tables: Tables, bucket_bits: int = 14) -> DataFrame:
    """Maximal runs of unused numbers between each type's smallest and greatest number.

    Numbers are split into buckets of ``2**bucket_bits`` consecutive values, so that no
    window holds a whole type: gaps inside a bucket come from ``lead`` within the bucket,
    and gaps across buckets from ``lead`` over a table with one row per non-empty bucket.
    """
    nums = (
        tables.target("stock_docs")
        .filter(all_digits("internal_no"))
        .select("internal_type", F.col("internal_no").cast("long").alias("n"))
        .distinct()
        .withColumn("b", F.shiftright("n", bucket_bits))
    )
    inner = nums.withColumn(
        "next_n", F.lead("n").over(Window.partitionBy("internal_type", "b").orderBy("n"))
    ).select("internal_type", "n", "next_n")
    edges = nums.groupBy("internal_type", "b").agg(F.min("n").alias("lo"), F.max("n").alias("hi"))
    across = edges.withColumn(
        "next_n", F.lead("lo").over(Window.partitionBy("internal_type").orderBy("b"))
    ).select("internal_type", F.col("hi").alias("n"), "next_n")
    pairs = inner.unionByName(across).filter(F.col("next_n") > F.col("n") + 1)
    return pairs.select(
        "internal_type",
        (F.col("n") + 1).alias("gap_start"),
        (F.col("next_n") - 1).alias("gap_end"),
        (F.col("next_n") - F.col("n") - 1).alias("missing"),
    )
