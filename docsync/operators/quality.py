"""Data quality checks over the extracted tables: repeats, orphans and unfit rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.functions.text import text_key
from docsync.sources.schemas import NEVER_NULL, unique_rows
from docsync.sources.tables import Tables


def _company_col(df: DataFrame, name: str) -> F.Column:
    if "company" in df.columns and name != "error_ledger":
        return F.col("company")
    return F.lit(None).cast("string")


def load_counts(tables: Tables, names: list[str]) -> DataFrame:
    """Per table and company: rows read, distinct rows and rows with a NULL in a column
    that must never be NULL. One grouped pass per table: distinct rows come from
    counting each distinct row's repeats, so the table is shuffled once."""
    parts = []
    for name in names:
        df = tables[name]
        cols = df.columns
        never_null = NEVER_NULL.get(name, ())
        bad = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in never_null], F.lit(False))
        per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_row.groupBy(_company_col(df, name).alias("company")).agg(
                F.sum("n").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.coalesce(F.sum(F.when(bad, F.col("n"))), F.lit(0)).alias("null_keys"),
            ).select(F.lit(name).alias("table_name"), "company", "rows", "distinct_rows", "null_keys")
        )
    return reduce(DataFrame.unionByName, parts)


def quarantine_null_keys(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Splits a table into rows fit for use and rows with NULL in a never-NULL column."""
    never_null = NEVER_NULL.get(name, ())
    bad = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in never_null], F.lit(False))
    return df.filter(~bad), df.filter(bad)


def exact_duplicate_rows(tables: Tables, names: list[str]) -> DataFrame:
    """Surplus exact repeats (rows minus distinct rows) per table and company."""
    return load_counts(tables, names).select(
        "table_name", "company", (F.col("rows") - F.col("distinct_rows")).alias("surplus")
    )


def orphan_stock_lines(tables: Tables) -> DataFrame:
    """Distinct lines whose (company, internal key) is on no header."""
    lines = tables["stock_lines"].select("line_id", "company", "internal_type", "internal_no", "line_no").distinct()
    heads = tables["stock_docs"].select(
        F.col("company").alias("h_company"), text_key("internal_type").alias("h_type"),
        text_key("internal_no").alias("h_no"),
    ).distinct()
    return lines.join(
        heads,
        (lines["company"] == heads["h_company"]) & (text_key(lines["internal_type"]) == heads["h_type"])
        & (text_key(lines["internal_no"]) == heads["h_no"]),
        "left_anti",
    )


def _flag(df: DataFrame, keys: DataFrame, cond_fn, flag: str) -> DataFrame:
    k = keys.withColumn(flag, F.lit(True))
    joined = df.join(k, cond_fn(df, k), "left")
    return joined.select(*df.columns, F.col(flag).isNull().alias(flag))


def orphan_fulfilments(tables: Tables) -> DataFrame:
    """Distinct fulfilments without an order line or without a stock line."""
    ful = unique_rows(tables["fulfilments"], "fulfilments", [
        "order_book", "order_no", "order_line_no", "internal_type", "internal_no", "line_no",
    ])
    ol = tables["order_lines"].select(
        F.col("company").alias("o_company"), F.col("order_book").alias("o_book"),
        text_key("order_no").alias("o_no"), F.col("order_line_no").alias("o_line"),
    ).distinct()
    sl = tables["stock_lines"].select(
        F.col("company").alias("s_company"), text_key("internal_type").alias("s_type"),
        text_key("internal_no").alias("s_no"), F.col("line_no").alias("s_line"),
    ).distinct()
    flagged = _flag(ful, ol, lambda d, k: (d["company"] == k["o_company"]) & (d["order_book"] == k["o_book"])
                    & (text_key(d["order_no"]) == k["o_no"]) & (d["order_line_no"] == k["o_line"]), "no_order_line")
    flagged = _flag(flagged, sl, lambda d, k: (d["company"] == k["s_company"]) & (text_key(d["internal_type"]) == k["s_type"])
                    & (text_key(d["internal_no"]) == k["s_no"]) & (d["line_no"] == k["s_line"]), "no_stock_line")
    return flagged.filter(F.col("no_order_line") | F.col("no_stock_line")).select(
        "fulfilment_id", "company", "no_order_line", "no_stock_line"
    )


def orphan_document_references(tables: Tables) -> DataFrame:
    """Distinct headers whose customer or delivery address is not in their own company."""
    heads = unique_rows(tables["stock_docs"], "stock_docs", ["customer_code", "address_id"])
    cust = tables["customers"].select(
        F.col("company").alias("c_company"), F.col("customer_code").alias("c_code")
    ).distinct()
    addr = tables["delivery_addresses"].select(
        F.col("company").alias("a_company"), F.col("address_id").alias("a_id")
    ).distinct()
    flagged = _flag(heads, cust, lambda d, k: (d["company"] == k["c_company"])
                    & (d["customer_code"] == k["c_code"]), "bad_customer")
    flagged = _flag(flagged, addr, lambda d, k: (d["company"] == k["a_company"])
                    & (d["address_id"] == k["a_id"]), "bad_address")
    return flagged.filter(F.col("bad_customer") | F.col("bad_address")).select(
        "doc_id", "company", "bad_customer", "bad_address"
    )


# Problems that make a stock line unfit for balances, in report order.
LINE_PROBLEMS = ["null_item", "null_qty", "negative_qty", "bad_direction"]


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with at least one problem, with the list of problems in order."""
    d = lines.distinct()
    checks = [
        F.when(F.col("item_code").isNull(), F.lit("null_item")),
        F.when(F.col("qty").isNull(), F.lit("null_qty")),
        F.when(F.col("qty") < 0, F.lit("negative_qty")),
        F.when(~F.coalesce(F.col("direction").isin("E", "S"), F.lit(False)), F.lit("bad_direction")),
    ]
    flagged = d.withColumn("reasons", F.filter(F.array(*checks), lambda x: x.isNotNull()))
    return flagged.filter(F.size("reasons") > 0)


def write_quarantine(flagged: DataFrame, path: str) -> DataFrame:
    """Writes the quarantined lines, with their reasons, as a table of their own at ``path``
    and returns that table as written."""
    flagged.write.mode("errorifexists").parquet(path)
    return flagged.sparkSession.read.parquet(path)


def conflicting_headers(headers: DataFrame) -> DataFrame:
    """Business or internal keys held by two or more different headers of a company."""
    d = unique_rows(headers, "stock_docs", ["book", "doc_type", "doc_no", "internal_type", "internal_no"])
    business = d.select(
        "company", F.lit("business").alias("key_kind"),
        F.concat_ws("|", F.coalesce(F.col("book").cast("string"), F.lit("")),
                    F.coalesce("doc_type", F.lit("")), F.coalesce("doc_no", F.lit(""))).alias("key"),
    )
    internal = d.select(
        "company", F.lit("internal").alias("key_kind"),
        F.concat_ws("|", F.coalesce("internal_type", F.lit("")), F.coalesce("internal_no", F.lit(""))).alias("key"),
    )
    return (
        business.unionByName(internal)
        .groupBy("company", "key_kind", "key")
        .agg(F.count(F.lit(1)).alias("headers"))
        .filter(F.col("headers") >= 2)
    )


def replicated_document_diff(tables: Tables) -> DataFrame:
    """Documents held by both companies whose lines, quantities or totals disagree."""
    heads = unique_rows(tables["stock_docs"], "stock_docs",
                        ["book", "doc_type", "doc_no", "internal_type", "internal_no", "total"])
    lines = unique_rows(tables["stock_lines"], "stock_lines", ["internal_type", "internal_no", "qty"])
    per_key = lines.groupBy(
        F.col("company").alias("l_company"), text_key("internal_type").alias("l_type"),
        text_key("internal_no").alias("l_no"),
    ).agg(F.count(F.lit(1)).alias("n_lines"), F.sum("qty").alias("sum_qty"))
    h = heads.join(
        per_key,
        (heads["company"] == per_key["l_company"]) & (text_key(heads["internal_type"]) == per_key["l_type"])
        & (text_key(heads["internal_no"]) == per_key["l_no"]),
        "left",
    ).select(
        "company", "book", "doc_type", "doc_no", "total",
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"), "sum_qty",
    )
    src = h.filter(F.col("company") == "B").alias("s")
    tgt = h.filter(F.col("company") == "A").alias("t")
    pairs = src.join(
        tgt,
        (F.col("s.book") == F.col("t.book")) & (F.col("s.doc_type") == F.col("t.doc_type"))
        & (F.col("s.doc_no") == F.col("t.doc_no")),
        "inner",
    )
    differs = (
        (F.col("s.n_lines") != F.col("t.n_lines"))
        | ~F.col("s.sum_qty").eqNullSafe(F.col("t.sum_qty"))
        | ~F.col("s.total").eqNullSafe(F.col("t.total"))
    )
    return pairs.filter(differs).select(
        F.col("s.book").alias("book"), F.col("s.doc_type").alias("doc_type"), F.col("s.doc_no").alias("doc_no"),
        F.col("s.n_lines").alias("source_lines"), F.col("t.n_lines").alias("target_lines"),
        F.col("s.sum_qty").alias("source_qty"), F.col("t.sum_qty").alias("target_qty"),
        F.col("s.total").alias("source_total"), F.col("t.total").alias("target_total"),
    )
