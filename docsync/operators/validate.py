"""Referential validation of pending documents and the customer and address crosswalks.

All pending documents are checked together: the codes on their lines by one join with the
masters, their customers and addresses by one chain of joins. Errors have one shape (business
key, ``rule``, ``value``) so that they fold into one report.
A document is accepted only when no check reports it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsync.functions.joins import hashed, join_same, likely_in
from docsync.functions.text import text_key
from docsync.operators.detect import DOC_KEY, HEADER_KEY, NUMBER_FIRST
from docsync.sources.tables import Tables

# Validation rules in report order.
RULES = [
    "missing_item",
    "missing_warehouse",
    "source_customer_missing",
    "customer_not_in_target",
    "missing_address",
]

# Message wording per rule; the offending values follow the text.
RULE_TEXT = {
    "missing_item": "Items missing in the target item master: ",
    "missing_warehouse": "Warehouses missing in the target warehouse master: ",
    "source_customer_missing": "Customer missing in the source customer master: ",
    "customer_not_in_target": "No target customer has the legal name of customer: ",
    "missing_address": "Delivery address missing for target customer: ",
}

ERROR_COLUMNS = [*DOC_KEY, "rule", "value"]

# Codes on the lines by the rule that checks them: the column, and the master that must hold it.
LINE_CODES = {
    "missing_item": ("item_code", "articles"),
    "missing_warehouse": ("warehouse_code", "warehouses"),
}


def document_lines(tables: Tables, pending: DataFrame, cols: list[str]) -> DataFrame:
    """Source stock lines of the pending documents, with the document's business key."""
    docs = pending.select(
        *DOC_KEY,
        text_key("internal_type").alias("p_type"),
        text_key("internal_no").alias("p_no"),
    )
    key = [text_key("internal_type"), text_key("internal_no")]
    lines = likely_in(tables.source("stock_lines"), key, pending, key).select(
        text_key("internal_type").alias("l_type"), text_key("internal_no").alias("l_no"), *cols
    )
    return hashed(docs).join(
        lines, (docs["p_type"] == lines["l_type"]) & (docs["p_no"] == lines["l_no"]), "inner"
    ).select(*DOC_KEY, *cols)


def missing_codes(tables: Tables, pending: DataFrame, rules: Sequence[str] = tuple(LINE_CODES)) -> DataFrame:
    """One row per document, rule and code of its lines that the target's master lacks; NULL counts.

    The codes of all ``rules`` are compared with their masters in one join, whose sides are
    shuffled as they are, so that adaptive execution can split a code that very many documents use.
    """
    columns = {rule: LINE_CODES[rule] for rule in rules}
    lines = document_lines(tables, pending, [column for column, _ in columns.values()])
    codes = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(column).cast("string").alias("value"))
        for rule, (column, _) in columns.items()])
    codes = lines.select(*DOC_KEY, F.explode(codes).alias("code")).select(*DOC_KEY, "code.*").distinct()
    known = reduce(DataFrame.unionByName, [
        tables.target(master).select(F.lit(rule).alias("m_rule"), text_key(column).alias("m_code"))
        for rule, (column, master) in columns.items()])
    return codes.join(
        hashed(known), (codes["rule"] == known["m_rule"]) & (text_key(codes["value"]) == known["m_code"]), "left_anti")


def missing_items(tables: Tables, pending: DataFrame) -> DataFrame:
    """One row per (document, item code) that the target item master lacks; NULL counts."""
    return missing_codes(tables, pending, ["missing_item"])


def missing_warehouses(tables: Tables, pending: DataFrame) -> DataFrame:
    """One row per (document, warehouse code) that the target warehouse master lacks."""
    return missing_codes(tables, pending, ["missing_warehouse"])


def customer_matches(tables: Tables, headers: DataFrame) -> DataFrame:
    """``headers`` with each target customer that carries their customer's legal name.

    Names are equal up to trailing spaces; case and leading spaces count, and a NULL name matches
    nothing. A header without a match keeps one row or more with a NULL ``target_code``. Adds
    ``in_source`` (the source customer master has the code), ``target_code``, ``chosen_code`` (the
    greatest of the header's target codes) and ``unmatched`` (a header of this document has none).

    Names are looked up for the headers' own customers, so namesakes that no document refers to
    are never paired.
    """
    source = tables.source("customers").select(
        text_key("customer_code").alias("s_code"), text_key("legal_name").alias("s_name"))
    target = tables.target("customers").filter(F.col("legal_name").isNotNull()).select(
        text_key("legal_name").alias("t_name"), F.col("customer_code").alias("target_code"))
    found = headers.join(source, text_key(headers["customer_code"]) == source["s_code"], "left")
    found = found.join(target, found["s_name"] == target["t_name"], "left").select(
        *headers.columns, F.col("s_code").isNotNull().alias("in_source"), "target_code")
    # One shuffle by document serves both windows.
    chosen = F.max("target_code").over(Window.partitionBy(*HEADER_KEY))
    found = found.repartition(*DOC_KEY).withColumn("chosen_code", chosen)
    found = found.withColumn("unmatched", F.max(F.col("chosen_code").isNull()).over(Window.partitionBy(*DOC_KEY)))
    return found.filter(F.col("target_code").isNotNull() | F.col("chosen_code").isNull())


def _customer_rule() -> Column:
    """The rule that a header without a target customer breaks, else NULL."""
    return F.when(F.col("chosen_code").isNull(), F.when(
        F.col("in_source"), F.lit("customer_not_in_target")).otherwise(F.lit("source_customer_missing")))


def unmatched_customers(matches: DataFrame) -> DataFrame:
    """Documents whose customer is missing from the source master, or whose legal name no
    target customer carries. At most one row per header."""
    bad = matches.filter(F.col("chosen_code").isNull()).select(
        *HEADER_KEY, _customer_rule().alias("rule"), F.col("customer_code").alias("value"))
    return bad.distinct().select(*ERROR_COLUMNS)


def customer_crosswalk(matches: DataFrame) -> DataFrame:
    """Source customer code → greatest candidate target code, with the number of candidates."""
    known = matches.filter(~F.col("unmatched"))
    return known.groupBy(*DOC_KEY, F.col("customer_code").alias("source_customer_code")).agg(
        F.max("target_code").alias("target_customer_code"),
        F.count_distinct("target_code").cast("int").alias("n_candidates"),
    )


def party_checks(tables: Tables, matches: DataFrame) -> DataFrame:
    """``matches`` with the delivery address of each target customer, and what is wrong with them.

    Adds ``address_code`` (the source address's code), ``target_address_id`` (an address of the
    target customer with that code) and the broken ``rule`` with its ``value``, else NULL. Addresses
    count only for documents whose customers are all matched: an unknown source address gives a
    NULL value, and a target customer that lacks the address gives that customer's code.
    """
    source = tables.source("delivery_addresses").select(
        F.col("address_id").alias("s_id"), F.col("address_code").alias("address_code"))
    target = tables.target("delivery_addresses").select(
        text_key("customer_code").alias("t_customer"), text_key("address_code").alias("t_code"),
        F.col("address_id").alias("target_address_id"))
    points = matches.join(source, matches["address_id"] == source["s_id"], "left")
    points = points.join(
        target, (text_key(points["target_code"]) == target["t_customer"])
        & (text_key(points["address_code"]) == target["t_code"]), "left")
    lacking = ~F.col("unmatched") & F.col("t_code").isNull()
    rule = F.coalesce(_customer_rule(), F.when(lacking, F.lit("missing_address")))
    value = F.when(F.col("chosen_code").isNull(), F.col("customer_code")).when(
        lacking & F.col("address_code").isNotNull(), F.col("target_code"))
    return points.select(
        *matches.columns, "address_code", "target_address_id", rule.alias("rule"), value.alias("value"))


def party_errors(checks: DataFrame) -> DataFrame:
    """The customer and address errors of ``party_checks``, each once per document."""
    return checks.filter(F.col("rule").isNotNull()).select(*ERROR_COLUMNS).distinct()


def missing_addresses(checks: DataFrame) -> DataFrame:
    """An unknown source address (NULL value), or each candidate target customer that
    lacks the document's address code (the candidate's code as value)."""
    return party_errors(checks.filter(F.col("rule") == "missing_address"))


def address_crosswalk(checks: DataFrame) -> DataFrame:
    """Source address → greatest target address id of the chosen target customer with the
    same address code, for documents without customer or address errors."""
    wrong = F.max(F.col("rule").isNotNull()).over(Window.partitionBy(*DOC_KEY))
    right = checks.withColumn("wrong", wrong).filter(~F.col("wrong") & (F.col("target_code") == F.col("chosen_code")))
    return right.groupBy(*HEADER_KEY, F.col("chosen_code").alias("target_customer_code"), "address_code").agg(
        F.max("target_address_id").alias("target_address_id")
    ).select(*DOC_KEY, "target_customer_code", "address_code", "target_address_id")


def all_errors(*errors: DataFrame) -> DataFrame:
    out = errors[0].select(*ERROR_COLUMNS)
    for e in errors[1:]:
        out = out.unionByName(e.select(*ERROR_COLUMNS))
    return out


def _rule_order() -> F.Column:
    expr = None
    for i, r in enumerate(RULES):
        expr = F.when(F.col("rule") == r, F.lit(i)) if expr is None else expr.when(F.col("rule") == r, F.lit(i))
    return expr.otherwise(F.lit(len(RULES)))


def _rule_text() -> F.Column:
    expr = None
    for r in RULES:
        t = F.lit(RULE_TEXT[r])
        expr = F.when(F.col("rule") == r, t) if expr is None else expr.when(F.col("rule") == r, t)
    return expr.otherwise(F.concat(F.col("rule"), F.lit(": ")))


def error_report(errors: DataFrame) -> DataFrame:
    """Folds a document's errors into messages in rule order, each listing its offending
    values sorted ascending (NULL shown as an empty string) and joined by ``', '``.

    Both folds are per document, whose errors are bounded by its own lines.
    """
    per_rule = errors.groupBy(*DOC_KEY, "rule").agg(
        F.array_join(F.array_sort(F.collect_set(F.coalesce(F.col("value"), F.lit("")))), ", ").alias("vals")
    )
    per_rule = per_rule.select(
        *DOC_KEY,
        F.struct(
            _rule_order().alias("o"),
            F.col("rule").alias("rule"),
            F.concat(_rule_text(), F.col("vals")).alias("message"),
        ).alias("e"),
    )
    folded = per_rule.groupBy(*DOC_KEY).agg(F.array_sort(F.collect_list("e")).alias("es"))
    return folded.select(
        *DOC_KEY,
        F.transform("es", lambda e: e["rule"]).alias("rules"),
        F.transform("es", lambda e: e["message"]).alias("messages"),
    )


def decide(checks: DataFrame, line_errors: DataFrame) -> DataFrame:
    """One row per pending header: ``accepted`` if its document has no error, ``already_alerted``,
    and the target customer and address that an accepted one gets."""
    address = F.when(F.col("target_code") == F.col("chosen_code"), F.col("target_address_id"))
    heads = checks.groupBy(*NUMBER_FIRST, "already_alerted").agg(
        F.max("chosen_code").alias("target_customer_code"), F.max(address).alias("target_address_id"),
        F.max(F.col("rule").isNotNull()).alias("wrong"))
    heads = heads.withColumn("wrong", F.max("wrong").over(Window.partitionBy(*DOC_KEY)))
    bad = line_errors.select(*DOC_KEY).distinct().withColumn("bad_line", F.lit(True))
    return join_same(heads, bad, DOC_KEY, "left").select(
        *HEADER_KEY, (~F.col("wrong") & F.col("bad_line").isNull()).alias("accepted"), "already_alerted",
        "target_customer_code", "target_address_id")


def rejection_summary(errors: DataFrame) -> DataFrame:
    """Per rule: documents failing it and distinct non-NULL offending values."""
    return errors.groupBy("rule").agg(
        F.count_distinct(F.struct(*DOC_KEY)).alias("documents"),
        F.count_distinct("value").alias("values"),
    )


def top_blocking_items(missing: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` item codes that block the most documents (a top-k report)."""
    per_item = (
        missing.filter(F.col("value").isNotNull())
        .groupBy(F.col("value").alias("item_code"))
        .agg(F.count_distinct(F.struct(*DOC_KEY)).alias("documents"))
    )
    top = per_item.orderBy(F.col("documents").desc(), F.col("item_code").asc()).limit(limit)
    # The ranking window runs over at most ``limit`` rows.
    w = Window.orderBy(F.col("documents").desc(), F.col("item_code").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "item_code", "documents")
