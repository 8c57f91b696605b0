"""Reports over the replication backlog, the masters, orders and stock movements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.functions.joins import join_same
from docsync.functions.text import is_code, text_key
from docsync.operators.detect import DOC_KEY, HEADER_KEY
from docsync.sources.schemas import unique_rows
from docsync.sources.tables import Tables


def _pending_header_rows(tables: Tables, pending: DataFrame) -> DataFrame:
    heads = tables.source("stock_docs").select(*HEADER_KEY, "doc_date", "entered_at", "total")
    return join_same(pending.select(*HEADER_KEY), heads, HEADER_KEY, "inner")


def pending_backlog_by_month(tables: Tables, pending: DataFrame) -> DataFrame:
    """Pending documents per month of their document date, with value and oldest entry."""
    per_doc = _pending_header_rows(tables, pending).groupBy(*HEADER_KEY).agg(
        F.min("doc_date").alias("doc_date"), F.max("total").alias("total"),
        F.min("entered_at").alias("entered_at"),
    )
    return per_doc.groupBy(F.trunc(F.to_date("doc_date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum("total").alias("total"),
        F.min("entered_at").alias("oldest_entered"),
    )


def late_arriving_documents(tables: Tables, pending: DataFrame, days: int = 30) -> DataFrame:
    """Pending documents entered more than ``days`` after their document date."""
    rows = _pending_header_rows(tables, pending).filter(
        F.col("entered_at") > F.col("doc_date") + F.make_dt_interval(F.lit(days))
    )
    # Both are wall-clock times, so their difference must not pass through a time zone.
    lag = F.date_part(F.lit("DAY"), F.col("entered_at") - F.col("doc_date"))
    return rows.groupBy(*DOC_KEY).agg(F.max(lag).cast("int").alias("lag_days"))


def replication_lag(tables: Tables, doc_type: str = "REM") -> DataFrame:
    """Per month of document date: source documents, and how many the target holds."""
    src = tables.source("stock_docs").filter(is_code("doc_type", doc_type)).select(
        *DOC_KEY, F.trunc(F.to_date("doc_date"), "month").alias("month")
    ).distinct()
    tgt = tables.target("stock_docs").select(
        text_key("doc_type").alias("t_type"), text_key("doc_no").alias("t_no")
    ).distinct().withColumn("held", F.lit(True))
    flagged = src.join(
        tgt, (text_key(src["doc_type"]) == tgt["t_type"]) & (text_key(src["doc_no"]) == tgt["t_no"]), "left"
    )
    return flagged.groupBy("month").agg(
        F.count_distinct(F.struct(*DOC_KEY)).alias("source_docs"),
        F.count_distinct(F.when(F.col("held"), F.struct(*DOC_KEY))).alias("replicated"),
    )


def missing_items_all(tables: Tables) -> DataFrame:
    """Item codes on any source line that the target item master lacks, with the number
    of distinct lines and documents that use each.

    The anti join against the item master runs before the deduplication, so only lines of
    missing items are shuffled; the counts are partial aggregates, so an item on a large
    share of all lines reaches the final step as one row per task.
    """
    known = tables.target("articles").select(text_key("item_code").alias("m_code")).distinct()
    lines = tables.source("stock_lines").filter(F.col("item_code").isNotNull()).select(
        "company", "line_id", "item_code", "internal_type", "internal_no"
    )
    missing = lines.join(known, text_key(lines["item_code"]) == known["m_code"], "left_anti")
    distinct = missing.distinct()
    return distinct.groupBy("item_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("internal_type", "internal_no").alias("documents"),
    )


def approx_distinct_items_per_warehouse(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct items per company and warehouse."""
    return lines.groupBy("company", "warehouse_code").agg(
        F.approx_count_distinct("item_code", rsd).alias("items")
    )


def approx_document_total_quantiles(headers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of header totals per company and type.

    ``percentile_approx`` keeps a bounded quantile summary per group, merged across tasks,
    and returns one of the group's values with rank error at most ``1/accuracy``.
    """
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    distinct = unique_rows(headers, "stock_docs", ["doc_type", "total"])
    return distinct.groupBy("company", "doc_type").agg(q.alias("q")).select(
        "company", "doc_type",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def heavy_hitter_items(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Items on at least ``share`` of a company's lines (repeats included), with counts.

    Counting per item is a partial aggregation: each task sends one row per item it saw,
    so a hot item costs no more than any other. Counts are exact.
    """
    d = lines.filter(F.col("item_code").isNotNull())
    per_item = d.groupBy("company", "item_code").agg(F.count(F.lit(1)).alias("lines"))
    per_company = d.groupBy(F.col("company").alias("c_company")).agg(F.count(F.lit(1)).alias("total"))
    joined = per_item.join(per_company, per_item["company"] == per_company["c_company"], "inner")
    return joined.filter(F.col("lines") >= F.col("total") * F.lit(share)).select("company", "item_code", "lines")


def names_at(names: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The legal name that each company's customer had at ``as_of``; later ones are unknown."""
    known = names.filter(F.col("valid_from") <= F.lit(as_of).cast("timestamp_ntz"))
    return known.groupBy("company", "customer_code").agg(
        F.max_by("legal_name", F.struct("valid_from", "name_id")).alias("legal_name")
    )


def customer_crosswalk_all(tables: Tables) -> DataFrame:
    """Every source customer code with its greatest name-matched target code and the
    number of candidates (0 when none)."""
    src = tables.source("customers")
    codes = src.select(F.col("customer_code").alias("source_customer_code")).distinct()
    names = src.filter(F.col("legal_name").isNotNull()).select(
        F.col("customer_code").alias("s_code"), text_key("legal_name").alias("name_key")
    ).distinct()
    tgt = tables.target("customers").filter(F.col("legal_name").isNotNull()).select(
        text_key("legal_name").alias("name_key"), F.col("customer_code").alias("target_code")
    ).distinct()
    cands = names.join(tgt, "name_key").select("s_code", "target_code").distinct()
    joined = codes.join(cands, codes["source_customer_code"].eqNullSafe(cands["s_code"]), "left")
    return joined.groupBy("source_customer_code").agg(
        F.max("target_code").alias("target_customer_code"),
        F.count_distinct("target_code").cast("int").alias("n_candidates"),
    )


def address_crosswalk_all(tables: Tables, crosswalk_all: DataFrame) -> DataFrame:
    """Every source address with the matched target customer's address of the same code."""
    addr = tables.source("delivery_addresses").select("address_id", "customer_code", "address_code")
    xw = crosswalk_all.select(text_key("source_customer_code").alias("x_code"), "target_customer_code")
    with_cust = addr.join(xw, text_key(addr["customer_code"]) == xw["x_code"], "left")
    tgt = tables.target("delivery_addresses").groupBy(
        text_key("customer_code").alias("t_cust"), text_key("address_code").alias("t_code")
    ).agg(F.max("address_id").alias("target_address_id"))
    joined = with_cust.join(
        tgt,
        (text_key(with_cust["target_customer_code"]) == tgt["t_cust"])
        & (text_key(with_cust["address_code"]) == tgt["t_code"]),
        "left",
    )
    return joined.groupBy("address_id").agg(
        F.first("address_code").alias("address_code"),
        F.max("target_customer_code").alias("target_customer_code"),
        F.max("target_address_id").alias("target_address_id"),
    )


def name_match_candidates(tables: Tables, crosswalk_all: DataFrame) -> DataFrame:
    """For source codes without an exact name match, target codes whose names match when
    case and outer spaces are ignored."""
    unmatched = crosswalk_all.filter(F.col("n_candidates") == 0).select("source_customer_code")
    src = tables.source("customers").filter(F.col("legal_name").isNotNull()).select(
        F.col("customer_code").alias("source_customer_code"),
        F.lower(F.trim("legal_name")).alias("loose"),
    )
    src = join_same(src, unmatched, ["source_customer_code"], "left_semi").distinct()
    tgt = tables.target("customers").filter(F.col("legal_name").isNotNull()).select(
        F.lower(F.trim("legal_name")).alias("loose"), F.col("customer_code").alias("target_customer_code")
    ).distinct()
    return src.join(tgt, "loose").select("source_customer_code", "target_customer_code").distinct()


def customer_namesakes(tables: Tables) -> DataFrame:
    """Target legal names (trailing spaces ignored) shared by several customer codes."""
    tgt = tables.target("customers").filter(F.col("legal_name").isNotNull()).select(
        text_key("legal_name").alias("legal_name"), "customer_code"
    ).distinct()
    grouped = tgt.groupBy("legal_name").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.array_sort(F.collect_list("customer_code")).alias("codes"),
    )
    return grouped.filter(F.col("n_customers") >= 2)


def order_line_fulfilment(order_lines: DataFrame, fulfilments: DataFrame) -> DataFrame:
    """Ordered, delivered and outstanding quantity per order line key."""
    key = ["company", "order_book", "order_no", "order_line_no"]
    ordered = unique_rows(order_lines, "order_lines", [*key, "qty_ordered"]).groupBy(*key).agg(
        F.sum("qty_ordered").alias("qty_ordered")
    )
    delivered = unique_rows(fulfilments, "fulfilments", [*key, "qty"]).groupBy(
        F.col("company").alias("f_company"), F.col("order_book").alias("f_book"),
        text_key("order_no").alias("f_no"), F.col("order_line_no").alias("f_line"),
    ).agg(F.sum("qty").alias("delivered"))
    joined = ordered.join(
        delivered,
        (ordered["company"] == delivered["f_company"]) & (ordered["order_book"] == delivered["f_book"])
        & (text_key(ordered["order_no"]) == delivered["f_no"]) & (ordered["order_line_no"] == delivered["f_line"]),
        "left",
    )
    qd = F.coalesce(F.col("delivered"), F.lit(0).cast("decimal(32,7)"))
    return joined.select(
        *key, "qty_ordered", qd.alias("qty_delivered"), (F.col("qty_ordered") - qd).alias("outstanding")
    )


def order_backlog_by_customer(fulfilment: DataFrame, order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Outstanding quantity and value per company and customer."""
    open_lines = fulfilment.filter(F.col("outstanding") > 0)
    cust = unique_rows(orders, "sales_orders", ["order_book", "order_no", "order_id", "customer_code"]).groupBy(
        F.col("company").alias("o_company"), F.col("order_book").alias("o_book"), text_key("order_no").alias("o_no")
    ).agg(F.max_by("customer_code", "order_id").alias("customer_code"))
    price = order_lines.groupBy(
        F.col("company").alias("p_company"), F.col("order_book").alias("p_book"),
        text_key("order_no").alias("p_no"), F.col("order_line_no").alias("p_line"),
    ).agg(F.max("unit_price").alias("unit_price"))
    j = open_lines.join(
        cust,
        (open_lines["company"] == cust["o_company"]) & (open_lines["order_book"] == cust["o_book"])
        & (text_key(open_lines["order_no"]) == cust["o_no"]),
        "inner",
    )
    j = j.join(
        price,
        (j["company"] == price["p_company"]) & (j["order_book"] == price["p_book"])
        & (text_key(j["order_no"]) == price["p_no"]) & (j["order_line_no"] == price["p_line"]),
        "left",
    )
    # The product of two decimal(22,7) keeps 6 places only. With the whole and the fractional
    # part of the price multiplied by themselves, both products are exact for any price; their
    # sums are rounded to 7 places once, at the end.
    whole = F.floor("unit_price").cast("decimal(15,0)")
    part = (F.col("unit_price") - whole).cast("decimal(7,7)")
    outstanding = F.col("outstanding").cast("decimal(22,7)")
    value = F.sum(outstanding * whole).cast("decimal(37,7)") + F.sum(outstanding * part).cast("decimal(37,7)")
    return j.groupBy("company", "customer_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("outstanding").cast("decimal(38,7)").alias("qty"),
        value.cast("decimal(38,7)").alias("value"),
    )


def order_delivery_latency(orders: DataFrame, fulfilments: DataFrame, headers: DataFrame) -> DataFrame:
    """Days from order to first delivery per company and customer, over delivered order lines.

    An order line's first delivery is the earliest document date among the headers (same
    company and internal key) of its fulfilments; its order date and customer come from
    the order (the earliest date, and the customer of the greatest order id, if repeated
    rows differ). Every step is a grouped aggregate or an equi-join, so a customer or an
    order holding a large share of all lines is split by partial aggregation and by
    adaptive skew handling rather than sent to one task.
    """
    order_key = ["company", "order_book", "order_no"]
    per_order = unique_rows(orders, "sales_orders", ["order_book", "order_no", "order_date", "customer_code"]).groupBy(
        *order_key
    ).agg(F.min("order_date").alias("order_date"), F.max_by("customer_code", "order_id").alias("customer_code"))
    doc_dates = headers.groupBy("company", "internal_type", "internal_no").agg(F.min("doc_date").alias("doc_date"))
    ful = unique_rows(fulfilments, "fulfilments",
                      ["internal_type", "internal_no", "order_book", "order_no", "order_line_no"])
    delivered = ful.join(doc_dates, ["company", "internal_type", "internal_no"], "inner").groupBy(
        *order_key, "order_line_no"
    ).agg(F.min("doc_date").alias("first_delivery"))
    lines = delivered.join(per_order, order_key, "inner").select(
        "company", "customer_code",
        F.datediff(F.to_date("first_delivery"), F.to_date("order_date")).alias("days"),
    )
    return lines.groupBy("company", "customer_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("days").alias("avg_days"),
        F.max("days").cast("int").alias("max_days"),
    )
