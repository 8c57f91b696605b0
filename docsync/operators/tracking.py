"""Where lots and serial numbers went, from the movement history of both companies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.functions.joins import join_same
from docsync.sources.schemas import SOURCE, TARGET
from docsync.sources.tables import Tables

INTERNAL_KEY = ["company", "internal_type", "internal_no"]
LINE_KEY = [*INTERNAL_KEY, "line_no"]


def lot_recall(tables: Tables) -> DataFrame:
    """Quantity of each lot that each document delivered, with its customer and first date.

    A source document that the target holds a copy of is left out, so its deliveries count
    once. ``expired`` tells deliveries after the lot's latest expiry date.
    """
    outgoing = tables["stock_lines"].filter(~F.col("direction").eqNullSafe("E")).select(*LINE_KEY)
    moves = tables["lot_moves"].filter(F.col("lot_no").isNotNull())
    moves = join_same(moves, outgoing, LINE_KEY, "left_semi")

    headers = tables["stock_docs"].select(*INTERNAL_KEY, "doc_type", "doc_no", "customer_code", "doc_date")
    copied = tables.target("stock_docs").select(F.lit(SOURCE).alias("company"), "doc_type", "doc_no")
    headers = join_same(headers, copied, ["company", "doc_type", "doc_no"], "left_anti")

    keys = ["lot_no", "item_code", "company", "doc_type", "doc_no", "customer_code"]
    # A repeated move, or one under two headers of a document, counts once.
    once = join_same(moves, headers, INTERNAL_KEY).groupBy(*keys, "lot_move_id").agg(
        F.first("qty").alias("qty"), F.min("doc_date").alias("doc_date")
    )
    delivered = once.groupBy(*keys).agg(
        F.sum("qty").alias("qty"), F.min("doc_date").cast("date").alias("delivered_on")
    )
    expiry = tables["lots"].groupBy("lot_no").agg(F.max("expires_at").cast("date").alias("expires_on"))
    return join_same(delivered, expiry, ["lot_no"], "left").select(
        *keys, "qty", "delivered_on", (F.col("delivered_on") > F.col("expires_on")).alias("expired")
    )


def serial_whereabouts(tables: Tables) -> DataFrame:
    """The last move of each company's serial numbers: into stock, or out to a customer."""
    lines = tables["stock_lines"].groupBy(*LINE_KEY).agg(
        F.max(F.col("direction").eqNullSafe("E")).alias("in_stock")
    )
    headers = tables["stock_docs"].select(
        *INTERNAL_KEY, "doc_id", "doc_type", "doc_no", "customer_code", "doc_date", "entered_at"
    )
    found = join_same(join_same(tables["serial_moves"].drop("doc_id"), lines, LINE_KEY), headers, INTERNAL_KEY)
    last = found.groupBy("company", "item_code", "lot_no", "serial_no").agg(F.max_by(
        F.struct("warehouse_code", "doc_type", "doc_no", "customer_code",
                 F.col("doc_date").cast("date").alias("moved_on"), "in_stock"),
        F.struct("doc_date", "entered_at", "doc_id", "line_no", "track_id"),
    ).alias("last"))
    return last.select("company", "item_code", "lot_no", "serial_no", "last.*")


def order_address_changes(tables: Tables, copied_orders: DataFrame) -> DataFrame:
    """Target orders that carry a source company's address id, with the target's own address
    of the same customer and address code (NULL if it has none)."""
    key = ["order_book", "order_no", "customer_code", "address_id"]
    orders = tables.target("sales_orders").select(*key).unionByName(copied_orders.select(*key)).distinct()
    foreign = tables.source("delivery_addresses").select("address_id", F.rtrim("address_code").alias("place"))
    own = tables.of("delivery_addresses", TARGET).groupBy(
        F.rtrim("customer_code").alias("customer"), F.rtrim("address_code").alias("place")
    ).agg(F.max("address_id").alias("new_address_id"))
    found = orders.join(foreign, "address_id").withColumn("customer", F.rtrim("customer_code"))
    return found.join(own, ["customer", "place"], "left").select(*key, "new_address_id")
