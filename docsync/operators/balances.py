"""Stock and lot balances derived from the movement ledger.

A balance is a signed sum over the whole movement history: direction exactly ``'E'``
adds and anything else subtracts, a NULL direction included. Every aggregation here is
a hash aggregate with a map-side partial step, so an item that carries a large share of
all lines reaches the shuffle as one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsync.functions.joins import hashed, join_same, likely_in
from docsync.functions.text import signed_qty, text_key
from docsync.sources.schemas import unique_rows
from docsync.sources.tables import Tables

STOCK_KEY = ["item_code", "warehouse_code"]
LOT_KEY = ["item_code", "warehouse_code", "lot_no"]

# Columns each balance reads from the movement tables.
LINE_COLS = [*STOCK_KEY, "direction", "qty"]
LINE_REF_COLS = ["internal_type", "internal_no", "line_no", "direction"]
MOVE_COLS = ["internal_type", "internal_no", "line_no", *LOT_KEY, "qty"]


def affected_items(km: DataFrame, tables: Tables) -> DataFrame:
    """Distinct non-NULL item codes on the source lines of accepted documents."""
    m = km.select(text_key("internal_type").alias("m_type"), text_key("internal_no").alias("m_no")).distinct()
    lines = tables.source("stock_lines").select("internal_type", "internal_no", "item_code").filter(
        F.col("item_code").isNotNull()
    )
    key = [text_key("internal_type"), text_key("internal_no")]
    lines = likely_in(lines, key, km, key)
    touched = lines.join(
        hashed(m), (text_key(lines["internal_type"]) == m["m_type"]) & (text_key(lines["internal_no"]) == m["m_no"]),
        "left_semi",
    )
    return touched.select("item_code").distinct()


def _likely_moved(rows: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``items``, and few others."""
    return likely_in(rows, [text_key("item_code")], items, [text_key("item_code")])


def signed_balance(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Signed quantity per key; NULL quantities are skipped and an all-NULL group is NULL."""
    return lines.groupBy(*keys).agg(F.sum(signed_qty("direction", "qty")).alias("qty"))


def _only_items(df: DataFrame, items: DataFrame) -> DataFrame:
    """The balances of ``items``. It follows the sums, so that a very common item is few rows here."""
    keys = items.select(text_key("item_code").alias("a_code"))
    return df.join(hashed(keys), text_key(df["item_code"]) == keys["a_code"], "left_semi")


def recompute_stock_balances(target_lines: DataFrame, copied_lines: DataFrame,
                             items: DataFrame) -> DataFrame:
    """Stock on hand of the affected items in every warehouse where they have lines, over
    the target's history plus the lines being copied (exact repeats once).

    Copied lines hold no repeats, so only the target's rows are deduplicated.
    """
    lines = unique_rows(_likely_moved(target_lines, items), "stock_lines", LINE_COLS).select(*LINE_COLS)
    return _only_items(signed_balance(lines.unionByName(copied_lines.select(*LINE_COLS)), STOCK_KEY), items)


def signed_lot_moves(moves: DataFrame, lines: DataFrame, company: bool = False) -> DataFrame:
    """Lot moves joined to their stock lines, with the line's sign on the move's quantity.

    A move without a line is dropped; a move whose key matches several lines counts once
    per line. ``moves`` are distinct and have their ids; repeats of a line go after the join, which
    has already dealt out the rows for it, so that lines without a move are not shuffled twice.
    """
    extra = ["company"] if company else []
    lk = lines.select(
        *[F.col(c).alias(f"l_{c}") for c in extra],
        text_key("internal_type").alias("l_type"), text_key("internal_no").alias("l_no"),
        F.col("line_no").alias("l_line"), F.col("direction").alias("l_direction"), F.col("line_id").alias("l_id"),
    )
    cond = (
        (text_key(moves["internal_type"]) == lk["l_type"])
        & (text_key(moves["internal_no"]) == lk["l_no"])
        & (moves["line_no"] == lk["l_line"])
    )
    for c in extra:
        cond = cond & (moves[c] == lk[f"l_{c}"])
    joined = hashed(moves).join(lk, cond, "inner").distinct()
    return joined.withColumn("signed", signed_qty("l_direction", "qty"))


def recompute_lot_balances(target_moves: DataFrame, copied_moves: DataFrame, target_lines: DataFrame,
                           copied_lines: DataFrame, items: DataFrame) -> DataFrame:
    """Stock on hand by lot for the affected items, each move signed by its stock line."""
    moves = unique_rows(_likely_moved(target_moves, items), "lot_moves", MOVE_COLS)
    moves = moves.unionByName(copied_moves.select(*moves.columns))
    cols = ["line_id", *LINE_REF_COLS]
    signed = signed_lot_moves(moves, target_lines.select(*cols).unionByName(copied_lines.select(*cols)))
    return _only_items(signed.groupBy(*LOT_KEY).agg(F.sum("signed").alias("qty")), items)


def apply_balances(current: DataFrame, computed: DataFrame, keys: list[str]) -> DataFrame:
    """Overwrites the quantity of stored balance rows with the recomputed value of their key,
    even with NULL, and adds ``updated``. Rows without a recomputed value keep their quantity,
    and no row is added. A NULL in a key, such as the lot of stock without one, equals
    another NULL.
    """
    new = computed.select(*keys, F.struct("qty").alias("new"))
    return join_same(current, hashed(new), keys, "left").select(
        *[c for c in current.columns if c != "qty"],
        F.when(F.col("new").isNotNull(), F.col("new.qty").cast(current.schema["qty"].dataType))
        .otherwise(F.col("qty")).alias("qty"),
        F.col("new").isNotNull().alias("updated"),
    )


def stock_balance_snapshot(lines: DataFrame) -> DataFrame:
    """Stock on hand per company, item and warehouse over all lines, with line counts."""
    distinct = unique_rows(lines, "stock_lines", LINE_COLS)
    return distinct.groupBy("company", *STOCK_KEY).agg(
        F.sum(signed_qty("direction", "qty")).alias("qty"),
        F.count(F.lit(1)).alias("lines"),
    )


def lot_balance_snapshot(moves: DataFrame, lines: DataFrame) -> DataFrame:
    """Stock on hand per company, item, warehouse and lot over all lot moves."""
    signed = signed_lot_moves(unique_rows(moves, "lot_moves", MOVE_COLS), lines, company=True)
    return signed.groupBy("company", *LOT_KEY).agg(F.sum("signed").alias("qty"))


def negative_stock(snapshot: DataFrame) -> DataFrame:
    return snapshot.filter(F.col("qty") < 0).select("company", *STOCK_KEY, "qty")


def dated_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Distinct lines with the date of their header (the earliest if headers disagree);
    lines without a header are dropped."""
    dates = headers.groupBy(
        "company", text_key("internal_type").alias("h_type"), text_key("internal_no").alias("h_no")
    ).agg(F.min("doc_date").alias("doc_date"))
    d = unique_rows(lines, "stock_lines", ["internal_type", "internal_no", *LINE_COLS])
    joined = d.join(
        dates.withColumnRenamed("company", "h_company"),
        (d["company"] == F.col("h_company"))
        & (text_key(d["internal_type"]) == F.col("h_type"))
        & (text_key(d["internal_no"]) == F.col("h_no")),
        "inner",
    )
    return joined.drop("h_company", "h_type", "h_no")


def daily_stock_movement(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Quantity in, out and net per company, item, warehouse and day."""
    d = dated_lines(lines, headers).filter(F.col("qty").isNotNull())
    is_in = F.col("direction").eqNullSafe(F.lit("E"))
    agg = d.groupBy("company", *STOCK_KEY, F.to_date("doc_date").alias("day")).agg(
        F.sum(F.when(is_in, F.col("qty"))).alias("qty_in"),
        F.sum(F.when(~is_in, F.col("qty"))).alias("qty_out"),
    )
    zero = F.lit(0).cast("decimal(32,7)")
    return agg.select(
        "company", *STOCK_KEY, "day",
        F.coalesce("qty_in", zero).alias("qty_in"),
        F.coalesce("qty_out", zero).alias("qty_out"),
        (F.coalesce("qty_in", zero) - F.coalesce("qty_out", zero)).alias("net"),
    )


def running_stock_balance(daily: DataFrame) -> DataFrame:
    """Balance after each day with movement: a running sum of the daily net.

    The window is partitioned by (company, item, warehouse), whose rows are at most one
    per day; the daily aggregation before it has already collapsed the lines.
    """
    w = (
        Window.partitionBy("company", *STOCK_KEY)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "company", *STOCK_KEY, "day", "net",
        F.sum("net").over(w).cast("decimal(38,7)").alias("balance"),
    )


def lot_line_mismatch(lines: DataFrame, moves: DataFrame) -> DataFrame:
    """Line keys whose lot moves do not add up to the line quantity."""
    key = ["company", "internal_type", "internal_no", "line_no"]
    lot = unique_rows(moves, "lot_moves", [*key, "qty"]).groupBy(*key).agg(F.sum("qty").alias("lot_qty"))
    line = unique_rows(lines, "stock_lines", [*key, "qty"]).groupBy(*key).agg(F.sum("qty").alias("line_qty"))
    joined = lot.join(line, key, "left")
    return joined.filter(
        F.col("line_qty").isNull() | (F.col("line_qty") != F.col("lot_qty"))
    ).select(*key, "line_qty", "lot_qty")
