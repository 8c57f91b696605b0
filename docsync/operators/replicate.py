"""Idempotent, re-keyed copies of accepted documents and everything they reference.

Every copy has one shape: select the source rows reachable from the key map, override
the columns that change in the target, and drop rows whose guard key the target already
holds. The guards differ in grain, which is part of the semantics:

* stock lines, lot moves and attachments are blocked per document: one existing row under
  the new internal key blocks all of that document's rows;
* lots, serials, orders, order lines, texts, fulfilments and links are blocked per row.

Rows shared by several accepted documents (a lot, an order) are written once: they are
deduplicated within the batch before the anti join against the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.functions.joins import hashed, join_same, likely_in
from docsync.functions.sequence import free_ids
from docsync.functions.text import text_key
from docsync.operators.detect import HEADER_KEY
from docsync.sources.schemas import TARGET, column_names
from docsync.sources.tables import Tables


# One item can be on a large share of all lines: its lines are joined in this many tasks.
HOT_ITEM_TASKS = 16


def _km_internal(km: DataFrame) -> DataFrame:
    """Key map reduced to (source internal key, new internal number, new doc id)."""
    return km.select(
        text_key("internal_type").alias("m_type"),
        text_key("internal_no").alias("m_no"),
        F.col("internal_type").alias("m_internal_type"),
        "new_internal_no",
        "new_doc_id",
        "target_customer_code",
    )


def _internal_key(no: str = "internal_no") -> list[Column]:
    return [text_key("internal_type"), text_key(no)]


def _doc_key() -> list[Column]:
    return [text_key("doc_type"), text_key("doc_no")]


def _order_key() -> list[Column]:
    return [F.col("order_book"), text_key("order_no")]


def _by_internal_key(rows: DataFrame, km: DataFrame) -> DataFrame:
    """Distinct rows of accepted documents with the key map's columns. Repeats go after the
    join, so that only the accepted documents' rows are shuffled whole."""
    m = hashed(_km_internal(km))
    rows = likely_in(rows, _internal_key(), km, _internal_key())
    return rows.join(
        m,
        (text_key(rows["internal_type"]) == m["m_type"]) & (text_key(rows["internal_no"]) == m["m_no"]),
        "inner",
    ).distinct()


def _unblocked(km: DataFrame, target_rows: DataFrame) -> DataFrame:
    """Key map rows whose new internal key holds no row of ``target_rows`` yet."""
    existing = likely_in(target_rows, _internal_key(), km, _internal_key("new_internal_no")).select(
        text_key("internal_type").alias("e_type"), text_key("internal_no").alias("e_no")
    )
    return km.join(
        hashed(existing),
        (text_key(km["internal_type"]) == existing["e_type"])
        & (text_key(km["new_internal_no"]) == existing["e_no"]),
        "left_anti",
    )


def _target_codes(tables: Tables, name: str, col: str) -> DataFrame:
    return tables.target(name).select(text_key(col).alias("c_code"))


def _known(rows: DataFrame, codes: DataFrame, col: str) -> DataFrame:
    return rows.join(hashed(codes), text_key(rows[col]) == codes["c_code"], "left_semi")


def _as_target(rows: DataFrame, name: str, overrides: dict[str, F.Column]) -> DataFrame:
    over = {"company": F.lit(TARGET), **overrides}
    return rows.select(*[over[c].alias(c) if c in over else F.col(c) for c in column_names(name) if c in over or c in rows.columns])


def copy_stock_docs(km: DataFrame, tables: Tables) -> DataFrame:
    """Headers of accepted documents that the target lacks by (book, doc_type, doc_no)."""
    rows = join_same(
        likely_in(tables.source("stock_docs"), _doc_key(), km, _doc_key()),
        hashed(km.select(*HEADER_KEY, "new_internal_no", "target_customer_code", "target_address_id", "new_doc_id")),
        HEADER_KEY, "inner",
    ).distinct()
    tgt = likely_in(tables.target("stock_docs"), _doc_key(), km, _doc_key()).select(
        F.col("book").alias("t_book"), text_key("doc_type").alias("t_type"), text_key("doc_no").alias("t_no")
    )
    rows = rows.join(
        hashed(tgt),
        (rows["book"] == tgt["t_book"])
        & (text_key(rows["doc_type"]) == tgt["t_type"])
        & (text_key(rows["doc_no"]) == tgt["t_no"]),
        "left_anti",
    )
    return _as_target(rows, "stock_docs", {
        "internal_no": F.col("new_internal_no"),
        "customer_code": F.col("target_customer_code"),
        "address_id": F.col("target_address_id"),
        "doc_id": F.col("new_doc_id"),
    })


def copy_doc_attachments(km: DataFrame, source_attachments: DataFrame,
                         target_attachments: DataFrame) -> DataFrame:
    """Attachments of accepted documents under the new internal number; any attachment
    already under that number blocks the document's attachments."""
    open_km = _unblocked(km, target_attachments)
    rows = _by_internal_key(source_attachments, open_km)
    rows = _as_target(rows, "doc_attachments", {"internal_no": F.col("new_internal_no")})
    return free_ids(rows, source_attachments.unionByName(target_attachments), "text_id")


def copy_stock_lines(km: DataFrame, tables: Tables) -> DataFrame:
    """Lines of accepted documents whose item and warehouse the target knows, re-keyed.

    ``item_id`` becomes the target article's id (the greatest if a code repeats) and
    ``doc_id`` the new header id. Any target line under the new internal key blocks all
    of the document's lines.
    """
    open_km = _unblocked(km, tables.target("stock_lines"))
    rows = _by_internal_key(tables.source("stock_lines"), open_km)
    items = tables.target("articles").groupBy(text_key("item_code").alias("i_code")).agg(
        F.max("item_id").alias("target_item_id")
    ).withColumn("i_salt", F.explode(F.sequence(F.lit(0), F.lit(HOT_ITEM_TASKS - 1))))
    salt = F.pmod(F.xxhash64(rows["line_id"]), F.lit(HOT_ITEM_TASKS)).cast("int")
    rows = rows.join(hashed(items), (text_key(rows["item_code"]) == items["i_code"]) & (salt == items["i_salt"]), "inner")
    rows = _known(rows, _target_codes(tables, "warehouses", "warehouse_code"), "warehouse_code")
    rows = _as_target(rows, "stock_lines", {
        "internal_no": F.col("new_internal_no"),
        "item_id": F.col("target_item_id"),
        "doc_id": F.col("new_doc_id"),
    })
    return free_ids(rows, tables["stock_lines"], "line_id")


def lot_moves_of(km: DataFrame, tables: Tables) -> DataFrame:
    """Distinct source lot moves of accepted documents, with the key map columns."""
    return _by_internal_key(tables.source("lot_moves"), km)


def copy_lot_moves(km: DataFrame, tables: Tables) -> DataFrame:
    """Lot moves of accepted documents with a known item and warehouse; other moves are
    dropped silently. Any target move under the new internal key blocks the document."""
    open_km = _unblocked(km, tables.target("lot_moves"))
    rows = lot_moves_of(open_km, tables)
    rows = _known(rows, _target_codes(tables, "articles", "item_code"), "item_code")
    rows = _known(rows, _target_codes(tables, "warehouses", "warehouse_code"), "warehouse_code")
    rows = _as_target(rows, "lot_moves", {"internal_no": F.col("new_internal_no")})
    return free_ids(rows, tables["lot_moves"], "lot_move_id")


def copy_lots(km: DataFrame, tables: Tables, source_lots: DataFrame, target_lots: DataFrame) -> DataFrame:
    """Lot master rows reached through accepted documents' lot moves in a known warehouse.

    The item is not checked. Each lot is written once, with the header id of the first
    document (lowest source internal key) that reaches it; the supplier and the customs
    dispatch belong to the source company and are not carried over. Lots the target holds
    are skipped.
    """
    moves = lot_moves_of(km, tables).filter(F.col("lot_no").isNotNull())
    moves = _known(moves, _target_codes(tables, "warehouses", "warehouse_code"), "warehouse_code")
    first = moves.groupBy(text_key("lot_no").alias("l_key")).agg(
        F.min_by("new_doc_id", F.struct("m_internal_type", "internal_no")).alias("first_doc_id")
    )
    lots = source_lots.withColumn("l_key", text_key("lot_no"))
    rows = lots.join(first, "l_key", "inner").distinct()
    existing = target_lots.select(text_key("lot_no").alias("e_key"))
    rows = rows.join(existing, rows["l_key"] == existing["e_key"], "left_anti")
    rows = _as_target(rows, "lots", {
        "supplier_code": F.lit(None).cast("string"),
        "dispatch_no": F.lit(None).cast("string"),
        "doc_id": F.col("first_doc_id"),
    })
    return free_ids(rows, source_lots.unionByName(target_lots), "track_id")


def _serial_key(df: DataFrame, prefix: str) -> list[F.Column]:
    return [text_key(c).alias(f"{prefix}{c}") for c in ("lot_no", "serial_no", "item_code")]


def copy_serials(km: DataFrame, tables: Tables, source_serial_moves: DataFrame,
                 source_serials: DataFrame, target_serials: DataFrame) -> DataFrame:
    """Serial master rows reached through accepted documents' serial moves with a known
    item and warehouse, that the target lacks by (lot, serial, item)."""
    moves = _by_internal_key(source_serial_moves, km)
    moves = _known(moves, _target_codes(tables, "articles", "item_code"), "item_code")
    moves = _known(moves, _target_codes(tables, "warehouses", "warehouse_code"), "warehouse_code")
    reached = moves.select(*_serial_key(moves, "r_"))
    rows = source_serials.join(
        reached,
        (text_key(source_serials["lot_no"]).eqNullSafe(reached["r_lot_no"]))
        & (text_key(source_serials["serial_no"]).eqNullSafe(reached["r_serial_no"]))
        & (text_key(source_serials["item_code"]).eqNullSafe(reached["r_item_code"])),
        "left_semi",
    ).distinct()
    existing = target_serials.select(*_serial_key(target_serials, "e_"))
    rows = rows.join(
        hashed(existing),
        (text_key(rows["lot_no"]).eqNullSafe(existing["e_lot_no"]))
        & (text_key(rows["serial_no"]).eqNullSafe(existing["e_serial_no"]))
        & (text_key(rows["item_code"]).eqNullSafe(existing["e_item_code"])),
        "left_anti",
    )
    return free_ids(_as_target(rows, "serials", {}), source_serials.unionByName(target_serials), "track_id")


def copy_serial_moves(km: DataFrame, tables: Tables, source_serial_moves: DataFrame,
                      target_serial_moves: DataFrame) -> DataFrame:
    """Serial moves of accepted documents with a known item and warehouse, under the new
    internal number, skipping those the target holds by (internal key, serial, line)."""
    rows = _by_internal_key(source_serial_moves, km)
    rows = _known(rows, _target_codes(tables, "articles", "item_code"), "item_code")
    rows = _known(rows, _target_codes(tables, "warehouses", "warehouse_code"), "warehouse_code")
    existing = likely_in(target_serial_moves, _internal_key(), km, _internal_key("new_internal_no")).select(
        text_key("internal_type").alias("e_type"), text_key("internal_no").alias("e_no"),
        text_key("serial_no").alias("e_serial"), F.col("line_no").alias("e_line"),
    )
    rows = rows.join(
        hashed(existing),
        (text_key(rows["internal_type"]) == existing["e_type"])
        & (text_key(rows["new_internal_no"]) == existing["e_no"])
        & (text_key(rows["serial_no"]) == existing["e_serial"])
        & (rows["line_no"] == existing["e_line"]),
        "left_anti",
    )
    rows = _as_target(rows, "serial_moves", {"internal_no": F.col("new_internal_no")})
    return free_ids(rows, source_serial_moves.unionByName(target_serial_moves), "track_id")


def _links(km: DataFrame, tables: Tables) -> DataFrame:
    """The source's links of accepted documents with orders, and few others."""
    links = tables.source("order_doc_links").select("doc_type", "doc_no", "order_book", "order_no")
    return likely_in(links, _doc_key(), km, _doc_key())


def linked_orders(km: DataFrame, tables: Tables) -> DataFrame:
    """Orders linked to accepted documents, in any order book, one row per order key,
    with the target customer of the linked document that has the lowest source internal key.
    """
    m = km.select(
        text_key("doc_type").alias("m_dtype"), text_key("doc_no").alias("m_dno"),
        "internal_type", "internal_no", "target_customer_code",
    )
    links = _links(km, tables)
    joined = links.join(
        hashed(m), (text_key(links["doc_type"]) == m["m_dtype"]) & (text_key(links["doc_no"]) == m["m_dno"]), "inner"
    )
    return joined.groupBy("order_book", text_key("order_no").alias("o_key")).agg(
        F.min_by("target_customer_code", F.struct("internal_type", "internal_no")).alias("order_customer_code")
    )


def _order_semi(rows: DataFrame, orders: DataFrame, how: str) -> DataFrame:
    o = orders.select(F.col("order_book").alias("k_book"), F.col("o_key").alias("k_no"), *[
        c for c in orders.columns if c not in ("order_book", "o_key")
    ])
    return rows.join(hashed(o), (rows["order_book"] == o["k_book"]) & (text_key(rows["order_no"]) == o["k_no"]), how)


def _order_keys(df: DataFrame) -> DataFrame:
    return df.select("order_book", text_key("order_no").alias("o_key"))


def _linked(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """The rows of ``orders``, and few others."""
    return likely_in(rows, _order_key(), orders, [F.col("order_book"), F.col("o_key")])


def copy_sales_orders(orders: DataFrame, tables: Tables) -> DataFrame:
    """Linked orders (:func:`linked_orders`) that the source holds and the target lacks, each written once.

    If source rows of one order differ, the one with the
    greatest ``order_id`` is taken. The customer becomes the target customer of the first
    linked document; the address id keeps the source value.
    """
    src = _order_semi(_linked(tables.source("sales_orders"), orders), orders, "inner").drop("k_book", "k_no")
    cols = [c for c in src.columns if c != "order_customer_code"]
    picked = src.groupBy("order_book", text_key("order_no").alias("o_key")).agg(
        F.max_by(F.struct(*cols, "order_customer_code"), "order_id").alias("r")
    ).select("r.*")
    picked = _order_semi(picked, _order_keys(_linked(tables.target("sales_orders"), orders)), "left_anti")
    rows = _as_target(picked, "sales_orders", {"customer_code": F.col("order_customer_code")})
    return free_ids(rows, tables["sales_orders"], "order_id")


def copy_order_lines(orders: DataFrame, tables: Tables) -> DataFrame:
    """All lines of linked orders, delivered or not, that the target lacks by
    (order key, line number). Items are not checked."""
    orders = orders.select("order_book", "o_key")
    src = _order_semi(_linked(tables.source("order_lines"), orders), orders, "left_semi").distinct()
    existing = _linked(tables.target("order_lines"), orders).select(
        F.col("order_book").alias("e_book"), text_key("order_no").alias("e_no"),
        F.col("order_line_no").alias("e_line"),
    )
    rows = src.join(
        hashed(existing),
        (src["order_book"] == existing["e_book"])
        & (text_key(src["order_no"]) == existing["e_no"])
        & (src["order_line_no"] == existing["e_line"]),
        "left_anti",
    )
    rows = _as_target(rows, "order_lines", {})
    return free_ids(rows, tables["order_lines"], "order_line_id")


def copy_order_texts(orders: DataFrame, source_texts: DataFrame,
                     target_texts: DataFrame) -> DataFrame:
    """Texts of linked orders' lines, whatever their doc_type, that the target lacks by
    (order key, doc_type, line)."""
    orders = orders.select("order_book", "o_key")
    src = _order_semi(_linked(source_texts, orders), orders, "left_semi").distinct()
    existing = _linked(target_texts, orders).select(
        F.col("order_book").alias("e_book"), text_key("doc_type").alias("e_type"), text_key("order_no").alias("e_no"),
        F.col("order_line_no").alias("e_line"),
    )
    rows = src.join(
        hashed(existing),
        (src["order_book"] == existing["e_book"]) & (text_key(src["doc_type"]) == existing["e_type"])
        & (text_key(src["order_no"]) == existing["e_no"]) & (src["order_line_no"] == existing["e_line"]),
        "left_anti",
    )
    return free_ids(_as_target(rows, "order_texts", {}), source_texts.unionByName(target_texts), "text_id")


def copy_fulfilments(km: DataFrame, tables: Tables) -> DataFrame:
    """Fulfilments of accepted documents under the new internal number, in any order book.

    The guard compares the target's rows with the *new* number; a target row that happens
    to carry the old source number does not block the copy.
    """
    rows = _by_internal_key(tables.source("fulfilments"), km)
    existing = likely_in(tables.target("fulfilments"), _internal_key(), km, _internal_key("new_internal_no")).select(
        text_key("internal_type").alias("e_type"), text_key("internal_no").alias("e_no"),
        F.col("line_no").alias("e_line"), F.col("order_book").alias("e_book"),
        text_key("order_no").alias("e_order"), F.col("order_line_no").alias("e_oline"),
    )
    rows = rows.join(
        hashed(existing),
        (text_key(rows["internal_type"]) == existing["e_type"])
        & (text_key(rows["new_internal_no"]) == existing["e_no"])
        & (rows["line_no"] == existing["e_line"])
        & (rows["order_book"] == existing["e_book"])
        & (text_key(rows["order_no"]) == existing["e_order"])
        & (rows["order_line_no"] == existing["e_oline"]),
        "left_anti",
    )
    rows = _as_target(rows, "fulfilments", {"internal_no": F.col("new_internal_no")})
    return free_ids(rows, tables["fulfilments"], "fulfilment_id")


def copy_order_doc_links(km: DataFrame, tables: Tables) -> DataFrame:
    """Order-document links of accepted documents not yet linked in the target, one per
    (doc_type, doc_no, order key), with the document's target customer code."""
    per_doc = km.groupBy(text_key("doc_type").alias("m_dtype"), text_key("doc_no").alias("m_dno")).agg(
        F.min_by("target_customer_code", F.struct("internal_type", "internal_no")).alias("doc_customer_code")
    )
    links = _links(km, tables).distinct()
    rows = links.join(
        hashed(per_doc),
        (text_key(links["doc_type"]) == per_doc["m_dtype"]) & (text_key(links["doc_no"]) == per_doc["m_dno"]),
        "inner",
    )
    existing = likely_in(tables.target("order_doc_links"), _doc_key(), km, _doc_key()).select(
        text_key("doc_type").alias("e_dtype"), text_key("doc_no").alias("e_dno"),
        F.col("order_book").alias("e_book"), text_key("order_no").alias("e_no"),
    )
    rows = rows.join(
        hashed(existing),
        (text_key(rows["doc_type"]) == existing["e_dtype"]) & (text_key(rows["doc_no"]) == existing["e_dno"])
        & (rows["order_book"] == existing["e_book"]) & (text_key(rows["order_no"]) == existing["e_no"]),
        "left_anti",
    )
    rows = rows.withColumn("link_id", F.lit(None).cast("long"))
    rows = _as_target(rows, "order_doc_links", {"customer_code": F.col("doc_customer_code")})
    return free_ids(rows, tables["order_doc_links"], "link_id")
