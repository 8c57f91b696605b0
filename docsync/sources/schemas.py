"""Declared schemas of the company tables.

Both companies share one set of tables; the ``company`` column says whose row it is
(``'B'`` is the source company whose delivery notes are replicated, ``'A'`` the target).
Every table is read with exactly these columns and types, so that a file with a missing
column or another type fails at load time instead of producing NULLs downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SOURCE = "B"
TARGET = "A"

DEC = DecimalType(22, 7)
S = StringType()
I = IntegerType()
L = LongType()
TS = TimestampNTZType()
B = BooleanType()


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, StructType] = {
    "stock_docs": _struct(
        ("doc_id", L), ("company", S), ("book", I), ("doc_type", S), ("doc_no", S),
        ("internal_type", S), ("internal_no", S), ("customer_code", S), ("address_id", L),
        ("doc_date", TS), ("entered_at", TS), ("total", DEC), ("status", S), ("exported", B),
        ("user_name", S), ("notes", S),
    ),
    "stock_lines": _struct(
        ("line_id", L), ("company", S), ("internal_type", S), ("internal_no", S),
        ("line_no", I), ("item_code", S), ("warehouse_code", S), ("direction", S),
        ("qty", DEC), ("unit_price", DEC), ("item_id", L), ("doc_id", L), ("description", S),
    ),
    "lot_moves": _struct(
        ("lot_move_id", L), ("company", S), ("internal_type", S), ("internal_no", S),
        ("line_no", I), ("item_code", S), ("warehouse_code", S), ("lot_no", S), ("qty", DEC),
    ),
    "sales_orders": _struct(
        ("order_id", L), ("company", S), ("order_book", I), ("order_no", S),
        ("customer_code", S), ("address_id", L), ("order_date", TS), ("status", I),
        ("web_order_id", S), ("notes", S),
    ),
    "order_lines": _struct(
        ("order_line_id", L), ("company", S), ("order_book", I), ("order_no", S),
        ("order_line_no", I), ("item_code", S), ("qty_ordered", DEC), ("unit_price", DEC),
    ),
    "fulfilments": _struct(
        ("fulfilment_id", L), ("company", S), ("internal_type", S), ("internal_no", S),
        ("line_no", I), ("order_book", I), ("order_no", S), ("order_line_no", I), ("qty", DEC),
    ),
    "order_doc_links": _struct(
        ("link_id", L), ("company", S), ("doc_type", S), ("doc_no", S), ("order_book", I),
        ("order_no", S), ("customer_code", S),
    ),
    "articles": _struct(
        ("item_id", L), ("company", S), ("item_code", S), ("description", S), ("unit", S),
        ("lot_tracked", B),
    ),
    "warehouses": _struct(
        ("warehouse_id", L), ("company", S), ("warehouse_code", S), ("name", S),
    ),
    "customers": _struct(
        ("customer_id", L), ("company", S), ("customer_code", S), ("legal_name", S),
        ("city", S), ("created_at", TS),
    ),
    "delivery_addresses": _struct(
        ("address_id", L), ("company", S), ("customer_code", S), ("address_code", S),
        ("street", S), ("city", S),
    ),
    "error_ledger": _struct(
        ("book", I), ("doc_type", S), ("doc_no", S), ("alerted_at", TS),
    ),
}

# Files that hold several of the companies' tables, told apart by ``table_name``, and the
# history of customer names.
FILE_SCHEMAS: dict[str, StructType] = {
    "texts": _struct(
        ("text_id", L), ("table_name", S), ("company", S), ("internal_type", S), ("internal_no", S),
        ("book", I), ("text", S), ("order_book", I), ("doc_type", S), ("order_no", S),
        ("order_line_no", I),
    ),
    "lots_serials": _struct(
        ("track_id", L), ("table_name", S), ("company", S), ("lot_no", S), ("supplier_code", S),
        ("dispatch_no", S), ("country", S), ("received_at", TS), ("expires_at", TS), ("doc_id", L),
        ("item_code", S), ("serial_no", S), ("comment", S), ("internal_type", S), ("internal_no", S),
        ("line_no", I), ("warehouse_code", S),
    ),
    "stored_balances": _struct(
        ("balance_id", L), ("table_name", S), ("item_code", S), ("warehouse_code", S), ("qty", DEC),
        ("lot_no", S),
    ),
    "customer_names": _struct(
        ("name_id", L), ("company", S), ("customer_code", S), ("legal_name", S), ("valid_from", TS),
    ),
}

# The tables inside the combined files, and the file of each.
PARTS: dict[str, str] = {
    "doc_attachments": "texts",
    "order_texts": "texts",
    "lots": "lots_serials",
    "serials": "lots_serials",
    "serial_moves": "lots_serials",
    "stock_balances": "stored_balances",
    "lot_balances": "stored_balances",
}

# Columns that the extraction promises are never NULL; a row with NULL in one of them is
# quarantined at load time.
NEVER_NULL: dict[str, tuple[str, ...]] = {
    "stock_docs": ("company", "doc_date", "doc_id", "doc_no", "doc_type", "entered_at",
                   "exported", "internal_no", "internal_type", "status", "total", "user_name"),
    "stock_lines": ("company", "doc_id", "internal_no", "internal_type", "line_id", "line_no",
                    "unit_price", "warehouse_code"),
    "lot_moves": ("company", "internal_no", "internal_type", "item_code", "line_no",
                  "lot_move_id", "qty", "warehouse_code"),
    "sales_orders": ("company", "customer_code", "order_book", "order_date", "order_id",
                     "order_no", "status"),
    "order_lines": ("company", "item_code", "order_book", "order_line_id", "order_line_no",
                    "order_no", "unit_price"),
    "fulfilments": ("company", "fulfilment_id", "internal_no", "internal_type", "line_no",
                    "order_book", "order_line_no", "order_no", "qty"),
    "order_doc_links": ("company", "customer_code", "doc_no", "doc_type", "link_id",
                        "order_book", "order_no"),
    "articles": ("company", "item_code", "item_id", "lot_tracked", "unit"),
    "warehouses": ("company", "name", "warehouse_code", "warehouse_id"),
    "customers": ("city", "company", "created_at", "customer_code", "customer_id"),
    "delivery_addresses": ("address_code", "address_id", "city", "company", "customer_code",
                           "street"),
    "error_ledger": ("alerted_at", "book", "doc_no", "doc_type"),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


def schema_of(name: str) -> StructType:
    if name in SCHEMAS:
        return SCHEMAS[name]
    return FILE_SCHEMAS[PARTS.get(name, name)]


def column_names(name: str) -> list[str]:
    return [f.name for f in schema_of(name).fields]


# Row identity of the extracted tables: rows equal in these columns are repeats of one
# extracted row, so deduplicating on them equals deduplicating whole rows.
ROW_ID: dict[str, list[str]] = {
    "stock_docs": ["company", "doc_id"],
    "stock_lines": ["company", "line_id"],
    "lot_moves": ["company", "lot_move_id"],
    "sales_orders": ["company", "order_id"],
    "order_lines": ["company", "order_line_id"],
    "fulfilments": ["company", "fulfilment_id"],
    "order_doc_links": ["company", "link_id"],
    "customers": ["company", "customer_id"],
}


def unique_rows(df: DataFrame, name: str, cols: list[str]) -> DataFrame:
    """One row per extracted row of table ``name``, keeping only its id and ``cols``.

    Projecting before deduplicating lets the scan read only these columns and keeps the
    shuffle narrow, where a whole-row ``distinct`` would carry every column. Since rows
    equal in the id are copies, a ``distinct`` over the projection keeps one row per id;
    it runs as a hash aggregate with a map-side partial step, where ``dropDuplicates`` on
    the id would need a sort-based aggregate to carry the other columns.
    """
    key = ROW_ID[name]
    return df.select(*key, *[c for c in cols if c not in key]).distinct()
