"""Each replication job equals its plain-SQL statement on the shared and odd tables."""

import pytest

from comparing import assert_same, data_dir, duck_for
from docsync.plans import expected_sql, jobs

CASES = [
    ("pending_documents", expected_sql.PENDING_DOCUMENTS),
    ("pending_documents_by_book", expected_sql.PENDING_DOCUMENTS_BY_BOOK),
    ("flag_known_errors", expected_sql.FLAG_KNOWN_ERRORS),
    ("missing_items", expected_sql.MISSING_ITEMS),
    ("missing_warehouses", expected_sql.MISSING_WAREHOUSES),
    ("unmatched_customers", expected_sql.UNMATCHED_CUSTOMERS),
    ("customer_crosswalk", expected_sql.CUSTOMER_CROSSWALK),
    ("missing_addresses", expected_sql.MISSING_ADDRESSES),
    ("address_crosswalk", expected_sql.ADDRESS_CROSSWALK),
    ("error_report", expected_sql.ERROR_REPORT),
    ("split_valid_documents", expected_sql.SPLIT_VALID_DOCUMENTS),
    ("rejection_summary", expected_sql.REJECTION_SUMMARY),
    ("top_blocking_items", expected_sql.TOP_BLOCKING_ITEMS),
    ("record_errors", expected_sql.RECORD_ERRORS),
    ("alert_outbox", expected_sql.ALERT_OUTBOX),
    ("assign_internal_numbers", expected_sql.ASSIGN_INTERNAL_NUMBERS),
    ("document_key_map", expected_sql.DOCUMENT_KEY_MAP),
    ("affected_items", expected_sql.AFFECTED_ITEMS),
    ("copy_stock_docs", expected_sql.COPY_STOCK_DOCS),
    ("copy_stock_lines", expected_sql.COPY_STOCK_LINES),
    ("copy_lot_moves", expected_sql.COPY_LOT_MOVES),
    ("copy_sales_orders", expected_sql.COPY_SALES_ORDERS),
    ("copy_order_lines", expected_sql.COPY_ORDER_LINES),
    ("copy_fulfilments", expected_sql.COPY_FULFILMENTS),
    ("copy_order_doc_links", expected_sql.COPY_ORDER_DOC_LINKS),
    ("recompute_stock_balances", expected_sql.RECOMPUTE_STOCK_BALANCES),
    ("recompute_lot_balances", expected_sql.RECOMPUTE_LOT_BALANCES),
]


# Row ids of copied rows are free, apart from being new and unique.
FREE_IDS = {
    "copy_stock_lines": "line_id", "copy_lot_moves": "lot_move_id", "copy_sales_orders": "order_id",
    "copy_order_lines": "order_line_id", "copy_fulfilments": "fulfilment_id", "copy_order_doc_links": "link_id",
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, dataset, name, sql):
    location = data_dir(dataset)
    df = getattr(jobs, name)(spark, location)
    free = FREE_IDS.get(name)
    assert_same(df, duck_for(location), sql, [c for c in df.columns if c != free])
    if free:
        table = name.removeprefix("copy_")
        new = [r[0] for r in df.select(free).collect()]
        top = duck_for(location).execute(f"SELECT max({free}) FROM {table}").fetchone()[0]
        assert len(set(new)) == len(new) and all(i > top for i in new)
