"""Each report job equals its plain-SQL statement on the shared and odd tables."""

import pytest

from comparing import assert_same, data_dir, duck_for
from docsync.plans import expected_sql, jobs

CASES = [
    ("stock_balance_snapshot", expected_sql.STOCK_BALANCE_SNAPSHOT),
    ("negative_stock", expected_sql.NEGATIVE_STOCK),
    ("lot_balance_snapshot", expected_sql.LOT_BALANCE_SNAPSHOT),
    ("lot_line_mismatch", expected_sql.LOT_LINE_MISMATCH),
    ("daily_stock_movement", expected_sql.DAILY_STOCK_MOVEMENT),
    ("running_stock_balance", expected_sql.RUNNING_STOCK_BALANCE),
    ("order_line_fulfilment", expected_sql.ORDER_LINE_FULFILMENT),
    ("order_backlog_by_customer", expected_sql.ORDER_BACKLOG_BY_CUSTOMER),
    ("missing_items_all", expected_sql.MISSING_ITEMS_ALL),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, dataset, name, sql):
    location = data_dir(dataset)
    df = getattr(jobs, name)(spark, location)
    assert_same(df, duck_for(location), sql)


QUALITY = [
    ("exact_duplicate_rows", expected_sql.EXACT_DUPLICATE_ROWS),
    ("orphan_stock_lines", expected_sql.ORPHAN_STOCK_LINES),
    ("orphan_fulfilments", expected_sql.ORPHAN_FULFILMENTS),
    ("orphan_document_references", expected_sql.ORPHAN_DOCUMENT_REFERENCES),
    ("quarantine_bad_lines", expected_sql.QUARANTINE_BAD_LINES),
    ("conflicting_headers", expected_sql.CONFLICTING_HEADERS),
    ("stale_ledger_entries", expected_sql.STALE_LEDGER_ENTRIES),
    ("ledger_latest_alerts", expected_sql.LEDGER_LATEST_ALERTS),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", QUALITY, ids=[c[0] for c in QUALITY])
def test_quality_matches_sql(spark, dataset, name, sql):
    location = data_dir(dataset)
    df = getattr(jobs, name)(spark, location)
    assert_same(df, duck_for(location), sql)


MASTERS = [
    ("customer_crosswalk_all", expected_sql.CUSTOMER_CROSSWALK_ALL),
    ("address_crosswalk_all", expected_sql.ADDRESS_CROSSWALK_ALL),
    ("name_match_candidates", expected_sql.NAME_MATCH_CANDIDATES),
    ("customer_namesakes", expected_sql.CUSTOMER_NAMESAKES),
    ("target_numbering_gaps", expected_sql.TARGET_NUMBERING_GAPS),
    ("internal_number_capacity", expected_sql.INTERNAL_NUMBER_CAPACITY),
    ("replication_lag", expected_sql.REPLICATION_LAG),
    ("pending_backlog_by_month", expected_sql.PENDING_BACKLOG_BY_MONTH),
    ("late_arriving_documents", expected_sql.LATE_ARRIVING_DOCUMENTS),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", MASTERS, ids=[c[0] for c in MASTERS])
def test_masters_and_backlog_match_sql(spark, dataset, name, sql):
    location = data_dir(dataset)
    df = getattr(jobs, name)(spark, location)
    assert_same(df, duck_for(location), sql)


OTHERS = [
    ("replicated_document_diff", expected_sql.REPLICATED_DOCUMENT_DIFF),
    ("expire_error_ledger", expected_sql.EXPIRE_ERROR_LEDGER),
    ("load_company_tables", expected_sql.LOAD_COMPANY_TABLES),
    ("order_delivery_latency", expected_sql.ORDER_DELIVERY_LATENCY),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", OTHERS, ids=[c[0] for c in OTHERS])
def test_other_jobs_match_sql(spark, dataset, name, sql):
    location = data_dir(dataset)
    df = getattr(jobs, name)(spark, location)
    assert_same(df, duck_for(location), sql)
