"""Whole replication runs against a fresh target store on the smallest tables.

A run's outcome must agree with the step queries; a second run finds nothing left to
copy or alert; a run stopped before its commit record is invisible, and its rerun leaves
the store exactly as one uninterrupted run does.
"""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from comparing import data_dir
from docsync.operators import alerts
from docsync.plans import jobs
from docsync.plans.plan import SyncPlan
from docsync.sources.tables import load_tables

APPENDED = ("stock_docs", "stock_lines", "lot_moves", "sales_orders", "order_lines", "fulfilments",
            "order_doc_links", "error_ledger")
FREE_IDS = {"line_id", "lot_move_id", "order_id", "order_line_id", "fulfilment_id", "link_id"}


@pytest.mark.parametrize(
    "as_of,last_cleared,mode,pending_empty,emptied",
    [
        (dt.datetime(2025, 1, 2, 0, 3), None, "idle", True, True),
        (dt.datetime(2025, 1, 2, 0, 5, 59), dt.date(2025, 1, 1), "idle", True, True),
        (dt.datetime(2025, 1, 2, 0, 6), None, "idle", True, False),
        (dt.datetime(2025, 1, 2, 0, 3), dt.date(2025, 1, 2), "idle", True, False),
        (dt.datetime(2025, 1, 2, 0, 3), None, "idle", False, False),
        (dt.datetime(2025, 1, 2, 0, 3), None, "daily", False, True),
        (dt.datetime(2025, 1, 2, 12, 0), None, "daily", True, False),
    ],
)
def test_ledger_expiry_rule(spark, as_of, last_cleared, mode, pending_empty, emptied):
    tables = load_tables(spark, data_dir("odd"))
    ledger = tables.target("error_ledger")
    pending = SyncPlan(tables, jobs.DEFAULT).pending
    if pending_empty:
        pending = pending.filter(F.lit(False))
    out = alerts.expire_error_ledger(ledger, pending, as_of, last_cleared, mode)
    assert out.count() == (0 if emptied else ledger.count())
