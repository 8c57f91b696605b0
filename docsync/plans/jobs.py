"""Ready-to-run jobs: each takes a session and the folder holding the company tables.

Every job reads the whole tables at ``location`` and returns a DataFrame; nothing is
collected. Jobs that write (the replication run, its restart and the streams) stage their
output under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.operators import alerts, analytics, balances, keys, quality, tracking
from docsync.plans.plan import SyncConfig, SyncPlan
from docsync.sources.schemas import PARTS, SCHEMAS
from docsync.sources.tables import Tables, load_tables

# The run that the jobs make: noon of the last day in the tables, alerts to example addresses.
DEFAULT = SyncConfig(
    as_of=dt.datetime(2024, 12, 31, 12), recipients="stock@example.test; sync@example.test"
)


def plan_for(spark: SparkSession, location: str, config: SyncConfig = DEFAULT) -> SyncPlan:
    return SyncPlan(load_tables(spark, location, [*SCHEMAS, *PARTS]), config)


def _tables(spark: SparkSession, location: str, *names: str) -> Tables:
    return load_tables(spark, location, names)


# Detection and validation --------------------------------------------------------------
def pending_documents(spark: SparkSession, location: str) -> DataFrame:
    """Source delivery notes of order book 105 that the target does not hold."""
    return plan_for(spark, location).pending


def pending_documents_by_book(spark: SparkSession, location: str) -> DataFrame:
    """Pending documents when the target copy must also be in the same book."""
    from dataclasses import replace

    return plan_for(spark, location, replace(DEFAULT, match_book=True)).pending


def flag_known_errors(spark: SparkSession, location: str) -> DataFrame:
    return plan_for(spark, location).flagged


def missing_items(spark: SparkSession, location: str) -> DataFrame:
    return plan_for(spark, location).missing_items


def missing_warehouses(spark: SparkSession, location: str) -> DataFrame:
    return plan_for(spark, location).missing_warehouses


def unmatched_customers(spark: SparkSession, location: str) -> DataFrame:
    return plan_for(spark, location).unmatched_customers


def customer_crosswalk(spark: SparkSession, location: str) -> DataFrame:
    return plan_for(spark, location).customer_crosswalk


def missing_addresses(spark: SparkSession, location: str) -> DataFrame:
    return plan_for(spark, location).missing_addresses


def address_crosswalk(spark: SparkSession, location: str) -> DataFrame:
    return plan_for(spark, location).address_crosswalk


def error_report(spark: SparkSession, location: str) -> DataFrame:
    return plan_for(spark, location).error_report


def split_valid_documents(spark: SparkSession, location: str) -> DataFrame:
    return plan_for(spark, location).split


def rejection_summary(spark: SparkSession, location: str) -> DataFrame:
    from docsync.operators import validate

    return validate.rejection_summary(plan_for(spark, location).errors)


def top_blocking_items(spark: SparkSession, location: str) -> DataFrame:
    from docsync.operators import validate

    return validate.top_blocking_items(plan_for(spark, location).missing_items)


# Keys and copies --------------------------------------------------------------------
def assign_internal_numbers(spark: SparkSession, location: str) -> DataFrame:
    return plan_for(spark, location).internal_numbers


def document_key_map(spark: SparkSession, location: str) -> DataFrame:
    return plan_for(spark, location).key_map


def copy_stock_docs(spark: SparkSession, location: str) -> DataFrame:
    return plan_for(spark, location).copy_stock_docs


def copy_stock_lines(spark: SparkSession, location: str) -> DataFrame:
    return plan_for(spark, location).copy_stock_lines


def copy_lot_moves(spark: SparkSession, location: str) -> DataFrame:
    return plan_for(spark, location).copy_lot_moves


def copy_sales_orders(spark: SparkSession, location: str) -> DataFrame:
    return plan_for(spark, location).copy_sales_orders


def copy_order_lines(spark: SparkSession, location: str) -> DataFrame:
    return plan_for(spark, location).copy_order_lines


def copy_fulfilments(spark: SparkSession, location: str) -> DataFrame:
    return plan_for(spark, location).copy_fulfilments


def copy_order_doc_links(spark: SparkSession, location: str) -> DataFrame:
    return plan_for(spark, location).copy_order_doc_links


def copy_doc_attachments(spark: SparkSession, location: str) -> DataFrame:
    return plan_for(spark, location).copy_doc_attachments


def copy_lots(spark: SparkSession, location: str) -> DataFrame:
    return plan_for(spark, location).copy_lots


def copy_serials(spark: SparkSession, location: str) -> DataFrame:
    return plan_for(spark, location).copy_serials


def copy_serial_moves(spark: SparkSession, location: str) -> DataFrame:
    return plan_for(spark, location).copy_serial_moves


def copy_order_texts(spark: SparkSession, location: str) -> DataFrame:
    return plan_for(spark, location).copy_order_texts


# Balances ---------------------------------------------------------------------------
def affected_items(spark: SparkSession, location: str) -> DataFrame:
    return plan_for(spark, location).affected_items


def recompute_stock_balances(spark: SparkSession, location: str) -> DataFrame:
    return plan_for(spark, location).stock_balances


def recompute_lot_balances(spark: SparkSession, location: str) -> DataFrame:
    return plan_for(spark, location).lot_balances


def apply_stock_balances(spark: SparkSession, location: str) -> DataFrame:
    """The target's stored stock on hand after the run, telling which rows it set."""
    return plan_for(spark, location).applied_stock_balances


def apply_lot_balances(spark: SparkSession, location: str) -> DataFrame:
    """The target's stored stock by lot after the run, telling which rows it set."""
    return plan_for(spark, location).applied_lot_balances


def stock_balance_snapshot(spark: SparkSession, location: str) -> DataFrame:
    return balances.stock_balance_snapshot(_tables(spark, location, "stock_lines")["stock_lines"])


def lot_balance_snapshot(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location, "stock_lines", "lot_moves")
    return balances.lot_balance_snapshot(t["lot_moves"], t["stock_lines"])


def negative_stock(spark: SparkSession, location: str) -> DataFrame:
    return balances.negative_stock(stock_balance_snapshot(spark, location))


def daily_stock_movement(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location, "stock_lines", "stock_docs")
    return balances.daily_stock_movement(t["stock_lines"], t["stock_docs"])


def running_stock_balance(spark: SparkSession, location: str) -> DataFrame:
    return balances.running_stock_balance(daily_stock_movement(spark, location))


def lot_line_mismatch(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location, "stock_lines", "lot_moves")
    return balances.lot_line_mismatch(t["stock_lines"], t["lot_moves"])


# Alerts and ledger --------------------------------------------------------------------
def record_errors(spark: SparkSession, location: str) -> DataFrame:
    return plan_for(spark, location).new_errors


def alert_outbox(spark: SparkSession, location: str) -> DataFrame:
    return plan_for(spark, location).outbox


def expire_error_ledger(spark: SparkSession, location: str) -> DataFrame:
    """The ledger after the expiry step for the run's time (no expiry at midday)."""
    p = plan_for(spark, location)
    c = p.config
    return alerts.expire_error_ledger(
        p.tables.target("error_ledger"), p.pending, c.as_of, c.last_cleared, c.expiry_mode
    )


def ledger_latest_alerts(spark: SparkSession, location: str) -> DataFrame:
    return alerts.ledger_latest_alerts(_tables(spark, location, "error_ledger")["error_ledger"])


def stale_ledger_entries(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location, "error_ledger", "stock_docs")
    return alerts.stale_ledger_entries(t["error_ledger"], t.target("stock_docs"))


# Quality ----------------------------------------------------------------------------
LOADED = list(SCHEMAS)
REPEATED = [
    "stock_docs", "stock_lines", "lot_moves", "sales_orders", "order_lines", "fulfilments",
    "order_doc_links", "customers", "error_ledger",
]


def load_company_tables(spark: SparkSession, location: str) -> DataFrame:
    """Reads all twelve tables with their declared schemas (a missing column or another type
    fails the job), sets rows with NULL in a never-NULL column aside in a quarantine table
    per table under the session's work folder, and counts what was read."""
    from docsync.session import fresh_work_dir

    tables = load_tables(spark, location)
    quarantine = fresh_work_dir(spark, "load-quarantine")
    for name in LOADED:
        _, bad = quality.quarantine_null_keys(tables[name], name)
        bad.write.mode("errorifexists").parquet(f"{quarantine}/{name}")
    return quality.load_counts(tables, LOADED)


def exact_duplicate_rows(spark: SparkSession, location: str) -> DataFrame:
    return quality.exact_duplicate_rows(load_tables(spark, location, REPEATED), REPEATED)


def orphan_stock_lines(spark: SparkSession, location: str) -> DataFrame:
    return quality.orphan_stock_lines(_tables(spark, location, "stock_lines", "stock_docs"))


def orphan_fulfilments(spark: SparkSession, location: str) -> DataFrame:
    return quality.orphan_fulfilments(_tables(spark, location, "fulfilments", "order_lines", "stock_lines"))


def orphan_document_references(spark: SparkSession, location: str) -> DataFrame:
    return quality.orphan_document_references(
        _tables(spark, location, "stock_docs", "customers", "delivery_addresses")
    )


def quarantine_bad_lines(spark: SparkSession, location: str) -> DataFrame:
    """Sets unfit stock lines aside in a quarantine table of their own (whole lines with
    their reasons, under the session's work folder) and lists them."""
    from docsync.session import fresh_work_dir

    flagged = quality.quarantine_bad_lines(_tables(spark, location, "stock_lines")["stock_lines"])
    written = quality.write_quarantine(flagged, f"{fresh_work_dir(spark, 'quarantine')}/stock_lines")
    return written.select("line_id", "company", "reasons")


def conflicting_headers(spark: SparkSession, location: str) -> DataFrame:
    return quality.conflicting_headers(_tables(spark, location, "stock_docs")["stock_docs"])


def replicated_document_diff(spark: SparkSession, location: str) -> DataFrame:
    return quality.replicated_document_diff(_tables(spark, location, "stock_docs", "stock_lines"))


def target_numbering_gaps(spark: SparkSession, location: str) -> DataFrame:
    return keys.target_numbering_gaps(_tables(spark, location, "stock_docs"))


def internal_number_capacity(spark: SparkSession, location: str) -> DataFrame:
    return keys.internal_number_capacity(_tables(spark, location, "stock_docs"))


# Reports ----------------------------------------------------------------------------
def pending_backlog_by_month(spark: SparkSession, location: str) -> DataFrame:
    p = plan_for(spark, location)
    return analytics.pending_backlog_by_month(p.tables, p.pending)


def late_arriving_documents(spark: SparkSession, location: str) -> DataFrame:
    p = plan_for(spark, location)
    return analytics.late_arriving_documents(p.tables, p.pending)


def replication_lag(spark: SparkSession, location: str) -> DataFrame:
    return analytics.replication_lag(_tables(spark, location, "stock_docs"))


def missing_items_all(spark: SparkSession, location: str) -> DataFrame:
    return analytics.missing_items_all(_tables(spark, location, "stock_lines", "articles"))


def approx_distinct_items_per_warehouse(spark: SparkSession, location: str) -> DataFrame:
    return analytics.approx_distinct_items_per_warehouse(_tables(spark, location, "stock_lines")["stock_lines"])


def approx_document_total_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return analytics.approx_document_total_quantiles(_tables(spark, location, "stock_docs")["stock_docs"])


def heavy_hitter_items(spark: SparkSession, location: str) -> DataFrame:
    return analytics.heavy_hitter_items(_tables(spark, location, "stock_lines")["stock_lines"])


def customer_crosswalk_all(spark: SparkSession, location: str) -> DataFrame:
    return analytics.customer_crosswalk_all(_tables(spark, location, "customers"))


def address_crosswalk_all(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location, "customers", "delivery_addresses")
    return analytics.address_crosswalk_all(t, analytics.customer_crosswalk_all(t))


def name_match_candidates(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location, "customers")
    return analytics.name_match_candidates(t, analytics.customer_crosswalk_all(t))


def customer_namesakes(spark: SparkSession, location: str) -> DataFrame:
    return analytics.customer_namesakes(_tables(spark, location, "customers"))


def order_line_fulfilment(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location, "order_lines", "fulfilments")
    return analytics.order_line_fulfilment(t["order_lines"], t["fulfilments"])


def order_backlog_by_customer(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location, "order_lines", "fulfilments", "sales_orders")
    olf = analytics.order_line_fulfilment(t["order_lines"], t["fulfilments"])
    return analytics.order_backlog_by_customer(olf, t["order_lines"], t["sales_orders"])


def order_delivery_latency(spark: SparkSession, location: str) -> DataFrame:
    """How long customers wait: days from order date to the first delivery of each order
    line, summarised per company and customer."""
    t = _tables(spark, location, "sales_orders", "fulfilments", "stock_docs")
    return analytics.order_delivery_latency(t["sales_orders"], t["fulfilments"], t["stock_docs"])


def document_order_clusters(spark: SparkSession, location: str) -> DataFrame:
    from docsync.operators import graph

    t = _tables(spark, location, "order_doc_links", "fulfilments", "stock_docs")
    return graph.document_order_clusters(t)



def lot_recall(spark: SparkSession, location: str) -> DataFrame:
    """Who received each lot, for recalls and for deliveries of expired lots."""
    return tracking.lot_recall(_tables(spark, location, "lot_moves", "stock_lines", "stock_docs", "lots"))


def serial_whereabouts(spark: SparkSession, location: str) -> DataFrame:
    """Where every serial number is now, for warranty claims and returns."""
    return tracking.serial_whereabouts(_tables(spark, location, "serial_moves", "stock_lines", "stock_docs"))


# Runs that write ---------------------------------------------------------------------
FIRST_RUN = "run-0001"


def _new_store(spark: SparkSession, location: str, label: str):
    from docsync.session import fresh_work_dir
    from docsync.sources.store import Store

    return Store(spark, location, fresh_work_dir(spark, label))


def sync_companies(spark: SparkSession, location: str) -> DataFrame:
    """The whole replication run into a fresh target store; each pending document's outcome."""
    from docsync.plans.sync import run_sync

    return run_sync(_new_store(spark, location, "sync"), DEFAULT, FIRST_RUN)


def run_audit(spark: SparkSession, location: str) -> DataFrame:
    """The commit record of one replication run, with its counts."""
    from docsync.operators.alerts import AUDIT_SCHEMA
    from docsync.plans.sync import run_sync

    store = _new_store(spark, location, "audit")
    run_sync(store, DEFAULT, FIRST_RUN)
    return store.runs().select(*AUDIT_SCHEMA.fieldNames())


def append_copied_rows(spark: SparkSession, location: str) -> DataFrame:
    """Appends every copy's rows to its target table; rows written per table."""
    from docsync.plans.sync import run_sync
    from docsync.sources.schemas import schema_of

    store = _new_store(spark, location, "append")
    run_sync(store, DEFAULT, FIRST_RUN)
    parts = []
    for name in ("stock_docs", "stock_lines", "lot_moves", "sales_orders", "order_lines",
                 "fulfilments", "order_doc_links"):
        staged = store.staged(name, FIRST_RUN, schema_of(name))
        parts.append(staged.groupBy().count().select(F.lit(name).alias("table_name"), F.col("count").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_run_changes(spark: SparkSession, location: str) -> DataFrame:
    """Stages a run and publishes it with its commit record; rows each table gained as
    readers see it, before and after the commit."""
    from docsync.plans.sync import run_sync

    store = _new_store(spark, location, "publish")
    tracked = ("stock_docs", "stock_lines", "lot_moves", "sales_orders", "order_lines",
               "fulfilments", "order_doc_links", "error_ledger")
    before = store.tables()
    before_counts = {n: before[n].count() for n in tracked}
    run_sync(store, DEFAULT, FIRST_RUN)
    after = store.tables()
    rows = [(n, before_counts[n], after[n].count()) for n in tracked]
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long")


def sync_restart_after_stop(spark: SparkSession, location: str) -> DataFrame:
    """A run stopped part-way through its writes, then rerun with the same parameters."""
    from docsync.plans.sync import RunInterrupted, run_sync

    store = _new_store(spark, location, "restart")
    try:
        run_sync(store, DEFAULT, FIRST_RUN, stop_after_writes=4)
    except RunInterrupted:
        pass
    if store.committed():
        raise AssertionError("a stopped run must not be visible")
    return run_sync(store, DEFAULT, FIRST_RUN)
