"""The replication plan: every step of one run as lazily built, shared DataFrames.

A :class:`SyncPlan` wires the operators together once. Each property is built on first
use and reused by every later step, so the discovery and validation plans are declared
once however many outputs read them. The pending headers are checkpointed, because every
check reads them, and so is the numbered key map, as every copy must see the same numbers.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.functions.parallel import side_by_side
from docsync.operators import alerts, balances, detect, keys, replicate, validate
from docsync.session import checkpoint_dir
from docsync.sources.schemas import column_names
from docsync.sources.tables import Tables

# Steps that a run with many outputs keeps. Those of one row are built side by side, from the rows before.
DECIDED = [["party_checks", "line_errors"], ["decisions", "error_report"]]
REACHED = [["linked_orders", "affected_items"]]


@dataclass(frozen=True)
class SyncConfig:
    """Parameters of a run: its time, whom to alert (separated by semicolons), and the rules."""

    as_of: dt.datetime
    recipients: str
    order_book: int = 105
    doc_type: str = "REM"
    match_book: bool = False
    expiry_mode: str = "idle"
    last_cleared: dt.date | None = None


class SyncPlan:
    """All steps of one replication run over ``tables``."""

    def __init__(self, tables: Tables, config: SyncConfig):
        self.tables = tables
        self.config = config

    def keep_decisions(self) -> "SyncPlan":
        """Checkpoints the document-level decisions for a run that writes many outputs from them."""
        return self._keep(DECIDED)

    def keep_reached(self) -> "SyncPlan":
        """Checkpoints what the accepted documents lead to, which several copies and both balances read."""
        return self._keep(REACHED)

    def _keep(self, steps: list[list[str]]) -> "SyncPlan":
        """Unlike a cached table, a checkpoint has as few partitions as its size needs, and every one
        of the many outputs starts a task for each."""
        spark = self.headers.sparkSession
        for names in steps:
            built = [getattr(self, name) for name in names]
            self.__dict__.update(zip(names, side_by_side(spark, lambda df: df.checkpoint(), built)))
        return self

    def use_written(self, step: str, rows: DataFrame) -> None:
        """Lets later steps read the result of ``step`` as it was written."""
        self.__dict__[step] = rows

    # Detection -----------------------------------------------------------------------
    @cached_property
    def pending(self) -> DataFrame:
        c = self.config
        return detect.pending_documents(self.tables, c.order_book, c.doc_type, c.match_book)

    @cached_property
    def flagged(self) -> DataFrame:
        return detect.flag_known_errors(self.pending, self.tables.target("error_ledger"))

    @cached_property
    def headers(self) -> DataFrame:
        """The pending documents as all of the validation reads them: written once."""
        c = self.config
        heads = detect.pending_headers(self.tables, c.order_book, c.doc_type, c.match_book)
        checkpoint_dir(heads.sparkSession)
        return detect.flag_known_errors(heads, self.tables.target("error_ledger")).checkpoint()

    # Validation ----------------------------------------------------------------------
    @cached_property
    def missing_items(self) -> DataFrame:
        return validate.missing_items(self.tables, self.pending)

    @cached_property
    def missing_warehouses(self) -> DataFrame:
        return validate.missing_warehouses(self.tables, self.pending)

    @cached_property
    def customer_matches(self) -> DataFrame:
        return validate.customer_matches(self.tables, self.headers)

    @cached_property
    def unmatched_customers(self) -> DataFrame:
        return validate.unmatched_customers(self.customer_matches)

    @cached_property
    def customer_crosswalk(self) -> DataFrame:
        return validate.customer_crosswalk(self.customer_matches)

    @cached_property
    def party_checks(self) -> DataFrame:
        return validate.party_checks(self.tables, self.customer_matches)

    @cached_property
    def missing_addresses(self) -> DataFrame:
        return validate.missing_addresses(self.party_checks)

    @cached_property
    def address_crosswalk(self) -> DataFrame:
        return validate.address_crosswalk(self.party_checks)

    @cached_property
    def line_errors(self) -> DataFrame:
        return validate.missing_codes(self.tables, self.headers)

    @cached_property
    def errors(self) -> DataFrame:
        return validate.all_errors(self.line_errors, validate.party_errors(self.party_checks))

    @cached_property
    def error_report(self) -> DataFrame:
        return validate.error_report(self.errors)

    @cached_property
    def decisions(self) -> DataFrame:
        return validate.decide(self.party_checks, self.line_errors)

    @cached_property
    def split(self) -> DataFrame:
        """Every pending document, whether it is accepted, and whether it was alerted before."""
        return self.decisions.drop("target_customer_code", "target_address_id")

    # Keys ------------------------------------------------------------------------------
    @cached_property
    def internal_numbers(self) -> DataFrame:
        accepted = self.split.filter(F.col("accepted"))
        return keys.assign_internal_numbers(self.tables, accepted).drop("c_type", "seq")

    @cached_property
    def key_map(self) -> DataFrame:
        return keys.document_key_map(self.tables, self.decisions)

    # Copies ----------------------------------------------------------------------------
    @cached_property
    def copy_stock_docs(self) -> DataFrame:
        return replicate.copy_stock_docs(self.key_map, self.tables)

    @cached_property
    def copy_stock_lines(self) -> DataFrame:
        return replicate.copy_stock_lines(self.key_map, self.tables)

    @cached_property
    def copy_lot_moves(self) -> DataFrame:
        return replicate.copy_lot_moves(self.key_map, self.tables)

    @cached_property
    def linked_orders(self) -> DataFrame:
        return replicate.linked_orders(self.key_map, self.tables)

    @cached_property
    def copy_sales_orders(self) -> DataFrame:
        return replicate.copy_sales_orders(self.linked_orders, self.tables)

    @cached_property
    def copy_order_lines(self) -> DataFrame:
        return replicate.copy_order_lines(self.linked_orders, self.tables)

    @cached_property
    def copy_fulfilments(self) -> DataFrame:
        return replicate.copy_fulfilments(self.key_map, self.tables)

    @cached_property
    def copy_order_doc_links(self) -> DataFrame:
        return replicate.copy_order_doc_links(self.key_map, self.tables)

    def optional(self, name: str) -> tuple[DataFrame, DataFrame] | None:
        """Source and target rows of a table that may be absent from this dataset."""
        if name not in self.tables:
            return None
        return self.tables.source(name), self.tables.target(name)

    @cached_property
    def copy_doc_attachments(self) -> DataFrame | None:
        t = self.optional("doc_attachments")
        return None if t is None else replicate.copy_doc_attachments(self.key_map, *t)

    @cached_property
    def copy_lots(self) -> DataFrame | None:
        t = self.optional("lots")
        return None if t is None else replicate.copy_lots(self.key_map, self.tables, *t)

    @cached_property
    def copy_serials(self) -> DataFrame | None:
        moves, serials = self.optional("serial_moves"), self.optional("serials")
        if moves is None or serials is None:
            return None
        return replicate.copy_serials(self.key_map, self.tables, moves[0], *serials)

    @cached_property
    def copy_serial_moves(self) -> DataFrame | None:
        t = self.optional("serial_moves")
        return None if t is None else replicate.copy_serial_moves(self.key_map, self.tables, *t)

    @cached_property
    def copy_order_texts(self) -> DataFrame | None:
        t = self.optional("order_texts")
        return None if t is None else replicate.copy_order_texts(self.linked_orders, *t)

    # Balances --------------------------------------------------------------------------
    @cached_property
    def affected_items(self) -> DataFrame:
        return balances.affected_items(self.key_map, self.tables)

    @cached_property
    def stock_balances(self) -> DataFrame:
        return balances.recompute_stock_balances(
            self.tables.target("stock_lines"), self.copy_stock_lines, self.affected_items
        )

    @cached_property
    def lot_balances(self) -> DataFrame:
        return balances.recompute_lot_balances(
            self.tables.target("lot_moves"), self.copy_lot_moves,
            self.tables.target("stock_lines"), self.copy_stock_lines, self.affected_items,
        )

    @cached_property
    def applied_stock_balances(self) -> DataFrame | None:
        if "stock_balances" not in self.tables:
            return None
        return balances.apply_balances(self.tables["stock_balances"], self.stock_balances, balances.STOCK_KEY)

    @cached_property
    def applied_lot_balances(self) -> DataFrame | None:
        if "lot_balances" not in self.tables:
            return None
        return balances.apply_balances(self.tables["lot_balances"], self.lot_balances, balances.LOT_KEY)

    # Alerts ----------------------------------------------------------------------------
    @cached_property
    def new_errors(self) -> DataFrame:
        return alerts.record_errors(self.split, self.config.as_of)

    @cached_property
    def outbox(self) -> DataFrame:
        return alerts.alert_outbox(self.new_errors, self.error_report, self.config.recipients)

    @cached_property
    def outcome(self) -> DataFrame:
        """One row per pending document: the decision, its new keys and its rules."""
        from docsync.functions.joins import join_same

        km = self.key_map.select(
            *detect.DOC_KEY, "new_internal_no", "target_customer_code", "target_address_id"
        )
        out = join_same(self.split, km, detect.DOC_KEY, "left")
        out = join_same(out, self.error_report.select(*detect.DOC_KEY, "rules"), detect.DOC_KEY, "left")
        alerted = self.new_errors.select(*detect.DOC_KEY).withColumn("newly", F.lit(True))
        out = join_same(out, alerted, detect.DOC_KEY, "left")
        return out.select(
            *detect.DOC_KEY,
            "accepted",
            "already_alerted",
            "new_internal_no",
            "target_customer_code",
            "target_address_id",
            F.coalesce(F.col("rules"), F.array().cast("array<string>")).alias("rules"),
            F.coalesce(F.col("newly"), F.lit(False)).alias("newly_alerted"),
        )

    def appends(self) -> dict[str, DataFrame]:
        """Rows to append per target table, in the order they are written."""
        out = {
            "stock_docs": self.copy_stock_docs,
            "doc_attachments": self.copy_doc_attachments,
            "stock_lines": self.copy_stock_lines,
            "lots": self.copy_lots,
            "lot_moves": self.copy_lot_moves,
            "serials": self.copy_serials,
            "serial_moves": self.copy_serial_moves,
            "sales_orders": self.copy_sales_orders,
            "order_lines": self.copy_order_lines,
            "order_texts": self.copy_order_texts,
            "fulfilments": self.copy_fulfilments,
            "order_doc_links": self.copy_order_doc_links,
        }
        return {k: v.select(*column_names(k)) for k, v in out.items() if v is not None}
