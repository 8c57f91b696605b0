"""Error ledger, alert outbox, ledger expiry and the run audit record."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from docsync.functions.text import text_key
from docsync.operators.detect import DOC_KEY

# The quiet period after midnight in which the ledger may be emptied, inclusive.
EXPIRY_WINDOW_END = dt.time(0, 5, 59)


def record_errors(split: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Ledger rows for rejected documents that were not alerted before."""
    rejected = split.filter(~F.col("accepted") & ~F.col("already_alerted"))
    return rejected.select(*DOC_KEY, F.lit(as_of).cast("timestamp_ntz").alias("alerted_at")).distinct()


def parse_recipients(recipients: str) -> list[str]:
    """Splits a ``;``-separated address list, trimming spaces and dropping empty parts."""
    return [p.strip() for p in recipients.split(";") if p.strip()]


def alert_outbox(new_errors: DataFrame, report: DataFrame, recipients: str) -> DataFrame:
    """One alert per newly rejected document and recipient, with the document's messages
    joined by ``<br>`` in rule order."""
    rcpt = parse_recipients(recipients)
    docs = new_errors.select(*DOC_KEY).distinct()
    rep = report.select(*[F.col(c).alias(f"r_{c}") for c in DOC_KEY], "messages")
    joined = docs.join(
        rep,
        (docs["book"].eqNullSafe(rep["r_book"])) & (docs["doc_type"] == rep["r_doc_type"])
        & (docs["doc_no"] == rep["r_doc_no"]),
        "left",
    )
    return joined.select(
        *DOC_KEY,
        F.explode(F.array(*[F.lit(r) for r in rcpt]) if rcpt else F.array().cast("array<string>")).alias("recipient"),
        F.concat(F.lit("Delivery note "), F.col("doc_no"), F.lit(" could not be replicated")).alias("subject"),
        F.concat(
            F.lit("The delivery note "), F.col("doc_no"), F.lit(" was not copied to the target company:<br>"),
            F.array_join(F.coalesce(F.col("messages"), F.array().cast("array<string>")), "<br>"),
        ).alias("body"),
    )


def expiry_due(as_of: dt.datetime, last_cleared: dt.date | None) -> bool:
    """The clock part of the expiry rule: just after midnight, not yet cleared that day."""
    return as_of.time() <= EXPIRY_WINDOW_END and last_cleared != as_of.date()


def expire_error_ledger(ledger: DataFrame, pending: DataFrame, as_of: dt.datetime,
                        last_cleared: dt.date | None, mode: str = "idle") -> DataFrame:
    """The ledger after the daily expiry step.

    It is emptied between 00:00:00 and 00:05:59 when it was not emptied on that date yet,
    and, in ``idle`` mode, only when nothing is pending. The pending test is an EXISTS
    subquery, so no rows come back to the driver.
    """
    if mode not in ("idle", "daily"):
        raise ValueError(f"unknown expiry mode {mode!r}")
    if not expiry_due(as_of, last_cleared):
        return ledger
    if mode == "daily":
        return ledger.filter(F.lit(False))
    return ledger.filter(pending.exists())


def ledger_cleared(spark: SparkSession, pending: DataFrame, as_of: dt.datetime,
                   last_cleared: dt.date | None, mode: str = "idle") -> bool:
    """Whether the expiry step empties the ledger in this run (one small action)."""
    if not expiry_due(as_of, last_cleared):
        return False
    if mode == "daily":
        return True
    return pending.isEmpty()


def ledger_latest_alerts(ledger: DataFrame) -> DataFrame:
    """One row per alerted document as stored, with its first and last alert."""
    return ledger.groupBy(*DOC_KEY).agg(
        F.min("alerted_at").alias("first_alert"),
        F.max("alerted_at").alias("last_alert"),
        F.count_distinct("alerted_at").alias("alerts"),
    )


AUDIT_COUNTS = [
    "pending", "accepted", "rejected", "newly_alerted", "headers", "lines", "lot_moves",
    "orders", "order_lines", "fulfilments", "links",
]

AUDIT_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("as_of", TimestampNTZType()),
        StructField("status", StringType()),
        *[StructField(c, LongType()) for c in AUDIT_COUNTS],
    ]
)


def run_audit(counts: dict[str, DataFrame], run_id: str, as_of: dt.datetime,
              status: str = "committed") -> DataFrame:
    """One audit row: the run, its time and status, and the row count of each output.

    Each count is a global aggregate joined into one row as a scalar subquery.
    """
    spark = next(iter(counts.values())).sparkSession
    row = spark.range(1).select(
        F.lit(run_id).alias("run_id"),
        F.lit(as_of).cast("timestamp_ntz").alias("as_of"),
        F.lit(status).alias("status"),
        *[counts[c].agg(F.count(F.lit(1))).scalar().alias(c) for c in AUDIT_COUNTS],
    )
    return row


def stale_ledger_entries(ledger: DataFrame, target_headers: DataFrame) -> DataFrame:
    """Distinct ledger rows whose document the target now holds (book not compared)."""
    keys = target_headers.select(text_key("doc_type").alias("t_type"), text_key("doc_no").alias("t_no")).distinct()
    led = ledger.distinct()
    return led.join(
        keys,
        (text_key(led["doc_type"]) == keys["t_type"]) & (text_key(led["doc_no"]) == keys["t_no"]),
        "left_semi",
    )
