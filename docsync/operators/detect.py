"""Change detection: which source delivery notes does the target still lack?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.functions.joins import hashed
from docsync.functions.text import is_code, text_key
from docsync.sources.tables import Tables

HEADER_KEY = ["book", "doc_type", "doc_no", "internal_type", "internal_no"]
DOC_KEY = ["book", "doc_type", "doc_no"]
# For grouping: Spark sorts by the first column that differs, and most headers share book and type.
NUMBER_FIRST = HEADER_KEY[::-1]


def source_headers(tables: Tables, doc_type: str = "REM") -> DataFrame:
    """Distinct source header keys of one document type."""
    return tables.source("stock_docs").filter(is_code("doc_type", doc_type)).select(*HEADER_KEY).distinct()


def _fulfilled_internal_keys(tables: Tables, order_book: int) -> DataFrame:
    # Deduplicated before the join so that a document with many fulfilment rows sends one
    # key through the shuffle.
    return (
        tables.source("fulfilments")
        .filter(F.col("order_book") == F.lit(order_book))
        .select(text_key("internal_type").alias("f_type"), text_key("internal_no").alias("f_no"))
        .distinct()
    )


def _target_doc_keys(tables: Tables, match_book: bool) -> DataFrame:
    cols = [text_key("doc_type").alias("t_type"), text_key("doc_no").alias("t_no")]
    if match_book:
        cols.insert(0, F.col("book").alias("t_book"))
    return tables.target("stock_docs").select(*cols).distinct()


def pending_documents(tables: Tables, order_book: int = 105, doc_type: str = "REM",
                      match_book: bool = False) -> DataFrame:
    """Source headers of ``doc_type`` that fulfil an order of ``order_book`` and that the
    target does not hold.

    By default the target match ignores ``book``: the same document number in another
    target book, or under a NULL book, hides the source document. ``match_book=True``
    also requires equal books, and then a NULL book hides nothing.
    """
    return _not_in_target(source_headers(tables, doc_type), tables, order_book, match_book)


def _not_in_target(heads: DataFrame, tables: Tables, order_book: int, match_book: bool) -> DataFrame:
    """The rows of ``heads`` that fulfil an order of ``order_book`` and that the target lacks."""
    ful = hashed(_fulfilled_internal_keys(tables, order_book))
    heads = heads.join(
        ful,
        (text_key(heads["internal_type"]) == ful["f_type"])
        & (text_key(heads["internal_no"]) == ful["f_no"]),
        "left_semi",
    )
    tgt = hashed(_target_doc_keys(tables, match_book))
    cond = (text_key(heads["doc_type"]) == tgt["t_type"]) & (text_key(heads["doc_no"]) == tgt["t_no"])
    if match_book:
        cond = cond & (heads["book"] == tgt["t_book"])
    return heads.join(tgt, cond, "left_anti")


def ledger_doc_keys(ledger: DataFrame) -> DataFrame:
    """Distinct (doc_type, doc_no) comparison keys of the error ledger."""
    return ledger.select(
        text_key("doc_type").alias("l_type"), text_key("doc_no").alias("l_no")
    ).distinct()


def flag_known_errors(pending: DataFrame, ledger: DataFrame) -> DataFrame:
    """Adds ``already_alerted``: the ledger holds the document's type and number.

    ``book`` is not compared. The flag only mutes alerts; flagged documents are still
    validated and copied once they pass.
    """
    keys = ledger_doc_keys(ledger).withColumn("l_hit", F.lit(True))
    out = pending.join(
        keys,
        (text_key(pending["doc_type"]) == keys["l_type"]) & (text_key(pending["doc_no"]) == keys["l_no"]),
        "left",
    )
    return out.select(*pending.columns, F.coalesce(F.col("l_hit"), F.lit(False)).alias("already_alerted"))


def pending_headers(tables: Tables, order_book: int = 105, doc_type: str = "REM",
                    match_book: bool = False) -> DataFrame:
    """``pending_documents`` with the customer and address of their source header.

    When repeated extraction rows of one header disagree, the row with the greatest
    ``doc_id`` is taken.
    """
    heads = tables.source("stock_docs").filter(is_code("doc_type", doc_type)).select(
        *HEADER_KEY, "doc_id", "customer_code", "address_id")
    picked = _not_in_target(heads, tables, order_book, match_book).groupBy(*NUMBER_FIRST).agg(
        F.max_by(F.struct("customer_code", "address_id"), "doc_id").alias("h")
    )
    return picked.select(*HEADER_KEY, "h.customer_code", "h.address_id")
