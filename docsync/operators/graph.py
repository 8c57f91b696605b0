"""Connected groups of source documents that share orders.

Documents and orders form a bipartite graph: a document is tied to an order by an
order-document link or by a fulfilment of one of its lines. Documents in one group must
be replicated consistently, since their shared orders are copied once.

Components come from ``connected_components``, whose rounds grow with the logarithm of the
longest chain of shared orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.functions.components import connected_components
from docsync.functions.text import text_key
from docsync.sources.tables import Tables


def _doc_key(doc_type: str = "doc_type", doc_no: str = "doc_no") -> F.Column:
    return F.concat_ws("|", F.col(doc_type), F.col(doc_no))


def document_order_edges(tables: Tables) -> DataFrame:
    """Distinct (document key, order key) edges of the source company."""
    links = tables.source("order_doc_links").select(
        _doc_key().alias("doc"), F.concat_ws("|", F.col("order_book").cast("string"), F.col("order_no")).alias("ord")
    )
    heads = tables.source("stock_docs").select(
        text_key("internal_type").alias("h_type"), text_key("internal_no").alias("h_no"), _doc_key().alias("doc")
    ).distinct()
    ful = tables.source("fulfilments").select(
        text_key("internal_type").alias("f_type"), text_key("internal_no").alias("f_no"),
        F.concat_ws("|", F.col("order_book").cast("string"), F.col("order_no")).alias("ord"),
    ).distinct()
    via_lines = ful.join(heads, (ful["f_type"] == heads["h_type"]) & (ful["f_no"] == heads["h_no"]), "inner").select(
        "doc", "ord"
    )
    return links.unionByName(via_lines).distinct()


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest document key of each document's component, for a (doc, ord) edge table.

    ``nodes`` has one column ``doc``; the result has ``doc`` and ``label``.
    """
    # Documents sort before orders, so a component is named by its smallest document.
    marked = edges.select(F.concat(F.lit("d"), "doc").alias("a"), F.concat(F.lit("o"), "ord").alias("b"))
    groups = connected_components(marked).filter(F.col("node").startswith("d")).select(
        F.expr("substr(node, 2)").alias("__node"), F.expr("substr(component, 2)").alias("__label"))
    docs = nodes.select("doc").distinct()
    return docs.join(groups, docs["doc"] == groups["__node"], "left").select(
        "doc", F.coalesce("__label", "doc").alias("label"))


def document_order_clusters(tables: Tables) -> DataFrame:
    """Each source document on a header with its group's smallest document key and the
    number of documents in the group."""
    edges = document_order_edges(tables)
    header_docs = tables.source("stock_docs").select("doc_type", "doc_no").distinct()
    nodes = header_docs.select(_doc_key().alias("doc")).unionByName(edges.select("doc")).distinct()
    labels = connected_labels(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    out = header_docs.withColumn("doc", _doc_key()).join(labels, "doc").join(sizes, "label")
    return out.select("doc_type", "doc_no", F.col("label").alias("cluster"), "size")
