"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns a DataFrame; ``run``
writes each result as Parquet under the session's checkpoint folder and reads it again.
All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.llm import contamination, divergence, packing, personal_data, simhash
from docsync.llm.jobs import documents, tokenizer
from docsync.llm.stages import stored


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that do not read like the rest of their language."""
    measured = stored(divergence.measure(docs, divergence.common_words(docs), name="__quality"), "measures")
    return divergence.judge(measured, name="__quality").filter("__quality.kept").select(*docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key from id and text, as ids may be missing or stand for several texts."""
    return docs.withColumn("__key", F.xxhash64("doc_id", "text"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves one document, that with the smallest id, of each near-duplicate group."""
    keyed = _keyed(docs)
    groups = simhash.near_duplicates(keyed, 4, 4, id_col="__key").groupBy("__key").agg(F.first("component_id").alias("group"))
    ids = keyed.groupBy("__key").agg(F.min("doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", F.col("__key").alias("__leader")))
    leaders = groups.join(ids, "__key").groupBy("group").agg(first.alias("first"))
    leaders = stored(leaders.select("first.__leader"), "leaders")
    # There are nearly as many leaders as documents, so the texts move to them at any size. Of rows
    # that repeat both id and text, which are then neighbours, any one stays.
    kept = keyed.join(leaders.hint("merge"), F.col("__key") == F.col("__leader"), "left_semi")
    return kept.dropDuplicates(["__key"]).drop("__key")


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold passages of benchmark items."""
    keyed = _keyed(docs)
    found = contamination.contaminated(keyed, spark.read.parquet(f"{folder}/benchmark.parquet"), id_col="__key")
    found = stored(found.select("__key").distinct(), "contaminated")
    return keyed.join(found, "__key", "left_anti").select(*docs.columns)


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    masked = personal_data.redact(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents' tokens into training sequences of at most 2,048."""
    return packing.sequences(packing.pack_documents(docs, tokenizer(), 2048))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("personal data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
