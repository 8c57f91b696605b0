"""The corpus jobs: each takes (spark, folder) and works on all rows of the folder's tables.

Tokenizer files are looked up in the folder that the environment variable TOKENIZER_DIR
names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.llm import (
    contamination,
    divergence,
    id_files,
    packing,
    personal_data as personal,
    repeated_bytes,
    repeated_words,
    sharding,
    simhash,
    source_divergence,
    token_counts,
    vector_codes,
    weighted_samples,
)
from docsync.llm.stages import stored
from docsync.session import fresh_work_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer(name: str = "byte_bpe_50k.json") -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of a document lies in training sequences of at most 2,048 tokens."""
    return packing.pack_documents(documents(spark, folder), tokenizer(), 2048).drop("ids")


def curve_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents to 24 shards of near equal size, close in language, source and
    length, and lists what the shards hold."""
    docs, cells = documents(spark, folder), 32
    dimensions = {
        "lang": sharding.ordered_cells(docs, "lang", cells),
        "source": sharding.ordered_cells(docs, "source", cells),
        "length": F.least(F.floor(2 * F.log2(1 + F.octet_length("text"))), F.lit(cells - 1)),
    }
    sharded, path = sharding.curve_shards(docs, 24, dimensions), fresh_work_dir(spark, "shards")
    sharding.write_shards(sharded, path)
    return sharding.read_shards(spark, path, sharded.schema).select(
        "doc_id", sharding.stored_size(F.col("text")).alias("size"),
        sharding.checksum(F.col("text")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it is over a context of 1,024 tokens."""
    return token_counts.count_tokens(documents(spark, folder), tokenizer(), 1024)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' token ids to files and lists what the files hold."""
    path = fresh_work_dir(spark, "token-ids")
    id_files.write_ids(documents(spark, folder), path, tokenizer(), end_id=2)
    return id_files.read_ids(spark, path)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: four-word shingles, four bits."""
    return simhash.near_duplicates(documents(spark, folder), 4, 4)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every text and whether it reads like the rest of its language."""
    docs = documents(spark, folder)
    measured = stored(divergence.measure(docs, divergence.common_words(docs)).select("doc_id", "lang", "quality"), "measures")
    return divergence.judge(measured).select(
        "doc_id", *[f"quality.{c}" for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
            "class_distance", "word_distance")])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items, also with single words changed."""
    return contamination.contaminated(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def repeated_byte_spans(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every text without byte strings of 200 that occur elsewhere too."""
    return repeated_bytes.remove_repeats(documents(spark, folder), 200).drop("kept")


def repeated_word_windows(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every text without windows of 35 words that occur elsewhere too."""
    return repeated_words.remove_repeats(documents(spark, folder), 35).drop("kept_text")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every text has e-mail and IP addresses, card and phone numbers, or credentials."""
    return personal.list_spans(documents(spark, folder))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source of a language is from every other one, and which terms set it apart."""
    return source_divergence.audit_sources(documents(spark, folder))


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every text, and how alike it is to that of an edited and of the next text."""
    return weighted_samples.fingerprint(documents(spark, folder))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as eight codes of one byte, with the error that this makes."""
    return vector_codes.compress(spark.read.parquet(f"{folder}/embeddings.parquet"))
