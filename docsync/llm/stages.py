"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from docsync.session import fresh_work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the session's checkpoint folder, and read again.

    What follows reads the written rows, so costly steps run once and a lost executor can
    neither repeat them nor change what later steps see.
    """
    path = fresh_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
