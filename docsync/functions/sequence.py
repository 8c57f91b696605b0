"""Gap-free numbering that scales past one task per group.

``row_number()`` over a window partitioned by a group puts the whole group on one task;
with a counter per document type, one type can hold a large share of all rows. Instead
the rows are range-partitioned on (group, order) so that any group can span many tasks,
each row takes its position inside its partition, and a small table of per-partition
counts turns positions into numbers. The positions are materialised once with a reliable
checkpoint, so that the counts and the rows always see the same partitioning, and the
numbers cannot shift if a stage is recomputed after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsync.session import checkpoint_dir


def number_rows(df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = (),
                name: str = "seq", partitions: int | None = None) -> DataFrame:
    """Adds ``name``: 1, 2, 3, ... within each group, in ascending ``order_cols`` order.

    ``order_cols`` must make the order total within a group. The result is materialised, by
    default in as few partitions as its size needs, since every later reader starts a task for each.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    sort_cols = [*group_cols, *order_cols]
    # Range partitioning samples its input in a job of its own; keeping the input cached
    # lets the sample and the checkpoint share one computation of the upstream plan. A
    # lost cached block is recomputed, which cannot move rows: the bounds are fixed once
    # sampled and the order within a partition is total.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = (
        source.repartitionByRange(*([partitions] if partitions else []), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    source.unpersist()
    counts = ranged.groupBy("__part", *group_cols).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__first")
    )
    w = Window.partitionBy(*group_cols).orderBy("__part") if group_cols else Window.orderBy("__part")
    offsets = counts.withColumn("__before", F.sum("__n").over(w) - F.col("__n")).select(
        F.col("__part").alias("__o_part"),
        *[F.col(c).alias(f"__o_{c}") for c in group_cols],
        "__before",
        "__first",
    )
    cond = [ranged["__part"] == offsets["__o_part"]] + [
        ranged[c].eqNullSafe(offsets[f"__o_{c}"]) for c in group_cols
    ]
    joined = ranged.join(offsets, reduce(lambda a, b: a & b, cond), "inner")
    return joined.withColumn(
        name, F.col("__before") + F.col("__pos") - F.col("__first") + F.lit(1)
    ).drop("__part", "__pos", "__o_part", *[f"__o_{c}" for c in group_cols], "__before", "__first")


def free_ids(df: DataFrame, existing: DataFrame, id_col: str) -> DataFrame:
    """Gives each row a new ``id_col``, unique and above every id in ``existing``.

    The ids have gaps and no order, so they need neither a shuffle nor a checkpoint. They can
    differ when the rows are computed again: a run writes them once and reads them back.
    """
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()
    return df.withColumn(id_col, top + F.lit(1) + F.monotonically_increasing_id())
