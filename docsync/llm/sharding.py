"""Sharding along a Hilbert curve through the documents' metadata.

Several metadata columns are quantised to a few bits each and read as a point on a grid. A
Hilbert curve visits the grid so that neighbours on the curve are neighbours in every
dimension; documents sorted by their place on it and cut into runs therefore give shards
(and row groups) with narrow ranges in all dimensions at once, which readers can skip.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docsync.functions.sequence import number_rows
from docsync.llm.stages import stored


def hilbert_index(point: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a point with ``bits`` bits in each coordinate.

    The well-known transform of coordinates to transposed index bits (Skilling, 2004), as
    integer column expressions.
    """
    x = [F.shiftleft(c.cast("long"), 0) for c in point]
    n = len(x)
    state = F.struct(*[c.alias(f"x{i}") for i, c in enumerate(x)])

    def step(s: Column, q: Column) -> Column:
        """Undoes the excess rotation of one bit level."""
        v, low = [s[f"x{i}"] for i in range(n)], q - 1
        for i in range(n):
            is_set = v[i].bitwiseAND(q) != 0
            swap = v[0].bitwiseXOR(v[i]).bitwiseAND(low)
            first = F.when(is_set, v[0].bitwiseXOR(low)).otherwise(v[0].bitwiseXOR(swap))
            if i:
                v[i] = F.when(is_set, v[i]).otherwise(v[i].bitwiseXOR(swap))
            else:
                first = F.when(is_set, v[0].bitwiseXOR(low)).otherwise(v[0])
            v[0] = first
        return F.struct(*[c.cast("long").alias(f"x{i}") for i, c in enumerate(v)])

    levels = F.array(*[F.lit(1 << b).cast("long") for b in range(bits - 1, 0, -1)])

    def gray(s: Column) -> Column:
        v = [s[f"x{i}"] for i in range(n)]
        v = [reduce(lambda a, b: a.bitwiseXOR(b), v[:i + 1]) for i in range(n)]
        turn = reduce(lambda a, b: a.bitwiseXOR(b), [
            F.when(v[-1].bitwiseAND(F.lit(1 << b)) != 0, F.lit((1 << b) - 1)).otherwise(F.lit(0))
            for b in range(1, bits)])
        v = [c.bitwiseXOR(turn) for c in v]
        return reduce(lambda a, b: a + b, [
            F.shiftleft(F.shiftright(v[i], b).bitwiseAND(F.lit(1)), b * n + n - 1 - i)
            for b in range(bits) for i in range(n)])

    return F.aggregate(levels, state, step, gray)


def ordered_cells(docs: DataFrame, column: str, cells: int) -> Column:
    """The cell, from 0 to ``cells`` - 1, of each value of ``column``; null counts as 0.

    Cells rise with the values and hold equally many distinct ones, so neighbouring cells hold
    neighbouring values and the smallest and greatest value of a file tell what it may contain.
    Only the values at which cells start, fewer than ``cells``, reach the driver.
    """
    values = docs.select(F.col(column).alias("value")).filter(F.col("value").isNotNull()).distinct()
    numbered = number_rows(values, ["value"])
    total = max(numbered.count(), 1)
    own, before = (F.floor((F.col("seq") - back) * cells / total) for back in (1, 2))
    starts = numbered.filter((F.col("seq") > 1) & (own != before)).select("value", own.alias("cell"))
    found = F.when(F.col(column).isNull(), 0)
    for start in starts.orderBy(F.desc("value")).collect():
        found = found.when(F.col(column) >= F.lit(start["value"]), start["cell"])
    return found.otherwise(0)


def stored_size(text: Column) -> Column:
    """UTF-8 bytes of the text, none for null, plus 8."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def checksum(text: Column) -> Column:
    """CRC-32 of the text; null counts as empty."""
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def curve_shards(docs: DataFrame, shards: int, dimensions: dict[str, Column], bits: int = 5,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assigns every row to a shard, with near equal bytes (``stored_size``) in each.

    Returns all columns of ``docs``, shard and slot (place in the shard, gapless from 0); columns
    of ``docs`` with these two names are replaced.
    ``dimensions`` are integer columns that lie between 0 and 2**bits - 1; null counts as 0.
    Rows with the same place on the curve are ordered by size, text and id, so equal texts
    with equal metadata stay together, and which of several fully equal rows gets which slot
    makes no difference.
    """
    rows = docs.select(
        F.struct(*[c for c in docs.columns if c.lower() not in ("shard", "slot")]).alias("doc"), F.col(id_col).cast("long").alias("id"), stored_size(F.col(text_col)).alias("size"),
        checksum(F.col(text_col)).alias("crc"),
        hilbert_index([F.coalesce(c, F.lit(0)) for c in dimensions.values()], bits).alias("place"))
    order = ["place", "size", "crc", "id"]
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The documents move once. Their numbers rise along the curve, by one within each part.
    ranged = rows.repartitionByRange(n, *order).sortWithinPartitions(*order).select(
        "doc", "size", F.monotonically_increasing_id().alias("row"))
    ranged = stored(ranged, "curve").withColumn("part", F.shiftright("row", 33))
    sizes = ranged.select("part", "row", "size")
    up_to = Window.orderBy("part")
    totals = sizes.groupBy("part").agg(F.sum("size").alias("bytes")).select(
        "part", (F.sum("bytes").over(up_to) - F.col("bytes")).alias("bytes_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"))
    within = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = sizes.withColumn("through", F.sum("size").over(within)).join(totals, "part")
    # A row belongs to the shard in which its middle byte falls.
    middle = F.col("bytes_before") + F.col("through") - F.col("size") / 2
    placed = placed.withColumn("shard", F.least(F.floor(middle * shards / F.col("all_bytes")), F.lit(shards - 1)).cast("int"))
    # Each shard is a run of rows in each of its parts: a small table, whatever the number of rows.
    runs = placed.groupBy("shard", "part").agg(F.min("row").alias("first"), F.max("row").alias("last"))
    length = F.col("last") - F.col("first") + 1
    runs = runs.withColumn("before", F.sum(length).over(Window.partitionBy("shard").orderBy("part")) - length)
    inside = (ranged["part"] == runs["part"]) & ranged["row"].between(runs["first"], runs["last"])
    return ranged.join(F.broadcast(runs), inside).select(
        "doc.*", "shard", (F.col("before") + F.col("row") - F.col("first")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes the rows of ``curve_shards`` as Parquet, with a folder for each shard and the rows
    of each file in the order of the curve, so readers can skip files and row groups."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows that ``write_shards`` wrote; ``schema`` is that of the rows it was given."""
    return spark.read.schema(schema).parquet(path)
