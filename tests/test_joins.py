"""Filters that go before joins."""

from pyspark.sql import functions as F

from docsync.functions.joins import likely_in


def test_rows_without_a_key_are_dropped_before_the_join(spark):
    """Of 100,000 rows all 1,000 that have a key stay, one without a type among them, and hardly any other."""
    rows = spark.range(100_000).select(
        F.when(F.col("id") > 0, F.lit("RE")).alias("type"), F.lpad(F.col("id").cast("string"), 8, "0").alias("no"))
    keys = rows.filter(F.col("no") < "00001000").select(F.col("type").alias("k_type"), F.col("no").alias("k_no"))
    left = likely_in(rows, [F.col("type"), F.col("no")], keys, [F.col("k_type"), F.col("k_no")])
    assert left.columns == rows.columns
    found = [r.no for r in left.collect()]
    assert len(set(found)) == len(found) and {f"{i:08d}" for i in range(1000)} <= set(found)
    assert len(found) < 1200


def test_no_key_leaves_no_row(spark):
    rows = spark.createDataFrame([("a",), (None,)], "no string")
    assert likely_in(rows, [F.col("no")], rows.filter("false"), [F.col("no")]).isEmpty()
