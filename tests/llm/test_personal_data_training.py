"""What the trees that choose among spans of personal data learn from."""

from pyspark.sql import functions as F

from docsync.llm.personal_data import CANDIDATES, chosen_candidates


def test_every_known_span_is_learnt_from(spark):
    """Among 30,000 made-up spans, the few personal ones decide, wherever they stand in the order
    of the spans' hashes."""
    order = F.xxhash64("key", "start", "kind")
    spans = spark.range(30_000).select(
        F.col("id").alias("key"), F.lit(5).alias("kind"), F.lit(0).alias("start"), F.lit(9).alias("stop"), F.lit(False).alias("base"))
    last = [r.key for r in spans.orderBy(order.desc()).limit(60).collect()]
    personal = F.col("key").isin(last).cast("int")
    known = spans.withColumn("label", personal).withColumn("features", F.array(personal.cast("double"), F.lit(1.0)))
    unknown = spark.createDataFrame(
        [(-1, 5, 0, 9, False, None, [1.0, 1.0]), (-2, 5, 0, 9, False, None, [0.0, 1.0])], CANDIDATES)
    chosen = {r.key for r in chosen_candidates(known.unionByName(unknown)).collect()}
    assert chosen == {*last, -1}


def test_rare_values_are_told_apart(spark):
    """Of 400,000 made-up spans four are personal, and only their first feature tells so."""
    spans = spark.range(400_000).select(
        F.col("id").alias("key"), F.lit(5).alias("kind"), F.lit(0).alias("start"), F.lit(9).alias("stop"), F.lit(False).alias("base"))
    half = F.pmod(F.xxhash64("key", "start", "kind"), F.lit(2))
    few = [r.key for h in (0, 1) for r in spans.filter(half == h).orderBy("key").limit(2).collect()]
    personal = F.col("key").isin(few).cast("int")
    known = spans.withColumn("label", personal).withColumn("features", F.array(personal.cast("double"), F.lit(1.0)))
    unknown = spark.createDataFrame(
        [(-1, 5, 0, 9, False, None, [1.0, 1.0]), (-2, 5, 0, 9, False, None, [0.0, 1.0])], CANDIDATES)
    assert {r.key for r in chosen_candidates(known.unionByName(unknown)).collect()} == {*few, -1}
