"""Gap-free numbering with one group holding a third of all rows."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docsync.functions.sequence import number_rows
from docsync.plans.plan import SyncConfig, SyncPlan
from docsync.sources.tables import Tables


@pytest.fixture
def many_partitions(spark):
    """A session set up for large tables."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_few_numbered_rows_are_in_few_partitions(spark, many_partitions):
    """Every reader starts a task for each partition, whatever it holds."""
    numbered = number_rows(spark.range(100).selectExpr("id % 2 as grp", "id as no"), ["no"], ["grp"])
    assert numbered.rdd.getNumPartitions() <= 8
    assert sorted((r.grp, r.no, r.seq) for r in numbered.collect()) == [(g, 2 * k + g, k + 1) for g in (0, 1) for k in range(50)]


def test_kept_decisions_are_in_few_partitions(spark, many_partitions):
    plan = SyncPlan(Tables({}), SyncConfig(dt.datetime(2024, 1, 1), "a@example.test"))
    steps = ["headers", "party_checks", "line_errors", "decisions", "error_report"]
    for k, step in enumerate(steps):
        plan.use_written(step, spark.range(100).groupBy("id").count().selectExpr("id", f"count + {k} as n"))
    plan.keep_decisions()
    for k, step in enumerate(steps[1:], 1):
        rows = getattr(plan, step)
        assert rows.rdd.getNumPartitions() <= 8, step
        assert {(r.id, r.n) for r in rows.collect()} == {(i, k + 1) for i in range(100)}


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=1, max_value=400), st.integers(min_value=0, max_value=5), st.randoms())
def test_numbers_follow_the_order_without_gaps(spark, small, extra_groups, rnd):
    rows = []
    for g in range(extra_groups):
        rows += [(f"G{g}", f"{i:06d}", rnd.randint(0, 3)) for i in range(rnd.randint(0, small))]
    # The hot group holds at least a third of all rows.
    hot = max(small, len(rows) // 2 + 1)
    rows += [("HOT", f"{i:06d}", rnd.randint(0, 3)) for i in range(hot)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "grp string, no string, book int")
    got = number_rows(df, ["no", "book"], ["grp"], partitions=8).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.grp, []).append(((r.no, r.book), r.seq))
    want_groups = {g for g, _, _ in rows}
    assert set(by_group) == want_groups
    for pairs in by_group.values():
        pairs.sort()
        assert [s for _, s in pairs] == list(range(1, len(pairs) + 1))
