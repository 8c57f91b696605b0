"""Balances of items with repeated rows, and how the rows are joined for them."""

from decimal import Decimal

import pytest

from docsync.operators import balances

LINES = "company string, line_id long, internal_type string, internal_no string, line_no int, " \
        "item_code string, warehouse_code string, direction string, qty decimal(22,7)"
MOVES = "company string, lot_move_id long, internal_type string, internal_no string, line_no int, " \
        "item_code string, warehouse_code string, lot_no string, qty decimal(22,7)"


@pytest.fixture
def large_tables(spark):
    """No table counts as small enough to be sent to every task."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_balances_count_repeats_once_and_sort_no_table(spark, large_tables):
    """Line 1 and its move are there twice; lines 2 and 3 share a key, so their move counts for each;
    line 4 is being copied, and line 5 has an item that is not concerned."""
    n = Decimal
    line = lambda i, no, item, direction, qty: ("A", i, "RE", no, 1, item, "01", direction, n(qty))
    move = lambda i, no, item, qty: ("A", i, "RE", no, 1, item, "01", "L", n(qty))
    lines = spark.createDataFrame([
        line(1, "1", "I", "E", 5), line(1, "1", "I", "E", 5), line(2, "2", "I", "S", 1), line(3, "2", "I", "E", 3),
        line(5, "5", "J", "E", 9)], LINES)
    moves = spark.createDataFrame([
        move(1, "1", "I", 5), move(1, "1", "I", 5), move(2, "2", "I", 1), move(5, "5", "J", 9)], MOVES)
    new_lines = spark.createDataFrame([line(6, "4", "I", "S", 2)], LINES)
    new_moves = spark.createDataFrame([move(6, "4", "I", 2)], MOVES)
    items = spark.createDataFrame([("I ",)], "item_code string")
    stock = balances.recompute_stock_balances(lines, new_lines, items)
    lots = balances.recompute_lot_balances(moves, new_moves, lines, new_lines, items)
    assert [tuple(r) for r in stock.collect()] == [("I", "01", n(5))]
    assert [tuple(r) for r in lots.collect()] == [("I", "01", "L", n(3))]
    for df in (stock, lots):
        assert "SortMergeJoin" not in df._jdf.queryExecution().executedPlan().toString()
