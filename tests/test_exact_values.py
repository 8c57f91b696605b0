"""Values that must come through whole: large prices, stock without a lot, wall-clock days."""

import datetime as dt
from decimal import Decimal

from docsync.functions.components import connected_components
from docsync.operators.analytics import order_backlog_by_customer
from docsync.operators.balances import apply_balances


def test_backlog_value_is_exact_for_very_large_prices(spark):
    key = "company string, order_book int, order_no string, order_line_no int"
    open_lines = spark.createDataFrame([("B", 105, "1", 1, Decimal("3.0000001"))], f"{key}, outstanding decimal(22,7)")
    lines = spark.createDataFrame([("B", 105, "1", 1, Decimal("1000000000000.1234567"), 7)],
                                  f"{key}, unit_price decimal(22,7), order_line_id long")
    orders = spark.createDataFrame([("B", 105, "1", 9, "C1")],
                                   "company string, order_book int, order_no string, order_id long, customer_code string")
    want = (Decimal("3.0000001") * Decimal("1000000000000.1234567")).quantize(Decimal("1e-7"))
    assert order_backlog_by_customer(open_lines, lines, orders).first()["value"] == want


def test_stock_without_a_lot_is_updated(spark):
    schema = "item_code string, lot_no string, qty decimal(22,7)"
    stored = spark.createDataFrame([("A", None, Decimal(0)), ("A", "L1", Decimal(0))], schema)
    computed = spark.createDataFrame([("A", None, Decimal(5))], schema)
    got = {(r.lot_no, int(r.qty), r.updated) for r in apply_balances(stored, computed, ["item_code", "lot_no"]).collect()}
    assert got == {(None, 5, True), ("L1", 0, False)}


def test_days_between_wall_clock_times_ignore_summer_time(spark):
    from pyspark.sql import functions as F

    rows = spark.createDataFrame([(dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 20, 0, 30))], "a timestamp_ntz, b timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows.select(F.date_part(F.lit("DAY"), F.col("b") - F.col("a"))).first()[0] == 50
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
