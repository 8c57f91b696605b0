"""Runs over all tables, balances after several runs, and what follows lots, serials and customers."""

import datetime as dt
import tempfile

import pytest
from docsync.operators import balances


def test_balances_take_the_value_of_their_key_even_if_null(spark):
    stored = spark.createDataFrame(
        [(1, "a", "w", None, 5), (2, "a", "w", "l", 5), (3, "b", "w", None, 5)],
        "balance_id long, item_code string, warehouse_code string, lot_no string, qty int")
    new = spark.createDataFrame([("a", "w", None, 7), ("a", "w", "l", None), ("c", "w", None, 1)],
                                "item_code string, warehouse_code string, lot_no string, qty int")
    got = balances.apply_balances(stored, new, balances.LOT_KEY).orderBy("balance_id").collect()
    assert [(r.qty, r.updated) for r in got] == [(7, True), (None, True), (5, False)]
