"""Join operators on small hand-built rows, including hot keys spread over cells."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.operators.joins import add_salt, fanout_left_join, hot_keys

ORDERS = "order_id string, note string"
PAYS = "order_id string, pay int"
LINES = "order_id string, line int"


def _plain(left, pays, lines):
    return left.join(pays, "order_id", "left").join(lines, "order_id", "left")


def _sorted(df):
    rows = [tuple(r) for r in df.select("order_id", "note", "pay", "line").collect()]
    return sorted(rows, key=lambda row: tuple((v is None, str(v)) for v in row))


def test_fanout_and_childless_order(spark):
    left = spark.createDataFrame([("a", "x"), ("b", "y"), (None, "z")], ORDERS)
    pays = spark.createDataFrame([("a", 1), ("a", 2), (None, 9)], PAYS)
    lines = spark.createDataFrame([("a", 10), ("a", 11), ("a", 12), (None, 99)], LINES)
    rows = _sorted(fanout_left_join(left, [pays, lines], "order_id"))
    assert len([r for r in rows if r[0] == "a"]) == 6
    assert ("b", "y", None, None) in rows
    assert (None, "z", None, None) in rows
    assert len(rows) == 8


def _random_tables(spark, seed, hot_orders):
    rnd = random.Random(seed)
    orders, pays, lines = [], [], []
    for i in range(12):
        oid = f"o{i}"
        for copy in range(rnd.choice([1, 1, 2])):
            orders.append((oid, f"n{i}"))
        many = oid in hot_orders
        pays += [(oid, p) for p in range(rnd.randint(0, 2) + (25 if many and i % 2 else 0))]
        lines += [(oid, l) for l in range(rnd.randint(0, 3) + (30 if many else 0))]
    orders.append((None, "null-key"))
    pays += [("ghost", 1), (None, 5)]
    lines += [("ghost", 1)]
    return (
        spark.createDataFrame(orders, ORDERS),
        spark.createDataFrame(pays, PAYS),
        spark.createDataFrame(lines, LINES),
    )


def _spread(left, pays, lines, min_rows, group_rows):
    hot = hot_keys([(pays, 1.0), (lines, 1.0)], "order_id", min_rows, group_rows)
    return fanout_left_join(left, [add_salt(pays, 7), add_salt(lines, 8)], "order_id", hot)


@pytest.mark.parametrize("group_rows", [4, 15])
def test_spread_hot_keys_give_the_plain_join(spark, group_rows):
    left, pays, lines = _random_tables(spark, 3, {"o1", "o2", "o3"})
    assert hot_keys([(pays, 1.0), (lines, 1.0)], "order_id", 20, group_rows).count() == 3
    assert _sorted(_spread(left, pays, lines, 20, group_rows)) == _sorted(_plain(left, pays, lines))


@settings(max_examples=8, deadline=None)
@given(seed=st.integers(0, 10_000), min_rows=st.integers(0, 30), group_rows=st.integers(1, 12))
def test_spreading_never_changes_rows(spark, seed, min_rows, group_rows):
    left, pays, lines = _random_tables(spark, seed, {"o1", "o4"})
    assert _sorted(_spread(left, pays, lines, min_rows, group_rows)) == _sorted(_plain(left, pays, lines))


def test_any_number_of_hot_keys_is_found(spark):
    pays = spark.range(20_000).selectExpr("concat('o', id % 2000) order_id", "cast(id as int) pay")
    assert hot_keys([(pays, 1.0)], "order_id", 5, 5).count() == 2000


def test_hot_keys_scale_up_samples(spark):
    pays = spark.createDataFrame([("o1", i) for i in range(40)] + [("o2", 1), (None, 1)], PAYS)
    # The side is taken to hold a tenth of the rows: 40 sampled rows stand for 400.
    assert [tuple(r) for r in hot_keys([(pays, 0.1)], "order_id", 300, 100).collect()] == [("o1", 4)]
