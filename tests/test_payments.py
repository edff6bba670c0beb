"""Settling orders, dividing payments, running totals and the payments copy on small made-up rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.operators import running
from orderlake.operators.running import running_total
from orderlake.plans.payments import payment_split_by_line
from orderlake.streaming.payment_changes import CHANGES, apply_changes, read_payments_copy, start_payment_changes


def test_running_totals_over_long_keys(spark, monkeypatch):
    monkeypatch.setattr(running, "STRETCH_BITS", 3)
    random = np.random.default_rng(1)
    rows = [(key, int(i), int(random.integers(-5, 9))) for key in ("a", "b", None) for i in random.choice(200, 90, replace=False) - 50]
    got = running_total(spark.createDataFrame(rows, "k string, i long, v long"), "k", "i", "v", "total").collect()
    assert {(r.k, r.i): r.total for r in got} == {(k, i): sum(v for q, j, v in rows if q == k and j <= i) for k, i, _ in rows} and len(got) == len(rows)


def payment(order, value, change, version):
    return (order, 1, None if change == "delete" else "card", None if change == "delete" else 1, value, change, version)


def values(df):
    return {r.order_id: r.payment_value for r in df.collect()}


def test_the_greatest_version_wins_in_any_order(spark, scratch):
    log = [
        payment("a", 1.0, "insert", 1), payment("a", 2.0, "update", 2), payment("b", 1.0, "insert", 1), payment("b", None, "delete", 2),
        payment("c", 1.0, "insert", 1), payment("c", None, "delete", 2), payment("c", 3.0, "insert", 3),
    ]
    folders = [os.path.join(scratch, name) for name in ("log", "copy", "checkpoint")]
    for part in (log[3:4] + log[6:], log[1:2] + log[:1] * 2, log[::-1]):
        spark.createDataFrame(part, CHANGES).write.mode("append").parquet(folders[0])
        start_payment_changes(spark, *folders, buckets=3).awaitTermination()
        assert "b" not in values(read_payments_copy(spark, folders[1]))
    assert values(read_payments_copy(spark, folders[1])) == {"a": 2.0, "c": 3.0}


def test_a_stopped_batch_leaves_the_copy_as_it_was(spark, scratch):
    batches = [[payment("a", 1.0, "insert", 1), payment("b", 1.0, "insert", 1)], [payment("a", 2.0, "update", 2), payment("b", None, "delete", 2)]]
    frames = [spark.createDataFrame(rows, CHANGES) for rows in batches]
    apply_changes(frames[0], scratch, 0, 2)
    # Rows of the second batch are there, but not yet the list that names them.
    apply_changes(frames[1], os.path.join(scratch, "other"), 1, 2)
    frames[1].withColumn("bucket", F.lit(0)).write.partitionBy("bucket").parquet(os.path.join(scratch, f"rows-{1:012d}"))
    assert values(read_payments_copy(spark, scratch)) == {"a": 1.0, "b": 1.0}
    for _ in range(2):
        apply_changes(frames[1], scratch, 1, 2)
        assert values(read_payments_copy(spark, scratch)) == {"a": 2.0}
