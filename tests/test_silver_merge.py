"""Stored silver brought up to date: the result equals a rebuild, and only changed months are written."""

import os
import re

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, tables_dir
from orderlake.plans import silver_merge
from orderlake.plans.silver import SILVER_COLUMNS, build_silver
from orderlake.plans.silver_merge import MONTH, merge_silver, read_merged_silver
from orderlake.sources.tables import load_source_tables


@pytest.fixture(scope="module")
def tables(spark):
    return load_source_tables(spark, tables_dir("sf0.001"))


def files_by_month(path):
    return {name: sorted(os.listdir(os.path.join(path, name))) for name in os.listdir(path) if name.startswith(MONTH)}


def assert_current(spark, path, tables):
    assert_same_rows(read_merged_silver(spark, path).select(*SILVER_COLUMNS).toPandas(), build_silver(tables).toPandas())


def replaced(df, key, value, **changes):
    return df.withColumns({name: F.when(F.col(key) == value, F.lit(new)).otherwise(F.col(name)).cast(df.schema[name].dataType) for name, new in changes.items()})


@pytest.fixture(scope="module")
def small():
    """Made-up orders in two months, and one without a purchase time."""
    return {
        "orders": [("o1", "c1", "delivered", "2023-01-05 10:00:00", None, None, "2023-01-09 10:00:00", None), ("o2", "c2", "shipped", "2023-02-05", None, None, None, None), ("o3", "c1", None, "nope", None, None, None, None)],
        "customers": [("c1", "u1", "01000", "Town", "AA"), ("c2", "u2", "02000", None, "BB")],
        "payments": [("o1", 1, "card", 1, 5.0), ("o1", 2, "voucher", 1, 7.0), ("o2", 1, "card", 1, 9.0)],
        "order_lines": [("o1", 1, "p1", "s1", None, 5.0, 1.0), ("o1", 2, "p1", "s1", None, 5.0, 1.0), ("o2", 1, None, "s1", None, 9.0, 1.0)],
        "products": [("p1", "toys", 1, 1, 1, 1, 1, 1, 1)],
        "sellers": [("s1", "03000", "Town", "AA")],
        "translations": [("t1", "toys", "Toys")],
    }


def test_merge_equals_a_rebuild_and_leaves_other_months_alone(spark, scratch, tables):
    path = os.path.join(scratch, "orders")
    merge_silver(tables, path)
    assert_current(spark, path, tables)
    before = files_by_month(path)
    assert merge_silver(tables, path) == 0 and files_by_month(path) == before

    one = tables.orders.where("order_purchase_timestamp LIKE '2022-03%' AND order_status = 'delivered'").first().order_id
    newer = tables.with_(orders=replaced(tables.orders, "order_id", one, order_status="returned"))
    assert merge_silver(newer, path) == 1
    assert_current(spark, path, newer)
    after = files_by_month(path)
    assert {month for month in before if before[month] != after[month]} == {f"{MONTH}=2022-03"}


def test_finding_changed_orders_shuffles_hashes_only(spark, scratch, tables):
    merge_silver(tables, f"{scratch}/orders")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = silver_merge.changed_keys(read_merged_silver(spark, f"{scratch}/orders"), tables)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    dealt_by = set(re.findall(r"hashpartitioning\((\w+)#", plan))
    # Only the products, a small table, are shuffled as they are, to find their translations.
    assert dealt_by == {"order_key", "customer_key", "seller_key", "product_key", "product_category_name"}
