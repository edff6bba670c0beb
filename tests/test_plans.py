"""Physical plans: pushdown, pruning, broadcast of the lookup and no Python evaluation."""

import os
import re

from compare import plan_text, tables_dir
from orderlake import jobs
from orderlake.plans.silver import JoinOptions, build_silver
from orderlake.sources.tables import load_source_tables


def test_status_filter_reaches_the_orders_scan(spark):
    plan = plan_text(jobs.delivered_order_rows(spark, tables_dir("sf0.01")))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(order_status,delivered\)", plan)


def test_counts_read_only_the_key_columns(spark):
    plan = plan_text(jobs.silver_row_count(spark, tables_dir("sf0.01")))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("payment_value" not in s and "price" not in s for s in schemas)
    assert "struct<order_id:string>" in schemas


def test_lookups_are_broadcast_and_no_python_runs(spark):
    silver = build_silver(load_source_tables(spark, tables_dir("sf0.01")), opts=JoinOptions(detect_hot_keys=False))
    plan = plan_text(silver)
    assert plan.count("BroadcastHashJoin") >= 4
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fanout_joins_share_one_partitioning(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        opts = JoinOptions(detect_hot_keys=False)
        plan = plan_text(build_silver(load_source_tables(spark, tables_dir("sf0.01")), opts=opts))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # orders, payments and lines are each shuffled by order_id once; the second order_id
    # join reuses the first one's partitioning instead of shuffling its input again.
    shuffles = re.findall(r"hashpartitioning\(([a-z_]+)#", plan)
    assert shuffles.count("order_id") == 3


def test_silver_with_spread_orders_matches_sql(spark):
    from compare import assert_same_rows, duck_connection
    from orderlake.jobs_sql import SOURCE_TABLES
    from orderlake.plans.silver_sql import SILVER_ORDERS_SQL

    folder = tables_dir("sf0.01")
    # Thresholds low enough that every order with three or more payments or lines is
    # treated as hot and dealt to groups of about two.
    opts = JoinOptions(hot_key_rows=2, group_rows=2, hot_key_sample=1.0)
    silver = build_silver(load_source_tables(spark, folder), opts=opts)
    assert "_cell" in plan_text(silver, mode="simple")
    assert_same_rows(silver.toPandas(), duck_connection(folder, SOURCE_TABLES).sql(SILVER_ORDERS_SQL).df())
