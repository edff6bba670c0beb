"""Streaming silver and the landing copy, each stopped and restarted part way."""

import os

from pyspark.sql import functions as F

from compare import assert_same_rows, duck_connection, plan_text, tables_dir
from orderlake.plans.silver_sql import SILVER_ORDERS_SQL
from orderlake.sources.tables import load_source_tables, read_table
from orderlake.streaming.silver_stream import narrow_sides, read_stream_output, start_silver_stream

TABLES = ["shop_orders", "shoppers", "order_payments", "order_lines", "catalog_products", "merchants", "category_names"]


def _parts(df, key, n):
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(n))
    return [df.where(bucket == i) for i in range(n)]


def test_silver_stream_survives_a_restart(spark, scratch):
    sources = tables_dir("sf0.001")
    static = load_source_tables(spark, sources)
    landing, output, checkpoint = (os.path.join(scratch, x) for x in ("landing", "silver", "checkpoint"))
    parts = _parts(read_table(spark, sources, "shop_orders"), "order_id", 4)
    for phase in (parts[:2], parts[2:]):
        for part in phase:
            part.write.mode("append").parquet(landing)
        start_silver_stream(
            spark, static, landing, output, checkpoint, max_files_per_trigger=1, prepared_dir=os.path.join(scratch, "static")
        ).awaitTermination()
    # A restart with nothing new to read adds nothing.
    start_silver_stream(spark, static, landing, output, checkpoint).awaitTermination()
    con = duck_connection(sources, TABLES)
    assert_same_rows(read_stream_output(spark, output).toPandas(), con.sql(SILVER_ORDERS_SQL).df())


def test_batch_narrowing_keeps_only_the_batch_orders(spark):
    from orderlake.plans.silver import JoinOptions, prepare_sides

    sources = tables_dir("sf0.001")
    static = load_source_tables(spark, sources)
    sides = prepare_sides(static, opts=JoinOptions(detect_hot_keys=False))
    batch = read_table(spark, sources, "shop_orders").limit(7)
    ids = {r.order_id for r in batch.collect()}
    narrowed = narrow_sides(sides, batch)
    assert {r.order_id for r in narrowed.rights[1].select("order_id").collect()} <= ids
    assert "LeftSemi" in plan_text(narrowed.rights[0], mode="simple")


def test_small_batch_does_not_shuffle_all_customers(spark):
    from orderlake.plans.silver import JoinOptions, prepare_sides

    sources = tables_dir("sf0.01")
    sides = prepare_sides(load_source_tables(spark, sources), opts=JoinOptions(detect_hot_keys=False))
    batch = read_table(spark, sources, "shop_orders").limit(7).persist()
    # A threshold between the sizes of the batch and of the customers table.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        batch.count()
        plan = plan_text(narrow_sides(sides, batch).customers, mode="simple")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        batch.unpersist()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
