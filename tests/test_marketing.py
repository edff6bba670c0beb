"""Baskets, exact ranks, complaint words, quarantine, the star schema and forecasts on small rows."""

import os
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import tables_dir
from orderlake.functions.words import words_of
from orderlake.operators.ranks import with_scores
from orderlake.plans import quarantine, star
from orderlake.plans.baskets import products_bought_together
from orderlake.plans.complaints import review_complaint_words
from orderlake.plans.forecast import delivery_days_forecast
from orderlake.sources.tables import  load_source_tables, read_table


@pytest.mark.parametrize("large", [1_000, 10])
def test_pairs_of_large_baskets_are_complete(spark, large):
    random = np.random.default_rng(1)
    baskets = {"big": range(60), **{f"o{i}": set(random.integers(0, 60, 4).tolist()) for i in range(40)}}
    rows = [(order, f"p{p:02}") for order, products in baskets.items() for p in products] * 2 + [("big", None), (None, "p01")]
    got = products_bought_together(spark.createDataFrame(rows, "order_id string, product_id string"), large, 7).collect()
    held = {f"p{p:02}": {order for order, products in baskets.items() if p in products} for p in range(60)}
    want = {}
    for a, b in combinations(sorted(held), 2):
        together = len(held[a] & held[b])
        want[a, b] = (together, len(held[a]), len(held[b]), pytest.approx(together * len(baskets) / len(held[a]) / len(held[b])))
    assert {(r.product_a, r.product_b): tuple(r)[2:] for r in got} == want and len(got) == len(want)


def test_scores_equal_ranks_over_all_rows(spark):
    random = np.random.default_rng(2)
    rows = [(i, int(random.integers(0, 3)), float(random.integers(0, 900)) / 100) for i in range(997)]
    df = spark.createDataFrame(rows, "id long, few long, many double")
    got = {r.id: (r.f, r.m) for r in with_scores(df, {"few": "f", "many": "m"}).collect()}
    score = lambda value, values: 1 + 5 * sum(v < value for v in values) // len(values)
    few, many = [r[1] for r in rows], [r[2] for r in rows]
    assert got == {i: (score(a, few), score(b, many)) for i, a, b in rows}


def test_words_ignore_case_and_encoding_of_accents(spark):
    text = "Péssimo, PÉSSIMO e pessimo!\r\ńsolto 5x\U0001f600y ü̈"
    got = spark.createDataFrame([(text,), (None,), ("",)], "t string").select(words_of("t").alias("w")).collect()
    assert [r.w for r in got] == [["péssimo", "péssimo", "e", "pessimo", "solto", "5x", "y", "ü̈"], None, []]


def test_quarantine_keeps_every_row_on_one_side(spark, scratch):
    tables = {name: read_table(spark, tables_dir("odd"), name) for name in quarantine.CHECKS}
    report = quarantine.quarantine_sources(tables, scratch).collect()
    assert {r.finding for r in report if r.table_name == "order_lines"} == {"accepted", "quarantined", "copy", "unknown_order"}
    for name, df in tables.items():
        good, bad = quarantine.accepted_rows(spark, scratch, name), quarantine.quarantined_rows(spark, scratch, name)
        assert good.columns == df.columns == bad.columns[:-1]
        back = good.unionAll(bad.drop("faults"))
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
        assert good.count() == good.distinct().count()


def test_every_id_of_the_sales_lines_has_one_row(spark, scratch):
    tables = load_source_tables(spark, tables_dir("odd"))
    for run in ("first", "second"):
        lines = star.publish_star(tables, os.path.join(scratch, run))
        keys = {"sales_customers": "customer_id", "sales_products": "product_id", "sales_sellers": "seller_id", "sales_days": "purchase_date"}
        for table, key in keys.items():
            dimension = spark.table(f"gold.{table}")
            named = lines.where(f"{key} IS NOT NULL")
            assert named.count() == named.join(dimension, key).count() > 0
            assert dimension.groupBy(key).count().where("count > 1").count() == 0
        assert lines.count() == lines.select("order_id", "order_item_id").distinct().count()


def test_a_forecast_needs_no_later_knowledge(spark):
    tables, points = load_source_tables(spark, tables_dir("sf0.01")), read_table(spark, tables_dir("sf0.01"), "zip_geo")
    cutoff = datetime(2023, 10, 1)
    first = {r.order_id: r for r in delivery_days_forecast(tables, points, cutoff).collect()}
    later = F.col("order_purchase_timestamp") >= "2023-10-01"
    delivered = F.when(later & F.col("order_delivered_customer_date").rlike("^2"), "2024-06-01").otherwise(F.col("order_delivered_customer_date"))
    changed = tables.with_(orders=tables.orders.withColumn("order_delivered_customer_date", delivered))
    again = {r.order_id: r for r in delivery_days_forecast(changed, points, cutoff).collect()}
    assert len(first) > 300 and all(r.predicted_days is not None for r in first.values())
    assert {i: r.predicted_days for i, r in first.items()} == {i: again[i].predicted_days for i in first}
    assert any(r.actual_days != again[i].actual_days for i, r in first.items())
