"""Ready-to-run jobs: each takes a session and the folder holding the source tables
(one ``<table>.parquet`` per table) and returns a DataFrame.

Jobs that write (silver, views, gold) put their output in a new folder under the
session's shared folder (``spark.checkpoint.dir``), so runs never overwrite each other,
and return what they wrote, read back.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import session as sess
from orderlake.functions import timestamps as ts
from orderlake.functions.status import is_delivered
from orderlake.operators.columns import drop_repeated_columns
from orderlake.operators.joins import fanout_left_join
from orderlake.plans import baskets, cities, complaints, customers, forecast, gold, insights, lanes, payments, quarantine, reports, retention, star
from orderlake.plans.silver import build_silver, join_orders, prepare_sides
from orderlake.sinks.parquet import overwrite_by_value, overwrite_parquet
from orderlake.sources.parquet import read_by_value, read_parquet_dataset
from orderlake.sources.tables import load_source_tables, read_table

log = logging.getLogger(__name__)


# --- silver -----------------------------------------------------------------------------


@sess.with_settings
def write_silver_from_tables(spark: SparkSession, tables_dir: str, compat: bool = False) -> str:
    """Build silver from the source tables and overwrite it in a new run folder."""
    folder = sess.new_run_dir(spark, "silver-compat" if compat else "silver")
    path = f"{folder}/orders"
    rows = overwrite_parquet(build_silver(load_source_tables(spark, tables_dir), compat=compat), path)
    log.info("silver written to %s: %d rows", path, rows)
    return path


@sess.with_settings
def silver_orders_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the wide silver order table, overwrite it as Parquet, return it read back."""
    return read_parquet_dataset(spark, write_silver_from_tables(spark, tables_dir))


@sess.with_settings
def silver_orders_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver in its legacy layout: no join keys, no delivery days, text timestamps."""
    return read_parquet_dataset(spark, write_silver_from_tables(spark, tables_dir, compat=True))


@sess.with_settings
def silver_orders_partitioned(
    spark: SparkSession, tables_dir: str, partition_by: str = "order_status"
) -> DataFrame:
    """Write silver partitioned by one column, then read the whole dataset back."""
    silver = build_silver(load_source_tables(spark, tables_dir))
    path = f"{sess.new_run_dir(spark, 'silver-partitioned')}/orders"
    overwrite_by_value(silver, path, partition_by)
    return read_by_value(spark, path, silver.schema, partition_by)


@sess.with_settings
def delivered_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered silver rows, built straight from the sources without writing a layer.

    The status filter is pushed by Catalyst below the left joins into the orders scan.
    """
    return build_silver(load_source_tables(spark, tables_dir)).where(is_delivered())


@sess.with_settings
def silver_preview_rows(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Any ``n`` silver rows, for inspection (the limit is the feature)."""
    return build_silver(load_source_tables(spark, tables_dir)).limit(n)


# --- join stages ------------------------------------------------------------------------


def _stage(name: str, upto: str):
    @sess.with_settings
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return join_orders(load_source_tables(spark, tables_dir), upto)

    job.__name__ = job.__qualname__ = name
    job.__doc__ = f"Orders left-joined in source order through the {upto} stage, text timestamps."
    return job


orders_with_customers = _stage("orders_with_customers", "customers")
orders_with_payments = _stage("orders_with_payments", "payments")
orders_with_lines = _stage("orders_with_lines", "lines")
orders_with_products = _stage("orders_with_products", "products")
orders_with_sellers = _stage("orders_with_sellers", "sellers")
orders_with_categories = _stage("orders_with_categories", "translations")


@sess.with_settings
def repeated_columns_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders joined to customers and payments by expression, repeated keys resolved.

    The joins keep both sides' ``customer_id`` and ``order_id``; the clean-up keeps the first
    (order-side) copy of each. Orders with very many payments are spread over tasks.
    """
    tables = load_source_tables(spark, tables_dir)
    sides = prepare_sides(tables, "payments")
    joined = tables.orders.join(tables.customers, tables.orders.customer_id == tables.customers.customer_id, "left")
    payments = sides.rights[0].withColumn("paid_order", F.col("order_id"))
    joined = fanout_left_join(joined, [payments], "order_id", sides.hot).withColumnRenamed("paid_order", "order_id")
    return drop_repeated_columns(joined, keep="first")


# --- order columns ----------------------------------------------------------------------


@sess.with_settings
def order_timestamps_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three order timestamps parsed leniently (bad text becomes NULL)."""
    return ts.parse_order_timestamps(read_table(spark, tables_dir, "shop_orders"))


@sess.with_settings
def order_timestamps_parse_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three order timestamps parsed strictly: a bad value fails the job."""
    orders = read_table(spark, tables_dir, "shop_orders")
    ts.require_order_timestamps(orders)
    return ts.parse_order_timestamps(orders, strict=True)


@sess.with_settings
def order_timestamps_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three order timestamps normalised to text ``yyyy-MM-dd HH:mm:ss``."""
    return ts.format_order_timestamps(read_table(spark, tables_dir, "shop_orders"))


@sess.with_settings
def order_delivery_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed order rows with ``time_taken_to_deliver`` appended."""
    orders = ts.parse_order_timestamps(read_table(spark, tables_dir, "shop_orders"))
    return ts.with_delivery_days(orders)


@sess.with_settings
def delivered_orders_case_insensitive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows whose status is 'delivered' in any letter case (white space counts)."""
    return read_table(spark, tables_dir, "shop_orders").where(is_delivered(ignore_case=True))


# --- serving ----------------------------------------------------------------------------


@sess.with_settings
def gold_delivered_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver, define the views over it and publish its delivered rows as ``gold.finaltable``.

    The external table lives in a new gold base folder; an earlier registration is replaced.
    """
    silver = write_silver_from_tables(spark, tables_dir)
    gold.define_views(spark, silver, schema_location=f"{sess.shared_dir(spark)}/gold.db")
    base = sess.new_run_dir(spark, "gold")
    gold.publish_gold(spark, base, replace=True)
    return spark.table(gold.GOLD_TABLE)


@sess.with_settings
def reporting_star_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish delivered sales as five tables in schema gold, and return the lines."""
    return star.publish_star(load_source_tables(spark, tables_dir), sess.new_run_dir(spark, "sales-star"))


@sess.with_settings
def source_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write sound and faulty rows of four source tables apart, and count both sides."""
    tables = {name: read_table(spark, tables_dir, name) for name in quarantine.CHECKS}
    return quarantine.quarantine_sources(tables, sess.new_run_dir(spark, "quarantine"))


# --- reports ----------------------------------------------------------------------------


@sess.with_settings
def silver_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows (joined rows, not orders), counted from per-order aggregates."""
    return reports.silver_row_count(load_source_tables(spark, tables_dir))


@sess.with_settings
def delivered_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows whose status is exactly 'delivered'."""
    return reports.silver_row_count(load_source_tables(spark, tables_dir), delivered_only=True)


@sess.with_settings
def delivered_order_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered silver rows and the distinct delivered orders behind them."""
    return reports.delivered_order_count(load_source_tables(spark, tables_dir))


@sess.with_settings
def order_row_multiplicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: copies, payments, lines and the silver rows they give."""
    return reports.order_multiplicity(load_source_tables(spark, tables_dir))


@sess.with_settings
def order_payment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: payment rows and their total, from the payments themselves."""
    return reports.order_payment_totals(load_source_tables(spark, tables_dir))


@sess.with_settings
def delivery_days_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with a delivery time and their total delivery days, each order once."""
    return reports.delivery_days_summary(load_source_tables(spark, tables_dir))


@sess.with_settings
def untranslated_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product category names without a translation, with product counts."""
    return reports.untranslated_categories(
        read_table(spark, tables_dir, "catalog_products"), read_table(spark, tables_dir, "category_names")
    )


@sess.with_settings
def join_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows left unmatched by each of the six left joins."""
    return reports.join_coverage(load_source_tables(spark, tables_dir))


# --- insights ---------------------------------------------------------------------------


@sess.with_settings
def late_delivery_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer state: delivered orders, late ones and the late share."""
    return insights.late_delivery_share(load_source_tables(spark, tables_dir))


@sess.with_settings
def seller_delivery_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller: delivered orders holding its lines and their delivery days."""
    return insights.seller_delivery_performance(load_source_tables(spark, tables_dir))


@sess.with_settings
def category_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per English category and purchase month: line rows, revenue and freight."""
    return insights.category_revenue_by_month(load_source_tables(spark, tables_dir))


@sess.with_settings
def review_score_by_delivery_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery-day bucket: scored reviews of delivered orders and their average score."""
    return insights.review_score_by_delivery_days(
        load_source_tables(spark, tables_dir), read_table(spark, tables_dir, "order_reviews")
    )


@sess.with_settings
def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of products with an order in common, and how much more often than chance."""
    return baskets.products_bought_together(read_table(spark, tables_dir, "order_lines"))


@sess.with_settings
def customer_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person's purchases and scores for recency, frequency and amount."""
    return customers.customer_value_scores(load_source_tables(spark, tables_dir))


@sess.with_settings
def shipping_lane_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, distance, freight and delivery days between each pair of states."""
    return lanes.shipping_lane_report(load_source_tables(spark, tables_dir), read_table(spark, tables_dir, "zip_geo"))


@sess.with_settings
def review_complaint_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of reviews that complain or praise, and how many of each use it."""
    return complaints.review_complaint_words(read_table(spark, tables_dir, "order_reviews"))


@sess.with_settings
def delivery_days_forecast(spark: SparkSession, tables_dir: str, cutoff: datetime = datetime(2023, 10, 1)) -> DataFrame:
    """Forecast and actual delivery days of orders purchased from ``cutoff`` on, learned from those before."""
    return forecast.delivery_days_forecast(load_source_tables(spark, tables_dir), read_table(spark, tables_dir, "zip_geo"), cutoff)


@sess.with_settings
def payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every order cost against what was paid for it."""
    return payments.payment_reconciliation(*(read_table(spark, tables_dir, name) for name in ("shop_orders", "order_lines", "order_payments")))


@sess.with_settings
def payment_split_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment divided among the lines of its order, to the cent."""
    return payments.payment_split_by_line(read_table(spark, tables_dir, "order_payments"), read_table(spark, tables_dir, "order_lines"))


@sess.with_settings
def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of each first-purchase month who ordered in later months."""
    return retention.customer_cohort_retention(read_table(spark, tables_dir, "shop_orders"), read_table(spark, tables_dir, "shoppers"))


@sess.with_settings
def city_spellings_unify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write customers, sellers and geolocation with one spelling for each city; return all spellings."""
    tables = {name: read_table(spark, tables_dir, name) for name in cities.CITY_COLUMNS}
    return cities.unify_city_spellings(tables, sess.new_run_dir(spark, "cities"))
