"""Delivery and revenue insights over the lake, each order counted once.

Silver multiplies an order's payments by its lines, so these reports start from the
source tables instead: orders are reduced to one row per ``order_id`` (exported copies
are identical), lines are taken as they are, and only then joined. Every grouping is on
a column that may be skewed (a state, a seller, a category); the aggregations combine
map-side, so a group holding a third of the rows costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import timestamps as ts
from orderlake.functions.status import is_delivered
from orderlake.plans.silver import translation_lookup
from orderlake.sources.tables import SourceTables


def _delivered_orders(t: SourceTables) -> DataFrame:
    """One row per delivered order_id with its parsed times and delivery days."""
    orders = t.orders.where(is_delivered()).select(
        "order_id",
        "customer_id",
        ts.parse_timestamp("order_purchase_timestamp").alias("purchased"),
        ts.parse_timestamp("order_delivered_customer_date").alias("delivered"),
        ts.parse_timestamp("order_estimated_delivery_date").alias("estimated"),
    )
    return orders.groupBy("order_id").agg(
        F.first("customer_id").alias("customer_id"),
        F.first("purchased").alias("purchased"),
        F.first("delivered").alias("delivered"),
        F.first("estimated").alias("estimated"),
    ).withColumn("days", ts.delivery_days("delivered", "purchased"))


def late_delivery_share(t: SourceTables) -> DataFrame:
    """Per customer state: delivered orders with both dates, how many came late, and the share.

    Late means the delivery's calendar date is after the estimated date. Orders whose
    customer is unknown fall in the NULL state.
    """
    orders = _delivered_orders(t).where(F.col("delivered").isNotNull() & F.col("estimated").isNotNull())
    customers = t.customers.select("customer_id", "customer_state")
    late = F.to_date("delivered") > F.to_date("estimated")
    return (
        orders.join(customers, "customer_id", "left")
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("delivered_orders"), F.count_if(late).alias("late_orders"))
        .withColumn("late_share", F.col("late_orders") / F.col("delivered_orders"))
    )


def seller_delivery_performance(t: SourceTables) -> DataFrame:
    """Per seller: delivered orders that hold one of its lines, each once, and their average
    and longest delivery days. Orders without a delivery time count but have no days."""
    pairs = t.order_lines.select("order_id", "seller_id").distinct()
    orders = _delivered_orders(t).select("order_id", "days")
    return (
        pairs.join(orders, "order_id")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.avg("days").alias("avg_delivery_days"),
            F.max("days").alias("max_delivery_days"),
        )
    )


def category_revenue_by_month(t: SourceTables) -> DataFrame:
    """Per English category and purchase month: lines, revenue and freight.

    Lines count once each (not once per payment, nor again for copies of their row); lines of
    unknown orders are left out; untranslated categories and unparseable purchase times give
    NULL groups.
    """
    products = t.products.select("product_id", "product_category_name")
    translations = translation_lookup(t.translations).select("product_category_name", "product_category_name_english")
    months = t.orders.groupBy("order_id").agg(
        F.first(F.date_format(ts.parse_timestamp("order_purchase_timestamp"), "yyyy-MM")).alias("purchase_month")
    )
    lines = (
        t.order_lines.dropDuplicates(["order_id", "order_item_id"])
        .select("order_id", "product_id", "price", "freight_value")
        .join(products, "product_id", "left")
        .join(translations, "product_category_name", "left")
    )
    return (
        lines.join(months, "order_id")
        .groupBy("product_category_name_english", "purchase_month")
        .agg(
            F.count(F.lit(1)).alias("line_rows"),
            F.round(F.sum("price"), 2).alias("revenue"),
            F.round(F.sum("freight_value"), 2).alias("freight"),
        )
    )


#: Delivery-day buckets for review scores: (label, lowest day, highest day).
DELIVERY_DAY_BUCKETS = [
    ("negative", None, -1),
    ("00-03", 0, 3),
    ("04-07", 4, 7),
    ("08-14", 8, 14),
    ("15-30", 15, 30),
    ("31+", 31, None),
]


def delivery_day_bucket(days: F.Column) -> F.Column:
    """The ``DELIVERY_DAY_BUCKETS`` label of a day count (NULL for NULL)."""
    label = None
    for name, low, high in DELIVERY_DAY_BUCKETS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (days >= low)
        if high is not None:
            cond = cond & (days <= high)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return label


def review_score_by_delivery_days(t: SourceTables, reviews: DataFrame) -> DataFrame:
    """Per delivery-day bucket: scored reviews of delivered orders and their average score.

    Each (order, review) pair counts once however often it was exported, and each order's
    delivery days are taken once.
    """
    orders = _delivered_orders(t).where(F.col("days").isNotNull()).select("order_id", "days")
    scored = (
        reviews.where(F.col("review_score").isNotNull())
        .select("order_id", "review_id", "review_score")
        .distinct()
    )
    return (
        scored.join(orders, "order_id")
        .groupBy(delivery_day_bucket(F.col("days")).alias("delivery_days_bucket"))
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_review_score"))
    )
