"""Reports over the silver grain, computed without building the fan-out.

Silver has one row per (order row, payment, line), so its size is the sum over order rows
of ``max(1, P) * max(1, L)``. Every count below is derived from per-order aggregates of
the payments and lines instead of from silver itself: the aggregates combine map-side
(one partial row per key and partition, however hot the key), they are all partitioned
by ``order_id`` and therefore join without further shuffles, and the payments x lines
product is never materialised. The results equal counting the silver rows; the tests
check them against SQL that does exactly that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import timestamps as ts
from orderlake.functions.status import is_delivered
from orderlake.plans.silver import translation_lookup
from orderlake.sources.tables import SourceTables


def _at_least_one(c: str) -> F.Column:
    return F.greatest(F.col(c), F.lit(1))


def payment_counts(payments: DataFrame) -> DataFrame:
    """order_id, payment_rows, payment_total: one row per order that has payments."""
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_rows"), F.sum("payment_value").alias("payment_total")
    )


def order_multiplicity(t: SourceTables, delivered_only: bool = False) -> DataFrame:
    """Per distinct order_id: order_rows, payment_rows, line_rows and silver_rows.

    ``silver_rows = order_rows * max(1, payment_rows) * max(1, line_rows)``, the number of
    silver rows carrying that order_id. Payments and lines of unknown orders are ignored.
    """
    orders = t.orders
    if delivered_only:
        orders = orders.where(is_delivered())
    per_order = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("order_rows"))
    pays = t.payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("payment_rows"))
    lines = t.order_lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_rows"))
    return (
        per_order.join(pays, "order_id", "left")
        .join(lines, "order_id", "left")
        .select(
            "order_id",
            "order_rows",
            F.coalesce("payment_rows", F.lit(0)).cast("bigint").alias("payment_rows"),
            F.coalesce("line_rows", F.lit(0)).cast("bigint").alias("line_rows"),
        )
        .withColumn(
            "silver_rows",
            F.col("order_rows") * _at_least_one("payment_rows") * _at_least_one("line_rows"),
        )
    )


def silver_row_count(t: SourceTables, delivered_only: bool = False) -> DataFrame:
    """One row, ``row_count``: silver rows (joined rows, not orders)."""
    return order_multiplicity(t, delivered_only).agg(
        F.coalesce(F.sum("silver_rows"), F.lit(0)).cast("bigint").alias("row_count")
    )


def delivered_order_count(t: SourceTables) -> DataFrame:
    """One row: delivered silver rows and the distinct delivered orders behind them."""
    return order_multiplicity(t, delivered_only=True).agg(
        F.coalesce(F.sum("silver_rows"), F.lit(0)).cast("bigint").alias("delivered_rows"),
        F.count(F.lit(1)).alias("delivered_orders"),
    )


def order_payment_totals(t: SourceTables) -> DataFrame:
    """Per distinct order: payment_rows and payment_total from the payment rows themselves.

    Summing payment_value over silver would multiply each payment by the order's lines.
    """
    orders = t.orders.select("order_id").distinct()
    return orders.join(payment_counts(t.payments), "order_id", "left").select(
        "order_id",
        F.coalesce("payment_rows", F.lit(0)).cast("bigint").alias("payment_rows"),
        F.col("payment_total").cast("double").alias("payment_total"),
    )


def delivery_days_summary(t: SourceTables) -> DataFrame:
    """Orders with a delivery time and the sum of their delivery days, each order once."""
    parsed = ts.parse_order_timestamps(
        t.orders.select("order_id", "order_purchase_timestamp", "order_delivered_customer_date"),
        columns=("order_purchase_timestamp", "order_delivered_customer_date"),
    )
    days = ts.with_delivery_days(parsed, "days").where(F.col("days").isNotNull())
    per_order = days.groupBy("order_id").agg(F.first("days").alias("days"))
    return per_order.agg(
        F.count(F.lit(1)).alias("orders_with_delivery_time"),
        F.coalesce(F.sum("days"), F.lit(0)).cast("bigint").alias("total_delivery_days"),
    )


def untranslated_categories(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Category names of products that match no translation entry, with product counts.

    Matching is on exact text: 'BRINQUEDOS_JOGOS' or 'casa_conforto ' are listed even when
    their plain spelling is translated. A name whose entry has a NULL English text is
    matched and so is not listed.
    """
    lookup = translation_lookup(translations).select("product_category_name")
    named = products.where(F.col("product_category_name").isNotNull())
    return (
        named.join(lookup, "product_category_name", "left_anti")
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("product_count"))
    )


def join_coverage(t: SourceTables) -> DataFrame:
    """Silver rows left unmatched by each of the six left joins, in one row.

    Lines are flagged per lookup (product, seller, translation matched), aggregated per
    order, and each order row is weighted by how many silver rows it yields.
    """
    customers = t.customers.select("customer_id", F.lit(True).alias("has_customer"))
    products = t.products.select("product_id", "product_category_name", F.lit(True).alias("has_product"))
    sellers = t.sellers.select("seller_id", F.lit(True).alias("has_seller"))
    translations = translation_lookup(t.translations).select(
        "product_category_name", F.lit(True).alias("has_translation")
    )
    flagged_lines = (
        t.order_lines.select("order_id", "product_id", "seller_id")
        .join(products, "product_id", "left")
        .join(sellers, "seller_id", "left")
        .join(translations, "product_category_name", "left")
    )
    per_order_lines = flagged_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("L"),
        F.count_if(F.col("has_product").isNull()).alias("L_unknown_product"),
        F.count_if(F.col("has_seller").isNull()).alias("L_unknown_seller"),
        F.count_if(F.col("has_translation").isNull()).alias("L_untranslated"),
    )
    per_order_pays = t.payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("P"))
    order_rows = t.orders.select("order_id", "customer_id").join(customers, "customer_id", "left")
    per_order = order_rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if(F.col("has_customer").isNull()).alias("copies_without_customer"),
    )
    w = (
        per_order.join(per_order_pays, "order_id", "left")
        .join(per_order_lines, "order_id", "left")
        .na.fill(0, ["P", "L", "L_unknown_product", "L_unknown_seller", "L_untranslated"])
    )
    p1 = F.greatest(F.col("P"), F.lit(1))
    l1 = F.greatest(F.col("L"), F.lit(1))
    copies = F.col("copies")

    def total(expr: F.Column, name: str) -> F.Column:
        return F.coalesce(F.sum(expr), F.lit(0)).cast("bigint").alias(name)

    return w.agg(
        total(copies * p1 * l1, "silver_rows"),
        total(F.col("copies_without_customer") * p1 * l1, "rows_without_customer"),
        total(F.when(F.col("P") == 0, copies * l1), "rows_without_payment"),
        total(F.when(F.col("L") == 0, copies * p1), "rows_without_line"),
        total(copies * p1 * F.col("L_unknown_product"), "rows_unknown_product"),
        total(copies * p1 * F.col("L_unknown_seller"), "rows_unknown_seller"),
        total(
            F.when(F.col("L") == 0, copies * p1).otherwise(copies * p1 * F.col("L_untranslated")),
            "rows_untranslated",
        ),
    )
