"""Products that are bought in the same order.

The number of pairs of an order grows with the square of its products, so an order with very
many of them is spread over tasks (``operators.joins``): its products are dealt to groups, and
each pair of groups is handled on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import add_salt, fanout_left_join, hot_keys
from orderlake.session import new_run_dir

#: An order with more products than this is spread over tasks, in groups of about GROUP_PRODUCTS.
LARGE_BASKET = 1_000
GROUP_PRODUCTS = 200


def products_bought_together(
    order_lines: DataFrame, large_basket: int = LARGE_BASKET, group_products: int = GROUP_PRODUCTS
) -> DataFrame:
    """Every pair of products with an order in common: ``product_a`` (the lesser id), ``product_b``,
    ``orders_together``, the ``orders_a`` and ``orders_b`` that hold each, and ``lift``.

    ``lift`` compares the orders with both to what chance would give if products were bought
    independently; above 1 they go together. A product counts once for an order however
    many lines name it. Lines without a product are ignored.
    """
    spark = order_lines.sparkSession
    folder = new_run_dir(spark, "baskets")
    held = order_lines.where(F.col("product_id").isNotNull() & F.col("order_id").isNotNull()).select("order_id", "product_id").distinct()
    held.write.parquet(f"{folder}/held")
    held = spark.read.schema(held.schema).parquet(f"{folder}/held")

    # Each product's number of orders travels with it, so that the pairs needn't be joined to anything.
    orders_of = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    side = add_salt(held, seed=17).join(orders_of, "product_id")
    a, b = (side.withColumnsRenamed({"product_id": f"product_{x}", "orders": f"orders_{x}"}) for x in "ab")
    large = hot_keys([(held, 1.0), (held, 1.0)], "order_id", large_basket, group_products)
    large.write.parquet(f"{folder}/large")
    large = spark.read.schema(large.schema).parquet(f"{folder}/large")

    orders = held.select("order_id").distinct()
    pairs = fanout_left_join(orders, [a, b], "order_id", None if large.isEmpty() else large).where("product_a < product_b")
    counted = pairs.groupBy("product_a", "product_b", "orders_a", "orders_b").agg(F.count(F.lit(1)).alias("orders_together"))
    total = orders.agg(F.count(F.lit(1)).alias("all_orders"))  # one row
    lift = F.col("orders_together") * F.col("all_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.join(F.broadcast(total)).select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
