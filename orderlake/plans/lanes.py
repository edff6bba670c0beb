"""Shipping lanes: how far, how dear and how slow parcels are between two states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import timestamps as ts
from orderlake.functions.geo import great_circle_km
from orderlake.sources.tables import SourceTables


def zip_positions(points: DataFrame) -> DataFrame:
    """``zip``, ``lat`` and ``lng``: the mean of a prefix's distinct points, leaving out latitude 0 (recording errors)."""
    names = ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"]
    distinct = points.where("geolocation_lat != 0").select(*names).distinct()
    return distinct.groupBy(F.col(names[0]).alias("zip")).agg(F.avg(names[1]).alias("lat"), F.avg(names[2]).alias("lng"))


def located(places: DataFrame, zip_column: str, positions: DataFrame, prefix: str) -> DataFrame:
    """``places`` with ``<prefix>_lat`` and ``<prefix>_lng``; NULL where the zip prefix has no position."""
    own = positions.select(F.col("zip").alias(zip_column), F.col("lat").alias(f"{prefix}_lat"), F.col("lng").alias(f"{prefix}_lng"))
    return places.join(own, zip_column, "left")


def parcels(t: SourceTables, points: DataFrame) -> DataFrame:
    """One row per order line whose order, customer and seller are known: states, positions, freight and delivery days.

    Each ``(order_id, order_item_id)`` counts once. Customers and sellers get their positions
    before the lines meet them, so that lines are not joined by zip prefix.
    """
    positions = zip_positions(points)
    customers = located(t.customers.select("customer_id", "customer_zip_code_prefix", "customer_state"), "customer_zip_code_prefix", positions, "customer")
    sellers = located(t.sellers.select("seller_id", "seller_zip_code_prefix", "seller_state"), "seller_zip_code_prefix", positions, "seller")
    orders = t.orders.groupBy("order_id").agg(
        F.first("customer_id").alias("customer_id"),
        F.first(ts.delivery_days(ts.parse_timestamp("order_delivered_customer_date"), ts.parse_timestamp("order_purchase_timestamp"))).alias("days"),
    )
    lines = t.order_lines.groupBy("order_id", "order_item_id").agg(F.first("seller_id").alias("seller_id"), F.first("freight_value").alias("freight"))
    distance = great_circle_km(*(F.col(c) for c in ("seller_lat", "seller_lng", "customer_lat", "customer_lng")))
    return lines.join(sellers, "seller_id").join(orders.join(customers, "customer_id"), "order_id").withColumn("distance_km", distance)


def shipping_lane_report(t: SourceTables, points: DataFrame) -> DataFrame:
    """Per seller state and customer state: lines, those with both positions, and mean distance, freight and delivery days."""
    known = parcels(t, points).where("seller_state IS NOT NULL AND customer_state IS NOT NULL")
    freight = F.sum(F.col("freight").cast("decimal(28,10)")).cast("double") / F.count("freight")  # the same in any order of rows
    return known.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("line_count"), F.count("distance_km").alias("located_lines"), F.avg("distance_km").alias("avg_distance_km"),
        freight.alias("avg_freight"), F.avg("days").alias("avg_delivery_days"),
    )
