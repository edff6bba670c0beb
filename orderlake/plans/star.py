"""Delivered sales as a star schema in ``gold``, for dashboards that add up revenue.

Silver repeats a line for every payment of its order. Here each line is one row of
``gold.sales_lines``, and customers, products, sellers and calendar days have a table each
with exactly one row for every id or day that the lines name.

All five tables are written to a folder of their own run before any is replaced, so a run that
fails while writing leaves the published ones as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import paths
from orderlake.functions import timestamps as ts
from orderlake.functions.status import is_delivered
from orderlake.plans.gold import SCHEMA, create_serving_schema
from orderlake.plans.silver import translation_lookup
from orderlake.sources.tables import SourceTables

SALES_LINES = "sales_lines"
LINE_COLUMNS = [
    "order_id", "order_item_id", "customer_id", "product_id", "seller_id", "purchase_date", "time_taken_to_deliver", "price", "freight_value",
]


def sales_lines(t: SourceTables) -> DataFrame:
    """One row per line of a delivered order, however often the order, the line or its payments occur."""
    orders = ts.with_delivery_days(ts.parse_order_timestamps(t.orders.where(is_delivered())))
    orders = orders.withColumn("purchase_date", F.to_date("order_purchase_timestamp"))
    orders = orders.groupBy("order_id").agg(*(F.first(c).alias(c) for c in ("customer_id", "purchase_date", "time_taken_to_deliver")))
    lines = t.order_lines.groupBy("order_id", "order_item_id").agg(*(F.first(c).alias(c) for c in ("product_id", "seller_id", "price", "freight_value")))
    return lines.join(orders, "order_id").select(*LINE_COLUMNS)


def with_missing_ids(dimension: DataFrame, key: str, lines: DataFrame) -> DataFrame:
    """``dimension`` with a row for each ``key`` that only ``lines`` has; its other columns are NULL."""
    named = lines.select(key).where(F.col(key).isNotNull()).distinct()
    return dimension.unionByName(named.join(dimension.select(key), key, "left_anti"), allowMissingColumns=True)


def calendar_days(lines: DataFrame) -> DataFrame:
    """Every day from the first to the last purchase of ``lines``, with its year, month, day of week and week."""
    ends = lines.agg(F.min("purchase_date").alias("first"), F.max("purchase_date").alias("last")).where("first IS NOT NULL")
    day = F.col("purchase_date")
    return ends.select(F.explode(F.sequence("first", "last")).alias("purchase_date")).select(
        "purchase_date", F.year(day).alias("year"), F.quarter(day).alias("quarter"), F.month(day).alias("month"),
        F.weekofyear(day).alias("iso_week"), (F.weekday(day) + 1).alias("iso_day_of_week"),
    )


def publish_star(t: SourceTables, run_folder: str) -> DataFrame:
    """Publish the five tables from files under ``run_folder``, which must be new, replacing earlier ones.

    Returns ``gold.sales_lines``. The others are ``gold.sales_customers``, ``_products`` (with
    their English category), ``_sellers`` and ``_days``. The files of earlier runs stay where they are.
    """
    spark = t.orders.sparkSession

    def written(name: str, df: DataFrame) -> DataFrame:
        path = paths.join(run_folder, name)
        df.write.option("compression", "snappy").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    lines = written(SALES_LINES, sales_lines(t))
    products = t.products.join(translation_lookup(t.translations), "product_category_name", "left").select(*t.products.columns, "product_category_name_english")
    tables = {
        "sales_customers": with_missing_ids(t.customers, "customer_id", lines),
        "sales_products": with_missing_ids(products, "product_id", lines),
        "sales_sellers": with_missing_ids(t.sellers, "seller_id", lines),
        "sales_days": calendar_days(lines),
    }
    for name, df in tables.items():
        written(name, df)

    create_serving_schema(spark)
    for name in [SALES_LINES, *tables]:
        spark.sql(f"DROP TABLE IF EXISTS {SCHEMA}.{name}")
        spark.catalog.createTable(f"{SCHEMA}.{name}", path=paths.join(run_folder, name), source="parquet")
    return spark.table(f"{SCHEMA}.{SALES_LINES}")
