"""How many customers come back in the months after their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import timestamps as ts


def customer_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per first-purchase month and number of months later: the cohort's customers, those who ordered then, and their orders.

    Customers are persons (``customer_unique_id``), who may have several customer ids. Orders
    without a purchase time or a known customer are left out; each counts once.
    """
    month = F.trunc(ts.parse_timestamp("order_purchase_timestamp"), "month")
    once = orders.groupBy("order_id").agg(F.first("customer_id").alias("customer_id"), F.first(month).alias("month")).where("month IS NOT NULL")
    persons = customers.where("customer_unique_id IS NOT NULL").select("customer_id", "customer_unique_id")
    # A person has few months, however many orders.
    active = once.join(persons, "customer_id").groupBy("customer_unique_id", "month").agg(F.count(F.lit(1)).alias("orders"))
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    later = F.months_between("month", "cohort_month").cast("int")
    found = active.withColumn("cohort_month", first).groupBy("cohort_month", later.alias("months_later")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("orders")
    )
    # Everybody of a cohort ordered in its first month.
    cohort = F.max(F.when(F.col("months_later") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return found.withColumn("cohort_customers", cohort).select(
        "cohort_month", "months_later", "cohort_customers", "active_customers", "orders", (F.col("active_customers") / F.col("cohort_customers")).alias("retention")
    )
