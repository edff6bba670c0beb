"""Scoring customers by how recently, how often and for how much they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import timestamps as ts
from orderlake.operators.ranks import with_scores
from orderlake.session import new_run_dir
from orderlake.sources.tables import SourceTables


def customer_purchases(t: SourceTables) -> DataFrame:
    """Per person with an order: the day of the last one, the number of orders and the amount paid.

    A person may have several customer ids. Orders of every status count, each once; those
    without a purchase time don't. Payments count once each, in whole cents.
    """
    purchased = F.to_date(ts.parse_timestamp("order_purchase_timestamp"))
    orders = t.orders.groupBy("order_id").agg(F.first("customer_id").alias("customer_id"), F.max(purchased).alias("purchased"))
    persons = t.customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")
    orders = orders.where(F.col("purchased").isNotNull()).join(persons, "customer_id")
    payments = t.payments.groupBy("order_id", "payment_sequential").agg(F.first(F.round("payment_value", 2).cast("decimal(18,2)")).alias("paid"))
    paid = payments.groupBy("order_id").agg(F.sum("paid").alias("paid"))
    return orders.join(paid, "order_id", "left").groupBy("customer_unique_id").agg(
        F.max("purchased").alias("last_purchase"), F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(18,2)").alias("amount_paid"),
    )


def customer_value_scores(t: SourceTables) -> DataFrame:
    """Every person's purchases and scores from 1 to 5 for recency, frequency and amount.

    ``recency_days`` counts from the last purchase to the latest one of anybody. A score tells
    how many fifths of all customers did worse; equal values score alike.
    """
    spark = t.orders.sparkSession
    path = f"{new_run_dir(spark, 'customers')}/purchases"
    customers = customer_purchases(t)
    customers.write.parquet(path)
    customers = spark.read.schema(customers.schema).parquet(path)

    latest = customers.agg(F.max("last_purchase").alias("latest"))  # one row
    rows = customers.join(F.broadcast(latest)).withColumn("recency_days", F.date_diff("latest", "last_purchase"))
    rows = rows.withColumn("freshness", -F.col("recency_days"))
    scored = with_scores(
        rows.select("customer_unique_id", "recency_days", "order_count", "amount_paid", "freshness"),
        {"freshness": "recency_score", "order_count": "frequency_score", "amount_paid": "amount_score"},
    )
    return scored.drop("freshness")
