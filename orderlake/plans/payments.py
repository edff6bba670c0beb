"""Payments against what they are for: settling orders and dividing payments among lines.

Money is counted in whole cents throughout, so that sums and shares are exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import add_salt, fanout_left_join, hot_keys
from orderlake.operators.running import running_total
from orderlake.plans.silver import JoinOptions
from orderlake.session import new_run_dir


def cents(value: str | Column) -> Column:
    return (F.round(value, 2).cast("decimal(18,2)") * 100).cast("bigint")


def money(value: str | Column) -> Column:
    """Whole cents as a decimal amount."""
    value = F.col(value) if isinstance(value, str) else value
    return (value.cast("decimal(18,0)") / 100).cast("decimal(18,2)")


def _once(df: DataFrame, *key: str) -> DataFrame:
    """Rows with equal keys are copies and count once."""
    return df.groupBy(*key).agg(*(F.first(c).alias(c) for c in df.columns if c not in key))


def payment_reconciliation(orders: DataFrame, order_lines: DataFrame, payments: DataFrame) -> DataFrame:
    """For every ``order_id`` of the three tables: ``amount_due``, ``amount_paid``, their ``difference`` and a ``finding``.

    The finding is ``unknown_order`` for an id without an order, else ``settled``, ``underpaid``
    or ``overpaid``.
    """
    none = F.lit(0).cast("bigint")
    lines = _once(order_lines.select("order_id", "order_item_id", (cents("price") + cents("freight_value")).alias("due")), "order_id", "order_item_id")
    paid = _once(payments.select("order_id", "payment_sequential", cents("payment_value").alias("paid")), "order_id", "payment_sequential")
    parts = [
        orders.select("order_id", none.alias("due"), none.alias("paid"), F.lit(True).alias("known")),
        lines.select("order_id", "due", none.alias("paid"), F.lit(False).alias("known")),
        paid.select("order_id", none.alias("due"), "paid", F.lit(False).alias("known")),
    ]
    sums = reduce(DataFrame.unionByName, parts).groupBy("order_id").agg(
        F.coalesce(F.sum("due"), F.lit(0)).alias("due"), F.coalesce(F.sum("paid"), F.lit(0)).alias("paid"), F.bool_or("known").alias("known")
    )
    difference = F.col("paid") - F.col("due")
    finding = F.when(~F.col("known"), "unknown_order").when(difference == 0, "settled").when(difference < 0, "underpaid").otherwise("overpaid")
    return sums.select("order_id", money("due").alias("amount_due"), money("paid").alias("amount_paid"), money(difference).alias("difference"), finding.alias("finding"))


def _share(value: Column, part: Column, whole: Column) -> Column:
    """``value * part / whole`` rounded down, in whole numbers."""
    product = value.cast("decimal(18,0)") * part.cast("decimal(18,0)")
    whole = whole.cast("decimal(18,0)")
    return ((product - F.pmod(product, whole)) / whole).cast("bigint")


def payment_split_by_line(payments: DataFrame, order_lines: DataFrame, opts: JoinOptions | None = None) -> DataFrame:
    """Every payment divided among the lines of its order in proportion to price and freight.

    Amounts of a payment add up to its value exactly: the first lines of an order together get
    their share rounded down to a cent, and each line what it adds to that. If all lines are
    free, they get equal shares. A payment without lines keeps its whole value in one row.
    """
    opts = opts or JoinOptions()
    spark = payments.sparkSession
    lines = order_lines.select("order_id", "order_item_id", "product_id", "seller_id", (cents("price") + cents("freight_value")).alias("cost"))
    lines = _once(lines.where("order_id IS NOT NULL"), "order_id", "order_item_id")
    totals = lines.groupBy(F.col("order_id").alias("priced_id")).agg(F.sum("cost").alias("all_cost"), F.count(F.lit(1)).alias("lines"))
    lines = lines.join(totals, F.col("order_id") == F.col("priced_id")).drop("priced_id")
    free = F.col("all_cost") == 0
    lines = lines.withColumns({"cost": F.when(free, 1).otherwise(F.col("cost")), "all_cost": F.when(free, F.col("lines")).otherwise(F.col("all_cost"))})
    path = f"{new_run_dir(spark, 'line-costs')}/lines"
    add_salt(running_total(lines.drop("lines"), "order_id", "order_item_id", "cost", "up_to"), opts.seed).write.parquet(path)
    lines = spark.read.parquet(path)

    paid = _once(payments.select("order_id", "payment_sequential", "payment_type", cents("payment_value").alias("paid")), "order_id", "payment_sequential")
    hot = hot_keys([(lines, 1.0)], "order_id", opts.hot_key_rows, opts.group_rows)
    hot.write.parquet(f"{path}-hot")
    hot = spark.read.schema(hot.schema).parquet(f"{path}-hot")
    pairs = fanout_left_join(paid, [lines], "order_id", None if hot.isEmpty() else hot)
    before = F.col("up_to") - F.col("cost")
    own = _share(F.col("paid"), F.col("up_to"), F.col("all_cost")) - _share(F.col("paid"), before, F.col("all_cost"))
    return pairs.select(
        "order_id", "payment_sequential", "order_item_id", "payment_type", "product_id", "seller_id",
        money(F.when(F.col("all_cost").isNull(), F.col("paid")).otherwise(own)).alias("amount"),
    )
