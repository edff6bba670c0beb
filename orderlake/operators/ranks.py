"""Exact ranks over a whole table, without sorting it in one task.

A window over all rows would put them into one task. Here equal values are counted first. The
counts are range-partitioned by value, so that each partition only needs to know how many rows
the partitions before it hold, and there are few partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import new_run_dir


def rows_below(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For every value of each of the numeric ``columns``: how many rows of ``df`` have a smaller one.

    Returns ``column``, ``value`` (decimal), ``rows`` with that value and ``below``. NULLs are left out.
    """
    spark = df.sparkSession
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).cast("decimal(38,6)").alias("value")) for c in columns)))
    counts = df.select(values.alias("v")).select("v.*").where("value IS NOT NULL").groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    # Written, so that both uses below see the same partitions.
    path = f"{new_run_dir(spark, 'value-counts')}/counts"
    ranged = counts.repartitionByRange("column", "value").withColumn("part", F.spark_partition_id())
    ranged.write.parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)

    totals = ranged.groupBy("column", "part").agg(F.sum("rows").alias("part_rows"))
    earlier = Window.partitionBy("column").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("column", "part", F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("column", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("offset") + F.coalesce(F.sum("rows").over(inside), F.lit(0))
    return ranged.join(offsets, ["column", "part"]).select("column", "value", "rows", below.alias("below"))


def with_scores(df: DataFrame, scores: dict[str, str], classes: int = 5) -> DataFrame:
    """``df`` with a score from 1 to ``classes`` for each of some numeric columns, by exact rank.

    ``scores`` names the score of each column. A score is 1 plus the whole part of
    ``classes * below / n``, with ``below`` of the ``n`` rows having a smaller value, so equal
    values score alike. Only the least value of each class goes back to the rows.
    """
    ranks = rows_below(df, list(scores))
    total = df.agg(F.count(F.lit(1)).alias("n"))  # one row
    reached = lambda i: F.min(F.when(F.col("below") * classes >= F.col("n") * i, F.col("value")))
    limits = ranks.join(F.broadcast(total)).groupBy().pivot("column", list(scores)).agg(F.array(*(reached(i) for i in range(1, classes))))

    def score(column: str) -> Column:
        passed = F.filter(F.col(f"limits.{column}"), lambda limit: limit <= F.col(column))
        return (1 + F.size(passed)).cast("int")

    one = limits.select(F.struct(*scores).alias("limits"))
    return df.join(F.broadcast(one)).select(*df.columns, *(score(c).alias(name) for c, name in scores.items()))
