"""Running totals within a key, also for a key with very many rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Places are handled in stretches of two to this power, each of which may be in a task of its own.
STRETCH_BITS = 12


def running_total(df: DataFrame, key: str, place: str, value: str, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over the rows of its ``key`` up to its own ``place``.

    ``place`` is a whole number that occurs once for a key. Each stretch of places is summed
    first; these sums are few, so that a window over them is small for any key.
    """
    stretch = F.shiftright(F.col(place).cast("bigint"), STRETCH_BITS)
    df = df.withColumn("_stretch", stretch)
    sums = df.groupBy(key, "_stretch").agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col(key).alias("_key"), F.col("_stretch").alias("_of"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(key, "_stretch").orderBy(place).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total: Column = F.col("_before") + F.sum(value).over(inside)
    joined = df.join(sums, F.col(key).eqNullSafe(F.col("_key")) & F.col("_stretch").eqNullSafe(F.col("_of")))
    return joined.withColumn(name, total).drop("_stretch", "_key", "_of", "_before")
