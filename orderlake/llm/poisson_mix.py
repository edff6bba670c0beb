"""Mixing sources to target weights by Poisson replication.

Each document is repeated a random number of times. Its mean is the target share of the
document's source over its present share, so that a source reaches its share of bytes on
average; the draw inverts the Poisson distribution at a uniform number hashed from the
document's id and the seed, so a task that runs again draws the same. The copies are then
dealt out at random over all partitions and mixed within each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import partitions, written

#: A larger mean is drawn as a sum of independent parts of at most this mean.
PART_MEAN = 16
#: Steps of a part's distribution that are tabulated; more have a chance below 1e-16.
STEPS = 80


def source_rates(docs: DataFrame, weights: DataFrame | None = None, evenness: float = 0.5, epochs: float = 1.0) -> DataFrame:
    """``source`` and ``rate``, the mean number of copies of its documents.

    ``weights`` has ``source`` and ``weight``; a source that it lacks gets none. Without it a
    source weighs its bytes to the power ``1 - evenness``: 0 keeps the mixture as it is, 1
    makes all sources equal. ``epochs`` is the size of the result over that of ``docs``.
    Null is a source of its own.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("bytes"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("bytes", F.lit(1.0 - evenness)))
    else:
        weights = weights.select(F.col("source").alias("named"), "weight").groupBy("named").agg(F.sum("weight").alias("weight"))
        sizes = sizes.join(weights, F.col("source").eqNullSafe(F.col("named")), "left").select("source", "bytes", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    total = sizes.agg(F.sum("bytes").alias("all_bytes"), F.sum("weight").alias("all_weights"))
    share = F.try_divide(F.col("weight"), F.col("all_weights")) * F.col("all_bytes") / F.col("bytes")
    return sizes.join(F.broadcast(total)).select("source", F.coalesce(share * epochs, F.lit(0.0)).alias("rate"))


def _distribution(rates: DataFrame) -> DataFrame:
    """Each rate as a number of parts and the chances of at most 0, 1, ... copies from one part."""
    mean = F.col("rate") / F.greatest(F.col("parts"), F.lit(1))
    steps = F.aggregate(
        F.sequence(F.lit(1), F.lit(STEPS)),
        F.struct(F.exp(-mean).alias("chance"), F.array(F.exp(-mean)).alias("at_most")),
        lambda x, k: F.struct(
            (x["chance"] * mean / k).alias("chance"),
            F.concat(x["at_most"], F.array(F.element_at(x["at_most"], -1) + x["chance"] * mean / k)).alias("at_most"),
        ),
    )
    return rates.withColumn("parts", F.ceil(F.col("rate") / PART_MEAN).cast("int")).withColumn("at_most", steps["at_most"])


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """The documents repeated by their source's ``rate``, with all columns and ``copy`` from 1, in random order.

    A source without a rate is left out. Rows with one ``doc_id`` are repeated alike. A
    column of ``docs`` named ``copy`` is replaced.
    """
    names = [c for c in docs.columns if c != "copy"]
    table = _distribution(rates.select(F.col("source").alias("rate_source"), "rate")).select("rate_source", "parts", "at_most")
    table = written(table, "source-rates")  # so that Spark knows how small it is before it joins the texts
    own = docs.select(*(F.col(f"`{c}`").alias(f"c_{c}") for c in names))
    own = own.join(table, F.col("c_source").eqNullSafe(F.col("rate_source")))

    def drawn(part):
        uniform = (F.shiftrightunsigned(F.xxhash64("c_doc_id", part, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.size(F.filter("at_most", lambda chance: chance < uniform))

    count = F.aggregate(F.sequence(F.lit(1), F.col("parts")), F.lit(0), lambda total, part: total + drawn(part))
    own = own.withColumn("copies", F.when(F.col("parts") > 0, count).otherwise(0)).where("copies > 0")
    own = own.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    place = F.xxhash64("c_doc_id", "copy", F.lit(seed + 1))
    return (
        own.select(*(c for c in own.columns if c.startswith("c_")), "copy")
        .repartition(partitions(docs.sparkSession), place).sortWithinPartitions(F.xxhash64("c_doc_id", "copy", F.lit(seed + 2)))
        .select(*(F.col(f"`c_{c}`").alias(c) for c in names), "copy")
    )
