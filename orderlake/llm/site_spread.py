"""Removal of lines that many sites share.

Each line is known by a hash, and a HyperLogLog sketch of the sites it occurs on; sketches
merge as they are aggregated, so a line that stands on every page costs no more than
another. Where a sketch's estimate is close to the threshold, the sites are counted
exactly. Lines on at least ``least_sites`` sites are cut from every document.

Lines are split at line feeds and compared without outer white space; lines without any
text are kept and never counted. A null site is none. Null texts stay null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import written

#: Logarithm of the sketch's size; estimates are off by about 1.04 / sqrt(2^this).
SKETCH_BITS = 10
#: Estimates within this part of the threshold are counted exactly: five times that error.
MARGIN = 0.17


def _lines(docs: DataFrame, *more: str) -> DataFrame:
    """One row for each line with text: a hash of it, its place, and further columns."""
    lines = docs.select(*more, F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = lines.withColumn("line", F.regexp_replace("line", r"^\s+|\s+$", "")).where("line != ''")
    return lines.select(*more, "at", F.xxhash64("line").alias("line"))


def shared_lines(docs: DataFrame, site: str, least_sites: int) -> DataFrame:
    """Hashes of the lines that stand on at least ``least_sites`` sites."""
    own = docs.select(F.col(site).cast("string").alias("site"), "text").where("site is not null")
    lines = _lines(own, "site")
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    spread = written(spread.where(F.col("sites") >= least_sites * (1 - MARGIN)), "line-spread")
    sure = spread.where(F.col("sites") > least_sites * (1 + MARGIN)).select("line")
    near = spread.where(F.col("sites") <= least_sites * (1 + MARGIN)).select("line")
    exact = lines.join(near, "line", "left_semi").select("line", "site").distinct().groupBy("line").count()
    return sure.unionByName(exact.where(F.col("count") >= least_sites).select("line"))


def without_shared_lines(docs: DataFrame, site: str = "source", least_sites: int = 5) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_removed`` and the remaining ``text`` of each document.

    Lines are cut by their place, which is kept for each ``doc_id`` and text, so rows may lack
    an id or share one.
    """
    shared = written(shared_lines(docs, site, least_sites), "shared-lines")
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    gone = _lines(docs, "doc_id", "text_hash").join(shared, "line", "left_semi")
    gone = gone.groupBy(F.col("doc_id").alias("cut_id"), F.col("text_hash").alias("cut_hash")).agg(F.collect_set("at").alias("gone"))
    own = F.col("doc_id").eqNullSafe(F.col("cut_id")) & (F.col("text_hash") == F.col("cut_hash"))
    lines = F.split("text", "\n")
    none = F.array().cast("array<int>")
    kept = F.filter(lines, lambda _, at: ~F.array_contains("gone", at))
    return (
        docs.join(gone, own, "left")
        .withColumn("gone", F.coalesce("gone", none))
        .select("doc_id", F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.size("gone").alias("n_removed"),
                F.when(F.size("gone") == 0, F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"))
    )
