"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

``STAGES`` lists the steps. Each takes a session, the documents that the step before it
kept, and the folder of tables, and returns a DataFrame; ``run`` applies them in order,
writing each result to the shared folder and reading it again. What a stage wrote on the way
to its result is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import histogram_shards, poisson_mix, quality_outliers, shingle_join, spaced_seeds
from orderlake.llm.tables import picked, written
from orderlake.session import apply_settings, new_run_dir, temporary_run_dirs
from orderlake.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``row`` with a ``key`` of its own, in a written table, so that keys stay as they are.

    Rows may share a ``doc_id`` or have none, so it can't tell which of them to keep.
    """
    return written(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed-rows")


def _only(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents of the ``rows`` with one of ``keys``."""
    return picked(rows, keys, "kept-keys").select("row.*")


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = _keyed(docs)
    verdicts = quality_outliers.quality_verdicts(rows.select(F.col("key").alias("doc_id"), "row.text", "row.lang", "row.source"))
    return _only(rows, verdicts.where("kept").select(F.col("doc_id").alias("key")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One row of each group of near duplicates: the first with the least id."""
    rows = _keyed(docs)
    groups = shingle_join.near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"))
    groups = groups.select(F.col("doc_id").alias("key"), "component_id").join(rows.select("key", "row.doc_id"), "key")
    first = F.min(F.struct("doc_id", "key"))["key"]
    return _only(rows, groups.groupBy("component_id").agg(first.alias("key")).select("key"))


def drop_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without benchmark passages."""
    return spaced_seeds.without_benchmark(docs, read_table(spark, tables, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents repeated at random, small sources more often than large ones."""
    return poisson_mix.replicate(docs, poisson_mix.source_rates(docs)).select(docs.columns)


def deal_into_shards(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents with their shard and slot; shards have nearly equal bytes."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    return histogram_shards.shard_by_bytes(docs, size, F.xxhash64(F.coalesce("text", F.lit(""))))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark),
    ("source mixture", mix_sources),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents.parquet`` in the folder ``tables``."""
    apply_settings(spark)
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        path = f"{new_run_dir(spark, name.replace(' ', '-'))}/data"
        with temporary_run_dirs(spark):
            kept = stage(spark, docs, tables)
            kept.write.parquet(path)
        docs = spark.read.schema(kept.schema).parquet(path)
    return docs
