"""Ready-to-run corpus jobs: each takes a session and a folder of ``<table>.parquet`` and returns a DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (
    chat_windows, cross_entropy, histogram_shards, periodic_runs, poisson_mix, quality_fm, quality_outliers, run_length_dedup, shingle_join,
    site_spread, spaced_seeds, turn_repair,
)
from orderlake.llm.tables import picked, written
from orderlake.session import with_settings
from orderlake.sources.tables import read_table

SHARDS = 16


@with_settings
def earlier_passages_removed(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that occur earlier: sizes and a digest."""
    cut = run_length_dedup.remove_earlier_passages(read_table(spark, tables, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["begin"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


@with_settings
def likeness_to_good_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Cross-entropy difference of every document between texts labelled as good and the whole corpus."""
    docs, labels = (read_table(spark, tables, name) for name in ("documents", "labels"))
    return cross_entropy.cross_entropy_difference(docs, picked(docs, labels.where("quality = 1").select("doc_id"), "good-documents"))


@with_settings
def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in documents."""
    return spaced_seeds.benchmark_overlaps(*(read_table(spark, tables, name) for name in ("documents", "benchmark")))


def _size(text: str = "text"):
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


@with_settings
def documents_sharded(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document; shards have nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables, "documents").select(
        "doc_id", _size().alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash")
    )
    out = histogram_shards.shard_by_bytes(docs, F.col("size"), F.col("text_hash"), SHARDS)
    return out.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


@with_settings
def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    return quality_outliers.quality_verdicts(read_table(spark, tables, "documents"))


@with_settings
def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return shingle_join.near_duplicates(read_table(spark, tables, "documents"))


@with_settings
def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels, by a checksum of the id, is held out from training."""
    docs, labels = (read_table(spark, tables, name) for name in ("documents", "labels"))
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    machine = quality_fm.train(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    scores = quality_fm.with_scores(docs, machine)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


@with_settings
def shared_lines_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return site_spread.without_shared_lines(read_table(spark, tables, "documents"))


@with_settings
def sources_mixed(spark: SparkSession, tables: str) -> DataFrame:
    """The documents repeated at random so that large sources take less and small ones more of the mixture."""
    docs = read_table(spark, tables, "documents")
    return poisson_mix.replicate(docs, poisson_mix.source_rates(docs))


def repeats_report(docs: DataFrame) -> DataFrame:
    """For every document its periodic runs, counted and as a digest, the run with the highest
    exponent (length over period), and a digest of the text without what repeats."""
    found = periodic_runs.collapse_runs(docs)
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(run["start"], F.lit(","), run["length"], F.lit(","), run["period"], F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def training_windows_report(turns: DataFrame) -> DataFrame:
    """For every conversation, what its training windows hold when read back: the turns and the texts to learn.

    A digest needs a conversation's texts in one row, so turns are dealt out by conversation first.
    """
    windows = chat_windows.chat_windows(turns.repartition("conv_id"))
    read = chat_windows.read_turns(F.col("text"))
    read = F.slice(read, F.col("n_repeated") + 1, F.size(read))
    lines = F.transform(read, lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    learned = F.array_join(chat_windows.read_learned(F.col("text"), F.col("loss")), "")
    parts = F.struct("stretch", "window", F.size(read).alias("n"), F.array_join(lines, "").alias("turns"), learned.alias("learned"))
    found = windows.groupBy("conv_id").agg(F.sort_array(F.collect_list(parts)).alias("parts"), F.sum(F.length("text")).alias("formatted_chars"))
    whole = lambda name: F.array_join(f"parts.{name}", "")
    return found.select(
        "conv_id", F.aggregate("parts", F.lit(0).cast("long"), lambda n, part: n + part["n"]).alias("n_turns"), F.sha2(whole("turns"), 256).alias("turns_sha256"),
        F.length(whole("learned")).cast("long").alias("loss_chars"), F.sha2(whole("learned"), 256).alias("loss_sha256"), "formatted_chars",
    )


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired turns for every ``conv_id`` of ``conversations``,
    of which ``turns`` may have lost all rows."""
    plans = written(turn_repair.repair_plans(turns), "repair-plans")
    digests = turn_repair.turn_digests(turn_repair.repaired_turns(turns, plans))
    parts = [conversations.select("conv_id").distinct(), plans, digests]
    found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("conv_id")
    counts = [F.coalesce(F.max(name), F.lit(0)).alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    nothing = F.sha2(F.lit(""), 256)
    return found.agg(*counts, F.coalesce(F.max("audit"), F.lit("")).alias("audit"), F.coalesce(F.max("sha256"), nothing).alias("repaired_sha256"))
