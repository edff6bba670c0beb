"""Intermediate tables in the shared folder, and connected components over links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import new_run_dir


#: Stands for a null id where rows are joined by it: the least of all.
NO_ID = -(2**63)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table in the shared folder and read back.

    Later steps start from the files, so a lost executor costs the repeat of its own tasks
    only, and nothing computed before is computed again.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Most keys that are sent to all tasks to pick rows; beyond, the rows are shuffled by key.
SENT_KEYS = 4_000_000


def picked(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """The ``rows`` whose key, the one column of ``keys``, is among those; NULL never is.

    The keys are written and counted first. Texts then stay where they are as long as few
    enough keys are wanted.
    """
    keys = written(keys, name)
    keys = F.broadcast(keys) if keys.count() <= SENT_KEYS else keys
    return rows.join(keys, keys.columns, "left_semi")


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is its smallest node.

    Alternates two steps until nothing changes: every node hands its smallest neighbour to
    its larger neighbours, then to its smaller ones. Both are joins against one row per
    node, so a node with very many neighbours is split between tasks by adaptive execution,
    and the number of rounds grows with the logarithm of the longest chain. Links between a
    node and itself are allowed and keep it in the result.
    """
    nodes = None
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    nodes = edges
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(down, "a")
        small = small.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            down.select("a", F.col("m").alias("b"))
        )
        new = written(small.where("a > b").distinct(), "links")
        if _same(new, edges):
            break
        edges = new
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    every = nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return every.join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _same(one: DataFrame, other: DataFrame) -> bool:
    """Whether two sets of links are equal, by their counts and sums of hashes."""
    total = [F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    return one.agg(*total).first() == other.where("a > b").agg(*total).first()
