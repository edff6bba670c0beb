"""The lake's copy of the payments table, kept up to date from the store's change log.

Copying the whole table each time costs as much as the table is large. A change log only has
what changed: each change names its payment by ``order_id`` and ``payment_sequential`` and has
a ``version`` that grows with every change to that payment, so changes may arrive repeated and
in any order. The greatest version wins. Deleted payments are remembered with theirs, or a late
insert would bring them back.

The copy is divided into buckets by payment. A micro-batch reads and rewrites the buckets that
it has changes for, into a folder of its own, and then writes a list of where each bucket's
present rows are. Readers follow the last list. A run that stops in between leaves the list as
it was, and a batch that runs again writes the same folder and list again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderlake import paths
from orderlake.schemas import PAYMENTS

KEY = ["order_id", "payment_sequential"]
#: ``change`` is insert, update or delete; a deleted payment's values may be missing.
CHANGES = T.StructType([*PAYMENTS.fields, T.StructField("change", T.StringType()), T.StructField("version", T.LongType())])
PLACES = "bucket int, batch long"
DELETE = "delete"


def _folder(kind: str, batch_id: int) -> str:
    return f"{kind}-{batch_id:012d}"


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64(*KEY), F.lit(buckets)).cast("int")


def _places(spark: SparkSession, copy: str, before: int | None = None) -> dict[int, int]:
    """The batch that holds each bucket's present rows, by the last complete list (of a batch before ``before``)."""
    lists = [n for n in paths.list_names(spark, copy) if n.startswith("list-") and (before is None or n < _folder("list", before))]
    lists = [n for n in lists if paths.exists(spark, paths.join(copy, n, "_SUCCESS"))]
    return dict(spark.read.schema(PLACES).parquet(paths.join(copy, lists[-1])).collect()) if lists else {}


def _rows(spark: SparkSession, copy: str, places: dict[int, int]) -> DataFrame:
    """The latest change of every payment in the given buckets."""
    folders = [paths.join(copy, _folder("rows", batch), f"bucket={bucket}") for bucket, batch in sorted(places.items())]
    return spark.read.schema(CHANGES).parquet(*folders) if folders else spark.createDataFrame([], CHANGES)


def latest_changes(changes: DataFrame) -> DataFrame:
    """The change with the greatest version of each payment."""
    last = F.max_by(F.struct(*CHANGES.fieldNames()), "version").alias("last")
    return changes.groupBy(*(F.col(k).alias(f"_{k}") for k in KEY)).agg(last).select("last.*")


def apply_changes(changes: DataFrame, copy: str, batch_id: int, buckets: int) -> None:
    """Bring the copy up to date with one batch of changes."""
    spark = changes.sparkSession
    changes = latest_changes(changes.select(*CHANGES.fieldNames())).withColumn("bucket", _bucket(buckets)).persist()
    try:
        touched = {row.bucket for row in changes.select("bucket").distinct().collect()}
        if not touched:
            return
        places = _places(spark, copy, before=batch_id)
        present = _rows(spark, copy, {b: batch for b, batch in places.items() if b in touched})
        rows = latest_changes(changes.drop("bucket").unionByName(present)).withColumn("bucket", _bucket(buckets))
        rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(paths.join(copy, _folder("rows", batch_id)))
        places |= dict.fromkeys(touched, batch_id)
        spark.createDataFrame(sorted(places.items()), PLACES).coalesce(1).write.mode("overwrite").parquet(paths.join(copy, _folder("list", batch_id)))
    finally:
        changes.unpersist()


def read_payments_copy(spark: SparkSession, copy: str) -> DataFrame:
    """The payments as of the last complete batch, one row each."""
    rows = _rows(spark, copy, _places(spark, copy))
    return rows.where(F.col("change") != DELETE).select(*PAYMENTS.fieldNames())


def start_payment_changes(
    spark: SparkSession,
    source: str,
    copy: str,
    checkpoint: str,
    buckets: int = 64,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start applying change files (Parquet, ``CHANGES``) that arrive in ``source`` to the copy.

    ``copy`` belongs to ``checkpoint``, and ``buckets`` must stay the same for both. Take as
    many buckets as keep one at a size that is cheap to rewrite.
    """
    stream = spark.readStream.schema(CHANGES)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = stream.parquet(source).writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda changes, batch_id: apply_changes(changes, copy, batch_id, buckets))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()
