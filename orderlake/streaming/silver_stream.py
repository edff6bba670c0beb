"""Incremental silver: order rows arrive as a stream and are joined to static tables.

Each micro-batch of new order rows is parsed and joined exactly as the batch silver
build does (``plans.silver.build_silver``) against the static tables, and its rows are
written to their own folder ``<output>/batch-<id>``. The checkpoint records which source
files each batch consumed; a batch that is replayed after a stop overwrites its own
folder, so a restarted query loses nothing and writes nothing twice. Read the result
with ``read_stream_output``.

The static sides are prepared once when the query starts (``plans.silver.prepare_sides``);
given ``prepared_dir``, the payments and the enriched lines are written there as Parquet,
so batches scan two prepared tables instead of re-running the product, seller and
translation joins. Within a batch, customers and the prepared sides are first narrowed by
semi-joins to what the batch's orders refer to. The batch is cached and counted before, so
Spark knows its size in bytes: it broadcasts the ids of a small batch, and the large static
tables are then scanned but not shuffled.

No watermark is set: there is no windowed state to expire, so late rows (old purchase
times arriving after newer ones) are joined and kept like any other.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlake import schemas
from orderlake.plans.silver import (
    SILVER_COLUMNS,
    JoinOptions,
    OrderSides,
    build_silver,
    materialize_sides,
    prepare_sides,
)
from orderlake.sources.tables import SourceTables


def order_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """New order files under ``source`` as a stream of order rows (text timestamps)."""
    reader = spark.readStream.format(fmt).schema(schemas.ORDERS).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def narrow_sides(sides: OrderSides, orders: DataFrame) -> OrderSides:
    """``sides`` restricted to the customers, payments and lines that ``orders`` refer to."""
    customers = sides.customers.join(orders.select("customer_id"), "customer_id", "left_semi")
    rights = [side.join(orders.select("order_id"), "order_id", "left_semi") for side in sides.rights]
    return OrderSides(customers, rights, sides.hot)


def silver_batch(
    static: SourceTables, orders: DataFrame, sides: OrderSides, opts: JoinOptions | None = None
) -> DataFrame:
    """The silver rows of one batch of order rows, joined to the prepared sides."""
    return build_silver(static.with_(orders=orders), opts=opts, sides=narrow_sides(sides, orders))


def read_stream_output(spark: SparkSession, output: str) -> DataFrame:
    """Every row written by the stream so far (all batch folders)."""
    return spark.read.option("recursiveFileLookup", "true").parquet(output).select(*SILVER_COLUMNS)


def start_silver_stream(
    spark: SparkSession,
    static: SourceTables,
    source: str,
    output: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    opts: JoinOptions | None = None,
    prepared_dir: str | None = None,
) -> StreamingQuery:
    """Start writing silver rows for new order files under ``output``.

    ``available_now`` processes what has arrived (in batches of ``max_files_per_trigger``
    files) and stops; otherwise the query keeps watching ``source``.
    """
    sides = prepare_sides(static, opts=opts)
    if prepared_dir:
        sides = materialize_sides(sides, prepared_dir)
    root = output.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            batch.count()  # fills the cache, which tells the planner the batch's size
            rows = silver_batch(static, batch, sides, opts)
            rows.write.mode("overwrite").parquet(f"{root}/batch-{batch_id:012d}")
        finally:
            batch.unpersist()

    writer = (
        order_stream(spark, source, fmt, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
