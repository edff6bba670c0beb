"""Daily order counts and sales, kept up to date while orders and their lines arrive as two streams.

A line may come before its order or long after it, and either may come again. So every order and
every line is kept once, for good, in tables beside the totals: no row may be dropped for being
late. A micro-batch keeps those of its rows that are new, and joins new lines to all orders and
new orders to the lines that waited for them. What this adds to a day goes to the totals at once.

Each micro-batch adds its changes to the totals of the batch before and writes them as a
snapshot of its own. A batch that runs again after a stop starts from the same tables and
replaces its own part, so restarts change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake import paths, schemas
from orderlake.functions import timestamps as ts
from orderlake.session import apply_settings

#: A snapshot: totals by day (since 1970), money in cents.
TOTALS = "day int, orders bigint, cents bigint"
SNAPSHOT = "totals-"

#: The kept rows, each with the batch that it came in.
ORDERS = "order_id string, day int, batch bigint"
LINES = "order_id string, order_item_id int, cents bigint, batch bigint"
#: So many parts of the kept rows are merged into one.
MERGED = 10


def _arrivals(spark: SparkSession, source: str, schema, options: dict[str, str]) -> DataFrame:
    return spark.readStream.schema(schema).options(**options).parquet(source)


def _rows(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """What counts of the source rows of both streams, in one."""
    purchased = F.unix_date(F.to_date(ts.parse_timestamp("order_purchase_timestamp")))
    orders = orders.select("order_id", purchased.alias("day"), F.lit(True).alias("is_order"))
    cents = F.coalesce(F.round(F.col("price") * 100).cast("bigint"), F.lit(0))
    lines = lines.select("order_id", "order_item_id", cents.alias("cents"), F.lit(False).alias("is_order"))
    return orders.unionByName(lines, allowMissingColumns=True).where(F.col("order_id").isNotNull())


def _span(batch_id: int) -> int:
    """How many batches, up to this one, the part of kept rows that it writes holds."""
    span = 1
    while (batch_id + 1) % (span * MERGED) == 0:
        span *= MERGED
    return span


def _part(output: str, table: str, batch_id: int) -> str:
    return paths.join(output, f"{table}-{batch_id:012d}")


def _kept(spark: SparkSession, output: str, table: str, schema: str, last: int, first: int = 0) -> DataFrame:
    """The rows kept from batch ``first`` to batch ``last``."""
    parts = []
    while last >= first:
        parts.append(_part(output, table, last))
        last -= _span(last)
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)


def _keep_new(rows: DataFrame, output: str, table: str, schema: str, key: list[str], batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Write the rows whose key no earlier batch had; return them, and those kept before."""
    spark = rows.sparkSession
    before = _kept(spark, output, table, schema, batch_id - 1)
    known = before.select(*(F.col(c).alias(f"known_{c}") for c in key))
    same = [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in key]
    new = rows.dropDuplicates(key).join(known, same, "left_anti").withColumn("batch", F.lit(batch_id).cast("bigint"))
    new = new.select(*before.columns)
    if _span(batch_id) > 1:
        new = new.unionByName(_kept(spark, output, table, schema, batch_id - 1, batch_id - _span(batch_id) + 1))
    new.write.mode("overwrite").parquet(_part(output, table, batch_id))
    written = spark.read.schema(schema).parquet(_part(output, table, batch_id))
    return written.where(F.col("batch") == batch_id), before


def _daily_changes(rows: DataFrame, output: str, batch_id: int) -> DataFrame:
    """What a batch of rows adds to the daily totals.

    Orders without a purchase time, lines whose order hasn't arrived and repeated rows add nothing.
    """
    orders, orders_before = _keep_new(rows.where("is_order"), output, "orders", ORDERS, ["order_id"], batch_id)
    lines, lines_before = _keep_new(rows.where("not is_order"), output, "lines", LINES, ["order_id", "order_item_id"], batch_id)
    sold = lines.join(orders.unionByName(orders_before), "order_id").select("day", "cents")
    waited = lines_before.join(orders, "order_id").select("day", "cents")
    sales = sold.unionByName(waited).withColumn("orders", F.lit(0).cast("bigint"))
    counted = orders.select("day", F.lit(0).cast("bigint").alias("cents"), F.lit(1).cast("bigint").alias("orders"))
    return counted.unionByName(sales).where(F.col("day").isNotNull())


def _snapshots(spark: SparkSession, output: str) -> list[str]:
    """Complete snapshots, oldest first."""
    names = [name for name in paths.list_names(spark, output) if name.startswith(SNAPSHOT)]
    return [name for name in names if paths.exists(spark, paths.join(output, name, "_SUCCESS"))]


def _name(batch_id: int) -> str:
    return f"{SNAPSHOT}{batch_id:012d}"


def read_daily_sales(spark: SparkSession, output: str) -> DataFrame:
    """``sales_date``, ``orders`` and ``sales`` as of the last complete batch."""
    snapshots = _snapshots(spark, output)
    totals = spark.read.schema(TOTALS).parquet(paths.join(output, snapshots[-1])) if snapshots else spark.createDataFrame([], TOTALS)
    sales = (F.col("cents").cast("decimal(20,0)") / 100).cast("decimal(18,2)")
    return totals.select(F.date_from_unix_date("day").alias("sales_date"), "orders", sales.alias("sales"))


def start_daily_sales(
    spark: SparkSession,
    orders_source: str,
    lines_source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start counting order and line files (Parquet) that arrive in two folders.

    ``output`` belongs to ``checkpoint``: start both anew together. ``available_now`` handles
    what has arrived and stops; otherwise the query keeps watching both folders.
    """
    options = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    orders = _arrivals(spark, orders_source, schemas.ORDERS, options)
    lines = _arrivals(spark, lines_source, schemas.ORDER_LINES, options)

    def add_to_totals(rows: DataFrame, batch_id: int) -> None:
        session = rows.sparkSession
        # A stream's own session may have adaptive execution off.
        apply_settings(session)
        rows.persist()
        changes = _daily_changes(rows, output, batch_id)
        before = [name for name in _snapshots(session, output) if name < _name(batch_id)]
        if before:
            changes = changes.unionByName(session.read.schema(TOTALS).parquet(paths.join(output, before[-1])))
        totals = changes.groupBy("day").agg(F.sum("orders").alias("orders"), F.sum("cents").alias("cents"))
        totals.write.mode("overwrite").parquet(paths.join(output, _name(batch_id)))
        rows.unpersist()

    writer = _rows(orders, lines).writeStream.foreachBatch(add_to_totals).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()
