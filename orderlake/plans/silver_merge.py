"""Bringing a stored silver dataset up to date from newer exports, order by order.

Rebuilding silver writes every row again, though from one day to the next few orders change.
``merge_silver`` finds the orders whose silver rows would differ from the stored ones, be it
for a new status, a late payment, a changed product or a withdrawn order, and replaces these
only. The dataset has a folder per purchase month, and months without a changed order are not
touched.

To compare an order, its silver rows need not be built. They are all combinations of its
copies, its payments and its lines, so the number of rows and three sums of hashes, over the
columns of each of the three sides, tell whether two sets of rows are the same. For the stored
dataset the sums are taken over its rows; for the exports they follow from the sums of each
side and the number of rows on the other two. Rows are hashed where they are read, so that only
hashes are shuffled, and no ids or texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import paths
from orderlake.functions import timestamps as ts
from orderlake.plans.silver import (
    CUSTOMER_COLUMNS, DELIVERY_DAYS, LINE_COLUMNS, ORDER_COLUMNS, PAYMENT_COLUMNS, PRODUCT_COLUMNS, SELLER_COLUMNS,
    TRANSLATION_COLUMNS, JoinOptions, build_silver, translation_lookup,
)
from orderlake.session import new_run_dir, temporary_run_dirs
from orderlake.sources.tables import SourceTables

#: The folder column: the month of purchase as yyyy-MM, or NO_MONTH without a purchase time.
MONTH = "purchase_month"
NO_MONTH = "none"

#: The columns that each side of the join adds to silver, by the table that they come from.
SIDES = {
    "order": [ORDER_COLUMNS + [DELIVERY_DAYS], CUSTOMER_COLUMNS],
    "payment": [PAYMENT_COLUMNS],
    "line": [LINE_COLUMNS, PRODUCT_COLUMNS + TRANSLATION_COLUMNS, SELLER_COLUMNS],
}

#: A hash of ``order_id``. Orders are told apart by it, as it is a quarter of an id's size. Should two
#: orders share one, both are replaced whenever one is, and at worst at every merge.
KEY = "order_key"
#: Most keys of changed orders that are sent to all tasks; beyond, rows are shuffled to find those of changed orders.
SENT_KEYS = 2_000_000


def purchase_month(purchased: str | Column = "order_purchase_timestamp") -> Column:
    return F.coalesce(F.date_format(purchased, "yyyy-MM"), F.lit(NO_MONTH))


def _with_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn(KEY, F.xxhash64("order_id"))


def _hash(columns: list[str], missing: bool = False) -> Column:
    """A hash of some columns of a row. Hashing skips NULLs, so which columns are NULL is hashed too."""
    values = [F.lit(None) if missing else F.col(c) for c in columns]
    return F.xxhash64(*values, *(c.isNull() for c in values))


def _halves(hashes: list[Column]) -> list[Column]:
    """A 62-bit hash of the hashes of one side's tables, in two numbers whose sums stay small."""
    hashed = F.xxhash64(*hashes)
    return [F.shiftrightunsigned(hashed, 33), hashed.bitwiseAND(F.lit((1 << 31) - 1))]


def _numbers(side: str, hashes: list[Column], prefix: str = "") -> list[Column]:
    return [half.alias(f"{prefix}{side}{i}") for i, half in enumerate(_halves(hashes))]


def _stored_hashes(silver: DataFrame) -> DataFrame:
    """Every row of a silver dataset as its order's key and the hashes of its three sides."""
    sides = [c for side, tables in SIDES.items() for c in _numbers(side, [_hash(columns) for columns in tables], "stored_")]
    return _with_key(silver).select(KEY, F.lit(1).alias("stored_rows"), *sides)


def _looked_up(rows: DataFrame, lookup: DataFrame, key: str, columns: list[str], name: str) -> DataFrame:
    """``rows`` left-joined to a hash of the lookup's columns in place of the columns; ids are matched by their hashes."""
    hashed_id = F.when(F.col(key).isNotNull(), F.xxhash64(key)).alias(f"{name}_key")
    found = rows.withColumn(f"{name}_key", hashed_id).drop(key).join(lookup.select(hashed_id, _hash(columns).alias(name)), f"{name}_key", "left")
    return found.drop(f"{name}_key").withColumn(name, F.coalesce(name, _hash(columns, missing=True)))


def _export_hashes(t: SourceTables) -> list[DataFrame]:
    """Orders, payments and lines, each row as its order's key and the hash of what it adds to silver."""
    (order, customer), (payment,), (line, product, seller) = SIDES.values()
    orders = _with_key(ts.with_delivery_days(ts.parse_order_timestamps(t.orders), DELIVERY_DAYS)).select(KEY, "customer_id", _hash(order).alias("order"))
    orders = _looked_up(orders, t.customers, "customer_id", customer, "customer")
    # Rows without an order's id belong to no order, not even to one that lacks its id.
    payments, lines = (_with_key(rows.where("order_id IS NOT NULL")) for rows in (t.payments, t.order_lines))
    lines = _looked_up(lines.select(KEY, "product_id", "seller_id", _hash(line).alias("line")), t.sellers, "seller_id", seller, "seller")
    products = t.products.join(translation_lookup(t.translations), "product_category_name", "left")
    lines = _looked_up(lines, products, "product_id", product, "product")
    hashes = {"order": (orders, ["order", "customer"]), "payment": (payments.select(KEY, _hash(payment).alias("payment")), ["payment"]),
              "line": (lines, ["line", "product", "seller"])}
    return [rows.select(KEY, F.lit(1).alias(f"{side}_rows"), *_numbers(side, [F.col(c) for c in names])) for side, (rows, names) in hashes.items()]


def changed_keys(silver: DataFrame, t: SourceTables) -> DataFrame:
    """The key of every order whose rows in ``silver`` aren't those that ``t`` gives.

    Payments aren't joined to lines for it, and what is shuffled are hashes, once for each row.
    """
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [_stored_hashes(silver), *_export_hashes(t)])
    sums = every.groupBy(KEY).agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,0)").alias(c) for c in every.columns if c != KEY))
    for side in ("payment", "line"):
        # An order without any has one row of NULLs.
        nothing = _halves([_hash(columns, missing=True) for columns in SIDES[side]])
        values = {f"{side}{i}": half for i, half in enumerate(nothing)} | {f"{side}_rows": F.lit(1)}
        none = F.col(f"{side}_rows") == 0
        sums = sums.withColumns({name: F.when(none, value.cast("decimal(38,0)")).otherwise(F.col(name)) for name, value in values.items()})
    # A row of one side is in as many silver rows as the other sides have combinations.
    times = lambda sides: reduce(Column.__mul__, (F.col(f"{side}_rows") for side in sides))
    wanted = {f"{side}{i}": F.col(f"{side}{i}") * times(other for other in SIDES if other != side) for side in SIDES for i in range(2)}
    wanted["rows"] = times(SIDES)
    return sums.where(reduce(Column.__or__, (F.col(f"stored_{name}") != value for name, value in wanted.items()))).select(KEY)


def changed_orders(silver: DataFrame, t: SourceTables) -> DataFrame:
    """The ``order_id`` of every order whose rows in ``silver`` aren't those that ``t`` gives."""
    every = silver.select("order_id").unionByName(t.orders.select("order_id"))
    return _of_orders(every, changed_keys(silver, t)).distinct()


def read_merged_silver(spark: SparkSession, path: str) -> DataFrame:
    """All columns of a dataset that ``merge_silver`` keeps, with ``purchase_month``. A filter on that skips folders."""
    return spark.read.parquet(path).withColumn(MONTH, F.col(MONTH).cast("string"))


def _of_orders(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of the orders with one of ``keys``, or with ``left_anti`` of all others; a missing id is an id like any other."""
    return _with_key(rows).join(keys, KEY, how).drop(KEY)


def merge_silver(t: SourceTables, path: str, opts: JoinOptions | None = None) -> int:
    """Make the silver dataset at ``path`` what ``t`` gives; return how many orders changed.

    The dataset is one that this function wrote, or none yet. Orders that are new, changed in
    any column of any table, or gone from the exports are replaced; of all others the rows
    stay. Merging the same exports again finds no change and writes nothing.

    New files of a month are written beside the old ones, which are replaced when all are
    complete. If a run stops while months are being replaced, the next one finds the orders
    that are still old and replaces them.
    """
    with temporary_run_dirs(t.orders.sparkSession):
        return _merge(t, path, opts)


def _merge(t: SourceTables, path: str, opts: JoinOptions | None) -> int:
    spark = t.orders.sparkSession
    if not paths.has_entries(spark, path):
        silver = build_silver(t, opts=opts).withColumn(MONTH, purchase_month())
        silver.hint("rebalance", MONTH).write.partitionBy(MONTH).mode("overwrite").parquet(path)
        return t.orders.select("order_id").distinct().count()

    stored = read_merged_silver(spark, path)
    folder = new_run_dir(spark, "silver-changes")
    changed_keys(stored, t).write.parquet(f"{folder}/orders")
    changed = spark.read.schema(f"{KEY} long").parquet(f"{folder}/orders")
    count = changed.count()
    if not count:
        return 0
    few = count <= SENT_KEYS
    changed = F.broadcast(changed) if few else changed

    orders = _of_orders(t.orders, changed)
    months = lambda df: {row[MONTH] for row in df.select(MONTH).distinct().collect()}
    new_months = months(orders.withColumn(MONTH, purchase_month(ts.parse_timestamp("order_purchase_timestamp"))))
    old_months = months(_of_orders(stored, changed))
    touched = F.col(MONTH).isin(sorted(new_months | old_months))
    kept = _of_orders(stored.where(touched), changed, "left_anti")
    emptied = old_months - new_months - months(kept)

    narrowed = t.with_(orders=orders)
    if few:
        # Otherwise this would be one more shuffle, and the joins to the orders leave out the rest anyway.
        narrowed = narrowed.with_(payments=_of_orders(t.payments, changed), order_lines=_of_orders(t.order_lines, changed))
    rows = build_silver(narrowed, opts=opts).withColumn(MONTH, purchase_month()).unionByName(kept)
    writer = rows.hint("rebalance", MONTH).write.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(MONTH).mode("overwrite").parquet(path)
    for month in sorted(emptied):
        # A month that lost all its orders has no rows to be replaced by.
        stored.drop(MONTH).limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{MONTH}={month}")
    return count
