"""Checking source rows before silver is built, and setting faulty ones aside.

Each table is written once, in a folder per set of faults: ``faults=none`` holds the accepted
rows, ``faults=copy+unknown_order`` the rows with both faults. As the faults are in the folder's
name, the files hold the rows as they came.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake import paths
from orderlake.functions.timestamps import PARSED_ORDER_COLUMNS, parse_timestamp
from orderlake.schemas import BY_TABLE

COPY, BAD_TIMESTAMP, UNKNOWN_ORDER = "copy", "bad_timestamp", "unknown_order"
ACCEPTED, QUARANTINED = "accepted", "quarantined"
FAULTS, NO_FAULT = "faults", "none"

#: The faults that each table is checked for.
CHECKS = {
    "shop_orders": [COPY, BAD_TIMESTAMP],
    "order_payments": [COPY, UNKNOWN_ORDER],
    "order_lines": [COPY, UNKNOWN_ORDER],
    "order_reviews": [COPY, UNKNOWN_ORDER],
}


def _numbered_copies(df: DataFrame) -> DataFrame:
    """The rows of ``df`` with ``copy_number``, from 1 among rows that are equal in all columns.

    Equal rows are counted first, so that very many copies of one row travel as one.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.withColumn("copy_number", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).drop("copies")


def with_faults(df: DataFrame, checks: list[str], orders: DataFrame) -> DataFrame:
    """The rows of ``df`` with their ``faults``, joined by ``+`` in the order of ``checks``, or ``none``.

    All rows but one of a group of equal ones are copies. An order's timestamp is bad if it is
    there but isn't one. An ``order_id`` is unknown if no row of ``orders`` has exactly that.
    """
    rows = _numbered_copies(df)
    found: dict[str, Column] = {COPY: F.col("copy_number") > 1}
    if BAD_TIMESTAMP in checks:
        found[BAD_TIMESTAMP] = reduce(Column.__or__, (F.col(c).isNotNull() & parse_timestamp(c).isNull() for c in PARSED_ORDER_COLUMNS))
    if UNKNOWN_ORDER in checks:
        known = orders.select(F.col("order_id").alias("known_id")).where("known_id IS NOT NULL").distinct()
        rows = rows.join(known, F.col("order_id") == F.col("known_id"), "left")
        found[UNKNOWN_ORDER] = F.col("known_id").isNull()
    faults = F.concat_ws("+", *(F.when(found[name], name) for name in checks))
    return rows.select(*df.columns, F.when(faults == "", NO_FAULT).otherwise(faults).alias(FAULTS))


def read_checked(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """All rows of ``table`` that ``quarantine_sources`` wrote, with their ``faults``."""
    schema = T.StructType([*BY_TABLE[table].fields, T.StructField(FAULTS, T.StringType())])
    return spark.read.schema(schema).parquet(paths.join(folder, table))


def accepted_rows(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The rows of ``table`` without faults, as they came; the folders of the others are not read."""
    return read_checked(spark, folder, table).where(F.col(FAULTS) == NO_FAULT).drop(FAULTS)


def quarantined_rows(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The faulty rows of ``table`` as they came, with their ``faults``."""
    return read_checked(spark, folder, table).where(F.col(FAULTS) != NO_FAULT)


def quarantine_sources(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write the rows of each table to ``folder``, parted by their faults, and count both sides.

    ``tables`` holds those of ``CHECKS``. Returns ``table_name``, ``finding`` and
    ``row_count``: accepted and quarantined rows, and the rows with each fault.
    """
    reports = []
    for name, checks in CHECKS.items():
        checked = with_faults(tables[name].select(*BY_TABLE[name].fieldNames()), checks, tables["shop_orders"])
        checked.write.mode("overwrite").partitionBy(FAULTS).parquet(paths.join(folder, name))
        written = read_checked(checked.sparkSession, folder, name)
        fault = lambda check: F.array_contains(F.split(FAULTS, r"\+"), check)
        counts = {ACCEPTED: F.col(FAULTS) == NO_FAULT, QUARANTINED: F.col(FAULTS) != NO_FAULT} | {c: fault(c) for c in checks}
        one_row = written.agg(*(F.count_if(condition).alias(finding) for finding, condition in counts.items()))
        findings = F.explode(F.array(*(F.struct(F.lit(f).alias("finding"), F.col(f).alias("row_count")) for f in counts)))
        reports.append(one_row.select(findings.alias("f")).select(F.lit(name).alias("table_name"), "f.finding", "f.row_count"))
    return reduce(DataFrame.unionAll, reports)
