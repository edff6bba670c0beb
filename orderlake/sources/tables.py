"""Reading the source tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table. The silver build needs seven of them;
``SourceTables`` bundles them so that the jobs can be written against DataFrames and fed
from Parquet, bronze CSV or a stream alike.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table; Parquet keeps column pruning and filter pushdown at the scan."""
    return spark.read.parquet(table_path(root, name))


@dataclass(frozen=True)
class SourceTables:
    """The seven inputs of the silver order table."""

    orders: DataFrame
    customers: DataFrame
    payments: DataFrame
    order_lines: DataFrame
    products: DataFrame
    sellers: DataFrame
    translations: DataFrame

    def with_(self, **changes: DataFrame) -> "SourceTables":
        return replace(self, **changes)


#: The table names under which the silver inputs are stored.
SILVER_INPUTS = {
    "orders": "shop_orders",
    "customers": "shoppers",
    "payments": "order_payments",
    "order_lines": "order_lines",
    "products": "catalog_products",
    "sellers": "merchants",
    "translations": "category_names",
}


def load_source_tables(spark: SparkSession, root: str) -> SourceTables:
    """Lazily open the seven silver inputs stored as Parquet under ``root``."""
    return SourceTables(**{field: read_table(spark, root, name) for field, name in SILVER_INPUTS.items()})
