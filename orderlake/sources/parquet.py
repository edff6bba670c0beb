"""Reading Parquet datasets: a folder of part files read as one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.sinks.parquet import folder_column, folder_value


def read_parquet_dataset(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame:
    """Every data file under ``path`` as one table.

    Marker and hidden files (``_SUCCESS``, ``.crc``) are skipped. With ``schema`` the
    columns come back in that order and with those types, which also restores the type
    and position of partition columns.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if schema is not None:
        df = df.select(*schema.fieldNames())
    return df


def read_by_value(spark: SparkSession, path: str, schema: T.StructType, column: str, value: object = None) -> DataFrame:
    """A dataset that ``sinks.parquet.overwrite_by_value`` wrote; with ``value`` only the rows that have it.

    The other values' folders are then not read.
    """
    folder = T.StructField(folder_column(column), T.StringType())
    rows = spark.read.schema(T.StructType([*schema.fields, folder])).parquet(path)
    if value is not None:
        rows = rows.where((F.col(folder.name) == folder_value(F.lit(value))) & (F.col(column) == value))
    return rows.select(*schema.fieldNames())
