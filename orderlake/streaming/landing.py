"""Copy CSV files into bronze as they land, each exactly once.

One streaming query per table watches that table's files in the landing area (a path or
glob) and appends their records, all columns as text, to the table's bronze CSV folder.
The checkpoint remembers which files were copied, so a restarted query copies only new
files; the file sink's commit log makes readers of the bronze folder see each landed
file's records once, even if a batch was interrupted half-written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderlake.sources.csv import READ_OPTIONS, WRITE_OPTIONS, read_csv_text


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def landed_files(spark: SparkSession, pattern: str, columns: list[str], max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of CSV files (with a header) matching ``pattern``, as a stream of text rows."""
    reader = (
        spark.readStream.options(**READ_OPTIONS)
        .option("header", "true")
        .option("multiLine", "true")
        .schema(text_schema(columns))
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(pattern)


def start_landing_copy(
    spark: SparkSession,
    pattern: str,
    columns: list[str],
    bronze_table_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start copying landed files matching ``pattern`` into ``bronze_table_dir``."""
    rows = landed_files(spark, pattern, columns, max_files_per_trigger)
    writer = (
        rows.writeStream.format("csv")
        .options(**WRITE_OPTIONS)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(bronze_table_dir)


def bronze_record_count(spark: SparkSession, bronze_table_dir: str, columns: list[str], table: str) -> DataFrame:
    """One row (table_name, row_count) for a bronze folder written by the copy stream."""
    return (
        read_csv_text(spark, bronze_table_dir, columns, multi_line=True)
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(table).alias("table_name"), "row_count")
    )
