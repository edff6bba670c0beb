"""One spelling for each city in customer, seller and geolocation data.

Cities are written in many ways: in other cases, with doubled spaces, without accents, or with
accents encoded apart from their letters. Every spelling is counted first, so that the work on
text is done once for a spelling, not for each row that has it.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake import paths

#: The city column of each table.
CITY_COLUMNS = {"shoppers": "customer_city", "merchants": "seller_city", "zip_geo": "geolocation_city"}


def tidy_name(name: str) -> str:
    """Lower case, accents joined to their letters, single spaces."""
    return " ".join(unicodedata.normalize("NFC", name.lower()).split())


def plain_name(name: str) -> str:
    """A tidy name without accents."""
    apart = unicodedata.normalize("NFD", tidy_name(name))
    return " ".join(unicodedata.normalize("NFC", "".join(c for c in apart if not unicodedata.category(c).startswith("M"))).split())


@F.arrow_udf(T.StringType())
def _tidy(names: pa.Array) -> pa.Array:
    return pa.array([None if n is None else tidy_name(n) for n in names.to_pylist()], pa.string())


@F.arrow_udf(T.StringType())
def _plain(names: pa.Array) -> pa.Array:
    return pa.array([None if n is None else plain_name(n) for n in names.to_pylist()], pa.string())


def standard_cities(tables: dict[str, DataFrame]) -> DataFrame:
    """Every spelling in ``CITY_COLUMNS`` with its ``row_count`` and the ``standard_city`` that it stands for.

    Spellings that differ in case, white space or accents only name the same city. The standard
    is its most frequent tidy form; of equally frequent ones the last in code point order,
    which prefers accents.
    """
    every = reduce(DataFrame.unionAll, [tables[name].select(F.col(column).alias("city")) for name, column in CITY_COLUMNS.items()])
    spellings = every.where("city IS NOT NULL").groupBy("city").agg(F.count(F.lit(1)).alias("row_count"))
    spellings = spellings.withColumns({"tidy": _tidy("city"), "plain": _plain("city")})
    forms = spellings.groupBy("plain", "tidy").agg(F.sum("row_count").alias("rows"))
    standard = forms.groupBy("plain").agg(F.max_by("tidy", F.struct("rows", "tidy")).alias("standard_city"))
    return spellings.join(standard, "plain").select("city", "row_count", "standard_city")


def unify_city_spellings(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write the three tables to ``folder`` with standard cities; return what ``standard_cities`` found."""
    spark = tables["shoppers"].sparkSession
    target = paths.join(folder, "city_spellings")
    found = standard_cities(tables)
    found.write.mode("overwrite").parquet(target)
    found = spark.read.schema(found.schema).parquet(target)
    spellings = found.select(F.col("city").alias("spelling"), "standard_city")
    for name, column in CITY_COLUMNS.items():
        joined = tables[name].join(spellings, F.col(column) == F.col("spelling"), "left")
        changed = joined.withColumn(column, F.col("standard_city")).select(*tables[name].columns)
        changed.write.mode("overwrite").parquet(paths.join(folder, name))
    return found
