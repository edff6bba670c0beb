"""Column clean-up after joins written with expressions.

A join such as ``a.join(b, a.k == b.k)`` keeps both ``k`` columns. Such a result cannot be
written to Parquet and a repeated name cannot be selected. ``drop_repeated_columns``
resolves this by position, comparing names without regard to case as Spark does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_names(df: DataFrame) -> list[str]:
    """Names (lower-cased) that occur more than once among the columns."""
    seen: dict[str, int] = {}
    for name in df.columns:
        seen[name.lower()] = seen.get(name.lower(), 0) + 1
    return [name for name, count in seen.items() if count > 1]


def drop_repeated_columns(df: DataFrame, keep: str = "first") -> DataFrame:
    """Remove repeated column names; rows are untouched.

    ``keep="first"`` keeps the first (left-most) occurrence of each name.
    ``keep="none"`` removes every column whose name repeats, which is what dropping a
    repeated name does in Spark. Applying the step twice changes nothing.
    """
    if keep not in ("first", "none"):
        raise ValueError("keep must be 'first' or 'none'")
    repeated = set(repeated_names(df))
    if not repeated:
        return df
    positional = [f"_c{i}" for i in range(len(df.columns))]
    renamed = df.toDF(*positional)
    kept, seen = [], set()
    for i, name in enumerate(df.columns):
        low = name.lower()
        if low in repeated and (keep == "none" or low in seen):
            continue
        seen.add(low)
        kept.append(F.col(positional[i]).alias(name))
    return renamed.select(*kept)


def drop_if_present(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns by name; a name that is absent is not an error."""
    return df.drop(*names)
