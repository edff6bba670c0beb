"""Test helpers: the test-table folders, DuckDB connections, order-insensitive
comparison of results, and plan text."""

from __future__ import annotations

import contextlib
import io
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pandas as pd


def tables_dir(scale: str) -> str:
    """A folder of test tables; TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1 and odd."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_connection(tables_dir: str, names) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _canon(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (pd.Timestamp,)) or hasattr(value, "isoformat") and not isinstance(value, str):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float, Decimal)):
        return round(float(value), 6)
    if hasattr(value, "item"):
        return _canon(value.item())
    return value


def rows_of(pdf: pd.DataFrame) -> Counter:
    cols = list(pdf.columns)
    out = Counter()
    for rec in pdf.itertuples(index=False, name=None):
        out[tuple(_canon(v) for v in rec)] += 1
    return out


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, check_columns: bool = True) -> None:
    if check_columns:
        assert list(spark_pdf.columns) == list(duck_pdf.columns), (
            list(spark_pdf.columns),
            list(duck_pdf.columns),
        )
    assert len(spark_pdf) == len(duck_pdf), (len(spark_pdf), len(duck_pdf))
    a, b = rows_of(spark_pdf), rows_of(duck_pdf)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(f"rows differ\nspark only: {only_a}\nduckdb only: {only_b}")


def plan_text(df, mode: str = "formatted") -> str:
    """The text that ``df.explain(mode)`` prints."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()
