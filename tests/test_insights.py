"""Insights and jobs over small tables written by hand."""


import pytest

from orderlake import jobs
from compare import tables_dir


def test_strict_parse_fails_whatever_is_read_of_it(spark):
    with pytest.raises(Exception, match="unparseable timestamp"):
        jobs.order_timestamps_parse_strict(spark, tables_dir("sf0.01")).count()


def test_partitioned_silver_keeps_empty_text(spark, monkeypatch):
    rows = [("a", ""), ("b", None), ("c", "x/y"), ("d", "=")]
    monkeypatch.setattr(jobs, "build_silver", lambda _: spark.createDataFrame(rows, "order_id string, approved string"))
    back = jobs.silver_orders_partitioned(spark, tables_dir("sf0.001"), partition_by="approved")
    assert sorted(tuple(r) for r in back.collect()) == rows
