"""Every job with reference SQL returns what DuckDB computes from the same tables."""

import pytest

from compare import assert_same_rows, duck_connection, rows_of, tables_dir
from orderlake import jobs
from orderlake.jobs_sql import REFERENCE_SQL, SOURCE_TABLES


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    folder = tables_dir(request.param)
    return folder, duck_connection(folder, SOURCE_TABLES)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, scale, name):
    folder, con = scale
    got = getattr(jobs, name)(spark, folder).toPandas()
    assert_same_rows(got, con.sql(REFERENCE_SQL[name]).df())


def test_strict_parse_fails_on_the_tables(spark):
    with pytest.raises(Exception, match="unparseable timestamp"):
        jobs.order_timestamps_parse_strict(spark, tables_dir("sf0.001")).collect()


def test_preview_returns_silver_rows(spark):
    folder = tables_dir("sf0.001")
    preview = jobs.silver_preview_rows(spark, folder).toPandas()
    assert len(preview) == 100
    silver = jobs.silver_orders_build(spark, folder)
    assert list(preview.columns) == silver.columns
    joined, picked = rows_of(silver.toPandas()), rows_of(preview)
    assert all(joined[row] >= n for row, n in picked.items())
