"""Reference SQL (DuckDB dialect) for the counts of accepted and quarantined source rows."""

from __future__ import annotations

from orderlake.functions.timestamps import PARSED_ORDER_COLUMNS
from orderlake.plans.silver_sql import parse_ts_sql

_BAD_TIMESTAMP = " OR ".join(f"({c} IS NOT NULL AND {parse_ts_sql(c)} IS NULL)" for c in PARSED_ORDER_COLUMNS)
_UNKNOWN_ORDER = "NOT coalesce(order_id IN (SELECT order_id FROM shop_orders), false)"


def _findings(table: str, fault: str, condition: str) -> str:
    return f"""
SELECT '{table}' AS table_name, unnest(['accepted', 'quarantined', 'copy', '{fault}']) AS finding,
       unnest([count(*) FILTER (WHERE NOT copied AND NOT faulty), count(*) FILTER (WHERE copied OR faulty),
               count(*) FILTER (WHERE copied), count(*) FILTER (WHERE faulty)]) AS row_count
FROM (SELECT row_number() OVER (PARTITION BY x) > 1 AS copied, {condition} AS faulty FROM (SELECT *, {table} AS x FROM {table}))"""


#: Per table: accepted rows, quarantined rows and the rows with each fault.
SOURCE_QUARANTINE_SQL = " UNION ALL ".join([
    _findings("shop_orders", "bad_timestamp", _BAD_TIMESTAMP),
    *(_findings(table, "unknown_order", _UNKNOWN_ORDER) for table in ("order_payments", "order_lines", "order_reviews")),
])
