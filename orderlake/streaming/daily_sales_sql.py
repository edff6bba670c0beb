"""Reference SQL (DuckDB dialect) for the daily totals once all rows have arrived."""

from __future__ import annotations

from orderlake.plans.silver_sql import parse_ts_sql

#: Orders purchased on each day and the price of their lines, each order and line once.
DAILY_SALES_SQL = f"""
WITH o AS (
  SELECT DISTINCT order_id, CAST({parse_ts_sql('order_purchase_timestamp')} AS DATE) AS sales_date FROM shop_orders
), l AS (
  SELECT order_id, sum(CAST(round(price, 2) AS DECIMAL(18,2))) AS sales
  FROM (SELECT DISTINCT order_id, order_item_id, price FROM order_lines) GROUP BY order_id
)
SELECT sales_date, CAST(count(*) AS BIGINT) AS orders, CAST(coalesce(sum(sales), 0) AS DECIMAL(18,2)) AS sales
FROM o LEFT JOIN l USING (order_id) WHERE sales_date IS NOT NULL GROUP BY sales_date
"""
