"""Reference SQL (DuckDB dialect) for the sales lines of the star schema."""

from __future__ import annotations

from orderlake.plans.silver_sql import parse_ts_sql

#: Lines of delivered orders, each once.
SALES_LINES_SQL = f"""
WITH o AS (
  SELECT DISTINCT order_id, customer_id, CAST({parse_ts_sql('order_purchase_timestamp')} AS DATE) AS purchase_date,
         CAST({parse_ts_sql('order_delivered_customer_date')} AS DATE) AS delivered
  FROM shop_orders WHERE order_status = 'delivered'
)
SELECT l.order_id, l.order_item_id, o.customer_id, l.product_id, l.seller_id, o.purchase_date,
       CAST(date_diff('day', o.purchase_date, o.delivered) AS INTEGER) AS time_taken_to_deliver, l.price, l.freight_value
FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_lines) l JOIN o ON o.order_id = l.order_id
"""
