"""Reference SQL (DuckDB dialect) for the delivery and revenue insights."""

from __future__ import annotations

from orderlake.plans.silver_sql import parse_ts_sql

_DELIVERED = f"""
SELECT DISTINCT order_id, customer_id,
       {parse_ts_sql('order_purchase_timestamp')} AS purchased,
       {parse_ts_sql('order_delivered_customer_date')} AS delivered,
       {parse_ts_sql('order_estimated_delivery_date')} AS estimated
FROM shop_orders WHERE order_status = 'delivered'
"""

#: Per customer state: delivered orders with both dates, late ones and their share.
LATE_DELIVERY_SHARE_SQL = f"""
WITH o AS ({_DELIVERED})
SELECT c.customer_state,
       CAST(count(*) AS BIGINT) AS delivered_orders,
       CAST(count(*) FILTER (WHERE CAST(o.delivered AS DATE) > CAST(o.estimated AS DATE)) AS BIGINT) AS late_orders,
       count(*) FILTER (WHERE CAST(o.delivered AS DATE) > CAST(o.estimated AS DATE)) / count(*) AS late_share
FROM o LEFT JOIN shoppers c ON c.customer_id = o.customer_id
WHERE o.delivered IS NOT NULL AND o.estimated IS NOT NULL
GROUP BY c.customer_state
"""

#: Per seller: delivered orders holding its lines, average and longest delivery days.
SELLER_DELIVERY_PERFORMANCE_SQL = f"""
WITH o AS (SELECT order_id, date_diff('day', CAST(purchased AS DATE), CAST(delivered AS DATE)) AS days FROM ({_DELIVERED})),
     pairs AS (SELECT DISTINCT order_id, seller_id FROM order_lines)
SELECT pairs.seller_id,
       CAST(count(*) AS BIGINT) AS delivered_orders,
       avg(o.days) AS avg_delivery_days,
       CAST(max(o.days) AS INTEGER) AS max_delivery_days
FROM pairs JOIN o ON o.order_id = pairs.order_id
GROUP BY pairs.seller_id
"""

#: Per English category and purchase month: line rows, revenue and freight.
CATEGORY_REVENUE_BY_MONTH_SQL = f"""
WITH m AS (
  SELECT DISTINCT order_id, strftime({parse_ts_sql('order_purchase_timestamp')}, '%Y-%m') AS purchase_month
  FROM shop_orders
)
SELECT t.product_category_name_english, m.purchase_month,
       CAST(count(*) AS BIGINT) AS line_rows,
       round(sum(l.price), 2) AS revenue,
       round(sum(l.freight_value), 2) AS freight
FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_lines) l
JOIN m ON m.order_id = l.order_id
LEFT JOIN catalog_products p ON p.product_id = l.product_id
LEFT JOIN category_names t ON t.product_category_name = p.product_category_name
GROUP BY t.product_category_name_english, m.purchase_month
"""

#: Per delivery-day bucket: scored reviews of delivered orders and their average score.
REVIEW_SCORE_BY_DELIVERY_DAYS_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, date_diff('day', CAST(purchased AS DATE), CAST(delivered AS DATE)) AS days FROM ({_DELIVERED})),
     r AS (SELECT DISTINCT order_id, review_id, review_score FROM order_reviews WHERE review_score IS NOT NULL)
SELECT CASE WHEN o.days < 0 THEN 'negative' WHEN o.days <= 3 THEN '00-03' WHEN o.days <= 7 THEN '04-07'
            WHEN o.days <= 14 THEN '08-14' WHEN o.days <= 30 THEN '15-30' ELSE '31+' END AS delivery_days_bucket,
       CAST(count(*) AS BIGINT) AS reviews,
       avg(r.review_score) AS avg_review_score
FROM r JOIN o ON o.order_id = r.order_id
WHERE o.days IS NOT NULL
GROUP BY 1
"""
