"""Reference SQL (DuckDB dialect) for baskets, customer scores, shipping lanes and complaint words."""

from __future__ import annotations

from orderlake.plans.silver_sql import parse_ts_sql

_ORDERS = f"""
SELECT DISTINCT order_id, customer_id,
       CAST({parse_ts_sql('order_purchase_timestamp')} AS DATE) AS purchased,
       CAST({parse_ts_sql('order_delivered_customer_date')} AS DATE) AS delivered
FROM shop_orders
"""

#: Every pair of products with an order in common, the orders of both and of each, and the lift.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL),
     n AS (SELECT count(DISTINCT order_id) AS n FROM held),
     one AS (SELECT product_id, CAST(count(*) AS BIGINT) AS orders FROM held GROUP BY product_id),
     pairs AS (
       SELECT a.product_id AS product_a, b.product_id AS product_b, CAST(count(*) AS BIGINT) AS orders_together
       FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2
     )
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together * n.n / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs JOIN one a ON a.product_id = product_a JOIN one b ON b.product_id = product_b, n
"""

#: Purchases of every person and scores by the share of customers who did strictly worse.
CUSTOMER_VALUE_SCORES_SQL = f"""
WITH o AS ({_ORDERS}),
     p AS (
       SELECT order_id, sum(CAST(round(payment_value, 2) AS DECIMAL(18,2))) AS paid
       FROM (SELECT DISTINCT order_id, payment_sequential, payment_value FROM order_payments) GROUP BY order_id
     ),
     c AS (
       SELECT customer_unique_id, max(purchased) AS last_purchase, CAST(count(*) AS BIGINT) AS order_count,
              CAST(coalesce(sum(paid), 0) AS DECIMAL(18,2)) AS amount_paid
       FROM o JOIN shoppers USING (customer_id) LEFT JOIN p USING (order_id) WHERE purchased IS NOT NULL GROUP BY customer_unique_id
     ),
     r AS (SELECT *, CAST(date_diff('day', last_purchase, max(last_purchase) OVER ()) AS INTEGER) AS recency_days, count(*) OVER () AS n FROM c)
SELECT customer_unique_id, recency_days, order_count, amount_paid,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY amount_paid) - 1) // n AS INTEGER) AS amount_score
FROM r
"""

#: Lines, distance, freight and delivery days between each pair of states.
SHIPPING_LANE_REPORT_SQL = f"""
WITH z AS (
       SELECT geolocation_zip_code_prefix AS zip, radians(avg(geolocation_lat)) AS lat, radians(avg(geolocation_lng)) AS lng
       FROM (SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng FROM zip_geo WHERE geolocation_lat <> 0) GROUP BY 1
     ),
     o AS ({_ORDERS}),
     l AS (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_lines),
     x AS (
       SELECT s.seller_state, c.customer_state, l.freight_value, date_diff('day', o.purchased, o.delivered) AS days,
              2 * 6371 * asin(sqrt(pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lng - a.lng) / 2), 2))) AS km
       FROM l JOIN o ON o.order_id = l.order_id JOIN shoppers c ON c.customer_id = o.customer_id JOIN merchants s ON s.seller_id = l.seller_id
       LEFT JOIN z a ON a.zip = s.seller_zip_code_prefix LEFT JOIN z b ON b.zip = c.customer_zip_code_prefix
     )
SELECT seller_state, customer_state, CAST(count(*) AS BIGINT) AS line_count, CAST(count(km) AS BIGINT) AS located_lines,
       avg(km) AS avg_distance_km, CAST(sum(CAST(freight_value AS DECIMAL(28,10))) AS DOUBLE) / count(freight_value) AS avg_freight, avg(days) AS avg_delivery_days
FROM x WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL GROUP BY ALL
"""

#: Reviews of both kinds that use each word.
REVIEW_COMPLAINT_WORDS_SQL = r"""
WITH r AS (
       SELECT review_score <= 2 AS complaint, nfc_normalize(concat_ws(chr(10), review_comment_title, review_comment_message)) AS text
       FROM order_reviews WHERE review_score <= 2 OR review_score >= 4
     ),
     w AS (
       SELECT complaint,
              unnest(list_distinct(list_transform(regexp_extract_all(text, '[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*'), lambda x: lower(x)))) AS word
       FROM r
     )
SELECT word, CAST(count(*) FILTER (WHERE complaint) AS BIGINT) AS complaints, CAST(count(*) FILTER (WHERE NOT complaint) AS BIGINT) AS praises,
       count(*) FILTER (WHERE complaint) / count(*) AS complaint_share
FROM w GROUP BY word
"""
