"""Reference SQL (DuckDB dialect) for settling orders and dividing payments among lines."""

from __future__ import annotations

_ONCE = f"""
l AS (
  SELECT DISTINCT ON (order_id, order_item_id) order_id, order_item_id, product_id, seller_id,
         CAST(round(round(price, 2) * 100) AS HUGEINT) + CAST(round(round(freight_value, 2) * 100) AS HUGEINT) AS cost
  FROM order_lines
),
p AS (
  SELECT DISTINCT ON (order_id, payment_sequential) order_id, payment_sequential, payment_type,
         CAST(round(round(payment_value, 2) * 100) AS HUGEINT) AS paid
  FROM order_payments
)"""

#: What each order costs and what was paid for it.
PAYMENT_RECONCILIATION_SQL = f"""
WITH {_ONCE},
     x AS (
       SELECT order_id, 0 AS due, 0 AS paid, true AS known FROM shop_orders
       UNION ALL SELECT order_id, cost, 0, false FROM l UNION ALL SELECT order_id, 0, paid, false FROM p
     ),
     s AS (SELECT order_id, sum(due) AS due, sum(paid) AS paid, bool_or(known) AS known FROM x GROUP BY order_id)
SELECT order_id, CAST(due / 100 AS DECIMAL(18,2)) AS amount_due, CAST(paid / 100 AS DECIMAL(18,2)) AS amount_paid,
       CAST((paid - due) / 100 AS DECIMAL(18,2)) AS difference,
       CASE WHEN NOT known THEN 'unknown_order' WHEN paid = due THEN 'settled' WHEN paid < due THEN 'underpaid' ELSE 'overpaid' END AS finding
FROM s
"""

#: Each payment's value over the lines of its order, in proportion to their cost.
PAYMENT_SPLIT_BY_LINE_SQL = f"""
WITH {_ONCE},
     c AS (SELECT *, sum(cost) OVER o = 0 AS free FROM l WINDOW o AS (PARTITION BY order_id)),
     w AS (SELECT * REPLACE (CASE WHEN free THEN 1 ELSE cost END AS cost) FROM c),
     s AS (
       SELECT *, CAST(sum(cost) OVER (PARTITION BY order_id) AS HUGEINT) AS whole,
              CAST(sum(cost) OVER (PARTITION BY order_id ORDER BY order_item_id) AS HUGEINT) AS up_to
       FROM w
     )
SELECT p.order_id, p.payment_sequential, s.order_item_id, p.payment_type, s.product_id, s.seller_id,
       CAST((CASE WHEN whole IS NULL THEN paid ELSE paid * up_to // whole - paid * (up_to - cost) // whole END) / 100 AS DECIMAL(18,2)) AS amount
FROM p LEFT JOIN s ON s.order_id = p.order_id
"""
