"""Reference SQL for the reports, in DuckDB's dialect.

Each statement computes its report the direct way -- over the full silver join where the
report is about silver rows -- so that it checks the aggregate-based Spark plans.
"""

from __future__ import annotations

from orderlake.plans.silver_sql import PARSED_ORDERS_SQL, SILVER_ORDERS_SQL, DELIVERY_DAYS_SQL

#: Number of silver rows.
SILVER_ROW_COUNT_SQL = f"SELECT CAST(count(*) AS BIGINT) AS row_count FROM ({SILVER_ORDERS_SQL}) s"

#: Number of silver rows with status exactly 'delivered'.
DELIVERED_ROW_COUNT_SQL = (
    f"SELECT CAST(count(*) AS BIGINT) AS row_count FROM ({SILVER_ORDERS_SQL}) s "
    "WHERE order_status = 'delivered'"
)

#: Delivered silver rows and distinct delivered orders.
DELIVERED_ORDER_COUNT_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS delivered_rows, "
    "CAST(count(DISTINCT order_id) AS BIGINT) AS delivered_orders "
    f"FROM ({SILVER_ORDERS_SQL}) s WHERE order_status = 'delivered'"
)

#: Per order: copies, payments, lines and the silver rows they give.
ORDER_ROW_MULTIPLICITY_SQL = """
WITH o AS (SELECT order_id, count(*) AS order_rows FROM shop_orders GROUP BY order_id),
     p AS (SELECT order_id, count(*) AS n FROM order_payments GROUP BY order_id),
     l AS (SELECT order_id, count(*) AS n FROM order_lines GROUP BY order_id)
SELECT o.order_id,
       CAST(o.order_rows AS BIGINT) AS order_rows,
       CAST(coalesce(p.n, 0) AS BIGINT) AS payment_rows,
       CAST(coalesce(l.n, 0) AS BIGINT) AS line_rows,
       CAST(o.order_rows * greatest(coalesce(p.n, 0), 1) * greatest(coalesce(l.n, 0), 1) AS BIGINT) AS silver_rows
FROM o LEFT JOIN p ON p.order_id = o.order_id LEFT JOIN l ON l.order_id = o.order_id
"""

#: Per order: the number and total of its payment rows.
ORDER_PAYMENT_TOTALS_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM shop_orders)
SELECT o.order_id,
       CAST(count(p.order_id) AS BIGINT) AS payment_rows,
       CAST(sum(p.payment_value) AS DOUBLE) AS payment_total
FROM o LEFT JOIN order_payments p ON p.order_id = o.order_id
GROUP BY o.order_id
"""

#: Orders with a delivery time and their total delivery days, each order once.
DELIVERY_DAYS_SUMMARY_SQL = f"""
WITH o AS ({PARSED_ORDERS_SQL}),
     d AS (SELECT DISTINCT o.order_id, {DELIVERY_DAYS_SQL} AS days FROM o)
SELECT CAST(count(*) AS BIGINT) AS orders_with_delivery_time,
       CAST(coalesce(sum(days), 0) AS BIGINT) AS total_delivery_days
FROM d WHERE days IS NOT NULL
"""

#: Category names that match no translation entry, with product counts.
UNTRANSLATED_CATEGORIES_SQL = """
SELECT product_category_name, CAST(count(*) AS BIGINT) AS product_count
FROM catalog_products p
WHERE product_category_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM category_names t WHERE t.product_category_name = p.product_category_name)
GROUP BY product_category_name
"""

#: Silver rows left unmatched by each join, counted over the full join.
JOIN_COVERAGE_REPORT_SQL = """
WITH o AS (SELECT * FROM shop_orders)
SELECT CAST(count(*) AS BIGINT) AS silver_rows,
       CAST(count(*) FILTER (WHERE c.customer_id IS NULL) AS BIGINT) AS rows_without_customer,
       CAST(count(*) FILTER (WHERE p.order_id IS NULL) AS BIGINT) AS rows_without_payment,
       CAST(count(*) FILTER (WHERE l.order_id IS NULL) AS BIGINT) AS rows_without_line,
       CAST(count(*) FILTER (WHERE l.order_id IS NOT NULL AND pr.product_id IS NULL) AS BIGINT) AS rows_unknown_product,
       CAST(count(*) FILTER (WHERE l.order_id IS NOT NULL AND s.seller_id IS NULL) AS BIGINT) AS rows_unknown_seller,
       CAST(count(*) FILTER (WHERE t.product_category_name IS NULL) AS BIGINT) AS rows_untranslated
FROM o
LEFT JOIN shoppers c ON c.customer_id = o.customer_id
LEFT JOIN order_payments p ON p.order_id = o.order_id
LEFT JOIN order_lines l ON l.order_id = o.order_id
LEFT JOIN catalog_products pr ON pr.product_id = l.product_id
LEFT JOIN merchants s ON s.seller_id = l.seller_id
LEFT JOIN category_names t ON t.product_category_name = pr.product_category_name
"""
