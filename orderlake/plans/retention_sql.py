"""Reference SQL (DuckDB dialect) for customer retention."""

from __future__ import annotations

from orderlake.plans.silver_sql import parse_ts_sql

#: Customers of each first-purchase month who ordered in each later month.
CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, customer_id, date_trunc('month', {parse_ts_sql('order_purchase_timestamp')}) AS month FROM shop_orders),
     x AS (
       SELECT customer_unique_id AS person, month, min(month) OVER (PARTITION BY customer_unique_id) AS cohort
       FROM o JOIN shoppers USING (customer_id) WHERE month IS NOT NULL
     ),
     n AS (SELECT cohort, count(DISTINCT person) AS customers FROM x GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later,
       any_value(customers) AS cohort_customers, count(DISTINCT person) AS active_customers, count(*) AS orders,
       count(DISTINCT person) / any_value(customers) AS retention
FROM x JOIN n USING (cohort) GROUP BY cohort, month
"""
