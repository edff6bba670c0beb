"""Reference SQL (DuckDB dialect) for the jobs in ``orderlake.jobs``.

Each constant states, over the source tables registered as views under their table names,
what the job of the same purpose returns. ``REFERENCE_SQL`` maps job function names to
their statement; jobs whose result cannot be stated in SQL (previews, failures) have none.
"""

from __future__ import annotations

from orderlake.plans import (
    cities_sql, insights_sql, marketing_sql, payments_sql, quarantine_sql, reports_sql, retention_sql, silver_sql, star_sql,
)
from orderlake.plans.silver_sql import format_ts_sql, joined_orders_sql, parse_ts_sql

#: Order rows with the three order timestamps parsed.
ORDER_TIMESTAMPS_PARSED_SQL = silver_sql.PARSED_ORDERS_SQL

#: Order rows with the three order timestamps normalised to text.
ORDER_TIMESTAMPS_FORMATTED_SQL = f"""
SELECT order_id, customer_id, order_status,
       {format_ts_sql(parse_ts_sql('order_purchase_timestamp'))} AS order_purchase_timestamp,
       order_approved_at, order_delivered_carrier_date,
       {format_ts_sql(parse_ts_sql('order_delivered_customer_date'))} AS order_delivered_customer_date,
       {format_ts_sql(parse_ts_sql('order_estimated_delivery_date'))} AS order_estimated_delivery_date
FROM shop_orders
"""

#: Parsed order rows with the calendar days from purchase to delivery.
ORDER_DELIVERY_DAYS_SQL = f"""
WITH o AS ({silver_sql.PARSED_ORDERS_SQL})
SELECT o.*, {silver_sql.DELIVERY_DAYS_SQL} AS time_taken_to_deliver FROM o
"""

#: Order rows whose status is 'delivered' ignoring letter case but not white space.
DELIVERED_ORDERS_CASE_INSENSITIVE_SQL = "SELECT * FROM shop_orders WHERE lower(order_status) = 'delivered'"

#: The join stages in source order, timestamps as text.
ORDERS_WITH_CUSTOMERS_SQL = joined_orders_sql("customers")
ORDERS_WITH_PAYMENTS_SQL = joined_orders_sql("payments")
ORDERS_WITH_LINES_SQL = joined_orders_sql("lines")
ORDERS_WITH_PRODUCTS_SQL = joined_orders_sql("products")
ORDERS_WITH_SELLERS_SQL = joined_orders_sql("sellers")
ORDERS_WITH_CATEGORIES_SQL = joined_orders_sql("translations")

REFERENCE_SQL = {
    "silver_orders_build": silver_sql.SILVER_ORDERS_SQL,
    "silver_orders_compat": silver_sql.SILVER_ORDERS_COMPAT_SQL,
    "silver_orders_partitioned": silver_sql.SILVER_ORDERS_SQL,
    "delivered_order_rows": silver_sql.DELIVERED_ORDER_ROWS_SQL,
    "gold_delivered_publish": silver_sql.DELIVERED_ORDER_ROWS_SQL,
    "orders_with_customers": ORDERS_WITH_CUSTOMERS_SQL,
    "orders_with_payments": ORDERS_WITH_PAYMENTS_SQL,
    "orders_with_lines": ORDERS_WITH_LINES_SQL,
    "orders_with_products": ORDERS_WITH_PRODUCTS_SQL,
    "orders_with_sellers": ORDERS_WITH_SELLERS_SQL,
    "orders_with_categories": ORDERS_WITH_CATEGORIES_SQL,
    "repeated_columns_keep_first": ORDERS_WITH_PAYMENTS_SQL,
    "order_timestamps_parse": ORDER_TIMESTAMPS_PARSED_SQL,
    "order_timestamps_format": ORDER_TIMESTAMPS_FORMATTED_SQL,
    "order_delivery_days": ORDER_DELIVERY_DAYS_SQL,
    "delivered_orders_case_insensitive": DELIVERED_ORDERS_CASE_INSENSITIVE_SQL,
    "silver_row_count": reports_sql.SILVER_ROW_COUNT_SQL,
    "delivered_row_count": reports_sql.DELIVERED_ROW_COUNT_SQL,
    "delivered_order_count": reports_sql.DELIVERED_ORDER_COUNT_SQL,
    "order_row_multiplicity": reports_sql.ORDER_ROW_MULTIPLICITY_SQL,
    "order_payment_totals": reports_sql.ORDER_PAYMENT_TOTALS_SQL,
    "delivery_days_summary": reports_sql.DELIVERY_DAYS_SUMMARY_SQL,
    "untranslated_categories": reports_sql.UNTRANSLATED_CATEGORIES_SQL,
    "join_coverage_report": reports_sql.JOIN_COVERAGE_REPORT_SQL,
    "late_delivery_share": insights_sql.LATE_DELIVERY_SHARE_SQL,
    "seller_delivery_performance": insights_sql.SELLER_DELIVERY_PERFORMANCE_SQL,
    "category_revenue_by_month": insights_sql.CATEGORY_REVENUE_BY_MONTH_SQL,
    "review_score_by_delivery_days": insights_sql.REVIEW_SCORE_BY_DELIVERY_DAYS_SQL,
    "reporting_star_publish": star_sql.SALES_LINES_SQL,
    "source_quarantine": quarantine_sql.SOURCE_QUARANTINE_SQL,
    "payment_reconciliation": payments_sql.PAYMENT_RECONCILIATION_SQL,
    "payment_split_by_line": payments_sql.PAYMENT_SPLIT_BY_LINE_SQL,
    "customer_cohort_retention": retention_sql.CUSTOMER_COHORT_RETENTION_SQL,
    "city_spellings_unify": cities_sql.CITY_SPELLINGS_SQL,
    "products_bought_together": marketing_sql.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "customer_value_scores": marketing_sql.CUSTOMER_VALUE_SCORES_SQL,
    "shipping_lane_report": marketing_sql.SHIPPING_LANE_REPORT_SQL,
    "review_complaint_words": marketing_sql.REVIEW_COMPLAINT_WORDS_SQL,
}

#: The source tables the statements read.
SOURCE_TABLES = (
    "shop_orders",
    "shoppers",
    "order_payments",
    "order_lines",
    "catalog_products",
    "merchants",
    "category_names",
    "order_reviews",
    "zip_geo",
)
