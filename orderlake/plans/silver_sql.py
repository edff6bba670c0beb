"""Reference SQL for the silver table and the queries over it, in DuckDB's dialect.

These state the same results as the Spark jobs in plain SQL over the source tables
(registered as views under their table names). The tests run them in DuckDB and compare.
"""

from __future__ import annotations


def parse_ts_sql(column: str) -> str:
    """The lenient timestamp parse: a valid date, optional ' '/'T' and HH:mm[:ss]."""
    t = f"regexp_replace({column}, '^\\s+|\\s+$', '', 'g')"
    full = (
        f"CASE length({t}) WHEN 10 THEN replace({t}, 'T', ' ') || ' 00:00:00' "
        f"WHEN 16 THEN replace({t}, 'T', ' ') || ':00' ELSE replace({t}, 'T', ' ') END"
    )
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?)?') "
        f"AND substr({t}, 1, 4) <> '0000' "
        f"THEN try_strptime({full}, '%Y-%m-%d %H:%M:%S') END"
    )


def format_ts_sql(expr: str) -> str:
    return f"strftime({expr}, '%Y-%m-%d %H:%M:%S')"


PARSED_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status,
       {parse_ts_sql('order_purchase_timestamp')} AS order_purchase_timestamp,
       order_approved_at, order_delivered_carrier_date,
       {parse_ts_sql('order_delivered_customer_date')} AS order_delivered_customer_date,
       {parse_ts_sql('order_estimated_delivery_date')} AS order_estimated_delivery_date
FROM shop_orders
"""

DELIVERY_DAYS_SQL = (
    "CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), "
    "CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER)"
)

_ORDER_COLS = (
    "o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at, "
    "o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date"
)
_CUSTOMER_COLS = "c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state"
_PAYMENT_COLS = "p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value"
_LINE_COLS = "l.order_item_id, l.product_id, l.seller_id, l.shipping_limit_date, l.price, l.freight_value"
_PRODUCT_COLS = (
    "pr.product_category_name, pr.product_name_length, pr.product_description_length, "
    "pr.product_photos_qty, pr.product_weight_g, pr.product_length_cm, pr.product_height_cm, "
    "pr.product_width_cm"
)
_SELLER_COLS = "s.seller_zip_code_prefix, s.seller_city, s.seller_state"
_JOINS = {
    "customers": "LEFT JOIN shoppers c ON c.customer_id = o.customer_id",
    "payments": "LEFT JOIN order_payments p ON p.order_id = o.order_id",
    "lines": "LEFT JOIN order_lines l ON l.order_id = o.order_id",
    "products": "LEFT JOIN catalog_products pr ON pr.product_id = l.product_id",
    "sellers": "LEFT JOIN merchants s ON s.seller_id = l.seller_id",
    "translations": (
        "LEFT JOIN category_names t ON t.product_category_name = pr.product_category_name"
    ),
}
_STAGE_COLS = {
    "customers": _CUSTOMER_COLS,
    "payments": _PAYMENT_COLS,
    "lines": _LINE_COLS,
    "products": _PRODUCT_COLS,
    "sellers": _SELLER_COLS,
    "translations": "t.product_category_name_english",
}
_STAGES = list(_JOINS)


def joined_orders_sql(upto: str, source: str = "shop_orders") -> str:
    """Orders left-joined through ``upto``, timestamps as text."""
    stages = _STAGES[: _STAGES.index(upto) + 1]
    cols = ", ".join([_ORDER_COLS] + [_STAGE_COLS[s] for s in stages])
    joins = "\n".join(_JOINS[s] for s in stages)
    return f"SELECT {cols}\nFROM {source} o\n{joins}"


def _silver_sql(where: str = "") -> str:
    cols = ", ".join([_ORDER_COLS, f"{DELIVERY_DAYS_SQL} AS time_taken_to_deliver"] + [_STAGE_COLS[s] for s in _STAGES])
    joins = "\n".join(_JOINS.values())
    return f"WITH o AS ({PARSED_ORDERS_SQL})\nSELECT {cols}\nFROM o\n{joins}\n{where}"


#: Every silver row: orders (timestamps parsed, delivery days added) joined in source order.
SILVER_ORDERS_SQL = _silver_sql()

#: Silver rows whose status is exactly 'delivered'.
DELIVERED_ORDER_ROWS_SQL = _silver_sql("WHERE o.order_status = 'delivered'")

#: The silver table in its legacy layout.
SILVER_ORDERS_COMPAT_SQL = f"""
WITH s AS ({SILVER_ORDERS_SQL})
SELECT order_status,
       {format_ts_sql('order_purchase_timestamp')} AS order_purchase_timestamp,
       order_approved_at, order_delivered_carrier_date,
       {format_ts_sql('order_delivered_customer_date')} AS order_delivered_customer_date,
       {format_ts_sql('order_estimated_delivery_date')} AS order_estimated_delivery_date,
       customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       payment_sequential, payment_type, payment_installments, payment_value,
       order_item_id, shipping_limit_date, price, freight_value,
       product_category_name, product_name_length, product_description_length,
       product_photos_qty, product_weight_g, product_length_cm, product_height_cm,
       product_width_cm, seller_zip_code_prefix, seller_city, seller_state,
       product_category_name_english
FROM s
"""
