"""The silver order table: every order joined with its customer, payments, lines,
products, sellers and category translation.

Grain: one row per (order row, payment, line). An order row with P payments and L lines
gives ``max(1, P) * max(1, L)`` rows, and an order exported twice gives its rows twice.
Summing payment values over silver therefore over-counts; see ``plans.reports``.

Plan shape, chosen for large inputs:

1. Lines are enriched first -- lines LEFT JOIN products, sellers, translations. These
   joins touch only the lines table, not the payments x lines fan-out, so the fan-out
   is never shuffled by product or seller. Spark broadcasts a lookup side if its size in
   bytes allows; otherwise adaptive execution splits a hot product or seller on the lines
   side.
2. Orders are parsed and joined to customers on ``customer_id``.
3. Orders, payments and enriched lines meet in one ``order_id`` co-partitioned join, in
   which orders with very many payments or lines are spread over several tasks
   (``operators.joins.fanout_left_join``). The fan-out is produced in that final stage and
   written straight out.

Because every join is a left join whose predicate only involves the columns of its own
right-hand table (and is NULL-rejecting), this order gives exactly the rows of joining
in source order: shoppers, payments, lines, products, sellers, translations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from orderlake.functions import timestamps as ts
from orderlake.operators.columns import drop_if_present
from orderlake.operators.joins import add_salt, fanout_left_join, hot_keys
from orderlake.session import new_run_dir
from orderlake.sources.tables import SourceTables

ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]
DELIVERY_DAYS = "time_taken_to_deliver"
CUSTOMER_COLUMNS = ["customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]
PAYMENT_COLUMNS = ["payment_sequential", "payment_type", "payment_installments", "payment_value"]
LINE_COLUMNS = ["order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"]
PRODUCT_COLUMNS = [
    "product_category_name",
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
]
SELLER_COLUMNS = ["seller_zip_code_prefix", "seller_city", "seller_state"]
TRANSLATION_COLUMNS = ["product_category_name_english"]

#: Join stages in source order, with the columns each one adds.
STAGES = ["customers", "payments", "lines", "products", "sellers", "translations"]
STAGE_COLUMNS = {
    "customers": CUSTOMER_COLUMNS,
    "payments": PAYMENT_COLUMNS,
    "lines": LINE_COLUMNS,
    "products": PRODUCT_COLUMNS,
    "sellers": SELLER_COLUMNS,
    "translations": TRANSLATION_COLUMNS,
}

#: The join keys, which the legacy layout does not keep.
JOIN_KEYS = ["order_id", "customer_id", "product_id", "seller_id"]


def joined_columns(upto: str = "translations", delivery_days: bool = False) -> list[str]:
    """Output columns after the join stage ``upto``."""
    cols = list(ORDER_COLUMNS) + ([DELIVERY_DAYS] if delivery_days else [])
    for stage in STAGES[: STAGES.index(upto) + 1]:
        cols += STAGE_COLUMNS[stage]
    return cols


SILVER_COLUMNS = joined_columns("translations", delivery_days=True)
COMPAT_COLUMNS = [
    c for c in joined_columns("translations", delivery_days=False) if c not in JOIN_KEYS
]


@dataclass(frozen=True)
class JoinOptions:
    """Tuning of the silver joins. Defaults suit a cluster; none changes the result.

    hot_key_rows: an order with more payments or lines than this is spread over tasks.
    group_rows: its payments and its lines are dealt to groups of about this size, and each
        pair of groups is joined on its own.
    hot_key_sample: the share of payments and lines from which such orders are found.
    detect_hot_keys: set False to skip the sampling job (and the spreading).
    """

    hot_key_rows: int = 1_000
    group_rows: int = 100
    hot_key_sample: float = 0.01
    detect_hot_keys: bool = True
    seed: int = 29


def translation_lookup(translations: DataFrame) -> DataFrame:
    """The category translation collection without its document id."""
    return drop_if_present(translations, "_id")


@dataclass(frozen=True)
class OrderSides:
    """Everything order rows are joined to, prepared for the joins.

    ``customers`` is the customer lookup; ``rights`` are the fan-out sides joined on
    ``order_id`` -- payments, then lines already enriched with products, sellers and
    translations -- carrying ``_salt`` when there are orders to spread, the table ``hot``.
    """

    customers: DataFrame
    rights: list[DataFrame]
    hot: DataFrame | None


def _written_hot_orders(hot: DataFrame) -> DataFrame | None:
    """``hot`` as a written table, whose size Spark knows when it plans the joins; None if empty."""
    path = f"{new_run_dir(hot.sparkSession, 'hot-orders')}/orders"
    hot.write.parquet(path)
    hot = hot.sparkSession.read.schema(hot.schema).parquet(path)
    return None if hot.isEmpty() else hot


def prepare_sides(
    t: SourceTables,
    upto: str = "translations",
    opts: JoinOptions | None = None,
    key_samples: list[tuple[DataFrame, float]] | None = None,
) -> OrderSides:
    """Find hot orders and enrich the lines, for joins through ``upto``.

    ``key_samples`` optionally gives, for payments and lines, a cheaper sample of each
    (for example a subset of its files) and the fraction of rows it holds; hot orders
    are then estimated from those instead of a row sample of the full tables.
    """
    opts = opts or JoinOptions()
    stages = STAGES[: STAGES.index(upto) + 1]
    lookups = {
        "customers": t.customers,
        "products": t.products,
        "sellers": t.sellers,
        "translations": translation_lookup(t.translations),
    }
    lookups = {k: v for k, v in lookups.items() if k in stages}
    rights = [t.payments] + ([t.order_lines] if "lines" in stages else []) if "payments" in stages else []

    hot = None
    if rights and opts.detect_hot_keys:
        samples = key_samples or [
            (r.select("order_id").sample(opts.hot_key_sample, seed=opts.seed + i), opts.hot_key_sample)
            for i, r in enumerate(rights)
        ]
        found = hot_keys(samples[: len(rights)], "order_id", opts.hot_key_rows, opts.group_rows)
        hot = _written_hot_orders(found)
    if hot is not None:
        rights = [add_salt(r, opts.seed + i) for i, r in enumerate(rights)]

    if "lines" in stages:
        enriched = rights[1]
        if "products" in stages:
            enriched = enriched.join(lookups["products"], "product_id", "left")
        if "sellers" in stages:
            enriched = enriched.join(lookups["sellers"], "seller_id", "left")
        if "translations" in stages:
            enriched = enriched.join(lookups["translations"], "product_category_name", "left")
        rights[1] = enriched

    return OrderSides(lookups["customers"], rights, hot)


def materialize_sides(sides: OrderSides, folder: str) -> OrderSides:
    """Write the fan-out sides as Parquet under ``folder`` and read them back.

    A job that joins many batches of orders to the same sides (a stream) then scans the
    prepared tables instead of re-running the lookup joins for every batch, and the
    random groups of hot orders are fixed on storage.
    """
    rights = []
    for i, side in enumerate(sides.rights):
        path = f"{folder.rstrip('/')}/side{i}"
        side.write.mode("overwrite").parquet(path)
        rights.append(side.sparkSession.read.parquet(path))
    return OrderSides(sides.customers, rights, sides.hot)


def join_prepared(orders: DataFrame, sides: OrderSides) -> DataFrame:
    """Order rows left-joined to the prepared sides."""
    left = orders.join(sides.customers, "customer_id", "left")
    if not sides.rights:
        return left
    return fanout_left_join(left, sides.rights, "order_id", sides.hot)


def join_orders(t: SourceTables, upto: str = "translations", opts: JoinOptions | None = None) -> DataFrame:
    """Orders left-joined through stage ``upto``, timestamps left as text.

    ``upto`` is one of ``STAGES``; each stage extends the previous one, so ``"lines"``
    gives orders with customers, payments and lines.
    """
    out = join_prepared(t.orders, prepare_sides(t, upto, opts))
    return out.select(*joined_columns(upto))


def build_silver(
    t: SourceTables,
    compat: bool = False,
    opts: JoinOptions | None = None,
    sides: OrderSides | None = None,
) -> DataFrame:
    """The silver order table.

    Default: parsed timestamps (NULL where the text is not a valid timestamp), the
    delivery metric ``time_taken_to_deliver``, and one copy of each join key.

    ``compat=True`` gives the legacy layout that existing readers of silver expect:
    timestamps as ``yyyy-MM-dd HH:mm:ss`` text, no delivery metric, and the four join
    keys dropped (joins written with expressions repeat them, and a clean-up that drops
    every repeated name removes both copies).
    Both modes have the same rows.

    ``sides`` reuses sides prepared (and possibly materialised) earlier; by default they
    are prepared from ``t``.
    """
    sides = sides or prepare_sides(t, "translations", opts)
    orders = ts.parse_order_timestamps(t.orders)
    if compat:
        orders = orders.withColumns({c: ts.format_timestamp(c) for c in ts.PARSED_ORDER_COLUMNS})
        return join_prepared(orders, sides).select(*COMPAT_COLUMNS)
    orders = ts.with_delivery_days(orders, DELIVERY_DAYS)
    return join_prepared(orders, sides).select(*SILVER_COLUMNS)
