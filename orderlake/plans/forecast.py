"""Forecasting delivery days at the moment the carrier takes a parcel.

By then the days since purchase are known. What is left, from the carrier to the customer, comes
from a regression over earlier parcels: on distance, weight, freight and the promised date, among
others. Its target is logarithmic, as a few parcels take very long. How far it is to be trusted,
compared with the plain median, is settled on the latest of the earlier parcels, by a regression
that hasn't seen them. So columns that say nothing can't make the forecast worse.

Only parcels bought and delivered before the cutoff teach anything. One bought before but
delivered after it has an outcome that nobody could have known.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import timestamps as ts
from orderlake.functions.geo import great_circle_km
from orderlake.plans.lanes import located, zip_positions
from orderlake.session import new_run_dir
from orderlake.sources.tables import SourceTables

#: What is known of a parcel when the carrier takes it. Where a value is missing, it counts as 0
#: and ``<name>_known`` is 0 as well.
FEATURES = ["carrier_days", "promised_days", "approval_days", "weekday", "lines", "freight", "weight_kg", "volume", "distance_km"]
#: Days before the cutoff whose parcels show how far the regression can be trusted.
TRIAL_DAYS = 90
#: Shares of the regression that are tried; the median makes up the rest.
SHARES = [0.0, 0.25, 0.5, 0.75, 1.0]
#: Fewer parcels than this teach a median only.
LEAST_PARCELS = 200


def parcel_history(t: SourceTables, points: DataFrame) -> DataFrame:
    """One row per order whose purchase, carrier and delivery times all parse, with ``FEATURES`` and both day counts."""
    times = {
        "purchased": "order_purchase_timestamp", "taken": "order_delivered_carrier_date", "delivered": "order_delivered_customer_date",
        "promised": "order_estimated_delivery_date", "approved": "order_approved_at",
    }
    orders = t.orders.select("order_id", "customer_id", *(ts.parse_timestamp(c).alias(name) for name, c in times.items()))
    orders = orders.where("purchased IS NOT NULL AND taken IS NOT NULL AND delivered IS NOT NULL").dropDuplicates(["order_id"])

    positions = zip_positions(points)
    customers = located(t.customers.select("customer_id", "customer_zip_code_prefix"), "customer_zip_code_prefix", positions, "customer")
    sellers = located(t.sellers.select("seller_id", "seller_zip_code_prefix"), "seller_zip_code_prefix", positions, "seller")
    size = F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm") / 1000
    products = t.products.select("product_id", (F.col("product_weight_g") / 1000).alias("weight_kg"), size.alias("volume"))
    lines = t.order_lines.dropDuplicates(["order_id", "order_item_id"]).join(products, "product_id", "left").join(sellers, "seller_id", "left")
    parcels = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("freight_value").alias("freight"), F.sum("weight_kg").alias("weight_kg"), F.sum("volume").alias("volume"),
        F.avg("seller_lat").alias("seller_lat"), F.avg("seller_lng").alias("seller_lng"),
    )
    distance = great_circle_km(*(F.col(c) for c in ("seller_lat", "seller_lng", "customer_lat", "customer_lng")))
    return orders.join(customers, "customer_id", "left").join(parcels, "order_id", "left").select(
        "order_id", "purchased", "delivered", ts.delivery_days("delivered", "purchased").alias("actual_days"),
        ts.delivery_days("delivered", "taken").alias("days_left"), F.date_diff("taken", "purchased").alias("carrier_days"),
        F.date_diff("promised", "taken").alias("promised_days"), F.date_diff("approved", "purchased").alias("approval_days"),
        F.weekday("taken").alias("weekday"), "lines", "freight", "weight_kg", "volume", distance.alias("distance_km"),
    )


def _with_vectors(parcels: DataFrame) -> DataFrame:
    known = {f"{c}_known": F.col(c).isNotNull().cast("double") for c in FEATURES}
    filled = parcels.withColumns(known).withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FEATURES})
    return VectorAssembler(inputCols=[*FEATURES, *known], outputCol="features").transform(filled)


def _fit(parcels: DataFrame) -> tuple[LinearRegressionModel, float, float]:
    """A regression for the days left, what to add so that half of its forecasts are too low, and their median."""
    target = F.log1p(F.greatest(F.col("days_left"), F.lit(0)).cast("double"))
    model = LinearRegression(solver="normal", regParam=0.01, labelCol="target").fit(parcels.withColumn("target", target))
    error = F.col("days_left") - F.expm1("prediction")
    shift, median = model.transform(parcels).agg(F.percentile_approx(error, 0.5, 10_000), F.median("days_left")).first()
    return model, float(shift), float(median)


def _forecast(fitted: tuple[LinearRegressionModel, float, float], share: float) -> Column:
    _, shift, median = fitted
    return median + share * (F.expm1("prediction") + shift - median)


def _best_share(earlier: DataFrame, trial: DataFrame) -> float:
    """The share of the regression with the least mean error on parcels that it hasn't seen."""
    fitted = _fit(earlier)
    errors = [F.avg(F.abs(F.col("days_left") - _forecast(fitted, share))) for share in SHARES]
    found = fitted[0].transform(trial).agg(*errors).first()
    return min(zip(found, SHARES))[1]


def delivery_days_forecast(t: SourceTables, points: DataFrame, cutoff: datetime) -> DataFrame:
    """``order_id``, ``actual_days`` and ``predicted_days`` from purchase to delivery, for parcels bought from ``cutoff`` (UTC) on.

    ``predicted_days`` is never NULL. Without any earlier parcel it is the time until the carrier came.
    """
    spark = t.orders.sparkSession
    path = f"{new_run_dir(spark, 'parcels')}/history"
    history = parcel_history(t, points)
    history.write.parquet(path)
    history = _with_vectors(spark.read.schema(history.schema).parquet(path))

    at = lambda moment: F.lit(moment.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    earlier = history.where((F.col("purchased") < at(cutoff)) & (F.col("delivered") < at(cutoff)))
    later = history.where(F.col("purchased") >= at(cutoff))
    start = at(cutoff - timedelta(days=TRIAL_DAYS))
    first, trial = earlier.where(F.col("delivered") < start), earlier.where(F.col("purchased") >= start)
    if min(first.count(), trial.count()) < LEAST_PARCELS:
        days_left = F.lit(float(earlier.agg(F.median("days_left")).first()[0] or 0))
    else:
        fitted = _fit(earlier)
        days_left = _forecast(fitted, _best_share(first, trial))
        later = fitted[0].transform(later)
    return later.select("order_id", "actual_days", F.round(F.col("carrier_days") + days_left, 3).alias("predicted_days"))
