import datetime as dt

import pytest
from compare import plan_text

from orderlake.functions import timestamps as ts


def _parse(spark, values, strict=False):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(ts.parse_timestamp("s", strict=strict)).collect()]


def test_accepted_forms(spark):
    got = _parse(
        spark,
        ["2022-05-13 08:01:02", "2022-05-13", "2022-05-13T08:01:02", " 2022-05-13 08:01 ", "\t2020-02-29 23:59:59\n"],
    )
    assert got == [
        dt.datetime(2022, 5, 13, 8, 1, 2),
        dt.datetime(2022, 5, 13),
        dt.datetime(2022, 5, 13, 8, 1, 2),
        dt.datetime(2022, 5, 13, 8, 1),
        dt.datetime(2020, 2, 29, 23, 59, 59),
    ]


def test_rejected_forms_are_null(spark):
    bad = [
        "nope",
        "",
        "31/12/2022 10:00",
        "2022-02-30 10:00:00",
        "2022-13-01",
        "2021-02-29",
        "0000-00-00 00:00:00",
        "2022-05-13 24:00:00",
        "2022-05-13 8:01:02",
        "2022-05-13 08:01:02.5",
        None,
    ]
    assert _parse(spark, bad) == [None] * len(bad)


def test_strict_fails_on_bad_text_but_not_on_null(spark):
    assert _parse(spark, ["2022-05-13", None], strict=True) == [dt.datetime(2022, 5, 13), None]
    with pytest.raises(Exception, match="unparseable timestamp"):
        _parse(spark, ["2022-05-13", ""], strict=True)


def test_format_pads_to_seconds(spark):
    df = spark.createDataFrame([("2022-05-13",), ("2022-05-13T08:01:02",), ("x",)], "s string")
    got = [r[0] for r in df.select(ts.normalize_timestamp_text("s")).collect()]
    assert got == ["2022-05-13 00:00:00", "2022-05-13 08:01:02", None]


@pytest.mark.parametrize(
    "purchased, delivered, days",
    [
        ("2020-01-01 23:59:00", "2020-01-02 00:01:00", 1),
        ("2020-01-01 00:01:00", "2020-01-01 23:59:00", 0),
        ("2020-01-05 10:00:00", "2020-01-01 10:00:00", -4),
        ("2020-01-01 10:00:00", None, None),
        ("nope", "2020-01-01 10:00:00", None),
    ],
)
def test_delivery_days(spark, purchased, delivered, days):
    df = spark.createDataFrame(
        [(purchased, delivered)], "order_purchase_timestamp string, order_delivered_customer_date string"
    )
    parsed = ts.parse_order_timestamps(df, columns=("order_purchase_timestamp", "order_delivered_customer_date"))
    assert ts.with_delivery_days(parsed).select("time_taken_to_deliver").first()[0] == days


def test_parse_stays_in_generated_code(spark):
    df = spark.createDataFrame([("2022-05-13",)], "s string").select(ts.parse_timestamp("s").alias("t"))
    plan = plan_text(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert df.schema["t"].dataType.typeName() == "timestamp"


def test_jobs_pin_the_session_to_utc(spark):
    import os

    from orderlake import jobs

    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    parsed = jobs.order_timestamps_parse(spark, folder)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    raw = spark.read.parquet(f"{folder}/shop_orders.parquet").where(
        "order_purchase_timestamp rlike '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'"
    ).first()
    row = parsed.where(f"order_id = '{raw.order_id}'").first()
    assert row.order_purchase_timestamp.strftime("%Y-%m-%d %H:%M:%S") == raw.order_purchase_timestamp
