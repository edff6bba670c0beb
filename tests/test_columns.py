from orderlake.functions.status import is_delivered
from orderlake.operators.columns import drop_if_present, drop_repeated_columns, repeated_names


def _repeated(spark):
    a = spark.createDataFrame([(1, "x")], "k int, a string")
    b = spark.createDataFrame([(1, "y"), (2, "z")], "K int, b string")
    return a.join(b, a.k == b.K, "left")


def test_keep_first_and_drop_all(spark):
    joined = _repeated(spark)
    assert repeated_names(joined) == ["k"]
    first = drop_repeated_columns(joined, keep="first")
    assert first.columns == ["k", "a", "b"]
    assert [tuple(r) for r in first.collect()] == [(1, "x", "y")]
    assert drop_repeated_columns(joined, keep="none").columns == ["a", "b"]


def test_keep_first_is_idempotent(spark):
    once = drop_repeated_columns(_repeated(spark))
    assert drop_repeated_columns(once).columns == once.columns


def test_absent_id_is_not_an_error(spark):
    df = spark.createDataFrame([("a",)], "name string")
    assert drop_if_present(df, "_id").columns == ["name"]


def test_status_filter(spark):
    df = spark.createDataFrame(
        [("delivered",), ("Delivered",), ("DELIVERED",), ("delivered ",), (None,), ("shipped",)], "order_status string"
    )
    exact = [r[0] for r in df.where(is_delivered()).collect()]
    blind = sorted(r[0] for r in df.where(is_delivered(ignore_case=True)).collect())
    assert exact == ["delivered"]
    assert blind == ["DELIVERED", "Delivered", "delivered"]
