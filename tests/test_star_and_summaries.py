import datetime as dt

from pyspark.sql import functions as F

from quire.operators import star, summaries
from quire.operators.ordered import dense_key, keep_last
from quire.plans import api
from quire.session import configure

SALES = "transaction_id bigint, user_id bigint, book_id bigint, amount double, timestamp timestamp_ntz, file_row bigint"


def sales(spark, rows):
    configure(spark)
    return spark.createDataFrame(rows, SALES)


def test_daily_sales_one_day_and_true_keys(spark):
    t = dt.datetime
    df = sales(
        spark,
        [
            (1, 1, 101, 10.0, t(2024, 1, 1, 9), 0),
            (2, 1, 102, 20.0, t(2024, 1, 1, 10), 1),
            (3, 2, 101, 15.0, t(2024, 1, 1, 11), 2),
            (4, 2, 101, 1.0, t(2024, 3, 1, 11), 3),
            (5, 2, 101, 1.0, t(2024, 8, 13, 11), 4),
            (6, 3, 101, 2.0, None, 5),
        ],
    )
    out = {r["date_key"]: r for r in summaries.daily_sales(df).collect()}
    assert (out[20240101]["revenue"], out[20240101]["num_transactions"], out[20240101]["active_users"]) == (45.0, 3, 2)
    assert 20240301 in out and 20240813 in out
    assert out[None]["date"] is None and out[None]["num_transactions"] == 1


def test_book_sales_counts_repeats_and_unknown_titles(spark):
    df = sales(spark, [(1, 1, 101, 10.0, None, 0), (1, 1, 101, 15.0, None, 1), (2, 2, 101, 20.0, None, 2), (3, 1, 999, 5.0, None, 3)])
    out = {r["book_id"]: r for r in summaries.book_sales(df).collect()}
    assert (out[101]["revenue"], out[101]["num_sales"], out[101]["unique_buyers"]) == (45.0, 3, 2)
    assert out[999]["num_sales"] == 1


def test_dim_date_iso_week_and_calendar_year(spark):
    df = sales(spark, [(1, 1, 1, 1.0, dt.datetime(2024, 12, 30), 0), (2, 1, 1, 1.0, dt.datetime(2021, 1, 1), 1), (3, 1, 1, 1.0, None, 2)])
    out = {r["date_sk"]: r for r in star.dim_date(df).collect()}
    assert (out[20241230]["year"], out[20241230]["week"], out[20241230]["day_of_week"]) == (2024, 1, 1)
    assert (out[20210101]["year"], out[20210101]["week"], out[20210101]["day_of_week"]) == (2021, 53, 5)
    assert all(v is None for v in out[None].asDict().values())


def test_dense_key_matches_global_numbering_across_buckets(spark):
    configure(spark)
    ids = spark.range(0, 3000).select(((F.col("id") * 7919) % 100003 + F.lit(5_000_000_000)).alias("k")).distinct()
    numbered = dense_key(ids.repartition(6), "k", "sk", rows_per_bucket=100)
    got = sorted((r["k"], r["sk"]) for r in numbered.collect())
    assert [sk for _, sk in got] == list(range(1, len(got) + 1))


def test_keep_last_and_hot_key(spark):
    configure(spark)
    df = spark.createDataFrame([(1, "A", 0), (1, "B", 1), (2, "C", 2)], "k bigint, v string, file_row bigint")
    assert sorted(tuple(r) for r in keep_last(df, ["k"], "file_row").collect()) == [(1, "B", 1), (2, "C", 2)]
    hot = spark.range(0, 20000).select((F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))).alias("k"), F.col("id").alias("file_row"))
    last = {r["k"]: r["file_row"] for r in keep_last(hot.withColumn("v", F.lit("x")), ["k"], "file_row").collect()}
    assert last[0] == 19998


def test_fact_keeps_last_loadable_line(spark):
    configure(spark)
    users = spark.createDataFrame([(1, 1, "A", "a@x", "L", None)], "user_sk bigint, user_id bigint, name string, email string, location string, signup_date date")
    books = spark.createDataFrame([(1, 101, "T", "A", "C", 1.0)], "book_sk bigint, book_id bigint, title string, author string, category string, base_price double")
    t = dt.datetime(2024, 2, 3)
    s = sales(spark, [(7, 1, 101, 5.0, t, 0), (7, 1, 101, 6.0, t, 1), (7, 1, 999, 7.0, t, 2), (8, 1, 101, 1.0, None, 3), (9, 999, 101, 1.0, t, 4)])
    fact = star.fact_transactions(s, users, books).collect()
    assert [(r["transaction_id"], r["amount"], r["date_sk"]) for r in fact] == [(7, 6.0, 20240203)]
    reasons = {r["file_row"]: r["reason"] for r in star.unloadable_transactions(s, books).collect()}
    assert reasons == {0: "superseded", 2: "unknown_book", 3: "no_time"}


def test_top_books_star_uses_natural_ids(spark):
    configure(spark)
    summary = spark.createDataFrame([(101, 30.0, 3, 2), (102, 20.0, 2, 2), (103, 10.0, 1, 1)], "book_id bigint, revenue double, num_sales bigint, unique_buyers bigint")
    dims = spark.createDataFrame([(1, 101), (2, 102), (3, 103)], "book_sk bigint, book_id bigint")
    out = api.top_books_star(summary, dims, 5).collect()
    assert [(r["position"], r["book_id"]) for r in out] == [(1, 101), (2, 102), (3, 103)]


def test_purchase_orders_differ_between_forms(spark):
    configure(spark)
    s = sales(spark, [(1, 5, 101, 1.0, dt.datetime(2024, 1, 3), 0), (2, 5, 101, 2.0, dt.datetime(2024, 1, 2), 1), (3, 5, 101, 3.0, dt.datetime(2024, 1, 1), 2)])
    flat = [r["transaction_id"] for r in api.user_purchases_flat(s, 5, 10).orderBy("position").collect()]
    purchases = s.select("transaction_id", "user_id", "book_id", F.to_date("timestamp").alias("date"), "amount")
    starred = api.user_purchases_star(purchases, 5, 10).orderBy("position").collect()
    assert flat == [1, 2, 3]
    assert [r["transaction_id"] for r in starred] == [3, 2, 1]
    assert starred[0]["timestamp"] == "2024-01-01T00:00:00Z"


def test_request_parameters_are_checked(spark):
    configure(spark)
    import pytest

    daily = spark.createDataFrame([], "date_key int, revenue double, num_transactions bigint, active_users bigint, date date")
    for bad in ["2024-13-01", "2024-1-1", "yesterday"]:
        with pytest.raises(ValueError):
            api.sales_on_date_flat(daily, bad)
    for k in [0, 101, "5", 2.5]:
        with pytest.raises(ValueError):
            api.top_books_flat(daily, k)
    with pytest.raises(ValueError):
        api.user_purchases_flat(daily, 1, 5001)
    assert api.sales_on_date_flat(daily, "2024-11-29").count() == 0
