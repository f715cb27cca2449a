import datetime as dt

import pytest
from pyspark.sql import functions as F

from quire.operators import cleaning
from quire.operators.ordered import forward_fill
from quire.session import configure

USERS = "id bigint, name string, email string, location string, signup_date string, social_security_number string, file_row bigint"
TX = "transaction_id bigint, user_id string, book_id string, amount double, timestamp string, file_row bigint"


def users(spark, rows):
    configure(spark)
    return spark.createDataFrame(rows, USERS)


def tx(spark, rows):
    configure(spark)
    return spark.createDataFrame(rows, TX)


def test_clean_users_repairs_and_filters(spark):
    # Made-up customers with the export's known faults.
    df = users(
        spark,
        [
            (1, "A", "a@x.org", "L", "2024-13-45", "123-45-6789", 0),
            (2, "B", "invalid-email", "L", "2024-01-02", "123-45-6789", 1),
            (3, "C", None, "L", "2024-01-02", "123-45-6789", 2),
            (4, "D", " D@Y.ORG ", None, "2023-05-06", "123-45-INVALID", 3),
            (4, "D", "d@y.org", None, "2023-05-06", None, 4),
            (5, "E", "e@x.org", "L", "2023-05-06", "012-34-5678", 5),
        ],
    )
    out = {r["file_row"]: r for r in cleaning.clean_users(df).collect()}
    assert sorted(out) == [0, 3, 4, 5]
    assert out[0]["signup_date"] == dt.date(2024, 12, 30)
    assert out[0]["social_security_number"] == 123456789
    assert out[3]["social_security_number"] == 0 and out[3]["email"] == " D@Y.ORG "
    assert out[4]["social_security_number"] is None
    assert out[5]["social_security_number"] == 12345678
    rejected = {r["file_row"]: r["reason"] for r in cleaning.rejected_users(df).collect()}
    assert rejected == {1: "bad_email", 2: "no_email"}


def test_other_bad_signup_date_fails(spark):
    df = users(spark, [(1, "A", "a@x.org", "L", "2024-02-30", "1", 0)])
    with pytest.raises(Exception):
        cleaning.clean_users(df).collect()


def test_bad_customer_id_fails(spark):
    df = tx(spark, [(1, "USER_x", "1", 5.0, "2024-01-01 00:00:00", 0)])
    with pytest.raises(Exception):
        cleaning.typed_transactions(df).collect()


def test_typed_values(spark):
    # Made-up sales lines with padded, partial and impossible times and odd title ids.
    df = tx(
        spark,
        [
            (1, "USER_1", "101.9", 1.0, "\t2024-01-05 01:02:03\n", 0),
            (2, "USER_2", "", 1.0, "2024-01-05", 1),
            (3, None, None, 1.0, "2024-01-05T01:02:03Z", 2),
            (4, "USER_3", "0.0", 1.0, "2025-02-30 10:00:00", 3),
            (5, "USER_4", "7000000001.0", 1.0, "　2024-01-06 00:00:00 ", 4),
            (6, "USER_5", "-3.7", 1.0, "2024/01/06 00:00:00", 5),
        ],
    )
    out = {r["file_row"]: r for r in cleaning.typed_transactions(df).collect()}
    assert out[0]["user_id"] == 1 and out[0]["book_id"] == 101
    assert out[0]["timestamp"] == dt.datetime(2024, 1, 5, 1, 2, 3)
    assert out[1]["user_id"] == 2 and out[1]["book_id"] == 0 and out[1]["timestamp"] is None
    assert out[2]["user_id"] is None and out[2]["book_id"] == 0 and out[2]["timestamp"] is None
    assert out[3]["book_id"] == 0 and out[3]["timestamp"] is None
    assert out[4]["book_id"] == 7000000001 and out[4]["timestamp"] == dt.datetime(2024, 1, 6)
    assert out[5]["book_id"] == -3 and out[5]["timestamp"] is None


def test_forward_fill_leading_null_and_across_buckets(spark):
    configure(spark)
    rows = [(i, None) for i in range(3)] + [(3, dt.datetime(2024, 1, 1))] + [(i, None) for i in range(4, 15)] + [(15, dt.datetime(2024, 1, 2))]
    df = spark.createDataFrame(rows, "file_row bigint, timestamp timestamp_ntz").repartition(5)
    out = {r["file_row"]: r for r in forward_fill(df, "timestamp", "file_row", filled_flag="filled", width=2).collect()}
    assert [out[i]["timestamp"] for i in range(3)] == [None, None, None]
    assert not any(out[i]["filled"] for i in range(4))
    assert all(out[i]["timestamp"] == dt.datetime(2024, 1, 1) and out[i]["filled"] for i in range(4, 15))
    assert out[15]["timestamp"] == dt.datetime(2024, 1, 2) and not out[15]["filled"]


def test_forward_fill_does_not_depend_on_partitioning(spark):
    configure(spark)
    base = spark.range(0, 5000).select(
        F.col("id").alias("file_row"),
        F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.timestamp_seconds(F.col("id") * 60).cast("timestamp_ntz")).alias("timestamp"),
    )
    one = forward_fill(base.coalesce(1), "timestamp", "file_row", width=1 << 20).collect()
    many = forward_fill(base.repartition(9), "timestamp", "file_row", width=64).collect()
    assert sorted(one) == sorted(many)


def test_dropped_line_passes_its_time_on(spark):
    # Made-up lines: a zero amount, a missing time, an unknown customer, no title, no amount.
    u = users(spark, [(1, "A", "a@x.org", "L", "2024-01-01", "1", 0)])
    t = tx(
        spark,
        [
            (10, "USER_1", "5", 0.0, "2024-03-01 10:00:00", 0),
            (11, "USER_1", "5", 9.5, "", 1),
            (12, "USER_999", "5", 9.5, "2024-03-02 10:00:00", 2),
            (13, "USER_1", "0", 9.5, "2024-03-03 10:00:00", 3),
            (14, "USER_1", "5", None, None, 4),
            (15, "USER_1", "5", 1e-10, None, 5),
            (16, None, "5", 3.0, None, 6),
        ],
    )
    kept = cleaning.clean_transactions(t, cleaning.clean_users(u)).collect()
    assert [(r["transaction_id"], r["timestamp"]) for r in kept] == [(11, dt.datetime(2024, 3, 1, 10))]
    reasons = {r["transaction_id"]: r["reason"] for r in cleaning.rejected_transactions(t, cleaning.clean_users(u)).collect()}
    assert reasons == {10: "amount", 12: "user", 13: "book", 14: "amount", 15: "amount", 16: "user"}
