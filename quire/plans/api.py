"""Answers to the three requests of the shop's dashboard, in a warehouse and a file form.

The warehouse ("star") form reads the loaded summaries and dimensions, the file ("flat") form
the processed tables alone; both return a DataFrame. Bad parameters raise ``ValueError``; a
request with no answer gives an empty DataFrame. Every answer is a filter or a top-k that
Spark plans as ``TakeOrderedAndProject``, so no request sorts a whole table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.calendar import cents, to_text

TOP_BOOKS_DEFAULT, TOP_BOOKS_MAX = 5, 100
PURCHASES_DEFAULT, PURCHASES_MAX = 100, 5000
TREND_DEFAULT = 365
# Digits of summed revenue: a best seller outgrows the precision of single amounts.
SUMMARY_DIGITS = 38


def parse_day(text: str) -> dt.date:
    """A YYYY-MM-DD request date; anything else is a ``ValueError``."""
    if not isinstance(text, str) or len(text) != 10:
        raise ValueError(f"not a YYYY-MM-DD date: {text!r}")
    return dt.datetime.strptime(text, "%Y-%m-%d").date()


def check_limit(limit: int, low: int, high: int | None) -> int:
    if isinstance(limit, bool) or not isinstance(limit, int) or limit < low or (high is not None and limit > high):
        raise ValueError(f"limit must be an integer from {low} to {high}: {limit!r}")
    return limit


def _positioned(df: DataFrame, *order) -> DataFrame:
    # Applied to at most ``limit`` rows (a top-k result), so one window partition is small.
    return df.withColumn("position", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("int"))


def loaded_daily_sales(daily: DataFrame) -> DataFrame:
    """The daily summary as the warehouse stores it: revenue rounded to cents."""
    return daily.withColumn("revenue", cents(F.col("revenue"), SUMMARY_DIGITS).cast("double"))


def loaded_book_sales(summary: DataFrame) -> DataFrame:
    return summary.withColumn("revenue", cents(F.col("revenue"), SUMMARY_DIGITS).cast("double"))


def sales_on_date_star(daily_loaded: DataFrame, dim_date: DataFrame, date: str) -> DataFrame:
    day = parse_day(date)
    keys = dim_date.where(F.col("date") == F.lit(day)).select("date_sk", "date")
    row = daily_loaded.drop("date").join(keys, daily_loaded["date_key"] == keys["date_sk"])
    return row.select("date_key", to_text(F.col("date")).alias("date"), "revenue", "num_transactions", "active_users").limit(1)


def sales_on_date_flat(daily: DataFrame, date: str) -> DataFrame:
    day = parse_day(date)
    row = daily.where(F.col("date") == F.lit(day))
    return row.select("date_key", to_text(F.col("date")).alias("date"), "revenue", "num_transactions", "active_users").limit(1)


def _best() -> tuple:
    return (F.desc("revenue"), F.desc("num_sales"), F.asc("book_id"))


def top_books_star(summary_loaded: DataFrame, dim_book: DataFrame, limit: int = TOP_BOOKS_DEFAULT) -> DataFrame:
    """Best sellers among catalogued titles, joined on the natural title id."""
    k = check_limit(limit, 1, TOP_BOOKS_MAX)
    listed = summary_loaded.join(dim_book.select("book_id"), "book_id", "left_semi")
    top = listed.orderBy(*_best()).limit(k)
    return _positioned(top, *_best()).select("position", "book_id", "revenue", "num_sales", "unique_buyers")


def top_books_flat(summary: DataFrame, limit: int = TOP_BOOKS_DEFAULT) -> DataFrame:
    """Best sellers from the processed summary, titles missing from the catalogue included."""
    k = check_limit(limit, 1, TOP_BOOKS_MAX)
    top = summary.orderBy(*_best()).limit(k)
    return _positioned(top, *_best()).select("position", "book_id", "revenue", "num_sales", "unique_buyers")


def user_purchases_star(purchases: DataFrame, user_id: int, limit: int = PURCHASES_DEFAULT) -> DataFrame:
    """One customer's purchases from the star schema, newest sale id first, the day as time."""
    k = check_limit(limit, 1, PURCHASES_MAX)
    mine = purchases.where(F.col("user_id") == F.lit(int(user_id)))
    order = (F.desc("transaction_id"),)
    top = mine.orderBy(*order).limit(k)
    return _positioned(top, *order).select(
        "position",
        "transaction_id",
        "book_id",
        cents(F.col("amount")).cast("double").alias("amount"),
        F.concat(to_text(F.col("date")), F.lit("T00:00:00Z")).alias("timestamp"),
    )


def user_purchases_flat(sales: DataFrame, user_id: int, limit: int = PURCHASES_DEFAULT) -> DataFrame:
    """One customer's cleaned sales lines, latest time first (null times first), full time text."""
    k = check_limit(limit, 1, PURCHASES_MAX)
    mine = sales.where(F.col("user_id") == F.lit(int(user_id)))
    order = (F.desc_nulls_first("timestamp"), F.desc("transaction_id"), F.desc("file_row"))
    top = mine.orderBy(*order).limit(k)
    return _positioned(top, *order).select(
        "position",
        "transaction_id",
        "book_id",
        "amount",
        F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
    )


def sales_trend(daily: DataFrame, date: str, limit: int = TREND_DEFAULT) -> DataFrame:
    """The ``limit`` latest sale days on or before ``date``, latest first."""
    day = parse_day(date)
    n = check_limit(limit, 1, None)
    days = daily.where(F.col("date").isNotNull() & (F.col("date") <= F.lit(day)))
    order = (F.desc("date"),)
    top = days.orderBy(*order).limit(n)
    return _positioned(top, *order).select("position", "date", "revenue", "num_transactions", "active_users")
