"""Setting aside the cleaned rows that would break a warehouse rule, so that all others can be loaded.

Rules are applied from the parents down: a sales line is judged by the customers and titles that are
kept. Each screened table has all its rows, with the first rule that a row breaks as ``reason``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.calendar import cents


def screen_users(users: DataFrame) -> DataFrame:
    return users.withColumn("reason", F.when(F.col("name").isNull(), "not_null"))


def screen_books(books: DataFrame, held: DataFrame) -> DataFrame:
    """``held`` is the catalogue as the warehouse has it. An ISBN may stand on one title only, in both together."""
    owners = books.select("isbn", "book_id").unionAll(held.select("isbn", "book_id")).where("isbn IS NOT NULL")
    shared = owners.groupBy("isbn").agg((F.min("book_id") != F.max("book_id")).alias("_shared")).where("_shared")
    reason = (
        F.when(F.col("title").isNull(), "not_null")
        .when((cents(F.col("base_price"), 12) < 0) | (F.col("pages") < 0), "range")
        .when(F.col("_shared"), "unique")
    )
    return books.join(shared, "isbn", "left").select(*books.columns, reason.alias("reason"))


def screen_sales(sales: DataFrame, users: DataFrame, books: DataFrame) -> DataFrame:
    """``users`` and ``books`` are the kept rows of their tables."""
    known_users = users.select(F.col("id").alias("user_id")).distinct().withColumn("_user", F.lit(True))
    known_books = books.select("book_id").distinct().withColumn("_book", F.lit(True))
    reason = F.when(F.col("timestamp").isNull() | F.isnan("amount"), "not_null").when(
        F.col("_user").isNull() | F.col("_book").isNull(), "foreign_key"
    )
    joined = sales.join(known_users, "user_id", "left").join(known_books, "book_id", "left")
    return joined.select(*sales.columns, reason.alias("reason"))


def kept(screened: DataFrame) -> DataFrame:
    return screened.where("reason IS NULL").drop("reason")


def set_aside(screened: Mapping[str, DataFrame]) -> DataFrame:
    """``dataset, file_row, reason`` of every row set aside."""
    parts = [df.where("reason IS NOT NULL").select(F.lit(name).alias("dataset"), "file_row", "reason") for name, df in screened.items()]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionAll(part)
    return found
