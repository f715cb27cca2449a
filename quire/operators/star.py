"""The star schema: three dimensions, the sales fact and the joins that read it back.

Dimension keys are dense and follow the natural key order, so the same data always gives the
same keys; dimensions and fact are rebuilt together from one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.calendar import date_key, iso_week, iso_weekday
from quire.operators.ordered import dense_key, keep_last

ORDER_COLUMN = "file_row"


def dim_user(users_clean: DataFrame) -> DataFrame:
    """One row per cleaned customer id (its last row in file order) with a dense ``user_sk``."""
    latest = keep_last(users_clean, ["id"], ORDER_COLUMN)
    rows = latest.select(F.col("id").alias("user_id"), "name", "email", "location", "signup_date")
    return dense_key(rows, "user_id", "user_sk")


def dim_book(books_clean: DataFrame) -> DataFrame:
    """One row per catalogued title id (its last row in file order) with a dense ``book_sk``."""
    latest = keep_last(books_clean.select("book_id", "title", "author", "category", "base_price", ORDER_COLUMN), ["book_id"], ORDER_COLUMN)
    return dense_key(latest.drop(ORDER_COLUMN), "book_id", "book_sk")


def dim_date(sales: DataFrame) -> DataFrame:
    """One row per sale date, with calendar year, quarter and month and ISO week and weekday.

    A null time gives one row whose columns are all null.
    """
    dates = sales.select(F.to_date("timestamp").alias("date")).distinct()
    d = F.col("date")
    return dates.select(
        date_key(d).alias("date_sk"),
        d,
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        iso_week(d).alias("week"),
        iso_weekday(d).alias("day_of_week"),
    )


def fact_transactions(sales: DataFrame, users: DataFrame, books: DataFrame) -> DataFrame:
    """Cleaned lines with customer, title and date swapped for their dimension keys.

    Lines of uncatalogued titles and lines without a time drop; of the rest, the last line per
    sale id in file order is kept. The date dimension holds exactly the non-null sale dates of
    the same lines and ``date_sk`` is the date's YYYYMMDD, so the date key is computed and the
    date join reduces to the null test.
    """
    user_keys = users.select("user_sk", "user_id")
    book_keys = books.select("book_sk", "book_id")
    keyed = (
        sales.where(F.col("timestamp").isNotNull())
        .join(user_keys, "user_id")
        .join(book_keys, "book_id")
        .select(
            "transaction_id",
            "user_sk",
            "book_sk",
            date_key(F.to_date("timestamp")).alias("date_sk"),
            "amount",
            ORDER_COLUMN,
        )
    )
    return keep_last(keyed, ["transaction_id"], ORDER_COLUMN).drop(ORDER_COLUMN)


def unloadable_transactions(sales: DataFrame, books: DataFrame) -> DataFrame:
    """Cleaned lines that count in the summaries but are not the line the fact keeps."""
    catalogued = books.select(F.col("book_id").alias("_cat_id"), F.lit(True).alias("_catalogued"))
    flagged = sales.join(catalogued, sales["book_id"] == catalogued["_cat_id"], "left")
    loadable = F.col("timestamp").isNotNull() & F.coalesce(F.col("_catalogued"), F.lit(False))
    flagged = flagged.withColumn("_loadable", loadable)
    kept = (
        flagged.where("_loadable")
        .groupBy("transaction_id")
        .agg(F.max(ORDER_COLUMN).alias("_kept_row"))
        .select(F.col("_kept_row"), F.lit(True).alias("_kept"))
    )
    marked = flagged.join(kept, flagged[ORDER_COLUMN] == kept["_kept_row"], "left")
    reason = (
        F.when(F.col("timestamp").isNull(), F.lit("no_time"))
        .when(~F.coalesce(F.col("_catalogued"), F.lit(False)), F.lit("unknown_book"))
        .when(~F.coalesce(F.col("_kept"), F.lit(False)), F.lit("superseded"))
    )
    return marked.select(ORDER_COLUMN, "transaction_id", "book_id", "amount", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def star_purchases(fact: DataFrame, users: DataFrame, books: DataFrame, dates: DataFrame) -> DataFrame:
    """The fact joined back to its dimensions for natural ids and the sale date."""
    return (
        fact.join(users.select("user_sk", "user_id"), "user_sk")
        .join(books.select("book_sk", "book_id"), "book_sk")
        .join(dates.select("date_sk", "date"), "date_sk")
        .select("transaction_id", "user_id", "book_id", "date", "amount")
    )


def daily_sales_with_date(daily: DataFrame, dates: DataFrame) -> DataFrame:
    """Each daily summary row with its calendar parts; the null day has no match and drops."""
    joined = daily.drop("date").join(dates, daily["date_key"] == dates["date_sk"])
    return joined.select(
        "date_key", "date", "year", "quarter", "month", "week", "day_of_week", "revenue", "num_transactions", "active_users"
    )


def book_sales_with_book(summary: DataFrame, books: DataFrame) -> DataFrame:
    """Each title summary row with the title's catalogue details, on the natural title id."""
    return summary.join(books, "book_id").select(
        "book_id", "book_sk", "title", "author", "category", "base_price", "revenue", "num_sales", "unique_buyers"
    )
