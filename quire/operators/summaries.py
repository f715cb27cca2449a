"""Aggregates over the cleaned sales: daily and per-title summaries and their audits.

All of them are hash aggregates with map-side partial aggregation, so a hot title or a hot day
is combined on each executor before the shuffle. Exact distinct counts add one shuffle on
(group, customer); the approximate variants use one theta sketch per group instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.calendar import date_key
from quire.functions.text import strip_space

# Customers that a sketch keeps per group, as a power of two: up to so many it counts exactly, beyond
# that its standard error is below 1%.
SKETCH_SIZE_LOG2 = 14


def _sale_date() -> F.Column:
    return F.to_date(F.col("timestamp")).alias("date")


def daily_sales(sales: DataFrame) -> DataFrame:
    """Per calendar day: revenue, lines and distinct customers; a null day if times are missing."""
    per_day = sales.groupBy(_sale_date()).agg(
        F.sum("amount").alias("revenue"),
        F.count(F.lit(1)).alias("num_transactions"),
        F.count_distinct("user_id").alias("active_users"),
    )
    return per_day.select(date_key(F.col("date")).alias("date_key"), "revenue", "num_transactions", "active_users", "date")


def book_sales(sales: DataFrame) -> DataFrame:
    """Per sold title id, catalogued or not: revenue, lines and distinct buyers."""
    return sales.groupBy("book_id").agg(
        F.sum("amount").alias("revenue"),
        F.count(F.lit(1)).alias("num_sales"),
        F.count_distinct("user_id").alias("unique_buyers"),
    )


def _estimated_customers() -> F.Column:
    """One theta sketch per group: merged on every executor before the shuffle, whatever the group's size."""
    return F.theta_sketch_estimate(F.theta_sketch_agg("user_id", SKETCH_SIZE_LOG2)).cast("double")


def approx_daily_active_users(sales: DataFrame) -> DataFrame:
    """Daily line counts with an estimate of distinct customers, within 5% on every day."""
    return sales.groupBy(_sale_date()).agg(F.count(F.lit(1)).alias("num_transactions"), _estimated_customers().alias("active_users_est"))


def approx_book_unique_buyers(sales: DataFrame) -> DataFrame:
    """Per-title line counts with an estimate of distinct buyers, within 5% on every title."""
    return sales.groupBy("book_id").agg(F.count(F.lit(1)).alias("num_sales"), _estimated_customers().alias("unique_buyers_est"))


def best_first(summary: DataFrame) -> DataFrame:
    """Order a title summary as it is stored: revenue, then lines, both descending."""
    return summary.orderBy(F.desc("revenue"), F.desc("num_sales"), F.asc("book_id"))


def null_counts(tables: Mapping[str, DataFrame], exclude: tuple[str, ...] = ("file_row",)) -> DataFrame:
    """Nulls per column of each table, one aggregate pass per table; a NaN is not null."""
    parts = []
    for dataset, df in tables.items():
        cols = [c for c in df.columns if c not in exclude]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        rows = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(cols)])
        )
        parts.append(counts.select(F.lit(dataset).alias("dataset"), rows.alias("r")).select("dataset", "r.column", "r.nulls"))
    return _union(parts)


def repeated_sales(transactions: DataFrame) -> DataFrame:
    """Sale ids that occur more than once in the raw export, with copies and distinct versions.

    Versions compare the raw values exactly, nulls equal to nulls; the struct makes a null
    field count as a value of its own in the distinct count.
    """
    version = F.struct("user_id", "book_id", "amount", "timestamp")
    return (
        transactions.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(version).alias("versions"),
            F.max("file_row").alias("last_file_row"),
        )
        .where(F.col("copies") > 1)
    )


def monthly_sales(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue, lines and distinct customers per calendar month, through the date dimension."""
    months = dim_date.select("date_sk", "year", "month")
    joined = fact.join(months, "date_sk")
    return joined.groupBy("year", "month").agg(
        F.sum("amount").alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("user_sk").alias("active_users"),
    )


def category_sales(fact: DataFrame, dim_book: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Sales by category and period, with subtotals per quarter, year and category and a grand total.

    Categories are compared without case and outer white space. Buyers are distinct at every level, so a
    subtotal's buyers are not the sum of those below it. Lines are first summed per buyer and month, so that the rows
    repeated for every level come from a shuffle, whose parts stay small however large the fact's files are.
    """
    columns = ["category", "year", "quarter", "month"]
    levels = {"month": 4, "quarter": 3, "year": 2, "category": 1, "total": 0}
    books = dim_book.select("book_sk", F.lower(strip_space(F.col("category"))).alias("category"))
    joined = fact.join(books, "book_sk").join(dim_date.select("date_sk", "year", "quarter", "month"), "date_sk")
    monthly = joined.groupBy(*columns, "user_sk").agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("num_sales"))
    grouped = monthly.groupingSets([columns[:n] for n in levels.values()], *columns).agg(
        F.grouping_id().alias("_level"),
        F.sum("revenue").alias("revenue"),
        F.sum("num_sales").alias("num_sales"),
        F.count_distinct("user_sk").alias("unique_buyers"),
    )
    # grouping_id has a 1 bit for every column, from the right, that a level leaves out.
    level = F.lit("total")
    for name, n in levels.items():
        level = F.when(F.col("_level") == (1 << (4 - n)) - 1, F.lit(name)).otherwise(level)
    return grouped.select(level.alias("level"), *columns, "revenue", "num_sales", "unique_buyers")


def customer_retention(purchases: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase, followed over the months in which they buy again.

    Lines are first summed per customer and month, so that no window holds more than one customer's months.
    """
    monthly = purchases.groupBy("user_id", F.trunc("date", "month").alias("month")).agg(F.sum("amount").alias("revenue"))
    monthly = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cohorts = monthly.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue")
    )
    # Every customer of a cohort buys in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "months_since", "customers", size.alias("cohort_size"), "revenue")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table with its row count, and a ``total`` row; ``all_empty`` when total is 0."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows") for name, df in tables.items()]
    counts = _union(parts)
    total = counts.agg(F.sum("rows").alias("rows")).select(F.lit("total").alias("table"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
    both = counts.unionByName(total)
    # The frame has one row per table plus the total, so this window spans a handful of rows.
    everything = Window.partitionBy(F.lit(0))
    empty = F.max(F.when(F.col("table") == "total", F.col("rows") == 0)).over(everything)
    return both.withColumn("all_empty", empty)


def revenue_reconciliation(sales: DataFrame, daily: DataFrame, books: DataFrame, fact: DataFrame) -> DataFrame:
    """Revenue and line totals of the cleaned lines, both summaries and the fact, side by side."""
    def total(df, source, revenue, lines):
        return df.agg(F.sum(revenue).alias("revenue"), lines.alias("lines")).select(
            F.lit(source).alias("source"), "revenue", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")
        )

    return _union(
        [
            total(sales, "clean_transactions", "amount", F.count(F.lit(1))),
            total(daily, "daily_sales", "revenue", F.sum("num_transactions")),
            total(books, "book_sales", "revenue", F.sum("num_sales")),
            total(fact, "fact_transactions", "amount", F.count(F.lit(1))),
        ]
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
