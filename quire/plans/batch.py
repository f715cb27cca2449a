"""One night's batch: every derived table of the exports in one folder, built lazily.

Each property is a DataFrame plan; nothing runs until an action. The cleaned sales lines feed
most later steps, so jobs that use them several times materialise them once (see
``pipeline``); the request answers and audits here stay lazy so Catalyst can prune them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quire.operators import cleaning, star, summaries
from quire.session import checkpoint_root, configure, materialize
from quire.sources import exports


class SalesBatch:
    """The tables derived from the exports in ``folder``, which are Parquet tables or, with ``csv``, CSV files."""

    def __init__(self, spark: SparkSession, folder: str, *, materialize: bool = False, csv: bool = False):
        self.spark = configure(spark)
        self.folder = folder
        self.csv = csv
        # Reports that read the cleaned lines or the fact several times write them once.
        self.materialize = materialize
        if materialize:
            checkpoint_root(self.spark)

    def _keep(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self.materialize else df

    # Exports -----------------------------------------------------------------------------

    @cached_property
    def users_raw(self) -> DataFrame:
        return exports.read_export(self.spark, self.folder, "users", csv=self.csv)

    @cached_property
    def books_raw(self) -> DataFrame:
        return exports.read_export(self.spark, self.folder, "books", csv=self.csv)

    @cached_property
    def transactions_raw(self) -> DataFrame:
        return exports.read_export(self.spark, self.folder, "transactions", csv=self.csv)

    # Cleaning ----------------------------------------------------------------------------

    @cached_property
    def users_clean(self) -> DataFrame:
        return cleaning.clean_users(self.users_raw)

    @cached_property
    def books_clean(self) -> DataFrame:
        return cleaning.clean_books(self.books_raw)

    @cached_property
    def transactions_typed(self) -> DataFrame:
        return cleaning.typed_transactions(self.transactions_raw)

    @cached_property
    def transactions_filled(self) -> DataFrame:
        return cleaning.filled_transactions(self.transactions_raw, filled_flag="filled")

    @cached_property
    def sales(self) -> DataFrame:
        """The cleaned sales lines."""
        return self._keep(cleaning.keep_sales(self.transactions_filled.drop("filled"), self.users_clean))

    # Summaries ---------------------------------------------------------------------------

    @cached_property
    def daily_sales(self) -> DataFrame:
        return summaries.daily_sales(self.sales)

    @cached_property
    def book_sales(self) -> DataFrame:
        return summaries.book_sales(self.sales)

    # Star schema -------------------------------------------------------------------------

    @cached_property
    def dim_user(self) -> DataFrame:
        return star.dim_user(self.users_clean)

    @cached_property
    def dim_book(self) -> DataFrame:
        return star.dim_book(self.books_clean)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.sales)

    @cached_property
    def fact_transactions(self) -> DataFrame:
        return self._keep(star.fact_transactions(self.sales, self.dim_user, self.dim_book))

    @cached_property
    def star_purchases(self) -> DataFrame:
        return star.star_purchases(self.fact_transactions, self.dim_user, self.dim_book, self.dim_date)

    def cleaned_tables(self) -> dict[str, DataFrame]:
        """The three cleaned tables by dataset name, as profiles and null counts see them."""
        return {"users": self.users_clean, "books": self.books_clean, "transactions": self.sales}
