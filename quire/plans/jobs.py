"""Every report of the library as a job over the tables in one folder: ``job(spark, folder)``.

Each job reads the exports (and, where it needs them, the stored baselines and operational
tables) from ``folder`` and returns a DataFrame. Request answers use the dashboard's default
parameters for the report: the daily figures of 2024-11-29, the ten best sellers, the hundred
latest purchases of the shop's largest account and a year of daily trend up to 2025-12-31.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import cleaning, drift, forecast, integrity, summaries
from quire.operators import star as star_ops
from quire.operators.conform import to_warehouse_types
from quire.operators.merge import changed_rows, upsert
from quire.operators.ordered import keep_last
from quire.plans import api, pipeline
from quire.plans.batch import SalesBatch
from quire.session import configure, new_run_folder
from quire.sources import exports
from quire.sources.store import TableStore

REPORT_DAY = "2024-11-29"
REPORT_TOP = 10
REPORT_ACCOUNT = 5000000000
REPORT_PURCHASES = 100
TREND_END = "2025-12-31"


def _batch(spark: SparkSession, folder: str, *, materialize: bool = False) -> SalesBatch:
    return SalesBatch(spark, folder, materialize=materialize)


# Cleaning --------------------------------------------------------------------------------


def clean_users(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with an e-mail address, the known bad signup date repaired and the SSN as a number."""
    return _batch(spark, folder).users_clean


def rejected_users(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows that cleaning drops, with why (no or malformed e-mail), for the quarantine table."""
    return cleaning.rejected_users(_batch(spark, folder).users_raw)


def latest_user_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The last export row per customer id, raw, as the operational merge sees customers."""
    return keep_last(_batch(spark, folder).users_raw, ["id"], "file_row")


def clean_books(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue export as the cleaned catalogue, unchanged."""
    return _batch(spark, folder).books_clean


def typed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales line with customer id, title id and time parsed, before any fill or filter."""
    return _batch(spark, folder).transactions_typed


def forward_fill_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales line's time, missing ones taken from the nearest earlier line in file order."""
    return _batch(spark, folder).transactions_filled.select("file_row", "transaction_id", "timestamp", "filled")


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned sales lines: filled times, positive amounts, a title and a cleaned customer."""
    return _batch(spark, folder).sales


def rejected_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines that cleaning drops, each with the first rule it fails."""
    b = _batch(spark, folder)
    return cleaning.rejected_transactions(b.transactions_raw, b.users_clean)


def repeated_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Sale ids exported more than once, with their copies and distinct versions."""
    return summaries.repeated_sales(_batch(spark, folder).transactions_raw)


def latest_transaction_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The last cleaned line per sale id, the source of the operational merge."""
    return keep_last(_batch(spark, folder).sales, ["transaction_id"], "file_row")


def conform_to_warehouse_types(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned sales lines cast to the operational table's types (cents, UTC times)."""
    return to_warehouse_types(_batch(spark, folder).sales, "transactions", keep=("file_row",))


# Summaries -------------------------------------------------------------------------------


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, lines and distinct customers per sale day, keyed by YYYYMMDD."""
    return _batch(spark, folder).daily_sales


def book_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, lines and distinct buyers per sold title id, catalogued or not."""
    return _batch(spark, folder).book_sales


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per day with an estimate of distinct customers, for very large exports."""
    return summaries.approx_daily_active_users(_batch(spark, folder).sales)


def approx_book_unique_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per title with an estimate of distinct buyers, for very large exports."""
    return summaries.approx_book_unique_buyers(_batch(spark, folder).sales)


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per column of the three cleaned tables."""
    return summaries.null_counts(_batch(spark, folder).cleaned_tables())


def load_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the five processed tables, their total and whether all are empty."""
    b = _batch(spark, folder)
    return summaries.row_counts(
        {
            "users_clean": b.users_clean,
            "books_clean": b.books_clean,
            "transactions_clean": b.sales,
            "daily_sales": b.daily_sales,
            "top_book": b.book_sales,
        }
    )


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and line totals of the cleaned lines, both summaries and the fact, side by side."""
    b = _batch(spark, folder, materialize=True)
    return summaries.revenue_reconciliation(b.sales, b.daily_sales, b.book_sales, b.fact_transactions)


# Star schema -----------------------------------------------------------------------------


def dim_user(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension with dense keys in customer id order."""
    return _batch(spark, folder).dim_user


def dim_book(spark: SparkSession, folder: str) -> DataFrame:
    """The title dimension with dense keys in title id order."""
    return _batch(spark, folder).dim_book


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The date dimension: every sale date with calendar and ISO week parts."""
    return _batch(spark, folder).dim_date


def fact_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact: one row per sale id with dimension keys."""
    return _batch(spark, folder).fact_transactions


def star_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """The fact joined back to its dimensions for natural ids and sale dates."""
    return _batch(spark, folder, materialize=True).star_purchases


def unloadable_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned lines that count in the summaries but not in the fact, with the reason."""
    b = _batch(spark, folder)
    return star_ops.unloadable_transactions(b.sales, b.dim_book)


def daily_sales_with_date(spark: SparkSession, folder: str) -> DataFrame:
    """Daily summary rows with the calendar parts of their date."""
    b = _batch(spark, folder)
    return star_ops.daily_sales_with_date(b.daily_sales, b.dim_date)


def book_sales_with_book(spark: SparkSession, folder: str) -> DataFrame:
    """Title summary rows with the catalogue details of the title."""
    b = _batch(spark, folder)
    return star_ops.book_sales_with_book(b.book_sales, b.dim_book)


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, lines and distinct customers per calendar month, from the star schema."""
    b = _batch(spark, folder, materialize=True)
    return summaries.monthly_sales(b.fact_transactions, b.dim_date)


def category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by category and month with subtotals at every level, for the category report."""
    b = _batch(spark, folder, materialize=True)
    return summaries.category_sales(b.fact_transactions, b.dim_book, b.dim_date)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers come back, by the month of their first purchase."""
    return summaries.customer_retention(_batch(spark, folder, materialize=True).star_purchases)


def title_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected sales of each title in the next four weeks, with the same forecast tried on the last four."""
    return forecast.title_demand(_batch(spark, folder, materialize=True).star_purchases)


# Requests --------------------------------------------------------------------------------


def sales_on_date_star(spark: SparkSession, folder: str, date: str = REPORT_DAY) -> DataFrame:
    """The daily-sales answer for one date from the loaded summary and date dimension."""
    b = _batch(spark, folder)
    return api.sales_on_date_star(api.loaded_daily_sales(b.daily_sales), b.dim_date, date)


def sales_on_date_flat(spark: SparkSession, folder: str, date: str = REPORT_DAY) -> DataFrame:
    """The daily-sales answer for one date from the processed summary."""
    return api.sales_on_date_flat(_batch(spark, folder).daily_sales, date)


def top_books_star(spark: SparkSession, folder: str, limit: int = REPORT_TOP) -> DataFrame:
    """The best sellers among catalogued titles, revenue rounded as loaded."""
    b = _batch(spark, folder)
    return api.top_books_star(api.loaded_book_sales(b.book_sales), b.dim_book, limit)


def top_books_flat(spark: SparkSession, folder: str, limit: int = REPORT_TOP) -> DataFrame:
    """The best sellers from the processed summary, uncatalogued titles included."""
    return api.top_books_flat(_batch(spark, folder).book_sales, limit)


def user_purchases_star(spark: SparkSession, folder: str, user_id: int = REPORT_ACCOUNT, limit: int = REPORT_PURCHASES) -> DataFrame:
    """One customer's purchases from the star schema, newest sale id first."""
    return api.user_purchases_star(_batch(spark, folder, materialize=True).star_purchases, user_id, limit)


def user_purchases_flat(spark: SparkSession, folder: str, user_id: int = REPORT_ACCOUNT, limit: int = REPORT_PURCHASES) -> DataFrame:
    """One customer's cleaned lines, latest time first, with the full time."""
    return api.user_purchases_flat(_batch(spark, folder).sales, user_id, limit)


def sales_trend(spark: SparkSession, folder: str, date: str = TREND_END, limit: int = api.TREND_DEFAULT) -> DataFrame:
    """The latest sale days up to a date, for the trend chart."""
    return api.sales_trend(_batch(spark, folder).daily_sales, date, limit)


# Schema drift ----------------------------------------------------------------------------


def schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Name, type and current nullability of every column of the cleaned tables."""
    return drift.profiles(_batch(spark, folder).cleaned_tables())


def schema_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Schema changes of each cleaned table against its stored baseline."""
    configure(spark)
    return drift.schema_diff(schema_profile(spark, folder), exports.read_baselines(spark, folder))


def drift_report(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    """The drift report; baselines for new datasets and one report per dataset are stored."""
    store = pipeline.open_store(spark, folder, state_root)
    _, report = pipeline.run_validation(store, _batch(spark, folder).cleaned_tables())
    return report


def drift_highlights(spark: SparkSession, folder: str) -> DataFrame:
    """Changed column names per drifted table and change kind, for the alert."""
    configure(spark)
    return drift.drift_highlights(schema_profile(spark, folder), exports.read_baselines(spark, folder))


# Merges and checks -----------------------------------------------------------------------


def _merge_source(b: SalesBatch, dataset: str) -> DataFrame:
    frames = {"users": (b.users_clean, "id"), "books": (b.books_clean, "book_id"), "transactions": (b.sales, "transaction_id")}
    df, key = frames[dataset]
    return to_warehouse_types(keep_last(df, [key], "file_row"), dataset)


def upsert_users(spark: SparkSession, folder: str) -> DataFrame:
    """The operational customer table after merging today's cleaned customers."""
    b = _batch(spark, folder)
    return upsert(exports.read_table(spark, folder, "warehouse_users"), _merge_source(b, "users"), ["id"])


def upsert_books(spark: SparkSession, folder: str) -> DataFrame:
    """The operational catalogue after merging today's catalogue."""
    b = _batch(spark, folder)
    return upsert(exports.read_table(spark, folder, "warehouse_books"), _merge_source(b, "books"), ["book_id"])


def upsert_book_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The operational catalogue with only prices updated and new titles added."""
    b = _batch(spark, folder)
    return upsert(exports.read_table(spark, folder, "warehouse_books"), _merge_source(b, "books"), ["book_id"], ["base_price"])


def upsert_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The operational sales table after merging today's cleaned sales."""
    b = _batch(spark, folder)
    return upsert(exports.read_table(spark, folder, "warehouse_transactions"), _merge_source(b, "transactions"), ["transaction_id"])


def insert_new_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The operational sales table with only new sale ids added."""
    b = _batch(spark, folder)
    return upsert(exports.read_table(spark, folder, "warehouse_transactions"), _merge_source(b, "transactions"), ["transaction_id"], [])


def merge_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every new or changed row of tonight's merge into the operational tables, with the columns that differ."""
    b = _batch(spark, folder)
    parts = []
    for dataset, (table, keys) in pipeline.OLTP.items():
        held = exports.read_table(spark, folder, exports.WAREHOUSE_SEED[dataset])
        changes = changed_rows(held, _merge_source(b, dataset), keys)
        parts.append(changes.select(F.lit(table).alias("table"), F.col(keys[0]).alias("id"), "change", "columns"))
    return parts[0].unionAll(parts[1]).unionAll(parts[2])


def load_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The nine tables a load of ``folder`` would write, written once to scratch for the checks."""
    b = _batch(spark, folder, materialize=True)
    store = TableStore(spark, new_run_folder(spark, "load-tables"))
    store.commit({table: (exports.table_path(folder, exports.WAREHOUSE_SEED[d]), "parquet") for d, (table, _) in pipeline.OLTP.items()})
    staged = pipeline.stage_warehouse(store, b.cleaned_tables())
    return {name: spark.read.parquet(path) for name, (path, _) in staged.items()}


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls in the warehouse's NOT NULL columns of the tables a load would write."""
    return integrity.check_not_null(load_tables(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated values in the warehouse's keys of the tables a load would write."""
    return integrity.check_unique(load_tables(spark, folder))


def check_range(spark: SparkSession, folder: str) -> DataFrame:
    """Values outside the declared ranges in the tables a load would write."""
    return integrity.check_range(load_tables(spark, folder))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """References without a parent row in the tables a load would write."""
    return integrity.check_foreign_key(load_tables(spark, folder))


def integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every integrity rule in one verdict table that decides whether a load may write."""
    return integrity.integrity_report(load_tables(spark, folder))
