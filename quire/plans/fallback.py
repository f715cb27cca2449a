"""Serving a request from the best source available: warehouse, then processed files.

A request is answered from the warehouse when one is configured and its tables can be read;
otherwise from the processed tables of the transform; otherwise it fails. An empty answer or
an error in the query itself does not switch sources: only an unreachable source does.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.plans import api, pipeline
from quire.operators.star import star_purchases
from quire.plans.batch import SalesBatch
from quire.sources.store import TableStore

WAREHOUSE_TABLES = {"daily": "olap.fact_daily_sales", "books": "olap.fact_book_sales", "dim_book": "olap.dim_book", "dim_date": "olap.dim_date"}
PROCESSED_TABLES = {"daily": "daily_sales", "books": "top_book"}
WAREHOUSE_STAR = {"fact": "olap.fact_transactions", "dim_user": "olap.dim_user", "dim_book": "olap.dim_book", "dim_date": "olap.dim_date"}
PROCESSED_SALES = {"sales": "transactions_clean"}


class SourceUnavailable(RuntimeError):
    """Neither the warehouse nor the processed tables can be read."""


def resolve(store: TableStore | None, names: dict[str, str]) -> dict[str, DataFrame] | None:
    """The named tables of ``store`` if every one is committed and readable, else None."""
    if store is None:
        return None
    try:
        held = store.tables()
        if not all(n in held for n in names.values()):
            return None
        # Reading resolves each table's schema from its files, so a lost folder fails here.
        return {key: store.read(n) for key, n in names.items()}
    except AnalysisException:
        return None


def serve(
    warehouse: TableStore | None,
    processed: TableStore | None,
    star: Callable,
    flat: Callable,
    warehouse_tables: dict[str, str] = WAREHOUSE_TABLES,
    processed_tables: dict[str, str] = PROCESSED_TABLES,
) -> DataFrame:
    """Answer with ``star(tables)`` from the warehouse, else ``flat(tables)`` from the files."""
    tables = resolve(warehouse, warehouse_tables)
    if tables is not None:
        return star(tables).withColumn("source", F.lit("warehouse"))
    tables = resolve(processed, processed_tables)
    if tables is not None:
        return flat(tables).withColumn("source", F.lit("processed"))
    raise SourceUnavailable("no warehouse and no processed tables to answer from")


def top_books(warehouse: TableStore | None, processed: TableStore | None, limit: int = api.TOP_BOOKS_DEFAULT) -> DataFrame:
    return serve(
        warehouse,
        processed,
        lambda t: api.top_books_star(api.loaded_book_sales(t["books"]), t["dim_book"], limit),
        lambda t: api.top_books_flat(t["books"], limit),
    )


def sales_on_date(warehouse: TableStore | None, processed: TableStore | None, date: str) -> DataFrame:
    return serve(
        warehouse,
        processed,
        lambda t: api.sales_on_date_star(api.loaded_daily_sales(t["daily"]), t["dim_date"], date),
        lambda t: api.sales_on_date_flat(t["daily"], date),
    )


def user_purchases(warehouse: TableStore | None, processed: TableStore | None, user_id: int, limit: int = api.PURCHASES_DEFAULT) -> DataFrame:
    return serve(
        warehouse,
        processed,
        lambda t: api.user_purchases_star(star_purchases(t["fact"], t["dim_user"], t["dim_book"], t["dim_date"]), user_id, limit),
        lambda t: api.user_purchases_flat(t["sales"], user_id, limit),
        WAREHOUSE_STAR,
        PROCESSED_SALES,
    )


def source_fallback_read(spark: SparkSession, folder: str, state_root: str | None = None, limit: int = 10) -> DataFrame:
    """Best sellers of the batch in ``folder``, served after the nightly transform.

    The transform writes the processed tables; the analytical tables are rebuilt only when the
    load passes its checks, so the answer comes from the warehouse when it holds them and from
    the processed files otherwise. The ``source`` column tells which one answered.
    """
    store = pipeline.open_store(spark, folder, state_root)
    pipeline.run_daily(store, SalesBatch(spark, folder))
    return top_books(store, store, limit)
