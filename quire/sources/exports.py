"""The nightly exports: customers, catalogue and sales lines, plus the stored state.

Exports arrive as Parquet tables named ``shop_<dataset>.parquet`` (or as headered CSV files)
in one folder, each with a ``file_row`` column that records the position of the row in the
export. That column is the only order the cleaning steps rely on.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from quire.sources.csv_records import read_csv

EXPORTS = {"users": "shop_users", "books": "shop_books", "transactions": "shop_transactions"}
WAREHOUSE_SEED = {"users": "warehouse_users", "books": "warehouse_books", "transactions": "warehouse_transactions"}
BASELINES = "schema_baselines"
# Columns of CSV exports that aren't text.
CSV_TYPES = {
    "id": "bigint",
    "transaction_id": "bigint",
    "file_row": "bigint",
    "publication_year": "bigint",
    "pages": "bigint",
    "base_price": "double",
    "amount": "double",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of the folder; a missing table is an error."""
    return spark.read.parquet(table_path(folder, name))


def read_export(spark: SparkSession, folder: str, dataset: str, *, csv: bool = False) -> DataFrame:
    """One export of the folder, from ``shop_<dataset>.parquet`` or, with ``csv``, from ``shop_<dataset>.csv``."""
    if not csv:
        return read_table(spark, folder, EXPORTS[dataset])
    # Only the catalogue holds plain numbers as title ids; sales lines write them in several ways.
    types = {**CSV_TYPES, "book_id": "bigint"} if dataset == "books" else CSV_TYPES
    return read_csv_export(spark, f"{folder.rstrip('/')}/{EXPORTS[dataset]}.csv", types)


def read_baselines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BASELINES)


def read_csv_export(spark: SparkSession, path: str, types: Mapping[str, str] = CSV_TYPES, order_column: str = "file_row") -> DataFrame:
    """A headered CSV export; ids, times and dates that the cleaners parse by their own rules stay text."""
    return read_csv(spark, path, types, order_column)
