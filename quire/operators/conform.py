"""Casting cleaned tables to the operational warehouse's declared column types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.calendar import cents

# Declared types of the operational tables, in table column order.
OLTP_TYPES = {
    "users": [
        ("id", "bigint"),
        ("name", "string"),
        ("email", "string"),
        ("location", "string"),
        ("signup_date", "date"),
        ("social_security_number", "bigint"),
    ],
    "books": [
        ("book_id", "bigint"),
        ("title", "string"),
        ("category", "string"),
        ("base_price", "decimal(12,2)"),
        ("author", "string"),
        ("isbn", "string"),
        ("publication_year", "int"),
        ("pages", "int"),
        ("publisher", "string"),
    ],
    "transactions": [
        ("transaction_id", "bigint"),
        ("user_id", "bigint"),
        ("book_id", "bigint"),
        ("amount", "decimal(12,2)"),
        ("timestamp", "timestamp"),
    ],
}

# Digits of the analytical tables' money columns; single amounts are shorter than sums.
OLAP_MONEY = {"base_price": 12, "amount": 12, "revenue": 14}


def with_cents(df: DataFrame) -> DataFrame:
    """An analytical table with its money rounded to cents, halves away from zero."""
    return df.withColumns({name: cents(F.col(name), digits) for name, digits in OLAP_MONEY.items() if name in df.columns})


def to_warehouse_types(df: DataFrame, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The table's declared columns, cast; money rounds to cents, halves away from zero.

    A naive time is read as UTC (the session zone). A value too large for its column fails
    the job under ANSI mode. Columns in ``keep`` are passed through after the declared ones.
    """
    cols = []
    for name, dtype in OLTP_TYPES[table]:
        if name not in df.columns:
            cols.append(F.lit(None).cast(dtype).alias(name))
        elif dtype.startswith("decimal"):
            cols.append(cents(F.col(name), int(dtype[8:].split(",")[0])).alias(name))
        else:
            cols.append(F.col(name).cast(dtype).alias(name))
    return df.select(*cols, *keep)
