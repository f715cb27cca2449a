"""The warehouse's integrity rules as jobs that count violations before anything is written.

Parquet tables enforce no keys or checks, so each rule is a small aggregate or anti join that
returns ``(table, column, violations)``. All four kinds are unions of per-table plans, so one
action evaluates every rule; the load writes only when every count is zero.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# NOT NULL columns of each table; "*" means every column of the table.
NOT_NULL = {
    "oltp.users": ["id", "name"],
    "oltp.books": ["book_id", "title"],
    "oltp.transactions": "*",
    "olap.dim_user": ["user_sk", "user_id"],
    "olap.dim_book": ["book_sk", "book_id"],
    "olap.dim_date": ["date_sk", "date", "year", "quarter", "month"],
    "olap.fact_transactions": "*",
    "olap.fact_daily_sales": "*",
    "olap.fact_book_sales": "*",
}

# Primary and unique keys.
UNIQUE = {
    "oltp.users": ["id"],
    "oltp.books": ["book_id", "isbn"],
    "oltp.transactions": ["transaction_id"],
    "olap.dim_user": ["user_sk", "user_id"],
    "olap.dim_book": ["book_sk", "book_id"],
    "olap.dim_date": ["date_sk"],
    "olap.fact_transactions": ["transaction_id"],
    "olap.fact_daily_sales": ["date_key"],
    "olap.fact_book_sales": ["book_id"],
}

# Declared ranges, inclusive: (table, column, low, high); None leaves a side open.
RANGES = [
    ("oltp.books", "base_price", 0, None),
    ("oltp.books", "pages", 0, None),
    ("oltp.transactions", "amount", 0, None),
    ("olap.dim_date", "quarter", 1, 4),
    ("olap.dim_date", "month", 1, 12),
    ("olap.dim_date", "week", 1, 53),
    ("olap.dim_date", "day_of_week", 1, 7),
]

# References: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("oltp.transactions", "user_id", "oltp.users", "id"),
    ("oltp.transactions", "book_id", "oltp.books", "book_id"),
    ("olap.fact_transactions", "user_sk", "olap.dim_user", "user_sk"),
    ("olap.fact_transactions", "book_sk", "olap.dim_book", "book_sk"),
    ("olap.fact_transactions", "date_sk", "olap.dim_date", "date_sk"),
    ("olap.fact_daily_sales", "date_key", "olap.dim_date", "date_sk"),
    ("olap.fact_book_sales", "book_id", "olap.dim_book", "book_id"),
]


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Nulls in each NOT NULL column, one aggregate pass per table."""
    parts = []
    for table, cols in NOT_NULL.items():
        df = tables[table]
        cols = df.columns if cols == "*" else cols
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("violations")) for i, c in enumerate(cols)]))
        parts.append(counts.select(F.lit(table).alias("table"), rows.alias("r")).select("table", "r.column", "r.violations"))
    return _union(parts)


def check_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct non-null key values that occur in more than one row."""
    parts = []
    for table, cols in UNIQUE.items():
        for c in cols:
            repeated = (
                tables[table].where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            )
            parts.append(repeated.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(table).alias("table"), F.lit(c).alias("column"), "violations"))
    return _union(parts)


def check_range(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-null values outside their declared range; one aggregate pass per table."""
    by_table: dict[str, list] = {}
    for table, col, low, high in RANGES:
        by_table.setdefault(table, []).append((col, low, high))
    parts = []
    for table, rules in by_table.items():
        exprs = []
        for i, (col, low, high) in enumerate(rules):
            c = F.col(col)
            bad = F.lit(False)
            if low is not None:
                bad = bad | (c < F.lit(low))
            if high is not None:
                bad = bad | (c > F.lit(high))
            exprs.append(F.count_if(c.isNotNull() & bad).alias(f"_n{i}"))
        counts = tables[table].agg(*exprs)
        rows = F.explode(F.array(*[F.struct(F.lit(col).alias("column"), F.col(f"_n{i}").alias("violations")) for i, (col, _, _) in enumerate(rules)]))
        parts.append(counts.select(F.lit(table).alias("table"), rows.alias("r")).select("table", "r.column", "r.violations"))
    return _union(parts)


def check_foreign_key(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null reference has no parent row."""
    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        # References are counted per value first (combined map-side, so a hot customer is one
        # row per executor), and only the distinct values meet the parent in the anti join.
        refs = tables[child].where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
        parents = tables[parent].select(F.col(pcol).alias("_ref"))
        orphans = refs.join(parents, "_ref", "left_anti")
        parts.append(orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations")).select(F.lit(child).alias("table"), F.lit(col).alias("column"), "violations"))
    return _union(parts)


def integrity_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every rule in one verdict table; ``passed`` is the same on every row."""
    report = _union(
        [
            check_not_null(tables).select(F.lit("not_null").alias("rule"), "*"),
            check_unique(tables).select(F.lit("unique").alias("rule"), "*"),
            check_range(tables).select(F.lit("range").alias("rule"), "*"),
            check_foreign_key(tables).select(F.lit("foreign_key").alias("rule"), "*"),
        ]
    )
    # The verdict spans the 58 rule rows only, so this window stays a few dozen rows.
    verdict = F.max(F.col("violations")).over(Window.partitionBy(F.lit(0))) == F.lit(0)
    return report.withColumn("passed", verdict)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
