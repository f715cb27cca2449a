import os

import pytest
from pyspark.sql import functions as F

from quire.plans import jobs
from quire.session import configure
from quire.streaming import sales_stream
from tests.conftest import data_root

JOBS = ["book_sales", "clean_transactions", "daily_sales", "upsert_transactions"]


@pytest.fixture(scope="module")
def shuffled_export(spark, tmp_path_factory):
    """An export whose later lines were written first, with two files whose lines interleave."""
    configure(spark)
    source = os.path.join(data_root(), "sf0.001")
    folder = str(tmp_path_factory.mktemp("late exports"))
    for name in ("shop_users", "shop_books", "warehouse_users", "warehouse_books", "warehouse_transactions"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    row = F.col("file_row")
    lines = spark.read.parquet(f"{source}/shop_transactions.parquet")
    for part in (row >= 1700, (row >= 900) & (row < 1700) & (row % 2 == 0), (row >= 900) & (row < 1700) & (row % 2 == 1), row < 900):
        lines.where(part).coalesce(1).write.mode("append").parquet(f"{folder}/shop_transactions.parquet")
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_streams_take_files_in_line_order(spark, shuffled_export, scratch_dir, monkeypatch, name):
    monkeypatch.setattr(sales_stream, "MIN_BATCH_LINES", 1)
    assert len(list(sales_stream.ordered_streams(spark, shuffled_export))) == 3
    job = getattr(sales_stream, f"streaming_{name}")

    def rows(df):
        doubles = {c: F.round(c, 6) for c, kind in df.dtypes if kind == "double"}
        return sorted(map(tuple, df.withColumns(doubles).select(*sorted(df.columns)).collect()), key=repr)

    expected = rows(getattr(jobs, name)(spark, shuffled_export))
    assert rows(job(spark, shuffled_export, scratch_dir)) == expected
    # Starting again on the same state adds nothing.
    assert rows(job(spark, shuffled_export, scratch_dir)) == expected
