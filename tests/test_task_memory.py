import contextlib
import io

from pyspark.sql import functions as F

from quire.operators.ordered import keep_last
from quire.operators.summaries import category_sales
from quire.session import configure


def test_category_levels_repeat_lines_summed_per_buyer(spark):
    fact = spark.createDataFrame([(1, 1, 20240103, 2.0)], "user_sk bigint, book_sk bigint, date_sk int, amount double")
    books = spark.createDataFrame([(1, " Art")], "book_sk bigint, category string")
    dates = spark.createDataFrame([(20240103, 2024, 1, 1)], "date_sk int, year int, quarter int, month int")
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        category_sales(fact, books, dates).explain()
    below = plan.getvalue().split("Expand", 1)[1]
    assert any("hashpartitioning" in line and "user_sk" in line for line in below.splitlines())


def test_shuffled_parts_keep_their_size_as_the_export_grows(spark):
    configure(spark)
    lines = spark.range(12_000_000).select((-F.col("id")).alias("id"), F.rand(1).alias("amount"), F.rand(2).alias("price"), F.col("id").alias("file_row"))
    parts = keep_last(lines, ["id"], "file_row").where("amount + price >= 0").select(F.spark_partition_id()).distinct().count()
    assert parts > int(spark.conf.get("spark.sql.shuffle.partitions"))
