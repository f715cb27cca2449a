import os

from pyspark.sql import functions as F

from quire.plans import pipeline
from quire.plans.batch import SalesBatch
from quire.session import configure
from tests.conftest import data_root


def _transform(spark, folder, root):
    store = pipeline.open_store(spark, folder, root)
    pipeline.run_transform(store, SalesBatch(spark, folder))
    return store


def test_transform_writes_every_line_once(spark, scratch_dir):
    configure(spark)
    folder = os.path.join(data_root(), "sf0.001")
    store = _transform(spark, folder, scratch_dir)
    kept = store.read("transactions_clean")
    assert "reason" not in kept.columns
    lines = spark.read.option("recursiveFileLookup", "true").schema(kept.schema).parquet(f"{scratch_dir}/tables")
    sales = lines.where(F.col("transaction_id").isNotNull() & F.col("file_row").isNotNull())
    assert sales.join(kept.select("file_row"), "file_row", "left_semi").count() == kept.count()


def test_transform_of_an_export_without_kept_lines(spark, scratch_dir):
    configure(spark)
    source, folder = os.path.join(data_root(), "sf0.001"), f"{scratch_dir}/exports"
    for name in (n for n in os.listdir(source) if n.startswith(("shop_", "warehouse_", "schema_"))):
        df = spark.read.parquet(f"{source}/{name}")
        # Made-up refunds only, so that cleaning keeps no line.
        df = df.withColumn("amount", F.lit(-1.0)) if name == "shop_transactions.parquet" else df
        df.write.parquet(f"{folder}/{name}")
    store = _transform(spark, folder, f"{scratch_dir}/state")
    assert store.read("transactions_clean").count() == 0
    assert store.read("quarantine.transactions").count() == spark.read.parquet(f"{folder}/shop_transactions.parquet").count()
