import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quire.plans import jobs, pipeline
from quire.session import configure
from quire.sources.exports import read_csv_export
from quire.sources.store import TableStore
from quire.streaming import sales_stream
from tests.conftest import data_root


def test_staged_versions_stay_invisible_until_commit(spark, scratch_dir):
    configure(spark)
    store = TableStore(spark, scratch_dir)
    first = store.stage("t", spark.range(3))
    store.commit({"t": first})
    store.stage("t", spark.range(10))
    assert store.read("t").count() == 3
    with pytest.raises(KeyError):
        store.read("missing")


def test_csv_export_keeps_file_order_over_splits(spark, scratch_dir):
    configure(spark)
    path = os.path.join(scratch_dir, "export.csv")
    with open(path, "w") as fh:
        fh.write('id,name\n')
        for i in range(20000):
            fh.write(f'{i},"name ""{i}"" here"\n')
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_csv_export(spark, path)
        got = sorted((r["file_row"], r["id"]) for r in df.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert df.schema["id"].dataType.simpleString() == "bigint"
    assert got == [(i, i) for i in range(20000)]
    header_only = os.path.join(scratch_dir, "empty.csv")
    with open(header_only, "w") as fh:
        fh.write("id,name\n")
    assert read_csv_export(spark, header_only).count() == 0


def test_daily_run_twice_ends_in_the_same_state(spark, scratch_dir):
    folder = os.path.join(data_root(), "sf0.001")
    first = {r["stage"]: r["status"] for r in pipeline.daily_etl_run(spark, folder, scratch_dir).collect()}
    store = pipeline.open_store(spark, folder, scratch_dir)
    state_once = sorted(tuple(r) for r in pipeline.persistent_tables(store).collect())
    pipeline.daily_etl_run(spark, folder, scratch_dir)
    assert sorted(tuple(r) for r in pipeline.persistent_tables(store).collect()) == state_once
    assert first["transform"] == "done"
    if first["validate"] == "failed":
        assert first["load"] == "skipped"
        warehouse = dict(state_once)
        assert warehouse["olap.fact_transactions"] == 0


def _by_date(row):
    return (row["date"] is None, str(row["date"]))


def test_stream_over_many_files_equals_the_batch_cleaning(spark, scratch_dir):
    folder = os.path.join(data_root(), "sf0.01")
    configure(spark)
    # The export is split into arriving files by file order; the stream must not see the cut.
    arrivals = os.path.join(scratch_dir, "arrivals")
    raw = spark.read.parquet(os.path.join(folder, "shop_transactions.parquet"))
    cuts = [0, 5, 4000, 4001, 12000, 25000]
    for i, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
        part = raw.where((F.col("file_row") >= lo) & (F.col("file_row") < hi)).coalesce(1)
        part.write.parquet(os.path.join(arrivals, f"shop_transactions-{i:03d}.parquet"))
    users = jobs.clean_users(spark, folder)
    stream = sales_stream.export_stream(spark, arrivals)
    streamed = sales_stream.run_clean_stream(spark, stream, users, os.path.join(scratch_dir, "state"))
    batch = jobs.clean_transactions(spark, folder)
    assert sorted(streamed.collect()) == sorted(batch.collect())
    stream = sales_stream.export_stream(spark, arrivals)
    daily = sales_stream.run_summary_stream(spark, stream, users, os.path.join(scratch_dir, "daily"), "daily")
    expected = jobs.daily_sales(spark, folder)
    a, b = sorted(daily.collect(), key=_by_date), sorted(expected.collect(), key=_by_date)
    assert [(r["date"], r["num_transactions"], r["active_users"]) for r in a] == [(r["date"], r["num_transactions"], r["active_users"]) for r in b]
    assert all(abs(x["revenue"] - y["revenue"]) < 1e-6 for x, y in zip(a, b))


def test_failed_transform_stops_the_run_and_writes_nothing(spark, scratch_dir):
    folder = os.path.join(data_root(), "sf0.001")
    configure(spark)
    exports = os.path.join(scratch_dir, "exports")
    for name in os.listdir(folder):
        if not name.endswith(".parquet"):
            continue
        df = spark.read.parquet(os.path.join(folder, name))
        if name == "shop_users.parquet":
            # One made-up impossible date on a customer who is kept, which must fail the job.
            first = df.where(F.col("email").contains("@")).agg(F.min("file_row")).first()[0]
            df = df.withColumn("signup_date", F.when(F.col("file_row") == first, F.lit("2023-02-30")).otherwise(F.col("signup_date")))
        df.write.parquet(os.path.join(exports, name))
    state = os.path.join(scratch_dir, "state")
    stages = [tuple(r) for r in pipeline.daily_etl_run(spark, exports, state).orderBy("position").collect()]
    assert stages == [(1, "transform", "failed"), (2, "validate", "skipped"), (3, "load", "skipped")]
    rows = dict(tuple(r) for r in pipeline.persistent_tables(pipeline.open_store(spark, exports, state)).collect())
    assert all(rows[name] == 0 for name in pipeline.PROCESSED + pipeline.OLAP)
    assert rows["oltp.users"] == spark.read.parquet(os.path.join(folder, "warehouse_users.parquet")).count()
    assert rows["schema_baselines"] == spark.read.parquet(os.path.join(folder, "schema_baselines.parquet")).count()


def test_stream_batch_with_no_kept_lines(spark, scratch_dir):
    folder = os.path.join(data_root(), "sf0.001")
    configure(spark)
    arrivals = os.path.join(scratch_dir, "arrivals")
    raw = spark.read.parquet(os.path.join(folder, "shop_transactions.parquet"))
    # The middle file holds only made-up refunds, so cleaning keeps none of its lines.
    raw.where(F.col("file_row") < 1000).coalesce(1).write.parquet(os.path.join(arrivals, "shop_transactions-000.parquet"))
    refunds = raw.where((F.col("file_row") >= 1000) & (F.col("file_row") < 1200)).withColumn("amount", F.lit(-1.0))
    refunds.coalesce(1).write.parquet(os.path.join(arrivals, "shop_transactions-001.parquet"))
    raw.where(F.col("file_row") >= 1200).coalesce(1).write.parquet(os.path.join(arrivals, "shop_transactions-002.parquet"))
    users = jobs.clean_users(spark, folder)
    books = sales_stream.run_summary_stream(spark, sales_stream.export_stream(spark, arrivals), users, os.path.join(scratch_dir, "s"), "books")
    expected_lines = raw.where((F.col("file_row") < 1000) | (F.col("file_row") >= 1200))
    from quire.operators import cleaning, summaries

    expected = summaries.book_sales(cleaning.clean_transactions(expected_lines.unionByName(refunds), users))
    got = {r["book_id"]: (r["num_sales"], r["unique_buyers"]) for r in books.collect()}
    assert got == {r["book_id"]: (r["num_sales"], r["unique_buyers"]) for r in expected.collect()}


def test_load_lists_namespaces_after_a_passing_load(spark, scratch_dir):
    configure(spark)
    store = TableStore(spark, scratch_dir)
    store.commit({"olap.dim_date": store.stage("olap.dim_date", spark.range(1)), "oltp.users": store.stage("oltp.users", spark.range(2))})
    assert pipeline.list_tables(store, "olap") == ["olap.dim_date"]
    assert pipeline.list_tables(store, "oltp") == ["oltp.users"]


def test_requests_fall_back_from_warehouse_to_files(spark, scratch_dir):
    from quire.plans import fallback

    configure(spark)
    summary = spark.createDataFrame([(101, 30.0, 3, 2), (999, 50.0, 1, 1)], "book_id bigint, revenue double, num_sales bigint, unique_buyers bigint")
    daily = spark.createDataFrame([(20240101, 2.0, 1, 1, dt.date(2024, 1, 1))], "date_key int, revenue double, num_transactions bigint, active_users bigint, date date")
    files = TableStore(spark, os.path.join(scratch_dir, "files"))
    files.commit({"top_book": files.stage("top_book", summary), "daily_sales": files.stage("daily_sales", daily)})
    answer = fallback.top_books(None, files, 5).collect()
    assert {r["source"] for r in answer} == {"processed"} and [r["book_id"] for r in answer] == [999, 101]
    warehouse = TableStore(spark, os.path.join(scratch_dir, "warehouse"))
    dims = spark.createDataFrame([(1, 101)], "book_sk bigint, book_id bigint")
    dates = spark.createDataFrame([(20240101, dt.date(2024, 1, 1))], "date_sk int, date date")
    warehouse.commit(
        {
            "olap.fact_book_sales": warehouse.stage("b", summary),
            "olap.fact_daily_sales": warehouse.stage("d", daily),
            "olap.dim_book": warehouse.stage("k", dims),
            "olap.dim_date": warehouse.stage("t", dates),
        }
    )
    answer = fallback.top_books(warehouse, files, 5).collect()
    assert {r["source"] for r in answer} == {"warehouse"} and [r["book_id"] for r in answer] == [101]
    assert fallback.sales_on_date(warehouse, files, "2024-01-02").count() == 0
    with pytest.raises(fallback.SourceUnavailable):
        fallback.top_books(None, TableStore(spark, os.path.join(scratch_dir, "nothing")), 5)


def test_amount_too_large_for_the_warehouse_fails(spark):
    from quire.operators.conform import to_warehouse_types

    configure(spark)
    df = spark.createDataFrame([(1, 1, 1, 1e12, dt.datetime(2024, 1, 1))], "transaction_id bigint, user_id bigint, book_id bigint, amount double, timestamp timestamp_ntz")
    with pytest.raises(Exception):
        to_warehouse_types(df, "transactions").collect()
    ok = spark.createDataFrame([(1, 1, 1, 2.675, dt.datetime(2024, 1, 1))], df.schema)
    row = to_warehouse_types(ok, "transactions").first()
    assert str(row["amount"]) == "2.68" and row["timestamp"] == dt.datetime(2024, 1, 1)


def test_committed_tables_answer_sql(spark, scratch_dir):
    configure(spark)
    store = TableStore(spark, scratch_dir)
    daily = spark.createDataFrame([(20240101, 2.5, 3, 2, dt.date(2024, 1, 1))], "date_key int, revenue double, num_transactions bigint, active_users bigint, date date")
    dates = spark.createDataFrame([(20240101, dt.date(2024, 1, 1), 2024, 1, 1, 1, 1)], "date_sk int, date date, year int, quarter int, month int, week int, day_of_week int")
    store.commit({"olap.fact_daily_sales": store.stage("d", daily), "olap.dim_date": store.stage("t", dates)})
    assert sorted(pipeline.register_catalog(store)) == ["olap.dim_date", "olap.fact_daily_sales"]
    row = spark.sql(
        "SELECT s.date_key, s.revenue FROM olap.fact_daily_sales s JOIN olap.dim_date d ON s.date_key = d.date_sk "
        "WHERE d.date = DATE'2024-01-01'"
    ).first()
    assert (row["date_key"], row["revenue"]) == (20240101, 2.5)


def test_stream_resumes_after_a_stop_without_losing_or_repeating_lines(spark, scratch_dir):
    folder = os.path.join(data_root(), "sf0.001")
    configure(spark)
    arrivals = os.path.join(scratch_dir, "arrivals")
    raw = spark.read.parquet(os.path.join(folder, "shop_transactions.parquet"))
    cuts = [0, 700, 1500, 2500]
    parts = [raw.where((F.col("file_row") >= lo) & (F.col("file_row") < hi)) for lo, hi in zip(cuts, cuts[1:])]
    users = jobs.clean_users(spark, folder)
    state = os.path.join(scratch_dir, "state")
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(os.path.join(arrivals, f"shop_transactions-{i:03d}.parquet"))
    first = sales_stream.run_clean_stream(spark, sales_stream.export_stream(spark, arrivals), users, state).count()
    # The job stops here; a later file arrives and the same job starts again on the same state.
    parts[2].coalesce(1).write.parquet(os.path.join(arrivals, "shop_transactions-002.parquet"))
    resumed = sales_stream.run_clean_stream(spark, sales_stream.export_stream(spark, arrivals), users, state)
    expected = jobs.clean_transactions(spark, folder)
    assert 0 < first < expected.count()
    assert sorted(resumed.collect()) == sorted(expected.collect())


def test_purchase_requests_fall_back_to_the_cleaned_lines(spark, scratch_dir):
    from quire.plans import fallback

    configure(spark)
    t = dt.datetime
    sales = spark.createDataFrame(
        [(1, 5, 101, 1.0, t(2024, 1, 3), 0), (2, 5, 101, 2.5, t(2024, 1, 2), 1), (3, 6, 101, 3.0, t(2024, 1, 1), 2)],
        "transaction_id bigint, user_id bigint, book_id bigint, amount double, timestamp timestamp_ntz, file_row bigint",
    )
    files = TableStore(spark, os.path.join(scratch_dir, "files"))
    files.commit({"transactions_clean": files.stage("transactions_clean", sales)})
    flat = fallback.user_purchases(None, files, 5, 10).orderBy("position").collect()
    assert [(r["transaction_id"], r["source"]) for r in flat] == [(1, "processed"), (2, "processed")]
    warehouse = TableStore(spark, os.path.join(scratch_dir, "warehouse"))
    tables = {
        "olap.fact_transactions": spark.createDataFrame([(1, 1, 1, 20240103, 1.0), (2, 1, 1, 20240102, 2.5)], "transaction_id bigint, user_sk bigint, book_sk bigint, date_sk int, amount double"),
        "olap.dim_user": spark.createDataFrame([(1, 5)], "user_sk bigint, user_id bigint"),
        "olap.dim_book": spark.createDataFrame([(1, 101)], "book_sk bigint, book_id bigint"),
        "olap.dim_date": spark.createDataFrame([(20240103, dt.date(2024, 1, 3)), (20240102, dt.date(2024, 1, 2))], "date_sk int, date date"),
    }
    warehouse.commit({name: warehouse.stage(name, df) for name, df in tables.items()})
    starred = fallback.user_purchases(warehouse, files, 5, 10).orderBy("position").collect()
    assert [(r["transaction_id"], r["timestamp"], r["source"]) for r in starred] == [(2, "2024-01-02T00:00:00Z", "warehouse"), (1, "2024-01-03T00:00:00Z", "warehouse")]
