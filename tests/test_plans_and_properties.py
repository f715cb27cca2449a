import datetime as dt
import os

import pytest

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st


from quire.operators.ordered import dense_key, forward_fill
from quire.plans import jobs
from quire.session import configure
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_on_the_jvm_and_never_window_a_whole_table(spark):
    folder = os.path.join(data_root(), "sf0.01")
    for name in ["clean_transactions", "daily_sales", "book_sales", "rejected_transactions", "forward_fill_timestamps"]:
        plan = plan_text(getattr(jobs, name)(spark, folder))
        assert not any(node in plan for node in PYTHON_NODES), name
        # A single-partition exchange may only gather the per-bucket table of the fill.
        for chunk in plan.split("Exchange SinglePartition")[1:]:
            assert "HashAggregate" in chunk.split("Exchange")[0] or "max_by" in chunk.split("Exchange")[0], name


def test_scans_read_only_needed_columns(spark):
    folder = os.path.join(data_root(), "sf0.01")
    configure(spark)
    plan = plan_text(jobs.rejected_users(spark, folder))
    assert "ReadSchema: struct<id:bigint,email:string,file_row:bigint>" in plan


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approximate_counts_within_five_percent(spark, scale):
    folder = os.path.join(data_root(), scale)
    exact = {r["date"]: r["active_users"] for r in jobs.daily_sales(spark, folder).collect()}
    for r in jobs.approx_daily_active_users(spark, folder).collect():
        assert abs(r["active_users_est"] - exact[r["date"]]) <= 0.05 * exact[r["date"]]
    exact = {r["book_id"]: (r["unique_buyers"], r["num_sales"]) for r in jobs.book_sales(spark, folder).collect()}
    estimates = jobs.approx_book_unique_buyers(spark, folder).collect()
    for r in estimates:
        buyers, sales = exact[r["book_id"]]
        assert r["num_sales"] == sales and abs(r["unique_buyers_est"] - buyers) <= 0.05 * buyers
    if scale == "sf0.1":
        # The best seller is large enough to be estimated by the sketch, not counted exactly.
        assert max(r["unique_buyers_est"] for r in estimates) >= 2000


def _brute_fill(rows):
    last, out = None, {}
    for order, value in sorted(rows):
        if value is not None:
            last = value
        out[order] = (last, value is None and last is not None)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    orders=st.lists(st.integers(min_value=0, max_value=5000), min_size=1, max_size=60, unique=True),
    nulls=st.lists(st.booleans(), min_size=60, max_size=60),
    width=st.sampled_from([1, 3, 16, 1 << 20]),
    parts=st.integers(min_value=1, max_value=7),
)
def test_forward_fill_equals_a_sequential_fill(spark, orders, nulls, width, parts):
    configure(spark)
    base = dt.datetime(2024, 1, 1)
    rows = [(o, None if nulls[i] else base + dt.timedelta(minutes=o)) for i, o in enumerate(orders)]
    df = spark.createDataFrame(rows, "file_row bigint, timestamp timestamp_ntz").repartition(parts)
    got = {r["file_row"]: (r["timestamp"], r["filled"]) for r in forward_fill(df, "timestamp", "file_row", filled_flag="filled", width=width).collect()}
    assert got == _brute_fill(rows)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.integers(min_value=-(2**62), max_value=2**62), min_size=1, max_size=80, unique=True), per_bucket=st.sampled_from([1, 5, 1000]))
def test_dense_key_equals_sorted_position(spark, keys, per_bucket):
    configure(spark)
    df = spark.createDataFrame([(k,) for k in keys], "k bigint").repartition(3)
    got = {r["k"]: r["sk"] for r in dense_key(df, "k", "sk", rows_per_bucket=per_bucket).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


def test_transform_result_does_not_depend_on_shuffle_width(spark):
    folder = os.path.join(data_root(), "sf0.001")
    configure(spark)
    before = sorted(jobs.clean_transactions(spark, folder).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(jobs.clean_transactions(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after



NESTED_LOOP_NODES = ("BroadcastNestedLoopJoin", "CartesianProduct")


@pytest.mark.parametrize(
    "name",
    [
        "clean_transactions", "rejected_transactions", "latest_transaction_rows", "daily_sales", "book_sales",
        "approx_daily_active_users", "approx_book_unique_buyers", "dim_user", "dim_book", "dim_date",
        "fact_transactions", "star_purchases", "unloadable_transactions", "monthly_sales", "top_books_star",
        "user_purchases_star", "schema_diff", "drift_highlights", "upsert_transactions", "upsert_book_prices",
        "integrity_report", "load_metrics", "revenue_reconciliation", "null_counts",
    ],
)
def test_no_report_joins_all_pairs(spark, name):
    folder = os.path.join(data_root(), "sf0.001")
    df = getattr(jobs, name)(spark, folder)
    df.collect()
    plan = plan_text(df)
    assert not any(node in plan for node in NESTED_LOOP_NODES + PYTHON_NODES)
