import pytest
from pyspark.sql import functions as F

from quire.operators import drift, integrity
from quire.operators.merge import upsert
from quire.session import configure

T = "id bigint, a string, b string"


def frame(spark, rows, schema=T):
    configure(spark)
    return spark.createDataFrame(rows, schema)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_null_source_value_by_mode(spark):
    target = frame(spark, [(1, "a1", "b1"), (2, "a2", "b2")])
    source = frame(spark, [(1, None, "B1"), (3, "a3", None)])
    assert rows(upsert(target, source, ["id"])) == [(1, None, "B1"), (2, "a2", "b2"), (3, "a3", None)]
    assert rows(upsert(target, source, ["id"], ["b"])) == [(1, "a1", "B1"), (2, "a2", "b2"), (3, "a3", None)]
    assert rows(upsert(target, source, ["id"], [])) == [(1, "a1", "b1"), (2, "a2", "b2"), (3, "a3", None)]


def test_upsert_is_idempotent_and_keeps_target_rows(spark):
    target = frame(spark, [(1, "a1", "b1"), (2, "a2", "b2")])
    source = frame(spark, [(2, "x", "y"), (4, "p", "q")])
    once = upsert(target, source, ["id"])
    assert rows(upsert(once, source, ["id"])) == rows(once)
    assert rows(upsert(target, frame(spark, []), ["id"])) == rows(target)
    assert rows(upsert(target, None, ["id"])) == rows(target)


def test_upsert_source_keeps_last_row_per_key(spark):
    target = frame(spark, [(1, "a1", "b1")])
    source = frame(spark, [(1, "A", "first", 0), (1, "B", "last", 5)], "id bigint, a string, b string, file_row bigint")
    assert rows(upsert(target, source, ["id"], order="file_row")) == [(1, "B", "last")]


def test_upsert_missing_key_is_an_error(spark):
    target = frame(spark, [(1, "a1", "b1")])
    with pytest.raises(ValueError):
        upsert(target, target.drop("id"), ["id"])


def _tables(spark, **overrides):
    configure(spark)
    d = {
        "oltp.users": frame(spark, [(1, "U")], "id bigint, name string"),
        "oltp.books": frame(spark, [(10, "T", 1.0, None, 5), (11, "T2", None, None, 0)], "book_id bigint, title string, base_price double, isbn string, pages bigint"),
        "oltp.transactions": frame(spark, [(100, 1, 10, 2.0, 1)], "transaction_id bigint, user_id bigint, book_id bigint, amount double, timestamp int"),
        "olap.dim_user": frame(spark, [(1, 1)], "user_sk bigint, user_id bigint"),
        "olap.dim_book": frame(spark, [(1, 10)], "book_sk bigint, book_id bigint"),
        "olap.dim_date": frame(spark, [(20240101, "2024-01-01", 2024, 1, 1, 1, 1)], "date_sk int, date string, year int, quarter int, month int, week int, day_of_week int"),
        "olap.fact_transactions": frame(spark, [(100, 1, 1, 20240101, 2.0)], "transaction_id bigint, user_sk bigint, book_sk bigint, date_sk int, amount double"),
        "olap.fact_daily_sales": frame(spark, [(20240101, 2.0, 1, 1, "2024-01-01")], "date_key int, revenue double, num_transactions bigint, active_users bigint, date string"),
        "olap.fact_book_sales": frame(spark, [(10, 2.0, 1, 1)], "book_id bigint, revenue double, num_sales bigint, unique_buyers bigint"),
    }
    d.update(overrides)
    return d


def _violations(df):
    return {(r["table"], r["column"]): r["violations"] for r in df.collect() if r["violations"]}


def test_clean_tables_pass_every_rule(spark):
    report = integrity.integrity_report(_tables(spark)).collect()
    assert len(report) == 58 and all(r["passed"] for r in report) and not any(r["violations"] for r in report)


def test_each_rule_catches_a_planted_violation(spark):
    bad = _tables(
        spark,
        **{
            "oltp.users": frame(spark, [(1, "U"), (1, None)], "id bigint, name string"),
            "oltp.books": frame(spark, [(10, "T", -1.0, "X", 5), (11, "T2", None, "X", -1), (12, "T3", 1.0, None, 1), (13, "T4", 1.0, None, 1)], "book_id bigint, title string, base_price double, isbn string, pages bigint"),
            "oltp.transactions": frame(spark, [(100, 1, 10, 2.0, 1), (101, 7, 99, 2.0, 1)], "transaction_id bigint, user_id bigint, book_id bigint, amount double, timestamp int"),
        },
    )
    assert _violations(integrity.check_not_null(bad)) == {("oltp.users", "name"): 1}
    assert _violations(integrity.check_unique(bad)) == {("oltp.users", "id"): 1, ("oltp.books", "isbn"): 1}
    assert _violations(integrity.check_range(bad)) == {("oltp.books", "base_price"): 1, ("oltp.books", "pages"): 1}
    assert _violations(integrity.check_foreign_key(bad)) == {("oltp.transactions", "user_id"): 1, ("oltp.transactions", "book_id"): 1}
    assert not any(r["passed"] for r in integrity.integrity_report(bad).collect())


def _profile(spark, rows):
    return frame(spark, rows, "dataset string, name string, type string, nullable boolean")


def test_schema_diff_all_four_kinds(spark):
    base = _profile(spark, [("d", "id", "bigint", False), ("d", "old_col", "string", False), ("d", "same", "string", None)])
    cur = _profile(spark, [("d", "id", "string", True), ("d", "new_col", "string", False), ("d", "same", "string", False), ("e", "x", "int", True)])
    got = sorted(tuple(r) for r in drift.schema_diff(cur, base).collect())
    assert got == [
        ("d", "id", "nullability", "false", "true"),
        ("d", "id", "type", "bigint", "string"),
        ("d", "new_col", "added", None, None),
        ("d", "old_col", "removed", None, None),
    ]
    report = {r["dataset"]: r for r in drift.drift_report(cur, base).collect()}
    assert report["d"]["status"] == "drift_detected" and report["d"]["added_columns"] == ["new_col"]
    assert report["d"]["type_changes"][0].asDict() == {"column": "id", "from": "bigint", "to": "string"}
    assert report["d"]["nullability_changes"][0].asDict() == {"column": "id", "from": False, "to": True}
    assert report["e"]["status"] == "baseline_created" and report["e"]["removed_columns"] == []
    gate = {r["dataset"]: r["load_allowed"] for r in drift.drift_gate(drift.drift_report(cur, base)).collect()}
    assert gate == {"d": False, "e": False}


def test_reordered_columns_are_no_drift_but_lost_nulls_are(spark):
    base = _profile(spark, [("d", "a", "bigint", False), ("d", "b", "string", True)])
    same = _profile(spark, [("d", "b", "string", True), ("d", "a", "bigint", False)])
    assert drift.drift_report(same, base).first()["status"] == "no_drift"
    fewer = _profile(spark, [("d", "b", "string", False), ("d", "a", "bigint", False)])
    assert drift.drift_report(fewer, base).first()["status"] == "drift_detected"


def test_profile_measures_nulls_and_lists_empty_tables(spark):
    df = frame(spark, [(1, None, "x")])
    prof = {r["name"]: (r["type"], r["nullable"]) for r in drift.schema_profile(df, "d").collect()}
    assert prof == {"id": ("bigint", False), "a": ("string", True), "b": ("string", False)}
    empty = {r["name"]: r["nullable"] for r in drift.schema_profile(df.where(F.lit(False)), "d").collect()}
    assert empty == {"id": False, "a": False, "b": False}


def test_json_baselines_in_frame_layout(spark, scratch_dir):
    import json
    import os

    from quire.sources.profiles import read_profile_files

    # Made-up baseline files in the array layout, with frame type names.
    entries = {
        "users": [{"name": "id", "nullable": False, "type": "Int64"}, {"name": "signup_date", "nullable": True, "type": "Date"}],
        "transactions": [{"name": "timestamp", "nullable": False, "type": "Datetime(time_unit='us', time_zone=None)"}, {"name": "amount", "type": "Float64"}],
    }
    for dataset, rows in entries.items():
        with open(os.path.join(scratch_dir, f"{dataset}.schema.json"), "w") as fh:
            json.dump(rows, fh, indent=2)
    got = sorted(tuple(r) for r in read_profile_files(spark, scratch_dir).collect())
    assert got == [
        ("transactions", "amount", "double", None),
        ("transactions", "timestamp", "timestamp_ntz", False),
        ("users", "id", "bigint", False),
        ("users", "signup_date", "date", True),
    ]
