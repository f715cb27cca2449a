"""The load on made-up exports: what all nine tables hold afterwards, and what a refused load leaves."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quire.operators import drift
from quire.operators.merge import changed_rows
from quire.plans import pipeline
from quire.plans.batch import SalesBatch
from quire.session import configure

USERS = "id long, name string, email string, location string, signup_date string, social_security_number string, file_row long"
BOOKS = (
    "book_id long, title string, author string, category string, base_price double, isbn string, publication_year long, pages long, "
    "publisher string, file_row long"
)
SALES = "transaction_id long, user_id string, book_id string, amount double, timestamp string, file_row long"
HELD_USERS = "id long, name string, email string, location string, signup_date date, social_security_number long"
HELD_BOOKS = "book_id long, title string, category string, base_price decimal(12,2), author string, isbn string, publication_year int, pages int, publisher string"
HELD_SALES = "transaction_id long, user_id long, book_id long, amount decimal(12,2), timestamp timestamp"
DAY, UTC = dt.date(2024, 12, 30), dt.timezone.utc


def user(i, row, name="Ann", email="a@b.c"):
    return (i, name, email, "Town", "2024-13-45", "001-02-0003", row)


def book(i, row, isbn, title="Title", price=9.995, pages=10):
    return (i, title, "Author", "Poetry", price, isbn, 2001, pages, "House", row)


GOOD = {
    "shop_users": ([user(1, 0), user(2, 1), user(1, 2, name="Ann B.")], USERS),
    "shop_books": ([book(10, 0, "i-10"), book(11, 1, "i-11"), book(10, 2, "i-10", price=5.0)], BOOKS),
    "shop_transactions": (
        [
            (100, "USER_1", "10", 2.675, "2024-12-30 10:00:00", 0),
            (101, "USER_2", "11.0", 4.0, "", 1),
            (100, "USER_1", "10", 3.0, "2024-12-31 09:00:00", 2),
        ],
        SALES,
    ),
    "warehouse_users": ([(2, "Bob", "old@b.c", None, DAY, 7), (3, "Eve", "e@b.c", None, DAY, None)], HELD_USERS),
    "warehouse_books": ([(12, "Held", None, None, None, "i-12", None, None, None)], HELD_BOOKS),
    "warehouse_transactions": ([(90, 3, 12, Decimal("1.00"), dt.datetime(2024, 1, 1, tzinfo=UTC))], HELD_SALES),
    "schema_baselines": ([], "dataset string, name string, type string, nullable boolean"),
}
# Made-up faults: a nameless customer, faulty titles, and sales that depend on them or have no time.
BAD = {
    "shop_users": [user(4, 3, name=None), user(2, 4, name=None)],
    "shop_books": [book(13, 3, None, title=None), book(14, 4, None, price=-0.01), book(15, 5, "i-12"), book(16, 6, None, pages=-1), book(11, 7, "i-11", price=-1.0)],
    "shop_transactions": [
        (102, "USER_4", "10", 1.0, "2024-12-31 10:00:00", 3),
        (103, "USER_1", "13", 1.0, "2024-12-31 10:00:00", 4),
        (104, "USER_2", "10", float("nan"), "2024-12-31 10:00:00", 5),
        (105, "USER_2", "11", 1.5, "2024-12-31 10:00:00", 6),
    ],
}


def write(spark, folder, extra=None):
    configure(spark)
    for name, (rows, schema) in GOOD.items():
        spark.createDataFrame(rows + (extra or {}).get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def contents(store):
    return {name: sorted(map(tuple, store.read(name).collect()), key=str) for name in pipeline.WAREHOUSE if name in store.tables()}


def load(spark, folder, state):
    store = pipeline.open_store(spark, folder, state)
    counts, passed, _ = pipeline.run_load(store, SalesBatch(spark, folder, materialize=True).cleaned_tables())
    return contents(pipeline.open_store(spark, folder, state)), counts, passed


def test_a_passing_load_writes_all_nine_tables_and_a_second_one_changes_nothing(spark, scratch_dir):
    folder, state = write(spark, os.path.join(scratch_dir, "exports")), os.path.join(scratch_dir, "state")
    held, counts, passed = load(spark, folder, state)
    assert passed and counts == {name: len(rows) for name, rows in held.items()}
    noon = dt.datetime(2024, 12, 30, 10), dt.datetime(2024, 12, 31, 9)
    assert held == {
        "oltp.users": [(1, "Ann B.", "a@b.c", "Town", DAY, 1020003), (2, "Ann", "a@b.c", "Town", DAY, 1020003), (3, "Eve", "e@b.c", None, DAY, None)],
        "oltp.books": [
            (10, "Title", "Poetry", Decimal("5.00"), "Author", "i-10", 2001, 10, "House"),
            (11, "Title", "Poetry", Decimal("10.00"), "Author", "i-11", 2001, 10, "House"),
            (12, "Held", None, None, None, "i-12", None, None, None),
        ],
        "oltp.transactions": [(100, 1, 10, Decimal("3.00"), noon[1]), (101, 2, 11, Decimal("4.00"), noon[0]), (90, 3, 12, Decimal("1.00"), dt.datetime(2024, 1, 1))],
        "olap.dim_user": [(1, 1, "Ann B.", "a@b.c", "Town", DAY), (2, 2, "Ann", "a@b.c", "Town", DAY)],
        "olap.dim_book": [(1, 10, "Title", "Author", "Poetry", Decimal("5.00")), (2, 11, "Title", "Author", "Poetry", Decimal("10.00"))],
        "olap.dim_date": [(20241230, DAY, 2024, 4, 12, 1, 1), (20241231, dt.date(2024, 12, 31), 2024, 4, 12, 1, 2)],
        "olap.fact_transactions": [(100, 1, 1, 20241231, Decimal("3.00")), (101, 2, 2, 20241230, Decimal("4.00"))],
        "olap.fact_daily_sales": [(20241230, Decimal("6.68"), 2, 2, DAY), (20241231, Decimal("3.00"), 1, 1, dt.date(2024, 12, 31))],
        "olap.fact_book_sales": [(10, Decimal("5.68"), 2, 1), (11, Decimal("4.00"), 1, 1)],
    }
    assert load(spark, folder, state)[0] == held


def test_a_refused_load_changes_nothing_and_one_with_quarantine_loads_the_rest(spark, scratch_dir):
    folder, state = write(spark, os.path.join(scratch_dir, "exports"), BAD), os.path.join(scratch_dir, "state")
    before = contents(pipeline.open_store(spark, folder, state))
    after, _, passed = load(spark, folder, state)
    assert not passed and after == before and set(before) == {"oltp.users", "oltp.books", "oltp.transactions"}

    aside = {tuple(r) for r in pipeline.quarantined_load(spark, folder, state).collect()}
    assert aside == {
        *{("users", 3, "not_null"), ("users", 4, "not_null")},
        *{("books", 3, "not_null"), ("books", 4, "range"), ("books", 5, "unique"), ("books", 6, "range"), ("books", 7, "range")},
        *{("transactions", 3, "foreign_key"), ("transactions", 4, "foreign_key"), ("transactions", 5, "not_null")},
    }
    store = pipeline.open_store(spark, folder, state)
    held = contents(store)
    # Of customer 2 and title 11 the last row is set aside, so that the row before it counts.
    assert [row[:2] for row in held["oltp.users"]] == [(1, "Ann B."), (2, "Ann"), (3, "Eve")]
    assert [(row[0], row[3]) for row in held["oltp.books"]] == [(10, Decimal("5.00")), (11, Decimal("10.00")), (12, None)]
    assert {row[0] for row in held["oltp.transactions"]} == {90, 100, 101, 105}
    assert {row[0] for row in held["olap.fact_transactions"]} == {100, 101, 105}
    assert store.read("quarantine.load_books").where("title IS NULL").count() == 1
    pipeline.quarantined_load(spark, folder, state)
    assert contents(pipeline.open_store(spark, folder, state)) == held


def baselines(store):
    return {tuple(r) for r in store.read("schema_baselines").select("dataset", "name", "type", "nullable").collect()}


def test_a_blocked_run_resumes_once_its_schema_changes_are_accepted(spark, scratch_dir):
    # Made-up baselines: of books as they once were, and of a dataset that tonight's exports don't hold.
    old = [("books", "channel", "string", True), ("stores", "id", "bigint", False)]
    folder = write(spark, os.path.join(scratch_dir, "exports"), {**BAD, "schema_baselines": old})
    state = os.path.join(scratch_dir, "state")
    store = pipeline.open_store(spark, folder, state)
    cleaned = SalesBatch(spark, folder, materialize=True).cleaned_tables()
    changes = drift.schema_diff(drift.profiles(dict(cleaned)), store.read("schema_baselines")).where("dataset = 'books'")
    before = contents(store)
    with pytest.raises(ValueError, match="channel"):
        pipeline.resume_load(store, cleaned, changes.where("column <> 'channel'"))
    store = pipeline.open_store(spark, folder, state)
    assert contents(store) == before and baselines(store) == set(old)

    found = {r.table: (r.rows, r.set_aside) for r in pipeline.resume_blocked_run(spark, folder, state, changes).collect()}
    store = pipeline.open_store(spark, folder, state)
    assert found.pop("schema_baselines") == (len(baselines(store)), None)
    assert {name: rows for name, (rows, _) in found.items()} == {name: len(rows) for name, rows in contents(store).items()}
    assert {name: n for name, (_, n) in found.items() if n is not None} == {"oltp.users": 2, "oltp.books": 5, "oltp.transactions": 3}
    assert {row for row in baselines(store) if row[0] == "stores"} == {old[1]} and old[0] not in baselines(store)
    assert {r.load_allowed for r in pipeline.schema_drift_gate(spark, folder, state).where("dataset <> 'stores'").collect()} == {True}


def test_baselines_stay_when_the_resumed_load_fails(spark, scratch_dir):
    # Made up: the warehouse holds a sale of a title that it doesn't know.
    extra = {"warehouse_transactions": [(91, 3, 99, Decimal("1.00"), dt.datetime(2024, 1, 1, tzinfo=UTC))], "schema_baselines": [("books", "channel", "string", True)]}
    folder, state = write(spark, os.path.join(scratch_dir, "exports"), extra), os.path.join(scratch_dir, "state")
    before = contents(pipeline.open_store(spark, folder, state))
    with pytest.raises(RuntimeError, match="breaks its rules"):
        pipeline.resume_blocked_run(spark, folder, state)
    store = pipeline.open_store(spark, folder, state)
    assert contents(store) == before and baselines(store) == {("books", "channel", "string", True)}


def test_sql_users_find_typed_tables_that_a_second_run_leaves_alike(spark, scratch_dir):
    folder, state = write(spark, os.path.join(scratch_dir, "exports")), os.path.join(scratch_dir, "state")
    found = pipeline.warehouse_tables(spark, folder, state).collect()
    assert {r.table for r in found} == set(pipeline.WAREHOUSE)
    types = {(r.table, r.position, r.column): (r.type, r.rows) for r in found}
    assert types["oltp.users", 5, "signup_date"] == ("date", 2)
    assert types["oltp.transactions", 4, "amount"] == ("decimal(12,2)", 1)
    assert types["olap.dim_book", 6, "base_price"] == ("decimal(12,2)", 2)
    assert types["olap.fact_daily_sales", 2, "revenue"] == ("decimal(14,2)", 2)
    assert spark.sql("SELECT revenue FROM olap.fact_daily_sales WHERE date_key = 20241230").first()[0] == Decimal("6.68")
    assert pipeline.warehouse_tables(spark, folder, state).collect() == found


def test_changes_name_new_rows_and_the_columns_that_differ(spark):
    schema = "id long, name string, town string"
    held = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, "c", "y"), (4, "d", None)], schema)
    tonight = spark.createDataFrame([(1, "a", None), (2, "B", None), (4, "d", "z"), (5, None, None)], schema)
    found = sorted(tuple(r) for r in changed_rows(held, tonight, ["id"]).collect())
    assert found == [(2, "update", ["name", "town"]), (4, "update", ["town"]), (5, "insert", [])]


def test_the_daily_run_starts_from_csv_files(spark, scratch_dir):
    folder = write(spark, os.path.join(scratch_dir, "exports"))
    for name in ("shop_users", "shop_books", "shop_transactions"):
        table = spark.read.parquet(f"{folder}/{name}.parquet").orderBy("file_row")
        # Made-up line breaks and quotes inside of fields.
        table = table.withColumns({c: F.concat(c, F.lit('\n"x",\r\n')) for c in ("location", "author") if c in table.columns})
        table.write.csv(f"{folder}/{name}.csv", header=True, escape='"', ignoreTrailingWhiteSpace=False)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        stages = [r.status for r in pipeline.daily_etl_run(spark, folder, os.path.join(scratch_dir, "state"), csv=True).orderBy("position").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert stages == ["done", "done", "done"]
    users = pipeline.open_store(spark, folder, os.path.join(scratch_dir, "state")).read("oltp.users")
    assert {r.location for r in users.where("id < 3").collect()} == {'Town\n"x",\r\n'}
