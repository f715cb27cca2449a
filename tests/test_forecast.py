"""Demand forecasts on made-up sales."""

import datetime as dt
import random

from quire.operators.forecast import DAYS, title_demand
from quire.session import configure

LATEST = dt.date(2024, 12, 30)


def forecasts(spark, rows):
    configure(spark)
    sales = spark.createDataFrame([(book, LATEST - dt.timedelta(days=age)) for book, age in rows], "book_id long, date date")
    return {r.book_id: (r.forecast, r.backtest, r.actual) for r in title_demand(sales).collect()}


def test_steady_sales_go_on_and_new_titles_wait(spark):
    # Title 1 sells once a week and title 2 every day; title 3 is new, and title 4 has only one old sale.
    rows = [(1, age) for age in range(0, 10 * DAYS, 7)] + [(2, age) for age in range(10 * DAYS)] + [(3, 5), (4, 9 * DAYS)]
    found = forecasts(spark, rows)
    assert set(found) == {1, 2, 4}
    assert abs(found[1][0] - 4) < 0.1 and abs(found[1][1] - 4) < 0.1 and found[1][2] == 4
    assert abs(found[2][0] - 28) < 0.5 and abs(found[2][1] - 28) < 0.5 and found[2][2] == 28
    assert found[4][2] == 0 and 0 <= found[4][1] < 1


def test_the_backtest_beats_the_last_period_and_knows_nothing_of_the_one_it_forecasts(spark):
    rng = random.Random(5)
    earlier = [(book, rng.randrange(DAYS, 14 * DAYS)) for book in range(60) for _ in range(13 * (book % 12))]
    last = [(book, rng.randrange(DAYS)) for book in range(60) for _ in range(book % 12)]
    found = forecasts(spark, earlier + last + [(1, 0)])
    before = {book: sum(b == book and DAYS <= age < 2 * DAYS for b, age in earlier) for book in found}
    assert sum(abs(b - a) for _, b, a in found.values()) <= sum(abs(before[book] - a) for book, (_, _, a) in found.items())
    other = forecasts(spark, earlier + [(1, 0)] + [(7, 3)] * 500)
    assert {k: v[1] for k, v in other.items()} == {k: v[1] for k, v in found.items()}
    assert other[7][2] == 500


def test_without_earlier_sales_there_are_no_forecasts(spark):
    assert forecasts(spark, []) == {}
    assert forecasts(spark, [(1, 0), (1, 27)]) == {}
    assert forecasts(spark, [(1, 0), (1, 28)])[1][2] == 1
