"""Expected sales of every title in the next four weeks, from its sales in earlier periods of four weeks.

A forecast is a weighted mean of a title's past periods, and can follow the whole shop's latest level. Which weights
serve best is tried on the latest period that may be known: each candidate forecasts it from the periods before.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.session import materialize

DAYS = 28
# Periods that a forecast looks back on: a year.
PERIODS = 13
# Weight of a period relative to the one after it; 0 repeats the latest period.
DECAYS = (0.0, 0.5, 0.7, 0.85, 1.0)


def _expected(first: int, decay: float, follow_level: bool, totals: list[int], periods: int) -> Column:
    """Sales in the period after number ``first`` (0 is the latest), from this and older periods."""
    used = range(first, max(first + 1, min(first + PERIODS, periods)))
    weights = [decay ** (k - first) for k in used]
    scale = 1 / sum(weights)
    if follow_level:
        mean_total = sum(w * totals[k] for w, k in zip(weights, used)) * scale
        scale *= totals[first] / mean_total if mean_total else 1.0
    return sum((F.col(f"n{k}") * F.lit(w * scale) for w, k in zip(weights, used)), F.lit(0.0))


def title_demand(sales: DataFrame) -> DataFrame:
    """``book_id, forecast, backtest, actual`` for every title sold before the latest ``DAYS`` days.

    ``sales`` has one row per sale with ``book_id`` and ``date``. ``forecast`` is for the ``DAYS`` days after the latest
    date. ``backtest`` is for the ``DAYS`` days up to it, of which it uses nothing, and ``actual`` is what these brought.
    Without sales there are no rows. Sales are counted per title before the shuffle, so a best seller fills no task.
    """
    oldest, latest = sales.agg(F.min("date"), F.max("date")).first()
    # Only whole periods count, as the oldest sales may begin in the middle of one.
    periods = 0 if latest is None else ((latest - oldest).days + 1) // DAYS
    age = F.floor(F.datediff(F.lit(latest).cast("date"), "date") / DAYS)
    names = [f"n{k}" for k in range(PERIODS + 2)]
    counts = sales.select("book_id", age.alias("age")).groupBy("book_id")
    counts = counts.agg(F.count_if(F.col("age") > 0).alias("earlier"), *[F.count_if(F.col("age") == k).alias(n) for k, n in enumerate(names)])
    counts = materialize(counts.where("earlier > 0"))
    totals = [n or 0 for n in counts.agg(*[F.sum(n) for n in names]).first()]
    candidates = list(product(DECAYS, (False, True)))

    def best(first: int) -> Column:
        """The forecast from ``first`` on, by the candidate that would have served best one period earlier."""
        errors = counts.agg(*[F.sum(F.abs(_expected(first + 1, *c, totals, periods) - F.col(f"n{first}"))) for c in candidates]).first()
        chosen = min(range(len(candidates)), key=lambda i: errors[i] or 0.0)
        return _expected(first, *candidates[chosen], totals, periods)

    return counts.select("book_id", best(0).alias("forecast"), best(1).alias("backtest"), F.col("n0").alias("actual"))
