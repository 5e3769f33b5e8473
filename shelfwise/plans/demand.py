"""Daily units per store: forecasts and lasting shifts.

Sale lines are reduced to one row per store and day first. What is fitted per
store is then a series with one number per day, small whatever the store sells.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.runs import day_bounds

WEEK = 7
TEST_DAYS = 14
#: Weight of a week relative to the one after it; 0 repeats the last week.
FADES = (0.0, 0.3, 0.5, 0.7, 0.85, 1.0)
LEAST_PERIOD = 7
PENALTY = 5


def daily_units(transactions: DataFrame) -> DataFrame:
    """Units sold per store and day on which the store has lines."""
    return (transactions.filter(F.col("store_id").isNotNull() & F.col("transaction_date").isNotNull())
            .groupBy("store_id", F.col("transaction_date").alias("business_date"))
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units")))


def full_series(days: pd.DataFrame, first, last) -> np.ndarray:
    """The units of each day from ``first`` to ``last``, 0 where none are given."""
    place = (pd.to_datetime(days["business_date"]) - pd.Timestamp(first)).dt.days.to_numpy()
    series = np.zeros((last - first).days + 1)
    inside = (place >= 0) & (place < len(series))
    series[place[inside]] = days["units"].to_numpy(float)[inside]
    return series


def weekday_forecast(series: np.ndarray, days: int, fade: float) -> np.ndarray:
    """The next ``days``: each weekday's average, with older weeks fading."""
    ahead = np.zeros(WEEK)
    for k in range(WEEK):
        same = series[len(series) - WEEK + k::-WEEK] if len(series) >= WEEK - k else np.zeros(1)
        weights = np.array([fade ** n for n in range(len(same))])
        ahead[k] = weights @ same / weights.sum()
    return np.resize(ahead, days)


def best_fade(series: np.ndarray, days: int) -> float:
    """The fade that would have forecast the store's own past best: each is tried
    from every week that has two weeks before it and the days to forecast after
    it. Without such a week all weeks weigh nearly alike."""
    origins = range(len(series) - days, 2 * WEEK - 1, -WEEK)
    if len(origins) == 0:
        return FADES[-2]
    errors = [sum(np.abs(weekday_forecast(series[:n], days, fade) - series[n:n + days]).sum() for n in origins) for fade in FADES]
    return FADES[int(np.argmin(errors))]


def store_demand_forecast(transactions: DataFrame, days: int = TEST_DAYS) -> DataFrame:
    """Units that each store sells on the last ``days`` days, as forecast from all
    days before them and as they were. Stores without earlier lines have no row.

    Each store gets weekday averages of its own, with the fading of older weeks
    that suited its past best.
    """
    units = daily_units(transactions)
    first, last = day_bounds(units, "business_date")
    if first is None:
        return transactions.sparkSession.createDataFrame([], "store_id long, business_date date, actual_units long, forecast_units double")
    start = pd.Timestamp(last) - pd.Timedelta(days=days - 1)
    end_of_history = (start - pd.Timedelta(days=1)).date()

    def forecast(key: tuple, history: pd.DataFrame) -> pd.DataFrame:
        series = full_series(history, history["business_date"].min(), end_of_history)
        ahead = weekday_forecast(series, days, best_fade(series, days))
        return pd.DataFrame({"store_id": key[0], "business_date": pd.date_range(start, last).date, "forecast_units": np.maximum(ahead, 0)})

    ahead = (units.filter(F.col("business_date") < F.lit(start.date())).groupBy("store_id")
             .applyInPandas(forecast, "store_id long, business_date date, forecast_units double"))
    actual = units.filter(F.col("business_date") >= F.lit(start.date()))
    return ahead.join(actual, ["store_id", "business_date"], "left").select(
        "store_id", "business_date", F.coalesce("units", F.lit(0)).cast("bigint").alias("actual_units"), "forecast_units")


def split_periods(values: np.ndarray, least: int, penalty: float) -> list[int]:
    """The starts of the periods, each at least ``least`` long, with the lowest sum
    of squared deviations from their means plus ``penalty`` for each. Of equal
    costs the fewest periods win, then the earliest starts."""
    total, squares = np.append(0, np.cumsum(values)), np.append(0, np.cumsum(values ** 2))
    slack = 1e-9 * (1 + squares[-1] + penalty)
    # The cost of the best split of each beginning, and the starts of its periods.
    costs, splits = np.full(len(values) + 1, np.inf), [[] for _ in range(len(values) + 1)]
    costs[0] = 0
    for end in range(least, len(values) + 1):
        start = np.arange(end - least + 1)
        own = squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start)
        cost = costs[start] + np.maximum(own, 0) + penalty
        costs[end] = cost.min()
        tied = [[*splits[k], int(k)] for k in np.flatnonzero(cost <= costs[end] + slack)]
        splits[end] = min(tied, key=lambda starts: (len(starts), starts))
    return splits[-1]


def store_sales_shifts(transactions: DataFrame) -> DataFrame:
    """The periods in which a store's sales kept their level, apart from the weekly
    rhythm and chance: start_date, end_date, avg_units per day and the change from
    the period before. A steady store has one period.

    A new period must explain more than chance would: its cost grows with how much
    the store's sales vary from one day to the next.
    """
    units = daily_units(transactions)
    first, last = day_bounds(units, "business_date")

    def shifts(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
        series = full_series(days, first, last)
        weekday = np.arange(len(series)) % WEEK
        means = np.bincount(weekday, series) / np.bincount(weekday)
        adjusted = series - means[weekday]
        noise = np.mean(np.diff(adjusted) ** 2) / 2 if len(series) > 1 else 0.0
        starts = (split_periods(adjusted, LEAST_PERIOD, PENALTY * math.log(len(series)) * noise)
                  if len(series) >= 2 * LEAST_PERIOD else [0])
        ends = [*starts[1:], len(series)]
        levels = [series[a:b].mean() for a, b in zip(starts, ends)]
        day = [(pd.Timestamp(first) + pd.Timedelta(days=k)).date() for k in range(len(series))]
        return pd.DataFrame({"store_id": key[0], "start_date": [day[a] for a in starts], "end_date": [day[b - 1] for b in ends],
                             "avg_units": levels, "change": [None, *np.diff(levels)]})

    return units.groupBy("store_id").applyInPandas(
        shifts, "store_id long, start_date date, end_date date, avg_units double, change double")
