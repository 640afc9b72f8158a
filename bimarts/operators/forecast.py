"""Forecast of daily registrations from their trend, weekly rhythm and longer cycle."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bimarts import schemas
from bimarts.functions import day_of, ntz

# Rows may land so many days late; days younger than that are completed by the share that usually has landed.
LATEST_LANDING = 30
# Lengths, in days, that are tried for the cycle of advertising.
CYCLES = range(21, 121)


def registrations_forecast(users: DataFrame, start: dt.date, days: int = 28) -> DataFrame:
    """Expected registrations of each of the ``days`` from ``start`` on, whenever their rows land.

    Only users that landed before ``start`` are used.  They are counted by day and
    delay in Spark; the model is fitted on these counts, one number per day.
    Without any user the forecast is 0.
    """
    spark = users.sparkSession
    delay = F.least(F.datediff("loaded_at", "registered_at"), F.lit(LATEST_LANDING + 1))
    landed = users.where((F.col("loaded_at") < ntz(start)) & F.col("registered_at").isNotNull())
    counts = landed.groupBy(day_of("registered_at").alias("day"), delay.alias("delay")).count().toPandas()
    counts["age"] = [(start - day).days for day in counts["day"]]
    counts = counts[counts["age"] > 0]
    expected = _extrapolate(counts["age"].to_numpy(), counts["delay"].to_numpy(), counts["count"].to_numpy(), days)
    rows = [(start + dt.timedelta(days=i), float(value)) for i, value in enumerate(expected)]
    return spark.createDataFrame(rows, schemas.FORECAST)


def _extrapolate(age: np.ndarray, delay: np.ndarray, count: np.ndarray, days: int) -> np.ndarray:
    """Counts by days before the start and by delay, continued for ``days`` days."""
    if not len(count):
        return np.zeros(days)
    settled = age > LATEST_LANDING + 1
    by_delay = np.bincount(np.maximum(delay[settled], 0), count[settled], LATEST_LANDING + 2) + 1e-9
    # A row of a day ``age`` days ago has landed if its delay is less than that.
    share = np.cumsum(by_delay) / by_delay.sum()
    oldest = int(age.max())
    time = -np.arange(oldest, 0, -1)
    daily = np.bincount(oldest - age, count, oldest) / np.maximum(share[np.minimum(-time - 1, LATEST_LANDING + 1)], 0.1)
    future = np.arange(days)

    # Weekdays first: their share of all registrations in whole weeks.
    weekday = np.array([daily[time % 7 == w].mean() if (time % 7 == w).any() else daily.mean() for w in range(7)])
    weekday = (weekday + daily.mean() * 0.05) / (weekday.mean() + daily.mean() * 0.05)
    level = daily / weekday[time % 7]

    def terms(t: np.ndarray, cycle: int) -> np.ndarray:
        turn = 2 * np.pi * t / cycle
        return np.stack([np.ones(len(t)), t / 365, np.sin(turn), np.cos(turn)], axis=1)

    best = (np.inf, np.full(days, level.mean()))
    # A cycle counts only if the history holds two of them.
    for cycle in [c for c in CYCLES if 2 * c <= oldest]:
        weights, *_ = np.linalg.lstsq(terms(time, cycle), level, rcond=None)
        error = ((terms(time, cycle) @ weights - level) ** 2).sum()
        if error < best[0]:
            best = (error, terms(future, cycle) @ weights)
    return np.maximum(best[1], 0) * weekday[future % 7]
