"""Distinct paying users of any span of time, from small stored summaries instead of the enrollments.

Users who pay in several weeks count once, so counts of single weeks cannot be
added.  Bitmaps (exact) and sketches (estimated) of the users can: the union of
those of each week or day is that of the whole span.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bimarts.functions import day_of, status_filter, week_start

PAID = "paid"
# The logarithm of a sketch's size: 2^14 registers estimate within about 1%.
SKETCH_SIZE = 14


def _payments(enrollments: DataFrame) -> DataFrame:
    return enrollments.where(
        status_filter("payment_status", PAID) & F.col("enrolled_at").isNotNull() & F.col("user_id").isNotNull()
    )


def weekly_payer_bitmaps(enrollments: DataFrame) -> DataFrame:
    """The paying users of each Monday-starting week as bitmaps of 32,768 user ids each.

    Payments are reduced to one row per week and user first, which shrinks a
    user with very many of them before any bitmap is built.
    """
    payers = _payments(enrollments).select(week_start("enrolled_at").alias("week_start"), "user_id").distinct()
    placed = payers.select(
        "week_start", F.bitmap_bucket_number("user_id").alias("bucket"), F.bitmap_bit_position("user_id").alias("position")
    )
    # Building each bitmap in one place avoids sending a partial one from every task.
    return placed.repartition("week_start", "bucket").groupBy("week_start", "bucket").agg(F.bitmap_construct_agg("position").alias("payers"))


def payers_between(bitmaps: DataFrame, first_week: dt.date, last_week: dt.date) -> DataFrame:
    """One row with the exact number of users who paid in any week from ``first_week`` through ``last_week``."""
    inside = bitmaps.where(F.col("week_start").between(F.lit(first_week), F.lit(last_week)))
    merged = inside.groupBy("bucket").agg(F.bitmap_or_agg("payers").alias("payers"))
    return merged.agg(F.coalesce(F.sum(F.bitmap_count("payers")), F.lit(0)).alias("payers"))


def payers_by_week_range(bitmaps: DataFrame) -> DataFrame:
    """The exact number of paying users for every pair of a first and a last week with payments.

    The weeks of one range of user ids stand together, at most one bitmap of
    4 KB for each.  Going through the last weeks in order, each range of weeks
    adds one bitmap to the one before it.  A task adds up the counts of all its
    users and sends one number for each pair.
    """
    weeks = sorted(r.week_start for r in bitmaps.select("week_start").distinct().collect())
    placed = bitmaps.repartition("bucket").sortWithinPartitions("bucket")
    counted = placed.mapInPandas(_range_counter(weeks), "first_week date, last_week date, payers long")
    return counted.groupBy("first_week", "last_week").agg(F.sum("payers").alias("payers"))


def _range_counter(weeks: list[dt.date]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    place = {week: i for i, week in enumerate(weeks)}

    def count(held: list[tuple[dt.date, bytes]]) -> np.ndarray:
        bits = np.zeros((len(weeks), len(held[0][1]) // 8), np.uint64)
        for week, payers in held:
            bits[place[week]] = np.frombuffer(payers, np.uint64)
        # Most ranges of ids have few payers, in few places of the bitmap.
        bits = bits[:, bits.any(axis=0)]
        found = np.zeros((len(weeks), len(weeks)), np.int64)
        for first in range(len(weeks)):
            merged = np.bitwise_or.accumulate(bits[first:], axis=0)
            found[first, first:] = np.bitwise_count(merged).sum(axis=1, dtype=np.int64)
        return found

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, bucket, held = np.zeros((len(weeks), len(weeks)), np.int64), None, []
        for batch in batches:
            for week, own, payers in zip(batch["week_start"], batch["bucket"], batch["payers"]):
                if own != bucket and held:
                    total += count(held)
                    held = []
                bucket = own
                held.append((week, payers))
        if held:
            total += count(held)
        first, last = np.nonzero(total)
        names = np.array(weeks, dtype=object)
        yield pd.DataFrame({"first_week": names[first], "last_week": names[last], "payers": total[first, last]})

    return run


def daily_payer_sketches(enrollments: DataFrame) -> DataFrame:
    """One mergeable sketch of the paying users for each day with payments."""
    return _payments(enrollments).groupBy(day_of("enrolled_at").alias("day")).agg(
        F.hll_sketch_agg("user_id", F.lit(SKETCH_SIZE)).alias("payers")
    )


def rolling_active_payers(sketches: DataFrame, calendar: DataFrame, short: int = 7, long: int = 30) -> DataFrame:
    """Estimated paying users of the last ``short`` and ``long`` days, for every calendar day.

    Each day's sketch is handed to the days whose windows cover it, at most
    ``long`` of them; days missing from the calendar still count in later windows.
    """
    reach = sketches.select("day", "payers", F.explode(F.sequence(F.lit(0), F.lit(long - 1))).alias("ago"))
    windows = reach.groupBy(F.date_add("day", F.col("ago")).alias("date")).agg(
        F.hll_union_agg(F.when(F.col("ago") < short, F.col("payers"))).alias("short"), F.hll_union_agg("payers").alias("long")
    )
    days = calendar.select(F.col("calendar_date").alias("date"))

    def estimate(column: str):
        return F.coalesce(F.hll_sketch_estimate(column), F.lit(0)).cast("double")

    return days.join(windows, "date", "left").select(
        "date", estimate("short").alias(f"est_payers_{short}"), estimate("long").alias(f"est_payers_{long}")
    )


PAYERS_BY_WEEK_RANGE_SQL = """
WITH paid AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', enrolled_at) AS DATE) AS week FROM enrollments
  WHERE payment_status = 'paid' AND enrolled_at IS NOT NULL AND user_id IS NOT NULL
),
weeks AS (SELECT DISTINCT week FROM paid)
SELECT a.week AS first_week, b.week AS last_week, count(DISTINCT user_id) AS payers
FROM weeks a JOIN weeks b ON a.week <= b.week JOIN paid ON paid.week BETWEEN a.week AND b.week
GROUP BY ALL
"""
