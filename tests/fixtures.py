"""A hand-made CRM data set small enough to check by hand.

Every row is made up for the tests.  Seven users and ten enrollments cover
each age band and its edges, a Sunday registration, a payment past
midnight, a trial after paying, an unpriced course, an unknown source, an
orphan enrollment and a user without enrollments.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from bimarts import schemas

D = dt.date
T = dt.datetime

USERS = [
    (1, T(2025, 3, 31, 9, 0, 0), 17, 1, 1),
    (2, T(2025, 3, 31, 20, 59, 59), 18, 1, 1),
    (3, T(2025, 3, 31, 10, 0, 0), 24, 1, 1),
    (4, T(2025, 4, 6, 20, 0, 0), 25, 2, 2),
    (5, T(2025, 4, 7, 8, 0, 0), 44, 2, 2),
    (6, T(2025, 4, 7, 12, 0, 0), 45, 3, 9),
    (7, T(2025, 4, 8, 12, 0, 0), None, 3, 2),
]

ENROLLMENTS = [
    (1, 1, 1, T(2025, 3, 31, 10, 0, 0), "free_trial"),
    (2, 1, 2, T(2025, 4, 8, 10, 0, 0), "paid"),
    (3, 1, 1, T(2025, 4, 8, 11, 0, 0), "paid"),
    (4, 2, 1, T(2025, 4, 1, 1, 30, 0), "paid"),
    (5, 2, 2, T(2025, 4, 15, 9, 0, 0), "free_trial"),
    (6, 4, 1, T(2025, 4, 7, 0, 30, 0), "paid"),
    (7, 5, 3, T(2025, 4, 7, 9, 0, 0), "paid"),
    (8, 6, 1, T(2025, 4, 7, 13, 0, 0), "unpaid"),
    (9, 99, 1, T(2025, 4, 8, 12, 0, 0), "paid"),
    (10, 3, 2, T(2025, 3, 31, 11, 0, 0), "free_trial"),
]

SOURCES = [(1, "ads"), (2, "organic"), (3, "referral")]
COURSES = [(1, Decimal("100.00")), (2, Decimal("250.50"))]
CALENDAR_START = D(2025, 3, 31)
CALENDAR_DAYS = 42


def _landed(ts: dt.datetime | None) -> dt.datetime:
    base = ts or T(2025, 1, 1)
    return dt.datetime.combine(base.date() + dt.timedelta(days=1), dt.time(2, 0))


def users(spark: SparkSession, rows=USERS) -> DataFrame:
    return spark.createDataFrame([(*r, _landed(r[1])) for r in rows], schemas.USERS)


def enrollments(spark: SparkSession, rows=ENROLLMENTS) -> DataFrame:
    return spark.createDataFrame([(*r, _landed(r[3])) for r in rows], schemas.ENROLLMENTS)


def sources(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(SOURCES, schemas.SOURCES)


def courses(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(COURSES, schemas.COURSES)


def calendar(spark: SparkSession, start: dt.date = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    return spark.createDataFrame([(start + dt.timedelta(days=i),) for i in range(days)], schemas.CALENDAR)
