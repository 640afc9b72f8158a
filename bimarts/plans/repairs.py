"""Bringing late rows into incrementally loaded marts without rebuilding them.

An incremental load never looks back: a user or payment that lands after its
day was loaded stays uncounted.  A repair keeps a second mark for each mart,
the landing time up to which rows are known to be counted.  Rows that landed
since then name the days they touch; only those days are computed again, and
only the days that really differ are rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bimarts import schemas
from bimarts.functions import day_of, ntz
from bimarts.operators import loads
from bimarts.operators import payments as payment_ops
from bimarts.operators import registration as registration_ops
from bimarts.plans import daily
from bimarts.sources.store import Store, VersionedTable, reliable_checkpoint

MARKS_TABLE = "cdm/landing_marks"
RESTATEMENTS_TABLE = "cdm/restatements"


def touched_days(facts: DataFrame, ts: str, since: dt.datetime | None) -> DataFrame:
    """The days (column ``day``, NULL included) of rows that landed at or after ``since``; None takes all rows."""
    late = facts if since is None else facts.where(F.col("loaded_at") >= ntz(since))
    return late.select(day_of(ts).alias("day")).distinct()


def rows_on(facts: DataFrame, ts: str, days: DataFrame) -> DataFrame:
    """The rows of ``facts`` on the given ``days``.

    The first and last day go to the scan as a range; the days themselves, at
    most one row for each day of the history, are broadcast.
    """
    first, last, has_null = days.agg(F.min("day"), F.max("day"), F.count_if(F.col("day").isNull()) > 0).first()
    time = F.col(ts)
    inside = F.lit(False) if first is None else (time >= ntz(first)) & (time < ntz(last + dt.timedelta(days=1)))
    near = facts.where(inside | time.isNull() if has_null else inside)
    return near.join(F.broadcast(days), day_of(ts).eqNullSafe(F.col("day")), "left_semi")


def restate(mart: VersionedTable, name: str, days: DataFrame, fresh: DataFrame, count: str, revenue: str | None = None) -> DataFrame:
    """Replace those of the ``days`` on which the mart's rows differ from ``fresh``, and report them.

    One row per replaced date with the sums of ``count`` and ``revenue`` before
    and after; a date without rows counts 0.  If nothing differs, nothing is written.
    """
    fresh = reliable_checkpoint(fresh.select(*mart.schema.names))
    stored = mart.read().join(F.broadcast(days), F.col("date").eqNullSafe(F.col("day")), "left_semi")
    both = stored.withColumn("_side", F.lit(-1)).unionByName(fresh.withColumn("_side", F.lit(1)))
    differing = both.groupBy(*mart.schema.names).agg(F.sum("_side").alias("_side")).where(F.col("_side") != 0)
    dates = reliable_checkpoint(differing.select("date").distinct())

    def total(column: str, side: int, kind: str):
        return F.coalesce(F.sum(F.when(F.col("_side") == side, F.col(column))), F.lit(0)).cast(kind)

    nothing = F.max(F.lit(None).cast("decimal(22,2)"))
    changed = F.broadcast(dates.withColumnRenamed("date", "_date"))
    report = reliable_checkpoint(
        both.join(changed, F.col("date").eqNullSafe(F.col("_date")), "left_semi")
        .groupBy("date")
        .agg(
            total(count, -1, "bigint").alias("old_count"),
            total(count, 1, "bigint").alias("new_count"),
            (total(revenue, -1, "decimal(22,2)") if revenue else nothing).alias("old_revenue"),
            (total(revenue, 1, "decimal(22,2)") if revenue else nothing).alias("new_revenue"),
        )
        .select(F.lit(name).alias("mart"), "*")
    )
    if not dates.isEmpty():
        mart.replace_dates(dates, fresh.join(changed, F.col("date").eqNullSafe(F.col("_date")), "left_semi"))
    return report


def repair_registration(mart: VersionedTable, users: DataFrame, since: dt.datetime | None) -> DataFrame:
    """Count the users that landed late, at or after ``since``; returns the restated dates."""
    days = reliable_checkpoint(touched_days(users, "registered_at", since))
    fresh = registration_ops.registration_daily(rows_on(users, "registered_at", days))
    return restate(mart, daily.REGISTRATION, days, fresh, "users_count")


def repair_payments(
    mart: VersionedTable, enrollments: DataFrame, courses: DataFrame, calendar: DataFrame, since: dt.datetime | None, last: dt.date
) -> DataFrame:
    """Count the payments that landed late, at or after ``since``, on calendar days through ``last``."""
    touched = touched_days(enrollments, "enrolled_at", since).where(F.col("day") <= F.lit(last))
    days = reliable_checkpoint(touched)
    calendar = calendar.join(F.broadcast(days), F.col("calendar_date") == F.col("day"), "left_semi")
    fresh = payment_ops.payments_daily(rows_on(enrollments, "enrolled_at", days), courses, calendar, last=last)
    return restate(mart, daily.PAYMENTS, days, fresh, "successful_payments", "revenue")


def set_landing_marks(store: Store, landed_until: dict[str, dt.datetime]) -> None:
    """Remember for each mart that it counts all rows that landed before the given time."""
    marks = store.table(MARKS_TABLE, schemas.LANDING_MARKS)
    fresh = store.spark.createDataFrame(list(landed_until.items()), schemas.LANDING_MARKS)
    marks.write(loads.upsert(marks.read(), fresh, ["mart"]))


def repair_marts(store: Store, last: dt.date) -> DataFrame:
    """Repair the registration and payments marts of a store, payments through the day ``last``.

    Returns the restated dates of both, which are also added to the store's
    log of restatements.  A second run without new rows finds nothing to do.
    Without a landing mark, all days are compared.
    """
    marks = {r.mart: r.landed_until for r in store.table(MARKS_TABLE, schemas.LANDING_MARKS).read().collect()}
    users, enrollments = store.raw("users"), store.raw("enrollments")
    tables = daily.mart_tables(store)
    # Taken first: rows that land while the repair runs are looked at again by the next one.
    landed = {
        daily.REGISTRATION: users.agg(F.max("loaded_at")).first()[0],
        daily.PAYMENTS: enrollments.agg(F.max("loaded_at")).first()[0],
    }
    restated = repair_registration(tables[daily.REGISTRATION][0], users, marks.get(daily.REGISTRATION)).unionByName(
        repair_payments(
            tables[daily.PAYMENTS][0], enrollments, store.dim("courses"), store.dim("calendar"), marks.get(daily.PAYMENTS), last
        )
    )
    if not restated.isEmpty():
        store.table(RESTATEMENTS_TABLE, schemas.RESTATEMENTS).append(restated)
    set_landing_marks(store, {name: until for name, until in landed.items() if until is not None})
    return restated
