"""Keeping the marts and their serving copies current.

Incremental loads read one scalar (the high-water mark), filter the facts
with it as a literal so the predicate reaches the Parquet scan, aggregate
with one shuffle and write.  Full refreshes and window publications commit
a complete new version of the target before it becomes current, so a
reader never sees an empty or partial table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bimarts.operators import funnel as funnel_ops
from bimarts.operators import loads
from bimarts.operators import payments as payment_ops
from bimarts.operators import registration as registration_ops
from bimarts.operators import retention as retention_ops
from bimarts.sources.store import VersionedTable

PUBLISH_MONTHS = 2


def registration_incremental(mart: VersionedTable, users: DataFrame, floor: dt.date = loads.MARK_FLOOR) -> DataFrame:
    """Append registration rows for days strictly after the mart's mark.

    Loaded days are never revisited, so users landing late for a day on or
    before the mark stay uncounted (a full rebuild repairs that).  When no
    registration day is after the mark the run writes nothing, which makes
    a rerun without new users a no-op.
    """
    mark = loads.high_water_mark(mart.read(), "date", floor)
    if loads.first_new_date(users, "registered_at", mark) is None:
        return mart.read()
    fresh = users.where(F.col("registered_at") >= F.date_add(F.lit(mark), 1).cast("timestamp_ntz"))
    return mart.append(registration_ops.registration_daily(fresh))


def registration_rebuild(mart: VersionedTable, users: DataFrame) -> DataFrame:
    """Replace the registration mart with a full rebuild from all users."""
    return mart.write(registration_ops.registration_daily(users))


def payments_incremental(
    mart: VersionedTable,
    enrollments: DataFrame,
    courses: DataFrame,
    calendar: DataFrame,
    as_of: dt.date | None,
    mode: str = "replace",
    floor: dt.date = loads.MARK_FLOOR,
) -> DataFrame:
    """Recompute the payments mart from its mark and write it back.

    ``mode='replace'`` recomputes the days from the mark through ``as_of``
    and replaces those rows, so the mark's own day is refreshed instead of
    duplicated.  ``mode='append'`` with ``as_of=None`` appends every day from
    the mark inclusive to the calendar's end and deletes nothing, which is
    what a plain append would do.  Either way the run is skipped when no
    enrollment of any status falls after the mark.
    """
    current = mart.read()
    mark = loads.high_water_mark(current, "date", floor)
    if loads.first_new_date(enrollments, "enrolled_at", mark) is None:
        return current
    fresh = payment_ops.payments_daily(enrollments, courses, calendar, first=mark, last=as_of)
    if mode == "append":
        return mart.append(fresh)
    if mode != "replace":
        raise ValueError(f"unknown mode {mode!r}")
    return mart.write(loads.replace_from(current, fresh, mark))


def funnel_refresh(mart: VersionedTable, users: DataFrame, enrollments: DataFrame, sources: DataFrame) -> DataFrame:
    """Nightly full rebuild of the funnel mart."""
    return mart.write(funnel_ops.funnel(users, enrollments, sources))


def retention_refresh(
    mart: VersionedTable,
    users: DataFrame,
    enrollments: DataFrame,
    calendar: DataFrame,
    start: dt.date = retention_ops.COHORT_START,
    horizon: int = retention_ops.HORIZON,
) -> DataFrame:
    """Nightly full rebuild of the retention matrix."""
    return mart.write(retention_ops.retention_matrix(users, enrollments, calendar, start, horizon))


def window_start(as_of: dt.date, months: int = PUBLISH_MONTHS) -> dt.date:
    """First day of the month ``months`` before ``as_of``'s month."""
    month = as_of.month - 1 - months
    return dt.date(as_of.year + month // 12, month % 12 + 1, 1)


def publish_window(mart: DataFrame, serving: VersionedTable, as_of: dt.date, months: int = PUBLISH_MONTHS) -> DataFrame:
    """Re-copy the mart from the window start onward into the serving copy.

    Serving rows before the window stay as they are; every mart row on or
    after it (no upper bound) replaces the window, and stale serving rows in
    the window disappear, also when the mart has none there.  The run date
    is explicit so that a replay publishes the same window.
    """
    start = window_start(as_of, months)
    return serving.write(loads.replace_from(serving.read(), mart, start))


def publish_funnel(mart: DataFrame, serving: VersionedTable) -> DataFrame:
    """Full copy of the funnel mart; undefined rates stay NULL (never NaN or 0)."""
    return serving.write(mart)


def retention_as_floats(matrix: DataFrame) -> DataFrame:
    """Rates as doubles at three places, with NULL cells (not yet observable) shown as 0.0."""
    weeks = [c for c in matrix.columns if c.startswith("week_")]
    return matrix.select(
        "cohort_week", *[F.coalesce(F.round(F.col(c).cast("double"), 3), F.lit(0.0)).alias(c) for c in weeks]
    )


def publish_retention(mart: DataFrame, serving: VersionedTable) -> DataFrame:
    """Full copy of the retention matrix to the serving layer as floats."""
    return serving.write(retention_as_floats(mart))


def catch_up_registration(mart: VersionedTable, users: DataFrame, run_days: list[dt.date]) -> DataFrame:
    """Replay the daily incremental registration load for missed run days, in order.

    Each run sees only the users that had landed by the end of its day and
    the mart as the previous runs left it.
    """
    for day in run_days:
        visible = loads.landed_before(users, dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))
        registration_incremental(mart, visible)
    return mart.read()


def incremental_gates(marts_and_facts: dict[str, tuple[DataFrame, DataFrame, str]], floor: dt.date = loads.MARK_FLOOR) -> DataFrame:
    """Per mart: its high-water mark and the first fact day after it (NULL: skip the load).

    ``marts_and_facts`` maps a mart name to (stored mart, facts, fact time column).
    Each gate is two collected scalars; the result has one row per mart.
    """
    rows = []
    for name, (mart, facts, ts) in marts_and_facts.items():
        mark = loads.high_water_mark(mart, "date", floor)
        rows.append((name, mark, loads.first_new_date(facts, ts, mark)))
    spark = next(iter(marts_and_facts.values()))[0].sparkSession
    return spark.createDataFrame(rows, "mart string, mark date, first_new_date date")


def _registration_sql(source: str) -> str:
    return f"""
SELECT CAST(registered_at AS DATE) AS date, city_id, source_id,
       CASE WHEN age IS NULL THEN 'Unknown' WHEN age < 18 THEN '<18' WHEN age <= 24 THEN '18-24'
            WHEN age <= 34 THEN '25-34' WHEN age <= 44 THEN '35-44' ELSE '45+' END AS age_group,
       CAST(count(*) AS BIGINT) AS users_count
FROM ({source}) GROUP BY ALL
"""


REGISTRATION_MART_REBUILD_SQL = _registration_sql("SELECT * FROM users")
FUNNEL_MART_REFRESH_SQL = funnel_ops.FUNNEL_SQL
PUBLISH_FUNNEL_COPY_SQL = funnel_ops.FUNNEL_SQL
RETENTION_MART_REFRESH_SQL = retention_ops.RETENTION_MATRIX_SQL
PUBLISH_RETENTION_COPY_SQL = f"""
SELECT cohort_week, {", ".join(f"coalesce(round(CAST(week_{k} AS DOUBLE), 3), 0.0) AS week_{k}" for k in range(6))}
FROM ({retention_ops.RETENTION_MATRIX_SQL})
"""

# The catch-up replay stated without a loop: run t appends the days after the
# previous run's mark, counting the users visible (landed) by the end of t.
MARTS_CATCH_UP_REPLAY_SQL = _registration_sql("""
WITH runs AS (
  SELECT CAST(generate_series AS DATE) AS t
  FROM generate_series(DATE '2025-06-01', DATE '2025-06-30', INTERVAL 1 DAY)
),
marks AS (
  SELECT r.t, coalesce(max(CAST(u.registered_at AS DATE)), DATE '2000-01-01') AS m
  FROM runs r LEFT JOIN users u ON u.loaded_at < r.t + INTERVAL 1 DAY GROUP BY r.t
),
prev AS (SELECT t, coalesce(lag(m) OVER (ORDER BY t), DATE '2000-01-01') AS p FROM marks)
SELECT u.* FROM prev JOIN users u
  ON u.loaded_at < prev.t + INTERVAL 1 DAY AND CAST(u.registered_at AS DATE) > prev.p
""")
