"""Guarded daily ingest of delivered user and enrollment batches.

One run for day ``d``:

1. guard: skip the day when the stored tables already have a row on it
   (``force=True`` bypasses this for a retry);
2. quarantine the batch rows that fail validation, with their first failing rule;
3. append the valid, de-duplicated rows whose id is not stored yet to the
   users and enrollments tables, each as batch ``d`` of the append log;
4. upsert the row-count audit row.

Plain Parquet cannot commit two tables together.  If a run stops between
the two appends, a forced retry skips the ids that already landed, so the
tables end as after one clean run and the day's result still lists them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bimarts import schemas
from bimarts.operators import loads, quality
from bimarts.sources.store import Store, reliable_checkpoint

AUDIT_TABLE = "raw_table_row_counts"
QUARANTINE_TABLE = "quarantine"


def _batch_label(day: dt.date) -> str:
    return day.isoformat()


def _day_rows(batch: DataFrame, day: dt.date) -> DataFrame:
    return batch.where(F.col("batch_day") == F.lit(day))


def quarantine_batch(store: Store, users_batch: DataFrame, enrollments_batch: DataFrame) -> None:
    """Keep the failing rows apart from the valid ones, with the first failing rule.

    Upserted on (table, batch day, id), so a retried day does not list its
    rejected rows twice.
    """
    rejected = quality.validate_incoming_feed(users_batch, enrollments_batch)
    quarantine = store.table(QUARANTINE_TABLE, schemas.QUARANTINE)
    quarantine.write(loads.upsert(quarantine.read(), rejected, ["table_name", "batch_day", "id"]))


def append_new_users(store: Store, users_batch: DataFrame, day: dt.date) -> None:
    """Append the day's valid users whose id is not stored yet (exact repeats collapse)."""
    valid = quality.valid_incoming_users(users_batch).select("id", *loads.USER_VALUES).distinct()
    fresh = loads.drop_existing_keys(valid, store.raw("users").select("id"))
    landed = fresh.select(*[F.col(c) for c in fresh.columns], F.localtimestamp().alias("loaded_at"))
    store.appended("users").append(reliable_checkpoint(landed), _batch_label(day))


def append_new_enrollments(store: Store, enrollments_batch: DataFrame, day: dt.date) -> None:
    """Append the day's valid enrollments whose id is not stored yet (exact repeats collapse)."""
    valid = quality.valid_incoming_enrollments(enrollments_batch).select("id", *loads.ENROLLMENT_VALUES).distinct()
    fresh = loads.drop_existing_keys(valid, store.raw("enrollments").select("id"))
    landed = fresh.select(*[F.col(c) for c in fresh.columns], F.localtimestamp().alias("loaded_at"))
    store.appended("enrollments").append(reliable_checkpoint(landed), _batch_label(day))


def refresh_audit(store: Store) -> DataFrame:
    """Upsert the audit row (id 1) with the current raw row counts."""
    audit = store.table(AUDIT_TABLE, schemas.ROW_COUNT_AUDIT)
    fresh = loads.row_count_audit(store.raw("users"), store.raw("enrollments"))
    return audit.write(loads.upsert(audit.read(), fresh, ["id"]))


def appended_on(store: Store, day: dt.date) -> DataFrame:
    """The ids the day's batch appended: table_name and id."""
    label = _batch_label(day)
    users = store.appended("users").read().where(F.col("batch") == label).select(F.lit("users").alias("table_name"), "id")
    enrollments = (
        store.appended("enrollments")
        .read()
        .where(F.col("batch") == label)
        .select(F.lit("enrollments").alias("table_name"), "id")
    )
    return users.unionByName(enrollments)


def run_ingest_day(
    store: Store, incoming_users: DataFrame, incoming_enrollments: DataFrame, day: dt.date, force: bool = False
) -> tuple[bool, DataFrame]:
    """Ingest batch day ``day``; returns whether the guard let it through and the appended rows."""
    if not force and not loads.day_is_unloaded(store.raw("users"), store.raw("enrollments"), day):
        return False, appended_on(store, day).limit(0)
    users_batch = _day_rows(incoming_users, day)
    enrollments_batch = _day_rows(incoming_enrollments, day)
    quarantine_batch(store, users_batch, enrollments_batch)
    append_new_users(store, users_batch, day)
    append_new_enrollments(store, enrollments_batch, day)
    refresh_audit(store)
    return True, appended_on(store, day)


def ingest_day(
    store: Store, incoming_users: DataFrame, incoming_enrollments: DataFrame, day: dt.date, force: bool = False
) -> DataFrame:
    """Ingest batch day ``day``; the appended (table_name, id) rows, empty when the guard blocks."""
    return run_ingest_day(store, incoming_users, incoming_enrollments, day, force)[1]


def ingest_days(
    store: Store, incoming_users: DataFrame, incoming_enrollments: DataFrame, days: list[dt.date]
) -> DataFrame:
    """Ingest the batch days in order, each against the tables as the earlier days left them.

    Returns one row per day: whether the guard let it through and how many
    users and enrollments it appended (one small count per day and table).
    """
    summary = []
    for day in days:
        loaded, result = run_ingest_day(store, incoming_users, incoming_enrollments, day)
        counts = {r["table_name"]: r["count"] for r in result.groupBy("table_name").count().collect()}
        summary.append((day, loaded, int(counts.get("users", 0)), int(counts.get("enrollments", 0))))
    return store.spark.createDataFrame(
        summary, "batch_day date, loaded boolean, users_appended bigint, enrollments_appended bigint"
    )


# The appended ids of one guarded ingest of batch day 2025-12-26, stated directly.
INGEST_INCOMING_DAY_SQL = """
WITH guard AS (
  SELECT NOT EXISTS (SELECT 1 FROM users WHERE CAST(registered_at AS DATE) = DATE '2025-12-26')
     AND NOT EXISTS (SELECT 1 FROM enrollments WHERE CAST(enrolled_at AS DATE) = DATE '2025-12-26') AS open
)
SELECT 'users' AS table_name, id FROM (
  SELECT DISTINCT i.id FROM incoming_users i
  WHERE i.batch_day = DATE '2025-12-26' AND i.registered_at IS NOT NULL
    AND i.registered_at < TIMESTAMP '2025-12-27 00:00:00'
    AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = i.id))
WHERE (SELECT open FROM guard)
UNION ALL
SELECT 'enrollments', id FROM (
  SELECT DISTINCT i.id FROM incoming_enrollments i
  WHERE i.batch_day = DATE '2025-12-26' AND i.user_id IS NOT NULL AND i.enrolled_at IS NOT NULL
    AND i.enrolled_at < TIMESTAMP '2025-12-27 00:00:00'
    AND NOT EXISTS (SELECT 1 FROM enrollments e WHERE e.id = i.id))
WHERE (SELECT open FROM guard)
"""

# The day-by-day replay stated without a loop.  Rows appended for a batch day
# are never dated after that day, so each day's guard depends on the stored
# tables alone; an id counts on the first loaded day that delivers it validly.
INGEST_REPLAY_ALL_DAYS_SQL = """
WITH days AS (SELECT batch_day FROM incoming_users UNION SELECT batch_day FROM incoming_enrollments),
guard AS (
  SELECT d.batch_day,
         NOT EXISTS (SELECT 1 FROM users u WHERE CAST(u.registered_at AS DATE) = d.batch_day)
         AND NOT EXISTS (SELECT 1 FROM enrollments e WHERE CAST(e.enrolled_at AS DATE) = d.batch_day) AS loaded
  FROM days d
),
new_users AS (
  SELECT i.id, min(i.batch_day) AS first_day
  FROM incoming_users i JOIN guard g ON g.batch_day = i.batch_day AND g.loaded
  WHERE i.registered_at IS NOT NULL AND i.registered_at < i.batch_day + INTERVAL 1 DAY
    AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = i.id)
  GROUP BY i.id
),
new_enrollments AS (
  SELECT i.id, min(i.batch_day) AS first_day
  FROM incoming_enrollments i JOIN guard g ON g.batch_day = i.batch_day AND g.loaded
  WHERE i.user_id IS NOT NULL AND i.enrolled_at IS NOT NULL AND i.enrolled_at < i.batch_day + INTERVAL 1 DAY
    AND NOT EXISTS (SELECT 1 FROM enrollments e WHERE e.id = i.id)
  GROUP BY i.id
)
SELECT g.batch_day, g.loaded,
       CAST((SELECT count(*) FROM new_users n WHERE n.first_day = g.batch_day) AS BIGINT) AS users_appended,
       CAST((SELECT count(*) FROM new_enrollments n WHERE n.first_day = g.batch_day) AS BIGINT) AS enrollments_appended
FROM guard g
"""
