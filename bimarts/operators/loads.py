"""Table-level load steps: keys, guards, upserts, marks and windows.

Each function is a pure ``DataFrame`` transformation or returns one scalar;
writing the result is left to :mod:`bimarts.plans`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bimarts.functions import day_of, ntz, rolling_window_start
from bimarts.operators.quality import valid_incoming_enrollments, valid_incoming_users
from bimarts.sources.store import reliable_checkpoint
from bimarts.sources.tables import broadcast_if_small, rows_with_keys

MARK_FLOOR = dt.date(2000, 1, 1)

USER_VALUES = ["registered_at", "age", "city_id", "source_id"]
ENROLLMENT_VALUES = ["user_id", "course_id", "enrolled_at", "payment_status"]


def max_stored_ids(users: DataFrame, enrollments: DataFrame) -> DataFrame:
    """One row with the largest user id and enrollment id, 0 for an empty table.

    Both maxima come from one global aggregate over a union of the two id
    columns, so the result has exactly one row even on empty input.
    """
    ids = users.select(F.col("id").alias("u"), F.lit(None).cast("bigint").alias("e")).unionByName(
        enrollments.select(F.lit(None).cast("bigint").alias("u"), F.col("id").alias("e"))
    )
    return ids.agg(
        F.coalesce(F.max("u"), F.lit(0).cast("bigint")).alias("max_user_id"),
        F.coalesce(F.max("e"), F.lit(0).cast("bigint")).alias("max_enrollment_id"),
    )


def max_id(table: DataFrame, key: str = "id") -> int:
    """Largest key of a table, 0 when empty (one collected value)."""
    return int(table.agg(F.coalesce(F.max(key), F.lit(0))).first()[0])


def drop_existing_keys(batch: DataFrame, existing: DataFrame, key: str = "id") -> DataFrame:
    """Batch rows whose key is not stored yet.

    A delivered batch is small next to the stored table, so the stored table
    is only scanned for the batch's keys and their range, never shuffled; the
    anti join then runs on the few keys found.
    """
    keys = batch.select(key).where(F.col(key).isNotNull()).distinct()
    stored = rows_with_keys(existing.select(F.col(key).alias("_key")), keys, "_key")
    return batch.join(stored, batch[key] == stored["_key"], "left_anti")


def assign_ids(batch: DataFrame, first_id: int, order_by: list[str], id_column: str = "new_id") -> DataFrame:
    """Number ``batch`` consecutively from ``first_id`` in ``order_by`` order, with no gaps.

    A global ``row_number`` would run in one task, so the batch is range
    partitioned on the ordering instead, numbered within each partition and
    shifted by the sizes of the partitions before it.  The partitioned,
    numbered batch is checkpointed so that range boundaries and positions
    stay fixed if a task is retried; only one count per partition reaches
    the driver.
    """
    spark = batch.sparkSession
    ordered = batch.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    tagged = reliable_checkpoint(ordered.withColumn("_pos", F.monotonically_increasing_id()))
    # monotonically_increasing_id puts the partition index in the upper bits
    # and the position within the partition in the lower 33 bits.
    tagged = tagged.withColumn("_part", F.shiftright("_pos", 33)).withColumn(
        "_row", F.col("_pos").bitwiseAND(F.lit((1 << 33) - 1))
    )
    sizes = sorted((int(r["_part"]), int(r["n"])) for r in tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for part, n in sizes:
        offsets.append((part, running))
        running += n
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part long, _offset long")
    return (
        tagged.join(F.broadcast(offset_df), "_part", "inner")
        .withColumn(id_column, F.lit(first_id).cast("bigint") + F.col("_offset") + F.col("_row"))
        .drop("_pos", "_part", "_row", "_offset")
    )


def new_incoming(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct delivered rows (exact repeats collapse) whose id is not stored yet."""
    return drop_existing_keys(batch.distinct(), stored, "id")


def assign_ids_to_new_users(users: DataFrame, incoming_users: DataFrame) -> DataFrame:
    """Valid new delivered users numbered after the largest stored user id.

    Ordered by (batch_day, registered_at, delivered id); the delivered id is
    kept as ``old_id``.
    """
    batch = new_incoming(valid_incoming_users(incoming_users), users)
    start = max_id(users) + 1
    numbered = assign_ids(batch, start, ["batch_day", "registered_at", "id"])
    return numbered.select(F.col("id").alias("old_id"), "new_id", "batch_day", *USER_VALUES)


def eligible_courses(
    users: DataFrame, enrollments: DataFrame, courses: DataFrame, before: F.Column | None = None
) -> DataFrame:
    """Per user, the catalogue courses not taken (any status) strictly before ``before``.

    ``before`` defaults to the user's ``registered_at``.  The result is by
    definition users times catalogue.  Each user meets the catalogue as one
    row, with the earliest enrollment in every course taken, and is expanded
    last.
    """
    before = before if before is not None else F.col("registered_at")
    regs = users.where(F.col("registered_at").isNotNull()).select(
        F.col("id").alias("user_id"), before.alias("_before")
    )
    catalogue = courses.agg(F.collect_set("id").alias("_catalogue"))
    # An enrollment strictly before the cut exists exactly when the earliest
    # one is; reducing to (user, course, earliest) first keeps a user with
    # very many enrollments to one row per course and task.
    taken = (
        enrollments.where(F.col("user_id").isNotNull() & F.col("course_id").isNotNull())
        .groupBy("user_id", "course_id")
        .agg(F.min("enrolled_at").alias("_first"))
        .groupBy("user_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("course_id", "_first"))).alias("_firsts"))
    )
    free = F.filter(
        "_catalogue", lambda c: ~F.coalesce(F.try_element_at("_firsts", c) < F.col("_before"), F.lit(False))
    )
    per_user = regs.join(taken, "user_id", "left").crossJoin(F.broadcast(catalogue))
    return per_user.select("user_id", F.explode(free).alias("course_id"))


def latest_per_key(rows: DataFrame, key: str, order: str, values: list[str], earliest: bool = False) -> DataFrame:
    """For each key, the values of the row with the greatest (or least) ``order``.

    One aggregate with map-side partial results, so a key with many rows
    never gathers them in one task.
    """
    packed = F.struct(*[F.col(c) for c in values])
    pick = F.min_by if earliest else F.max_by
    return rows.groupBy(key).agg(pick(packed, F.col(order)).alias("_v")).select(
        key, *[F.col(f"_v.{c}").alias(c) for c in values]
    )


def upsert(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Insert new keys and overwrite the other columns of existing ones (NULL keys match NULL)."""
    cols = target.columns
    incoming = broadcast_if_small(updates.select(*[F.col(k).alias(f"_u_{k}") for k in keys]))
    same = None
    for k in keys:
        cond = target[k].eqNullSafe(incoming[f"_u_{k}"])
        same = cond if same is None else same & cond
    kept = target.join(incoming, same, "left_anti").select(*cols)
    return kept.unionByName(updates.select(*cols))


def upsert_users_from_feed(users: DataFrame, incoming_users: DataFrame) -> DataFrame:
    """Stored users merged with the latest valid delivered row of every id."""
    latest = latest_per_key(valid_incoming_users(incoming_users), "id", "batch_day", USER_VALUES)
    return upsert(users.select("id", *USER_VALUES), latest, ["id"])


def upsert_enrollments_from_feed(enrollments: DataFrame, incoming_enrollments: DataFrame) -> DataFrame:
    """Distinct stored enrollments merged with the latest valid delivered row of every id."""
    latest = latest_per_key(valid_incoming_enrollments(incoming_enrollments), "id", "batch_day", ENROLLMENT_VALUES)
    stored = enrollments.select("id", *ENROLLMENT_VALUES).dropDuplicates(["id"])
    return upsert(stored, latest, ["id"])


def row_count_audit(users: DataFrame, enrollments: DataFrame, audit_id: int = 1) -> DataFrame:
    """One audit row: ``id`` and the raw row counts of both tables (copies counted)."""
    parts = users.select(F.lit(1).cast("bigint").alias("u"), F.lit(0).cast("bigint").alias("e")).unionByName(
        enrollments.select(F.lit(0).cast("bigint").alias("u"), F.lit(1).cast("bigint").alias("e"))
    )
    return parts.agg(
        F.coalesce(F.sum("u"), F.lit(0).cast("bigint")).alias("users_row_count"),
        F.coalesce(F.sum("e"), F.lit(0).cast("bigint")).alias("enrollments_row_count"),
    ).select(F.lit(audit_id).cast("int").alias("id"), "users_row_count", "enrollments_row_count")


def days_with_rows(facts: DataFrame, ts: str, days: DataFrame) -> DataFrame:
    """The given days (column ``day``) on which ``facts`` has a row.

    The day list is small and broadcast, so the facts are scanned once
    without a shuffle.
    """
    wanted = broadcast_if_small(days.select(F.col("day").alias("_day")))
    return facts.select(day_of(ts).alias("_d")).join(wanted, F.col("_d") == F.col("_day"), "left_semi").select(
        F.col("_d").alias("day")
    ).distinct()


def unloaded_days(users: DataFrame, enrollments: DataFrame, days: DataFrame) -> DataFrame:
    """``days`` (column ``day``) with ``unloaded`` true when neither table has a row on it."""
    loaded = days_with_rows(users, "registered_at", days).unionByName(
        days_with_rows(enrollments, "enrolled_at", days)
    ).distinct().withColumn("_hit", F.lit(True))
    return days.join(loaded, "day", "left").select("day", F.col("_hit").isNull().alias("unloaded"))


def unloaded_batch_days(
    incoming_users: DataFrame, incoming_enrollments: DataFrame, users: DataFrame, enrollments: DataFrame
) -> DataFrame:
    """Per delivered batch day: whether the stored tables have no row on it yet."""
    days = (
        incoming_users.select(F.col("batch_day").alias("day"))
        .unionByName(incoming_enrollments.select(F.col("batch_day").alias("day")))
        .distinct()
    )
    return unloaded_days(users, enrollments, days).select(F.col("day").alias("batch_day"), "unloaded")


def day_is_unloaded(users: DataFrame, enrollments: DataFrame, day: dt.date) -> bool:
    """Ingest guard: true only if neither table has a row on ``day``.

    Written as a timestamp range so the predicate reaches the Parquet scan.
    """
    lo = F.lit(day).cast("timestamp_ntz")
    hi = F.date_add(F.lit(day), 1).cast("timestamp_ntz")
    no_users = users.where((F.col("registered_at") >= lo) & (F.col("registered_at") < hi)).isEmpty()
    return no_users and enrollments.where((F.col("enrolled_at") >= lo) & (F.col("enrolled_at") < hi)).isEmpty()


def high_water_mark(mart: DataFrame, column: str = "date", floor: dt.date = MARK_FLOOR) -> dt.date:
    """Latest loaded date of a mart, or ``floor`` when it is empty."""
    value = mart.agg(F.max(column)).first()[0]
    return value if value is not None else floor


def first_new_date(facts: DataFrame, ts: str, mark: dt.date) -> dt.date | None:
    """Earliest fact day strictly after ``mark``; None means there is nothing to load."""
    after = facts.where(F.col(ts) >= F.date_add(F.lit(mark), 1).cast("timestamp_ntz"))
    return after.agg(F.min(day_of(ts))).first()[0]


def replace_from(target: DataFrame, source: DataFrame, cutoff: dt.date, column: str = "date") -> DataFrame:
    """Target rows before ``cutoff`` plus source rows from it onward (no upper bound)."""
    keep = target.where(F.col(column) < F.lit(cutoff))
    fresh = source.where(F.col(column) >= F.lit(cutoff))
    return keep.unionByName(fresh.select(*target.columns))


def rolling_window_starts(calendar: DataFrame, months: int = 2) -> DataFrame:
    """For each calendar day as run date: the first day of its publication window."""
    return calendar.select(
        F.col("calendar_date").alias("as_of"), rolling_window_start("calendar_date", months).alias("window_start")
    )


def landed_before(table: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Rows that had landed (``loaded_at``) before ``cutoff``: the table as it was then."""
    return table.where(F.col("loaded_at") < ntz(cutoff))


def as_of_spark(spark: SparkSession, value: dt.date | None) -> dt.date:
    """An explicit run date, or the session's current date."""
    return value if value is not None else spark.range(1).select(F.current_date()).first()[0]


MAX_STORED_IDS_SQL = """
SELECT CAST(coalesce((SELECT max(id) FROM users), 0) AS BIGINT) AS max_user_id,
       CAST(coalesce((SELECT max(id) FROM enrollments), 0) AS BIGINT) AS max_enrollment_id
"""

ASSIGN_IDS_TO_NEW_USERS_SQL = """
WITH b AS (
  SELECT DISTINCT * FROM incoming_users i
  WHERE registered_at IS NOT NULL AND registered_at < batch_day + INTERVAL 1 DAY
    AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = i.id)
)
SELECT id AS old_id,
       CAST((SELECT coalesce(max(id), 0) FROM users)
            + row_number() OVER (ORDER BY batch_day, registered_at, id) AS BIGINT) AS new_id,
       batch_day, registered_at, age, city_id, source_id
FROM b
"""

ELIGIBLE_COURSES_SQL = """
SELECT u.id AS user_id, c.id AS course_id
FROM users u CROSS JOIN courses c
WHERE u.registered_at IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM enrollments e
                  WHERE e.user_id = u.id AND e.course_id = c.id AND e.enrolled_at < u.registered_at)
"""

ROLLING_WINDOW_STARTS_SQL = """
SELECT calendar_date AS as_of,
       CAST(date_trunc('month', calendar_date) - INTERVAL 2 MONTH AS DATE) AS window_start
FROM calendar
"""

RAW_ROW_COUNT_AUDIT_SQL = """
SELECT 1 AS id, CAST((SELECT count(*) FROM users) AS BIGINT) AS users_row_count,
       CAST((SELECT count(*) FROM enrollments) AS BIGINT) AS enrollments_row_count
"""

UPSERT_USERS_FROM_FEED_SQL = """
WITH v AS (
  SELECT * FROM incoming_users WHERE registered_at IS NOT NULL AND registered_at < batch_day + INTERVAL 1 DAY
),
latest AS (SELECT DISTINCT ON (id) id, registered_at, age, city_id, source_id FROM v ORDER BY id, batch_day DESC)
SELECT id, registered_at, age, city_id, source_id FROM users WHERE id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT * FROM latest
"""

UPSERT_ENROLLMENTS_FROM_FEED_SQL = """
WITH v AS (
  SELECT * FROM incoming_enrollments
  WHERE user_id IS NOT NULL AND enrolled_at IS NOT NULL AND enrolled_at < batch_day + INTERVAL 1 DAY
),
latest AS (
  SELECT DISTINCT ON (id) id, user_id, course_id, enrolled_at, payment_status FROM v ORDER BY id, batch_day DESC
)
SELECT DISTINCT id, user_id, course_id, enrolled_at, payment_status FROM enrollments
WHERE id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT * FROM latest
"""

UNLOADED_BATCH_DAYS_SQL = """
WITH d AS (SELECT batch_day FROM incoming_users UNION SELECT batch_day FROM incoming_enrollments)
SELECT batch_day,
       NOT EXISTS (SELECT 1 FROM users u WHERE CAST(u.registered_at AS DATE) = d.batch_day)
       AND NOT EXISTS (SELECT 1 FROM enrollments e WHERE CAST(e.enrolled_at AS DATE) = d.batch_day) AS unloaded
FROM d
"""

NEW_INCOMING_USERS_SQL = """
SELECT DISTINCT * FROM incoming_users i WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.id = i.id)
"""

NEW_INCOMING_ENROLLMENTS_SQL = """
SELECT DISTINCT * FROM incoming_enrollments i WHERE NOT EXISTS (SELECT 1 FROM enrollments e WHERE e.id = i.id)
"""
