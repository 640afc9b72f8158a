"""Data-quality reports over the raw tables and the delivered feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bimarts.functions import day_of, end_of_day, minutes_between
from bimarts.operators.payments import distinct_enrollments
from bimarts.operators.skew import salted_join

CANONICAL_STATUSES = ["paid", "free_trial", "unpaid"]

# Validation rules of delivered rows, in the order they are checked.
MISSING_USER = "missing_user"
MISSING_TIME = "missing_time"
FUTURE_TIME = "future_time"


def orphan_enrollments(enrollments: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct enrollments whose non-NULL user id matches no stored user."""
    known = enrollments.where(F.col("user_id").isNotNull())
    distinct = distinct_enrollments(known, ["id", "user_id", "course_id", "enrolled_at", "payment_status"])
    ids = users.select(F.col("id").alias("_uid"))
    return salted_join(distinct, ids, "user_id", "_uid", "left_anti", counted=known)


def unknown_source_users(users: DataFrame, sources: DataFrame) -> DataFrame:
    """Users per source id value (NULL included) that has no source row."""
    known = sources.select(F.col("id").alias("_sid"))
    return (
        users.join(known, users["source_id"] == known["_sid"], "left_anti")
        .groupBy("source_id")
        .agg(F.count(F.lit(1)).alias("users_count"))
    )


def payment_status_profile(enrollments: DataFrame) -> DataFrame:
    """Rows and distinct ids per exact status spelling, flagging the canonical three."""
    return enrollments.groupBy("payment_status").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("id").alias("enrollments"),
    ).select(
        "payment_status",
        "row_count",
        "enrollments",
        F.coalesce(F.col("payment_status").isin(CANONICAL_STATUSES), F.lit(False)).alias("canonical"),
    )


def repeated_enrollment_rows(enrollments: DataFrame) -> DataFrame:
    """Enrollment ids stored in more than one row, with their number of copies."""
    return (
        enrollments.groupBy("id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def enrollments_before_registration(enrollments: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct enrollments dated strictly before their user's registration."""
    dated = enrollments.where(F.col("user_id").isNotNull() & F.col("enrolled_at").isNotNull())
    distinct = distinct_enrollments(dated, ["id", "user_id", "enrolled_at"])
    regs = users.where(F.col("registered_at").isNotNull()).select(F.col("id").alias("_uid"), "registered_at")
    joined = salted_join(distinct, regs, "user_id", "_uid", "inner", counted=dated)
    return joined.where(F.col("enrolled_at") < F.col("registered_at")).select(
        "id",
        "user_id",
        "enrolled_at",
        "registered_at",
        minutes_between("enrolled_at", "registered_at").alias("minutes_before"),
    )


def late_loaded_registrations(users: DataFrame) -> DataFrame:
    """Per registration day: users that landed after the following night, and the largest delay."""
    delay = F.datediff(day_of("loaded_at"), day_of("registered_at"))
    return (
        users.where(F.col("registered_at").isNotNull())
        .select(day_of("registered_at").alias("date"), delay.alias("delay"))
        .where(F.col("delay") > 1)
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("late_users"), F.max("delay").cast("int").alias("max_delay_days"))
    )


def overnight_guard_blocks(users: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Days with no registrations but with enrollments by the previous day's registrants.

    Such enrollments (made after midnight) make the ingest guard treat the
    day as already loaded.
    """
    regs = users.where(F.col("registered_at").isNotNull()).select(
        F.col("id").alias("_uid"), day_of("registered_at").alias("reg_day")
    )
    # Distinct enrollments per (user, day) first: a user with very many
    # enrollments meets the users table once per day, not once per row.
    per_user_day = (
        distinct_enrollments(
            enrollments.where(F.col("user_id").isNotNull() & F.col("enrolled_at").isNotNull()),
            ["id", "user_id", "enrolled_at"],
        )
        .groupBy("user_id", day_of("enrolled_at").alias("date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    overnight = per_user_day.join(regs, per_user_day["user_id"] == regs["_uid"], "inner").where(
        F.col("date") == F.date_add(F.col("reg_day"), 1)
    )
    registration_days = regs.select(F.col("reg_day").alias("date")).distinct()
    return (
        overnight.join(registration_days, "date", "left_anti")
        .groupBy("date")
        .agg(F.sum("n").cast("bigint").alias("blocking_enrollments"))
    )


def user_rejection(batch: DataFrame) -> F.Column:
    """First failing rule of a delivered user row, NULL when valid."""
    return F.when(F.col("registered_at").isNull(), F.lit(MISSING_TIME)).when(
        F.col("registered_at") >= end_of_day("batch_day"), F.lit(FUTURE_TIME)
    )


def enrollment_rejection(batch: DataFrame) -> F.Column:
    """First failing rule of a delivered enrollment row, NULL when valid."""
    return (
        F.when(F.col("user_id").isNull(), F.lit(MISSING_USER))
        .when(F.col("enrolled_at").isNull(), F.lit(MISSING_TIME))
        .when(F.col("enrolled_at") >= end_of_day("batch_day"), F.lit(FUTURE_TIME))
    )


def valid_incoming_users(incoming_users: DataFrame) -> DataFrame:
    return incoming_users.where(user_rejection(incoming_users).isNull())


def valid_incoming_enrollments(incoming_enrollments: DataFrame) -> DataFrame:
    return incoming_enrollments.where(enrollment_rejection(incoming_enrollments).isNull())


def rejected_users(incoming_users: DataFrame) -> DataFrame:
    """Quarantine rows of delivered users: each failing row once, with its first failing rule."""
    return (
        incoming_users.select(
            F.lit("incoming_users").alias("table_name"), "batch_day", "id", user_rejection(incoming_users).alias("reason")
        )
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def rejected_enrollments(incoming_enrollments: DataFrame) -> DataFrame:
    """Quarantine rows of delivered enrollments: each failing row once, with its first failing rule."""
    return (
        incoming_enrollments.select(
            F.lit("incoming_enrollments").alias("table_name"),
            "batch_day",
            "id",
            enrollment_rejection(incoming_enrollments).alias("reason"),
        )
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def validate_incoming_feed(incoming_users: DataFrame, incoming_enrollments: DataFrame) -> DataFrame:
    """Quarantine list of both feeds: each failing delivered row once, with its first failing rule."""
    return rejected_users(incoming_users).unionByName(rejected_enrollments(incoming_enrollments))


ORPHAN_ENROLLMENTS_SQL = """
SELECT DISTINCT e.id, e.user_id, e.course_id, e.enrolled_at, e.payment_status
FROM enrollments e
WHERE e.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = e.user_id)
"""

UNKNOWN_SOURCE_USERS_SQL = """
SELECT u.source_id, CAST(count(*) AS BIGINT) AS users_count
FROM users u WHERE NOT EXISTS (SELECT 1 FROM sources s WHERE s.id = u.source_id)
GROUP BY u.source_id
"""

PAYMENT_STATUS_PROFILE_SQL = """
SELECT payment_status, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT id) AS BIGINT) AS enrollments,
       coalesce(payment_status IN ('paid', 'free_trial', 'unpaid'), false) AS canonical
FROM enrollments GROUP BY payment_status
"""

REPEATED_ENROLLMENT_ROWS_SQL = """
SELECT id, CAST(count(*) AS BIGINT) AS copies FROM enrollments GROUP BY id HAVING count(*) > 1
"""

ENROLLMENTS_BEFORE_REGISTRATION_SQL = """
SELECT DISTINCT e.id, e.user_id, e.enrolled_at, u.registered_at,
       CAST(floor(date_diff('second', e.enrolled_at, u.registered_at) / 60) AS BIGINT) AS minutes_before
FROM enrollments e JOIN users u ON u.id = e.user_id
WHERE e.enrolled_at < u.registered_at
"""

LATE_LOADED_REGISTRATIONS_SQL = """
WITH d AS (
  SELECT CAST(registered_at AS DATE) AS date,
         CAST(loaded_at AS DATE) - CAST(registered_at AS DATE) AS delay
  FROM users WHERE registered_at IS NOT NULL
)
SELECT date, CAST(count(*) AS BIGINT) AS late_users, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d WHERE delay > 1 GROUP BY date
"""

OVERNIGHT_GUARD_BLOCKS_SQL = """
SELECT CAST(e.enrolled_at AS DATE) AS date, CAST(count(DISTINCT e.id) AS BIGINT) AS blocking_enrollments
FROM enrollments e JOIN users u ON u.id = e.user_id
WHERE CAST(e.enrolled_at AS DATE) = CAST(u.registered_at AS DATE) + 1
  AND NOT EXISTS (SELECT 1 FROM users r WHERE CAST(r.registered_at AS DATE) = CAST(e.enrolled_at AS DATE))
GROUP BY 1
"""

VALIDATE_INCOMING_FEED_SQL = """
SELECT DISTINCT 'incoming_users' AS table_name, batch_day, id,
       CASE WHEN registered_at IS NULL THEN 'missing_time' ELSE 'future_time' END AS reason
FROM incoming_users
WHERE registered_at IS NULL OR registered_at >= batch_day + INTERVAL 1 DAY
UNION ALL
SELECT DISTINCT 'incoming_enrollments', batch_day, id,
       CASE WHEN user_id IS NULL THEN 'missing_user'
            WHEN enrolled_at IS NULL THEN 'missing_time' ELSE 'future_time' END
FROM incoming_enrollments
WHERE user_id IS NULL OR enrolled_at IS NULL OR enrolled_at >= batch_day + INTERVAL 1 DAY
"""
