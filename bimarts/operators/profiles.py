"""What is known about each user: one wide profile row, and every version of the attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bimarts.functions import age_group, status_is
from bimarts.operators.loads import USER_VALUES
from bimarts.operators.payments import PAID, distinct_enrollments, with_price
from bimarts.operators.quality import valid_incoming_users
from bimarts.operators.registration import with_source_name
from bimarts.sources.tables import broadcast_if_small


def user_profiles(users: DataFrame, enrollments: DataFrame, courses: DataFrame, sources: DataFrame) -> DataFrame:
    """One row per user with origin, age band, trials, payments, revenue and first and last times.

    Enrollments are reduced to one row per user and course before they meet
    prices and users, so a user with very many of them stays small.  Users
    without enrollments have zero counts and revenue and NULL times.
    """
    flags = enrollments.where(F.col("user_id").isNotNull()).select(
        "id", "user_id", "course_id", "enrolled_at",
        status_is("payment_status", "free_trial").alias("trial"), status_is("payment_status", PAID).alias("paid"),
    )
    per_course = distinct_enrollments(flags, flags.columns).groupBy("user_id", "course_id").agg(
        F.count(F.lit(1)).alias("enrollments"),
        F.count_if("trial").alias("trials"),
        F.count_if("paid").alias("payments"),
        F.min(F.when(F.col("trial"), F.col("enrolled_at"))).alias("first_trial_at"),
        F.min(F.when(F.col("paid"), F.col("enrolled_at"))).alias("first_paid_at"),
        F.max("enrolled_at").alias("last_enrolled_at"),
    )
    counts = ["enrollments", "trials", "payments", "paid_courses", "revenue"]
    times = ["first_trial_at", "first_paid_at", "last_enrolled_at"]
    per_user = with_price(per_course, courses).groupBy("user_id").agg(
        *[F.sum(c).alias(c) for c in counts[:3]],
        F.count_if((F.col("payments") > 0) & F.col("course_id").isNotNull()).alias("paid_courses"),
        F.sum(F.col("payments").cast("decimal(18,0)") * F.col("price")).cast("decimal(22,2)").alias("revenue"),
        F.min("first_trial_at").alias("first_trial_at"),
        F.min("first_paid_at").alias("first_paid_at"),
        F.max("last_enrolled_at").alias("last_enrolled_at"),
    )
    origin = with_source_name(users, sources).select(
        F.col("id").alias("user_id"), "registered_at", "city_id", "source", age_group("age").alias("age_group")
    )
    return origin.join(per_user, "user_id", "left").select(
        *origin.columns, *[F.coalesce(c, F.lit(0).cast(per_user.schema[c].dataType)).alias(c) for c in counts], *times
    )


def user_history(users: DataFrame, incoming_users: DataFrame) -> DataFrame:
    """Every version of each user's attributes, with the days from which and until which it held.

    The stored row opens a stored user's history (``valid_from`` NULL); each
    valid delivery that changes an attribute starts a new version on its batch
    day.  The latest version has a NULL ``valid_to``.  Stored users that the
    feed never mentions keep their one version without being shuffled.
    """
    valid = valid_incoming_users(incoming_users)
    delivered = valid.select("id", F.col("batch_day").alias("valid_from"), *USER_VALUES).distinct()
    stored = users.select("id", F.lit(None).cast("date").alias("valid_from"), *USER_VALUES)
    keys = broadcast_if_small(delivered.select("id").distinct())

    by_day = Window.partitionBy("id").orderBy(F.col("valid_from").asc_nulls_first())
    values = F.struct(*USER_VALUES)
    changes = (
        stored.join(keys, "id", "left_semi")
        .unionByName(delivered)
        .withColumn("_changed", ~values.eqNullSafe(F.lag(values).over(by_day)))
        .where("_changed")
        .withColumn("version", F.row_number().over(by_day))
        .withColumn("valid_to", F.lead("valid_from").over(by_day))
    )
    columns = ["id", "version", "valid_from", "valid_to", *USER_VALUES]
    unchanged = stored.join(keys, "id", "left_anti").select(
        "*", F.lit(1).alias("version"), F.lit(None).cast("date").alias("valid_to")
    )
    return changes.select(columns).unionByName(unchanged.select(columns))


USER_PROFILES_SQL = """
WITH e AS (
  SELECT DISTINCT e.id, e.user_id, e.course_id, e.enrolled_at, e.payment_status, coalesce(c.price, 0) AS price
  FROM enrollments e LEFT JOIN courses c ON c.id = e.course_id
)
SELECT u.id AS user_id, any_value(u.registered_at) AS registered_at, any_value(u.city_id) AS city_id,
       any_value(s.source) AS source,
       any_value(CASE WHEN age IS NULL THEN 'Unknown' WHEN age < 18 THEN '<18' WHEN age < 25 THEN '18-24'
                      WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44' ELSE '45+' END) AS age_group,
       count(e.id) AS enrollments,
       count(e.id) FILTER (WHERE payment_status = 'free_trial') AS trials,
       count(e.id) FILTER (WHERE payment_status = 'paid') AS payments,
       count(DISTINCT e.course_id) FILTER (WHERE payment_status = 'paid') AS paid_courses,
       CAST(coalesce(sum(price) FILTER (WHERE payment_status = 'paid'), 0) AS DECIMAL(22,2)) AS revenue,
       min(enrolled_at) FILTER (WHERE payment_status = 'free_trial') AS first_trial_at,
       min(enrolled_at) FILTER (WHERE payment_status = 'paid') AS first_paid_at,
       max(enrolled_at) AS last_enrolled_at
FROM users u LEFT JOIN sources s ON s.id = u.source_id LEFT JOIN e ON e.user_id = u.id
GROUP BY u.id
"""

USER_HISTORY_SQL = """
WITH seen AS (
  SELECT id, CAST(NULL AS DATE) AS day, registered_at, age, city_id, source_id FROM users
  UNION
  SELECT id, batch_day, registered_at, age, city_id, source_id FROM incoming_users
  WHERE registered_at IS NOT NULL AND registered_at < batch_day + INTERVAL 1 DAY
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY day NULLS FIRST) AS n FROM seen),
starts AS (
  SELECT a.* FROM numbered a LEFT JOIN numbered b ON b.id = a.id AND b.n = a.n - 1
  WHERE b.id IS NULL OR a.registered_at IS DISTINCT FROM b.registered_at OR a.age IS DISTINCT FROM b.age
     OR a.city_id IS DISTINCT FROM b.city_id OR a.source_id IS DISTINCT FROM b.source_id
)
SELECT a.id, CAST(count(b.id) + 1 AS INTEGER) AS version, a.day AS valid_from,
       (SELECT min(c.day) FROM starts c WHERE c.id = a.id AND c.n > a.n) AS valid_to,
       a.registered_at, a.age, a.city_id, a.source_id
FROM starts a LEFT JOIN starts b ON b.id = a.id AND b.n < a.n
GROUP BY ALL
"""
