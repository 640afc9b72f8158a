"""Reports on paying users: time to first payment, course mix, repeat purchases and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bimarts.functions import age_group, day_of, exact_rate, minutes_between, month_start, status_filter, status_is, week_start
from bimarts.operators.payments import paid_enrollments
from bimarts.operators.registration import with_source_name
from bimarts.operators.skew import salted_join

# Relative standard error of the distinct-count sketch: 1%, so the 5%
# tolerance of the dashboards is five standard errors.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def time_to_first_payment(users: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Per paying user: registration, first payment at or after it, and whole minutes between.

    Payments before registration are ignored, so the earliest payment of a
    user depends on the registration time and the join is per payment.  A
    user with a large share of payments is spread over salted tasks, and the
    minimum is partially aggregated before the shuffle on user.
    """
    # A minimum ignores repeated rows, so they need not be removed.
    paid = enrollments.where(status_filter("payment_status", "paid") & F.col("enrolled_at").isNotNull()).select(
        "id", "user_id", "enrolled_at"
    )
    regs = users.where(F.col("registered_at").isNotNull()).select(F.col("id").alias("_uid"), "registered_at")
    joined = salted_join(paid, regs, "user_id", "_uid", "inner").where(
        F.col("enrolled_at") >= F.col("registered_at")
    )
    first = joined.groupBy("user_id", "registered_at").agg(F.min("enrolled_at").alias("first_paid_at"))
    return first.select(
        "user_id",
        "registered_at",
        "first_paid_at",
        minutes_between("registered_at", "first_paid_at").alias("minutes_to_pay"),
    )


def _latency_with_source(users: DataFrame, enrollments: DataFrame, sources: DataFrame) -> DataFrame:
    latency = time_to_first_payment(users, enrollments)
    named = with_source_name(users.select("id", "source_id"), sources).select(F.col("id").alias("_uid"), "source")
    return latency.join(named, latency["user_id"] == named["_uid"], "left")


def payment_latency_by_source(users: DataFrame, enrollments: DataFrame, sources: DataFrame) -> DataFrame:
    """Payers and the exact lower median of minutes to first payment per source name.

    ``percentile_disc(0.5)`` returns the smallest value whose cumulative
    share reaches one half, which is the lower median.  Its buffer is a
    value-to-count map that is merged partially, so a hot source does not
    gather its raw rows in one task.
    """
    return (
        _latency_with_source(users, enrollments, sources)
        .groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("payers"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY minutes_to_pay)").cast("bigint").alias(
                "median_minutes"
            ),
        )
    )


def approx_payment_latency_quantiles(users: DataFrame, enrollments: DataFrame, sources: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of minutes to first payment per source name."""
    q = F.percentile_approx("minutes_to_pay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        _latency_with_source(users, enrollments, sources)
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("payers"), q.alias("_q"))
        .select(
            "source",
            "payers",
            F.col("_q")[0].cast("bigint").alias("p50_minutes"),
            F.col("_q")[1].cast("bigint").alias("p90_minutes"),
            F.col("_q")[2].cast("bigint").alias("p99_minutes"),
        )
    )


def course_mix_by_age_group(users: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Enrolled users and paid enrollments per age band and course.

    Enrollments are reduced to (user, course, paid count) before the join,
    so each user meets the users table once per course and task.
    """
    per_user_course = (
        enrollments.where(F.col("user_id").isNotNull())
        .select("id", "user_id", "course_id", status_is("payment_status", "paid").alias("is_paid"))
        .distinct()
        .groupBy("user_id", "course_id")
        .agg(F.count_if("is_paid").alias("paid"))
    )
    bands = users.select(F.col("id").alias("_uid"), age_group("age").alias("age_group"))
    joined = per_user_course.join(bands, per_user_course["user_id"] == bands["_uid"], "inner")
    return joined.groupBy("age_group", "course_id").agg(
        F.count(F.lit(1)).alias("enrolled_users"), F.sum("paid").cast("bigint").alias("paid_enrollments")
    )


def repeat_course_purchases(enrollments: DataFrame) -> DataFrame:
    """(user, course) pairs paid for more than once, with first and last payment times."""
    paid = paid_enrollments(enrollments).where(F.col("user_id").isNotNull() & F.col("course_id").isNotNull())
    return (
        paid.groupBy("user_id", "course_id")
        .agg(
            F.count(F.lit(1)).alias("paid_count"),
            F.min("enrolled_at").alias("first_paid_at"),
            F.max("enrolled_at").alias("last_paid_at"),
        )
        .where(F.col("paid_count") > 1)
    )


def payer_growth_monthly(enrollments: DataFrame) -> DataFrame:
    """Per month: paying users, and how many are new, retained, reactivated or lapsed since the month before.

    Payments are reduced to distinct (user, month) pairs first, so each user's
    window holds one row per month at most.
    """
    paid = enrollments.where(status_filter("payment_status", "paid") & F.col("user_id").isNotNull() & F.col("enrolled_at").isNotNull())
    active = paid.select("user_id", month_start("enrolled_at").alias("month")).distinct()
    before = F.lag("month").over(Window.partitionBy("user_id").orderBy("month"))
    kinds = active.select("month", before.alias("before")).groupBy("month").agg(
        F.count(F.lit(1)).alias("payers"),
        F.count_if(F.col("before").isNull()).alias("new_payers"),
        F.count_if(F.col("before") == F.add_months("month", -1)).alias("retained"),
    )
    span = kinds.agg(F.min("month").alias("low"), F.max("month").alias("high")).where(F.col("low").isNotNull())
    months = span.select(F.explode(F.expr("sequence(low, high, interval 1 month)")).alias("month"))
    filled = months.join(kinds, "month", "left").na.fill(0)
    # One row per month is left, so a single ordered window is small.
    last = F.lag("payers", 1, 0).over(Window.orderBy("month"))
    return filled.select(
        "month",
        "payers",
        "new_payers",
        "retained",
        (F.col("payers") - F.col("new_payers") - F.col("retained")).alias("reactivated"),
        (last - F.col("retained")).alias("lapsed"),
    )


def next_course_paths(enrollments: DataFrame) -> DataFrame:
    """How often a purchase of one course is followed by a purchase of another, or by none (NULL), by the same user.

    Purchases are put in order within each user's day, and the days are then
    linked through their first and last course.  A user with a large share of
    all purchases is thereby spread over as many groups as there are days.
    """
    usable = F.col("user_id").isNotNull() & F.col("course_id").isNotNull() & F.col("enrolled_at").isNotNull()
    paid = paid_enrollments(enrollments.where(usable)).withColumn("day", day_of("enrolled_at"))
    in_day = Window.partitionBy("user_id", "day").orderBy("enrolled_at", "id")
    within = paid.select(
        "user_id", F.col("course_id").alias("from_course_id"), F.lead("course_id").over(in_day).alias("to_course_id")
    ).where(F.col("to_course_id").isNotNull())
    place = F.struct("enrolled_at", "id")
    days = paid.groupBy("user_id", "day").agg(
        F.min_by("course_id", place).alias("first"), F.max_by("course_id", place).alias("from_course_id")
    )
    across = days.select(
        "user_id", "from_course_id", F.lead("first").over(Window.partitionBy("user_id").orderBy("day")).alias("to_course_id")
    )
    paths = within.unionByName(across).groupBy("from_course_id", "to_course_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    counted = paths.groupBy("from_course_id", "to_course_id").agg(
        F.sum("n").alias("purchases"), F.count(F.lit(1)).alias("users")
    )
    whole = F.sum("purchases").over(Window.partitionBy("from_course_id"))
    return counted.select("from_course_id", "to_course_id", "purchases", "users", exact_rate("purchases", whole).alias("share"))


def approx_distinct_payers_by_source(users: DataFrame, enrollments: DataFrame, sources: DataFrame) -> DataFrame:
    """Distinct paying users per source name.

    The join needs distinct user ids anyway, so counting them is exact and
    costs less than a sketch.  Payments without a user keep their group,
    where they add no payer.
    """
    payers = enrollments.where(status_filter("payment_status", "paid")).select("user_id").distinct()
    named = with_source_name(users.select("id", "source_id"), sources).select(F.col("id").alias("_uid"), "source")
    joined = payers.join(named, payers["user_id"] == named["_uid"], "left")
    return joined.groupBy("source").agg(
        F.count("user_id").cast("double").alias("est_payers")
    )


def approx_weekly_active_payers(enrollments: DataFrame) -> DataFrame:
    """Estimated distinct paying users per Monday-starting week (sketch, no de-duplication shuffle)."""
    paid = enrollments.where(
        status_filter("payment_status", "paid") & F.col("enrolled_at").isNotNull() & F.col("user_id").isNotNull()
    )
    return paid.groupBy(week_start("enrolled_at").alias("week_start")).agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("est_payers")
    )


_FIRST_PAYMENT_SQL = """
SELECT u.id AS user_id, u.registered_at, min(e.enrolled_at) AS first_paid_at
FROM users u JOIN enrollments e ON e.user_id = u.id
WHERE e.payment_status = 'paid' AND e.enrolled_at >= u.registered_at
GROUP BY u.id, u.registered_at
"""

TIME_TO_FIRST_PAYMENT_SQL = f"""
SELECT user_id, registered_at, first_paid_at,
       CAST(floor(date_diff('second', registered_at, first_paid_at) / 60) AS BIGINT) AS minutes_to_pay
FROM ({_FIRST_PAYMENT_SQL})
"""

# Lower median by ranks: the value at position ceil(n / 2) in ascending order.
PAYMENT_LATENCY_BY_SOURCE_SQL = f"""
WITH t AS (
  SELECT s.source, f.minutes_to_pay
  FROM ({TIME_TO_FIRST_PAYMENT_SQL}) f
  JOIN users u ON u.id = f.user_id LEFT JOIN sources s ON s.id = u.source_id
),
r AS (
  SELECT source, minutes_to_pay,
         row_number() OVER (PARTITION BY source ORDER BY minutes_to_pay) AS pos,
         count(*) OVER (PARTITION BY source) AS n
  FROM t
)
SELECT source, CAST(max(n) AS BIGINT) AS payers,
       CAST(max(minutes_to_pay) FILTER (WHERE pos = CAST(ceil(n / 2.0) AS BIGINT)) AS BIGINT) AS median_minutes
FROM r GROUP BY source
"""

COURSE_MIX_BY_AGE_GROUP_SQL = """
WITH e AS (SELECT DISTINCT id, user_id, course_id, payment_status FROM enrollments),
j AS (
  SELECT CASE WHEN u.age IS NULL THEN 'Unknown' WHEN u.age < 18 THEN '<18' WHEN u.age <= 24 THEN '18-24'
              WHEN u.age <= 34 THEN '25-34' WHEN u.age <= 44 THEN '35-44' ELSE '45+' END AS age_group,
         e.course_id, e.user_id, e.id, e.payment_status
  FROM e JOIN users u ON u.id = e.user_id
)
SELECT age_group, course_id, CAST(count(DISTINCT user_id) AS BIGINT) AS enrolled_users,
       CAST(count(DISTINCT id) FILTER (WHERE payment_status = 'paid') AS BIGINT) AS paid_enrollments
FROM j GROUP BY ALL
"""

REPEAT_COURSE_PURCHASES_SQL = """
SELECT user_id, course_id, CAST(count(DISTINCT id) AS BIGINT) AS paid_count,
       min(enrolled_at) AS first_paid_at, max(enrolled_at) AS last_paid_at
FROM enrollments
WHERE payment_status = 'paid' AND user_id IS NOT NULL AND course_id IS NOT NULL
GROUP BY user_id, course_id HAVING count(DISTINCT id) > 1
"""

PAYER_GROWTH_MONTHLY_SQL = """
WITH active AS (
  SELECT user_id, CAST(date_trunc('month', enrolled_at) AS DATE) AS month FROM enrollments
  WHERE payment_status = 'paid' AND user_id IS NOT NULL AND enrolled_at IS NOT NULL GROUP BY ALL
),
users_of AS (SELECT month, list(user_id) AS own FROM active GROUP BY month),
months AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM active
),
sets AS (
  SELECT m.month, coalesce(n.own, []) AS now, coalesce(b.own, []) AS before,
         coalesce((SELECT list(DISTINCT user_id) FROM active a WHERE a.month < m.month), []) AS ever
  FROM months m LEFT JOIN users_of n ON n.month = m.month LEFT JOIN users_of b ON b.month = m.month - INTERVAL 1 MONTH
)
SELECT month, len(now) AS payers, len(now) - len(list_intersect(now, ever)) AS new_payers,
       len(list_intersect(now, before)) AS retained,
       len(list_intersect(now, ever)) - len(list_intersect(now, before)) AS reactivated,
       len(before) - len(list_intersect(now, before)) AS lapsed
FROM sets
"""

NEXT_COURSE_PATHS_SQL = """
WITH purchases AS (
  SELECT DISTINCT id, user_id, course_id, enrolled_at FROM enrollments
  WHERE payment_status = 'paid' AND user_id IS NOT NULL AND course_id IS NOT NULL AND enrolled_at IS NOT NULL
),
steps AS (
  SELECT user_id, course_id, lead(course_id) OVER (PARTITION BY user_id ORDER BY enrolled_at, id) AS next_id FROM purchases
)
SELECT course_id AS from_course_id, next_id AS to_course_id, count(*) AS purchases, count(DISTINCT user_id) AS users,
       CAST(((2000 * count(*) + sum(count(*)) OVER (PARTITION BY course_id)) // (2 * sum(count(*)) OVER (PARTITION BY course_id)))
            / 1000.0 AS DECIMAL(9,3)) AS share
FROM steps GROUP BY course_id, next_id
"""
