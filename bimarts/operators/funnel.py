"""Conversion funnel: registered, trial, trial-and-paid and paid users.

Per-user stage flags are computed once with a single aggregate on
``user_id`` (map-side partial aggregation collapses a user with millions of
enrollments to one row per task), then joined one-to-one with users.  The
four counts use ``count_if`` on flags instead of four distinct counts, so no
``Expand`` multiplies the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bimarts.functions import OVERALL_LABEL, exact_rate, month_start, status_is
from bimarts.operators.registration import with_source_name

TRIAL = "free_trial"
PAID = "paid"

# Funnel steps in order: number and name.
STEPS = [(1, "registration"), (2, "free_trial"), (3, "free_trial_to_paid"), (4, "paid")]

COUNT_COLUMNS = ["registered", "trial", "trial_and_paid", "paid"]


def funnel_user_stages(enrollments: DataFrame) -> DataFrame:
    """Per enrolling user: ever had a trial, ever paid, or both (order and course ignored)."""
    return (
        enrollments.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.bool_or(status_is("payment_status", TRIAL)).alias("had_trial"),
            F.bool_or(status_is("payment_status", PAID)).alias("had_paid"),
        )
        .select("user_id", "had_trial", "had_paid", (F.col("had_trial") & F.col("had_paid")).alias("had_both"))
    )


def _users_with_stages(users: DataFrame, enrollments: DataFrame) -> DataFrame:
    stages = funnel_user_stages(enrollments)
    return users.join(stages, users["id"] == stages["user_id"], "left")


def _stage_counts() -> list:
    return [
        F.count(F.lit(1)).alias("registered"),
        F.count_if(F.coalesce(F.col("had_trial"), F.lit(False))).alias("trial"),
        F.count_if(F.coalesce(F.col("had_both"), F.lit(False))).alias("trial_and_paid"),
        F.count_if(F.coalesce(F.col("had_paid"), F.lit(False))).alias("paid"),
    ]


def funnel_counts_by(users: DataFrame, enrollments: DataFrame, key: str) -> DataFrame:
    """The four counts per value of a users column (NULL is one group)."""
    return _users_with_stages(users, enrollments).groupBy(key).agg(*_stage_counts())


def funnel_counts_by_source(users: DataFrame, enrollments: DataFrame, sources: DataFrame) -> DataFrame:
    """The four counts per exact source name; unknown sources form the NULL group."""
    named = with_source_name(users.select("id", "source_id"), sources)
    return funnel_counts_by(named, enrollments, "source")


def funnel_counts_overall(users: DataFrame, enrollments: DataFrame, label: str = OVERALL_LABEL) -> DataFrame:
    """The four counts over everyone, always exactly one row.

    Registered counts users; the stage counts take every enrolling user id,
    stored or not.  Both sides are folded into one global aggregate over a
    union, which returns a row even on empty input.
    """
    stages = funnel_user_stages(enrollments)
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    parts = users.select(one.alias("r"), zero.alias("t"), zero.alias("b"), zero.alias("p")).unionByName(
        stages.select(
            zero.alias("r"),
            F.col("had_trial").cast("bigint").alias("t"),
            F.col("had_both").cast("bigint").alias("b"),
            F.col("had_paid").cast("bigint").alias("p"),
        )
    )
    return parts.agg(
        *[F.coalesce(F.sum(c), zero).alias(name) for c, name in zip(["r", "t", "b", "p"], COUNT_COLUMNS)]
    ).select(F.lit(label).alias("source"), *COUNT_COLUMNS)


def funnel_steps(counts: DataFrame, key: str) -> DataFrame:
    """Four step rows with two rates for each row of counts.

    Step 4's previous-step rate is paid over registered (not over step 3).
    """
    r, t, b, p = (F.col(c) for c in COUNT_COLUMNS)
    null_rate = F.lit(None).cast("decimal(9,3)")
    one_rate = F.lit(1).cast("decimal(9,3)")
    rows = [
        (STEPS[0], r, null_rate, one_rate),
        (STEPS[1], t, exact_rate(t, r), exact_rate(t, r)),
        (STEPS[2], b, exact_rate(b, t), exact_rate(b, r)),
        (STEPS[3], p, exact_rate(p, r), exact_rate(p, r)),
    ]
    structs = [
        F.struct(
            F.lit(number).cast("int").alias("step_number"),
            F.lit(name).alias("funnel_step"),
            count.cast("bigint").alias("users_count"),
            prev.alias("cv_from_prev"),
            reg.alias("cv_from_reg"),
        )
        for (number, name), count, prev, reg in rows
    ]
    return counts.select(key, F.inline(F.array(*structs)))


def funnel_counts(users: DataFrame, enrollments: DataFrame, sources: DataFrame) -> DataFrame:
    """The four counts per source name and, where ``overall`` is true, over everyone."""
    by_source = funnel_counts_by_source(users, enrollments, sources).withColumn("overall", F.lit(False))
    return by_source.unionByName(funnel_counts_overall(users, enrollments).withColumn("overall", F.lit(True)))


def funnel(users: DataFrame, enrollments: DataFrame, sources: DataFrame) -> DataFrame:
    """The funnel per source name plus the overall row group."""
    return funnel_steps(funnel_counts(users, enrollments, sources), "source")


def funnel_by_city(users: DataFrame, enrollments: DataFrame) -> DataFrame:
    """The funnel per city of stored users, without an overall row."""
    return funnel_steps(funnel_counts_by(users.select("id", "city_id"), enrollments, "city_id"), "city_id")


def funnel_by_registration_month(users: DataFrame, enrollments: DataFrame) -> DataFrame:
    """The four counts per registration month (NULL month for NULL registration time)."""
    monthly = users.select("id", month_start("registered_at").alias("month"))
    return funnel_counts_by(monthly, enrollments, "month")


def funnel_totals_cube(users: DataFrame, enrollments: DataFrame, sources: DataFrame) -> DataFrame:
    """The four counts for every choice of source, city and registration month, with all subtotals.

    Every user is in exactly one cell of source, city and month.  Users are
    counted into these cells first, and only the cells are added up to the
    other seven groupings.
    """
    origin = with_source_name(users.select("id", "source_id", "city_id", month_start("registered_at").alias("month")), sources)
    keys = ["source", "city_id", "month"]
    cells = _users_with_stages(origin, enrollments).groupBy(*keys).agg(*_stage_counts())
    chosen = [(F.grouping(key) == 0).alias(name) for key, name in zip(keys, ["by_source", "by_city", "by_month"])]
    totals = cells.cube(*keys).agg(*chosen, *[F.sum(c).alias(c) for c in COUNT_COLUMNS])
    return totals.select("by_source", "by_city", "by_month", *keys, *COUNT_COLUMNS)


def trial_then_paid_by_source(users: DataFrame, enrollments: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source name: order-blind trial-and-paid users and users who paid after a trial.

    A user paid after a trial exactly when the earliest trial time is before
    the latest payment time, so one aggregate per user decides it without
    pairing enrollments.
    """
    per_user = (
        enrollments.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.bool_or(status_is("payment_status", TRIAL)).alias("had_trial"),
            F.bool_or(status_is("payment_status", PAID)).alias("had_paid"),
            F.min(F.when(status_is("payment_status", TRIAL), F.col("enrolled_at"))).alias("first_trial"),
            F.max(F.when(status_is("payment_status", PAID), F.col("enrolled_at"))).alias("last_paid"),
        )
    )
    named = with_source_name(users.select("id", "source_id"), sources)
    joined = named.join(per_user, named["id"] == per_user["user_id"], "left")
    return joined.groupBy("source").agg(
        F.count_if(F.coalesce(F.col("had_trial") & F.col("had_paid"), F.lit(False))).alias("trial_and_paid"),
        F.count_if(F.coalesce(F.col("first_trial") < F.col("last_paid"), F.lit(False))).alias("trial_then_paid"),
    )


def user_conversion_rates(enrollments: DataFrame) -> DataFrame:
    """Per user: paid enrollments, all enrollments and their exact three-place rate."""
    paid = status_is("payment_status", PAID).alias("paid")
    distinct = enrollments.where(F.col("user_id").isNotNull()).select("id", "user_id", paid).distinct()
    per_user = distinct.groupBy("user_id").agg(
        F.count_if("paid").alias("paid_enrollments"),
        F.count(F.lit(1)).alias("enrollments"),
    )
    return per_user.select(
        "user_id", "paid_enrollments", "enrollments", exact_rate("paid_enrollments", "enrollments").alias("rate")
    )


def _rate_sql(n: str, d: str) -> str:
    # Integer arithmetic for an exact half-up rate at three places.
    return f"CAST(((2000 * ({n}) + ({d})) // (2 * NULLIF({d}, 0))) / 1000.0 AS DECIMAL(9,3))"


_STAGES_SQL = """
  SELECT user_id,
         coalesce(bool_or(payment_status = 'free_trial'), false) AS had_trial,
         coalesce(bool_or(payment_status = 'paid'), false) AS had_paid
  FROM enrollments WHERE user_id IS NOT NULL GROUP BY user_id
"""

FUNNEL_USER_STAGES_SQL = f"""
SELECT user_id, had_trial, had_paid, had_trial AND had_paid AS had_both FROM ({_STAGES_SQL})
"""

def _counts_sql(group: str, joins: str = "") -> str:
    return f"""
SELECT {group}, count(*) AS registered, count(*) FILTER (WHERE had_trial) AS trial,
       count(*) FILTER (WHERE had_both) AS trial_and_paid, count(*) FILTER (WHERE had_paid) AS paid
FROM users LEFT JOIN ({FUNNEL_USER_STAGES_SQL}) stages ON stages.user_id = users.id {joins}
GROUP BY ALL
"""


FUNNEL_COUNTS_BY_SOURCE_SQL = _counts_sql("source", "LEFT JOIN sources ON sources.id = users.source_id")

FUNNEL_COUNTS_OVERALL_SQL = f"""
SELECT 'общая' AS source, (SELECT count(*) FROM users) AS registered, count(*) FILTER (WHERE had_trial) AS trial,
       count(*) FILTER (WHERE had_both) AS trial_and_paid, count(*) FILTER (WHERE had_paid) AS paid
FROM ({FUNNEL_USER_STAGES_SQL})
"""

# One list entry per step: its name, its users, and the users that the rate from the step before divides by.
_STEPS_SQL = f"""
SELECT source, step_number, steps[step_number].name AS funnel_step, steps[step_number].reached AS users_count,
       CASE WHEN step_number > 1 THEN {_rate_sql('steps[step_number].reached', 'steps[step_number].base')} END AS cv_from_prev,
       CASE WHEN step_number > 1 THEN {_rate_sql('steps[step_number].reached', 'registered')} ELSE 1 END AS cv_from_reg
FROM (
  SELECT *, [{{name: 'registration', reached: registered, base: 0}}, {{name: 'free_trial', reached: trial, base: registered}},
             {{name: 'free_trial_to_paid', reached: trial_and_paid, base: trial}},
             {{name: 'paid', reached: paid, base: registered}}] AS steps
  FROM counts
) CROSS JOIN (SELECT unnest([1, 2, 3, 4]) AS step_number)
"""

FUNNEL_SQL = f"""
WITH counts AS (
  {FUNNEL_COUNTS_BY_SOURCE_SQL}
  UNION ALL
  {FUNNEL_COUNTS_OVERALL_SQL}
)
SELECT source, CAST(step_number AS INTEGER) AS step_number, funnel_step, CAST(users_count AS BIGINT) AS users_count,
       cv_from_prev, cv_from_reg
FROM ({_STEPS_SQL})
"""

FUNNEL_BY_CITY_SQL = f"""
WITH counts AS ({_counts_sql("city_id AS source")})
SELECT source AS city_id, CAST(step_number AS INTEGER) AS step_number, funnel_step,
       CAST(users_count AS BIGINT) AS users_count, cv_from_prev, cv_from_reg
FROM ({_STEPS_SQL})
"""

FUNNEL_BY_REGISTRATION_MONTH_SQL = f"""
WITH st AS ({FUNNEL_USER_STAGES_SQL})
SELECT CAST(date_trunc('month', u.registered_at) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS registered,
       CAST(count(*) FILTER (WHERE st.had_trial) AS BIGINT) AS trial,
       CAST(count(*) FILTER (WHERE st.had_both) AS BIGINT) AS trial_and_paid,
       CAST(count(*) FILTER (WHERE st.had_paid) AS BIGINT) AS paid
FROM users u LEFT JOIN st ON st.user_id = u.id
GROUP BY 1
"""

FUNNEL_TOTALS_CUBE_SQL = f"""
SELECT grouping(source) = 0 AS by_source, grouping(city_id) = 0 AS by_city, grouping(month) = 0 AS by_month,
       source, city_id, month, count(*) AS registered, count(*) FILTER (WHERE had_trial) AS trial,
       count(*) FILTER (WHERE had_both) AS trial_and_paid, count(*) FILTER (WHERE had_paid) AS paid
FROM (SELECT *, CAST(date_trunc('month', registered_at) AS DATE) AS month FROM users) u
LEFT JOIN ({FUNNEL_USER_STAGES_SQL}) stages ON stages.user_id = u.id LEFT JOIN sources ON sources.id = u.source_id
GROUP BY CUBE (source, city_id, month)
"""

TRIAL_THEN_PAID_BY_SOURCE_SQL = """
WITH trial AS (SELECT DISTINCT user_id FROM enrollments WHERE payment_status = 'free_trial'),
paid AS (SELECT DISTINCT user_id FROM enrollments WHERE payment_status = 'paid'),
ordered AS (
  SELECT DISTINCT t.user_id FROM enrollments t JOIN enrollments p ON p.user_id = t.user_id
  WHERE t.payment_status = 'free_trial' AND p.payment_status = 'paid' AND t.enrolled_at < p.enrolled_at
)
SELECT s.source,
       CAST(count(*) FILTER (WHERE t.user_id IS NOT NULL AND p.user_id IS NOT NULL) AS BIGINT) AS trial_and_paid,
       CAST(count(*) FILTER (WHERE o.user_id IS NOT NULL) AS BIGINT) AS trial_then_paid
FROM users u
LEFT JOIN sources s ON s.id = u.source_id
LEFT JOIN trial t ON t.user_id = u.id
LEFT JOIN paid p ON p.user_id = u.id
LEFT JOIN ordered o ON o.user_id = u.id
GROUP BY s.source
"""

USER_CONVERSION_RATES_SQL = f"""
WITH d AS (SELECT DISTINCT id, user_id, payment_status FROM enrollments WHERE user_id IS NOT NULL),
c AS (
  SELECT user_id, CAST(count(*) FILTER (WHERE payment_status = 'paid') AS BIGINT) AS paid_enrollments,
         CAST(count(*) AS BIGINT) AS enrollments
  FROM d GROUP BY user_id
)
SELECT user_id, paid_enrollments, enrollments, {_rate_sql('paid_enrollments', 'enrollments')} AS rate FROM c
"""
