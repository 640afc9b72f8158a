"""Payments mart and the revenue reports built on paid enrollments.

A payment is an enrollment whose status is exactly ``'paid'``.  Revenue is
the course's current list price once per payment; a course with no row or a
NULL price adds 0.00 but the payment still counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bimarts.functions import day_of, month_start, status_filter, week_start
from bimarts.operators.registration import with_source_name

PAID = "paid"


def distinct_enrollments(enrollments: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per enrollment id (repeated rows of an id are identical copies)."""
    cols = columns or [c for c in enrollments.columns if c != "loaded_at"]
    if "id" not in cols:
        cols = ["id", *cols]
    return enrollments.select(*cols).dropDuplicates(["id"])


def paid_enrollments(enrollments: DataFrame) -> DataFrame:
    """Distinct paid enrollments: id, user_id, course_id, enrolled_at.

    The status filter runs before the de-duplication so that only paid rows
    are shuffled on id.
    """
    return distinct_enrollments(
        enrollments.where(status_filter("payment_status", PAID)),
        ["id", "user_id", "course_id", "enrolled_at"],
    )


def with_price(payments: DataFrame, courses: DataFrame) -> DataFrame:
    """Add ``price``: the course's list price, 0.00 when unknown."""
    prices = courses.select(F.col("id").alias("_cid"), F.col("price"))
    return payments.join(prices, payments["course_id"] == prices["_cid"], "left").select(
        *payments.columns, F.coalesce(F.col("price"), F.lit(0).cast("decimal(12,2)")).alias("price")
    )


def calendar_days(calendar: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Calendar days, optionally cut to ``[first, last]``."""
    days = calendar.select(F.col("calendar_date"))
    if first is not None:
        days = days.where(F.col("calendar_date") >= F.lit(first))
    if last is not None:
        days = days.where(F.col("calendar_date") <= F.lit(last))
    return days


def payments_daily(
    enrollments: DataFrame,
    courses: DataFrame,
    calendar: DataFrame,
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> DataFrame:
    """Payments and revenue per calendar day and course, with empty days filled.

    Payments are aggregated per (day, course) first, so the fact table is
    reduced before it meets the calendar.  A calendar day without payments
    yields one row ``(date, NULL, 0, 0.00)``; payments on days missing from
    the calendar or with NULL time appear nowhere.  ``first`` and ``last``
    restrict the calendar (and the scanned enrollment times) to a day range.
    """
    # The range comes before the de-duplication, so that the scan skips all other days.
    if first is not None:
        enrollments = enrollments.where(F.col("enrolled_at") >= F.lit(first).cast("timestamp_ntz"))
    if last is not None:
        enrollments = enrollments.where(F.col("enrolled_at") < F.date_add(F.lit(last), 1).cast("timestamp_ntz"))
    daily = (
        with_price(paid_enrollments(enrollments), courses)
        .groupBy(day_of("enrolled_at").alias("day"), F.col("course_id"))
        .agg(F.count(F.lit(1)).alias("successful_payments"), F.sum("price").alias("revenue"))
    )
    days = calendar_days(calendar, first, last)
    joined = days.join(daily, days["calendar_date"] == daily["day"], "left")
    return joined.select(
        F.col("calendar_date").alias("date"),
        F.col("course_id"),
        F.coalesce(F.col("successful_payments"), F.lit(0)).cast("bigint").alias("successful_payments"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
    )


def payments_drift(mart: DataFrame, truth: DataFrame) -> DataFrame:
    """Cells (day and course) whose payments or revenue differ between a loaded mart and a full computation.

    Both are payments marts, one row per cell, so they are compared by one
    aggregate over their union; a cell that one of them lacks counts as zero.
    """
    zero = F.lit(0)
    stacked = mart.withColumn("_true", F.lit(False)).unionByName(truth.withColumn("_true", F.lit(True)))

    def side(column: str, true: bool, kind: str):
        return F.sum(F.when(F.col("_true") == F.lit(true), F.col(column)).otherwise(zero)).cast(kind)

    cells = stacked.groupBy("date", "course_id").agg(
        side("successful_payments", False, "bigint").alias("mart_payments"),
        side("successful_payments", True, "bigint").alias("true_payments"),
        side("revenue", False, "decimal(22,2)").alias("mart_revenue"),
        side("revenue", True, "decimal(22,2)").alias("true_revenue"),
    )
    return cells.where((F.col("mart_payments") != F.col("true_payments")) | (F.col("mart_revenue") != F.col("true_revenue")))


def revenue_monthly_by_course(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Payments and revenue per month of payment and course (NULL course included)."""
    paid = paid_enrollments(enrollments).where(F.col("enrolled_at").isNotNull())
    return (
        with_price(paid, courses)
        .groupBy(month_start("enrolled_at").alias("month"), F.col("course_id"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("price").cast("decimal(22,2)").alias("revenue"),
        )
    )


def revenue_restatements(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """How each month's payments and revenue grew as payments landed, by the month in which they became known.

    A payment that landed before its own month counts from that month on.  The
    running totals go over one row per pair of months.
    """
    paid = distinct_enrollments(
        enrollments.where(status_filter("payment_status", PAID) & F.col("enrolled_at").isNotNull()),
        ["id", "course_id", "enrolled_at", "loaded_at"],
    )
    month = month_start("enrolled_at")
    known = (
        with_price(paid, courses)
        .groupBy(month.alias("month"), F.greatest(month, month_start("loaded_at")).alias("known_month"))
        .agg(F.count(F.lit(1)).alias("added_payments"), F.sum("price").cast("decimal(22,2)").alias("added_revenue"))
    )
    so_far = Window.partitionBy("month").orderBy("known_month")
    return known.select(
        "*",
        F.sum("added_payments").over(so_far).alias("payments"),
        F.sum("added_revenue").over(so_far).cast("decimal(22,2)").alias("revenue"),
    )


def revenue_by_source(enrollments: DataFrame, users: DataFrame, sources: DataFrame, courses: DataFrame) -> DataFrame:
    """Paying users, payments and revenue per source name of the paying user.

    Payments are first reduced to (user, count, revenue) per user, which
    collapses a user with very many payments to one row per task before the
    join with users.  Unknown users or sources fall under NULL.
    """
    per_user = (
        with_price(paid_enrollments(enrollments), courses)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("price").alias("revenue"))
    )
    named = with_source_name(users.select("id", "source_id"), sources).select(
        F.col("id").alias("_uid"), "source"
    )
    joined = per_user.join(named, per_user["user_id"] == named["_uid"], "left")
    return joined.groupBy("source").agg(
        F.count("user_id").alias("payers"),
        F.sum("payments").cast("bigint").alias("payments"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    )


def daily_revenue_running_total(payments_mart: DataFrame) -> DataFrame:
    """Per calendar day: payments, revenue and the revenue running total.

    The input is the payments mart (one row per day and course), so the
    ordered window runs over one row per calendar day, not over facts.
    """
    per_day = payments_mart.groupBy("date").agg(
        F.sum("successful_payments").cast("bigint").alias("payments"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    )
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        "date", "payments", "revenue", F.sum("revenue").over(running).cast("decimal(22,2)").alias("running_revenue")
    )


def top_courses_by_month(monthly: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` highest-revenue courses of each month (a top-k report)."""
    ranking = Window.partitionBy("month").orderBy(
        F.col("revenue").desc(), F.col("payments").desc(), F.col("course_id").asc()
    )
    return (
        monthly.where(F.col("course_id").isNotNull())
        .withColumn("rank", F.row_number().over(ranking))
        .where(F.col("rank") <= top)
        .select("month", F.col("rank").cast("int"), "course_id", "payments", "revenue")
    )


def weekly_active_payers(enrollments: DataFrame) -> DataFrame:
    """Distinct paying users and payments per Monday-starting week."""
    paid = paid_enrollments(enrollments).where(F.col("enrolled_at").isNotNull() & F.col("user_id").isNotNull())
    return paid.groupBy(week_start("enrolled_at").alias("week_start")).agg(
        F.count_distinct("user_id").alias("payers"), F.count(F.lit(1)).alias("payments")
    )


def unpriced_paid_enrollments(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Paid enrollments per course that has no row or a NULL price (0.00 is a price)."""
    paid = paid_enrollments(enrollments)
    prices = courses.select(F.col("id").alias("_cid"), F.col("price"))
    joined = paid.join(prices, paid["course_id"] == prices["_cid"], "left")
    return (
        joined.where(F.col("price").isNull())
        .groupBy("course_id")
        .agg(F.count(F.lit(1)).alias("payments"), F.count_distinct("user_id").alias("payers"))
    )


REVENUE_RESTATEMENTS_SQL = """
WITH paid AS (
  SELECT DISTINCT e.id, CAST(date_trunc('month', enrolled_at) AS DATE) AS month,
         CAST(date_trunc('month', greatest(loaded_at, enrolled_at)) AS DATE) AS known_month, coalesce(price, 0) AS price
  FROM enrollments e LEFT JOIN courses c ON c.id = e.course_id WHERE payment_status = 'paid' AND enrolled_at IS NOT NULL
),
steps AS (SELECT DISTINCT month, known_month FROM paid)
SELECT s.month, s.known_month, count(*) FILTER (WHERE p.known_month = s.known_month) AS added_payments,
       CAST(sum(price) FILTER (WHERE p.known_month = s.known_month) AS DECIMAL(22,2)) AS added_revenue,
       count(*) AS payments, CAST(sum(price) AS DECIMAL(22,2)) AS revenue
FROM steps s JOIN paid p ON p.month = s.month AND p.known_month <= s.known_month GROUP BY ALL
"""

_PAID_SQL = """
  SELECT DISTINCT id, user_id, course_id, enrolled_at FROM enrollments WHERE payment_status = 'paid'
"""

PAYMENTS_DAILY_SQL = f"""
WITH paid AS ({_PAID_SQL}),
priced AS (
  SELECT CAST(p.enrolled_at AS DATE) AS day, p.course_id, coalesce(c.price, 0) AS price
  FROM paid p LEFT JOIN courses c ON c.id = p.course_id
),
daily AS (
  SELECT day, course_id, count(*) AS n, sum(price) AS revenue FROM priced GROUP BY day, course_id
)
SELECT k.calendar_date AS date, d.course_id,
       CAST(coalesce(d.n, 0) AS BIGINT) AS successful_payments,
       CAST(coalesce(d.revenue, 0) AS DECIMAL(22,2)) AS revenue
FROM calendar k LEFT JOIN daily d ON d.day = k.calendar_date
"""

REVENUE_MONTHLY_BY_COURSE_SQL = f"""
WITH paid AS ({_PAID_SQL})
SELECT CAST(date_trunc('month', p.enrolled_at) AS DATE) AS month, p.course_id,
       CAST(count(*) AS BIGINT) AS payments,
       CAST(sum(coalesce(c.price, 0)) AS DECIMAL(22,2)) AS revenue
FROM paid p LEFT JOIN courses c ON c.id = p.course_id
WHERE p.enrolled_at IS NOT NULL
GROUP BY ALL
"""

REVENUE_BY_SOURCE_SQL = f"""
WITH paid AS ({_PAID_SQL})
SELECT s.source, CAST(count(DISTINCT p.user_id) AS BIGINT) AS payers,
       CAST(count(*) AS BIGINT) AS payments,
       CAST(sum(coalesce(c.price, 0)) AS DECIMAL(22,2)) AS revenue
FROM paid p
LEFT JOIN courses c ON c.id = p.course_id
LEFT JOIN users u ON u.id = p.user_id
LEFT JOIN sources s ON s.id = u.source_id
GROUP BY s.source
"""

DAILY_REVENUE_RUNNING_TOTAL_SQL = f"""
WITH mart AS ({PAYMENTS_DAILY_SQL}),
per_day AS (
  SELECT date, CAST(sum(successful_payments) AS BIGINT) AS payments,
         CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue
  FROM mart GROUP BY date
)
SELECT date, payments, revenue,
       CAST(sum(revenue) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2))
         AS running_revenue
FROM per_day
"""

TOP_COURSES_BY_MONTH_SQL = f"""
WITH monthly AS ({REVENUE_MONTHLY_BY_COURSE_SQL}),
ranked AS (
  SELECT month, course_id, payments, revenue,
         row_number() OVER (PARTITION BY month ORDER BY revenue DESC, payments DESC, course_id ASC) AS rank
  FROM monthly WHERE course_id IS NOT NULL
)
SELECT month, CAST(rank AS INTEGER) AS rank, course_id, payments, revenue FROM ranked WHERE rank <= 3
"""

WEEKLY_ACTIVE_PAYERS_SQL = f"""
WITH paid AS ({_PAID_SQL})
SELECT CAST(date_trunc('week', enrolled_at) AS DATE) AS week_start,
       CAST(count(DISTINCT user_id) AS BIGINT) AS payers,
       CAST(count(DISTINCT id) AS BIGINT) AS payments
FROM paid WHERE enrolled_at IS NOT NULL AND user_id IS NOT NULL
GROUP BY ALL
"""

UNPRICED_PAID_ENROLLMENTS_SQL = f"""
WITH paid AS ({_PAID_SQL})
SELECT p.course_id, CAST(count(DISTINCT p.id) AS BIGINT) AS payments,
       CAST(count(DISTINCT p.user_id) AS BIGINT) AS payers
FROM paid p LEFT JOIN courses c ON c.id = p.course_id
WHERE c.price IS NULL
GROUP BY p.course_id
"""
