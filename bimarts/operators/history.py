"""Reports by what was true of a user at the time, whatever has been corrected since."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bimarts.functions import day_of, month_start, status_filter
from bimarts.operators import loads, profiles
from bimarts.operators.payments import PAID, with_price
from bimarts.operators.quality import valid_incoming_enrollments


def as_of_join(facts: DataFrame, history: DataFrame, key: str, day: str, values: list[str]) -> DataFrame:
    """``facts`` with the ``values`` of the version of their ``key`` that was valid on their ``day``.

    ``history`` has one row per ``key`` and version: ``valid_from`` (inclusive;
    NULL: always), ``valid_to`` (exclusive; NULL: no end).  A day before the first
    version takes the first.  Facts without a version keep NULL values.  Keys
    are matched by equality, so this is an ordinary shuffled join whose matches
    are narrowed to one by the dates.
    """
    since = F.when(F.col("version") > 1, F.col("valid_from")).alias("_since")
    versions = history.select(F.col(key).alias("_key"), since, F.col("valid_to").alias("_until"), *values)
    valid = (F.col("_since").isNull() | (F.col("_since") <= F.col(day))) & (F.col("_until").isNull() | (F.col("_until") > F.col(day)))
    return facts.join(versions, (F.col(day).isNotNull()) & (facts[key] == F.col("_key")) & valid, "left").drop("_key", "_since", "_until")


def merged_payments(enrollments: DataFrame, incoming_enrollments: DataFrame) -> DataFrame:
    """Dated paid enrollments after the feed's corrections.

    Only rows that are paid as stored can stay paid without a correction, so the others are left out before any shuffle.
    """
    latest = loads.latest_per_key(valid_incoming_enrollments(incoming_enrollments), "id", "batch_day", loads.ENROLLMENT_VALUES)
    is_payment = status_filter("payment_status", PAID) & F.col("enrolled_at").isNotNull()
    stored = enrollments.where(is_payment).select("id", *loads.ENROLLMENT_VALUES).dropDuplicates(["id"])
    return loads.upsert(stored, latest, ["id"]).where(is_payment)


def revenue_by_city_at_payment(
    users: DataFrame, incoming_users: DataFrame, enrollments: DataFrame, incoming_enrollments: DataFrame, courses: DataFrame
) -> DataFrame:
    """Payers, payments and revenue per month and the city in which the user lived on the day of the payment.

    Payments are counted per user, day and course before they meet the history,
    so that one user with very many of them stays small.
    """
    payments = merged_payments(enrollments, incoming_enrollments)
    daily = payments.groupBy(F.col("user_id").alias("id"), day_of("enrolled_at").alias("day"), "course_id").agg(
        F.count(F.lit(1)).alias("payments")
    )
    history = profiles.user_history(users, incoming_users)
    placed = as_of_join(with_price(daily, courses), history, "id", "day", ["city_id"])
    revenue = F.sum(F.col("payments").cast("decimal(10,0)") * F.col("price"))
    per_user = placed.groupBy(month_start("day").alias("month"), "city_id", "id").agg(
        F.sum("payments").alias("payments"), revenue.alias("revenue")
    )
    return per_user.groupBy("month", "city_id").agg(
        F.count("id").alias("payers"), F.sum("payments").alias("payments"), F.sum("revenue").cast("decimal(22,2)").alias("revenue")
    )


REVENUE_BY_CITY_AT_PAYMENT_SQL = f"""
WITH history AS ({profiles.USER_HISTORY_SQL}),
paid AS (
  SELECT e.id, e.user_id, CAST(e.enrolled_at AS DATE) AS day, coalesce(c.price, 0) AS price
  FROM ({loads.UPSERT_ENROLLMENTS_FROM_FEED_SQL}) e LEFT JOIN courses c ON c.id = e.course_id
  WHERE payment_status = 'paid' AND enrolled_at IS NOT NULL
),
placed AS (
  SELECT p.*, (SELECT arg_max(h.city_id IS NULL, h.version) FROM history h
               WHERE h.id = p.user_id AND (h.version = 1 OR h.valid_from <= p.day)) AS no_city,
         (SELECT max_by(coalesce(h.city_id, -1), h.version) FROM history h
          WHERE h.id = p.user_id AND (h.version = 1 OR h.valid_from <= p.day)) AS city
  FROM paid p
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, CASE WHEN NOT no_city THEN city END AS city_id,
       count(DISTINCT user_id) AS payers, count(*) AS payments, CAST(sum(price) AS DECIMAL(22,2)) AS revenue
FROM placed GROUP BY ALL
"""
