"""Registration mart: daily registrations by city, source id and age band."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bimarts.functions import age_group, day_of, week_start

REGISTRATION_KEYS = ["date", "city_id", "source_id", "age_group"]


def age_group_bands(users: DataFrame) -> DataFrame:
    """Every user with the age band used by the registration mart."""
    return users.select("id", "age", age_group("age").alias("age_group"))


def registration_daily(users: DataFrame) -> DataFrame:
    """Users per registration day, city, source id and age band.

    NULL day, city or source each form their own group; source ids are not
    looked up.  One hash aggregate with map-side partial counts, so a hot
    group costs one row per task before the shuffle.
    """
    return (
        users.groupBy(
            day_of("registered_at").alias("date"),
            F.col("city_id"),
            F.col("source_id"),
            age_group("age").alias("age_group"),
        )
        .agg(F.count(F.lit(1)).alias("users_count"))
        .select(*REGISTRATION_KEYS, "users_count")
    )


def with_source_name(users: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the user's source name (NULL when the id has no source row).

    Names are kept exactly as stored, so ids sharing a name merge when
    grouped by name.
    """
    names = sources.select(F.col("id").alias("_sid"), F.col("source"))
    return users.join(names, users["source_id"] == names["_sid"], "left").drop("_sid")


def registrations_weekly_by_source(users: DataFrame, sources: DataFrame) -> DataFrame:
    """Registrations per Monday-starting week and source name."""
    return (
        with_source_name(users.where(F.col("registered_at").isNotNull()), sources)
        .groupBy(week_start("registered_at").alias("week_start"), "source")
        .agg(F.count(F.lit(1)).alias("users_count"))
    )


AGE_GROUP_BANDS_SQL = """
SELECT id, age,
       CASE WHEN age IS NULL THEN 'Unknown'
            WHEN age < 18 THEN '<18'
            WHEN age BETWEEN 18 AND 24 THEN '18-24'
            WHEN age BETWEEN 25 AND 34 THEN '25-34'
            WHEN age BETWEEN 35 AND 44 THEN '35-44'
            ELSE '45+' END AS age_group
FROM users
"""

REGISTRATION_DAILY_SQL = """
WITH banded AS (
  SELECT CAST(registered_at AS DATE) AS date, city_id, source_id,
         CASE WHEN age IS NULL THEN 'Unknown'
              WHEN age < 18 THEN '<18'
              WHEN age BETWEEN 18 AND 24 THEN '18-24'
              WHEN age BETWEEN 25 AND 34 THEN '25-34'
              WHEN age BETWEEN 35 AND 44 THEN '35-44'
              ELSE '45+' END AS age_group
  FROM users
)
SELECT date, city_id, source_id, age_group, CAST(count(*) AS BIGINT) AS users_count
FROM banded GROUP BY ALL
"""

REGISTRATIONS_WEEKLY_BY_SOURCE_SQL = """
SELECT CAST(date_trunc('week', CAST(u.registered_at AS DATE)) AS DATE) AS week_start,
       s.source, CAST(count(*) AS BIGINT) AS users_count
FROM users u LEFT JOIN sources s ON s.id = u.source_id
WHERE u.registered_at IS NOT NULL
GROUP BY ALL
"""


def registration_drift(mart: DataFrame, truth: DataFrame) -> DataFrame:
    """Cells where a loaded registration mart differs from the true counts.

    Both sides are stacked and summed per cell (NULL keys match NULL, a
    missing cell counts 0), which needs one aggregate and no outer join.
    """
    zero = F.lit(0).cast("bigint")
    stacked = mart.select(*REGISTRATION_KEYS, F.col("users_count").alias("mart_count"), zero.alias("true_count")).unionByName(
        truth.select(*REGISTRATION_KEYS, zero.alias("mart_count"), F.col("users_count").alias("true_count"))
    )
    return (
        stacked.groupBy(*REGISTRATION_KEYS)
        .agg(F.sum("mart_count").cast("bigint").alias("mart_count"), F.sum("true_count").cast("bigint").alias("true_count"))
        .where(F.col("mart_count") != F.col("true_count"))
    )
