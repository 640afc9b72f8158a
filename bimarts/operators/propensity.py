"""Scoring recent users by their chance to pay within 28 days of registering.

The model is a smoothed naive-Bayes log-odds sum over categorical features
of the users row (source, age band, city, weekday and hour of
registration).  Training is one grouped aggregate per feature over the
earlier users, giving a table with one row per feature value, which is small
by construction and joined back to the users being scored.  No row-level
Python runs; everything is Spark aggregates and joins.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bimarts.functions import age_group, ntz
from bimarts.operators.payers import time_to_first_payment

TRAIN_BEFORE = dt.datetime(2025, 10, 1)
SCORE_FROM = dt.datetime(2025, 10, 1)
SCORE_UNTIL = dt.datetime(2025, 11, 27)
WINDOW_DAYS = 28
# Pseudo-count pulling rare feature values toward the overall rate.
SMOOTHING = 20.0


def _features(users: DataFrame) -> DataFrame:
    return users.select(
        F.col("id").alias("user_id"),
        "registered_at",
        F.coalesce(F.col("source_id").cast("string"), F.lit("none")).alias("f_source"),
        age_group("age").alias("f_age"),
        F.coalesce(F.col("city_id").cast("string"), F.lit("none")).alias("f_city"),
        F.dayofweek("registered_at").cast("string").alias("f_weekday"),
        F.hour("registered_at").cast("string").alias("f_hour"),
    )


# Source and age band carry the signal; city, weekday and hour only add noise.
FEATURES = ["f_source", "f_age"]


def payment_labels(users: DataFrame, enrollments: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Per user with a registration time: 1 when a payment falls within ``window_days`` after it."""
    within = F.col("first_paid_at") <= F.col("registered_at") + F.expr(f"INTERVAL {window_days} DAYS")
    first = time_to_first_payment(users, enrollments).select("user_id", within.cast("int").alias("in_time"))
    regs = users.where(F.col("registered_at").isNotNull()).select(F.col("id").alias("user_id"))
    joined = regs.join(first, "user_id", "left")
    return joined.select(
        "user_id",
        F.coalesce("in_time", F.lit(0)).alias("label"),
    )


def _logit(p: float) -> float:
    return math.log(p / (1.0 - p))


def fit_log_odds(train: DataFrame, smoothing: float = SMOOTHING) -> tuple[DataFrame, float]:
    """Per (feature, value): smoothed log-odds shift from the overall rate; and the overall log-odds.

    One aggregate counts the training users of every combination of feature
    values, a small table from which all other counts are added up.
    """
    spark = train.sparkSession
    counts = train.groupBy(*FEATURES).agg(F.sum("label").alias("pos"), F.count(F.lit(1)).alias("n")).collect()
    pos, n = sum(r.pos for r in counts), sum(r.n for r in counts)
    prior = (pos + 1.0) / (n + 2.0)
    prior_logit = _logit(prior)
    totals: dict[tuple[str, str], tuple[int, int]] = {}
    for row in counts:
        for feature in FEATURES:
            own = totals.get((feature, row[feature]), (0, 0))
            totals[feature, row[feature]] = own[0] + row.pos, own[1] + row.n
    shifts = [(*key, _logit((p + smoothing * prior) / (m + smoothing)) - prior_logit) for key, (p, m) in totals.items()]
    return spark.createDataFrame(shifts, "feature string, value string, shift double"), prior_logit


def score(candidates: DataFrame, table: DataFrame, prior_logit: float) -> DataFrame:
    """Probability-like score in [0, 1] for each candidate user.

    Each feature's few shifts are joined on the feature value, which Spark
    does by broadcast, so scoring streams the candidates without a shuffle.
    """
    scored = candidates
    for f in FEATURES:
        shifts = table.where(F.col("feature") == f).select(F.col("value").alias(f), F.col("shift").alias(f"s_{f}"))
        scored = scored.join(shifts, f, "left")
    total = F.lit(prior_logit)
    for f in FEATURES:
        total = total + F.coalesce(F.col(f"s_{f}"), F.lit(0.0))
    return scored.select("user_id", (F.lit(1.0) / (F.lit(1.0) + F.exp(-total))).alias("score"))


def payment_propensity_scores(users: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Scores for users registered in the scoring window, learned from users registered before it."""
    labels = payment_labels(users, enrollments)
    feats = _features(users.where(F.col("registered_at").isNotNull()))
    train = feats.where(F.col("registered_at") < ntz(TRAIN_BEFORE)).join(labels, "user_id")
    table, prior_logit = fit_log_odds(train)
    candidates = feats.where(
        (F.col("registered_at") >= ntz(SCORE_FROM))
        & (F.col("registered_at") < ntz(SCORE_UNTIL))
    )
    return score(candidates, table, prior_logit)
