"""Sketch accuracy against exact answers, exact medians against brute force, and held-out model quality."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bimarts.plans import jobs
from tests.conftest import duck_over


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def _latency_by_source(spark, folder):
    users = spark.read.parquet(f"{folder}/users.parquet").select(F.col("id").alias("user_id"), "source_id")
    sources = spark.read.parquet(f"{folder}/sources.parquet").select(F.col("id").alias("source_id"), "source")
    rows = (
        jobs.time_to_first_payment(spark, folder)
        .join(users, "user_id")
        .join(sources, "source_id", "left")
        .select("source", "minutes_to_pay")
        .collect()
    )
    groups: dict = {}
    for source, minutes in rows:
        groups.setdefault(source, []).append(minutes)
    return {k: sorted(v) for k, v in groups.items()}


def test_distinct_payer_sketches_within_five_percent(spark, folder):
    exact = {r.source: r.payers for r in jobs.revenue_by_source(spark, folder).collect()}
    est = {r.source: r.est_payers for r in jobs.approx_distinct_payers_by_source(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    exact_weeks = {r.week_start: r.payers for r in jobs.weekly_active_payers(spark, folder).collect()}
    est_weeks = {r.week_start: r.est_payers for r in jobs.approx_weekly_active_payers(spark, folder).collect()}
    assert set(est_weeks) == set(exact_weeks)
    assert all(abs(est_weeks[k] - exact_weeks[k]) <= 0.05 * exact_weeks[k] for k in exact_weeks)


def test_lower_median_matches_brute_force(spark, folder):
    groups = _latency_by_source(spark, folder)
    for r in jobs.payment_latency_by_source(spark, folder).collect():
        values = groups[r.source]
        assert r.payers == len(values)
        assert r.median_minutes == values[math.ceil(len(values) / 2) - 1]


def test_quantile_sketch_ranks_within_tolerance(spark, folder):
    groups = _latency_by_source(spark, folder)
    for r in jobs.approx_payment_latency_quantiles(spark, folder).collect():
        values = groups[r.source]
        n = len(values)
        assert r.payers == n
        for q, got in zip((0.5, 0.9, 0.99), (r.p50_minutes, r.p90_minutes, r.p99_minutes)):
            lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(lo <= k <= hi for k in ranks)


def test_propensity_scores_rank_held_out_users(spark, folder):
    labels = dict(
        duck_over(folder)
        .execute(
            """
            SELECT u.id, coalesce((SELECT max(1) FROM enrollments e
                WHERE e.user_id = u.id AND e.payment_status = 'paid'
                  AND e.enrolled_at BETWEEN u.registered_at AND u.registered_at + INTERVAL 28 DAY), 0)
            FROM users u WHERE u.registered_at >= '2025-10-01' AND u.registered_at < '2025-11-27'
            """
        )
        .fetchall()
    )
    scores = {r.user_id: r.score for r in jobs.payment_propensity_scores(spark, folder).collect()}
    assert set(scores) == set(labels)
    assert all(0.0 <= s <= 1.0 for s in scores.values())
    pos = np.array([scores[k] for k in labels if labels[k] == 1])
    neg = np.array([scores[k] for k in labels if labels[k] == 0])
    auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert auc >= 0.53
