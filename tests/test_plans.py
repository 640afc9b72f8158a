"""Physical-plan checks: pushdown, pruning, broadcast dimensions, no Python UDFs or Cartesian products."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from bimarts.operators import payments as payment_ops
from bimarts.operators import registration as registration_ops
from bimarts.operators.loads import drop_existing_keys
from bimarts.plans import jobs
from bimarts.sources.tables import read_table

MART_JOBS = [
    jobs.registration_daily,
    jobs.payments_daily,
    jobs.funnel,
    jobs.retention_matrix,
    jobs.retention_by_source,
    jobs.cumulative_paid_retention,
    jobs.revenue_by_source,
    jobs.course_mix_by_age_group,
    jobs.time_to_first_payment,
    jobs.payment_latency_by_source,
    jobs.trial_then_paid_by_source,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


# Whose output is by definition a product of two dimension-sized sets
# (source names times calendar cells); the smaller side is broadcast.
DIMENSION_PRODUCTS = {"retention_by_source"}


@pytest.mark.parametrize("job", MART_JOBS, ids=lambda j: j.__name__)
def test_marts_run_inside_the_jvm(spark, folder, job):
    text = plan_text(job(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert node not in text
    if job.__name__ not in DIMENSION_PRODUCTS:
        assert "BroadcastNestedLoopJoin" not in text


def test_date_filter_reaches_the_scan(spark, folder):
    users = read_table(spark, folder, "users")
    since = users.where(F.col("registered_at") >= F.lit(dt.date(2025, 6, 1)).cast("timestamp_ntz"))
    text = plan_text(registration_ops.registration_daily(since))
    assert "GreaterThanOrEqual(registered_at" in text


def test_scans_read_only_the_needed_columns(spark, folder):
    text = plan_text(jobs.registration_daily(spark, folder))
    assert "ReadSchema: struct<registered_at:timestamp_ntz,age:int,city_id:int,source_id:int>" in text


def test_dimensions_are_broadcast(spark, folder):
    assert "BroadcastExchange" in plan_text(jobs.payments_daily(spark, folder))
    assert "BroadcastExchange" in plan_text(jobs.funnel_counts_by_source(spark, folder))


def test_funnel_stages_take_one_shuffle_on_user(spark, folder):
    text = plan_text(jobs.funnel_user_stages(spark, folder))
    assert text.count("Arguments: hashpartitioning") == text.count("Arguments: hashpartitioning(user_id") == 1


def test_range_of_delivered_keys_reaches_the_stored_table(spark, folder):
    assert "GreaterThanOrEqual(id," in plan_text(jobs.new_incoming_users(spark, folder))


def test_cohort_activity_shuffles_payments_by_id_once(spark, folder):
    assert plan_text(jobs.cohort_activity(spark, folder)).count("Arguments: hashpartitioning(id#") == 1


def test_status_filter_reaches_the_scan(spark, folder):
    for job in (jobs.payments_daily, jobs.retention_matrix, jobs.weekly_active_payers):
        assert "EqualTo(payment_status,paid)" in plan_text(job(spark, folder))


def test_small_batch_does_not_shuffle_the_stored_table(spark, folder):
    text = plan_text(jobs.new_incoming_users(spark, folder))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text


def test_payment_range_reaches_the_scan(spark, folder):
    tables = [read_table(spark, folder, t) for t in ("enrollments", "courses", "calendar")]
    text = plan_text(payment_ops.payments_daily(*tables, first=dt.date(2025, 12, 1), last=dt.date(2025, 12, 24)))
    assert "GreaterThanOrEqual(enrolled_at,2025-12-01" in text and "LessThan(enrolled_at,2025-12-25" in text


def test_reports_per_user_do_not_sort_all_enrollments(spark, folder):
    for job in (jobs.user_conversion_rates, jobs.course_mix_by_age_group):
        assert "SortAggregate" not in plan_text(job(spark, folder))


def test_150000_delivered_keys_are_broadcast(spark):
    batch, stored = spark.range(150_000), spark.range(100_000, 400_000)
    fresh = drop_existing_keys(batch, stored)
    assert "BroadcastHashJoin LeftSemi BuildRight" in plan_text(fresh)
    assert fresh.count() == 100_000


def test_cohort_start_reaches_both_scans(spark, folder):
    for job in (jobs.retention_matrix, jobs.cumulative_paid_retention, jobs.cohort_revenue_curve, jobs.retention_by_source):
        text = plan_text(job(spark, folder))
        assert "GreaterThanOrEqual(enrolled_at,2025-03-31" in text and "GreaterThanOrEqual(registered_at,2025-03-31" in text
