"""Hand-derived expected marts over the made-up data set in ``fixtures``."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bimarts.functions import exact_rate
from bimarts.operators import funnel as funnel_ops
from bimarts.operators import payments as payment_ops
from bimarts.operators import registration as registration_ops
from tests import fixtures as fx

D = dt.date


def test_exact_rate_rounds_half_up_exactly(spark):
    pairs = [(1, 16), (201, 400), (1, 2001), (1, 0), (0, 0), (5, 10)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(exact_rate("n", "d")).collect()]
    assert got == [Decimal("0.063"), Decimal("0.503"), Decimal("0.000"), None, None, Decimal("0.500")]


def test_registration_daily(spark):
    got = {tuple(r) for r in registration_ops.registration_daily(fx.users(spark)).collect()}
    assert got == {
        (D(2025, 3, 31), 1, 1, "<18", 1),
        (D(2025, 3, 31), 1, 1, "18-24", 2),
        (D(2025, 4, 6), 2, 2, "25-34", 1),
        (D(2025, 4, 7), 2, 2, "35-44", 1),
        (D(2025, 4, 7), 3, 9, "45+", 1),
        (D(2025, 4, 8), 3, 2, "Unknown", 1),
    }


def test_age_bands_keep_impossible_ages(spark):
    rows = [(i, fx.T(2025, 1, 1, 9), age, 1, 1) for i, age in enumerate([-1, 0, 17, 18, 24, 25, 34, 35, 44, 45, 150, 999, None])]
    got = [r.age_group for r in registration_ops.age_group_bands(fx.users(spark, rows)).orderBy("id").collect()]
    assert got == ["<18", "<18", "<18", "18-24", "18-24", "25-34", "25-34", "35-44", "35-44", "45+", "45+", "45+", "Unknown"]


def test_payments_daily(spark):
    mart = payment_ops.payments_daily(fx.enrollments(spark), fx.courses(spark), fx.calendar(spark))
    rows = mart.collect()
    assert len(rows) == 44
    paid = {tuple(r) for r in rows if r.successful_payments > 0}
    assert paid == {
        (D(2025, 4, 1), 1, 1, Decimal("100.00")),
        (D(2025, 4, 7), 1, 1, Decimal("100.00")),
        (D(2025, 4, 7), 3, 1, Decimal("0.00")),
        (D(2025, 4, 8), 1, 2, Decimal("200.00")),
        (D(2025, 4, 8), 2, 1, Decimal("250.50")),
    }
    empty = [r for r in rows if r.successful_payments == 0]
    assert len(empty) == 39 and all(r.course_id is None and r.revenue == Decimal("0.00") for r in empty)


def test_payments_count_repeated_rows_once_and_exact_status(spark):
    rows = fx.ENROLLMENTS + [fx.ENROLLMENTS[1], (11, 1, 1, fx.T(2025, 4, 8, 12), "Paid"), (12, 1, 1, fx.T(2025, 4, 8, 12), " paid")]
    mart = payment_ops.payments_daily(fx.enrollments(spark, rows), fx.courses(spark), fx.calendar(spark))
    day = {r.course_id: r.successful_payments for r in mart.where(F.col("date") == D(2025, 4, 8)).collect()}
    assert day == {1: 2, 2: 1}


def _funnel_cells(df):
    return {(r.source, r.step_number): (r.users_count, r.cv_from_prev, r.cv_from_reg) for r in df.collect()}


def test_funnel(spark):
    got = _funnel_cells(funnel_ops.funnel(fx.users(spark), fx.enrollments(spark), fx.sources(spark)))

    def dec(x):
        return None if x is None else Decimal(x)

    expected = {
        "ads": [(3, None, "1.000"), (3, "1.000", "1.000"), (2, "0.667", "0.667"), (2, "0.667", "0.667")],
        "organic": [(3, None, "1.000"), (0, "0.000", "0.000"), (0, None, "0.000"), (2, "0.667", "0.667")],
        None: [(1, None, "1.000"), (0, "0.000", "0.000"), (0, None, "0.000"), (0, "0.000", "0.000")],
        "общая": [(7, None, "1.000"), (3, "0.429", "0.429"), (2, "0.667", "0.286"), (5, "0.714", "0.714")],
    }
    want = {
        (source, step + 1): (count, dec(prev), dec(reg))
        for source, cells in expected.items()
        for step, (count, prev, reg) in enumerate(cells)
    }
    assert got == want


def test_funnel_on_empty_facts_keeps_the_overall_row(spark):
    users = fx.users(spark, [])
    enrollments = fx.enrollments(spark, [])
    got = _funnel_cells(funnel_ops.funnel(users, enrollments, fx.sources(spark)))
    assert set(got) == {("общая", k) for k in range(1, 5)}
    assert got[("общая", 1)] == (0, None, Decimal("1.000"))
    assert all(got[("общая", k)] == (0, None, None) for k in range(2, 5))


def _matrix(df):
    return {r.cohort_week: tuple(r[1:]) for r in df.collect()}


def test_funnel_counts_sum_to_total_without_orphans(spark):
    enrollments = fx.enrollments(spark, [r for r in fx.ENROLLMENTS if r[1] != 99])
    by_source = funnel_ops.funnel_counts_by_source(fx.users(spark), enrollments, fx.sources(spark))
    overall = funnel_ops.funnel_counts_overall(fx.users(spark), enrollments).first()
    sums = by_source.agg(*[F.sum(c).alias(c) for c in funnel_ops.COUNT_COLUMNS]).first()
    assert tuple(sums) == tuple(overall[1:])
    for r in by_source.collect():
        assert r.trial_and_paid <= min(r.trial, r.paid)
