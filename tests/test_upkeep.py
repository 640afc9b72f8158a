"""Stored tables that change in place: patched dates, late rows, funnel state, corrections and payer summaries."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bimarts import schemas
from bimarts.operators import active_payers, funnel, history, loads, payments, registration
from bimarts.operators.forecast import registrations_forecast
from bimarts.plans import corrections, daily, jobs, marts, repairs
from bimarts.plans.funnel_state import FunnelState
from bimarts.sources.store import Store, VersionedTable
from tests import fixtures as fx
from tests.conftest import as_bag, duck_over, duck_rows

D, T = dt.date, dt.datetime


def _mart(spark, *rows):
    return spark.createDataFrame([(day, course, n, Decimal(n)) for day, course, n in rows], schemas.PAYMENTS_MART)


def _dates(spark, *days):
    return spark.createDataFrame([(d,) for d in days], "day date")


def _cells(df):
    return {(r.date, r.course_id): r.successful_payments for r in df.collect()}


def test_patches_replace_whole_dates_and_nothing_else(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), schemas.PAYMENTS_MART, "date")
    a, b, c = D(2025, 4, 1), D(2025, 4, 2), D(2025, 4, 3)
    table.write(_mart(spark, (a, 1, 1), (a, 2, 1), (b, 1, 1), (None, 1, 1)))
    table.replace_dates(_dates(spark, a, None, c), _mart(spark, (a, 1, 5), (c, 1, 5)))
    assert _cells(table.read()) == {(a, 1): 5, (b, 1): 1, (c, 1): 5}
    table.replace_dates(_dates(spark, a), _mart(spark, (a, 3, 7)))
    (tmp_path / "t" / "p=000009").mkdir()
    assert _cells(table.read()) == {(a, 3): 7, (b, 1): 1, (c, 1): 5}
    assert table.current_version() == 1 and len(table.current_patches()) == 2
    table.append(_mart(spark, (D(2025, 4, 4), 1, 1)))
    assert len(_cells(table.read())) == 4 and table.current_patches() == []


def test_files_of_a_mart_do_not_share_dates(spark, tmp_path):
    rows = [(D(2025, 1, 1) + dt.timedelta(days=i * 7 % 200), i % 5, 1) for i in range(1000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        VersionedTable(spark, str(tmp_path), schemas.PAYMENTS_MART, "date").write(_mart(spark, *rows).repartition(4))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = spark.read.parquet(f"{tmp_path}/v=000001").groupBy(F.input_file_name()).agg(F.min("date"), F.max("date")).collect()
    spans = sorted((r[1], r[2]) for r in files)
    assert len(spans) > 1 and all(last < first for (_, last), (first, _) in zip(spans, spans[1:]))


@pytest.fixture()
def store(spark):
    folder = tempfile.mkdtemp(prefix="bimarts-base-")
    # User 5 and enrollment 6 land late; user 8 has no registration time.
    users = [(*r, T(2025, 5, 1) if r[0] == 5 else T(2025, 4, 9)) for r in [*fx.USERS, (8, None, 30, 1, 1)]]
    users.append((9, None, 31, 1, 1, T(2025, 5, 1)))
    enrollments = [(*r, T(2025, 5, 1) if r[0] in (6, 8) else T(2025, 4, 9)) for r in fx.ENROLLMENTS]
    spark.createDataFrame(users, schemas.USERS).write.parquet(f"{folder}/users.parquet")
    spark.createDataFrame(enrollments, schemas.ENROLLMENTS).write.parquet(f"{folder}/enrollments.parquet")
    fx.sources(spark).write.parquet(f"{folder}/sources.parquet")
    fx.courses(spark).write.parquet(f"{folder}/courses.parquet")
    fx.calendar(spark).write.parquet(f"{folder}/calendar.parquet")
    return Store(spark, tempfile.mkdtemp(prefix="bimarts-store-"), folder)


def test_late_rows_are_repaired_once_and_only_on_their_dates(spark, store):
    users, enrollments = store.raw("users"), store.raw("enrollments")
    courses, calendar, last = store.dim("courses"), store.dim("calendar"), D(2025, 4, 20)
    registrations, paid = (daily.mart_tables(store)[name][0] for name in (daily.REGISTRATION, daily.PAYMENTS))
    seen = T(2025, 4, 10)
    registrations.write(registration.registration_daily(loads.landed_before(users, seen)))
    paid.write(payments.payments_daily(loads.landed_before(enrollments, seen), courses, calendar, last=last))
    repairs.set_landing_marks(store, {daily.REGISTRATION: seen, daily.PAYMENTS: seen})
    got = {tuple(r) for r in repairs.repair_marts(store, last).collect()}
    assert got == {
        ("registration", D(2025, 4, 7), 1, 2, None, None),
        ("registration", None, 1, 2, None, None),
        ("payments", D(2025, 4, 7), 1, 2, Decimal("0.00"), Decimal("100.00")),
    }
    assert registrations.current_version() == paid.current_version() == 1
    rebuilt = payments.payments_daily(enrollments, courses, calendar, last=last)
    assert payments.payments_drift(paid.read(), rebuilt).isEmpty()
    assert registration.registration_drift(registrations.read(), registration.registration_daily(users)).isEmpty()
    patches = registrations.current_patches(), paid.current_patches()
    assert repairs.repair_marts(store, last).isEmpty()
    assert (registrations.current_patches(), paid.current_patches()) == patches
    assert store.table(repairs.RESTATEMENTS_TABLE, schemas.RESTATEMENTS).read().count() == 3


def test_a_repair_without_marks_compares_all_days(spark, store):
    registrations, paid = (daily.mart_tables(store)[name][0] for name in (daily.REGISTRATION, daily.PAYMENTS))
    registrations.write(registration.registration_daily(store.raw("users").where("id <> 1")))
    paid.write(payments.payments_daily(store.raw("enrollments"), store.dim("courses"), store.dim("calendar"), last=D(2025, 4, 20)))
    got = [tuple(r)[:4] for r in repairs.repair_marts(store, D(2025, 4, 20)).collect()]
    assert got == [("registration", D(2025, 3, 31), 2, 3)]


def test_publishing_a_window_drops_serving_rows_without_a_date(spark, store):
    mart, serving = daily.mart_tables(store)[daily.REGISTRATION]
    serving.write(registration.registration_daily(store.raw("users")))
    published = marts.publish_window(mart.write(serving.read()), serving, D(2025, 6, 15))
    assert published.where("date is null").isEmpty() and not mart.read().where("date is null").isEmpty()


def test_funnel_state_equals_a_full_count_after_every_batch(spark, store):
    users, enrollments, sources = store.raw("users"), store.raw("enrollments"), store.dim("sources")
    state = FunnelState(sources, f"{store.root}/state")
    state.start(users.where("id < 3"), enrollments.where("id < 3"))
    for label, (low, high) in {"1": (3, 6), "2": (6, 7), "3": (7, 99)}.items():
        new = [t.where(f"id >= {low} and id < {high}") for t in (users, enrollments)]
        if label == "2":  # an earlier attempt stopped after storing the users' stages
            state.users.append(FunnelState(sources, f"{store.root}/other").users.read().drop("batch"), label)
        state.update(*new, label)
        state.update(*new, label)
        seen = [t.where(f"id < {high}") for t in (users, enrollments)]
        want = funnel.funnel_counts_by_source(*seen, sources).collect() + funnel.funnel_counts_overall(*seen).collect()
        assert as_bag(state.counts_before(label + "~").drop("overall").collect()) == as_bag(want)


def test_facts_meet_the_version_of_their_day(spark):
    # Made up: user 1 moves twice, user 2 is first delivered on the 5th.
    versions = [
        (1, 1, None, D(2025, 4, 3), 10), (1, 2, D(2025, 4, 3), D(2025, 4, 8), 20), (1, 3, D(2025, 4, 8), None, None),
        (2, 1, D(2025, 4, 5), None, 30),
    ]
    known = spark.createDataFrame(versions, "id long, version int, valid_from date, valid_to date, city_id int")
    days = [(1, D(2025, 4, 2)), (1, D(2025, 4, 3)), (1, D(2025, 4, 7)), (1, D(2025, 4, 8)), (2, D(2025, 4, 1)), (3, D(2025, 4, 1)), (None, None)]
    facts = spark.createDataFrame(days, "id long, day date")
    joined = history.as_of_join(facts, known, "id", "day", ["city_id"])
    assert as_bag(joined.collect()) == as_bag(
        [(*pair, city) for pair, city in zip(days, [10, 20, 20, None, 30, None, None])]
    )


def test_corrections_are_resolved_by_the_reader(spark, data_root):
    store = Store(spark, tempfile.mkdtemp(prefix="bimarts-store-"), f"{data_root}/odd")
    first = corrections.replay_corrections(store)
    files = first.inputFiles()
    assert corrections.replay_corrections(store).inputFiles() == files
    latest = corrections.enrollments_as_of(store, D(2025, 12, 31))
    merged = loads.upsert_enrollments_from_feed(store.dim("enrollments"), store.dim("incoming_enrollments"))
    assert as_bag(latest.collect()) == as_bag(merged.collect())
    day = corrections.enrollments_as_of(store, D(2025, 12, 27)).groupBy("payment_status").count()
    standing = first.where((F.col("batch_day") == D(2025, 12, 27)) & (F.col("enrollments") > 0))
    assert as_bag(day.collect()) == as_bag(standing.select("payment_status", "enrollments").collect())


def test_payers_of_one_range_come_from_the_bitmaps_alone(spark):
    bitmaps = active_payers.weekly_payer_bitmaps(fx.enrollments(spark))
    assert active_payers.payers_between(bitmaps, D(2025, 3, 31), D(2025, 3, 31)).first()[0] == 1
    assert active_payers.payers_between(bitmaps, D(2025, 3, 31), D(2025, 4, 7)).first()[0] == 5
    assert active_payers.payers_between(bitmaps, D(2025, 5, 5), D(2025, 5, 5)).first()[0] == 0
    assert active_payers.payers_by_week_range(bitmaps.limit(0)).isEmpty()


def test_rolling_payers_are_close_to_exact_counts(spark, data_root):
    exact = """
    SELECT calendar_date, count(DISTINCT user_id) FILTER (WHERE day > calendar_date - 7), count(DISTINCT user_id)
    FROM calendar LEFT JOIN (
      SELECT user_id, CAST(enrolled_at AS DATE) AS day FROM enrollments WHERE payment_status = 'paid'
    ) ON day BETWEEN calendar_date - 29 AND calendar_date GROUP BY calendar_date
    """
    con = duck_over(f"{data_root}/sf0.01")
    want = {row[0]: row[1:] for row in con.execute(exact).fetchall()}
    got = {r.date: (r.est_payers_7, r.est_payers_30) for r in jobs.rolling_active_payers(spark, f"{data_root}/sf0.01").collect()}
    assert set(got) == set(want)
    assert all(abs(a - b) <= 0.05 * b for day in want for a, b in zip(got[day], want[day]))


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_weeks_are_close_to_what_came(spark, data_root, size):
    folder = f"{data_root}/{size}"
    got = {r.date: r.expected for r in jobs.registrations_forecast(spark, folder).collect()}
    start = jobs.FORECAST_START
    assert sorted(got) == [start + dt.timedelta(days=i) for i in range(28)] and min(got.values()) >= 0
    _, rows = duck_rows(duck_over(folder), "SELECT CAST(registered_at AS DATE), count(*) FROM users GROUP BY ALL")
    came = {day: n for day, n in rows}
    weeks = [[start + dt.timedelta(days=7 * w + i) for i in range(7)] for w in range(4)]
    actual = [sum(came.get(d.isoformat(), 0) for d in week) for week in weeks]
    off = sum(abs(sum(got[d] for d in week) - n) for week, n in zip(weeks, actual))
    assert off <= 0.2 * sum(actual) + 4 * sum(actual) ** 0.5


def test_forecast_without_users_is_zero(spark):
    assert {r.expected for r in registrations_forecast(fx.users(spark, []), D(2025, 6, 2)).collect()} == {0.0}
    few = registrations_forecast(fx.users(spark), D(2025, 4, 20), 7).collect()
    assert len(few) == 7 and all(r.expected >= 0 for r in few)
