"""Loads, upserts, guards, publication and ingest over the made-up data set, written to a fresh store."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bimarts import schemas
from bimarts.operators import loads
from bimarts.operators import registration as registration_ops
from bimarts.plans import daily, ingest, marts
from bimarts.sources.store import Store, VersionedTable
from tests import fixtures as fx

D, T = dt.date, dt.datetime

# Delivered batches, made up for the tests: day 2025-04-10 brings two new
# users (one without a time, one dated months ahead), a corrected
# re-delivery of user 7 and an exact copy; the enrollments bring new rows,
# a trial that is now paid, a row without user and a copy.
INCOMING_USERS = [
    (D(2025, 4, 10), 8, T(2025, 4, 10, 9), 30, 1, 1),
    (D(2025, 4, 10), 8, T(2025, 4, 10, 9), 30, 1, 1),
    (D(2025, 4, 10), 9, None, 31, 1, 2),
    (D(2025, 4, 10), 10, T(2025, 7, 1, 9), 32, 1, 2),
    (D(2025, 4, 10), 7, T(2025, 4, 8, 12), 40, 4, 2),
    (D(2025, 4, 11), 11, T(2025, 4, 11, 10), 22, 2, 3),
]
INCOMING_ENROLLMENTS = [
    (D(2025, 4, 10), 20, 8, 1, T(2025, 4, 10, 11), "paid"),
    (D(2025, 4, 10), 20, 8, 1, T(2025, 4, 10, 11), "paid"),
    (D(2025, 4, 10), 21, None, 1, T(2025, 4, 10, 12), "paid"),
    (D(2025, 4, 10), 10, 3, 2, T(2025, 3, 31, 11), "paid"),
    (D(2025, 4, 11), 22, 11, 2, T(2025, 4, 11, 12), "free_trial"),
]


@pytest.fixture()
def base(spark):
    folder = tempfile.mkdtemp(prefix="bimarts-base-")
    fx.users(spark).write.parquet(f"{folder}/users.parquet")
    fx.enrollments(spark).write.parquet(f"{folder}/enrollments.parquet")
    fx.sources(spark).write.parquet(f"{folder}/sources.parquet")
    spark.createDataFrame(fx.COURSES + [(3, None)], schemas.COURSES).write.parquet(f"{folder}/courses.parquet")
    fx.calendar(spark).write.parquet(f"{folder}/calendar.parquet")
    spark.createDataFrame(INCOMING_USERS, schemas.INCOMING_USERS).write.parquet(f"{folder}/incoming_users.parquet")
    spark.createDataFrame(INCOMING_ENROLLMENTS, schemas.INCOMING_ENROLLMENTS).write.parquet(
        f"{folder}/incoming_enrollments.parquet"
    )
    return folder


@pytest.fixture()
def store(spark, base):
    return Store(spark, tempfile.mkdtemp(prefix="bimarts-store-"), base)


def test_versioned_table_replaces_whole_and_ignores_uncommitted(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), schemas.CALENDAR)
    assert table.read().count() == 0
    table.write(fx.calendar(spark, days=3))
    (tmp_path / "t" / "v=000009").mkdir()
    assert table.read().count() == 3
    table.write(fx.calendar(spark, days=5))
    assert table.read().count() == 5


def test_registration_incremental_rerun_changes_nothing(spark, store):
    users = store.raw("users")
    mart = daily.mart_tables(store)[daily.REGISTRATION][0]
    mart.write(registration_ops.registration_daily(users.where(F.col("registered_at") < T(2025, 4, 8))))
    first = sorted(tuple(r) for r in marts.registration_incremental(mart, users).collect())
    version = mart.current_version()
    second = sorted(tuple(r) for r in marts.registration_incremental(mart, users).collect())
    assert first == second and mart.current_version() == version
    assert (D(2025, 4, 8), 3, 2, "Unknown", 1) in first


def test_registration_incremental_skips_late_rows_of_loaded_days(spark, store):
    mart = daily.mart_tables(store)[daily.REGISTRATION][0]
    users = store.raw("users")
    mart.write(registration_ops.registration_daily(users.where(F.col("id") != 5).where(F.col("registered_at") < T(2025, 4, 8))))
    result = {tuple(r) for r in marts.registration_incremental(mart, users).collect()}
    assert (D(2025, 4, 7), 2, 2, "35-44", 1) not in result
    assert (D(2025, 4, 8), 3, 2, "Unknown", 1) in result


def _revenue(df):
    return df.agg(F.sum("revenue")).first()[0]


def test_payments_incremental_replaces_from_mark(spark, store):
    enrollments, courses, calendar = store.raw("enrollments"), store.dim("courses"), store.dim("calendar")
    mart = daily.mart_tables(store)[daily.PAYMENTS][0]
    first = marts.payments_incremental(mart, enrollments, courses, calendar, D(2025, 4, 7))
    assert first.count() == 9
    second = marts.payments_incremental(mart, enrollments, courses, calendar, D(2025, 4, 8))
    assert second.count() == 11 and _revenue(second) == Decimal("650.50")
    again = marts.payments_incremental(mart, enrollments, courses, calendar, D(2025, 4, 8))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, second.collect()))


def test_payments_append_as_written_duplicates_the_mark_day(spark, store):
    enrollments, courses, calendar = store.raw("enrollments"), store.dim("courses"), store.dim("calendar")
    mart = daily.mart_tables(store)[daily.PAYMENTS][0]
    marts.payments_incremental(mart, enrollments, courses, calendar, D(2025, 4, 7))
    appended = marts.payments_incremental(mart, enrollments, courses, calendar, D(2025, 4, 8), mode="append")
    assert appended.count() == 13 and _revenue(appended) == Decimal("750.50")


def _serving_with_stale_rows(spark, store):
    serving = daily.mart_tables(store)[daily.PAYMENTS][1]
    stale = [(D(2025, 3, 31), 1, 9, Decimal("9.00")), (D(2025, 4, 1), 1, 9, Decimal("9.00")), (D(2025, 6, 1), 1, 9, Decimal("9.00"))]
    serving.write(spark.createDataFrame(stale, schemas.PAYMENTS_MART))
    return serving


def test_publish_window_replaces_and_drops_stale_rows(spark, store):
    serving = _serving_with_stale_rows(spark, store)
    mart = spark.createDataFrame([(D(2025, 4, 1), 1, 1, Decimal("100.00"))], schemas.PAYMENTS_MART)
    rows = {tuple(r) for r in marts.publish_window(mart, serving, D(2025, 6, 15)).collect()}
    assert rows == {(D(2025, 3, 31), 1, 9, Decimal("9.00")), (D(2025, 4, 1), 1, 1, Decimal("100.00"))}


def test_publish_window_with_empty_source_clears_window(spark, store):
    serving = _serving_with_stale_rows(spark, store)
    empty = spark.createDataFrame([], schemas.PAYMENTS_MART)
    rows = [tuple(r) for r in marts.publish_window(empty, serving, D(2025, 6, 15)).collect()]
    assert rows == [(D(2025, 3, 31), 1, 9, Decimal("9.00"))]


def test_window_start_and_rolling_windows(spark):
    assert marts.window_start(D(2025, 4, 30)) == D(2025, 2, 1)
    assert marts.window_start(D(2025, 1, 31)) == D(2024, 11, 1)
    got = {tuple(r) for r in loads.rolling_window_starts(fx.calendar(spark, D(2025, 1, 31), 1)).collect()}
    assert got == {(D(2025, 1, 31), D(2024, 11, 1))}


def test_publish_retention_turns_null_cells_into_zero(spark):
    matrix = spark.createDataFrame(
        [(D(2025, 3, 31), Decimal("0.250"), None, None, None, None, None)], schemas.RETENTION_MART
    )
    row = marts.retention_as_floats(matrix).first()
    assert tuple(row[1:]) == (0.25, 0.0, 0.0, 0.0, 0.0, 0.0)


def test_marks_and_first_new_dates(spark):
    empty = spark.createDataFrame([], schemas.REGISTRATION_MART)
    users = fx.users(spark)
    assert loads.high_water_mark(empty) == D(2000, 1, 1)
    assert loads.first_new_date(users, "registered_at", D(2000, 1, 1)) == D(2025, 3, 31)
    assert loads.first_new_date(users, "registered_at", D(2025, 4, 8)) is None


def test_guard_sees_enrollments_past_midnight(spark):
    users, enrollments = fx.users(spark), fx.enrollments(spark)
    assert loads.day_is_unloaded(users, enrollments, D(2025, 4, 1)) is False
    assert loads.day_is_unloaded(users, enrollments, D(2025, 4, 2)) is True


def test_assign_ids_are_consecutive_after_the_maximum(spark):
    incoming = spark.createDataFrame(INCOMING_USERS, schemas.INCOMING_USERS)
    got = loads.assign_ids_to_new_users(fx.users(spark), incoming).orderBy("new_id").collect()
    assert [(r.old_id, r.new_id) for r in got] == [(8, 8), (11, 9)]
    empty = fx.users(spark, [])
    fresh = loads.assign_ids(spark.range(3).withColumnRenamed("id", "k"), 1, ["k"]).orderBy("k").collect()
    assert [r.new_id for r in fresh] == [1, 2, 3]
    assert loads.max_id(empty) == 0


def test_assign_ids_over_many_partitions_has_no_gaps(spark):
    batch = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("k"))
    numbered = loads.assign_ids(batch, 101, ["k"])
    rows = numbered.collect()
    assert sorted(r.new_id for r in rows) == list(range(101, 5101))
    assert all(r.new_id == 101 + r.k for r in rows)


def test_drop_existing_keys_and_eligible_courses(spark):
    incoming = spark.createDataFrame([(7,), (8,)], "id long")
    assert [r.id for r in loads.drop_existing_keys(incoming, fx.users(spark)).collect()] == [8]
    rows = fx.ENROLLMENTS + [(11, 5, 2, T(2025, 4, 1, 9), "unpaid")]
    courses = spark.createDataFrame(fx.COURSES + [(3, None)], schemas.COURSES)
    pairs = {tuple(r) for r in loads.eligible_courses(fx.users(spark), fx.enrollments(spark, rows), courses).collect()}
    assert len(pairs) == 20 and (5, 2) not in pairs


def test_audit_row_is_upserted(spark, store):
    first = [tuple(r) for r in ingest.refresh_audit(store).collect()]
    second = [tuple(r) for r in ingest.refresh_audit(store).collect()]
    assert first == second == [(1, 7, 10)]


def test_upsert_matches_null_keys(spark):
    target = spark.createDataFrame([(None, 1), (2, 1)], "k int, v int")
    updates = spark.createDataFrame([(None, 5)], "k int, v int")
    assert {tuple(r) for r in loads.upsert(target, updates, ["k"]).collect()} == {(2, 1), (None, 5)}


def test_ingest_day_validates_dedups_and_guards(spark, store):
    incoming_u, incoming_e = store.dim("incoming_users"), store.dim("incoming_enrollments")
    first = {tuple(r) for r in ingest.ingest_day(store, incoming_u, incoming_e, D(2025, 4, 10)).collect()}
    assert first == {("users", 8), ("enrollments", 20)}
    reasons = {(r.id, r.reason) for r in store.table(ingest.QUARANTINE_TABLE, schemas.QUARANTINE).read().collect()}
    assert reasons == {(9, "missing_time"), (10, "future_time"), (21, "missing_user")}
    assert ingest.ingest_day(store, incoming_u, incoming_e, D(2025, 4, 10)).count() == 0
    audit = store.table(ingest.AUDIT_TABLE, schemas.ROW_COUNT_AUDIT).read().collect()
    assert [tuple(r) for r in audit] == [(1, 8, 11)]


def test_forced_retry_after_partial_failure_equals_clean_run(spark, base):
    clean = Store(spark, tempfile.mkdtemp(prefix="bimarts-store-"), base)
    broken = Store(spark, tempfile.mkdtemp(prefix="bimarts-store-"), base)
    day = D(2025, 4, 10)
    want = {tuple(r) for r in ingest.ingest_day(clean, clean.dim("incoming_users"), clean.dim("incoming_enrollments"), day).collect()}
    ingest.append_new_users(broken, broken.dim("incoming_users").where(F.col("batch_day") == day), day)
    got = {
        tuple(r)
        for r in ingest.ingest_day(broken, broken.dim("incoming_users"), broken.dim("incoming_enrollments"), day, force=True).collect()
    }
    assert got == want
    for table in ("users", "enrollments"):
        assert broken.raw(table).count() == clean.raw(table).count()
    again = {
        tuple(r)
        for r in ingest.ingest_day(broken, broken.dim("incoming_users"), broken.dim("incoming_enrollments"), day, force=True).collect()
    }
    assert again == want
    quarantine = broken.table(ingest.QUARANTINE_TABLE, schemas.QUARANTINE).read()
    assert quarantine.count() == quarantine.select("table_name", "batch_day", "id").distinct().count() == 3


def test_ingest_days_in_order(spark, store):
    summary = ingest.ingest_days(store, store.dim("incoming_users"), store.dim("incoming_enrollments"), [D(2025, 4, 10), D(2025, 4, 11)])
    assert [tuple(r) for r in summary.orderBy("batch_day").collect()] == [
        (D(2025, 4, 10), True, 1, 1),
        (D(2025, 4, 11), True, 1, 1),
    ]


def test_daily_chain_runs_in_order_and_rerun_changes_nothing(spark, store):
    first = {r.step: r.row_count for r in daily.daily_refresh(store, D(2025, 4, 10), D(2025, 4, 10)).collect()}
    assert first["ingest"] == 2 and first["publish funnel"] == 16
    second = {r.step: r.row_count for r in daily.daily_refresh(store, D(2025, 4, 10), D(2025, 4, 10)).collect()}
    assert second["ingest"] == 0
    assert {k: v for k, v in second.items() if k != "ingest"} == {k: v for k, v in first.items() if k != "ingest"}


def test_replayed_days_match_a_rebuild_but_for_rows_lost_from_a_loaded_day(spark, store):
    daily.replay_days(store, [D(2025, 4, 10), D(2025, 4, 11), D(2025, 4, 11)])
    found = daily.compare_with_rebuild(store, D(2025, 4, 11)).collect()
    assert [r.mart for r in found] == ["registration", "payments", "funnel", "retention"]
    assert all(r.mart_rows == r.rebuilt_rows > 0 and r.missing_rows == r.extra_rows == 0 for r in found)
    mart, serving = daily.mart_tables(store)[daily.REGISTRATION]
    assert serving.read().where(F.col("date") == D(2025, 4, 11)).count() == 1
    kept = mart.write(mart.read().where(F.col("date") != D(2025, 4, 10)))
    found = daily.compare_with_rebuild(store, D(2025, 4, 11)).first()
    assert (found.mart_rows, found.missing_rows, found.extra_rows) == (kept.count(), 1, 0)


def test_replayed_days_count_only_changed_users_again(spark, store, monkeypatch):
    counted = []
    whole = daily.funnel_ops.funnel_counts_by_source

    def noted(users, enrollments, sources):
        counted.append(users.count())
        return whole(users, enrollments, sources)

    monkeypatch.setattr(daily.funnel_ops, "funnel_counts_by_source", noted)
    daily.replay_days(store, [D(2025, 4, 10), D(2025, 4, 11)])
    # All users once; then those with new rows, before and after the second day.
    assert len(counted) == 3 and max(counted[1:]) < counted[0]
    found = daily.compare_with_rebuild(store, D(2025, 4, 11)).collect()
    assert all(r.missing_rows == r.extra_rows == 0 for r in found)
