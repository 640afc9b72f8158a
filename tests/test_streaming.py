"""Streaming jobs over made-up landing files, restarted once from their checkpoint.

Each result is compared with the same computation done in batch over all rows.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bimarts import schemas
from bimarts.operators import funnel as funnel_ops
from bimarts.operators import registration as registration_ops
from bimarts.plans.funnel_state import FunnelState
from bimarts.sources.store import AppendLog, VersionedTable
from bimarts.streaming import ingest as stream_ingest
from bimarts.streaming import marts as stream_marts
from tests import fixtures as fx
from tests.conftest import as_bag

T, D = dt.datetime, dt.date


def _late(rows, index, landed):
    out = list(rows)
    out[index] = (*out[index][:-1], landed)
    return out


def _land_in_two_waves(df: DataFrame, folder: str, split: dt.datetime, column: str = "loaded_at"):
    """Write rows before ``split`` as one file, then yield; then the rest, then yield."""
    cut = F.lit(split.isoformat(sep=" ")).cast("timestamp_ntz")
    df.where(F.col(column) < cut).coalesce(1).write.mode("append").parquet(folder)
    yield
    df.where(F.col(column) >= cut).coalesce(1).write.mode("append").parquet(folder)
    yield


def _users_with_late_row(spark):
    rows = [(*r, dt.datetime.combine(r[1].date() + dt.timedelta(days=1), dt.time(2))) for r in fx.USERS]
    # User 3 lands four days after registering, past the lateness cut.
    rows = _late(rows, 2, T(2025, 4, 4, 0, 0, 0))
    rows.append((8, None, 30, 1, 1, T(2025, 4, 9, 2)))
    return spark.createDataFrame(rows, schemas.USERS)


def test_registration_stream_drops_late_rows_and_survives_restart(spark):
    run = tempfile.mkdtemp(prefix="stream-reg-")
    users = _users_with_late_row(spark)
    mart = VersionedTable(spark, f"{run}/mart", schemas.REGISTRATION_MART)
    result = None
    for _ in _land_in_two_waves(users, f"{run}/landing", T(2025, 4, 3)):
        stream = stream_marts.stream_table(spark, f"{run}/landing", schemas.USERS)
        result = stream_marts.registrations_stream(stream, mart, f"{run}/checkpoint")
    kept = users.where(F.col("registered_at").isNotNull() & (F.col("id") != 3))
    assert as_bag(result.collect()) == as_bag(registration_ops.registration_daily(kept).collect())


def _enrollments_with_copies(spark):
    rows = [(*r, fx.T(2025, 4, 9, 2)) for r in fx.ENROLLMENTS]
    rows = [(*r[:-1], T(2025, 4, 1, 2)) if r[0] in (1, 4, 10) else r for r in rows]
    rows += [rows[1], rows[3]]
    return spark.createDataFrame(rows, schemas.ENROLLMENTS)


def test_enrollment_stream_dedup_keeps_each_id_once(spark):
    run = tempfile.mkdtemp(prefix="stream-dedup-")
    enrollments = _enrollments_with_copies(spark)
    result = None
    for _ in _land_in_two_waves(enrollments, f"{run}/landing", T(2025, 4, 5)):
        stream = stream_marts.stream_table(spark, f"{run}/landing", schemas.ENROLLMENTS)
        result = stream_marts.enrollments_dedup_stream(stream, f"{run}/clean", f"{run}/checkpoint")
    assert as_bag(result.collect()) == as_bag(enrollments.distinct().collect())


def test_payment_stream_counts_each_payment_once(spark):
    run = tempfile.mkdtemp(prefix="stream-pay-")
    enrollments = _enrollments_with_copies(spark)
    mart = VersionedTable(spark, f"{run}/mart", schemas.PAYMENTS_MART)
    result = None
    for _ in _land_in_two_waves(enrollments, f"{run}/landing", T(2025, 4, 5)):
        stream = stream_marts.stream_table(spark, f"{run}/landing", schemas.ENROLLMENTS)
        result = stream_marts.payments_stream(stream, fx.courses(spark), mart, f"{run}/checkpoint")
    got = {(r.date, r.course_id): (r.successful_payments, float(r.revenue)) for r in result.collect()}
    # Enrollments 2, 3, 6, 7 and 9 land within three days; enrollment 4 too.
    assert got == {
        (D(2025, 4, 1), 1): (1, 100.0),
        (D(2025, 4, 7), 1): (1, 100.0),
        (D(2025, 4, 7), 3): (1, 0.0),
        (D(2025, 4, 8), 1): (2, 200.0),
        (D(2025, 4, 8), 2): (1, 250.5),
    }


def test_funnel_stream_counts_equal_batch_counts(spark):
    run = tempfile.mkdtemp(prefix="stream-funnel-")
    users = spark.createDataFrame([(*r, fx.T(2025, 4, 9, 2)) for r in fx.USERS], schemas.USERS)
    # Enrollments land before their users, the user table after.
    enrollments = spark.createDataFrame([(*r, fx.T(2025, 4, 1, 2)) for r in fx.ENROLLMENTS], schemas.ENROLLMENTS)
    state = FunnelState(fx.sources(spark), run)
    result = None
    waves = zip(
        _land_in_two_waves(users, f"{run}/users", T(2025, 4, 5)),
        _land_in_two_waves(enrollments, f"{run}/enrollments", T(2025, 4, 5)),
    )
    for _ in waves:
        u = stream_marts.stream_table(spark, f"{run}/users", schemas.USERS)
        e = stream_marts.stream_table(spark, f"{run}/enrollments", schemas.ENROLLMENTS)
        result = stream_marts.funnel_counts_stream(u, e, state, f"{run}/checkpoint")
    want = funnel_ops.funnel_counts_by_source(users, enrollments, fx.sources(spark))
    assert as_bag(result.collect()) == as_bag(want.collect())


def test_incoming_user_stream_appends_each_id_once(spark):
    run = tempfile.mkdtemp(prefix="stream-ingest-")
    delivered = [
        (D(2025, 4, 10), 8, T(2025, 4, 10, 9), 30, 1, 1),
        (D(2025, 4, 10), 8, T(2025, 4, 10, 9), 30, 1, 1),
        (D(2025, 4, 10), 9, None, 31, 1, 2),
        (D(2025, 4, 10), 7, T(2025, 4, 8, 12), 40, 4, 2),
        (D(2025, 4, 11), 8, T(2025, 4, 10, 9), 30, 1, 1),
        (D(2025, 4, 11), 11, T(2025, 4, 11, 10), 22, 2, 3),
    ]
    incoming = spark.createDataFrame(delivered, schemas.INCOMING_USERS)
    appended = AppendLog(spark, f"{run}/appended", schemas.INCOMING_USERS)
    quarantine = VersionedTable(spark, f"{run}/quarantine", schemas.QUARANTINE)
    result = None
    for day in (D(2025, 4, 10), D(2025, 4, 11)):
        incoming.where(F.col("batch_day") == day).coalesce(1).write.mode("append").parquet(f"{run}/landing")
        stream = stream_marts.stream_table(spark, f"{run}/landing", schemas.INCOMING_USERS)
        result = stream_ingest.incoming_users_stream(stream, fx.users(spark), appended, quarantine, f"{run}/checkpoint")
    assert sorted((r.id, r.batch_day) for r in result.collect()) == [(8, D(2025, 4, 10)), (11, D(2025, 4, 11))]
    assert [(r.id, r.reason) for r in quarantine.read().collect()] == [(9, "missing_time")]
