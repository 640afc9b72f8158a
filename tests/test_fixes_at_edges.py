"""Edge cases of times, groups and appends, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bimarts.functions import minutes_between
from bimarts.operators.payers import approx_distinct_payers_by_source
from bimarts.operators.propensity import payment_labels
from bimarts.sources.store import VersionedTable, new_run_dir

USERS = "id long, registered_at timestamp_ntz, source_id int"
ENROLLMENTS = "id long, user_id long, course_id int, enrolled_at timestamp_ntz, payment_status string"


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "America/New_York"])
def test_minutes_follow_the_wall_clock_in_every_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = [("2025-03-30 02:30:00", "2025-03-30 04:30:00"), ("2025-03-09 01:59:30", "2025-03-10 03:00:00")]
        df = spark.createDataFrame(times, "a string, b string").select(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz"))
        assert sorted(r[0] for r in df.select(minutes_between("a", "b")).collect()) == [120, 1500]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_payments_count_for_propensity_to_the_second(spark):
    start = dt.datetime(2025, 5, 1, 12)
    users = spark.createDataFrame([(1, start, 1), (2, start, 1)], USERS)
    late = [(i, i, 1, start + dt.timedelta(days=28, seconds=i - 1), "paid") for i in (1, 2)]
    got = payment_labels(users, spark.createDataFrame(late, ENROLLMENTS)).collect()
    assert {r.user_id: r.label for r in got} == {1: 1, 2: 0}


def test_payments_without_a_user_keep_their_group(spark):
    users = spark.createDataFrame([(1, None, 1)], USERS)
    paid = spark.createDataFrame([(1, 1, 1, None, "paid"), (2, None, 1, None, "paid")], ENROLLMENTS)
    sources = spark.createDataFrame([(1, "ads")], "id int, source string")
    got = {r.source: r.est_payers for r in approx_distinct_payers_by_source(users, paid, sources).collect()}
    assert got == {"ads": 1.0, None: 0.0}


def test_an_unfinished_append_is_invisible_and_its_rerun_is_whole(spark):
    table = VersionedTable(spark, new_run_dir(spark, "append"), spark.range(1).schema)
    table.write(spark.range(3))
    # What a write leaves behind that stopped before its commit: files without the success marker.
    spark.range(3, 4).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(table._dir(2))
    assert table.read().count() == 3
    table.append(spark.range(3, 6))
    assert sorted(r.id for r in table.read().collect()) == list(range(6))
