"""Corrections of stored enrollments as a log that readers resolve.

A delivered correction does not rewrite the stored enrollments: each day's
valid rows are appended to a log, and a reader takes for every enrollment the
latest row up to the day it asks for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bimarts import schemas
from bimarts.operators import loads, quality
from bimarts.sources.store import AppendLog, Store
from bimarts.sources.tables import rows_with_keys


def corrections_log(store: Store) -> AppendLog:
    return AppendLog(store.spark, f"{store.root}/raw/enrollment_corrections", schemas.ENROLLMENT_VALUES)


def append_corrections(store: Store, incoming_enrollments: DataFrame, day: dt.date) -> None:
    """Append the valid rows delivered on ``day``; a day that is in the log already is left as it is."""
    log = corrections_log(store)
    if log.read().where(F.col("batch") == day.isoformat()).isEmpty():
        batch = quality.valid_incoming_enrollments(incoming_enrollments.where(F.col("batch_day") == F.lit(day)))
        log.append(batch.select("id", *loads.ENROLLMENT_VALUES).dropDuplicates(["id"]), day.isoformat())


def enrollments_as_of(store: Store, day: dt.date) -> DataFrame:
    """Every enrollment once, as known at the end of feed day ``day``."""
    known = corrections_log(store).read().where(F.col("batch") <= day.isoformat())
    latest = loads.latest_per_key(known, "id", "batch", loads.ENROLLMENT_VALUES)
    stored = store.dim("enrollments").select("id", *loads.ENROLLMENT_VALUES).dropDuplicates(["id"])
    return loads.upsert(stored, latest, ["id"])


def status_by_day(enrollments: DataFrame, corrections: DataFrame, days: list[dt.date]) -> DataFrame:
    """Enrollments standing in and moving between payment statuses after each of ``days``.

    ``corrections`` has ``id``, ``batch`` and ``payment_status``.  Only enrollments
    that are in it are followed day by day; the stored ones are counted once per
    status, and the days' movements are added up from there.
    """
    stored = enrollments.select("id", "payment_status").dropDuplicates(["id"])
    first = rows_with_keys(enrollments.select("id", "payment_status"), corrections.select("id").distinct(), "id").dropDuplicates(["id"])
    by_day = Window.partitionBy("id").orderBy("batch")
    steps = (
        corrections.select("id", "batch", "payment_status")
        .unionByName(first.withColumn("batch", F.lit("")))
        .withColumn("before", F.lag("payment_status").over(by_day))
        .withColumn("is_new", F.row_number().over(by_day) == 1)
        .where((F.col("batch") != "") & (F.col("is_new") | ~F.col("before").eqNullSafe(F.col("payment_status"))))
    )

    def move(status: str, arrived, switched_in, switched_out):
        flags = {"arrived": arrived, "switched_in": switched_in, "switched_out": switched_out}
        return F.struct(F.col(status).alias("payment_status"), *[F.lit(v).cast("long").alias(c) for c, v in flags.items()])

    moves = F.when(F.col("is_new"), F.array(move("payment_status", 1, 0, 0))).otherwise(
        F.array(move("payment_status", 0, 1, 0), move("before", 0, 0, 1))
    )
    moved = steps.select(F.to_date("batch").alias("batch_day"), F.inline(moves))
    start = stored.groupBy("payment_status").agg(F.count(F.lit(1)).alias("stored"))
    # Every status gets a row for every day, so that the running sums have no gaps.
    every_day = F.explode(F.array(*[F.lit(d) for d in days])).alias("batch_day")
    statuses = start.unionByName(moved.select("payment_status", F.lit(0).cast("long").alias("stored")))
    frame = statuses.groupBy("payment_status").agg(F.sum("stored").alias("stored")).select("*", every_day)
    counts = ["stored", "arrived", "switched_in", "switched_out"]
    cells = (
        frame.unionByName(moved, allowMissingColumns=True)
        .groupBy("payment_status", "batch_day")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    )
    change = F.col("arrived") + F.col("switched_in") - F.col("switched_out")
    running = Window.partitionBy("payment_status").orderBy("batch_day")
    now = F.col("stored") + F.sum(change).over(running)
    return (
        cells.withColumn("enrollments", now)
        .where((F.col("enrollments") > 0) | (F.col("enrollments") - change > 0))
        .select("batch_day", "payment_status", "enrollments", "arrived", "switched_in", "switched_out")
    )


def replay_corrections(store: Store) -> DataFrame:
    """Log the corrections of every feed day in order, and report the statuses after each."""
    incoming = store.dim("incoming_enrollments")
    days = sorted(r.batch_day for r in incoming.select("batch_day").distinct().collect())
    for day in days:
        append_corrections(store, incoming, day)
    return status_by_day(store.dim("enrollments"), corrections_log(store).read(), days)


ENROLLMENT_STATUS_BY_FEED_DAY_SQL = """
WITH days AS (SELECT DISTINCT batch_day AS day FROM incoming_enrollments),
rows_of AS (
  SELECT DISTINCT id, payment_status, DATE '1900-01-01' AS day FROM enrollments
  UNION ALL
  SELECT DISTINCT id, payment_status, batch_day FROM incoming_enrollments
  WHERE user_id IS NOT NULL AND enrolled_at IS NOT NULL AND enrolled_at < batch_day + INTERVAL 1 DAY
),
states AS (
  SELECT d.day, r.id, arg_max(coalesce(r.payment_status, '<none>'), r.day) AS now,
         arg_max(coalesce(r.payment_status, '<none>'), r.day) FILTER (WHERE r.day < d.day) AS was
  FROM days d JOIN rows_of r ON r.day <= d.day GROUP BY ALL
),
cells AS (
  SELECT day, now AS status, 1 AS standing, was IS NULL AS arrived, was <> now AS came, false AS went FROM states
  UNION ALL
  SELECT day, was, 0, false, false, was <> now FROM states WHERE was IS NOT NULL
)
SELECT day AS batch_day, nullif(status, '<none>') AS payment_status, CAST(sum(standing) AS BIGINT) AS enrollments,
       count(*) FILTER (WHERE arrived) AS arrived, count(*) FILTER (WHERE came) AS switched_in,
       count(*) FILTER (WHERE went) AS switched_out
FROM cells GROUP BY day, status
"""
