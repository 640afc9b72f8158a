"""A conversion funnel kept current from each day's new rows alone.

A user's stages only ever turn true: whoever had a trial keeps it.  The funnel
therefore needs no old enrollments.  It keeps one fact per user and change (is
stored, source, had a trial, has paid) in a log, where later rows add to
earlier ones.  A day reads what the log knows of the users in its new rows,
adds their changes, and moves the counts by the difference.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bimarts import schemas
from bimarts.functions import OVERALL_LABEL
from bimarts.operators.funnel import COUNT_COLUMNS, funnel_user_stages
from bimarts.operators.registration import with_source_name
from bimarts.plans import ingest
from bimarts.sources.store import AppendLog, Store, reliable_checkpoint
from bimarts.sources.tables import rows_with_keys

# The label of the first state; it sorts before those of all days and micro-batches.
START = "0"
_FLAGS = ["is_user", "had_trial", "had_paid"]


def merged(rows: DataFrame) -> DataFrame:
    """One row per user from any number of partial ones: a flag holds if any row has it."""
    return rows.groupBy("user_id").agg(F.max("source_id").alias("source_id"), *[F.bool_or(c).alias(c) for c in _FLAGS])


def user_changes(users: DataFrame, enrollments: DataFrame) -> DataFrame:
    """What rows of users and enrollments say about each user, stored or not."""
    no = F.lit(False)
    known = users.select(F.col("id").alias("user_id"), "source_id", F.lit(True).alias("is_user"), no.alias("had_trial"), no.alias("had_paid"))
    stages = funnel_user_stages(enrollments).select(
        "user_id", F.lit(None).cast("int").alias("source_id"), no.alias("is_user"), "had_trial", "had_paid"
    )
    return merged(known.unionByName(stages))


def moved_counts(counts: DataFrame, rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``counts`` plus those of user ``rows``, each taken ``sign`` times, per source name and overall.

    Only stored users count for a source; overall, every enrolling user does.
    """
    flags = [F.col("is_user"), F.col("had_trial"), F.col("had_trial") & F.col("had_paid"), F.col("had_paid")]
    cells = with_source_name(rows, sources).groupBy("is_user", "source").agg(
        *[F.sum(F.when(flag, F.col("sign")).otherwise(0)).alias(name) for flag, name in zip(flags, COUNT_COLUMNS)]
    )
    overall = F.struct(F.lit(True).alias("overall"), F.lit(OVERALL_LABEL).alias("source"))
    own = F.struct(F.lit(False).alias("overall"), F.col("source"))
    targets = F.when(F.col("is_user"), F.array(own, overall)).otherwise(F.array(overall))
    stacked = counts.unionByName(cells.select(F.inline(targets), *COUNT_COLUMNS))
    return stacked.groupBy("overall", "source").agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS])


class FunnelState:
    """The stored stages of all users and the counts after every batch, below the folder ``root``.

    Batches have labels that sort in the order of their arrival.
    """

    def __init__(self, sources: DataFrame, root: str):
        self.sources = sources
        self.users = AppendLog(sources.sparkSession, f"{root}/funnel_users", schemas.FUNNEL_USERS)
        self.counts = AppendLog(sources.sparkSession, f"{root}/funnel_counts", schemas.FUNNEL_COUNTS)

    def counts_before(self, label: str) -> DataFrame:
        """The counts after the last batch before ``label``: ``overall``, ``source`` and the four counts."""
        rows = self.counts.read()
        earlier = [r.batch for r in rows.select("batch").distinct().collect() if r.batch < label]
        if not earlier:
            return rows.sparkSession.createDataFrame([(True, OVERALL_LABEL, 0, 0, 0, 0)], schemas.FUNNEL_COUNTS)
        return rows.where(F.col("batch") == max(earlier)).drop("batch")

    def start(self, users: DataFrame, enrollments: DataFrame) -> None:
        """Build the stages and the first counts from tables as they stand."""
        self.users.append(user_changes(users, enrollments), START)
        rows = self.users.read().withColumn("sign", F.lit(1))
        self.counts.append(moved_counts(self.counts_before(START), rows, self.sources), START)

    def update(self, users: DataFrame, enrollments: DataFrame, label: str) -> None:
        """Move the funnel on by new rows, the batch ``label``.

        The counts are written last and mark the batch as done, so a repeated
        update changes nothing, and one that stopped half-way can be repeated.
        """
        if not self.counts.read().where(F.col("batch") == label).isEmpty():
            return
        changes = reliable_checkpoint(user_changes(users, enrollments))
        recorded = self.users.read()
        known = recorded.where(F.col("batch") != label).drop("batch")
        before = merged(rows_with_keys(known, changes.select("user_id"), "user_id"))
        after = merged(before.unionByName(changes))
        rows = before.withColumn("sign", F.lit(-1)).unionByName(after.withColumn("sign", F.lit(1)))
        moved = reliable_checkpoint(moved_counts(self.counts_before(label), rows, self.sources))
        if recorded.where(F.col("batch") == label).isEmpty():
            self.users.append(changes, label)
        self.counts.append(moved, label)

    def repeat(self, label: str) -> None:
        """Record for a batch without new rows that the counts stayed as they were."""
        self.counts.append(self.counts_before(label), label)


def replay(store: Store, days: list[dt.date]) -> DataFrame:
    """Start from the stored tables, ingest the batch ``days`` in order and update the funnel after each.

    Returns the counts after every day, per source name and overall.  A day
    that the ingest guard blocks appends nothing and repeats the counts before it.
    """
    state = FunnelState(store.dim("sources"), f"{store.root}/cdm")
    state.start(store.raw("users"), store.raw("enrollments"))
    for day in days:
        label = day.isoformat()
        if ingest.run_ingest_day(store, store.dim("incoming_users"), store.dim("incoming_enrollments"), day)[0]:
            new = [store.appended(name).read().where(F.col("batch") == label) for name in ("users", "enrollments")]
            state.update(*new, label)
        else:
            state.repeat(label)
    counts = state.counts.read().where(F.col("batch") != START)
    return counts.select(F.col("batch").cast("date").alias("batch_day"), "overall", "source", *COUNT_COLUMNS)


# The same counts without any state: every day takes the stored rows and all rows ingested up to it.
FUNNEL_INCREMENTAL_REPLAY_SQL = """
WITH days AS (SELECT batch_day FROM incoming_users UNION SELECT batch_day FROM incoming_enrollments),
open_days AS (
  SELECT batch_day FROM days
  WHERE batch_day NOT IN (SELECT CAST(registered_at AS DATE) FROM users WHERE registered_at IS NOT NULL)
    AND batch_day NOT IN (SELECT CAST(enrolled_at AS DATE) FROM enrollments WHERE enrolled_at IS NOT NULL)
),
people AS (
  SELECT id, source_id, DATE '1900-01-01' AS since FROM users
  UNION ALL
  SELECT id, arg_min(source_id, batch_day), min(batch_day) FROM incoming_users SEMI JOIN open_days USING (batch_day)
  WHERE registered_at < batch_day + INTERVAL 1 DAY AND id NOT IN (SELECT id FROM users) GROUP BY id
),
courses_taken AS (
  SELECT user_id, payment_status, DATE '1900-01-01' AS since FROM enrollments
  UNION ALL
  SELECT user_id, payment_status, batch_day FROM (
    SELECT DISTINCT ON (id) * FROM incoming_enrollments SEMI JOIN open_days USING (batch_day)
    WHERE user_id IS NOT NULL AND enrolled_at < batch_day + INTERVAL 1 DAY AND id NOT IN (SELECT id FROM enrollments)
    ORDER BY id, batch_day)
),
stages AS (
  SELECT batch_day, user_id, coalesce(bool_or(payment_status = 'free_trial'), false) AS t,
         coalesce(bool_or(payment_status = 'paid'), false) AS p
  FROM days JOIN courses_taken ON since <= batch_day WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT d.batch_day, false AS overall, source, count(*) AS registered, count(*) FILTER (WHERE t) AS trial,
       count(*) FILTER (WHERE t AND p) AS trial_and_paid, count(*) FILTER (WHERE p) AS paid
FROM days d JOIN people ON since <= d.batch_day LEFT JOIN sources ON sources.id = source_id
LEFT JOIN stages s ON s.batch_day = d.batch_day AND s.user_id = people.id GROUP BY ALL
UNION ALL
SELECT d.batch_day, true, 'общая', (SELECT count(*) FROM people WHERE since <= d.batch_day), count(*) FILTER (WHERE t),
       count(*) FILTER (WHERE t AND p), count(*) FILTER (WHERE p)
FROM days d LEFT JOIN stages s ON s.batch_day = d.batch_day GROUP BY d.batch_day
"""
