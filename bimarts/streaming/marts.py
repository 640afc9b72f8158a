"""Marts kept current by Structured Streaming.

Each job reads a raw table as a file stream with a declared schema and keeps
its progress in a checkpoint folder, so a restart resumes after the last
committed micro-batch and neither loses nor repeats rows.  Aggregates live
in Spark's state store and reach the mart through ``foreachBatch`` as
upserts of the changed cells, which are idempotent when a batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bimarts import schemas
from bimarts.functions import day_of, status_filter
from bimarts.operators import loads
from bimarts.operators import registration as registration_ops
from bimarts.operators.payments import with_price
from bimarts.plans.funnel_state import FunnelState
from bimarts.sources.store import VersionedTable

# Allowed lateness: a row counts only if it landed before the start of this
# many days after its event day.
LATENESS_DAYS = 3
# Copies of a row share their landing time; state for an id is kept this
# long past the landing-time watermark.
DEDUP_DELAY = "1 day"


def stream_table(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 10_000) -> DataFrame:
    """A folder of Parquet files read as a stream, in arrival order, with a declared schema."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def within_lateness(event_ts: str, landed_ts: str = "loaded_at", days: int = LATENESS_DAYS) -> F.Column:
    """True when the row landed before ``days`` days after its event day began.

    The cut depends only on the row, so the result is the same whatever the
    arrival order or batch boundaries.
    """
    return F.col(event_ts).isNotNull() & (
        F.col(landed_ts) < F.date_add(day_of(event_ts), days).cast("timestamp_ntz")
    )


def _merge_into(mart: VersionedTable, keys: list[str]):
    """A micro-batch handler that upserts the changed cells into ``mart``.

    The batch is persisted while it is used twice (emptiness check and
    merge), so the streaming plan above it runs once per micro-batch.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if not batch.isEmpty():
                mart.write(loads.upsert(mart.read(), batch, keys))
        finally:
            batch.unpersist()

    return merge


def _run(stream: DataFrame, checkpoint: str, handler, mode: str = "update") -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def registrations_stream(users: DataFrame, mart: VersionedTable, checkpoint: str) -> DataFrame:
    """Keep the registration mart current from a users stream, dropping rows past the lateness cut."""
    kept = users.where(within_lateness("registered_at"))
    counts = registration_ops.registration_daily(kept)
    _run(counts, checkpoint, _merge_into(mart, registration_ops.REGISTRATION_KEYS))
    return mart.read()


def deduplicated_enrollments(enrollments: DataFrame) -> DataFrame:
    """Each enrollment id once; copies share their landing time, so state is bounded by the watermark.

    Watermarks need a zoned timestamp, so the wall-clock landing time is
    carried as one only for the de-duplication and dropped afterwards.
    """
    return (
        enrollments.withColumn("_landed", F.col("loaded_at").cast("timestamp"))
        .withWatermark("_landed", DEDUP_DELAY)
        .dropDuplicates(["id", "_landed"])
        .drop("_landed")
    )


def payments_stream(enrollments: DataFrame, courses: DataFrame, mart: VersionedTable, checkpoint: str) -> DataFrame:
    """Daily payments and revenue per course from an enrollments stream (no calendar filling)."""
    # Filtered first: the state of the de-duplication then holds payments only.
    paid = deduplicated_enrollments(
        enrollments.where(status_filter("payment_status", "paid") & within_lateness("enrolled_at"))
    )
    daily = (
        with_price(paid.select("id", "course_id", "enrolled_at"), courses)
        .groupBy(day_of("enrolled_at").alias("date"), "course_id")
        .agg(F.count(F.lit(1)).alias("successful_payments"), F.sum("price").cast("decimal(22,2)").alias("revenue"))
    )
    _run(daily, checkpoint, _merge_into(mart, ["date", "course_id"]))
    return mart.read()


def enrollments_dedup_stream(enrollments: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Stream raw enrollments into a clean copy with every id exactly once (Parquet file sink)."""
    query = (
        deduplicated_enrollments(enrollments)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return enrollments.sparkSession.read.schema(schemas.ENROLLMENTS).parquet(output)


def funnel_counts_stream(users: DataFrame, enrollments: DataFrame, state: FunnelState, checkpoint: str) -> DataFrame:
    """Funnel counts per source name, updated as users and enrollments stream in.

    Each micro-batch is folded to one row per user and moves the stored funnel
    on by what it changes, so an enrollment counts whether it arrives before or
    after its user.  The number of the micro-batch is its label in the store,
    which makes a replayed one a no-op.
    """
    events = users.select(F.lit(True).alias("is_user"), "id", "source_id").unionByName(
        enrollments.select(F.lit(False).alias("is_user"), "user_id", "payment_status"), allowMissingColumns=True
    )

    def move(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            state.update(batch.where("is_user"), batch.where("not is_user"), f"{batch_id:012d}")
        finally:
            batch.unpersist()

    _run(events, checkpoint, move, mode="append")
    return state.counts_before("~").where("not overall").drop("overall")
