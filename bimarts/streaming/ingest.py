"""Continuous ingest of delivered users into the raw users table, exactly once per id."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bimarts.operators import loads, quality
from bimarts.sources.store import AppendLog, VersionedTable, reliable_checkpoint


def incoming_users_stream(
    incoming: DataFrame,
    stored_users: DataFrame,
    appended: AppendLog,
    quarantine: VersionedTable,
    checkpoint: str,
) -> DataFrame:
    """Append valid new delivered users as they arrive; quarantine the invalid ones.

    Every micro-batch is validated; its valid rows whose id is neither
    stored nor appended before are appended under the batch's own label,
    earliest delivery first.  A replayed micro-batch finds its ids already
    appended and its rejects already listed, so each lands exactly once across
    restarts.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rejected = quality.rejected_users(batch)
        quarantine.write(loads.upsert(quarantine.read(), rejected, ["table_name", "batch_day", "id"]))
        valid = quality.valid_incoming_users(batch)
        earliest = loads.latest_per_key(valid, "id", "batch_day", ["batch_day", *loads.USER_VALUES], earliest=True)
        known = stored_users.select("id").unionByName(appended.read().select("id"))
        fresh = loads.drop_existing_keys(earliest, known)
        appended.append(reliable_checkpoint(fresh), f"stream-{batch_id:08d}")

    query = (
        incoming.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return appended.read().drop("batch")

