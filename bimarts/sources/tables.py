"""Reading the raw and dimension tables (table scans with declared schemas)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bimarts import schemas

# Largest computed side of a join that is sent whole to every task.
BROADCAST_BYTES = 64 << 20


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with its declared schema, keeping only ``columns``.

    Selecting the columns here lets Catalyst prune the Parquet read schema.
    """
    df = spark.read.schema(schemas.RAW_TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a computed ``df`` of fixed-width columns for broadcast if it takes at most ``max_bytes``.

    For keys derived from a delivery, whose size Spark cannot tell from file
    statistics.  The rows are counted in parallel, 16 bytes are allowed for
    each and 8 for each of its columns; a larger ``df`` is returned unchanged
    and joined by shuffle.  Tables read from files need no mark: Spark knows
    their bytes.
    """
    return F.broadcast(df) if df.count() * (16 + 8 * len(df.columns)) <= max_bytes else df


def rows_with_keys(table: DataFrame, keys: DataFrame, key: str, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """The rows of ``table`` whose ``key`` is among the distinct ``keys`` (one column of a delivery).

    The smallest and largest key go to the scan as a range, so that files and
    row groups outside it are not read.  The keys are broadcast if they take at
    most ``max_bytes``; the table is then not shuffled.
    """
    own = F.col(keys.columns[0])
    count, least, most = keys.agg(F.count(own), F.min(own), F.max(own)).first()
    if not count:
        return table.where(F.lit(False))
    renamed = keys.select(own.alias("_wanted"))
    near = table.where(F.col(key).between(F.lit(least), F.lit(most)))
    return near.join(F.broadcast(renamed) if count * 24 <= max_bytes else renamed, F.col(key) == F.col("_wanted"), "left_semi")
