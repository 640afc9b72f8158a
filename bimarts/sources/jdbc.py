"""Database connectors: extract from the source database, bulk-load the serving database.

These use Spark's JDBC data source, so the driver jar of the target
database must be on the classpath.  Extracts of fact tables are split into
parallel range reads on a numeric column; date filters are applied with
``where`` so Spark hands them to the database instead of reading every row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows per insert batch when loading the serving database.
WRITE_BATCH_ROWS = 10_000


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    columns: list[str] | None = None,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table; with a partition column, as ``num_partitions`` parallel range reads."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    return df.select(*columns) if columns else df


def jdbc_scan_since(
    spark: SparkSession,
    url: str,
    table: str,
    cutoff: dt.date,
    column: str = "date",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Rows of a mart dated on or after ``cutoff``; the comparison is evaluated by the database."""
    return jdbc_scan(spark, url, table, properties=properties).where(F.col(column) >= F.lit(cutoff))


def jdbc_sink(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    properties: dict[str, str] | None = None,
    batch_rows: int = WRITE_BATCH_ROWS,
) -> None:
    """Bulk-insert ``df`` into a database table.

    ``mode='overwrite'`` truncates the table and keeps its definition.  The
    database applies each task's batches in its own transaction, so a
    failed load can leave a partial table; reload the whole mart then.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_rows)
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()


def export_marts(marts: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None) -> None:
    """Load every mart into the serving table of the same name, replacing its rows."""
    for table, df in marts.items():
        jdbc_sink(df, url, table, mode="overwrite", properties=properties)
