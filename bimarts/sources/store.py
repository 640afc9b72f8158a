"""A small versioned Parquet store for marts, serving copies and raw appends.

Plain Parquet has no DELETE or MERGE, and overwriting a path that the same
plan reads fails and leaves it empty.  The store therefore never rewrites a
directory in place:

* a :class:`VersionedTable` writes every new state to a fresh ``v=NNNNNN``
  directory and readers take the newest version that committed (has Spark's
  ``_SUCCESS`` marker).  A reader sees the old or the new table, never an
  empty or partial one, and a failed write is simply ignored;
* a version that replaces only some dates of a mart is a patch,
  ``p=NNNNNN``: readers take each date from the newest patch that names it, and
  all others from the last complete version, whose files stay untouched;
* an :class:`AppendLog` adds files under ``batch=<label>`` partitions, so a
  retried batch can see exactly what an earlier attempt already landed.

Nothing here deletes data: old versions stay until an operator removes them.
All paths go through the Hadoop file system of the session, so the same code
works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bimarts import schemas
from bimarts.sources.tables import read_table

_VERSION_PREFIX = "v="
_PATCH_PREFIX = "p="
_SUCCESS = "_SUCCESS"


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    Intermediate tables and checkpoints go there so that every executor can
    read them; a machine-local temporary folder would not survive on a cluster.
    """
    folder = None
    try:
        folder = spark.sparkContext.getCheckpointDir()
    except Exception:
        folder = None
    folder = folder or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        # A single-machine session has no shared storage to name; give it a
        # fresh folder of its own.
        folder = tempfile.mkdtemp(prefix="bimarts-checkpoints-")
        spark.sparkContext.setCheckpointDir(folder)
        folder = spark.sparkContext.getCheckpointDir() or folder
    return folder.rstrip("/")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A lost executor then costs a re-read of the checkpoint, not a recompute;
    values that must not change on a retry (range boundaries, positions,
    the rows of a batch about to be appended) stay fixed.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the scratch root for one run."""
    return f"{scratch_root(spark)}/bimarts/{label}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def _child_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


class VersionedTable:
    """A table whose every write is a new immutable version.

    ``ordered_by`` names the date column of a mart.  Its files are then written
    in the order of that column, so that their date ranges do not overlap and a
    reader of a few days opens only the files that hold them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, ordered_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.ordered_by = ordered_by

    def _numbers(self, prefix: str = _VERSION_PREFIX) -> list[int]:
        names = [n for n in _child_dirs(self.spark, self.path) if n.startswith(prefix)]
        return sorted(int(n[len(prefix) :]) for n in names if n[len(prefix) :].isdigit())

    def _dir(self, number: int, prefix: str = _VERSION_PREFIX) -> str:
        return f"{self.path}/{prefix}{number:06d}"

    def _next_number(self) -> int:
        return max([0, *self._numbers(), *self._numbers(_PATCH_PREFIX)]) + 1

    def current_version(self) -> int | None:
        """The newest version that committed; checked from the newest down, so one look usually suffices."""
        for number in reversed(self._numbers()):
            if path_exists(self.spark, f"{self._dir(number)}/{_SUCCESS}"):
                return number
        return None

    def current_patches(self) -> list[int]:
        """The committed patches of the current version, oldest first."""
        after = self.current_version() or 0
        patches = [n for n in self._numbers(_PATCH_PREFIX) if n > after]
        return [n for n in patches if path_exists(self.spark, f"{self._dir(n, _PATCH_PREFIX)}/{_SUCCESS}")]

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self) -> DataFrame:
        """The newest committed version with its patches, or an empty frame before the first write."""
        number = self.current_version()
        if number is None:
            return empty_frame(self.spark, self.schema)
        whole = self.spark.read.schema(self.schema).parquet(self._dir(number))
        patches = self.current_patches()
        return self._patched(whole, patches) if patches else whole

    def _patched(self, whole: DataFrame, patches: list[int]) -> DataFrame:
        fields = [*self.schema.fields, T.StructField("_replaced", T.BooleanType()), T.StructField("p", T.IntegerType())]
        paths = [self._dir(n, _PATCH_PREFIX) for n in patches]
        rows = self.spark.read.schema(T.StructType(fields)).option("basePath", self.path).parquet(*paths)
        # One row for each date ever replaced, which is far fewer than a mart has rows.
        newest = rows.where("_replaced").groupBy(F.col(self.ordered_by).alias("_date")).agg(F.max("p").alias("_p"))
        same_date = F.col(self.ordered_by).eqNullSafe(F.col("_date"))
        current = rows.where("not _replaced").join(F.broadcast(newest), same_date & (F.col("p") == F.col("_p")), "left_semi")
        kept = whole.join(F.broadcast(newest), same_date, "left_anti")
        return kept.unionByName(current.select(*self.schema.names))

    def write(self, df: DataFrame) -> DataFrame:
        """Commit ``df`` as the next version (full replacement) and return it as stored.

        The new data is written completely before it becomes current, so the
        old state stays readable until then.
        """
        self._save(df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]), self._dir(self._next_number()))
        return self.read()

    def replace_dates(self, dates: DataFrame, df: DataFrame) -> DataFrame:
        """Commit ``df`` as the new rows of the given ``dates`` (one column; NULL is a date of its own).

        A date without rows in ``df`` becomes empty.  Nothing else is rewritten.
        """
        marks = dates.select(F.col(dates.columns[0]).alias(self.ordered_by), F.lit(True).alias("_replaced"))
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields], F.lit(False).alias("_replaced"))
        self._save(rows.unionByName(marks, allowMissingColumns=True), self._dir(self._next_number(), _PATCH_PREFIX))
        return self.read()

    def _save(self, df: DataFrame, target: str) -> None:
        if self.ordered_by:
            df = df.repartitionByRange(self.ordered_by).sortWithinPartitions(self.ordered_by)
        df.write.mode("errorifexists").parquet(target)

    def append(self, df: DataFrame) -> DataFrame:
        """Commit the current rows and ``df`` together as the next version.

        Readers see all of the new rows or none, also if the write stops half-way.
        """
        return self.write(self.read().unionByName(df.select(*self.schema.names)))


class AppendLog:
    """Rows appended in labelled batches under ``batch=<label>`` partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def read(self) -> DataFrame:
        """All appended rows with their ``batch`` label."""
        full = T.StructType(self.schema.fields + [T.StructField("batch", T.StringType(), True)])
        if not any(name.startswith("batch=") for name in _child_dirs(self.spark, self.path)):
            return empty_frame(self.spark, full)
        return self.spark.read.schema(full).parquet(self.path)

    def batches(self) -> set[str]:
        """The labels under which rows were appended."""
        names = _child_dirs(self.spark, self.path)
        return {name.removeprefix("batch=") for name in names if name.startswith("batch=")}

    def append(self, df: DataFrame, batch: str) -> None:
        cols = [F.col(f.name).cast(f.dataType) for f in self.schema.fields]
        (
            df.select(*cols, F.lit(batch).alias("batch"))
            .write.mode("append")
            .partitionBy("batch")
            .parquet(self.path)
        )


class Store:
    """The warehouse of one deployment.

    ``base`` is the folder of stored raw tables as delivered (read-only);
    ``root`` receives everything the jobs write: appended raw rows, marts,
    serving copies, quarantine and the audit row.
    """

    def __init__(self, spark: SparkSession, root: str, base: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.rstrip("/")

    def table(self, name: str, schema: T.StructType, ordered_by: str | None = None) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}", schema, ordered_by)

    def appended(self, name: str) -> AppendLog:
        return AppendLog(self.spark, f"{self.root}/raw/{name}", schemas.RAW_TABLES[name])

    def raw(self, name: str) -> DataFrame:
        """A raw table: the stored rows plus every batch appended by ingest."""
        base = read_table(self.spark, self.base, name)
        if name not in ("users", "enrollments"):
            return base
        return base.unionByName(self.appended(name).read().drop("batch"))

    def dim(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)
