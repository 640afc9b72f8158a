"""Joins of fact rows to a dimension when a few keys hold a large share of the facts.

A hash join sends every row of one key to one task, so a key with a third
of all enrollments would make one task do a third of the work.  The joins
here first find the hot keys (one partial aggregate over the key column,
plus one collected row count), then spread each hot key's fact rows over
``buckets`` salts and copy the matching dimension rows once per salt.
Cold keys keep salt 0 and join as usual.

The salt is a hash of a fact column (the enrollment id), not a random
number, so a retried task puts every row in the same bucket again.  The set
of hot keys is bounded by construction: a key is hot only when it holds at
least ``hot_share`` of the rows, so there are at most ``1 / hot_share`` of
them; they are collected as a short list and broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A key is hot when it holds at least this share of the fact rows.
HOT_SHARE = 0.01
# Number of salt buckets a hot key's rows are spread over.
SALT_BUCKETS = 32


def hot_keys(facts: DataFrame, key: str, hot_share: float = HOT_SHARE) -> DataFrame:
    """Keys holding at least ``hot_share`` of the rows (at most ``1 / hot_share`` of them).

    One aggregate over the key column gives the per-key counts; they are
    persisted on the executors while their total and the few hot keys are
    read, so the facts are scanned once.  Only the hot keys (a bounded list)
    reach the driver.
    """
    counts = facts.groupBy(F.col(key).alias("_hot_key")).agg(F.count(F.lit(1)).alias("_n")).persist()
    try:
        total = counts.agg(F.sum("_n")).first()[0] or 0
        # With the threshold at or above total * hot_share, at most
        # 1 / hot_share keys can reach it, so the limit never drops one.
        threshold = max(1, math.ceil(total * hot_share))
        limit = int(1 / hot_share) + 1
        keys = [r[0] for r in counts.where(F.col("_hot_key").isNotNull() & (F.col("_n") >= threshold)).limit(limit).collect()]
    finally:
        counts.unpersist()
    key_type = facts.schema[key].dataType
    return facts.sparkSession.createDataFrame([(k,) for k in keys], T.StructType([T.StructField("_hot_key", key_type)]))


def salted_join(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "inner",
    salt_from: str = "id",
    buckets: int = SALT_BUCKETS,
    hot_share: float = HOT_SHARE,
    counted: DataFrame | None = None,
) -> DataFrame:
    """``facts.join(dim, facts[fact_key] == dim[dim_key], how)`` with hot keys spread over salts.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``: each fact
    row carries exactly one salt and each hot dimension row exists once per
    salt, so every fact row meets its dimension rows exactly once.  The
    result has the columns the plain join would have.

    Keys are counted in ``facts``, or in ``counted`` if given: rows from which
    ``facts`` is computed by a shuffle, so that this shuffle does not run twice.
    """
    hot = F.broadcast(hot_keys(facts if counted is None else counted, fact_key, hot_share).withColumn("_is_hot", F.lit(True)))
    salted_facts = (
        facts.join(hot, facts[fact_key] == hot["_hot_key"], "left")
        .withColumn("_salt", _salt(F.col("_is_hot"), F.col(salt_from), buckets))
        .drop("_hot_key", "_is_hot")
    )
    spread = F.when(F.col("_is_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_dim = (
        dim.join(hot, dim[dim_key] == hot["_hot_key"], "left")
        .withColumn("_dim_salt", F.explode(spread))
        .drop("_hot_key", "_is_hot")
    )
    cond = (salted_facts[fact_key] == salted_dim[dim_key]) & (salted_facts["_salt"] == salted_dim["_dim_salt"])
    joined = salted_facts.join(salted_dim, cond, how)
    return joined.drop("_salt", "_dim_salt")


def _salt(is_hot: Column, source: Column, buckets: int) -> Column:
    return F.when(is_hot, F.pmod(F.xxhash64(source), F.lit(buckets)).cast("int")).otherwise(F.lit(0))
