"""Salted joins give exactly the rows of plain joins, also when one key holds most of the facts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bimarts.operators.skew import hot_keys, salted_join
from tests.conftest import as_bag


@pytest.fixture(scope="module")
def facts(spark):
    # Made up for the test: key 1 holds 3,000 of 3,400 rows, keys 2..9 the
    # rest, key 50 has no dimension row, and some rows have no key.
    rows = [(i, 1 if i < 3000 else (i % 10 if i % 37 else None), i % 7) for i in range(3400)]
    rows += [(5000 + i, 50, 0) for i in range(5)]
    return spark.createDataFrame(rows, "id long, user_id long, v int")


@pytest.fixture(scope="module")
def dim(spark):
    return spark.createDataFrame([(k, f"name-{k}") for k in range(1, 10)], "uid long, name string")


def test_hot_keys_are_the_heavy_ones(facts):
    assert [r[0] for r in hot_keys(facts, "user_id", 0.2).collect()] == [1]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(facts, dim, how):
    plain = facts.join(dim, facts["user_id"] == dim["uid"], how)
    salted = salted_join(facts, dim, "user_id", "uid", how, buckets=8, hot_share=0.2)
    assert salted.columns == plain.columns
    assert as_bag(salted.collect()) == as_bag(plain.collect())


def test_salted_rows_of_a_hot_key_spread_over_tasks(spark, facts, dim):
    """In a shuffle join the hot key's rows reach several tasks instead of one."""
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        salted = salted_join(facts, dim, "user_id", "uid", "inner", buckets=8, hot_share=0.2)
        plain = facts.join(dim, facts["user_id"] == dim["uid"], "inner")

        def tasks_of_hot_key(df):
            return df.where(F.col("user_id") == 1).groupBy(F.spark_partition_id()).count().count()

        assert tasks_of_hot_key(plain) == 1
        assert tasks_of_hot_key(salted) > 1
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)
