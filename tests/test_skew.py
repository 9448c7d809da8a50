"""Correctness and task balance of joins and rankings when a hot key holds a third of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    nullif,
    row_number,
    spark_partition_id,
)

from tests.support.compare import assert_rows_equal
from tonegrove import skew

N_ROWS = 30_000


@pytest.fixture
def facts(spark, monkeypatch):
    monkeypatch.setattr(skew, "FEW_ROWS", 0)
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 ELSE int(id % 1000) END AS key"
    return spark.range(N_ROWS).selectExpr(key_expr, "md5(string(id)) AS name", "id")


@pytest.fixture
def uncoalesced(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def max_hot_key_task_fraction(df):
    rows = df.withColumn("task", spark_partition_id()).collect()
    partition_ids = [row.task for row in rows if row.key == 7]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.mark.parametrize("keys", [[], ["key"], ["vector"]])
def test_number_rows_matches_window_row_number(facts, monkeypatch, keys):
    facts = facts.withColumn("vector", expr("array(key / 7, 0.5D)"))
    monkeypatch.setattr(skew, "SLICE_ROWS", 500)
    order = [-length(col("id")), "name"]
    expected_pos = row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    assert_rows_equal(
        skew.number_rows(facts, keys, order), facts.withColumn("pos", expected_pos)
    )


def test_number_rows_handles_max_slices(spark, monkeypatch):
    monkeypatch.setattr(skew, "SLICE_ROWS", 1)
    df = spark.range(skew.MAX_SLICES * skew.SAMPLES_PER_SLICE).selectExpr(
        "id", "id % 3 AS key"
    )
    numbered = skew.number_rows(df, ["key"], ["id"])
    assert numbered.filter("pos = id DIV 3").count() == df.count()


def test_number_rows_redistributes_hot_key_from_single_partition(
    facts, monkeypatch, uncoalesced
):
    monkeypatch.setattr(skew, "SLICE_ROWS", 200)
    numbered = skew.number_rows(facts.repartition(8, "key"), ["key"], ["id"])
    assert max_hot_key_task_fraction(numbered) < 0.35


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, facts, nothing_small, how):
    facts = facts.withColumn("key", nullif("key", lit(8)))
    lookup = spark.range(500).selectExpr("id AS key", "-id AS value")
    expected = facts.join(lookup, "key", how)
    assert_rows_equal(skew.join_lookup(facts, lookup, ["key"], how), expected)


def test_join_is_salted_when_lookup_exceeds_broadcast_limit(
    spark, facts, nothing_small, uncoalesced
):
    lookup = spark.range(1000).selectExpr("int(id) AS key", "-id AS value")
    assert max_hot_key_task_fraction(skew.join_lookup(facts, lookup, ["key"])) < 0.5


def test_fits_broadcast_accounts_for_large_values(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 10_000)
    assert skew.fits_broadcast(spark.range(100))
    nested_expr = "struct(array_repeat(struct(1, 2), 5))"
    for value_expr in (
        "repeat('x', 200)",
        "sequence(1, 50)",
        "array(repeat('x', 200))",
        nested_expr,
    ):
        assert not skew.fits_broadcast(
            spark.range(100).selectExpr(f"{value_expr} AS value")
        )


@pytest.mark.parametrize("n", [3, skew.MAP_SIDE_LIMIT, 2500])
def test_top_per_group_avoids_shuffling_whole_group_to_one_partition(facts, n):
    top_df = skew.top_per_group(facts, ["key"], ["name"], n)
    expected_rank = row_number().over(Window.partitionBy("key").orderBy("name"))
    assert_rows_equal(
        top_df, facts.withColumn("rank", expected_rank).filter(col("rank") <= n)
    )
    plan = top_df._jdf.queryExecution().executedPlan().toString()
    assert f"{n}, Partial" in plan or "_slice" in plan
