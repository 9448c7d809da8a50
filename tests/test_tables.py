"""Output table behaviour under repeated, failed and partial writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support.compare import assert_rows_equal
from tonegrove.runtime import (
    materialize,
    shared_folder,
    create_small_dataframe,
    run_concurrently,
)
from tonegrove.sources.tables import Table
from tonegrove.sources.workspace import Workspace

SCHEMA = "key int, value string"


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_dataframe(spark, values, SCHEMA)


@pytest.fixture
def opened(spark, tmp_path):
    return lambda *key_cols: Table(spark, str(tmp_path / "a table"), SCHEMA, key_cols)


def test_table_is_empty_until_written(spark, opened, tmp_path):
    assert not opened().exists()
    assert opened().read().collect() == []
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "undeclared")).read()


def test_tagged_append_is_idempotent_across_restarts(opened, rows):
    opened().append(rows((1, "a")), "first")
    opened().append(rows((1, "a")), "first")
    opened().append(rows((1, "a")))
    assert_rows_equal(opened().read(), [(1, "a"), (1, "a")])


def test_failed_write_preserves_previous_version_and_can_be_retried(
    spark, opened, rows
):
    previous_df = opened().replace(rows((1, "old")))
    failing_df = spark.range(8).selectExpr(
        "int(id) AS key", "string(assert_true(id < 7)) AS value"
    )
    with pytest.raises(Exception, match="is not true"):
        opened().replace(failing_df, "next")
    assert_rows_equal(opened().read(), [(1, "old")])
    assert_rows_equal(opened().replace(rows((2, "new")), "next"), [(2, "new")])
    assert_rows_equal(previous_df, [(1, "old")])


def test_read_ignores_uncommitted_files(opened, rows):
    table = opened()
    table.append(rows((1, "kept")))
    table.append(rows((2, "cut short")), "second")
    Path(table.folders()[-1], "_SUCCESS").unlink()
    assert_rows_equal(opened().read(), [(1, "kept")])
    opened().append(rows((2, "again")), "second")
    assert_rows_equal(opened().read(), [(1, "kept"), (2, "again")])


def test_read_returns_latest_row_per_key_before_and_after_compaction(opened, rows):
    table = opened("key")
    table.replace(rows((1, "a"), (2, "a"), (3, "a")))
    table.append(rows((2, "b"), (4, "b")), "b")
    table.append(rows((2, "c")), "c")
    for _ in range(2):
        assert_rows_equal(table.read(), [(1, "a"), (2, "c"), (3, "a"), (4, "b")])
        lookup_keys = rows((2, ""), (3, "")).select("key")
        assert_rows_equal(
            table.read_matching(lookup_keys, before="c"), [(2, "b"), (3, "a")]
        )
        table.compact()
        table.append(rows((2, "replayed")), "c")
    assert len(opened("key").folders()) == 1


def test_lookup_reads_similar_bytes_when_table_grows_tenfold(spark, tmp_path):
    def get_bytes_read():
        statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(fs_stats.getBytesRead() for fs_stats in statistics)

    def measure_lookup_bytes(n_rows):
        # Vectored reads bypass the file system's counters.
        options = {"parquet.hadoop.vectored.io.enabled": "false"}
        table = Table(spark, f"{tmp_path}/{n_rows}", key=["email"], options=options)
        df = spark.range(n_rows).selectExpr(
            "id", "md5(string(id)) AS email", "uuid() AS value"
        )
        table.replace_sorted(df)
        bytes_before = get_bytes_read()
        assert (
            len(table.read_matching(df.filter("id < 12").select("email")).collect())
            == 12
        )
        return get_bytes_read() - bytes_before

    assert measure_lookup_bytes(1_000_000) < 2 * measure_lookup_bytes(100_000)


@pytest.mark.parametrize(("n_rows", "is_broadcast"), [(30_000, False), (600_000, True)])
def test_large_key_set_is_broadcast_only_when_table_is_much_larger(
    spark, tmp_path, n_rows, is_broadcast
):
    table = Table(spark, str(tmp_path), key=["id"])
    table.replace_sorted(spark.range(n_rows))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        matched_df = table.read_matching(spark.range(-2, 22_000, 2))
        assert sorted(row.id for row in matched_df.collect()) == list(
            range(0, 22_000, 2)
        )
        plan = matched_df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert ("Broadcast" in plan) == is_broadcast


def test_read_only_job_does_not_require_shared_folder():
    assert not Workspace(None, "anywhere").in_place


def test_scratch_space_is_under_checkpoint_dir(spark, rows):
    shared_dir = shared_folder(spark)
    assert Workspace(spark, "anywhere").out_dir.startswith(f"{shared_dir}/")
    checkpointed_rdd = materialize(rows((1, "a")))._jdf.queryExecution().logical().rdd()
    assert (
        shared_dir.removeprefix("file:") in checkpointed_rdd.getCheckpointFile().get()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_master_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark, opened, rows):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: opened().append(rows((1, "a"))))
    assert opened().exists()
