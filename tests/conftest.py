from __future__ import annotations

import os
import re
from pathlib import Path

import pytest

from tests.support.odd_tables import empty_tables, edge_case_tables, single_row_tables
from tests.support.tables import write_tables
from tonegrove import skew
from tonegrove.session import build_session
from tonegrove.sources.tables import Table
from tonegrove.sources.workspace import Workspace

# Matches row-at-a-time Python UDFs, Cartesian or nested loop joins, and single-partition sorts.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"BatchEvalPython|CartesianProduct|BroadcastNestedLoopJoin|Sort .*\n.*Exchange SinglePartition"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A large UTC offset and a DST gap within the log data expose any time zone dependence.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), edge_case_tables())


@pytest.fixture(scope="session")
def data_dirs(sample_dir, odd_dir, tmp_path_factory):
    """Return the input directories every job must handle: sample, edge-case, single-row, empty."""
    single_row_dir = write_tables(
        tmp_path_factory.mktemp("single"), single_row_tables()
    )
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"), empty_tables())
    return [sample_dir, odd_dir, single_row_dir, empty_dir]


@pytest.fixture
def nothing_small(spark, monkeypatch):
    """Force large-table code paths by disabling small-table shortcuts and auto-broadcast joins."""
    monkeypatch.setattr(skew, "FEW_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def scalable_plans(spark, monkeypatch):
    """Fail if a collect, checkpoint or write has an unscalable operator in its physical plan."""

    def add_plan_check(target_class: type, method_name: str, df_arg_index: int) -> None:
        original = getattr(target_class, method_name)

        def wrapper(*args):
            plan = args[df_arg_index]._jdf.queryExecution().executedPlan().toString()
            assert not UNSCALABLE_PLAN_PATTERN.search(plan), plan
            return original(*args)

        monkeypatch.setattr(target_class, method_name, wrapper)

    add_plan_check(type(spark.range(0)), "collect", 0)
    add_plan_check(type(spark.range(0)), "checkpoint", 0)
    add_plan_check(Table, "_write", 1)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def output(spark, out_dir):
    """Return a function that opens a job's output table in `out_dir` by name."""
    return lambda name: Workspace(spark, out_dir, out_dir).table(name)
