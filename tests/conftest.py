"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from reachwise.session import build_session
from tests.awkward import write_edge_case_tables
from tests.support import Tables, override_limits


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "reachwise-tests",
        {
            # Allow one retry per task, to mimic a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            # Checksum files and TCP connections to Python workers only add overhead to tiny jobs.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.python.unix.domain.socket.enabled": "true",
            # Use a non-UTC zone: local timestamps must not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return Tables(write_edge_case_tables(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["small_input_plans", "large_input_plans"])
def any_plan(request, spark):
    """Run a test twice: with default limits, and with low limits that force large-input plans."""
    low_limits = {
        "task_rows": 40,
        "solver_rows": 2,
        "broadcast_rows": 1,
        "tile_rows": 12,
        "top_rows": 2,
    }
    with override_limits(
        spark, **(low_limits if request.param == "large_input_plans" else {})
    ):
        yield
