"""Helpers to build small tables and to compare results."""

import math
import uuid
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np

from reachwise.frames import create_local_dataframe
from reachwise.queries.coverage_sql import valid_points_sql
from reachwise.settings import CONFIG_PREFIX
from reachwise.sources import files
from reachwise.sources.stores import COMMIT_MARKER
from reachwise.sources.tables import SCHEMAS
from tests.brute_force import Points


class Tables:
    """DuckDB views over a folder of Parquet tables, for reading test data without Spark."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self.database = duckdb.connect()
        for name in SCHEMAS:
            self.database.read_parquet(f"{folder}/{name}.parquet").create_view(name)

    def sql(self, query):
        """Return the rows of a DuckDB query as dictionaries."""
        result = self.database.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]

    def points(self, table, where="true", weight="1"):
        """Return the valid points of a table, ordered by ID."""
        source = valid_points_sql(table, 7 if table == "sensor_points" else 2)
        query = f"SELECT point_id, coords, {weight} FROM ({source}) WHERE {where} ORDER BY point_id"
        return Points(*map(np.array, zip(*self.database.sql(query).fetchall())))

    def depots(self, plan_no):
        """Return the coordinates of a plan's depots, ordered by ID."""
        rows = self.sql(
            f"SELECT coords FROM depots WHERE plan_no = {plan_no} ORDER BY depot_id"
        )
        return np.array([row["coords"] for row in rows])


@contextmanager
def set_options(spark, options):
    """Temporarily override the Spark session configuration."""
    previous_values = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def override_limits(spark, **limits):
    """Return a context manager that temporarily overrides the library's size limits."""
    return set_options(
        spark, {CONFIG_PREFIX + name: value for name, value in limits.items()}
    )


class InjectedFailure(Exception):
    """Raised to simulate a failure in tests."""


def fail_before_commit(path_substring):
    """Return a patch that fails matching table writes just before the commit marker is written."""
    write_text = files.write_text

    def write_or_fail(spark, path, text):
        if path_substring in path and COMMIT_MARKER in path:
            raise InjectedFailure(path)
        write_text(spark, path, text)

    return mock.patch.object(files, "write_text", write_or_fail)


def make_points_df(spark, points, id_column="point_id"):
    """Return points as a DataFrame, reversed so that row order differs from ID order."""
    rows = [
        {
            id_column: int(point_id),
            "coords": list(map(float, coords)),
            "weight": int(weight),
        }
        for point_id, coords, weight in zip(*points)
    ]
    schema = f"{id_column} bigint, coords array<double>, weight bigint"
    return create_local_dataframe(spark, rows[::-1], schema)


def collect_dicts(df):
    """Return the rows of a DataFrame as dictionaries."""
    return df.toArrow().to_pylist()


def _to_python_value(value):
    return value.item() if isinstance(value, np.generic) else value


def _sort_key(row):
    exact_values = [value for value in row if not isinstance(value, float)]
    float_values = [value for value in row if isinstance(value, float)]
    return repr(exact_values), float_values


def assert_same_rows(df, expected, tolerance=0.0):
    """Assert that rows match, ignoring order. Without a tolerance, floats must match exactly."""
    if expected:
        assert sorted(df.columns) == sorted(expected[0])
    columns = df.columns
    actual_rows, expected_rows = (
        sorted(
            ([_to_python_value(row[name]) for name in columns] for row in rows),
            key=_sort_key,
        )
        for rows in (collect_dicts(df), expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        for a, b in zip(row, expected_row):
            both_floats = isinstance(a, float) and isinstance(b, float)
            matches = math.isclose(a, b, rel_tol=tolerance) if both_floats else a == b
            assert matches, f"{row} != {expected_row} in {df.columns}"


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def count_jobs(spark, action):
    """Return the number of Spark jobs triggered by an action."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group_id))
