"""Test helpers for building small DataFrames and comparing results regardless of row order."""

import datetime
import math
import uuid
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from riskloom.models.version import ModelInput, ModelVersion, Node
from riskloom.session import create_local_df
from riskloom.sources.tables import AppendLog

NAN = float("nan")
INF = float("inf")


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    columns = StructType.fromDDL(schema).names
    return create_local_df(
        spark,
        (row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows),
        schema,
    )


def day(number):
    return datetime.date(2024, 1, 1) + datetime.timedelta(days=number - 1)


def at(number, hour=12):
    return datetime.datetime.combine(day(number), datetime.time(hour))


def logistic(margin):
    return 1 / (1 + math.exp(-margin))


def make_stump_model(name="v1", threshold=650.0, low=1.0, high=-2.0):
    """Build a decision stump whose margin is ``low`` if ``fico_score`` is null or at most ``threshold``, else ``high``."""
    split = Node(
        "fico_score",
        threshold,
        missing_left=True,
        left_child=1,
        right_child=2,
        cover=10,
        gain=5.0,
    )
    tree = (split, Node(leaf_value=low, cover=4), Node(leaf_value=high, cover=6))
    return ModelVersion(name, (ModelInput("fico_score", "bigint"),), (tree,))


class LandingFolder:
    """A landing directory to which each delivery is written atomically."""

    def __init__(self, spark, directory, schema):
        directory.mkdir()
        self.path = str(directory)
        self._log = AppendLog(spark, self.path, schema)

    def deliver(self, *rows):
        self._log.append(
            create_df(self._log.spark, self._log.schema.toDDL(), rows).coalesce(1)
        )


def drain_with_restart(job):
    """Fail a job after it processes a batch but before it commits the checkpoint, then restart it."""
    original_process = job.process

    def process_then_fail(batch_df, entry_id):
        original_process(batch_df, entry_id)
        raise RuntimeError("stopped by the test")

    with patch.object(job, "process", process_then_fail), pytest.raises(
        StreamingQueryException, match="by the test"
    ):
        job.drain()
    job.drain()


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


@contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_stages(spark, action):
    """Run an action and return the status store data for its stages."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    return [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in {s for job in jobs for s in job.stageIds}
    ]


def _sort_key(row):
    float_values = [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]
    exact_values = [
        "" if isinstance(value, float) and not math.isnan(value) else repr(value)
        for value in row
    ]
    return exact_values, [round(number, 7) for number in float_values]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            left != left and right != right
        )
    return left == right


def assert_rows_equal(actual, expected):
    """Assert that the rows are equal, ignoring order. Each argument is a DataFrame or a list of tuples."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, data if isinstance(data, list) else data.collect()),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows), (actual_rows[:5], expected_rows[:5])
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(df, connection, query):
    expected = connection.sql(query)
    assert df.columns == expected.columns
    assert_rows_equal(df, expected.fetchall())
