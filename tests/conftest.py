import os

import pytest

from riskloom.operators.skew import ROWS_PER_TASK_SETTING
from riskloom.session import build_session
from tests.helpers import connect_duckdb, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            # Above this limit Spark evicts skipped stages first, even those that ``collect_stages`` is about to read.
            "spark.ui.retainedStages": "100000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def few_deliveries_dir(tiny_dir, tmp_path_factory):
    """Copy the smallest dataset, bucketing scored applications into four load dates and outcomes into two."""
    output_dir = tmp_path_factory.mktemp("deliveries")
    connection = connect_duckdb(tiny_dir)
    load_date_exprs = {
        "scored_applications": "least(time_bucket(INTERVAL 12 DAY, load_date, DATE '2024-01-01') + 11, '2024-02-10')",
        "loan_outcomes": "if(load_date < '2025-09-01', DATE '2025-09-01', DATE '2025-12-01')",
    }
    for table in (
        *load_date_exprs,
        "monitor_baseline",
        "model_versions",
        "model_trees",
    ):
        columns = (
            f"* REPLACE ({load_date_exprs[table]} AS load_date)"
            if table in load_date_exprs
            else "*"
        )
        connection.sql(
            f"COPY (SELECT {columns} FROM {table}) TO '{output_dir}/{table}.parquet'"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture
def as_if_large(spark):
    """Lower the rows-per-task limit and disable broadcast joins, so small inputs trigger group splitting and salting."""
    overrides = {
        ROWS_PER_TASK_SETTING: "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
