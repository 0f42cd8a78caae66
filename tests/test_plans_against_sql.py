"""Compare every query that has a SQL equivalent against its DuckDB result."""

import importlib

import pytest

from riskloom.operators.skew import ROWS_PER_TASK_SETTING
from riskloom.plans import all_queries
from tests.helpers import assert_matches_sql, connect_duckdb, settings


def _get_reference_sql(query):
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if _get_reference_sql(query)
}
# One representative query per range-slicing or key-salting strategy. The slow tests cover the remaining queries.
RANGE_SPLIT_QUERIES = (
    "roc_curve",
    "roc_auc",
    "baseline_profile",
    "drift_wasserstein",
    "attach_actuals",
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(spark, data_dir, duck, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, data_dir),
        duck,
        _get_reference_sql(QUERIES_WITH_SQL[name]),
    )


@pytest.mark.parametrize(
    "name",
    [
        pytest.param(n, marks=() if n in RANGE_SPLIT_QUERIES else pytest.mark.slow)
        for n in QUERIES_WITH_SQL
    ],
)
def test_query_matches_sql_when_sliced_and_salted(spark, tiny_dir, name):
    with settings(
        spark,
        {ROWS_PER_TASK_SETTING: "4", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        assert_matches_sql(
            QUERIES_WITH_SQL[name](spark, tiny_dir),
            connect_duckdb(tiny_dir),
            _get_reference_sql(QUERIES_WITH_SQL[name]),
        )


@pytest.mark.parametrize("name", ["window_roc_auc", "drift_feature_psi"])
def test_time_series_are_sorted_by_day_descending(spark, tiny_dir, name):
    days = [row.day for row in QUERIES_WITH_SQL[name](spark, tiny_dir).collect()]
    assert len(days) > 1 and days == sorted(days, reverse=True)
