"""Test the physical plan properties that determine how queries scale on a large cluster."""

import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from riskloom.jobs.scoring import build_monitor_source, assign_synthetic_timestamps
from riskloom.monitoring.monitor import Monitor
from riskloom.monitoring.spec import CREDIT_MONITOR, Windows
from riskloom.operators import ordered
from riskloom.plans import all_queries
from riskloom.sources.tables import read_table
from tests.helpers import day, get_executed_plan, settings, make_stump_model


@pytest.fixture(autouse=True)
def full_plan_text(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield


@pytest.fixture
def plan_of(spark, tiny_dir):
    return lambda name: get_executed_plan(all_queries()[name](spark, tiny_dir))


@pytest.fixture
def source_scans(plan_of, monkeypatch):
    """Return a function that lists a query's scans of the scored table, including those for its materialized counts."""
    plans = []
    original_materialize = ordered.materialize
    monkeypatch.setattr(
        ordered,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or original_materialize(df),
    )
    return lambda name: re.findall(
        "FileScan.*scored_applications.*", "\n".join([plan_of(name), *plans])
    )


@pytest.mark.parametrize(
    "name, function, calls",
    [
        ("decision_report", "credit_default_model_v1_predict_proba", 1),
        ("batch_kpis", "default_probability", 1),
        ("alias_rollback", "default_probability", 2),
        ("custom_model", "custom_predict", 1),
        ("shap_values", "shapley_values", 1),
        ("decline_reasons", "default_probability", 1),
        ("decline_reasons", "shapley_values", 1),
    ],
)
def test_model_udf_is_vectorized_and_evaluated_once(plan_of, name, function, calls):
    plan = plan_of(name)
    assert plan.count(f"{function}(") == calls
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize("name", ["decision_report", "sql_predict_proba"])
def test_scoring_does_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_report_scans_once_with_column_pruning_and_predicate_pushdown(source_scans):
    (scan,) = source_scans("performance_report")
    assert (
        "GreaterThanOrEqual(scored_at,2024-02-03" in scan and "fico_score" not in scan
    )


def test_date_range_prunes_monitor_source_partitions(spark, tiny_dir, tmp_path):
    applications_df = assign_synthetic_timestamps(
        read_table(spark, tiny_dir, "loan_applications"), day(3), days=3
    )
    for _ in range(2):
        source_df, _ = build_monitor_source(
            applications_df, make_stump_model(), str(tmp_path), col("scored_at")
        )
    monitor = Monitor(source_df, replace(CREDIT_MONITOR, segments=()))
    last_day_stats_df = monitor.statistics(
        ["prob_default"], Windows.last_days(1, day(4))
    )
    assert re.search(
        r"PartitionFilters: [^]]*scored_on#\d+ >= 2024-01-03",
        get_executed_plan(last_day_stats_df),
    )
    assert [row.day for row in last_day_stats_df.collect()] == [day(3)]


@pytest.mark.parametrize(
    "name", ["monitor_all_features", "window_column_stats", "performance_by_segment"]
)
def test_all_columns_and_segments_share_one_scan(source_scans, name):
    assert len(source_scans(name)) == 1


@pytest.mark.parametrize(
    "name", ["drift_text_columns", "drift_report", "attach_actuals"]
)
def test_plan_has_no_cartesian_or_nested_loop_join(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan_of(name))


def test_sql_metric_calls_scan_only_aggregates_for_requested_column_and_dates(plan_of):
    plan = plan_of("monitor_dashboard")
    assert not re.search(
        r"scored_applications|monitor_baseline\.parquet|/rows|CartesianProduct|NestedLoopJoin",
        plan,
    )
    scans = re.findall("FileScan.*/daily.*", plan)
    assert scans and all(
        re.search(r"PartitionFilters: [^]]*day#\d+ < 2024-02-10", scan)
        for scan in scans
    )
    pushed_filters = [
        scan.partition("PushedFilters")[2].partition("ReadSchema")[0] for scan in scans
    ]
    assert [
        filters
        for filters in pushed_filters
        if not re.search(r"EqualTo\((kind,performance|column_name,channel)\)", filters)
    ] == []
