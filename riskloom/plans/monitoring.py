"""Queries that set up the monitor and track daily model performance and data quality."""

import datetime
import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.jobs import scoring
from riskloom.jobs.monitoring import set_up_monitor
from riskloom.models.backtest import compare_versions_by_group
from riskloom.models.registry import ModelTables
from riskloom.monitoring import health, reports
from riskloom.monitoring.monitor import (
    FORECAST_METRICS,
    OVERALL,
    SEGMENT_COLUMNS,
    Monitor,
    unpivot_metrics,
)
from riskloom.monitoring.spec import CREDIT_MONITOR, MonitorSpec, Windows
from riskloom.monitoring.sql_functions import register_metric_functions
from riskloom.monitoring.store import StoredMonitor
from riskloom.operators import outcomes
from riskloom.operators.performance import CLASS_METRICS
from riskloom.plans.inputs import REPORT_DATE, build_source_monitor, load_model_version
from riskloom.session import new_shared_path
from riskloom.sources.tables import read_table, table_path

FIRST_TWELVE_DAYS = Windows(
    start=datetime.date(2024, 1, 1), end=datetime.date(2024, 1, 13)
)
LOSS_MONITOR = replace(
    CREDIT_MONITOR,
    predicted_value="predicted_loss",
    actual_value="actual_loss",
    ignored=("load_date",),
)


def build_monitor_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a demo monitor source: every application scored, classified and timestamped within the last 40 days."""
    output_path = new_shared_path(spark, "monitor-source")
    applications_df = read_table(spark, data_dir, "loan_applications")
    version = load_model_version(spark, data_dir)
    timestamped_df = scoring.assign_synthetic_timestamps(
        applications_df, REPORT_DATE - datetime.timedelta(days=1)
    )
    source_df, validation_counts = scoring.build_monitor_source(
        timestamped_df, version, output_path, col("scored_at")
    )
    logging.getLogger(__name__).info(
        "Checked the monitor source: %s", validation_counts.asDict()
    )
    return source_df.drop(CREDIT_MONITOR.partition)


def validate_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the source that would break a monitor. Run this before creating one."""
    scored_df = read_table(spark, data_dir, "scored_applications")
    return health.validate_source(scored_df, CREDIT_MONITOR).drop("nonfinite_prob")


def monitor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of data quality issues. Also splits the source into clean and quarantine tables."""
    monitor = build_source_monitor(spark, data_dir)
    path = new_shared_path(spark, "health")
    health.quarantine(
        monitor.source, monitor.spec, f"{path}/clean_source", f"{path}/quarantine"
    )
    return health.daily_health(monitor)


def monitor_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and refresh a monitor, then return a summary of each column."""
    monitor = StoredMonitor(spark, new_shared_path(spark, "monitor"))
    monitor.declare(
        table_path(data_dir, "scored_applications"),
        CREDIT_MONITOR,
        baseline=read_table(spark, data_dir, "monitor_baseline"),
        model=(ModelTables.read(spark, data_dir), "V1"),
    )
    monitor.refresh()
    return health.describe_columns(monitor.live())


def performance_report(
    spark: SparkSession, data_dir: str, today: datetime.date = REPORT_DATE
) -> DataFrame:
    """Return the five classification metrics for each of the last seven days."""
    return reports.performance_report(build_source_monitor(spark, data_dir), today)


def stat_report(
    spark: SparkSession, data_dir: str, today: datetime.date = REPORT_DATE
) -> DataFrame:
    """Return yesterday's prediction count, mean prediction and number of null credit scores."""
    return reports.stat_report(
        build_source_monitor(spark, data_dir), "fico_score", today
    )


def window_roc_auc(
    spark: SparkSession, data_dir: str, today: datetime.date = REPORT_DATE
) -> DataFrame:
    """Return daily ROC AUC for the last 30 days, newest first."""
    daily_df = build_source_monitor(spark, data_dir).performance(
        Windows.last_days(30, today)
    )
    auc_df = daily_df.selectExpr(
        "day", "round(roc_auc, 4) AS roc_auc", "auc_rows AS count_used"
    )
    return auc_df.orderBy("day", ascending=False)


def weekly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all nine classification and regression metrics per week, pooling each week's rows."""
    monitor = Monitor(read_table(spark, data_dir, "scored_applications"), LOSS_MONITOR)
    weekly_df = monitor.accuracy_metrics(Windows("7 DAY"))
    return weekly_df.selectExpr(
        "day AS week_start", "metric", "metric_value", "count_used"
    )


def window_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily MSE, RMSE, MAE and MAPE for the loss forecast."""
    monitor = Monitor(read_table(spark, data_dir, "scored_applications"), LOSS_MONITOR)
    return unpivot_metrics(monitor.forecast_errors(), FORECAST_METRICS)


def window_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts, min, max, mean and sum for every feature, both prediction columns and the label."""
    monitor = build_source_monitor(spark, data_dir)
    return monitor.statistics(monitor.watched).drop("n_finite")


def performance_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily performance metrics overall and by product, channel and originator."""
    daily_df = build_source_monitor(spark, data_dir).performance(
        segments=[OVERALL, *CREDIT_MONITOR.segments]
    )
    return daily_df.select(
        "day",
        *SEGMENT_COLUMNS,
        "n_rows",
        "auc_rows",
        "roc_auc",
        "class_rows",
        *CLASS_METRICS,
    )


def stats_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily credit score and prediction statistics by segment, to trace missing data to its source."""
    monitor = build_source_monitor(spark, data_dir)
    return monitor.statistics(
        ["fico_score", "prob_default"], segments=CREDIT_MONITOR.segments
    ).drop("n_finite")


def monitor_by_risk_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual default rates by day and risk tier."""
    return reports.calibration_report(build_source_monitor(spark, data_dir))


def monitor_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics for every stored model version, comparing champion and challengers on the same traffic."""
    traffic_df = Windows().assign(
        read_table(spark, data_dir, "scored_applications"), "scored_at"
    )
    return compare_versions_by_group(
        traffic_df,
        ModelTables.read(spark, data_dir).load_all(),
        "actual_default",
        ["day"],
    )


def sql_metric_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query one metric each for performance, drift and statistics via dashboard SQL, by day and by week."""
    _register_monitor(spark, data_dir, CREDIT_MONITOR)
    call_templates = (
        "monitor_performance_metric('credit', 'ROC_AUC', {})",
        "monitor_drift_metric('credit', 'DIFFERENCE_OF_MEANS', 'FICO_SCORE', {})",
        "monitor_stat_metric('credit', 'AVG', 'PROB_DEFAULT', {})",
    )
    selects = (
        f"SELECT '{granularity}' AS granularity, metric, event_timestamp, column_name, metric_value, count_used "
        "FROM "
        + template.format(f"'{granularity}', DATE '2024-01-01', DATE '{REPORT_DATE}'")
        for granularity in ("1 DAY", "7 DAY")
        for template in call_templates
    )
    return spark.sql(" UNION ALL ".join(selects))


def monitor_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly ROC AUC plus count and drift of the categorical ``channel`` column, overall and by product."""
    _register_monitor(
        spark,
        data_dir,
        replace(CREDIT_MONITOR, segments=("product_type",)),
        "product_type",
    )
    call_templates = (
        "monitor_performance_metric('credit', 'ROC_AUC', {})",
        "monitor_stat_metric('credit', 'COUNT', 'channel', {})",
        "monitor_drift_metric('credit', 'POPULATION_STABILITY_INDEX', 'channel', {})",
        "monitor_drift_metric('credit', 'JENSEN_SHANNON', 'channel', {})",
    )
    window_args = f"'7 DAY', DATE '2024-01-01', DATE '{REPORT_DATE}'"
    selects = (
        f"SELECT * FROM {template.format(args)}"
        for args in (window_args, f"{window_args}, 'product_type'")
        for template in call_templates
    )
    return spark.sql(" UNION ALL ".join(selects))


def score_and_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: rescore the traffic, set up a monitor and query its metrics by day and product via SQL."""
    traffic_df = read_table(spark, data_dir, "scored_applications").filter(
        "scored_at IS NOT NULL"
    )
    version = load_model_version(spark, data_dir)
    path = new_shared_path(spark, "monitoring")
    monitor = set_up_monitor(
        traffic_df, version, path, FIRST_TWELVE_DAYS, ["product_type"]
    )
    register_metric_functions(spark, {"credit": monitor})
    call_templates = (
        "monitor_stat_metric('credit', 'COUNT_NULL', 'fico_score', {})",
        "monitor_performance_metric('credit', 'ROC_AUC', {})",
        "monitor_performance_metric('credit', 'CLASSIFICATION_ACCURACY', {})",
        "monitor_drift_metric('credit', 'DIFFERENCE_OF_MEANS', 'prob_default', {})",
    )
    selects = (
        f"SELECT * FROM {template}".format("'1 DAY', NULL, NULL, 'product_type'")
        for template in call_templates
    )
    return spark.sql(
        f"""SELECT date(event_timestamp) AS day, segment_value AS product_type,
                   max(count_used) FILTER (WHERE metric = 'COUNT_NULL') AS n_rows,
                   bigint(max(metric_value) FILTER (WHERE metric = 'COUNT_NULL')) AS null_fico,
                   max(count_used) FILTER (WHERE metric = 'ROC_AUC') AS n_labelled,
                   max(metric_value) FILTER (WHERE metric = 'ROC_AUC') AS roc_auc,
                   max(metric_value) FILTER (WHERE metric = 'CLASSIFICATION_ACCURACY') AS accuracy,
                   max(metric_value) FILTER (WHERE metric = 'DIFFERENCE_OF_MEANS') AS score_shift
            FROM ({" UNION ALL ".join(selects)}) GROUP BY ALL"""
    )


def attach_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each scored row to its applicant's latest reported outcome and record the label source."""
    scored_df, outcomes_df = (
        read_table(spark, data_dir, name)
        for name in ("scored_applications", "loan_outcomes")
    )
    labelled_df = outcomes.attach_actuals(scored_df, outcomes_df)
    return labelled_df.select(
        "applicant_id",
        "scored_at",
        "prob_default",
        "outcome_id",
        "actual_default",
        "label_source",
    )


def _register_monitor(
    spark: SparkSession, data_dir: str, spec: MonitorSpec, *stored_segments: str
) -> None:
    """Create and refresh a monitor on the scored table, and register it as ``credit`` for the SQL metric functions."""
    monitor = StoredMonitor(spark, new_shared_path(spark, "monitor"))
    baseline_df = read_table(spark, data_dir, "monitor_baseline")
    monitor.declare(
        table_path(data_dir, "scored_applications"),
        spec,
        baseline_df,
        stored_segments=stored_segments,
    )
    monitor.refresh(tabulate=False)
    register_metric_functions(spark, {"credit": monitor})
