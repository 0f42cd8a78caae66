"""Queries that build baselines and measure daily feature and score drift against them."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.explain import attribute_margin_shift
from riskloom.models.registry import PRODUCTION_ALIAS
from riskloom.monitoring import alerts, reports
from riskloom.monitoring.monitor import SEGMENT_COLUMNS
from riskloom.monitoring.spec import CREDIT_MONITOR, Windows
from riskloom.monitoring.store import StoredMonitor
from riskloom.operators.bins import approximate_deciles
from riskloom.operators.sampling import snapshot
from riskloom.operators.wasserstein import approximate_wasserstein, summarize_baseline
from riskloom.plans.inputs import (
    FEATURES_AND_SCORE,
    REPORT_DATE,
    build_drift_monitor,
    load_model_version,
)
from riskloom.session import new_shared_path
from riskloom.sources.tables import read_table, replace_table, table_path

DAILY_PSI_COLUMNS = ("day", "column_name", "psi", "count_used")
REFERENCE_PERIOD = datetime.date(2024, 1, 1), datetime.date(2024, 2, 2)


def baseline_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a 30% sample of the scored table, without its timestamp column, for use as a baseline."""
    sample_df = snapshot(
        read_table(spark, data_dir, "scored_applications"), without=["scored_at"]
    )
    return replace_table(sample_df, new_shared_path(spark, "baseline"))


def baseline_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the baseline's bins and bin proportions, which later refreshes compare against."""
    profile = build_drift_monitor(spark, data_dir).profile(FEATURES_AND_SCORE)
    return replace_table(profile.to_frame(spark), new_shared_path(spark, "profile"))


def baseline_deciles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the deciles to a relative rank error of 0.001, for baselines too large to rank exactly."""
    monitor = build_drift_monitor(spark, data_dir)
    return approximate_deciles(
        monitor.baseline, monitor.usable_values(FEATURES_AND_SCORE)
    )


def drift_report(
    spark: SparkSession, data_dir: str, today: datetime.date = REPORT_DATE
) -> DataFrame:
    """Report yesterday's four drift metrics for the credit score, plus PSI for the prediction."""
    return reports.drift_report(
        build_drift_monitor(spark, data_dir), "fico_score", today
    )


def drift_feature_psi(
    spark: SparkSession, data_dir: str, today: datetime.date = REPORT_DATE
) -> DataFrame:
    """Compute the credit score's daily PSI for the last seven days, newest first."""
    daily_df = build_drift_monitor(spark, data_dir).histogram_drift(
        ["fico_score"], Windows.last_days(7, today)
    )
    return daily_df.selectExpr("day", "column_name", "round(psi, 5) AS psi").orderBy(
        "day", ascending=False
    )


def monitor_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily PSI for every numeric or categorical feature that the monitor discovers in its source."""
    monitor = build_drift_monitor(spark, data_dir)
    return monitor.binned_drift(monitor.features).select(*DAILY_PSI_COLUMNS)


def drift_prediction_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily PSI for the score, the predicted class and the actual outcome."""
    columns = ["prob_default", "predicted_default", "actual_default"]
    return (
        build_drift_monitor(spark, data_dir)
        .histogram_drift(columns)
        .select(*DAILY_PSI_COLUMNS)
    )


def drift_jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily Jensen-Shannon distance (symmetric, 0 to 1) for every feature and the score."""
    daily_df = build_drift_monitor(spark, data_dir).histogram_drift(FEATURES_AND_SCORE)
    return daily_df.select("day", "column_name", "js_distance", "count_used")


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact daily Wasserstein distance for every feature and the score, in each column's units."""
    return build_drift_monitor(spark, data_dir).wasserstein(FEATURES_AND_SCORE)


def drift_wasserstein_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily Wasserstein distance against a persisted baseline summary of bounded size."""
    monitor = build_drift_monitor(spark, data_dir)
    values = monitor.usable_values(FEATURES_AND_SCORE)
    current_df, baseline_df, _ = monitor.drift_sides()
    summary_df = replace_table(
        summarize_baseline(baseline_df, values),
        new_shared_path(spark, "baseline-summary"),
    )
    return approximate_wasserstein(current_df, summary_df, values)


def drift_mean_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signed difference between the daily and baseline means for every feature and the score."""
    daily_df = build_drift_monitor(spark, data_dir).mean_drift(FEATURES_AND_SCORE)
    return daily_df.selectExpr(
        "day",
        "column_name",
        "mean AS day_mean",
        "baseline_mean",
        "mean_difference",
        "count_used",
    )


def drift_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score's daily PSI per product, channel and originator, against each segment's baseline."""
    daily_df = build_drift_monitor(spark, data_dir).histogram_drift(
        ["prob_default"], segments=CREDIT_MONITOR.segments
    )
    return daily_df.select(
        "day", *SEGMENT_COLUMNS, "psi", "count_used", "baseline_count"
    )


def drift_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily PSI for the product, channel and originator columns, and count rows with unseen categories."""
    return (
        build_drift_monitor(spark, data_dir)
        .category_drift(CREDIT_MONITOR.segments)
        .select(*DAILY_PSI_COLUMNS, "n_unseen")
    )


def late_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score's daily PSI for a monitor whose baseline (January 1-12) only takes effect on January 22."""
    monitor = StoredMonitor(spark, new_shared_path(spark, "monitor"))
    monitor.declare(table_path(data_dir, "scored_applications"), CREDIT_MONITOR)
    baseline_windows = Windows(
        start=datetime.date(2024, 1, 1), end=datetime.date(2024, 1, 13)
    )
    baseline_df = baseline_windows.assign(monitor.live().source, "scored_at").drop(
        "day"
    )
    monitor.set_baseline(baseline_df, since=datetime.date(2024, 1, 22))
    return (
        monitor.live()
        .histogram_drift(["prob_default"])
        .select("day", "psi", "count_used")
    )


def metric_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily PSI above each column's 95th percentile in the reference period, as a retraining signal."""
    daily_df = build_drift_monitor(spark, data_dir).histogram_drift(FEATURES_AND_SCORE)
    return alerts.calibrated_alerts(daily_df, "psi", *REFERENCE_PERIOD)


def score_shift_by_feature(
    spark: SparkSession, data_dir: str, today: datetime.date = REPORT_DATE
) -> DataFrame:
    """Attribute the production model's log-odds shift over the last week to features, to help diagnose alerts."""
    current_df, baseline_df, _ = build_drift_monitor(spark, data_dir).drift_sides(
        Windows.last_days(7, today)
    )
    return attribute_margin_shift(
        current_df, baseline_df, load_model_version(spark, data_dir, PRODUCTION_ALIAS)
    )


def approval_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a product's approval rate differs from its baseline by more than 10 percentage points."""
    return alerts.approval_rate_alerts(
        build_drift_monitor(spark, data_dir), "product_type"
    )
