"""Daily summary reports for model owners."""

import datetime

from pyspark.sql import DataFrame

from riskloom.functions import sql
from riskloom.functions.policy import RISK_TIERS, Bands
from riskloom.monitoring.monitor import CLASSIFIER_METRICS, Monitor, unpivot_metrics
from riskloom.monitoring.spec import Windows


def performance_report(
    monitor: Monitor, today: datetime.date | None = None, days: int = 7
) -> DataFrame:
    """Return the five classification metrics for each of the last ``days`` days, newest first."""
    metrics_df = unpivot_metrics(
        monitor.performance(Windows.last_days(days, today)), CLASSIFIER_METRICS
    )
    report_df = metrics_df.selectExpr(
        "day", "metric", "round(metric_value, 4) AS value", "count_used AS rows_used"
    )
    return report_df.orderBy(["day", "metric"], ascending=[False, True])


def drift_report(
    monitor: Monitor, feature: str, today: datetime.date | None = None
) -> DataFrame:
    """Return yesterday's four drift metrics for a feature, plus PSI for the score."""
    yesterday = Windows.last_days(1, today)
    score_col = monitor.spec.score
    metrics_df = (
        monitor.histogram_drift([feature, score_col], yesterday)
        .unionByName(
            monitor.wasserstein([feature], yesterday), allowMissingColumns=True
        )
        .unionByName(monitor.mean_drift([feature], yesterday), allowMissingColumns=True)
    )
    metric_exprs = {
        f"PSI on {feature.upper()} (CSI)": _column_metric_sql(feature, "psi"),
        f"PSI on {score_col.upper()}": _column_metric_sql(score_col, "psi"),
        "JENSEN_SHANNON": _column_metric_sql(feature, "js_distance"),
        "WASSERSTEIN": _column_metric_sql(feature, "wasserstein"),
        "DIFFERENCE_OF_MEANS": _column_metric_sql(feature, "mean_difference"),
    }
    return _build_report(metrics_df, metric_exprs)


def stat_report(
    monitor: Monitor, feature: str, today: datetime.date | None = None
) -> DataFrame:
    """Return yesterday's prediction count, mean prediction and null count for a feature."""
    score_col = monitor.spec.score
    metric_exprs = {
        "COUNT of predictions": f"coalesce({_column_metric_sql(score_col, 'n_values')}, 0)",
        "AVG predicted probability": _column_metric_sql(score_col, "avg_value"),
        f"NULL count on {feature.upper()}": f"coalesce({_column_metric_sql(feature, 'n_null')}, 0)",
    }
    return _build_report(
        monitor.statistics([score_col, feature], Windows.last_days(1, today)),
        metric_exprs,
    )


def calibration_report(
    monitor: Monitor, tiers: Bands = RISK_TIERS, windows: Windows = Windows()
) -> DataFrame:
    """Return each risk tier's share of rows per window, with its predicted and observed default rates."""
    columns = sql.named_columns(
        score=sql.probability(monitor.spec.score),
        label=sql.binary(monitor.spec.actual_class),
    )
    scored_df = (
        monitor.rows_in(windows).select("day", *columns).filter("score IS NOT NULL")
    )
    agg_exprs = sql.named_columns(
        n="count(*)",
        avg_prob="avg(score)",
        n_labelled="count(label)",
        default_rate="avg(label)",
    )
    tier_stats_df = scored_df.groupBy("day", tiers.of("score").alias("risk_tier")).agg(
        *agg_exprs
    )
    share_expr = "n / sum(n) OVER (PARTITION BY day) AS share"
    return tier_stats_df.selectExpr(
        "day", "risk_tier", "n", share_expr, "avg_prob", "n_labelled", "default_rate"
    )


def _column_metric_sql(column: str, metric_col: str) -> str:
    return f"max(if(column_name = {sql.text(column)}, double({metric_col}), NULL))"


def _build_report(metrics_df: DataFrame, metric_exprs: dict[str, str]) -> DataFrame:
    """Return one row per metric, even when the input is empty."""
    stack_rows = [
        [sql.text(label), f"round(line[{i}], 5)"]
        for i, label in enumerate(metric_exprs)
    ]
    values_df = metrics_df.agg(
        *sql.named_columns(line=f"array({', '.join(metric_exprs.values())})")
    )
    return values_df.selectExpr(sql.stack(stack_rows, ("metric", "value")))
