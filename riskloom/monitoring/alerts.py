"""Early-warning alerts that don't require labels, since labels take 18 months to arrive."""

import datetime
from fractions import Fraction

from pyspark.sql import DataFrame

from riskloom.functions import sql
from riskloom.monitoring.monitor import Monitor
from riskloom.monitoring.spec import Windows
from riskloom.operators.records import null_safe_join

# Prevents floating-point error from triggering an alert when a metric equals its threshold.
_FLOAT_TOLERANCE = 1e-9


def calibrated_alerts(
    daily_df: DataFrame,
    metric: str,
    calibration_start: datetime.date,
    calibration_end: datetime.date,
    quantile: float = 0.95,
) -> DataFrame:
    """Flag days after the calibration period whose metric exceeds the given quantile of that period.

    A small daily sample always shows some drift from a large baseline, so standard cutoffs are misleading.
    ``daily_df`` has one row per ``day`` and ``column_name``.
    """
    calibration_expr = f"if(day BETWEEN {sql.date(calibration_start)} AND {sql.date(calibration_end)}, {metric}, NULL)"
    threshold_expr = f"percentile({calibration_expr}, {sql.number(quantile)}) OVER (PARTITION BY column_name) AS threshold"
    return (
        daily_df.selectExpr("day", "column_name", metric, threshold_expr)
        .filter(f"day > {sql.date(calibration_end)}")
        .selectExpr(
            "*",
            f"coalesce({metric} - threshold > {sql.number(_FLOAT_TOLERANCE)}, false) AS alert",
        )
    )


def approval_rate_alerts(
    monitor: Monitor,
    segment: str,
    tolerance: float = 0.10,
    windows: Windows = Windows(),
) -> DataFrame:
    """Flag segments whose approval rate is more than ``tolerance`` above (``HIGH``) or below (``LOW``) the baseline."""
    current_df, baseline_df, _ = monitor.drift_sides(windows)
    prediction_col = sql.quote_identifier(monitor.spec.predicted_class)
    count_exprs = "count(*)", f"count_if({prediction_col} = 0)"
    current_grouped = current_df.filter(f"{prediction_col} IN (0, 1)").groupBy(
        "day", sql.quote_identifier(segment)
    )
    baseline_grouped = baseline_df.filter(f"{prediction_col} IN (0, 1)").groupBy(
        sql.quote_identifier(segment)
    )
    joined_df = null_safe_join(
        current_grouped.agg(
            *sql.named_columns(n=count_exprs[0], approved=count_exprs[1])
        ),
        baseline_grouped.agg(
            *sql.named_columns(usual_n=count_exprs[0], usual_approved=count_exprs[1])
        ),
        [segment],
    )
    # Compare the rates as exact fractions, so a difference equal to the tolerance is always NORMAL.
    exact_tolerance = Fraction(str(tolerance))
    diff_expr = f"({sql.exact_product('approved', 'usual_n')} - {sql.exact_product('usual_approved', 'n')})"
    max_diff_expr = f"{sql.exact_product('n', 'usual_n')} * {exact_tolerance.numerator}"
    status_expr = f"""CASE WHEN usual_n IS NULL THEN 'NO_BASELINE'
                      WHEN abs({diff_expr}) * {exact_tolerance.denominator} <= {max_diff_expr} THEN 'NORMAL'
                      WHEN {diff_expr} > 0 THEN 'HIGH' ELSE 'LOW' END"""
    output_cols = sql.named_columns(
        approval_rate="approved / n",
        baseline_rate="usual_approved / usual_n",
        status=status_expr,
    )
    return joined_df.select("day", sql.quote_identifier(segment), "n", *output_cols)
