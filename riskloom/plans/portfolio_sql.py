"""DuckDB SQL reference queries for the ``portfolio`` plans."""

from riskloom.functions.policy import COARSE_CREDIT_BANDS, CREDIT_BANDS
from riskloom.plans.inputs_sql import (
    SUBMISSIONS,
    TRAINING_ROWS,
    band,
    binary,
    finite,
    unpivot_columns,
    rounded,
)
from riskloom.schema import FEATURE_DEFINITIONS, FEATURES


def _correlation(left: str, right: str) -> str:
    return rounded(f"nullif(corr({left}, {right}), 'NaN'::DOUBLE)", 3)


def _correlation_check(check_name: str, column: str, comparison_op: str) -> str:
    return f"""
        SELECT '{check_name}', count(fico_score + {finite(column)}), {_correlation("fico_score", finite(column))} AS r,
               coalesce(r {comparison_op} 0, false)
        FROM loan_applications"""


_UTILIZATION = finite("revolving_utilization_pct")
_FEATURE_RANGES = ", ".join(
    f"('{name}', {low}, {high})" for name, _, low, high in FEATURE_DEFINITIONS
)

PORTFOLIO_OVERVIEW = f"""
    SELECT count(*) AS total_rows, {rounded(f"avg({binary('default_18m')})", 3)} AS default_rate,
           {rounded("avg(fico_score)", 1)} AS avg_fico, {rounded(f"avg({_UTILIZATION})", 1)} AS avg_utilization,
           {rounded("avg(if(num_delinq_30_12m = 0, 1, 0))", 3)} AS pct_zero_delinq
    FROM loan_applications"""

DEFAULT_RATE_BY_BAND = f"""
    SELECT {band("fico_score", CREDIT_BANDS)} AS fico_band, count(*) AS n, count(*) - count(fico_score) AS n_missing,
           {rounded(f"avg({binary('default_18m')})", 3)} AS default_rate
    FROM loan_applications GROUP BY ALL"""

FEATURE_CORRELATIONS = f"""
    SELECT {_correlation("fico_score", "vantage_score")} AS fico_vantage,
           {_correlation("fico_score", _UTILIZATION)} AS fico_util,
           {_correlation("fico_score", "num_delinq_30_12m")} AS fico_delinq,
           {_correlation(_UTILIZATION, binary("default_18m"))} AS util_default,
           {_correlation("fico_score", binary("default_18m"))} AS fico_default
    FROM loan_applications"""

APPLICATION_SANITY_CHECKS = f"""
    SELECT *, coalesce(observed <= lag(observed) OVER (ORDER BY check_name), true) AS passed
    FROM (SELECT {band("fico_score", COARSE_CREDIT_BANDS)} AS check_name, count(*) AS n,
                 {rounded("avg(default_18m)", 3)} AS observed
          FROM {TRAINING_ROWS} GROUP BY ALL)
    UNION ALL {_correlation_check("fico_vs_vantage", "vantage_score", ">")}
    UNION ALL {_correlation_check("fico_vs_utilization", "revolving_utilization_pct", "<")}
    UNION ALL {_correlation_check("fico_vs_delinquency", "num_delinq_30_12m", "<")}"""

FEATURE_RANGE_CHECK = f"""
    SELECT submission_id, applicant_id, column_name AS feature,
           CASE WHEN value IS NULL OR isnan(value) THEN 'MISSING' WHEN value < low THEN 'BELOW'
                WHEN value > high THEN 'ABOVE' END AS violation,
           {finite("value")} AS observed
    FROM {unpivot_columns(SUBMISSIONS, {name: name for name in FEATURES}, "submission_id, applicant_id")}
    JOIN (VALUES {_FEATURE_RANGES}) ranges(column_name, low, high) USING (column_name)
    WHERE violation IS NOT NULL"""
