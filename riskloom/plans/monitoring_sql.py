"""DuckDB reference SQL for the ``monitoring`` queries."""

from riskloom.functions.policy import RISK_TIERS
from riskloom.plans.inputs_sql import (
    DATED_SCORES,
    FEATURE_VALUES,
    SEGMENT_KEYS,
    band,
    binary,
    class_metrics,
    finite,
    in_segments,
    performance,
    probability,
    ranking_metrics,
    rounded,
    null_safe_join_condition,
    scored,
    statistics,
    with_outcomes,
)
from riskloom.schema import FEATURES

_MONITORED_COLUMNS = (*FEATURES, "prob_default", "predicted_default", "actual_default")
_WEEKLY_ROWS = (
    f"(SELECT * REPLACE (date_trunc('week', day)::DATE AS day) FROM {DATED_SCORES})"
)
_COLUMN_ROLES = [
    ("applicant_id", "id", "applicant_id"),
    ("prob_default", "prediction_score", probability("prob_default")),
    ("predicted_default", "prediction_class", binary("predicted_default")),
    ("actual_default", "actual_class", binary("actual_default")),
    *((name, "segment", name) for name in ("product_type", "channel", "originator_id")),
    *((name, "feature", expr) for name, expr in FEATURE_VALUES.items()),
]


def _regression_metrics(relation: str) -> str:
    return f"""
        SELECT day, unnest(['MSE', 'RMSE', 'MAE', 'MAPE']) AS metric,
               unnest([avg(miss ** 2), sqrt(avg(miss ** 2)), avg(abs(miss)), avg(abs(ratio))]) AS metric_value,
               unnest([count(miss), count(miss), count(miss), count(ratio)]) AS count_used
        FROM (SELECT day, {finite("actual_loss")} - {finite("predicted_loss")} AS miss,
                     miss / nullif(actual_loss, 0) AS ratio
              FROM {relation})
        GROUP BY day"""


def _dashboard_query(window_days: int) -> str:
    windowed_rows = f"""(
        SELECT * REPLACE ((DATE '2024-01-01' + ((day - DATE '2024-01-01') // {window_days} * {window_days})::INT)::TIMESTAMP AS day)
        FROM {DATED_SCORES} WHERE scored_at >= '2024-01-01' AND scored_at < '2024-02-10')"""
    return f"""
        SELECT '{window_days} DAY' AS granularity, 'ROC_AUC' AS metric, day AS event_timestamp,
               NULL::VARCHAR AS column_name, roc_auc AS metric_value, auc_rows AS count_used
        FROM {performance(windowed_rows)}
        UNION ALL
        SELECT '{window_days} DAY', 'DIFFERENCE_OF_MEANS', day, 'fico_score',
               avg(fico_score) - (SELECT avg(fico_score) FROM monitor_baseline), count(fico_score)
        FROM {windowed_rows} GROUP BY day
        UNION ALL
        SELECT '{window_days} DAY', 'AVG', day, 'prob_default', avg({finite("prob_default")}), count({finite("prob_default")})
        FROM {windowed_rows} GROUP BY day"""


VALIDATE_SCORED = f"""
    SELECT count(*) AS n, n - count(prob_default) AS null_prob,
           count(prob_default) - count({probability("prob_default")}) AS out_of_range,
           n - count(actual_default) AS null_actual, n - count(scored_at) AS null_ts,
           count(DISTINCT scored_at::DATE) AS distinct_days
    FROM scored_applications"""

MONITOR_HEALTH = f"""
    SELECT scored_at::DATE AS day, count(*) AS n_rows, n_rows - count(applicant_id) AS null_id,
           n_rows - count(prob_default) AS null_score, count(*) FILTER (isnan(prob_default)) AS nan_score,
           count(*) FILTER (isinf(prob_default)) AS infinite_score,
           count({finite("prob_default")}) - count({probability("prob_default")}) AS out_of_range,
           count(*) FILTER ({" OR ".join(f"{name} IS NULL" for name in FEATURES)}) AS null_feature,
           count(*) FILTER ({" OR ".join(f"NOT isfinite({name}::DOUBLE)" for name in FEATURES)}) AS nonfinite_feature,
           n_rows - count(actual_default) AS null_actual,
           count(*) FILTER (actual_default NOT IN (0, 1) OR predicted_default NOT IN (0, 1)) AS bad_class,
           count(*) FILTER (applicant_id IS NULL OR scored_at IS NULL OR {probability("prob_default")} IS NULL)
               AS n_rejected
    FROM scored_applications GROUP BY day"""

MONITOR_SETUP = " UNION ALL ".join(
    [
        *(f"""
            SELECT '{name}' AS column_name, '{role}' AS column_role, count({expr}) AS count_used,
                   count(DISTINCT day) FILTER ({expr} IS NOT NULL) AS n_days,
                   (SELECT count({expr}) FROM monitor_baseline) AS baseline_count
            FROM {DATED_SCORES}""" for name, role, expr in _COLUMN_ROLES),
        f"SELECT 'scored_at', 'timestamp', count(*), count(DISTINCT day), NULL FROM {DATED_SCORES}",
        "SELECT unnest(['predicted_loss', 'actual_loss', 'load_date']), 'ignored', NULL, NULL, NULL",
    ]
)

PERFORMANCE_REPORT = f"""
    SELECT day, metric, {rounded("metric_value", 4)} AS value, count_used AS rows_used FROM {class_metrics(DATED_SCORES)}
    WHERE day BETWEEN '2024-02-03' AND '2024-02-09' ORDER BY day DESC, metric"""

STAT_REPORT = f"""
    SELECT unnest(['COUNT of predictions', 'AVG predicted probability', 'NULL count on FICO_SCORE']) AS metric,
           unnest([count(prob_default), {rounded(f"avg({finite('prob_default')})", 5)}, count(*) - count(fico_score)])
               AS value
    FROM {DATED_SCORES} WHERE day = '2024-02-09'"""

WINDOW_ROC_AUC = f"""
    SELECT day, {rounded("roc_auc", 4)} AS roc_auc, auc_rows AS count_used
    FROM {performance(DATED_SCORES)} WHERE day BETWEEN '2024-01-11' AND '2024-02-09' ORDER BY day DESC"""

WINDOW_REGRESSION_METRICS = _regression_metrics(DATED_SCORES)

WEEKLY_PERFORMANCE = f"""
    SELECT day AS week_start, metric, metric_value, count_used FROM {class_metrics(_WEEKLY_ROWS)}
    UNION ALL {_regression_metrics(_WEEKLY_ROWS)}"""

WINDOW_COLUMN_STATS = (
    f"SELECT * EXCLUDE (n_finite) FROM {statistics(DATED_SCORES, _MONITORED_COLUMNS)}"
)

STATS_BY_SEGMENT = f"""
    SELECT * EXCLUDE (n_finite)
    FROM {statistics(in_segments(DATED_SCORES), ("fico_score", "prob_default"), f"day, {SEGMENT_KEYS}")}"""

PERFORMANCE_BY_SEGMENT = f"""
    SELECT day, segment_column, segment_value, n_rows, auc_rows, roc_auc, class_rows,
           precision, recall, f1_score, accuracy
    FROM {performance(in_segments(DATED_SCORES, overall=True), f"day, {SEGMENT_KEYS}")}"""

MONITOR_BY_RISK_TIER = f"""
    SELECT day, {band("prob_default", RISK_TIERS)} AS risk_tier, count(*) AS n,
           n / sum(n) OVER (PARTITION BY day) AS share, avg(prob_default) AS avg_prob,
           count({binary("actual_default")}) AS n_labelled, avg({binary("actual_default")}) AS default_rate
    FROM {DATED_SCORES} WHERE prob_default BETWEEN 0 AND 1 GROUP BY day, risk_tier"""

MONITOR_BY_VERSION = f"""
    WITH scores AS MATERIALIZED (SELECT version_name, day, p, actual_default FROM {scored(DATED_SCORES, None)})
    SELECT totals.*, auc AS roc_auc
    FROM (SELECT version_name, day, count(*) AS n_rows, avg(p) AS avg_prob, avg((p <= 0.35)::INT) AS approval_rate,
                 count({binary("actual_default")}) AS count_used
          FROM scores GROUP BY ALL) totals
    LEFT JOIN {ranking_metrics("scores", "p", "actual_default", "version_name, day")} USING (version_name, day)"""

SQL_METRIC_FUNCTIONS = f"{_dashboard_query(1)} UNION ALL {_dashboard_query(7)}"

_BY_PRODUCT_TEMPLATE = "(FROM {} WHERE segment_column IN ('overall', 'product_type'))"
_WEEKLY_ROWS = f"""(
    SELECT *, (day - (day - DATE '2024-01-01')::INT % 7)::TIMESTAMP AS event_timestamp
    FROM {_BY_PRODUCT_TEMPLATE.format(in_segments(DATED_SCORES, overall=True))} WHERE day BETWEEN '2024-01-01' AND '2024-02-09')"""
_WEEKLY_GROUP_KEYS = f"event_timestamp, {SEGMENT_KEYS}"

MONITOR_DASHBOARD = f"""
    WITH bins AS (SELECT channel FROM monitor_baseline UNION SELECT NULL),
    totals AS (SELECT {_WEEKLY_GROUP_KEYS}, count(channel) AS count_used FROM {_WEEKLY_ROWS} GROUP BY ALL),
    ours AS (SELECT {_WEEKLY_GROUP_KEYS}, bins.channel, count(weeks.channel) AS n
             FROM {_WEEKLY_ROWS} weeks LEFT JOIN bins ON weeks.channel = bins.channel GROUP BY ALL),
    theirs AS (SELECT {SEGMENT_KEYS}, channel, count(channel) AS n
               FROM {_BY_PRODUCT_TEMPLATE.format(in_segments("monitor_baseline", overall=True))} GROUP BY ALL),
    shares AS (
        SELECT grid.*, coalesce(ours.n, 0) / nullif(count_used, 0) AS w,
               coalesce(theirs.n, 0) / nullif(sum(theirs.n) OVER (
                   PARTITION BY grid.event_timestamp, grid.segment_column, grid.segment_value), 0) AS b
        FROM (FROM totals, bins) grid LEFT JOIN ours ON {null_safe_join_condition("grid", "ours", f"{_WEEKLY_GROUP_KEYS}, channel")}
             LEFT JOIN theirs ON {null_safe_join_condition("grid", "theirs", f"{SEGMENT_KEYS}, channel")}),
    drift AS (
        SELECT {_WEEKLY_GROUP_KEYS}, count_used,
               sum((greatest(w, 1e-6) - greatest(b, 1e-6)) * ln(greatest(w, 1e-6) / greatest(b, 1e-6)))
                   FILTER (w + b IS NOT NULL) AS psi,
               sqrt(abs(sum(if(w > 0, w * log2(2 * w / (w + b)), 0) + if(b > 0, b * log2(2 * b / (w + b)), 0))
                   FILTER (w + b IS NOT NULL)) / 2) AS js_distance
        FROM shares GROUP BY ALL)
    SELECT drift.event_timestamp, drift.segment_column, drift.segment_value,
           unnest(['ROC_AUC', 'COUNT', 'POPULATION_STABILITY_INDEX', 'JENSEN_SHANNON']) AS metric,
           unnest([NULL, 'channel', 'channel', 'channel']) AS column_name,
           unnest([auc, drift.count_used, psi, js_distance]) AS metric_value,
           unnest([coalesce(n_pos + n_neg, 0), drift.count_used, drift.count_used, drift.count_used]) AS count_used
    FROM drift LEFT JOIN {ranking_metrics(_WEEKLY_ROWS, probability("prob_default"), "actual_default", _WEEKLY_GROUP_KEYS)} areas
         ON {null_safe_join_condition("drift", "areas", _WEEKLY_GROUP_KEYS)}"""

SCORE_AND_MONITOR = f"""
    WITH traffic AS MATERIALIZED (
        SELECT day, product_type, fico_score, actual_default, p AS prob_default, (p > 0.35)::INT AS predicted_default
        FROM {scored(DATED_SCORES)})
    SELECT daily.day, daily.product_type, n_rows, null_fico, class_rows AS n_labelled, roc_auc, accuracy,
           avg_prob - usual AS score_shift
    FROM {performance("traffic", "day, product_type")} daily
    JOIN (SELECT day, product_type, count(*) - count(fico_score) AS null_fico FROM traffic GROUP BY ALL) gaps
         ON {null_safe_join_condition("daily", "gaps", "day, product_type")}
    LEFT JOIN (SELECT product_type, avg(prob_default) AS usual FROM traffic
               WHERE day BETWEEN '2024-01-01' AND '2024-01-12' GROUP BY ALL) baseline
         ON {null_safe_join_condition("daily", "baseline", "product_type")}"""

ATTACH_ACTUALS = f"""
    SELECT applicant_id, scored_at, prob_default, outcome_id, actual_default,
           CASE WHEN outcome_id IS NOT NULL THEN 'reported' WHEN actual_default IS NOT NULL THEN 'original'
                ELSE 'pending' END AS label_source
    FROM {with_outcomes("scored_applications")}"""
