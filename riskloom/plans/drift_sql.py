"""DuckDB SQL reference queries for the ``drift`` queries that have exact results."""

from riskloom.plans.inputs_sql import (
    CLASS_VALUES,
    DATED_SCORES,
    FEATURE_VALUES,
    SCORE_VALUES,
    SEGMENT_KEYS,
    histogram_drift,
    in_segments,
    unpivot_columns,
    mean_drift,
    rounded,
    wasserstein,
)

_ALL_VALUES = {**FEATURE_VALUES, **SCORE_VALUES}
_FICO = {"fico_score": "fico_score"}
_YESTERDAY_ROWS = f"(FROM {DATED_SCORES} WHERE day = '2024-02-09')"
_LATE_BASELINE_ROWS = (
    f"(FROM {DATED_SCORES} WHERE day BETWEEN '2024-01-01' AND '2024-01-12')"
)

BASELINE_PROFILE = f"""
    WITH usable AS (FROM {unpivot_columns("monitor_baseline", _ALL_VALUES)} WHERE value IS NOT NULL),
    kinds AS (
        SELECT column_name, if(count(DISTINCT value) <= 10, 'value', 'range') AS bin_kind, count(*) AS total
        FROM usable GROUP BY ALL),
    edges AS (
        SELECT column_name, value AS edge
        FROM (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY value) AS place FROM usable)
        JOIN kinds USING (column_name)
        WHERE bin_kind = 'value' OR place IN [(decile * total + 9) // 10 FOR decile IN range(1, 10)]
        UNION
        SELECT column_name, 'inf'::DOUBLE FROM kinds),
    counts AS (
        SELECT usable.column_name, edge, count(*) AS held
        FROM usable ASOF LEFT JOIN (FROM edges WHERE isfinite(edge)) bounded
        ON usable.column_name = bounded.column_name AND value <= edge GROUP BY ALL)
    SELECT edges.column_name, (row_number() OVER (PARTITION BY edges.column_name ORDER BY edges.edge))::INT AS bin_no,
           bin_kind, counts.edge AS upper_edge, coalesce(held, 0) AS n, n / total AS share
    FROM edges JOIN kinds USING (column_name)
    LEFT JOIN counts ON counts.column_name = edges.column_name AND coalesce(counts.edge, 'inf') = edges.edge"""

DRIFT_REPORT = f"""
    SELECT metric, {rounded("value", 5)} AS value
    FROM (VALUES ('PSI on FICO_SCORE (CSI)', (SELECT psi FROM {histogram_drift(_FICO, _YESTERDAY_ROWS)})),
                 ('PSI on PROB_DEFAULT', (SELECT psi FROM {histogram_drift(SCORE_VALUES, _YESTERDAY_ROWS)})),
                 ('JENSEN_SHANNON', (SELECT js_distance FROM {histogram_drift(_FICO, _YESTERDAY_ROWS)})),
                 ('WASSERSTEIN', (SELECT wasserstein FROM {wasserstein(_FICO, _YESTERDAY_ROWS)})),
                 ('DIFFERENCE_OF_MEANS', (SELECT mean_difference FROM {mean_drift(_FICO, _YESTERDAY_ROWS)}))
         ) report(metric, value)"""

DRIFT_FEATURE_PSI = f"""
    SELECT day, column_name, {rounded("psi", 5)} AS psi FROM {histogram_drift(_FICO)}
    WHERE day BETWEEN '2024-02-03' AND '2024-02-09' ORDER BY day DESC"""

MONITOR_ALL_FEATURES = (
    f"SELECT day, column_name, psi, count_used FROM {histogram_drift(FEATURE_VALUES)}"
)

DRIFT_PREDICTION_PSI = f"SELECT day, column_name, psi, count_used FROM {histogram_drift(SCORE_VALUES | CLASS_VALUES)}"

DRIFT_JENSEN_SHANNON = f"SELECT day, column_name, js_distance, count_used FROM {histogram_drift(_ALL_VALUES)}"

DRIFT_WASSERSTEIN = f"SELECT * FROM {wasserstein(_ALL_VALUES)}"

DRIFT_MEAN_DIFFERENCE = f"SELECT * FROM {mean_drift(_ALL_VALUES)}"

DRIFT_BY_SEGMENT = f"""
    SELECT day, segment_column, segment_value, psi, count_used, baseline_count
    FROM {histogram_drift(SCORE_VALUES, in_segments(DATED_SCORES), in_segments("monitor_baseline"), SEGMENT_KEYS)}"""

DRIFT_TEXT_COLUMNS = f"""
    WITH theirs AS (
        SELECT segment_column, segment_value AS bin,
               count(*) / sum(count(*)) OVER (PARTITION BY segment_column) AS b
        FROM {in_segments("monitor_baseline")} WHERE bin IS NOT NULL GROUP BY segment_column, bin),
    ours AS (
        SELECT day, side.segment_column, bin, count(segment_value) AS n
        FROM {in_segments(DATED_SCORES)} side
        LEFT JOIN theirs ON side.segment_column = theirs.segment_column AND segment_value = bin GROUP BY ALL),
    totals AS (
        SELECT day, segment_column, sum(n)::BIGINT AS count_used, sum(if(bin IS NULL, n, 0))::BIGINT AS n_unseen
        FROM ours GROUP BY ALL),
    grid AS (
        SELECT totals.*, bins.b IS NOT NULL AND count_used > 0 AS comparable,
               greatest(n / nullif(count_used, 0), 1e-6) AS w, greatest(bins.b, 1e-6) AS b
        FROM totals
        LEFT JOIN (FROM theirs UNION SELECT segment_column, NULL, 0 FROM theirs) bins USING (segment_column)
        LEFT JOIN ours ON ours.day = totals.day AND ours.segment_column = totals.segment_column
                      AND ours.bin IS NOT DISTINCT FROM bins.bin)
    SELECT day, segment_column AS column_name, sum((w - b) * ln(w / b)) FILTER (comparable) AS psi,
           count_used, n_unseen
    FROM grid GROUP BY ALL"""

LATE_BASELINE = f"""
    SELECT day, psi, count_used FROM {histogram_drift(SCORE_VALUES, baseline=_LATE_BASELINE_ROWS)}
    WHERE day >= '2024-01-22'"""

METRIC_ALERTS = f"""
    SELECT day, column_name, psi,
           quantile_cont(if(day BETWEEN '2024-01-01' AND '2024-02-02', psi, NULL), 0.95)
               OVER (PARTITION BY column_name) AS threshold,
           coalesce(psi - threshold > 1e-9, false) AS alert
    FROM {histogram_drift(_ALL_VALUES)} QUALIFY day > '2024-02-02'"""

APPROVAL_RATE_ALERTS = f"""
    SELECT day, ours.product_type, n, approved / n AS approval_rate, usual_approved / usual_n AS baseline_rate,
           CASE WHEN usual_n IS NULL THEN 'NO_BASELINE'
                WHEN 10 * (approved * usual_n - usual_approved * n) > n * usual_n THEN 'HIGH'
                WHEN 10 * (usual_approved * n - approved * usual_n) > n * usual_n THEN 'LOW'
                ELSE 'NORMAL' END AS status
    FROM (SELECT day, product_type, count(*) AS n, count_if(predicted_default = 0) AS approved
          FROM {DATED_SCORES} WHERE predicted_default IN (0, 1) GROUP BY ALL) ours
    LEFT JOIN (SELECT product_type, count(*) AS usual_n, count_if(predicted_default = 0) AS usual_approved
               FROM monitor_baseline WHERE predicted_default IN (0, 1) GROUP BY ALL) theirs
    ON ours.product_type IS NOT DISTINCT FROM theirs.product_type"""
