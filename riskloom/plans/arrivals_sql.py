"""DuckDB SQL reference queries for the final tables of ``arrivals``, computed in one batch over all loads."""

from riskloom.plans.inputs_sql import (
    CLASS_VALUES,
    DATED_SCORES,
    FEATURE_VALUES,
    SCORE_VALUES,
    SEGMENT_KEYS,
    SUBMISSIONS,
    TRAINING_ROWS,
    class_metrics,
    histogram_drift,
    in_segments,
    mean_drift,
    performance,
    scored,
    statistics,
    wasserstein,
    with_outcomes,
)
from riskloom.schema import BUREAU_SCORES

_COALESCED_BUREAU_SCORES = ", ".join(
    f"coalesce(pull.{name}, form.{name}) AS {name}" for name in BUREAU_SCORES
)
_LATEST_PULL_FIRST = "pulled_at DESC NULLS LAST, pull_id DESC"

_MONITORED_VALUES = FEATURE_VALUES | SCORE_VALUES | CLASS_VALUES
_FINAL_SEGMENTS = in_segments(with_outcomes(DATED_SCORES), overall=True)
_SEGMENT_DRIFT_ARGS = (
    _MONITORED_VALUES,
    _FINAL_SEGMENTS,
    in_segments("monitor_baseline", overall=True),
    SEGMENT_KEYS,
)

_NEW_APPLICANT_FIRST_SUBMISSIONS = """(
    SELECT DISTINCT ON (applicant_id) * FROM new_applications ANTI JOIN decision_log USING (applicant_id)
    WHERE applicant_id IS NOT NULL ORDER BY load_date, submission_id)"""

_CONSUMED_SUBMISSIONS = f"""(
    WITH RECURSIVE runs(run_date) AS (
        SELECT DATE '0001-01-01'
        UNION ALL
        SELECT greatest(next_form, next_pull)
        FROM (SELECT (SELECT min(load_date) FROM new_applications WHERE load_date > run_date) AS next_form,
                     (SELECT min(load_date) FROM bureau_feed WHERE load_date > run_date) AS next_pull
              FROM runs)
        WHERE next_form IS NOT NULL AND next_pull IS NOT NULL)
    SELECT DISTINCT ON (submission_id) form.* REPLACE ({_COALESCED_BUREAU_SCORES}), run_date, pull_id
    FROM {SUBMISSIONS} form ASOF JOIN runs ON form.load_date <= run_date
    LEFT JOIN bureau_feed pull ON pull.applicant_id = form.applicant_id AND pull.load_date <= run_date
    ORDER BY {_LATEST_PULL_FIRST})"""

_LATEST_APPLICANT_FEATURES = f"""(
    SELECT form.* REPLACE ({_COALESCED_BUREAU_SCORES}), pull_id
    FROM (SELECT DISTINCT ON (applicant_id) * FROM new_applications WHERE applicant_id IS NOT NULL
          ORDER BY submitted_at DESC NULLS LAST, submission_id DESC) form
    LEFT JOIN (SELECT DISTINCT ON (applicant_id) * FROM bureau_feed ORDER BY {_LATEST_PULL_FIRST}) pull
    ON pull.applicant_id = form.applicant_id)"""

SCORE_ON_ARRIVAL = f"""
    SELECT submission_id, applicant_id, load_date, p AS prob_default, decision FROM {scored(SUBMISSIONS, "v1")}"""

DECIDE_ONCE_ON_ARRIVAL = f"""
    SELECT applicant_id, p AS prob_default, decision, load_date::TIMESTAMP AS scored_at
    FROM {scored(_NEW_APPLICANT_FIRST_SUBMISSIONS)}"""

SCORE_WHEN_ALL_SOURCES_READY = f"""
    SELECT submission_id, applicant_id, run_date, pull_id, p AS prob_default, decision
    FROM {scored(_CONSUMED_SUBMISSIONS, "v1")}"""

SCORE_WHEN_ANY_SOURCE_READY = f"""
    SELECT applicant_id, submission_id, pull_id, p AS prob_default, decision FROM {scored(_LATEST_APPLICANT_FEATURES, "v1")}"""

REFRESH_METRICS = f"SELECT day, n_rows, n_scores, avg_prob, tp, fp, fn, tn, roc_auc FROM {performance(DATED_SCORES)}"

LATE_LABEL_BACKFILL = f"""
    SELECT day, earlier.auc_rows AS rows_before, earlier.roc_auc AS auc_before, later.auc_rows AS rows_after,
           later.roc_auc AS auc_after, later.accuracy AS accuracy_after
    FROM {performance(DATED_SCORES)} earlier JOIN {performance(with_outcomes(DATED_SCORES))} later USING (day)"""

TRAINING_DRIFT_ON_ARRIVAL = f"""
    SELECT day AS load_date, column_name, psi, count_used
    FROM {histogram_drift(FEATURE_VALUES, f"(SELECT *, load_date AS day FROM {SUBMISSIONS})", TRAINING_ROWS)}"""

ALL_METRICS_BY_SEGMENT = f"""
    SELECT day, {SEGMENT_KEYS}, 'performance' AS family, metric, NULL AS column_name, metric_value, count_used
    FROM {class_metrics(_FINAL_SEGMENTS, f"day, {SEGMENT_KEYS}")}
    UNION ALL
    SELECT day, {SEGMENT_KEYS}, 'statistic', unnest(['COUNT', 'COUNT_NULL', 'MIN', 'MAX', 'AVG', 'SUM']), column_name,
           unnest([n_values, n_null, min_value, max_value, avg_value, sum_value]),
           unnest([n_values, n_values + n_null, n_finite, n_finite, n_finite, n_finite])
    FROM {statistics(_FINAL_SEGMENTS, _MONITORED_VALUES, f"day, {SEGMENT_KEYS}")}
    UNION ALL
    SELECT day, {SEGMENT_KEYS}, 'drift', unnest(['POPULATION_STABILITY_INDEX', 'JENSEN_SHANNON']), column_name,
           unnest([psi, js_distance]), count_used
    FROM {histogram_drift(*_SEGMENT_DRIFT_ARGS)}
    UNION ALL
    SELECT day, {SEGMENT_KEYS}, 'drift', 'WASSERSTEIN', column_name, wasserstein, count_used
    FROM {wasserstein(*_SEGMENT_DRIFT_ARGS)}
    UNION ALL
    SELECT day, {SEGMENT_KEYS}, 'drift', 'DIFFERENCE_OF_MEANS', column_name, mean_difference, count_used
    FROM {mean_drift(*_SEGMENT_DRIFT_ARGS)}"""
