"""DuckDB SQL reference queries for the ``scoring`` plans. SHAP values are tested by brute force instead."""

from riskloom.plans.inputs_sql import (
    SUBMISSIONS,
    TRAINING_ROWS,
    unpivot_columns,
    ranking_metrics,
    rounded,
    scored,
)
from riskloom.schema import BUREAU_SCORES, FEATURE_DEFINITIONS, FEATURES

_N_MISSING = " + ".join(
    f"if({name} IS NULL OR isnan({name}::DOUBLE), 1, 0)" for name in FEATURES
)
_TABLE_FEATURES = {
    "loan_applications": FEATURES,
    "new_applications": FEATURES,
    "bureau_feed": BUREAU_SCORES,
}

SQL_PREDICT_PROBA = f"""
    SELECT applicant_id, fico_score, revolving_utilization_pct, num_delinq_30_12m, {rounded("p", 3)} AS prob_default
    FROM {scored("loan_applications")}"""

PREDICT_CLASS = f"""
    SELECT submission_id, applicant_id, (p > 0.5)::INT AS model_class, (p > 0.35)::INT AS policy_class
    FROM {scored(SUBMISSIONS)}"""

SCORE_RAW_COLUMNS = f"""
    SELECT submission_id, applicant_id, {_N_MISSING} AS n_filled, p AS prob_default
    FROM {scored(SUBMISSIONS, "v2")}"""

CUSTOM_MODEL = f"""
    SELECT submission_id, screen.p AS screen_prob,
           if(screen.p >= 0.15 AND screen.p < 0.70, 'full', 'screen') AS decided_by,
           if(decided_by = 'full', whole.p, screen.p) AS prob_default,
           if(decided_by = 'full', whole.decision, screen.decision) AS decision
    FROM {scored(SUBMISSIONS, "v3")} screen JOIN {scored(SUBMISSIONS, "v2")} whole USING (submission_id)"""

SCORE_BY_VERSION = f"""
    SELECT submission_id, version_name, list_contains(aliases, 'default') AS is_default, p AS prob_default, decision
    FROM {scored(SUBMISSIONS, None)} JOIN model_versions USING (version_name)"""

ALIAS_ROLLBACK = f"""
    SELECT earlier.decision AS decision_before, later.decision AS decision_after, count(*) AS n,
           avg(earlier.p) AS avg_prob_before, avg(later.p) AS avg_prob_after
    FROM {scored(SUBMISSIONS, "production")} earlier JOIN {scored(SUBMISSIONS, "v1")} later USING (submission_id)
    GROUP BY ALL"""


def _score_with_range_guard(version: str, replacement: str) -> str:
    """Build SQL that scores submissions with out-of-range values set to ``replacement`` and counted in ``n_changed``."""
    out_of_range = "coalesce({name} NOT BETWEEN {low} AND {high} AND NOT isnan({name}::DOUBLE), false)"
    features = [feature._asdict() for feature in FEATURE_DEFINITIONS]
    feature_exprs = map(
        f"if({out_of_range}, {replacement}, {{name}}) AS {{name}}".format_map, features
    )
    n_changed = " + ".join(map(f"{out_of_range}::INT".format_map, features))
    return scored(
        f"(SELECT submission_id, {n_changed} AS n_changed, {', '.join(feature_exprs)} FROM {SUBMISSIONS})",
        version,
    )


CUSTOM_MODEL_VERSIONS = f"""
    SELECT submission_id, 'guarded' AS model_name, 'v1' AS version_name, p AS prob_default, n_changed,
           true AS is_production
    FROM {_score_with_range_guard("v1", "NULL")}
    UNION ALL SELECT submission_id, 'guarded', 'v2', p, n_changed, false
    FROM {_score_with_range_guard("v3", "greatest({low}, least({high}, {name}))")}
    UNION ALL SELECT submission_id, 'plain', 'v1', p, NULL, false FROM {scored(SUBMISSIONS, "v1")}
    UNION ALL SELECT submission_id, 'plain', 'v2', p, NULL, true FROM {scored(SUBMISSIONS, "v2")}"""

REGISTRY_CATALOG = f"""
    SELECT 'loan_default' AS model_name, version_name, unnest(['PREDICT', 'PREDICT_PROBA']) AS function_name,
           coalesce(array_to_string(list_sort([lower(name) FOR name IN aliases]), ','), '') AS aliases,
           'loan_applications' AS source_table,
           array_to_string([entry.feature FOR entry IN inputs], ',') AS source_columns,
           array_to_string([entry.data_type FOR entry IN inputs], ',') AS input_types,
           coalesce(n_pos + n_neg, 0) AS n_rows, auc, ks_statistic
    FROM model_versions
    LEFT JOIN {ranking_metrics(scored(TRAINING_ROWS, None), "p", "default_18m", "version_name")} USING (version_name)"""

CONFORM_TO_SIGNATURE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, feature, arg_position::INT AS arg_position, data_type,
           feature IN {features} AS is_present, if(is_present, coalesce(n, 0), NULL) AS n_missing,
           {features == FEATURES} AS accepted
    FROM (SELECT unnest(inputs, recursive := true), generate_subscripts(inputs, 1) AS arg_position
          FROM model_versions WHERE version_name = 'v1')
    LEFT JOIN (SELECT column_name AS feature, count(*) FILTER (value IS NULL OR isnan(value)) AS n
               FROM {unpivot_columns(table, {name: name for name in features})} GROUP BY ALL) USING (feature)"""
    for table, features in _TABLE_FEATURES.items()
)

FEATURE_IMPORTANCE = """
    SELECT *, (row_number() OVER (PARTITION BY version_name ORDER BY importance DESC, feature))::INT AS importance_rank
    FROM (SELECT version_name, feature, count(gain) AS n_splits, coalesce(avg(gain), 0) AS avg_gain,
                 coalesce(avg_gain / nullif(sum(avg_gain) OVER (PARTITION BY version_name), 0), 0) AS importance
          FROM (SELECT version_name, unnest(inputs, recursive := true) FROM model_versions)
          LEFT JOIN (SELECT version_name, unnest(nodes, recursive := true) FROM model_trees)
          USING (version_name, feature)
          GROUP BY version_name, feature)"""
