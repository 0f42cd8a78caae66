"""DuckDB SQL reference queries for ``decisions``."""

from riskloom.functions.policy import APPLICANT_TIERS, RISK_TIERS
from riskloom.plans.inputs_sql import SUBMISSIONS, band, finite, rounded, scored
from riskloom.schema import FEATURE_DEFINITIONS

_APPLICATIONS_WITH_ID = (
    "(SELECT * FROM loan_applications WHERE applicant_id IS NOT NULL)"
)
_BACKLOG = f"(SELECT * FROM {_APPLICATIONS_WITH_ID} ANTI JOIN decision_log USING (applicant_id))"
_MEAN_SCORE = rounded(f"avg({finite('prob_default')})", 3)
_IN_RANGE_VALUES = {
    name: f"if({finite(name)} BETWEEN {low} AND {high}, {name}, NULL)"
    for name, _, low, high in FEATURE_DEFINITIONS
}
_CLEANED_APPLICATIONS = f"""(
    SELECT applicant_id, {", ".join(f"{expr} AS {name}" for name, expr in _IN_RANGE_VALUES.items())},
           {" + ".join(f"({name} IS NOT NULL AND {expr} IS NULL)::INT" for name, expr in _IN_RANGE_VALUES.items())}
               AS n_cleared
    FROM (SELECT DISTINCT * FROM {_APPLICATIONS_WITH_ID}))"""

DECISION_REPORT = f"""
    SELECT applicant_id, fico_score, {rounded("p", 3)} AS prob_default, decision,
           if(default_18m = 1, 'Defaulted', 'No Default') AS actual_outcome
    FROM {scored("loan_applications")}"""

BATCH_REVIEW = f"""
    SELECT applicant_id, fico_score, revolving_utilization_pct AS util_pct, num_delinq_30_12m AS delinq_30,
           {rounded("p", 3)} AS prob_default, decision, default_18m AS actual_default,
           rank() OVER (ORDER BY prob_default DESC) AS risk_rank
    FROM {scored("loan_applications")} ORDER BY risk_rank"""

SCORE_PREVIEW = f"""
    SELECT applicant_id, fico_score, revolving_utilization_pct, num_delinq_30_12m, p AS prob_default
    FROM {scored("loan_applications")}
    ORDER BY p DESC, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST LIMIT 20"""

BATCH_KPIS = f"""
    SELECT count(*) AS total_scored, count(*) FILTER (p > 0.35) AS n_declined,
           count(*) FILTER (p > 0.35 AND default_18m = 1) AS declined_defaults,
           (total_scored - n_declined) / nullif(total_scored, 0) AS approval_rate,
           declined_defaults / nullif(n_declined, 0) AS decline_precision
    FROM {scored("loan_applications")}"""

DECISION_SUMMARY = f"SELECT decision, count(*) AS n, {_MEAN_SCORE} AS avg_prob FROM decision_log GROUP BY ALL"

RISK_TIER_DISTRIBUTION = f"""
    SELECT {band("prob_default", RISK_TIERS)} AS risk_tier, count(*) AS n,
           count(*) FILTER (prob_default IS NULL OR isnan(prob_default)) AS n_missing, {_MEAN_SCORE} AS avg_prob
    FROM decision_log GROUP BY ALL"""

POLICY_OVERRIDES = f"""
    SELECT *, if(prob_default > 0.35, 'DECLINE', 'APPROVE') AS policy_decision,
           {band("prob_default", RISK_TIERS)} AS risk_tier
    FROM decision_log WHERE {finite("prob_default")} BETWEEN 0 AND 1 AND decision IS DISTINCT FROM policy_decision"""

APPLICANT_RISK_TIER = f"""
    SELECT submission_id,
           CASE WHEN json_type(answer) IS DISTINCT FROM 'OBJECT' THEN 'UNREADABLE'
                WHEN NOT json_exists(answer, '$.output_feature_1') THEN 'NO_KEY'
                WHEN json_type(answer, '$.output_feature_1') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'OK'
                ELSE 'UNREADABLE' END AS status,
           CASE status WHEN 'OK' THEN (answer ->> 'output_feature_1')::DOUBLE WHEN 'NO_KEY' THEN 0 END AS prob_default,
           CASE WHEN prob_default > 0.35 THEN 'DECLINE' WHEN prob_default <= 0.35 THEN 'APPROVE' END AS decision,
           if(prob_default IS NULL, NULL, {band("prob_default", APPLICANT_TIERS)}) AS risk_tier
    FROM (SELECT submission_id, try_cast(form_prediction AS JSON) AS answer
          FROM {SUBMISSIONS} WHERE form_prediction IS NOT NULL)"""

UNSCORED_APPLICATIONS = (
    f"SELECT applicant_id, count(*) AS n_applications FROM {_BACKLOG} GROUP BY ALL"
)

WEEKLY_INCREMENTAL_SCORING = f"""
    SELECT applicant_id, prob_default, decision, scored_at FROM decision_log
    UNION ALL
    SELECT applicant_id, p, decision, TIMESTAMP '2024-02-12 06:00:00' FROM {scored(_BACKLOG)}"""

MONTHLY_SCORING_RUN = f"""
    SELECT applicant_id, 1 - p AS output_feature_0, p AS output_feature_1 FROM {scored(_APPLICATIONS_WITH_ID, "v1")}"""

CLEAN_THEN_SCORE = f"""
    SELECT applicant_id, n_cleared, p AS prob_default, decision FROM {scored(_CLEANED_APPLICATIONS, "v1")}"""
