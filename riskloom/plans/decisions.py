"""Lending decision queries: scheduled scoring, underwriter review and decision log summaries."""

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from riskloom.functions import sql
from riskloom.functions.answers import parse_prediction_response
from riskloom.functions.policy import (
    APPLICANT_TIERS,
    DECLINE_THRESHOLD,
    RISK_TIERS,
    decision,
)
from riskloom.jobs.scoring import (
    MonthlyScoringPipeline,
    decision_log,
    score_new_applicants,
    score_table,
)
from riskloom.models.registry import ModelTables
from riskloom.models.scoring import decide, score_in_sql
from riskloom.operators.decisions import decision_kpis, review_queue
from riskloom.operators.profile import mean_by_band
from riskloom.operators.records import filter_new_keys
from riskloom.plans.inputs import load_model_version
from riskloom.schema import LABEL
from riskloom.session import new_shared_path
from riskloom.sources.tables import read_table, table_path

FIRST_WEEKLY_RUN = datetime.datetime(2024, 2, 12, 6)


def decision_report(
    spark: SparkSession, data_dir: str, threshold: float = DECLINE_THRESHOLD
) -> DataFrame:
    """Return each application's probability, decision and actual outcome. Decisions use the unrounded probability."""
    scored_df = score_in_sql(
        read_table(spark, data_dir, "loan_applications"),
        load_model_version(spark, data_dir),
    )
    return scored_df.withColumn(
        "decision", decision("prob_default", threshold)
    ).selectExpr(
        "applicant_id",
        "fico_score",
        "round(prob_default, 3) AS prob_default",
        "decision",
        f"if({LABEL} = 1, 'Defaulted', 'No Default') AS actual_outcome",
    )


def batch_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all applicants and their key features for underwriter review, highest risk first."""
    decisions_df = decide(
        read_table(spark, data_dir, "loan_applications"),
        load_model_version(spark, data_dir),
    )
    return review_queue(
        decisions_df.selectExpr(
            "applicant_id",
            "fico_score",
            "revolving_utilization_pct AS util_pct",
            "num_delinq_30_12m AS delinq_30",
            "prob_default",
            "decision",
            f"{LABEL} AS actual_default",
        )
    )


def score_preview(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Preview the model output: the ``count`` highest-risk applications, with three key features."""
    decisions_df = decide(
        read_table(spark, data_dir, "loan_applications"),
        load_model_version(spark, data_dir),
    )
    columns = [
        "applicant_id",
        "fico_score",
        "revolving_utilization_pct",
        "num_delinq_30_12m",
    ]
    return (
        decisions_df.select(*columns, "prob_default")
        .orderBy(desc("prob_default"), *columns)
        .limit(count)
    )


def batch_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default model version's approval rate and decline precision over all applications."""
    decisions_df = decide(
        read_table(spark, data_dir, "loan_applications"),
        load_model_version(spark, data_dir),
    )
    return decision_kpis(decisions_df, LABEL)


def decision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and mean probability for each raw decision value in the log."""
    aggregations = sql.named_columns(
        n="count(*)", avg_prob=f"round(avg({sql.finite('prob_default')}), 3)"
    )
    return (
        read_table(spark, data_dir, "decision_log")
        .groupBy("decision")
        .agg(*aggregations)
    )


def risk_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of logged scores over five risk tiers. Missing scores fall in the highest-risk tier."""
    log_df = read_table(spark, data_dir, "decision_log")
    tiers_df = mean_by_band(
        log_df, "prob_default", RISK_TIERS, sql.finite("prob_default")
    )
    return tiers_df.selectExpr(
        "band AS risk_tier", "n", "n_missing", "mean AS avg_prob"
    ).orderBy("risk_tier")


def policy_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged decisions that differ from the policy decision for their score, for auditing."""
    log_df = read_table(spark, data_dir, "decision_log").filter(
        f"{sql.probability('prob_default')} IS NOT NULL"
    )
    audit_df = log_df.withColumns(
        {
            "policy_decision": decision("prob_default"),
            "risk_tier": RISK_TIERS.of("prob_default"),
        }
    )
    return audit_df.filter("decision IS DISTINCT FROM policy_decision")


def applicant_risk_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability, decision and risk tier that the intake form displays for each JSON response."""
    responses_df = read_table(spark, data_dir, "new_applications").filter(
        "form_prediction IS NOT NULL"
    )
    # Deduplicate after parsing to avoid shuffling the long JSON strings.
    parsed_df = (
        parse_prediction_response(responses_df, "form_prediction")
        .select("submission_id", "status", "prob_default")
        .distinct()
    )
    return parsed_df.withColumns(
        {
            "decision": decision("prob_default"),
            "risk_tier": APPLICANT_TIERS.of("prob_default"),
        }
    )


def unscored_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring backlog: applicants with no row in the decision log."""
    applications_df = read_table(spark, data_dir, "loan_applications")
    applicants_df = applications_df.groupBy("applicant_id").agg(
        *sql.named_columns(n_applications="count(*)")
    )
    return filter_new_keys(
        applicants_df, read_table(spark, data_dir, "decision_log"), "applicant_id"
    )


def weekly_incremental_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the decision log after two weekly runs. The first scores the backlog; the second is a no-op."""
    log = decision_log(spark, new_shared_path(spark, "decision-log"))
    log.append(read_table(spark, data_dir, "decision_log"))
    applications_df = read_table(spark, data_dir, "loan_applications")
    version = load_model_version(spark, data_dir)
    for run_time in (FIRST_WEEKLY_RUN, FIRST_WEEKLY_RUN + datetime.timedelta(weeks=1)):
        score_new_applicants(applications_df, log, version, run_time)
    return log.read()


def monthly_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the monthly scoring table and return both class probabilities for applicants with a non-null ID."""
    output_table = f"scoring_{uuid.uuid4().hex}.scored_output"
    source_path = table_path(data_dir, "loan_applications")
    models = ModelTables.read(spark, data_dir)
    score_table(
        spark,
        source_path,
        output_table,
        models,
        "V1",
        namespace_path=new_shared_path(spark, "monthly"),
    )
    return spark.table(output_table).select(
        "applicant_id", "output_feature_0", "output_feature_1"
    )


def clean_then_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the applications, set out-of-range values to null and return the resulting decisions."""
    job = MonthlyScoringPipeline(
        spark, new_shared_path(spark, "monthly"), run_id="2024-02"
    )
    return job.run(
        read_table(spark, data_dir, "loan_applications"),
        load_model_version(spark, data_dir, "v1"),
    )
