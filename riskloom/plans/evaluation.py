"""Evaluation queries for experiment runs, registered model versions and the decline threshold."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions import sql
from riskloom.functions.policy import CLASSIFICATION_THRESHOLD, predicted_class
from riskloom.models import backtest, runs
from riskloom.models.registry import ModelTables
from riskloom.monitoring.spec import FIRST_MONDAY, Windows, window_start
from riskloom.operators import performance, ranking
from riskloom.plans.inputs import load_model_version
from riskloom.schema import LABEL
from riskloom.session import new_shared_path
from riskloom.sources.tables import read_table, replace_table

RUN_SPLIT_KEYS = ["run_id", "data_split"]


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each run's train and test splits, with one point per distinct score."""
    return ranking.roc_curve(
        _load_run_predictions(spark, data_dir), "score", LABEL, RUN_SPLIT_KEYS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and Gini coefficient for each run's train and test splits."""
    scores_df = ranking.select_valid_scores(
        _load_run_predictions(spark, data_dir), "score", LABEL, RUN_SPLIT_KEYS
    )
    return ranking.compute_roc_auc(
        ranking.score_counts(scores_df, RUN_SPLIT_KEYS), RUN_SPLIT_KEYS
    )


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kolmogorov-Smirnov (KS) statistic and the score threshold that attains it, per run and split."""
    metrics_df = ranking.ranking_metrics(
        _load_run_predictions(spark, data_dir), "score", LABEL, RUN_SPLIT_KEYS
    )
    return metrics_df.selectExpr(
        *RUN_SPLIT_KEYS,
        "n_pos + n_neg AS count_used",
        "ks_statistic",
        "ks_threshold AS threshold",
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per run, using the model's threshold rather than the policy's."""
    scores_df = ranking.select_valid_scores(
        _load_run_predictions(spark, data_dir), "score", LABEL, RUN_SPLIT_KEYS
    )
    classified_df = scores_df.withColumn(
        "predicted", predicted_class("score", CLASSIFICATION_THRESHOLD)
    )
    return performance.classification_report(
        classified_df, "predicted", "label", RUN_SPLIT_KEYS
    )


def evaluate_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each run's split sizes and holdout metrics to a runs table and read them back."""
    run_log = runs.RunLog(spark, new_shared_path(spark, "runs"))
    runs_df = read_table(spark, data_dir, "experiment_runs")
    run_log.log_table(
        runs.build_run_records(
            runs_df, _load_run_predictions(spark, data_dir), "score", LABEL
        )
    )
    return run_log.read().selectExpr(
        "bigint(run_id)",
        "experiment",
        "run_name",
        "bigint(params.train_rows) AS train_rows",
        "bigint(params.test_rows) AS test_rows",
        "params.num_features",
        "double(params.target_default_rate) AS target_default_rate",
        *(f"metrics.{name}" for name in runs.HOLDOUT_METRICS),
    )


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each experiment's runs by holdout ROC AUC and include their main hyperparameters."""
    runs_df = read_table(spark, data_dir, "experiment_runs")
    params = ("n_estimators", "max_depth", "learning_rate")
    return runs.compare_runs(
        runs_df, _load_run_predictions(spark, data_dir), "score", LABEL, params
    )


def compare_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest all registered model versions on the labelled applications."""
    versions = ModelTables.read(spark, data_dir).load_all()
    return backtest.compare_versions(
        read_table(spark, data_dir, "loan_applications"), versions, LABEL
    )


def auc_by_tree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of ``v1`` after every ten trees, to show how many trees the model needs."""
    version = load_model_version(spark, data_dir, "v1")
    return backtest.learning_curve(
        read_table(spark, data_dir, "loan_applications"), version, LABEL
    )


def policy_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the effect of each decline threshold from 1% to 99% on approvals and defaults."""
    scored_df = read_table(spark, data_dir, "scored_applications")
    return performance.threshold_sweep(scored_df, "prob_default", "actual_default")


def ranking_by_originator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics (ROC AUC, KS and Gini) over each originator's full history."""
    scored_df = read_table(spark, data_dir, "scored_applications")
    aggregations = {
        "count_used": "sum(pos + neg)",
        "default_rate": "sum(pos) / sum(pos + neg)",
        "avg_prob": "sum(score * (pos + neg)) / sum(pos + neg)",
    }
    metrics_df = ranking.ranking_metrics(
        scored_df, "prob_default", "actual_default", ["originator_id"], **aggregations
    )
    return metrics_df.select(
        "originator_id", *aggregations, "auc", "ks_statistic", "gini"
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly ROC AUC and KS to within 0.0012 by merging persisted fixed-size daily summaries."""
    scored_df = Windows().assign(
        read_table(spark, data_dir, "scored_applications"), "scored_at"
    )
    daily_df = ranking.score_summaries(
        scored_df, "prob_default", "actual_default", ["day"]
    )
    stored_df = replace_table(daily_df, new_shared_path(spark, "score-summaries"))
    weekly_df = stored_df.selectExpr(
        "*", f"{window_start('day', '7', sql.date(FIRST_MONDAY))} AS week_start"
    )
    return ranking.merge_ranking_summaries(weekly_df, ["week_start"])


def _load_run_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions_df = read_table(spark, data_dir, "run_predictions")
    return predictions_df.selectExpr(
        *RUN_SPLIT_KEYS, "prediction.output_feature_1 AS score", LABEL
    )
