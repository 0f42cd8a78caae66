"""Data preparation, training and retraining for the loan default model."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions import sql
from riskloom.functions.policy import CLASSIFICATION_THRESHOLD, predicted_class
from riskloom.jobs.lifecycle import PACKAGED_MODEL, LifecyclePipeline
from riskloom.jobs.retraining import RetrainPolicy, retrain_if_drifted
from riskloom.jobs.training import (
    ModelProject,
    run_hyperparameter_sweep,
    train_and_register,
)
from riskloom.models.preprocessing import FeatureStatistics
from riskloom.models.registry import ModelTables
from riskloom.models.scoring import count_imputed, probability, score_in_sql
from riskloom.models.training import BoostingParams, train
from riskloom.operators import sampling
from riskloom.plans.inputs import REPORT_DATE, submissions
from riskloom.schema import FEATURES, LABEL
from riskloom.session import new_shared_path
from riskloom.sources.tables import read_table, table_path
from riskloom.streaming.replay import Replay
from riskloom.streaming.retraining import RetrainingLoop

DEFAULT_BOOSTING_PARAMS = BoostingParams()
SWEEP_CANDIDATES = tuple(
    BoostingParams(num_trees, depth) for depth in (3, 5) for num_trees in (50, 200)
)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled applications, assigning exactly 30 percent of each class to the test set."""
    applications_df = read_table(spark, data_dir, "loan_applications")
    split_df = sampling.stratified_split(applications_df, LABEL)
    return split_df.selectExpr("applicant_id", *FEATURES, LABEL, "data_split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actual row count and default rate of the train and test sets."""
    aggregations = sql.named_columns(
        n_rows="count(*)",
        n_defaults=f"sum({LABEL})",
        default_rate=f"round(avg({LABEL}), 3)",
    )
    return stratified_split(spark, data_dir).groupBy("data_split").agg(*aggregations)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing submission features with the training mean."""
    features_df = submissions(spark, data_dir).selectExpr("submission_id", *FEATURES)
    return _load_feature_statistics(spark, data_dir).fill(features_df)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize submission features using the training mean and standard deviation."""
    features_df = submissions(spark, data_dir).selectExpr("submission_id", *FEATURES)
    return _load_feature_statistics(spark, data_dir).scale(features_df)


def train_boosted_trees(
    spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT_BOOSTING_PARAMS
) -> DataFrame:
    """Train on all labelled applications and score the baseline period for out-of-time validation."""
    version = train(
        read_table(spark, data_dir, "loan_applications"), FEATURES, LABEL, params
    )
    scored_df = read_table(spark, data_dir, "monitor_baseline").withColumn(
        "model_prob", probability(version)
    )
    model_class = predicted_class("model_prob", CLASSIFICATION_THRESHOLD).alias(
        "model_class"
    )
    return scored_df.select(
        "applicant_id", "fico_score", "actual_default", "model_prob", model_class
    )


def train_evaluate_register(
    spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT_BOOSTING_PARAMS
) -> DataFrame:
    """Train and register ``v1``, and return its holdout metrics."""
    training_path = table_path(data_dir, "loan_applications")
    return train_and_register(
        _create_project(spark), training_path, FEATURES, LABEL, "v1", params
    )


def train_with_preprocessing(
    spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT_BOOSTING_PARAMS
) -> DataFrame:
    """Train a model version with built-in imputation and scaling, and use it to score raw submissions in SQL."""
    registry = _create_project(spark).registry
    trained_version = train(
        read_table(spark, data_dir, "loan_applications"),
        FEATURES,
        LABEL,
        params,
        fill_and_scale=True,
    )
    registered_version = registry.register(
        replace(trained_version, source_table=table_path(data_dir, "loan_applications"))
    )
    version = registry.load(registered_version.name)
    scored_df = score_in_sql(submissions(spark, data_dir), version, PACKAGED_MODEL)
    return scored_df.select(
        "submission_id",
        "applicant_id",
        count_imputed(version).alias("n_filled"),
        "prob_default",
    )


def tuning_sweep(
    spark: SparkSession,
    data_dir: str,
    candidates: tuple[BoostingParams, ...] = SWEEP_CANDIDATES,
) -> DataFrame:
    """Compare candidates (by default two depths and two tree counts) on one holdout set and register the best."""
    return run_hyperparameter_sweep(
        _create_project(spark), table_path(data_dir, "loan_applications"), candidates
    ).drop("learning_rate")


def retrain_on_drift(
    spark: SparkSession, data_dir: str, policy: RetrainPolicy = RetrainPolicy()
) -> DataFrame:
    """Train a challenger if last week's scores drifted, and report whether it qualifies for promotion to production."""
    scored_df, baseline_df = (
        read_table(spark, data_dir, name)
        for name in ("scored_applications", "monitor_baseline")
    )
    return retrain_if_drifted(
        _create_project(spark), scored_df, baseline_df, REPORT_DATE, policy
    )


def model_lifecycle(
    spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT_BOOSTING_PARAMS
) -> DataFrame:
    """Run the pipeline from training to monitoring, returning each batch's decisions and drift from the training data."""
    pipeline = LifecyclePipeline(_create_project(spark), params=params)
    return pipeline.run(
        table_path(data_dir, "loan_applications"),
        table_path(data_dir, "new_applications"),
    )


def continuous_retraining(
    spark: SparkSession, data_dir: str, policy: RetrainPolicy = RetrainPolicy()
) -> DataFrame:
    """Replay all applications and outcomes through the retraining loop and return its history, one row per load date."""
    project = _create_project(spark)
    project.registry.add_all(ModelTables.read(spark, data_dir))
    replay = Replay(spark)
    landing_zones = replay.add_tables(
        applications=read_table(spark, data_dir, "scored_applications"),
        outcomes=read_table(spark, data_dir, "loan_outcomes"),
    )
    loop = RetrainingLoop(
        project, *landing_zones, read_table(spark, data_dir, "monitor_baseline"), policy
    )
    replay.play(loop.drain)
    return loop.history()


def _create_project(spark: SparkSession) -> ModelProject:
    return ModelProject(spark, new_shared_path(spark, "project"))


def _load_feature_statistics(spark: SparkSession, data_dir: str) -> FeatureStatistics:
    training_df = sampling.filter_labelled(
        read_table(spark, data_dir, "loan_applications"), LABEL
    )
    path = new_shared_path(spark, "statistics")
    FeatureStatistics.fit(training_df, FEATURES).save(spark, path)
    return FeatureStatistics.load(spark, path)
