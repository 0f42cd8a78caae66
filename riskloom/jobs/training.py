"""Training jobs that turn a labelled table into a registered model version with evaluation artifacts."""

from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.functions import sql
from riskloom.functions.policy import CLASSIFICATION_THRESHOLD, predicted_class
from riskloom.models.explain import feature_importance
from riskloom.models.registry import ModelRegistry, folder_name
from riskloom.models.runs import (
    HOLDOUT_METRICS,
    SPLIT_STATS,
    Run,
    RunLog,
    evaluate_splits,
)
from riskloom.models.scoring import (
    MODEL_NAME,
    probability,
    register_functions,
    score_with_versions,
)
from riskloom.models.training import BoostingParams, TrainingSet, train
from riskloom.models.version import ModelVersion
from riskloom.operators.performance import classification_report
from riskloom.operators.ranking import roc_curve
from riskloom.operators.sampling import stratified_split
from riskloom.schema import FEATURES, LABEL
from riskloom.session import run_in_parallel, create_local_df, materialize
from riskloom.sources.tables import open_table, replace_table

EXPERIMENT_NAME = "credit_default"


class ModelProject:
    """A directory containing a model's registry, experiment runs and per-version evaluation tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.registry = ModelRegistry(spark, f"{path}/registry")
        self.runs = RunLog(spark, f"{path}/runs")

    def evaluation_table(self, version_name: str, table: str) -> str:
        return f"{self.path}/evaluations/{folder_name(version_name)}/{table}"


def train_and_register(
    project: ModelProject,
    table: str,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    version_name: str | None = None,
    params: BoostingParams = BoostingParams(),
    fill_and_scale: bool = False,
) -> DataFrame:
    """Train on 70 percent of a table, evaluate on the rest, log the run and register the version.

    The test predictions, ROC curve, classification report and feature importances are stored with the
    version, which is then callable from SQL as ``credit_default_model_<name>_predict_proba``. Returns one
    row with the split sizes and metrics.
    """
    name = version_name or project.registry.next_name()
    project.registry.require_free(name)
    split_df = stratified_split(
        open_table(project.spark, table), label, seed=params.seed
    )
    train_df, test_df = _get_train_test_sets(split_df)
    version = train(train_df, features, label, params, fill_and_scale)

    def save_artifact(df: DataFrame, artifact_name: str) -> DataFrame:
        return replace_table(df, project.evaluation_table(name, artifact_name))

    model_class = predicted_class("prob_default", CLASSIFICATION_THRESHOLD)
    scored_df = test_df.withColumn("prob_default", probability(version)).withColumn(
        "model_class", model_class
    )
    predictions_df = save_artifact(scored_df, "predictions")
    evaluation, *_ = run_in_parallel(
        project.spark,
        lambda: _evaluate_versions(
            train_df,
            predictions_df.withColumn("version_name", lit(name)),
            [name],
            label,
        )[name],
        lambda: save_artifact(
            roc_curve(predictions_df, "prob_default", label), "roc_curve"
        ),
        lambda: save_artifact(
            classification_report(predictions_df, "model_class", label),
            "classification_report",
        ),
    )
    project.runs.log(EXPERIMENT_NAME, _run(evaluation, params, features))
    project.registry.register(_with_metadata(version, evaluation, table), name)
    tables = project.registry.tables()
    save_artifact(
        feature_importance(
            tables.versions.filter(col("version_name") == name), tables.trees
        ),
        "importance",
    )
    register_functions(project.spark, tables.load(name), f"{MODEL_NAME}_{name}")
    schema = (
        "version_name string, train_rows bigint, test_rows bigint, num_features int, "
        "target_default_rate double, auc double, ks_statistic double, gini double"
    )
    return create_local_df(
        project.spark, [{**evaluation, "num_features": len(features)}], schema
    )


def run_hyperparameter_sweep(
    project: ModelProject,
    table: str,
    candidates: Sequence[BoostingParams],
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    version_name: str | None = None,
) -> DataFrame:
    """Evaluate parameter sets on one split, log each as a run and register the model with the best test AUC.

    Ties are broken by fewer trees, then lower depth. Candidates that differ only in ``n_estimators``
    share one fit, because earlier boosting rounds do not depend on later ones.
    """
    name = version_name or project.registry.next_name()
    project.registry.require_free(name)
    train_df, test_df = _get_train_test_sets(
        stratified_split(open_table(project.spark, table), label)
    )
    largest_by_config = {
        replace(c, n_estimators=1): c
        for c in sorted(candidates, key=lambda c: c.n_estimators)
    }
    training_set = TrainingSet(train_df, features, label)
    models = run_in_parallel(
        project.spark,
        *(partial(training_set.train, c) for c in largest_by_config.values()),
    )
    model_by_config = dict(zip(largest_by_config, models))
    params_by_trial = {
        f"{name}_candidate_{i}": params for i, params in enumerate(candidates, start=1)
    }
    model_by_trial = {}
    for trial, params in params_by_trial.items():
        model = model_by_config[replace(params, n_estimators=1)]
        model_by_trial[trial] = replace(
            model, name=trial, trees=model.trees[: params.n_estimators]
        )

    scores_df = materialize(
        score_with_versions(
            test_df, list(model_by_trial.values()), [label, "data_split"]
        )
    )
    evaluations = _evaluate_versions(train_df, scores_df, list(model_by_trial), label)
    results = [
        {**evaluations[trial], **asdict(params)}
        for trial, params in params_by_trial.items()
    ]
    best = min(
        results,
        key=lambda r: (
            r["auc"] is None,
            -(r["auc"] or 0),
            r["n_estimators"],
            r["max_depth"],
        ),
    )
    project.runs.log(
        EXPERIMENT_NAME,
        *(
            _run(evaluations[trial], params, features)
            for trial, params in params_by_trial.items()
        ),
    )
    project.registry.register(
        _with_metadata(model_by_trial[best["version_name"]], best, table), name
    )
    schema = (
        "max_depth int, n_estimators int, learning_rate double, train_rows bigint, test_rows bigint, "
        "auc double, ks_statistic double, is_best boolean"
    )
    return create_local_df(
        project.spark,
        ({**result, "is_best": result is best} for result in results),
        schema,
    )


def _get_train_test_sets(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_df.filter("data_split = 'train'"), split_df.filter(
        "data_split = 'test'"
    )


def _evaluate_versions(
    train_df: DataFrame, scores_df: DataFrame, names: Sequence[str], label: str
) -> dict[str, dict[str, Any]]:
    """Return split statistics and test metrics, keyed by version name."""
    version_name_expr = (
        f"explode(array({', '.join(map(sql.text, names))})) AS version_name"
    )
    unscored_df = train_df.selectExpr(
        sql.quote_identifier(label), "data_split", version_name_expr
    )
    combined_df = unscored_df.unionByName(scores_df, allowMissingColumns=True)
    metrics_df = evaluate_splits(combined_df, "prob_default", label, "version_name")
    return {row.version_name: row.asDict() for row in metrics_df.collect()}


def _run(
    evaluation: dict[str, Any], params: BoostingParams, features: Sequence[str]
) -> Run:
    run_params = {
        **asdict(params),
        "num_features": len(features),
        **{name: evaluation[name] for name in SPLIT_STATS},
    }
    return Run(
        evaluation["version_name"],
        run_params,
        {name: evaluation[name] for name in HOLDOUT_METRICS},
    )


def _with_metadata(
    version: ModelVersion, evaluation: dict[str, Any], table: str
) -> ModelVersion:
    comment = f"{len(version.trees)} boosted trees; holdout ROC area {evaluation['auc']}, KS {evaluation['ks_statistic']}"
    return replace(
        version,
        metrics={m: evaluation[m] for m in HOLDOUT_METRICS},
        comment=comment,
        source_table=table,
    )
