"""Batch scoring, version management and explainability for registered models."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions import sql
from riskloom.functions.policy import decision, predicted_class
from riskloom.models import explain
from riskloom.models.backtest import with_metrics_and_lineage
from riskloom.models.catalog import ModelCatalog
from riskloom.models.custom import (
    CustomModel,
    RangeGuard,
    build_guarded_model,
    build_cascade_model,
)
from riskloom.models.registry import (
    DEFAULT_ALIAS,
    PRODUCTION_ALIAS,
    ModelRegistry,
    ModelTables,
)
from riskloom.models.scoring import (
    MODEL_NAME,
    count_imputed,
    probability,
    score_in_sql,
    score_with_versions,
    versioned_name,
)
from riskloom.models.signature import write_conforming_tables, signature_report
from riskloom.plans.inputs import load_model_version, submissions
from riskloom.schema import LABEL
from riskloom.session import run_in_parallel, new_shared_path
from riskloom.sources.tables import read_table


def sql_predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each application in SQL on its 17 features, returning the default probability and three of the features."""
    scored_df = score_in_sql(
        read_table(spark, data_dir, "loan_applications"),
        load_model_version(spark, data_dir),
    )
    output_columns = (
        "applicant_id",
        "fico_score",
        "revolving_utilization_pct",
        "num_delinq_30_12m",
    )
    return scored_df.selectExpr(
        *output_columns, "round(prob_default, 3) AS prob_default"
    )


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submission's class from the model's SQL function and from the stricter policy threshold."""
    version = load_model_version(spark, data_dir)
    return score_in_sql(submissions(spark, data_dir), version).select(
        "submission_id",
        "applicant_id",
        *sql.named_columns(
            model_class=f"{versioned_name(MODEL_NAME, version.name)}_predict({sql.listed(version.features)})"
        ),
        predicted_class("prob_default").alias("policy_class"),
    )


def score_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw submissions with a model version that applies its training-time imputation and scaling."""
    version = load_model_version(spark, data_dir, "v2")
    score_columns = count_imputed(version).alias("n_filled"), probability(
        version
    ).alias("prob_default")
    return submissions(spark, data_dir).select(
        "submission_id", "applicant_id", *score_columns
    )


def custom_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score submissions with a cascade: a small model screens them, and the full model scores the borderline cases."""
    screening_model, full_model = ModelTables.read(spark, data_dir).load_all(
        ["v3", "v2"]
    )
    scored_df = build_cascade_model(
        screening_model, full_model, low=0.15, high=0.70
    ).apply(submissions(spark, data_dir))
    output_columns = ("submission_id", "screen_prob", "decided_by", "prob_default")
    return scored_df.select(*output_columns, decision("prob_default").alias("decision"))


def score_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every submission with every model version, after saving the versions to a registry and reloading them."""
    model_tables = _create_registry(spark, data_dir).tables()
    scored_df = score_with_versions(
        submissions(spark, data_dir), model_tables.load_all(), ["submission_id"]
    )
    is_default = sql.named_columns(
        is_default=f"version_name = {sql.text(model_tables.resolve(DEFAULT_ALIAS))}"
    )
    output_columns = ("submission_id", "version_name", *is_default, "prob_default")
    return scored_df.select(*output_columns, decision("prob_default").alias("decision"))


def alias_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare decisions before and after rolling the production alias back to ``v1`` in a copy of the registry."""
    registry = _create_registry(spark, data_dir)
    version_before = registry.load(PRODUCTION_ALIAS)
    registry.set_alias(PRODUCTION_ALIAS, "v1")
    version_after = registry.load(PRODUCTION_ALIAS)
    return (
        submissions(spark, data_dir)
        .select(
            probability(version_before).alias("before"),
            probability(version_after).alias("after"),
        )
        .groupBy(
            decision("before").alias("decision_before"),
            decision("after").alias("decision_after"),
        )
        .agg(
            *sql.named_columns(
                n="count(*)", avg_prob_before="avg(before)", avg_prob_after="avg(after)"
            )
        )
    )


def custom_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score submissions with every version of two models in one catalog, after rolling back the custom model.

    ``plain`` has two stored versions. ``guarded`` nulls (v1) or clamps (v2) out-of-range values before scoring.
    """
    v1, v2, v3 = ModelTables.read(spark, data_dir).load_all(["v1", "v2", "v3"])
    guarded_versions = build_guarded_model(RangeGuard(), v1), build_guarded_model(
        RangeGuard(clamp=True), v3
    )
    catalog_path = new_shared_path(spark, "catalog")
    for model_name, versions in {
        "plain": (v1, v2),
        "guarded": guarded_versions,
    }.items():
        registry = ModelCatalog(spark, catalog_path).model(model_name)
        run_in_parallel(
            spark,
            *(
                partial(registry.register, *args)
                for args in zip(versions, ("v1", "v2"))
            ),
        )
        registry.set_alias(PRODUCTION_ALIAS, "v2")
    ModelCatalog(spark, catalog_path).model("guarded").set_alias(PRODUCTION_ALIAS, "v1")

    reloaded_catalog = ModelCatalog(spark, catalog_path)
    submissions_df = submissions(spark, data_dir)
    result_dfs = []
    for model_name in reloaded_catalog.model_names():
        model_tables = reloaded_catalog.model(model_name).tables()
        for version in model_tables.load_all():
            if isinstance(version, CustomModel):
                scored_df = version.apply(submissions_df)
            else:
                scored_df = submissions_df.select(
                    "*",
                    probability(version).alias("prob_default"),
                    *sql.named_columns(n_changed="int(NULL)"),
                )
            name_columns = sql.named_columns(
                model_name=sql.text(model_name), version_name=sql.text(version.name)
            )
            is_production = sql.named_columns(
                is_production=str(
                    version.name == model_tables.resolve(PRODUCTION_ALIAS)
                )
            )
            result_dfs.append(
                scored_df.select(
                    "submission_id",
                    *name_columns,
                    "prob_default",
                    "n_changed",
                    *is_production,
                )
            )
    return reduce(DataFrame.union, result_dfs)


def registry_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a model catalog and list every stored version with its lineage and its metrics on the training table."""
    model_tables = ModelTables.read(spark, data_dir)
    table_name = "loan_applications"
    catalog_path = new_shared_path(spark, "catalog")
    registry = ModelCatalog(spark, catalog_path).model("loan_default")
    registry.add_all(
        model_tables,
        with_metrics_and_lineage(
            read_table(spark, data_dir, table_name),
            table_name,
            model_tables.load_all(),
            LABEL,
        ),
    )
    reloaded_catalog = ModelCatalog(spark, catalog_path)
    reloaded_catalog.register_functions()
    return reloaded_catalog.listing().selectExpr(
        *(
            "model_name",
            "version_name",
            "function_name",
            "array_join(aliases, ',') AS aliases",
            "source_table",
        ),
        *(
            f"array_join({name}, ',') AS {name}"
            for name in ("source_columns", "input_types")
        ),
        *("bigint(metrics.n_rows) AS n_rows", "metrics.auc", "metrics.ks_statistic"),
    )


def conform_to_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate three tables against each input of the ``v1`` signature, and write conformed copies of the valid ones."""
    signature = ModelTables.read(spark, data_dir).signature("v1")
    table_names = ("loan_applications", "new_applications", "bureau_feed")
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    write_conforming_tables(
        spark, tables, signature, new_shared_path(spark, "conformed")
    )
    report_dfs = (
        signature_report(df, signature).selectExpr(
            f"{sql.text(name)} AS table_name", "*"
        )
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, report_dfs)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model version's features by mean split gain."""
    model_tables = ModelTables.read(spark, data_dir)
    return explain.feature_importance(model_tables.versions, model_tables.trees)


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's SHAP contribution to each submission's log-odds under ``v1``."""
    version = load_model_version(spark, data_dir, "v1")
    return explain.shap_values(submissions(spark, data_dir), version, ["submission_id"])


def shap_global_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of ``v1`` by mean absolute SHAP value over all submissions."""
    return explain.rank_features_by_shap(
        submissions(spark, data_dir), load_model_version(spark, data_dir, "v1")
    )


def decline_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that increased each declined submission's risk the most."""
    version = load_model_version(spark, data_dir, "v1")
    return explain.decline_reasons(
        submissions(spark, data_dir), version, ["submission_id"]
    )


def _create_registry(spark: SparkSession, data_dir: str) -> ModelRegistry:
    registry = ModelRegistry(spark, new_shared_path(spark, "registry"))
    registry.add_all(ModelTables.read(spark, data_dir))
    return registry
