"""Backtest model versions on the same dataset for model selection."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from riskloom.functions import sql
from riskloom.functions.policy import DECLINE_THRESHOLD
from riskloom.models.scoring import score_with_versions, staged_margins
from riskloom.models.version import ModelVersion
from riskloom.operators.performance import aggregate_by_score
from riskloom.operators.ranking import compute_roc_auc, score_counts, summarize_ranking
from riskloom.operators.sampling import filter_labelled


def compare_versions(
    df: DataFrame,
    versions: Sequence[ModelVersion],
    label: str,
    threshold: float = DECLINE_THRESHOLD,
) -> DataFrame:
    """Compute each version's ranking metrics, approval rate and approved default rate on the labelled rows."""
    scores_df = score_with_versions(filter_labelled(df, label), versions, [label]).toDF(
        "label", "version_name", "score"
    )
    approved_filter = f"FILTER (WHERE score <= {sql.number(threshold)})"
    summary_df = summarize_ranking(
        score_counts(scores_df, ["version_name"]),
        ["version_name"],
        count_used="sum(pos + neg)",
        approval_rate=f"coalesce(sum(pos + neg) {approved_filter}, 0) / sum(pos + neg)",
        approved_default_rate=f"sum(pos) {approved_filter} / sum(pos + neg) {approved_filter}",
    )
    return summary_df.select(
        "version_name",
        "count_used",
        "auc",
        "ks_statistic",
        "gini",
        "approval_rate",
        "approved_default_rate",
    )


def with_metrics_and_lineage(
    df: DataFrame, table: str, versions: Sequence[ModelVersion], label: str
) -> list[ModelVersion]:
    """Return copies of the versions with metrics on the labelled rows, and the source table and columns as lineage."""
    metrics_by_version = {
        row.version_name: row for row in compare_versions(df, versions, label).collect()
    }
    updated_versions = []
    for version in versions:
        metrics = {"n_rows": 0.0, "auc": None, "ks_statistic": None}
        if row := metrics_by_version.get(version.name):
            metrics = {
                "n_rows": float(row.count_used),
                "auc": row.auc,
                "ks_statistic": row.ks_statistic,
            }
        comment = (
            version.comment
            or f"{len(version.trees)} boosted trees, measured on {table}"
        )
        lineage = {"source_table": table, "source_columns": tuple(version.features)}
        updated_versions.append(
            replace(version, metrics=metrics, comment=comment, **lineage)
        )
    return updated_versions


def compare_versions_by_group(
    df: DataFrame,
    versions: Sequence[ModelVersion],
    label: str,
    group_cols: Sequence[str],
    threshold: float = DECLINE_THRESHOLD,
) -> DataFrame:
    """Compute each version's row count, mean score, approval rate and ROC AUC per group, such as per day."""
    group_keys = ["version_name", *group_cols]
    counts_df = aggregate_by_score(
        score_with_versions(df, versions, [*group_cols, label]),
        "prob_default",
        label,
        group_keys,
        n_rows="1",
        score_sum="prob_default",
        n_approved=f"int(prob_default <= {sql.number(threshold)})",
    )
    return compute_roc_auc(counts_df, group_keys).selectExpr(
        *sql.quote_identifiers(group_keys),
        "n_rows",
        "score_sum / n_rows AS avg_prob",
        "n_approved / n_rows AS approval_rate",
        "n_pos + n_neg AS count_used",
        "auc AS roc_auc",
    )


def learning_curve(
    df: DataFrame, version: ModelVersion, label: str, tree_interval: int = 10
) -> DataFrame:
    """Compute the ROC AUC every ``tree_interval`` trees, along with the gain since the previous evaluation."""
    margins_df = staged_margins(
        filter_labelled(df, label), version, tree_interval, [label]
    ).toDF("label", "tree_no", "score")
    return compute_roc_auc(
        score_counts(margins_df, ["tree_no"]), ["tree_no"]
    ).selectExpr(
        "tree_no",
        "auc",
        "auc - lag(auc) OVER (ORDER BY tree_no) AS auc_gain",
        "n_pos + n_neg AS count_used",
    )
