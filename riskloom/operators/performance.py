"""Model performance: classification metrics, regression errors and decline threshold analysis.

Metrics are derived from sums that are additive across days, so a multi-day window pools its rows
instead of averaging daily metrics.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from riskloom.functions import sql
from riskloom.operators.ranking import (
    compute_roc_auc,
    score_counts,
    select_valid_scores,
)

CLASS_ROWS = "tp + fp + fn + tn"
CLASS_METRICS = {
    "precision": "try_divide(tp, tp + fp)",
    "recall": "try_divide(tp, tp + fn)",
    "f1_score": "try_divide(2 * tp, 2 * tp + fp + fn)",
    "accuracy": f"try_divide(tp + tn, {CLASS_ROWS})",
}
REGRESSION_METRICS = {
    "mse": "try_divide(squared_error, error_rows)",
    "rmse": "sqrt(try_divide(squared_error, error_rows))",
    "mae": "try_divide(absolute_error, error_rows)",
    "mape": "try_divide(relative_error, relative_rows)",
}


def confusion_terms(
    prediction_col: str | None, actual_col: str | None
) -> dict[str, str]:
    """Build per-row confusion matrix indicators, with 1 as the positive class. All are 0 if either column is None."""
    cell = (
        f"2 * {sql.binary(prediction_col)} + {sql.binary(actual_col)}"
        if prediction_col and actual_col
        else "int(NULL)"
    )
    return {
        name: f"if({cell} = {code}, 1, 0)"
        for name, code in (("tp", 3), ("fp", 2), ("fn", 1), ("tn", 0))
    }


def error_terms(prediction_col: str | None, actual_col: str | None) -> dict[str, str]:
    """Build per-row error terms for the regression metrics. A row contributes only if both values are finite."""
    predicted, actual = (
        sql.finite(name) if name else "double(NULL)"
        for name in (prediction_col, actual_col)
    )
    abs_error = f"abs({actual} - {predicted})"
    relative_error = f"try_divide({abs_error}, abs({actual}))"
    return {
        "error_rows": f"nvl2({abs_error}, 1, 0)",
        "absolute_error": abs_error,
        "squared_error": f"{abs_error} * {abs_error}",
        "relative_rows": f"nvl2({relative_error}, 1, 0)",
        "relative_error": relative_error,
    }


def sum_terms(
    rows: DataFrame, terms: Mapping[str, str], group_cols: Sequence[str]
) -> DataFrame:
    return rows.groupBy(*sql.quote_identifiers(group_cols)).agg(
        *sql.named_columns(**{name: f"sum({term})" for name, term in terms.items()})
    )


def score_and_label(score: str | None, actual_col: str | None) -> list[Column]:
    """Return the ``score`` and ``label`` columns, both null if either is invalid for ranking."""
    valid_score = sql.probability(score) if score else "double(NULL)"
    label = (
        f"if({valid_score} IS NULL, NULL, {sql.binary(actual_col)})"
        if actual_col
        else "int(NULL)"
    )
    return sql.named_columns(
        score=f"if({label} IS NULL, NULL, {valid_score})", label=label
    )


def aggregate_by_score(
    rows: DataFrame,
    score: str | None,
    actual_col: str | None,
    group_cols: Sequence[str],
    **terms: str,
) -> DataFrame:
    """Compute ``score_counts`` and the sums of ``terms``, keeping invalid rows under a null score."""
    scores_df = rows.select(
        *sql.quote_identifiers(group_cols),
        *score_and_label(score, actual_col),
        *sql.named_columns(**terms),
    )
    return score_counts(
        scores_df, group_cols, **{name: f"sum({name})" for name in terms}
    )


def classifier_metrics(
    rows: DataFrame,
    score: str | None,
    prediction_col: str | None,
    actual_col: str | None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute volume, mean score, ROC AUC, confusion counts and classification metrics per group in one scan.

    A metric is null if its input columns are not provided.
    """
    valid_score = sql.probability(score) if score else "double(NULL)"
    volume_terms = {
        "n_rows": "1",
        "n_scores": f"nvl2({valid_score}, 1, 0)",
        "score_sum": valid_score,
    }
    counts_df = aggregate_by_score(
        rows,
        score,
        actual_col,
        group_cols,
        **volume_terms,
        **confusion_terms(prediction_col, actual_col),
    )
    return compute_roc_auc(counts_df, group_cols).select(
        *sql.quote_identifiers(
            [*group_cols, "n_rows", "n_scores", "tp", "fp", "fn", "tn"]
        ),
        *sql.named_columns(
            avg_prob="try_divide(score_sum, n_scores)",
            auc_rows="n_pos + n_neg",
            roc_auc="auc",
        ),
        *sql.named_columns(class_rows=CLASS_ROWS, **CLASS_METRICS),
    )


def regression_metrics(
    rows: DataFrame,
    prediction_col: str,
    actual_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute MSE, RMSE, MAE and MAPE per group. ``mape`` is a fraction and excludes rows whose actual is 0."""
    sums_df = sum_terms(rows, error_terms(prediction_col, actual_col), group_cols)
    return sums_df.select(
        *sql.quote_identifiers(group_cols),
        "error_rows",
        "relative_rows",
        *sql.named_columns(**REGRESSION_METRICS),
    )


def classification_report(
    rows: DataFrame,
    prediction_col: str,
    actual_col: str,
    group_cols: Sequence[str] = (),
    class_names: tuple[str, str] = ("No Default", "Default"),
) -> DataFrame:
    """Return five rows per group: one per class, accuracy, and the macro and support-weighted averages.

    A per-class metric is 0 when its denominator is 0.
    """

    def build_class_metrics(true_pos: str, false_pos: str, false_neg: str) -> list[str]:
        ratios = (
            f"{true_pos}, {true_pos} + {false_pos}",
            f"{true_pos}, {true_pos} + {false_neg}",
            f"2 * {true_pos}, 2 * {true_pos} + fp + fn",
        )
        return [f"coalesce(try_divide({ratio}), 0)" for ratio in ratios]

    neg_metrics = build_class_metrics("tn", "fn", "fp")
    pos_metrics = build_class_metrics("tp", "fp", "fn")
    macro_avg = [f"({neg} + {pos}) / 2" for neg, pos in zip(neg_metrics, pos_metrics)]
    weighted_avg = [
        f"try_divide({neg} * (tn + fp) + {pos} * (tp + fn), {CLASS_ROWS})"
        for neg, pos in zip(neg_metrics, pos_metrics)
    ]
    report_rows = [
        [sql.text(class_names[0]), *neg_metrics, "tn + fp"],
        [sql.text(class_names[1]), *pos_metrics, "tp + fn"],
        ["'accuracy'", "NULL", "NULL", CLASS_METRICS["accuracy"], CLASS_ROWS],
        ["'macro avg'", *macro_avg, CLASS_ROWS],
        ["'weighted avg'", *weighted_avg, CLASS_ROWS],
    ]
    counts_df = sum_terms(rows, confusion_terms(prediction_col, actual_col), group_cols)
    columns = ("row_label", "precision", "recall", "f1_score", "support")
    return counts_df.selectExpr(
        *sql.quote_identifiers(group_cols), sql.stack(report_rows, columns)
    )


def threshold_sweep(rows: DataFrame, score: str, label_col: str) -> DataFrame:
    """Compute approval and default rates when declining scores above each whole percentage from 1 to 99.

    Each row is counted once, at the highest threshold that declines it, so the windows process at most 101 rows.
    """
    nearest_pct = "int(score * 100 + 0.5D)"
    threshold_expr = (
        f"{nearest_pct} - if(score > {nearest_pct} / 100D, 0, 1) AS threshold_pct"
    )
    thresholds_df = rows.sparkSession.range(1, 100, numPartitions=1).selectExpr(
        "int(id)", "int(NULL)"
    )
    counts_df = (
        select_valid_scores(rows, score, label_col)
        .selectExpr(threshold_expr, "label")
        .union(thresholds_df)
        .groupBy("threshold_pct")
        .agg(*sql.named_columns(n="count(label)", defaults="count_if(label = 1)"))
    )
    cumulative_df = counts_df.selectExpr(
        "threshold_pct",
        "sum(n) OVER (ORDER BY threshold_pct DESC) AS n_declined",
        "sum(defaults) OVER (ORDER BY threshold_pct DESC) AS declined_defaults",
        "sum(n) OVER () AS n_rows",
        "sum(defaults) OVER () AS n_defaults",
    )
    return cumulative_df.filter("threshold_pct >= 1").selectExpr(
        "threshold_pct",
        "n_declined",
        "try_divide(n_rows - n_declined, n_rows) AS approval_rate",
        "try_divide(declined_defaults, n_declined) AS decline_precision",
        "try_divide(n_defaults - declined_defaults, n_rows - n_declined) AS approved_default_rate",
    )
