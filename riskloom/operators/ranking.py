"""Per-group metrics of how well a score ranks defaulters above non-defaulters: ROC curve, ROC AUC, KS and Gini.

A row is valid if its score is in [0, 1] and its label is 0 or 1. Scores are never binned, and a tie
between classes counts as half a concordant pair (Hanley and McNeil 1982; Fawcett 2006).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions import sql
from riskloom.operators.ordered import SLICE, slice_counts, running_totals

# A summary stores this many evenly spaced score quantiles per class, each with a rank error of at most
# 1/SKETCH_ACCURACY. This bounds the CDF error at 0.0006, and the ROC AUC and KS errors at twice that.
SUMMARY_POINTS = 1_000
SKETCH_ACCURACY = 10_000


def select_valid_scores(
    rows: DataFrame, score: str, label: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the grouping columns, ``score`` and ``label`` from rows with a valid score and label."""
    columns = sql.named_columns(score=sql.probability(score), label=sql.binary(label))
    return rows.select(*sql.quote_identifiers(group_cols), *columns).filter(
        "score IS NOT NULL AND label IS NOT NULL"
    )


def score_counts(
    scores_df: DataFrame, group_cols: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Count defaults (``pos``) and non-defaults (``neg``) per distinct ``score``, and assign slices for ranking."""
    agg_cols = sql.named_columns(
        pos="count_if(label = 1)", neg="count_if(label = 0)", **extra_aggs
    )
    return slice_counts(
        scores_df.groupBy(*sql.quote_identifiers(group_cols), "score").agg(*agg_cols),
        group_cols,
        "score",
    )


def _roc_points(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    points_df = running_totals(
        counts, group_cols, "score", ["pos", "neg"], descending=True
    )
    return points_df.withColumnsRenamed({"pos_running": "tp", "neg_running": "fp"})


def roc_curve(
    rows: DataFrame, score: str, label: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one ROC point per distinct score, with true and false positive counts and rates at or above it."""
    counts = score_counts(
        select_valid_scores(rows, score, label, group_cols), group_cols
    )
    return _roc_points(counts, group_cols).selectExpr(
        *sql.quote_identifiers(group_cols),
        "score AS threshold",
        "tp",
        "fp",
        "try_divide(tp, pos_total) AS tpr",
        "try_divide(fp, neg_total) AS fpr",
    )


def summarize_ranking(
    counts: DataFrame, group_cols: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Compute ``n_pos``, ``n_neg``, ``auc``, ``gini``, ``ks_statistic`` and ``ks_threshold`` per group.

    KS is one-sided, and its threshold is the highest score that attains it. The metrics are null unless
    both classes are present. ``extra_aggs`` adds aggregates over ``score``, ``pos`` and ``neg``.
    """
    # Only the threshold needs exact arithmetic to detect ties; Spark prunes that aggregate if it is not selected.
    exact_gap = f"{sql.exact_product('tp', 'neg_total')} - {sql.exact_product('fp', 'pos_total')}"
    agg_cols = sql.named_columns(
        n_pos="coalesce(sum(pos), 0)",
        n_neg="coalesce(sum(neg), 0)",
        wins="sum(neg * (tp - pos / 2))",
        gap="max(double(tp) * neg_total - double(fp) * pos_total)",
        best=f"max(struct({exact_gap}, score))",
        **extra_aggs,
    )
    n_pairs = "nullif(double(n_pos) * n_neg, 0)"
    return (
        _roc_points(counts, group_cols)
        .groupBy(*sql.quote_identifiers(group_cols))
        .agg(*agg_cols)
        .selectExpr(
            *sql.quote_identifiers([*group_cols, "n_pos", "n_neg"]),
            f"wins / {n_pairs} AS auc",
            f"(2 * wins - {n_pairs}) / {n_pairs} AS gini",
            f"gap / {n_pairs} AS ks_statistic",
            f"if({n_pairs} IS NULL, NULL, best.score) AS ks_threshold",
            *sql.quote_identifiers(extra_aggs),
        )
    )


def ranking_metrics(
    rows: DataFrame,
    score: str,
    label: str,
    group_cols: Sequence[str] = (),
    **extra_aggs: str,
) -> DataFrame:
    """Compute the ``summarize_ranking`` metrics directly from scored rows."""
    return summarize_ranking(
        score_counts(select_valid_scores(rows, score, label, group_cols), group_cols),
        group_cols,
        **extra_aggs,
    )


def roc_auc_sql(
    sliced_table: str, group_cols: Sequence[str], sum_cols: Sequence[str] = ()
) -> str:
    """Build the query for ``compute_roc_auc`` over a table of sliced score counts.

    A concordant pair either lies within one slice or has its defaulter in a higher slice, so each slice
    can be aggregated independently to one row before the slices are combined.
    """
    keys = "".join(f"{name}, " for name in sql.quote_identifiers(group_cols))
    extra_sums = "".join(
        f", sum({name}) AS {name}" for name in sql.quote_identifiers(sum_cols)
    )
    return f"""
        SELECT * EXCEPT (wins, pairs), wins / pairs AS auc, (2 * wins - pairs) / pairs AS gini
        FROM (
            SELECT {keys} coalesce(sum(pos), 0) AS n_pos, coalesce(sum(neg), 0) AS n_neg,
                   sum(wins + double(neg) * (pos_running - pos)) AS wins,
                   nullif(double(sum(pos)) * sum(neg), 0) AS pairs {extra_sums}
            FROM (
                SELECT *, sum(pos) OVER ({sql.partition_by(group_cols)}
                                         ORDER BY {SLICE} DESC ROWS UNBOUNDED PRECEDING) AS pos_running
                FROM (
                    SELECT {keys} {SLICE}, sum(neg * (pos_running - pos / 2)) AS wins,
                           sum(pos) AS pos, sum(neg) AS neg {extra_sums}
                    FROM (
                        SELECT *, sum(pos) OVER ({sql.partition_by([SLICE, *group_cols])}
                                                 ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS pos_running
                        FROM {sliced_table})
                    GROUP BY ALL))
            GROUP BY ALL)"""


def compute_roc_auc(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_pos``, ``n_neg``, ``auc`` and ``gini`` per group; cheaper than ``summarize_ranking``, which adds KS.

    Any additional columns in ``counts`` are summed, so that other metrics can share the scan.
    """
    sum_cols = [
        name
        for name in counts.columns
        if name not in (*group_cols, SLICE, "score", "pos", "neg")
    ]
    return counts.sparkSession.sql(
        roc_auc_sql("{counts}", group_cols, sum_cols), counts=counts
    )


def score_summaries(
    rows: DataFrame, score: str, label: str, group_cols: Sequence[str]
) -> DataFrame:
    """Build a fixed-size score summary (row count and approximate quantiles) per group and class."""
    probabilities = ", ".join(
        f"{(i + 0.5) / SUMMARY_POINTS}D" for i in range(SUMMARY_POINTS)
    )
    quantiles_expr = (
        f"percentile_approx(score, array({probabilities}), {SKETCH_ACCURACY})"
    )
    scores_df = select_valid_scores(rows, score, label, group_cols)
    return scores_df.groupBy(*sql.quote_identifiers(group_cols), "label").agg(
        *sql.named_columns(n="count(*)", quantiles=quantiles_expr)
    )


def merge_ranking_summaries(
    summaries_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge score summaries by group and estimate ``auc`` and ``ks_statistic`` for the underlying rows."""
    points_df = summaries_df.selectExpr(
        *sql.quote_identifiers(group_cols), "label", "n", "explode(quantiles) AS score"
    )
    counts = points_df.groupBy(*sql.quote_identifiers(group_cols), "score").agg(
        *sql.named_columns(pos="sum(n * label)", neg="sum(n * (1 - label))")
    )
    return summarize_ranking(
        slice_counts(counts, group_cols, "score"), group_cols
    ).selectExpr(
        *sql.quote_identifiers(group_cols),
        f"(n_pos + n_neg) div {SUMMARY_POINTS} AS count_used",
        "auc",
        "ks_statistic",
    )
