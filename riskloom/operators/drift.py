"""Drift metrics for each group against a baseline: PSI, Jensen-Shannon distance and mean difference.

``value_exprs`` maps each column to a SQL expression for its valid values. ``group_cols`` defines the
groups, such as days. ``segment_cols`` lists additional columns present on both sides: each group is
compared only with baseline rows in the same segment. A metric is null if either side has no values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.functions import sql
from riskloom.operators.bins import BaselineProfile
from riskloom.operators.columns import (
    aggregate_columns,
    unpivot_columns,
    restore_column_names,
)
from riskloom.operators.records import null_safe_join
from riskloom.session import materialize

# PSI takes the log of a ratio of bin shares, so shares are floored to handle empty bins (Yurdakul 2018).
MIN_BIN_SHARE = 1e-6


def _psi_term(share: str, baseline_share: str) -> str:
    current, baseline = (
        f"greatest({expr}, {sql.number(MIN_BIN_SHARE)})"
        for expr in (share, baseline_share)
    )
    return f"({current} - {baseline}) * ln({current} / {baseline})"


def _total(bins: str) -> str:
    return f"aggregate({bins}, 0L, (total, n) -> total + n)"


def _sum_over_bins(term: str) -> str:
    """Build SQL that sums ``term`` over all bins, with shares ``w`` from ``bins`` and ``b`` from ``baseline_bins``."""
    current_shares = "transform(bins, n -> n / count_used)"
    baseline_shares = "transform(baseline_bins, n -> n / baseline_count)"
    return f"aggregate(zip_with({current_shares}, {baseline_shares}, (w, b) -> {term}), 0D, (total, term) -> total + term)"


_JS_DIVERGENCE_TERM = (
    "if(w > 0, w * log2(2 * w / (w + b)), 0) + if(b > 0, b * log2(2 * b / (w + b)), 0)"
)
_BOTH_NON_EMPTY = "count_used > 0 AND baseline_count > 0"
HISTOGRAM_COUNTS = {
    "count_used": _total("bins"),
    "baseline_count": f"coalesce({_total('baseline_bins')}, 0)",
}
HISTOGRAM_DISTANCES = {
    "psi": f"if({_BOTH_NON_EMPTY}, {_sum_over_bins(_psi_term('w', 'b'))}, NULL)",
    "js_distance": f"if({_BOTH_NON_EMPTY}, sqrt(least(1, greatest(0, {_sum_over_bins(_JS_DIVERGENCE_TERM)} / 2))), NULL)",
}


def _compute_histogram_distances(
    histograms_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    with_counts_df = histograms_df.select("*", *sql.named_columns(**HISTOGRAM_COUNTS))
    return with_counts_df.select(
        *sql.quote_identifiers(keys),
        *sql.named_columns(**HISTOGRAM_DISTANCES),
        *HISTOGRAM_COUNTS,
    )


def histogram_drift(
    df: DataFrame,
    profile: BaselineProfile,
    value_exprs: Mapping[str, str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Compute ``psi`` and base-2 ``js_distance`` (Lin 1991) on the profile's bins, without scanning the baseline."""
    baseline_cols = sql.named_columns(
        baseline_bins=profile.own_histogram(list(value_exprs))
    )
    return _compute_histogram_distances(
        profile.histograms(df, value_exprs, group_cols).select("*", *baseline_cols),
        [*group_cols, "column_name"],
    )


def histogram_drift_by_segment(
    df: DataFrame,
    baseline_df: DataFrame,
    profile: BaselineProfile,
    value_exprs: Mapping[str, str],
    group_cols: Sequence[str],
    segment_cols: Sequence[str],
) -> DataFrame:
    """Compute ``histogram_drift`` for each segment against the matching baseline segment, using shared bins."""
    current_hist_df = profile.histograms(df, value_exprs, [*group_cols, *segment_cols])
    baseline_hist_df = profile.histograms(
        baseline_df, value_exprs, segment_cols
    ).withColumnRenamed("bins", "baseline_bins")
    return _compute_histogram_distances(
        null_safe_join(
            current_hist_df, baseline_hist_df, [*segment_cols, "column_name"]
        ),
        [*group_cols, *segment_cols, "column_name"],
    )


def mean_drift(
    df: DataFrame,
    baseline_df: DataFrame,
    value_exprs: Mapping[str, str],
    group_cols: Sequence[str],
    segment_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the current and baseline means and their signed ``mean_difference``."""
    means_df = null_safe_join(
        aggregate_columns(
            df,
            value_exprs,
            [*group_cols, *segment_cols],
            mean="avg(value)",
            count_used="count(value)",
        ),
        aggregate_columns(
            baseline_df, value_exprs, segment_cols, baseline_mean="avg(value)"
        ),
        [*segment_cols, "column_name"],
    )
    return means_df.selectExpr("*", "mean - baseline_mean AS mean_difference")


def category_drift_sql(
    current_tables: Sequence[str],
    baseline_tables: Sequence[str],
    group_cols: Sequence[str],
    join_keys: Sequence[str],
) -> str:
    """Build the query for ``category_drift``. Each side is a pair of tables: counts (``n`` by ``value``) and totals.

    There may be millions of distinct values, so groups and values are never cross joined. Each group starts
    from the sum it would have if all its bins were empty, and each observed value corrects one term.
    The last join key identifies the column. All segments share the bins of that column's full baseline.
    """
    group_keys = [*group_cols, *join_keys]
    bin_key = [join_keys[-1], "value"]

    def build_shares_sql(
        counts_table: str,
        totals_table: str,
        keys: Sequence[str],
        total_alias: str,
        share_alias: str,
    ) -> str:
        # Use plain equality on the column key so that a filter on it is pushed down to both scans.
        join_condition = f"counts.{keys[-1]} = totals.{keys[-1]} AND {sql.null_safe_join_condition('counts', 'totals', keys[:-1])}"
        return f"""(SELECT counts.*, total AS {total_alias}, try_divide(n, total) AS {share_alias}
                    FROM {counts_table} counts JOIN {totals_table} totals ON {join_condition})"""

    baseline_sql = f"(SELECT * EXCEPT (n) FROM {build_shares_sql(*baseline_tables, join_keys, 'baseline_count', 'b')} WHERE n > 0)"
    joined_sql = f"""(
        SELECT ours.*, coalesce(theirs.b, bins.b) AS b
        FROM {build_shares_sql(*current_tables, group_keys, "count_used", "w")} ours
        LEFT JOIN {baseline_sql} theirs ON {sql.null_safe_join_condition("ours", "theirs", [*join_keys, "value"])}
        LEFT JOIN (SELECT DISTINCT {sql.listed(bin_key)}, 0D AS b FROM {baseline_tables[0]} WHERE n > 0) bins
             ON {sql.null_safe_join_condition("ours", "bins", bin_key)})"""
    keys = ", ".join(f"ours.{name}" for name in sql.quote_identifiers(group_keys))
    unseen_share = "n_unseen / count_used"
    return f"""
        SELECT {keys},
               if({_BOTH_NON_EMPTY}, greatest(0, empty_psi + corrections + {_psi_term(unseen_share, "0")}), NULL) AS psi,
               if({_BOTH_NON_EMPTY}, sqrt(least(1, greatest(0, 1 + divergence + {unseen_share}) / 2)), NULL) AS js_distance,
               count_used, coalesce(baseline_count, 0) AS baseline_count, n_unseen
        FROM (SELECT {keys}, count_used, sum(if(b IS NULL, n, 0)) AS n_unseen,
                     sum(if(b IS NULL, 0, {_psi_term("w", "b")} - {_psi_term("0", "b")})) AS corrections,
                     sum(if(b IS NULL, 0, {_JS_DIVERGENCE_TERM} - b)) AS divergence
              FROM {joined_sql} ours GROUP BY ALL) ours
        LEFT JOIN (SELECT {sql.listed(join_keys)}, baseline_count, sum({_psi_term("0", "b")}) AS empty_psi
                   FROM {baseline_sql} GROUP BY ALL) theirs ON {sql.null_safe_join_condition("ours", "theirs", join_keys)}"""


def category_drift(
    df: DataFrame,
    baseline_df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str],
    segment_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute categorical ``psi`` and ``js_distance``, with one bin per baseline value and one for unseen values."""
    value_exprs = {name: f"string({sql.quote_identifier(name)})" for name in columns}
    join_keys = [*segment_cols, "column_no"]
    tables = {}
    for prefix, source_df, keys in (
        ("our", df, [*group_cols, *join_keys]),
        ("their", baseline_df, join_keys),
    ):
        grouped = unpivot_columns(source_df, value_exprs, keys[:-1]).groupBy(
            *sql.quote_identifiers(keys), "value"
        )
        counts_df = tables[f"{prefix}_counts"] = materialize(
            grouped.agg(*sql.named_columns(n="count(value)"))
        )
        # Materialized totals have a known size, so Spark can broadcast them if small and avoid shuffling the counts.
        tables[f"{prefix}_totals"] = materialize(
            counts_df.groupBy(*sql.quote_identifiers(keys)).agg(
                *sql.named_columns(total="sum(n)")
            )
        )
    query = category_drift_sql(
        ["{our_counts}", "{our_totals}"],
        ["{their_counts}", "{their_totals}"],
        group_cols,
        join_keys,
    )
    return restore_column_names(df.sparkSession.sql(query, **tables), columns)
