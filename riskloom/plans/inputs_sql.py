"""Shared DuckDB SQL fragments for the other ``*_sql`` modules, written for clarity rather than speed."""

from collections.abc import Iterable, Mapping

from riskloom.functions.policy import Bands
from riskloom.schema import FEATURES

SUBMISSIONS = "(SELECT DISTINCT ON (submission_id) * FROM new_applications)"
TRAINING_ROWS = "(SELECT * FROM loan_applications WHERE default_18m IN (0, 1))"
DATED_SCORES = "(SELECT *, scored_at::DATE AS day FROM scored_applications WHERE scored_at IS NOT NULL)"


def band(column: str, bands: Bands) -> str:
    """Build an expression that maps a column to its band label. Nulls fall into the last band."""
    band_index = " + ".join(
        f"if({column} {'<=' if bands.ties_go_down else '<'} {cutoff}, 0, 1)"
        for cutoff in bands.cuts
    )
    return f"{list(bands.labels)}[1 + {band_index}]"


def finite(column: str) -> str:
    return f"if(isfinite({column}::DOUBLE), {column}::DOUBLE, NULL)"


def probability(column: str) -> str:
    return f"if({column} BETWEEN 0 AND 1, {column}, NULL)"


def binary(column: str) -> str:
    return f"if({column} IN (0, 1), {column}, NULL)"


def rounded(expr: str, scale: int) -> str:
    """Round half away from zero, even when the nearest double falls just short of the midpoint."""
    return f"round(({expr})::DECIMAL(38, 13), {scale})::DOUBLE"


FEATURE_VALUES = {name: finite(name) for name in FEATURES}
SCORE_VALUES = {"prob_default": probability("prob_default")}
CLASS_VALUES = {name: binary(name) for name in ("predicted_default", "actual_default")}
SEGMENT_KEYS = "segment_column, segment_value"


def unpivot_columns(
    relation: str, column_exprs: Mapping[str, str], id_columns: str = ""
) -> str:
    """Unpivot ``column_exprs`` into ``column_name`` and ``value``, with one row per input row and expression."""
    structs = ", ".join(
        f"{{'column_name': '{name}', 'value': ({expr})::DOUBLE}}"
        for name, expr in column_exprs.items()
    )
    return (
        f"(SELECT unnest([{structs}], recursive := true), {id_columns} FROM {relation})"
    )


def in_segments(relation: str, overall: bool = False) -> str:
    segment_exprs = {
        name: name for name in ("product_type", "channel", "originator_id")
    }
    selects = (
        f"SELECT *, '{name}' AS segment_column, {expr} AS segment_value FROM {relation}"
        for name, expr in (
            segment_exprs | {"overall": "NULL"} if overall else segment_exprs
        ).items()
    )
    return f"({' UNION ALL '.join(selects)})"


def walk_trees(relation: str, version: str | None) -> str:
    """Build a ``WITH`` clause defining the ``numbered`` input rows and the tree ``leaves`` they reach.

    Traverses the trees of ``version``, or of every model version if it is ``None``.
    """
    version_filter = (
        f"version_name = '{version}' OR list_contains(aliases, '{version}')"
        if version
        else "true"
    )
    scaled_features = ", ".join(
        f"(coalesce(if(isnan({name}::DOUBLE), NULL, {name}::DOUBLE), inputs[{i}].fill_value) - inputs[{i}].center)"
        f" / inputs[{i}].spread AS {name}"
        for i, name in enumerate(FEATURES, start=1)
    )
    feature_value = f"CASE feature {' '.join(f'WHEN {name!r} THEN {name}' for name in FEATURES)} END"
    return f"""
        WITH RECURSIVE numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {relation}),
        prepared AS MATERIALIZED (
            SELECT row_number() OVER () AS walker, row_no, version_name, {scaled_features}
            FROM numbered, model_versions WHERE {version_filter}),
        nodes AS MATERIALIZED (
            SELECT version_name, tree_no, root, root + generate_subscripts(nodes, 1) - 1 AS node,
                   unnest(nodes, recursive := true)
            FROM (SELECT *, row_number() OVER () * 1000000 AS root FROM model_trees)),
        walk AS (
            SELECT walker, node FROM prepared JOIN nodes USING (version_name) WHERE node = root
            UNION ALL
            SELECT walker, root + if(coalesce({feature_value} <= threshold, missing_left), left_child, right_child)
            FROM walk JOIN nodes USING (node) JOIN prepared USING (walker) WHERE feature IS NOT NULL),
        leaves AS (
            SELECT row_no, prepared.version_name, tree_no, leaf_value
            FROM walk JOIN nodes USING (node) JOIN prepared USING (walker) WHERE feature IS NULL)"""


def scored(relation: str, version: str | None = "default") -> str:
    """Score the relation, adding ``version_name``, the predicted probability ``p`` and the policy ``decision``."""
    return f"""({walk_trees(relation, version)}
        SELECT numbered.* EXCLUDE (row_no), version_name, 1 / (1 + exp(-(base_margin + total))) AS p,
               if(p > 0.35, 'DECLINE', 'APPROVE') AS decision
        FROM (SELECT row_no, version_name, sum(leaf_value) AS total FROM leaves GROUP BY ALL)
        JOIN numbered USING (row_no) JOIN model_versions USING (version_name))"""


def roc_points(relation: str, score: str, label: str, group_by: str) -> str:
    return f"""(
        SELECT *, sum(pos) OVER higher AS tp, sum(neg) OVER higher AS fp,
               sum(pos) OVER (PARTITION BY {group_by}) AS n_pos, sum(neg) OVER (PARTITION BY {group_by}) AS n_neg
        FROM (SELECT {group_by}, {score} AS cut, count_if({label} = 1) AS pos, count_if({label} = 0) AS neg
              FROM {relation} WHERE {score} IS NOT NULL AND {label} IN (0, 1) GROUP BY ALL)
        WINDOW higher AS (PARTITION BY {group_by} ORDER BY cut DESC))"""


def ranking_metrics(relation: str, score: str, label: str, group_by: str) -> str:
    """Compute ROC AUC (trapezoidal rule), Gini and the KS statistic per group."""
    return f"""(
        SELECT {group_by}, n_pos::BIGINT AS n_pos, n_neg::BIGINT AS n_neg,
               sum(neg * (2 * tp - pos)) / nullif(2 * n_pos * n_neg, 0) AS auc, 2 * auc - 1 AS gini,
               max(tp * n_neg - fp * n_pos) / nullif(n_pos * n_neg, 0) AS ks_statistic,
               if(n_pos * n_neg > 0, first(cut ORDER BY tp * n_neg - fp * n_pos DESC, cut DESC), NULL) AS threshold
        FROM {roc_points(relation, score, label, group_by)} GROUP BY {group_by}, n_pos, n_neg)"""


def null_safe_join_condition(left: str, right: str, join_keys: str) -> str:
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}"
        for key in join_keys.split(", ")
    )


def performance(relation: str, group_by: str = "day") -> str:
    """Compute row counts, ROC AUC, the confusion matrix and classification metrics per group of a scored relation."""
    confusion_counts = ", ".join(
        f"count(*) FILTER (predicted_default = {predicted} AND actual_default = {actual}) AS {name}"
        for name, predicted, actual in (
            ("tp", 1, 1),
            ("fp", 1, 0),
            ("fn", 0, 1),
            ("tn", 0, 0),
        )
    )
    score = probability("prob_default")
    return f"""(
        SELECT counts.*, auc AS roc_auc, coalesce(n_pos + n_neg, 0) AS auc_rows, tp + fp + fn + tn AS class_rows,
               tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
               2 * tp / nullif(2 * tp + fp + fn, 0) AS f1_score, (tp + tn) / nullif(class_rows, 0) AS accuracy
        FROM (SELECT {group_by}, count(*) AS n_rows, count({score}) AS n_scores, avg({score}) AS avg_prob, {confusion_counts}
              FROM {relation} GROUP BY ALL) counts
        LEFT JOIN {ranking_metrics(relation, score, "actual_default", group_by)} areas ON {null_safe_join_condition("counts", "areas", group_by)})"""


def class_metrics(relation: str, group_by: str = "day") -> str:
    return f"""(
        SELECT {group_by}, unnest(['ROC_AUC', 'PRECISION', 'RECALL', 'F1_SCORE', 'CLASSIFICATION_ACCURACY']) AS metric,
               unnest([roc_auc, precision, recall, f1_score, accuracy]) AS metric_value,
               unnest([auc_rows, class_rows, class_rows, class_rows, class_rows]) AS count_used
        FROM {performance(relation, group_by)})"""


def statistics(relation: str, columns: Iterable[str], group_by: str = "day") -> str:
    return f"""(
        SELECT {group_by}, column_name, count(value) AS n_values, count(*) - count(value) AS n_null,
               {", ".join(f"{agg}({finite('value')}) AS {agg}_value" for agg in ("min", "max", "avg", "sum"))},
               count({finite("value")}) AS n_finite
        FROM {unpivot_columns(relation, {name: name for name in columns}, group_by)} GROUP BY ALL)"""


def _shared(extra_keys: str) -> str:
    return f"{extra_keys}, column_name" if extra_keys else "column_name"


def histogram_drift(
    column_exprs: Mapping[str, str],
    relation: str = DATED_SCORES,
    baseline: str = "monitor_baseline",
    extra_keys: str = "",
) -> str:
    """Compute PSI and Jensen-Shannon distance per ``day`` and column, including empty bins.

    Here and in the drift functions below, ``extra_keys`` lists additional keys for joining to the baseline.
    """
    join_keys = _shared(extra_keys)

    def count_by_bin(source: str, id_columns: str) -> str:
        unpivoted = unpivot_columns(source, column_exprs, id_columns)
        return f"""
            SELECT * EXCLUDE (value, by_value, edges),
                   coalesce(if(by_value, list_position(edges, value),
                               len(list_filter(edges, lambda edge: edge < value))), 0) AS bin,
                   count(value) AS n
            FROM {unpivoted} LEFT JOIN cuts USING (column_name) GROUP BY ALL"""

    return f"""(
        WITH cuts AS (
            SELECT column_name, len(list_distinct(sorted)) <= 10 AS by_value,
                   list_sort(list_distinct(if(by_value, sorted, list_select(
                       sorted, [(decile * n + 9) // 10 FOR decile IN range(1, 10)])))) AS edges
            FROM (SELECT column_name, list(value ORDER BY value) AS sorted, count(*) AS n
                  FROM {unpivot_columns(baseline, column_exprs)} WHERE value IS NOT NULL GROUP BY column_name)),
        ours AS ({count_by_bin(relation, f"day, {extra_keys}")}),
        theirs AS ({count_by_bin(baseline, extra_keys)}),
        grid AS (
            SELECT day, {join_keys}, unnest(range(coalesce(len(edges), 0) + 1)) AS bin
            FROM (SELECT DISTINCT day, {join_keys} FROM ours) LEFT JOIN cuts USING (column_name)),
        shares AS (
            SELECT grid.*, coalesce(sum(ours.n) OVER whole, 0)::BIGINT AS count_used,
                   coalesce(sum(theirs.n) OVER whole, 0)::BIGINT AS baseline_count,
                   coalesce(ours.n, 0) / nullif(count_used, 0) AS w,
                   coalesce(theirs.n, 0) / nullif(baseline_count, 0) AS b
            FROM grid LEFT JOIN ours ON {null_safe_join_condition("grid", "ours", f"day, {join_keys}, bin")}
                      LEFT JOIN theirs ON {null_safe_join_condition("grid", "theirs", f"{join_keys}, bin")}
            WINDOW whole AS (PARTITION BY grid.day, grid.{join_keys.replace(", ", ", grid.")}))
        SELECT day, {join_keys}, count_used, baseline_count,
               sum((greatest(w, 1e-6) - greatest(b, 1e-6)) * ln(greatest(w, 1e-6) / greatest(b, 1e-6)))
                   FILTER (w + b IS NOT NULL) AS psi,
               sqrt(abs(sum(if(w > 0, w * log2(2 * w / (w + b)), 0) + if(b > 0, b * log2(2 * b / (w + b)), 0))
                   FILTER (w + b IS NOT NULL)) / 2) AS js_distance
        FROM shares GROUP BY ALL)"""


def wasserstein(
    column_exprs: Mapping[str, str],
    relation: str = DATED_SCORES,
    baseline: str = "monitor_baseline",
    extra_keys: str = "",
) -> str:
    """Compute the Wasserstein distance (area between the CDFs), cross joining the baseline to every day."""
    join_keys = _shared(extra_keys)
    return f"""(
        WITH ours AS (FROM {unpivot_columns(relation, column_exprs, f"day, {extra_keys}")}),
        counts AS (SELECT day, {join_keys}, count(value) AS count_used FROM ours GROUP BY ALL),
        merged AS (
            SELECT day, {join_keys}, value, sum(ours) AS ours, sum(theirs) AS theirs
            FROM (SELECT day, {join_keys}, value, 1 AS ours, 0 AS theirs FROM ours
                  UNION ALL
                  SELECT day, {join_keys}, value, 0, 1
                  FROM (SELECT DISTINCT day FROM ours), {unpivot_columns(baseline, column_exprs, extra_keys)})
            WHERE value IS NOT NULL GROUP BY ALL),
        strips AS (
            SELECT day, {join_keys},
                   coalesce(lead(value) OVER upto - value, 0)
                   * abs(sum(ours) OVER upto / nullif(sum(ours) OVER whole, 0)
                         - sum(theirs) OVER upto / nullif(sum(theirs) OVER whole, 0)) AS area
            FROM merged
            WINDOW whole AS (PARTITION BY day, {join_keys}), upto AS (PARTITION BY day, {join_keys} ORDER BY value))
        SELECT counts.* EXCLUDE (count_used), sum(area) AS wasserstein, count_used
        FROM counts LEFT JOIN strips ON {null_safe_join_condition("counts", "strips", f"day, {join_keys}")} GROUP BY ALL)"""


def mean_drift(
    column_exprs: Mapping[str, str],
    relation: str = DATED_SCORES,
    baseline: str = "monitor_baseline",
    extra_keys: str = "",
) -> str:
    join_keys = _shared(extra_keys)
    return f"""(
        SELECT ours.* EXCLUDE (count_used), baseline_mean, day_mean - baseline_mean AS mean_difference, count_used
        FROM (SELECT day, {join_keys}, avg(value) AS day_mean, count(value) AS count_used
              FROM {unpivot_columns(relation, column_exprs, f"day, {extra_keys}")} GROUP BY ALL) ours
        LEFT JOIN (SELECT {join_keys}, avg(value) AS baseline_mean
                   FROM {unpivot_columns(baseline, column_exprs, extra_keys)} GROUP BY ALL) theirs
        ON {null_safe_join_condition("ours", "theirs", join_keys)})"""


def with_outcomes(relation: str) -> str:
    """Replace the labels of a scored relation with each applicant's latest reported outcome, if there is one."""
    return f"""(
        SELECT scored.* REPLACE (coalesce(latest.actual_default, {binary("scored.actual_default")}) AS actual_default),
               outcome_id
        FROM {relation} scored
        LEFT JOIN (SELECT DISTINCT ON (applicant_id) * FROM loan_outcomes WHERE actual_default IN (0, 1)
                   ORDER BY reported_at DESC NULLS LAST, outcome_id DESC) latest
        ON scored.applicant_id = latest.applicant_id)"""
