"""DuckDB reference SQL for the ``evaluation`` queries."""

from riskloom.plans.inputs_sql import (
    DATED_SCORES,
    TRAINING_ROWS,
    probability,
    ranking_metrics,
    roc_points,
    rounded,
    scored,
    walk_trees,
)

_SCORE = probability("prediction.output_feature_1")
_RUN_RANKING = ranking_metrics(
    "run_predictions", _SCORE, "default_18m", "run_id, data_split"
)
_VALID_SCORED_ROWS = "(SELECT * FROM scored_applications WHERE prob_default BETWEEN 0 AND 1 AND actual_default IN (0, 1))"
_ROWS_WITH_WEEK = (
    f"(SELECT *, date_trunc('week', day)::DATE AS week_start FROM {DATED_SCORES})"
)

ROC_CURVE = f"""
    SELECT run_id, data_split, cut AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
           tp / nullif(n_pos, 0) AS tpr, fp / nullif(n_neg, 0) AS fpr
    FROM {roc_points("run_predictions", _SCORE, "default_18m", "run_id, data_split")}"""

ROC_AUC = f"SELECT run_id, data_split, n_pos, n_neg, auc, gini FROM {_RUN_RANKING}"

KS_STATISTIC = f"SELECT run_id, data_split, n_pos + n_neg AS count_used, ks_statistic, threshold FROM {_RUN_RANKING}"

CLASSIFICATION_REPORT = f"""
    WITH classes AS (
        SELECT run_id, data_split, row_label,
               count(*) FILTER (default_18m = class AND predicted = class) AS hits,
               count(*) FILTER (predicted = class) AS claimed, count(*) FILTER (default_18m = class) AS support,
               coalesce(hits / nullif(claimed, 0), 0) AS precision, coalesce(hits / nullif(support, 0), 0) AS recall,
               coalesce(2 * hits / nullif(claimed + support, 0), 0) AS f1_score
        FROM (SELECT *, ({_SCORE} > 0.5)::INT AS predicted FROM run_predictions),
             (VALUES (0, 'No Default'), (1, 'Default')) labels(class, row_label)
        WHERE predicted IS NOT NULL AND default_18m IN (0, 1) GROUP BY run_id, data_split, row_label)
    SELECT run_id, data_split, row_label, precision, recall, f1_score, support FROM classes
    UNION ALL
    SELECT run_id, data_split, 'macro avg', avg(precision), avg(recall), avg(f1_score), sum(support)::BIGINT
    FROM classes GROUP BY ALL
    UNION ALL
    SELECT run_id, data_split, 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
           weighted_avg(f1_score, support), sum(support)::BIGINT
    FROM classes GROUP BY run_id, data_split
    UNION ALL
    SELECT run_id, data_split, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
    FROM classes GROUP BY ALL"""

EVALUATE_RUN = f"""
    SELECT run_id, experiment, run_name, coalesce(train, 0) AS train_rows, coalesce(test, 0) AS test_rows,
           params['num_features'] AS num_features, {rounded("rate", 3)} AS target_default_rate,
           {rounded("auc", 4)} AS auc, {rounded("ks_statistic", 4)} AS ks_statistic, {rounded("gini", 4)} AS gini
    FROM experiment_runs
    LEFT JOIN (SELECT run_id, count(*) FILTER (data_split = 'train') AS train,
                      count(*) FILTER (data_split = 'test') AS test,
                      avg(default_18m) FILTER (data_split = 'train') AS rate
               FROM run_predictions WHERE default_18m IN (0, 1) GROUP BY ALL) USING (run_id)
    LEFT JOIN (FROM {_RUN_RANKING} WHERE data_split = 'test') USING (run_id)"""

COMPARE_RUNS = f"""
    SELECT run_id, experiment, run_name, params['n_estimators'] AS n_estimators, params['max_depth'] AS max_depth,
           params['learning_rate'] AS learning_rate, train_auc, test_auc,
           (row_number() OVER (PARTITION BY experiment ORDER BY test_auc DESC NULLS LAST, started_at, run_id))::INT
               AS run_rank,
           run_rank = 1 AND test_auc IS NOT NULL AS is_best
    FROM experiment_runs
    LEFT JOIN (SELECT run_id, max({rounded("auc", 4)}) FILTER (data_split = 'train') AS train_auc,
                      max({rounded("auc", 4)}) FILTER (data_split = 'test') AS test_auc
               FROM {_RUN_RANKING} GROUP BY ALL) USING (run_id)"""

COMPARE_VERSIONS = f"""
    WITH scores AS MATERIALIZED (SELECT version_name, p, default_18m FROM {scored(TRAINING_ROWS, None)})
    SELECT version_name, n_pos + n_neg AS count_used, auc, ks_statistic, gini, approval_rate, approved_default_rate
    FROM {ranking_metrics("scores", "p", "default_18m", "version_name")}
    JOIN (SELECT version_name, avg((p <= 0.35)::INT) AS approval_rate,
                 avg(default_18m) FILTER (p <= 0.35) AS approved_default_rate
          FROM scores GROUP BY ALL) USING (version_name)"""

AUC_BY_TREE_COUNT = f"""
    {walk_trees(TRAINING_ROWS, "v1")},
    staged AS (
        SELECT tree_no, default_18m, sum(leaf_value) OVER (PARTITION BY row_no ORDER BY tree_no) AS margin
        FROM leaves JOIN numbered USING (row_no) QUALIFY tree_no % 10 = 0)
    SELECT tree_no, auc, auc - lag(auc) OVER (ORDER BY tree_no) AS auc_gain, n_pos + n_neg AS count_used
    FROM {ranking_metrics("staged", "margin", "default_18m", "tree_no")}"""

POLICY_THRESHOLD_SWEEP = f"""
    SELECT pct::INT AS threshold_pct, count(*) FILTER (prob_default > pct / 100) AS n_declined,
           avg((prob_default <= pct / 100)::INT) AS approval_rate,
           avg(actual_default) FILTER (prob_default > pct / 100) AS decline_precision,
           avg(actual_default) FILTER (prob_default <= pct / 100) AS approved_default_rate
    FROM range(1, 100) thresholds(pct) LEFT JOIN {_VALID_SCORED_ROWS} ON true GROUP BY pct"""

RANKING_BY_ORIGINATOR = f"""
    SELECT means.*, auc, ks_statistic, gini
    FROM (SELECT originator_id, count(*) AS count_used, avg(actual_default) AS default_rate,
                 avg(prob_default) AS avg_prob
          FROM {_VALID_SCORED_ROWS} GROUP BY ALL) means
    JOIN {ranking_metrics(_VALID_SCORED_ROWS, "prob_default", "actual_default", "originator_id")} areas
    ON means.originator_id IS NOT DISTINCT FROM areas.originator_id"""

EXACT_WEEKLY_RANKING = f"""
    SELECT week_start, n_pos + n_neg AS count_used, auc, ks_statistic
    FROM {ranking_metrics(_ROWS_WITH_WEEK, probability("prob_default"), "actual_default", "week_start")}"""
