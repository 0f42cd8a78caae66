import random
from fractions import Fraction

import pytest

from riskloom.operators.ordered import SLICE, slice_counts, running_totals
from riskloom.operators.performance import (
    classification_report,
    classifier_metrics,
    regression_metrics,
    threshold_sweep,
)
from riskloom.operators.ranking import (
    merge_ranking_summaries,
    ranking_metrics,
    roc_curve,
    score_summaries,
)
from riskloom.operators.skew import ROWS_PER_TASK_SETTING
from riskloom.plans import evaluation, evaluation_sql
from tests.helpers import INF, NAN, assert_rows_equal, create_df, settings

SCORE_SCHEMA = "name string, score double, label int"


def brute_force_ranking_metrics(rows):
    """Compute ROC AUC, the KS statistic and the KS threshold directly from their definitions."""
    positives, negatives = (
        [score for score, label in rows if label == target_label]
        for target_label in (1, 0)
    )
    auc = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))

    def tpr_minus_fpr(cutoff):
        return Fraction(sum(s >= cutoff for s in positives), len(positives)) - Fraction(
            sum(s >= cutoff for s in negatives), len(negatives)
        )

    ks, threshold = max(
        (tpr_minus_fpr(cutoff), cutoff) for cutoff in {*positives, *negatives}
    )
    return auc, float(ks), threshold


def test_ranking_metrics_match_known_values(spark, any_size):
    rows = [
        *(
            ("mixed", score, label)
            for score, label in [(0.2, 0), (0.6, 0), (0.5, 1), (0.9, 1)]
        ),
        *(("mixed", score, 1) for score in (None, NAN, INF, 1.5, -0.1)),
        *(("mixed", 0.4, label) for label in (None, 9, -1)),
        ("tied", 0.3, 0),
        ("tied", 0.3, 1),
        ("reversed", 0.9, 0),
        ("reversed", 0.1, 1),
        (None, 0.5, 0),
    ]
    assert_rows_equal(
        ranking_metrics(
            create_df(spark, SCORE_SCHEMA, rows), "score", "label", ["name"]
        ),
        [
            ("mixed", 2, 2, 0.75, 0.5, 0.5, 0.9),
            ("tied", 1, 1, 0.5, 0.0, 0.0, 0.3),
            ("reversed", 1, 1, 0.0, -1.0, 0.0, 0.1),
            (None, 0, 1, None, None, None, None),
        ],
    )


def test_ranking_metrics_match_brute_force_with_tied_and_clustered_scores(
    spark, any_size
):
    rng = random.Random(1)
    groups = {
        "spread": [(round(rng.random(), 2), rng.randint(0, 1)) for _ in range(150)],
        "crowded": [
            (0.5 + rng.randint(0, 60) * 1e-15, rng.randint(0, 1)) for _ in range(150)
        ],
        None: [
            (rng.choice([0.0, -0.0, 0.35, 0.35, 1.0]), rng.randint(0, 1))
            for _ in range(90)
        ],
        "few": [(0.2, 0), (0.7, 1), (0.8, 0)],
    }
    scores_df = create_df(
        spark,
        SCORE_SCHEMA,
        [(name, *row) for name, rows in groups.items() for row in rows],
    )
    expected = [
        (name, *brute_force_ranking_metrics(rows)) for name, rows in groups.items()
    ]
    metrics_df = ranking_metrics(scores_df, "score", "label", ["name"])
    assert_rows_equal(
        metrics_df.select("name", "auc", "ks_statistic", "ks_threshold"), expected
    )
    auc_df = classifier_metrics(scores_df, "score", None, "label", ["name"]).select(
        "name", "roc_auc"
    )
    assert_rows_equal(auc_df, [row[:2] for row in expected])


def test_roc_curve_without_grouping_keys(spark, any_size):
    scores_df = create_df(
        spark, "score double, label int", [(0.2, 0), (0.6, 0), (0.5, 1), (0.9, 1)] * 2
    )
    expected = [
        (0.9, 2, 0, 0.5, 0.0),
        (0.6, 2, 2, 0.5, 0.5),
        (0.5, 4, 2, 1.0, 0.5),
        (0.2, 4, 4, 1.0, 1.0),
    ]
    assert_rows_equal(roc_curve(scores_df, "score", "label"), expected)


def test_empty_input_returns_null_metrics(spark, any_size):
    assert_rows_equal(
        ranking_metrics(create_df(spark, SCORE_SCHEMA, []), "score", "label"),
        [(0, 0, None, None, None, None)],
    )


def test_slices_only_hot_group_and_balances_clustered_values(spark, as_if_large):
    counts_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS g", "0.5D + id * 1e-12 AS v", "1L AS n"
    )
    with settings(spark, {ROWS_PER_TASK_SETTING: "2000"}):
        sliced_df = slice_counts(counts_df, ["g"], "v")
    slice_sizes = sliced_df.groupBy("g", SLICE).count().collect()
    assert max(row["count"] for row in slice_sizes) < 3_000
    assert {row[SLICE] for row in slice_sizes if row.g >= 0} == {0}
    hot_group_rows = (
        running_totals(sliced_df, ["g"], "v", ["n"])
        .filter("g = -1")
        .orderBy("v")
        .collect()
    )
    assert [(row.n_running, row.n_total) for row in hot_group_rows] == [
        (n, 20_000) for n in range(1, 20_001)
    ]


@pytest.mark.parametrize("n_groups", [10, 40])
def test_slice_count_scales_linearly_with_number_of_large_groups(spark, n_groups):
    counts_df = spark.range(n_groups * 2_000).selectExpr(
        f"id % {n_groups} AS g", "double(id) AS v"
    )
    with settings(spark, {ROWS_PER_TASK_SETTING: "500"}):
        assert (
            4 * n_groups
            <= slice_counts(counts_df, ["g"], "v").select("g", SLICE).distinct().count()
            <= 5 * n_groups
        )


def test_merged_summaries_approximate_pooled_metrics_for_clustered_scores(spark):
    df = spark.range(40_000).selectExpr("id % 4 AS day", "int(rand(1) < 0.4) AS label")
    df = df.selectExpr("*", "0.5D + (randn(2) + label + day) * 1e-9 AS score")
    exact = ranking_metrics(df, "score", "label").first()
    estimate = merge_ranking_summaries(
        score_summaries(df, "score", "label", ["day"])
    ).first()
    assert estimate.count_used == 40_000
    assert (estimate.auc, estimate.ks_statistic) == pytest.approx(
        (exact.auc, exact.ks_statistic), abs=0.0012
    )


def test_approximate_weekly_metrics_are_within_error_bound(spark, data_dir, duck):
    exact = {
        week: rest
        for week, *rest in duck.sql(evaluation_sql.EXACT_WEEKLY_RANKING).fetchall()
    }
    estimates = {
        week: rest
        for week, *rest in evaluation.roc_auc_approx(spark, data_dir).collect()
    }
    assert estimates == {
        week: pytest.approx(values, abs=0.0012) for week, values in exact.items()
    }


CONFUSION_ROWS = (
    [(1, 1)] * 2 + [(1, 0)] + [(0, 1)] * 2 + [(0, 0)] * 5 + [(None, 1), (1, 9)]
)


def test_classifier_metrics_match_known_values(spark):
    metrics_df = classifier_metrics(
        create_df(spark, "predicted int, actual int", CONFUSION_ROWS),
        None,
        "predicted",
        "actual",
    )
    result_df = metrics_df.select(
        "n_rows", "class_rows", "precision", "recall", "f1_score", "accuracy", "roc_auc"
    )
    assert_rows_equal(result_df, [(12, 10, 2 / 3, 0.5, 4 / 7, 0.7, None)])


def test_classification_report_handles_class_with_no_predictions(spark):
    df = create_df(spark, "predicted int, actual int", [(0, 0), (0, 0), (0, 0), (0, 1)])
    assert_rows_equal(
        classification_report(df, "predicted", "actual"),
        [
            ("No Default", 0.75, 1.0, 6 / 7, 3),
            ("Default", 0.0, 0.0, 0.0, 1),
            ("accuracy", None, None, 0.75, 4),
            ("macro avg", 0.375, 0.5, 3 / 7, 4),
            ("weighted avg", 0.5625, 0.75, 9 / 14, 4),
        ],
    )


def test_regression_metrics_exclude_zero_actuals_from_mape(spark):
    df = create_df(
        spark,
        "predicted double, actual double",
        [(1.0, 0.0), (1.0, 2.0), (6.0, 4.0), (NAN, 1.0), (1.0, INF)],
    )
    assert_rows_equal(
        regression_metrics(df, "predicted", "actual"), [(3, 2, 2.0, 2**0.5, 4 / 3, 0.5)]
    )


def test_threshold_sweep_approves_scores_equal_to_threshold(spark):
    df = create_df(
        spark, "score double, label int", [(pct / 100, pct % 2) for pct in range(101)]
    )
    declined_counts_df = threshold_sweep(df, "score", "label").select(
        "threshold_pct", "n_declined"
    )
    assert_rows_equal(declined_counts_df, [(pct, 100 - pct) for pct in range(1, 100)])
