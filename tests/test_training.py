"""Training tests using small models. The slow tests repeat the quality checks with the default hyperparameters."""

from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import udf

from riskloom.jobs.lifecycle import LifecyclePipeline
from riskloom.jobs.retraining import RetrainPolicy, retrain_if_drifted
from riskloom.jobs.training import (
    ModelProject,
    run_hyperparameter_sweep,
    train_and_register,
)
from riskloom.models.preprocessing import FeatureStatistics
from riskloom.models.registry import NameTakenError
from riskloom.models.scoring import probability
from riskloom.models.training import BoostingParams, train
from riskloom.operators.ranking import ranking_metrics
from riskloom.operators.sampling import stratified_split
from riskloom.plans import training
from riskloom.plans.inputs import submissions
from riskloom.schema import FEATURES, LABEL, OUTCOMES_SCHEMA, SCORED_APPLICATIONS_SCHEMA
from riskloom.session import checkpoint
from riskloom.sources.tables import open_table, read_table, table_path
from riskloom.streaming.retraining import RetrainingLoop
from tests.helpers import (
    INF,
    NAN,
    LandingFolder,
    assert_rows_equal,
    at,
    day,
    create_df,
    settings,
    make_stump_model,
)

SMALL_MODEL_PARAMS = BoostingParams(n_estimators=8, max_depth=4)
BOOSTING_PARAM_CASES = [
    pytest.param(SMALL_MODEL_PARAMS, id="few"),
    pytest.param(BoostingParams(), id="house", marks=pytest.mark.slow),
]
POLICY = RetrainPolicy(
    params=BoostingParams(n_estimators=2, max_depth=2, min_leaf_rows=1),
    features=["fico_score"],
)


@pytest.fixture
def project(spark, tmp_path):
    return ModelProject(spark, str(tmp_path / "project"))


def auc(df, score_expr, label_col):
    return (
        ranking_metrics(df.selectExpr(f"{score_expr} AS p", label_col), "p", label_col)
        .first()
        .auc
    )


def credit_score_auc(df, label_col):
    return auc(df, "0.5 - fico_score / 1e6", label_col)


def test_exported_version_matches_spark_ml_predictions(spark, tiny_dir):
    applications_df = read_table(spark, tiny_dir, "loan_applications")
    recorded_fits = []
    original_fit = GBTClassifier.fit

    def spy_fit(classifier, train_df):
        recorded_fits.append((original_fit(classifier, train_df), train_df))
        return recorded_fits[0][0]

    with patch.object(GBTClassifier, "fit", spy_fit):
        version = train(applications_df, FEATURES, LABEL, SMALL_MODEL_PARAMS)
    model, train_df = recorded_fits[0]
    expected_df = model.transform(train_df).select(vector_to_array("probability")[1])
    assert_rows_equal(
        applications_df.where(f"{LABEL} IN (0, 1)").select(probability(version)),
        expected_df,
    )
    for tree in version.trees:
        assert all(
            node.cover == tree[node.left_child].cover + tree[node.right_child].cover
            for node in tree
            if node.feature
        )
    assert (
        train(
            applications_df,
            FEATURES,
            LABEL,
            replace(SMALL_MODEL_PARAMS, n_estimators=2),
        ).trees
        == version.trees[:2]
    )


def test_model_learns_from_missing_values(spark):
    df = create_df(
        spark,
        "x double, y int",
        [(None, 1), (NAN, 1), (INF, 1), (-5.0, 0), (5.0, 0), (1.0, None)] * 40,
    )
    version = train(df, ["x"], "y", BoostingParams(n_estimators=2))
    assert all(
        (p > 0.5) == (y == 1) for y, p in df.select("y", probability(version)).collect()
    )
    with pytest.raises(ValueError, match="No row"):
        train(df.where("y IS NULL"), ["x"], "y")


def test_preprocessing_is_fitted_on_finite_training_values(spark):
    schema = "a bigint, flat double, empty double, y int"
    train_df = create_df(
        spark,
        schema,
        [
            (1, 2.0, None, 0),
            (2, 2.0, NAN, 1),
            (None, INF, None, 1),
            (None, 2.0, None, 0),
        ],
    )
    statistics = FeatureStatistics.fit(train_df, ["a", "flat", "empty"])
    test_df = create_df(spark, schema, [(None, 5.0, None, 0), (3, -INF, 7.0, 0)])
    assert_rows_equal(
        statistics.fill(test_df), [(1.5, 5.0, None, 0), (3.0, 2.0, 7.0, 0)]
    )
    assert_rows_equal(
        statistics.scale(test_df), [(None, 3.0, None, 0), (3.0, None, None, 0)]
    )
    inputs = train(
        train_df,
        ["a", "flat", "empty"],
        "y",
        BoostingParams(n_estimators=1),
        fill_and_scale=True,
    ).inputs
    assert_rows_equal(
        [model_input[2:] for model_input in inputs],
        [(1.5, 1.5, 0.125**0.5), (2.0, 2.0, 1.0), (None, 0.0, 1.0)],
    )


@pytest.mark.parametrize("params", BOOSTING_PARAM_CASES)
def test_registered_version_reproduces_its_evaluation_metrics(
    spark, data_dir, project, params
):
    source_path = table_path(data_dir, "loan_applications")
    result = train_and_register(project, source_path, params=params).first()
    version = project.registry.load("V1")
    assert (version.source_table, version.metrics["auc"]) == (source_path, result.auc)
    assert len(version.trees) == params.n_estimators

    evaluation_tables = {
        name: open_table(spark, project.evaluation_table("v1", name))
        for name in ("predictions", "roc_curve", "classification_report", "importance")
    }
    score_expr = (
        f"credit_default_model_v1_predict_proba({', '.join(FEATURES)}).output_feature_1"
    )
    assert auc(evaluation_tables["predictions"], score_expr, LABEL) == pytest.approx(
        result.auc, abs=5e-5
    )
    assert (
        result.auc >= credit_score_auc(evaluation_tables["predictions"], LABEL) - 0.02
    )
    assert evaluation_tables["predictions"].count() == result.test_rows
    assert result.test_rows == pytest.approx(
        0.3 * (result.train_rows + result.test_rows), abs=1
    )
    assert evaluation_tables["classification_report"].count() == 5
    assert_rows_equal(
        evaluation_tables["importance"].selectExpr("count(*)", "sum(importance)"),
        [(17, 1.0)],
    )
    assert_rows_equal(
        project.runs.read().selectExpr("bigint(params.train_rows)"),
        [(result.train_rows,)],
    )
    with pytest.raises(NameTakenError):
        train_and_register(project, source_path, version_name="V1")


def test_sweep_logs_every_candidate_and_registers_best_model(spark, data_dir, project):
    candidates = [
        BoostingParams(n_trees, depth) for depth in (1, 3) for n_trees in (2, 8)
    ]
    results = run_hyperparameter_sweep(
        project, table_path(data_dir, "loan_applications"), candidates
    ).collect()
    (best_run,) = [row for row in results if row.is_best]
    assert (
        best_run.auc == max(row.auc for row in results)
        and len({row.auc for row in results}) == 4
    )
    assert project.runs.read().count() == 4
    test_df = training.stratified_split(spark, data_dir).where("data_split = 'test'")
    rescored_df = test_df.withColumn("p", probability(project.registry.load()))
    assert auc(rescored_df, "p", LABEL) == pytest.approx(best_run.auc, abs=5e-5)


def test_sweep_checkpoints_training_data_once_and_matches_standalone_fit(
    spark, tmp_path, project
):
    source_path = str(tmp_path / "rows")
    spark.range(600).selectExpr(
        "id % 97 AS a", "id % 89 AS b", "int(id % 97 + id % 89 > 90) AS y"
    ).write.parquet(source_path)
    candidates = [BoostingParams(2, depth) for depth in (1, 2, 3)]
    with patch(
        "riskloom.models.training.checkpoint", wraps=checkpoint
    ) as checkpoint_spy:
        best_run = (
            run_hyperparameter_sweep(project, source_path, candidates, ["a", "b"], "y")
            .where("is_best")
            .first()
        )
    assert checkpoint_spy.call_count == 1
    train_df = stratified_split(open_table(spark, source_path), "y").where(
        "data_split = 'train'"
    )
    assert (
        project.registry.load().trees
        == train(train_df, ["a", "b"], "y", BoostingParams(2, best_run.max_depth)).trees
    )


@pytest.mark.parametrize("params", BOOSTING_PARAM_CASES)
def test_model_generalizes_to_out_of_time_data(spark, data_dir, params):
    predictions_df = training.train_boosted_trees(spark, data_dir, params)
    n_rows = read_table(spark, data_dir, "monitor_baseline").count()
    assert predictions_df.where("model_prob BETWEEN 0 AND 1").count() == n_rows
    with_fico_df = predictions_df.dropna(subset="fico_score")
    assert (
        auc(with_fico_df, "model_prob", "actual_default")
        >= credit_score_auc(with_fico_df, "actual_default") - 0.02
    )


@pytest.mark.parametrize("params", BOOSTING_PARAM_CASES)
def test_model_with_preprocessing_scores_raw_submissions(spark, data_dir, params):
    scores_df = training.train_with_preprocessing(spark, data_dir, params)
    scored_pdf = scores_df.join(
        submissions(spark, data_dir), "submission_id"
    ).toPandas()
    assert (
        scored_pdf.n_filled == 17 - (scored_pdf[list(FEATURES)].abs() < INF).sum(axis=1)
    ).all()
    labelled_pdf = (
        read_table(spark, data_dir, "loan_applications")
        .where(f"{LABEL} IN (0, 1)")
        .toPandas()
    )
    assert (
        scored_pdf.prob_default.corr(scored_pdf.fico_score)
        <= labelled_pdf[LABEL].corr(labelled_pdf.fico_score)
        < 0
    )


@pytest.mark.parametrize("params", BOOSTING_PARAM_CASES)
def test_lifecycle_report_matches_decision_log_and_rerun_is_idempotent(
    spark, data_dir, project, params
):
    lifecycle = LifecyclePipeline(project, params=params)
    source_paths = table_path(data_dir, "loan_applications"), table_path(
        data_dir, "new_applications"
    )
    report = lifecycle.run(*source_paths).collect()
    entries = lifecycle.decisions.entries()
    assert len(entries) == len(report)
    assert sum(row.n_scored for row in report) == submissions(spark, data_dir).count()
    default_rate = (
        open_table(spark, source_paths[0])
        .where(f"{LABEL} IN (0, 1)")
        .selectExpr(f"avg({LABEL})")
        .first()[0]
    )
    assert all(
        row.avg_prob - row.score_shift == pytest.approx(default_rate, abs=0.03)
        for row in report
    )
    assert_rows_equal(lifecycle.run(*source_paths), report)
    assert lifecycle.decisions.entries() == entries


def applicants(days, score_fn=None, labelled=True, delivered=11):
    """Build applicant rows where those with a FICO score of 700 default, the opposite of what ``make_stump_model`` predicts."""
    return [
        {
            "applicant_id": f"{day_number}-{i}",
            "fico_score": fico,
            "prob_default": score_fn and score_fn(fico),
            "actual_default": int(fico == 700) if labelled else None,
            "scored_at": at(day_number),
            "load_date": day(delivered),
        }
        for day_number in days
        for i, fico in enumerate([600, 700] * 5)
    ]


@pytest.mark.parametrize(
    "usual, score, expected",
    [
        (0.5, lambda fico: 0.5, (0.0, False, 50, 50, 0.5, None, False)),
        (0.2, lambda fico: 0.5, (0.3, True, 50, 50, 0.5, 1.0, True)),
        (0.9, lambda fico: fico / 1000, (-0.25, True, 50, 50, 1.0, 1.0, False)),
    ],
)
def test_retrains_only_on_drift_and_promotes_only_better_challenger(
    spark, project, usual, score, expected
):
    scored_df = create_df(
        spark,
        SCORED_APPLICATIONS_SCHEMA,
        applicants(range(1, 11), score) + applicants([1, 9], lambda _: NAN),
    )
    baseline_df = create_df(spark, "prob_default double", [(usual,), (7.0,)])
    result = retrain_if_drifted(
        project, scored_df, baseline_df, day(11), POLICY
    ).collect()
    assert_rows_equal(result, [expected])
    assert (project.registry.has("v1"), project.registry.has("production")) == (
        expected[1],
        expected[-1],
    )


def test_retraining_loop_waits_for_labels_promotes_once_and_recovers_from_failure(
    spark, tmp_path, project
):
    project.registry.set_alias(
        "production", project.registry.register(make_stump_model()).name
    )
    applications = LandingFolder(spark, tmp_path / "a", SCORED_APPLICATIONS_SCHEMA)
    outcomes = LandingFolder(spark, tmp_path / "o", OUTCOMES_SCHEMA)
    loop = RetrainingLoop(
        project,
        applications.path,
        outcomes.path,
        create_df(spark, "fico_score bigint", [(700,)]),
        POLICY,
    )
    applications.deliver(*applicants(range(1, 11), labelled=False))
    loop.drain()
    outcomes.deliver(
        *(
            {**row, "outcome_id": 1, "load_date": day(12)}
            for row in applicants(range(1, 11))
        )
    )
    with patch.object(loop.cycles, "add", side_effect=OSError), pytest.raises(
        StreamingQueryException
    ):
        loop.drain()
    applications.deliver(*applicants(range(12, 20), labelled=False, delivered=20))
    loop.drain()
    assert_rows_equal(
        loop.history().select(
            "cycle",
            "scored_with",
            "n_scored",
            "signal",
            "retrained",
            "promoted",
            "production",
        ),
        [
            (1, "v1", 100, True, False, False, "v1"),
            (2, "v1", 0, True, True, True, "retrained_2"),
            (3, "retrained_2", 80, False, False, False, "retrained_2"),
        ],
    )
    assert project.registry.tables().names == ["v1", "retrained_2"]


def test_drifted_week_triggers_retraining(spark, data_dir):
    policy = RetrainPolicy(params=SMALL_MODEL_PARAMS)
    result = training.retrain_on_drift(spark, data_dir, policy).first()
    holdout_df = read_table(spark, data_dir, "scored_applications").where(
        "scored_at >= '2024-02-05'"
    )
    assert result.retrained and result.promoted == (
        result.challenger_auc > result.incumbent_auc
    )
    assert result.incumbent_auc == pytest.approx(
        auc(holdout_df, "prob_default", "actual_default")
    )
    assert (
        result.challenger_auc >= credit_score_auc(holdout_df, "actual_default") - 0.05
    )


def test_backfill_does_not_leak_future_outcomes_into_training(spark, tmp_path, project):
    project.registry.set_alias(
        "production", project.registry.register(make_stump_model()).name
    )
    applications = LandingFolder(spark, tmp_path / "a", SCORED_APPLICATIONS_SCHEMA)
    outcomes = LandingFolder(spark, tmp_path / "o", OUTCOMES_SCHEMA)
    loop = RetrainingLoop(
        project,
        applications.path,
        outcomes.path,
        create_df(spark, "fico_score bigint", [(700,)]),
        POLICY,
    )
    applications.deliver(
        *applicants(range(1, 5)), *applicants(range(5, 11), labelled=False)
    )
    outcomes.deliver({**applicants([10])[0], "outcome_id": 1, "load_date": day(300)})
    outcomes.deliver(
        *(
            {**row, "outcome_id": 2, "load_date": day(500)}
            for row in applicants(range(5, 11))
        )
    )
    loop.drain()
    assert_rows_equal(
        loop.history().select(
            "as_of", "signal", "retrained", "train_rows", "test_rows", "promoted"
        ),
        [
            (day(11), True, True, 40, 0, False),
            (day(300), True, False, None, None, False),
            (day(500), True, True, 50, 50, True),
        ],
    )


def test_retraining_loop_runs_one_cycle_per_load_date(spark, few_deliveries_dir):
    cycles = training.continuous_retraining(spark, few_deliveries_dir, POLICY).collect()
    load_counts_df = (
        read_table(spark, few_deliveries_dir, "scored_applications")
        .groupBy("load_date")
        .count()
    )
    assert_rows_equal(
        [(cycle.as_of, cycle.n_scored) for cycle in cycles[:4]], load_counts_df
    )
    assert len(cycles) == 6 and cycles[3].signal and cycles[3].retrained


def test_training_is_independent_of_partitioning(spark):
    df = spark.range(12_000).selectExpr(
        "id % 97 AS a", "id % 89 AS b", "int(id % 97 + id % 5 > 50) AS y"
    )
    params = BoostingParams(n_estimators=2, max_depth=2)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_version = train(df.repartition(5), ["a", "b"], "y", params)
    assert train(df, ["a", "b"], "y", params).trees[0] == repartitioned_version.trees[0]


def test_best_sweep_model_meets_credit_score_baseline(spark, data_dir):
    candidates = BoostingParams(5, 3), BoostingParams(15, 3)
    best_run = (
        training.tuning_sweep(spark, data_dir, candidates).where("is_best").first()
    )
    assert best_run.auc >= credit_score_auc(
        training.stratified_split(spark, data_dir).where("data_split = 'test'"), LABEL
    )


def test_training_plans_report_version_and_counts_per_load_date(spark, tiny_dir):
    result = training.train_evaluate_register(spark, tiny_dir, POLICY.params).first()
    assert (result.version_name, result.num_features) == ("v1", 17)
    assert result.gini == pytest.approx(2 * result.auc - 1, abs=2e-4)
    report_df = training.model_lifecycle(spark, tiny_dir, POLICY.params).select(
        "load_date", "n_scored"
    )
    assert_rows_equal(
        report_df, submissions(spark, tiny_dir).groupBy("load_date").count()
    )


def test_retraining_loop_does_not_rescore_rows_while_version_is_unchanged(
    spark, tmp_path, project
):
    project.registry.set_alias(
        "production", project.registry.register(make_stump_model()).name
    )
    applications = LandingFolder(spark, tmp_path / "a", SCORED_APPLICATIONS_SCHEMA)
    outcomes = LandingFolder(spark, tmp_path / "o", OUTCOMES_SCHEMA)
    loop = RetrainingLoop(
        project,
        applications.path,
        outcomes.path,
        create_df(spark, "fico_score bigint", [(640,)]),
        POLICY,
    )
    n_scored = spark.sparkContext.accumulator(0)

    @udf("double")
    def score_and_count(fico):
        n_scored.add(1)
        return fico / 1000

    with patch(
        "riskloom.streaming.retraining.probability",
        return_value=score_and_count("fico_score"),
    ):
        for day_number in (1, 2):
            applications.deliver(*applicants([day_number], delivered=day_number + 1))
            loop.drain()
    assert_rows_equal(loop.history().select("score_shift"), [(0.01,), (0.01,)])
    assert n_scored.value == 1 + 20
