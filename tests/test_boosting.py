"""Check that boosting on binned blocks produces the same trees as Spark ML. All applicant data is synthetic."""

from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler

from riskloom.jobs.retraining import RetrainPolicy
from riskloom.models import histograms, scoring
from riskloom.models.training import BoostingParams, TrainingSet, train
from riskloom.plans import training
from riskloom.schema import FEATURE_DEFINITIONS, LABEL
from riskloom.sources.tables import table_path
from tests.helpers import assert_rows_equal

N_ROWS = 120_000
TWO_TREE_PARAMS = BoostingParams(n_estimators=2, max_depth=3)


def require_block_training():
    return patch.object(
        GBTClassifier,
        "fit",
        side_effect=AssertionError("Many rows were fitted one by one"),
    )


def force_spark_ml_training():
    return patch("riskloom.models.training.suits_blocks", return_value=False)


def uniform(salt):
    return f"(pmod(xxhash64(id, '{salt}'), 1000000) / 1e6)"


def assert_same_trees(actual, expected):
    for tree, expected_tree in zip(actual.trees, expected.trees, strict=True):
        for node, expected_node in zip(tree, expected_tree, strict=True):
            assert (*node[:5], node.cover) == (*expected_node[:5], expected_node.cover)
            assert node.leaf_value == pytest.approx(expected_node.leaf_value, abs=1e-10)
            assert node.gain == pytest.approx(expected_node.gain)


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Return a training set with duplicate rows and missing, infinite, sparse, constant and all-null features."""
    df = (
        spark.range(N_ROWS)
        .selectExpr("id % 100000 AS id")
        .selectExpr(
            f"{uniform('a')} - 0.5 AS a",
            f"CASE id % 9 WHEN 0 THEN NULL WHEN 1 THEN double('nan') WHEN 2 THEN double('inf') ELSE {uniform('b')} END b",
            f"greatest(0, {uniform('c')} - 0.7) AS c",
            f"int({uniform('d')} * 5) AS d",
            "1 AS flat",
            "double(NULL) AS empty",
            f"int({uniform('y')} < 0.2 + 0.4 * {uniform('a')} * {uniform('d')} + if(id % 9 < 3, 0.2, 0)) AS y",
        )
    )
    return TrainingSet(df, df.columns[:-1], "y")


@pytest.fixture(scope="module")
def many_applicants_dir(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("applicants"))
    label_expr = f"int({uniform('outcome')} < 0.6 - 0.4 * {uniform('fico_score')})"
    df = spark.range(N_ROWS).selectExpr(
        "id AS submission_id",
        "string(id) AS applicant_id",
        *(
            f"{dtype}({low} + {high - low} * {uniform(name)}) AS {name}"
            for name, dtype, low, high in FEATURE_DEFINITIONS
        ),
        f"{label_expr} AS {LABEL}",
        f"{label_expr} AS actual_default",
        "if(id < 200, 0.2D, 0.4D) AS prob_default",
        "timestamp_ntz'2024-01-20 12:00:00' + make_dt_interval(if(id % 10 = 0, 18, 0)) AS scored_at",
        "date_add(DATE '2024-02-01', int(id % 2)) AS load_date",
    )
    for name in ("loan_applications", "scored_applications"):
        df.write.parquet(table_path(output_dir, name))
    subset_df = df.filter("submission_id < 200")
    subset_df.write.parquet(table_path(output_dir, "monitor_baseline"))
    subset_df.drop("prob_default").write.parquet(
        table_path(output_dir, "new_applications")
    )
    return output_dir


def assert_same_result(query, *args):
    with require_block_training():
        actual = query(*args).collect()
    with force_spark_ml_training():
        assert_rows_equal(actual, query(*args))
    return actual


@pytest.mark.parametrize(
    "params",
    [
        BoostingParams(n_estimators=10),
        BoostingParams(
            3,
            7,
            learning_rate=0.3,
            subsample=0.5,
            colsample=0.5,
            seed=-7,
            min_leaf_rows=200,
        ),
        BoostingParams(2, 3, subsample=1, colsample=1, max_bins=256),
        BoostingParams(2, 0),
        BoostingParams(2, 2, min_leaf_rows=N_ROWS),
    ],
)
def test_block_training_matches_spark_ml_trees(odd_rows, params):
    with require_block_training():
        actual = odd_rows.train(params)
    with force_spark_ml_training():
        assert_same_trees(actual, odd_rows.train(params))


def test_pure_node_is_not_split(spark):
    df = spark.range(N_ROWS).selectExpr(
        *(f"{uniform(name)} AS {name}" for name in "abcn"), "id % 4 AS d"
    )
    df = df.selectExpr("*", "int(d = 0 OR n < 0.1 + 0.3 * a * b + 0.1 * c) AS y")
    params = BoostingParams(n_estimators=1, colsample=0.75)
    with require_block_training():
        actual = train(df, list("abcd"), "y", params)
    with force_spark_ml_training():
        assert_same_trees(actual, train(df, list("abcd"), "y", params))
    assert 2.0 in [node.leaf_value for node in actual.trees[0]]


def test_trees_are_independent_of_partitioning_and_blocks_are_unpersisted(
    spark, odd_rows
):
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with patch.multiple(
        "riskloom.models.histograms", _MAX_ROWS_PER_TASK=3_000, _MAX_COLLECTED_SUMS=1
    ):
        small_block_model = odd_rows.train(TWO_TREE_PARAMS)
    assert (
        small_block_model.trees
        == odd_rows.train(replace(TWO_TREE_PARAMS, n_estimators=3)).trees[:2]
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids


@pytest.mark.parametrize(
    ("splits", "nodes"),
    [
        ([], [0]),
        ([(0, 1, 57)], [1]),
        ([(0, 1, 30), (2, 0, 200), (1, 2, 4), (3, 3, 2)], [4, 5, 8]),
        ([(0, 5, 0)], [2]),
    ],
)
@pytest.mark.parametrize("widest", [64, 256, 257])
def test_block_histograms_are_exact_with_multiple_columns_per_pass(
    splits, nodes, widest
):
    rng = np.random.default_rng(0)
    bin_counts = [widest, 64, 9, 5, 3, 1, 2]
    n_rows = 20_000
    bins = np.array(
        [rng.integers(n_bins, size=n_rows) for n_bins in bin_counts],
        np.min_scalar_type(widest),
    )
    sample_mask = (rng.random(n_rows) < 0.9).astype(np.uint8)
    margins = rng.normal(size=n_rows)
    node_ids, signs = np.zeros(n_rows, int), 2.0 * bins[-1] - 1
    for i, (node, feature, split_bin) in enumerate(splits):
        node_ids = np.where(
            node_ids == node, 2 * i + 1 + (bins[feature] > split_bin), node_ids
        )
    residuals = np.rint(4 * signs / (1 + np.exp(signs * margins)) * 2**30)
    expected = [
        [
            [
                np.bincount(column, weights * sample_mask * (node_ids == node), widest)
                for column in bins
            ]
            for weights in (1, residuals)
        ]
        for node in nodes
    ]
    with patch.object(np, "add", wraps=np.add) as add_spy:
        actual = histograms._compute_block_histograms(
            [], False, splits, nodes, bin_counts, 2.0**30, (bins, sample_mask, margins)
        )
    assert np.array_equal(actual, expected)
    assert add_spy.at.call_count <= 3


@pytest.mark.parametrize(
    "name",
    [
        "n_estimators",
        "max_depth",
        "learning_rate",
        "subsample",
        "colsample",
        "min_leaf_rows",
        "max_bins",
    ],
)
def test_rejects_out_of_range_params(name):
    with pytest.raises(ValueError, match="must be"):
        BoostingParams(**{name: -1})


def test_block_training_matches_spark_ml_predictions(spark, many_applicants_dir):
    assert (
        len(
            assert_same_result(
                training.train_boosted_trees,
                spark,
                many_applicants_dir,
                TWO_TREE_PARAMS,
            )
        )
        == 200
    )


def test_block_training_matches_spark_ml_scores_with_imputation_and_scaling(
    spark, many_applicants_dir
):
    assert (
        len(
            assert_same_result(
                training.train_with_preprocessing,
                spark,
                many_applicants_dir,
                TWO_TREE_PARAMS,
            )
        )
        == 200
    )


def test_block_training_matches_spark_ml_challenger_evaluation(
    spark, many_applicants_dir
):
    policy = RetrainPolicy(params=TWO_TREE_PARAMS)
    (result,) = assert_same_result(
        training.retrain_on_drift, spark, many_applicants_dir, policy
    )
    assert (result.retrained, result.train_rows, result.promoted) == (
        True,
        108_000,
        True,
    )


def test_retraining_on_large_dataset_skips_vector_assembly(spark, many_applicants_dir):
    with patch.object(
        VectorAssembler,
        "transform",
        side_effect=AssertionError("Blocks need no vectors"),
    ):
        result = training.retrain_on_drift(
            spark, many_applicants_dir, RetrainPolicy(params=TWO_TREE_PARAMS)
        ).first()
    assert (result.retrained, result.train_rows, result.promoted) == (
        True,
        108_000,
        True,
    )


def test_block_training_matches_spark_ml_lifecycle_report(spark, many_applicants_dir):
    report = assert_same_result(
        training.model_lifecycle, spark, many_applicants_dir, TWO_TREE_PARAMS
    )
    assert [batch.n_scored for batch in report] == [100, 100]


def test_lifecycle_compiles_sql_model_once_for_all_batches(spark, many_applicants_dir):
    with patch.object(
        scoring, "register_functions", wraps=scoring.register_functions
    ) as register_spy:
        report = training.model_lifecycle(
            spark, many_applicants_dir, TWO_TREE_PARAMS
        ).collect()
    assert [batch.n_scored for batch in report] == [100, 100]
    assert register_spy.call_count == 1
