import math
import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException, PythonException

from riskloom.models import explain
from riskloom.models.catalog import ModelCatalog
from riskloom.models.custom import CustomModel
from riskloom.models.predictor import Predictor
from riskloom.models.registry import (
    ModelRegistry,
    NameTakenError,
    UnknownVersionError,
    register_all_functions,
)
from riskloom.models.runs import Run, RunLog
from riskloom.models.scoring import (
    count_imputed,
    probability,
    register_functions,
    score_in_sql,
)
from riskloom.models.signature import (
    MissingInputsError,
    conform_to_signature,
    write_conforming_tables,
)
from riskloom.models.version import ModelInput, ModelVersion, Node
from riskloom.plans import drift, scoring
from riskloom.plans.inputs import load_model_version, submissions
from riskloom.schema import FEATURES
from tests.helpers import (
    INF,
    NAN,
    assert_rows_equal,
    create_df,
    logistic,
    make_stump_model,
)

FEATURE_NAMES = ("a", "b", "c", "d")


def random_model(seed, depths):
    rng = random.Random(seed)

    def build_subtree(nodes, depth):
        node_index = len(nodes)
        nodes.append(Node(leaf_value=rng.uniform(-1, 1), cover=rng.randint(1, 50)))
        if depth and (node_index == 0 or rng.random() < 0.85):
            left = build_subtree(nodes, depth - 1)
            right = build_subtree(nodes, depth - 1)
            split = (
                rng.choice(FEATURE_NAMES),
                float(rng.randint(-2, 2)),
                rng.random() < 0.5,
            )
            nodes[node_index] = Node(
                *split, left, right, None, nodes[left].cover + nodes[right].cover, 1.0
            )
        return node_index

    trees = [[] for _ in depths]
    for nodes, depth in zip(trees, depths):
        build_subtree(nodes, depth)
    return ModelVersion(
        "random",
        tuple(map(ModelInput, (*FEATURE_NAMES, "unused"))),
        tuple(map(tuple, trees)),
        0.25,
    )


def random_rows(count):
    rng = random.Random(0)
    choices = [-2.0, -1.0, 0.0, 0.5, 1.0, 2.0, None, NAN, INF, -INF]
    return [
        {"id": n, **{name: rng.choice(choices) for name in (*FEATURE_NAMES, "unused")}}
        for n in range(count)
    ]


def expected_margin(model, row, known_features):
    """Return the expected margin given the row's known features, averaging other splits by node cover."""

    def traverse(tree, node):
        if node.feature is None:
            return node.leaf_value
        left = tree[node.left_child]
        right = tree[node.right_child]
        if node.feature not in known_features:
            return (
                traverse(tree, left) * left.cover + traverse(tree, right) * right.cover
            ) / node.cover
        value = row[node.feature]
        goes_left = (
            node.missing_left
            if value is None or math.isnan(value)
            else value <= node.threshold
        )
        return traverse(tree, left if goes_left else right)

    return model.base_margin + sum(traverse(tree, tree[0]) for tree in model.trees)


def brute_force_shapley_value(model, row, feature):
    other_features = [name for name in model.features if name != feature]
    return sum(
        (
            expected_margin(model, row, {*subset, feature})
            - expected_margin(model, row, subset)
        )
        / math.comb(len(other_features), size)
        for size in range(len(other_features) + 1)
        for subset in combinations(other_features, size)
    ) / len(model.features)


ROWS = "id int, unused double, d double, c double, b double, a double"


@pytest.mark.parametrize("depths", [(), (0,), (1, 3, 5), (9, 0, 2)])
def test_scores_match_reference_tree_traversal(spark, depths):
    model = random_model(3, depths)
    rows = random_rows(300)
    scored_df = create_df(spark, ROWS, rows).select("id", probability(model))
    assert_rows_equal(
        scored_df,
        [
            (row["id"], logistic(expected_margin(model, row, FEATURE_NAMES)))
            for row in rows
        ],
    )


def test_staged_margins_use_only_first_n_trees():
    model = random_model(4, (8, 2, 7, 1))
    rows = random_rows(50)
    staged_margins = Predictor(model).margins(
        [[row[name] for row in rows] for name in model.features], [1, 3]
    )
    expected = [
        [
            expected_margin(replace(model, trees=model.trees[:n]), row, FEATURE_NAMES)
            for n in (1, 3)
        ]
        for row in rows
    ]
    np.testing.assert_allclose(staged_margins, expected)


@pytest.mark.parametrize("depths", [(0, 1, 3, 5), (8,)])
def test_shap_values_match_brute_force(spark, depths):
    model = random_model(5, depths)
    rows = random_rows(12)
    expected = [
        (
            row["id"],
            name,
            brute_force_shapley_value(model, row, name),
            expected_margin(model, row, ()),
        )
        for row in rows
        for name in model.features
    ]
    assert_rows_equal(
        explain.shap_values(create_df(spark, ROWS, rows), model, ["id"]), expected
    )


def test_feature_attributions_sum_to_mean_margin_shift(spark):
    model = random_model(6, (3, 4))
    rows = random_rows(30)
    shifts_df = explain.attribute_margin_shift(
        create_df(spark, ROWS, rows[:10]), create_df(spark, ROWS, rows[10:]), model
    )
    margins = [expected_margin(model, row, FEATURE_NAMES) for row in rows]
    assert_rows_equal(
        shifts_df.selectExpr("sum(margin_shift)"),
        [(float(np.mean(margins[:10]) - np.mean(margins[10:])),)],
    )


def test_stored_model_explanations_are_consistent_with_scores(spark, tiny_dir):
    shap_pdf = scoring.shap_values(spark, tiny_dir).toPandas()
    score_col = probability(load_model_version(spark, tiny_dir, "v1"))
    scores = dict(
        submissions(spark, tiny_dir).select("submission_id", score_col).collect()
    )
    margins = (
        shap_pdf.groupby("submission_id").shap_value.sum() + shap_pdf.base_value[0]
    )
    assert margins.map(logistic).to_dict() == pytest.approx(scores)

    feature_stats = [
        (name, v.abs().mean(), v.mean(), len(v))
        for name, v in shap_pdf.groupby("feature").shap_value
    ]
    expected_ranking = sorted(feature_stats, key=lambda row: (-row[1], row[0]))
    assert_rows_equal(
        scoring.shap_global_ranking(spark, tiny_dir),
        [(*row, rank) for rank, row in enumerate(expected_ranking, start=1)],
    )

    positive_shap_pdf = shap_pdf[shap_pdf.shap_value > 0].sort_values(
        ["shap_value", "feature"], ascending=[False, True]
    )
    expected_reasons = [
        (submission_id, rank, row.feature, row.shap_value, scores[submission_id])
        for submission_id, group in positive_shap_pdf.groupby("submission_id")
        for rank, row in enumerate(group.head(3).itertuples(), start=1)
        if scores[submission_id] > 0.35
    ]
    assert_rows_equal(scoring.decline_reasons(spark, tiny_dir), expected_reasons)


@pytest.mark.parametrize(
    "infinite_is_missing, margin, filled", [(False, 1.0, 0), (True, -2.0, 1)]
)
def test_model_version_imputes_and_scales_inputs(
    spark, infinite_is_missing, margin, filled
):
    inputs = (
        ModelInput("fico_score", "double", fill_value=700.0, center=650.0, spread=50.0),
    )
    version = replace(
        make_stump_model(threshold=0.5),
        inputs=inputs,
        infinite_is_missing=infinite_is_missing,
    )
    df = create_df(
        spark, "id int, fico_score double", enumerate([675.0, 676.0, None, NAN, -INF])
    )
    expected = [
        (0, 0, 1.0),
        (1, 0, -2.0),
        (2, 1, -2.0),
        (3, 1, -2.0),
        (4, filled, margin),
    ]
    scored_df = score_in_sql(df, version).select(
        "id", count_imputed(version), "prob_default", probability(version)
    )
    assert_rows_equal(
        scored_df,
        [
            (row_id, n_imputed, logistic(m), logistic(m))
            for row_id, n_imputed, m in expected
        ],
    )


def test_sql_udfs_score_consistently_across_numeric_types(spark):
    register_functions(spark, make_stump_model(threshold=0.57), "typed")
    arguments = [
        "0.57",
        "0.57D",
        "CAST(0.57 AS decimal(38, 18))",
        "0",
        "NULL",
        "0.5700001",
        "1L",
    ]
    row = spark.sql(
        "SELECT " + ", ".join(f"typed_predict({value})" for value in arguments)
    ).first()
    assert list(row) == [1, 1, 1, 1, 1, 0, 0]
    assert_rows_equal(
        spark.sql("SELECT typed_predict_proba(1) AS p").select("p.*"),
        [(logistic(2), logistic(-2))],
    )
    with pytest.raises(PythonException, match="takes 1 arguments"):
        spark.sql("SELECT typed_predict(1, 2)").collect()


def test_registry_round_trip_name_resolution_and_rollback(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    model_with_metadata = replace(
        random_model(1, (2, 0)),
        metrics={"auc": 0.7, "ks": None},
        comment="c",
        source_columns=("a",),
    )
    first = registry.register(model_with_metadata, "First")
    second = registry.register(make_stump_model())
    assert (second.name, registry.load("FIRST"), registry.load()) == (
        "v2",
        first,
        first,
    )

    registry.set_alias("Production", "V2")
    assert registry.load("production") == second
    registry.set_alias("production", "first")
    assert ModelRegistry(spark, str(tmp_path)).load("PRODUCTION") == first
    assert registry.load("v2") == second

    for duplicate_name in ("fIrSt", "production", "default"):
        with pytest.raises(NameTakenError):
            registry.register(make_stump_model(), duplicate_name)
    with pytest.raises(NameTakenError):
        registry.set_alias("v2", "first")
    with pytest.raises(UnknownVersionError):
        registry.load("v9")
    with pytest.raises(UnknownVersionError):
        registry.set_alias("production", "v9")


def test_registry_prevents_path_traversal_in_version_name(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    registry.register(make_stump_model(), "../../2024:Q1 βeta")
    assert registry.tables().names == ["../../2024:Q1 βeta"]
    assert [path.name for path in tmp_path.iterdir()] == ["registry"]


def test_registers_udfs_for_all_versions_and_aliases(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    registry.register(make_stump_model(threshold=600.0))
    registry.set_alias(
        "production", registry.register(make_stump_model(threshold=700.0)).name
    )
    register_all_functions(registry.tables(), "m")
    calls = ", ".join(
        f"{name}_predict(650)"
        for name in ("m", "m_default", "m_V1", "m_v2", "m_production")
    )
    assert list(spark.sql(f"SELECT {calls}").first()) == [0, 0, 0, 1, 1]


def test_tables_are_conformed_to_signature_or_rejected(spark, tmp_path):
    inputs = (ModelInput("a", "bigint"), ModelInput("b", "double"))
    valid_df = create_df(spark, "B int, note string, a int", [(1, "x", 2)])
    missing_column_df = create_df(spark, "a int", [(1,)])
    assert conform_to_signature(valid_df, inputs).dtypes == [
        ("note", "string"),
        ("a", "bigint"),
        ("b", "double"),
    ]
    with pytest.raises(MissingInputsError, match="inputs: b"):
        conform_to_signature(missing_column_df, inputs)
    assert write_conforming_tables(
        spark, {"fits": valid_df, "lacks": missing_column_df}, inputs, str(tmp_path)
    ) == {"lacks": ["b"]}
    assert [path.name for path in tmp_path.iterdir()] == ["fits"]


def test_custom_model_can_access_artifacts_and_helper_modules(spark, tmp_path):
    helper_path = tmp_path / "pricing_rules.py"
    helper_path.write_text(
        "def rate(probability, base):\n    return base + probability\n"
    )

    def predict(batch, artifacts):
        import pricing_rules

        risk = artifacts["model"].predict_proba(batch)
        return pd.DataFrame(
            {"rate": pricing_rules.rate(risk, artifacts["base"]), "risk": risk}
        )

    artifacts = {"model": make_stump_model(), "base": 2}
    model = CustomModel(
        predict,
        ["fico_score"],
        "risk double, rate double",
        artifacts,
        [str(helper_path)],
    )
    priced_df = model.apply(create_df(spark, "fico_score bigint", [(700,), (None,)]))
    assert_rows_equal(
        priced_df,
        [(700, logistic(-2), 2 + logistic(-2)), (None, logistic(1), 2 + logistic(1))],
    )
    model.register(spark, "price")
    assert_rows_equal(spark.sql("SELECT price(700.0).rate"), [(2 + logistic(-2),)])


def test_run_log_upserts_by_run_name(spark, tmp_path):
    run_log = RunLog(spark, str(tmp_path))
    run_log.log("study", Run("a", {"depth": 3}, {"auc": 0.6}), Run("b", {}, {}))
    run_log.log("study", Run("a", {"depth": 5}, {"auc": 0.7}))
    runs_df = run_log.read().select("run_name", "params", "metrics")
    assert_rows_equal(runs_df, [("a", {"depth": "5"}, {"auc": 0.7}), ("b", {}, {})])


def test_score_in_sql_does_not_overwrite_unversioned_udf(spark):
    register_functions(spark, make_stump_model(threshold=600.0), "kept")
    score_in_sql(
        create_df(spark, "fico_score bigint", [(650,)]),
        make_stump_model("2024:Q1", threshold=700.0),
        "kept",
    ).collect()
    assert list(
        spark.sql("SELECT kept_predict(650), kept_2024_3a_q1_predict(650)").first()
    ) == [0, 1]


def test_conform_to_signature_rejects_lossy_casts(spark):
    inputs = (ModelInput("a", "bigint"), ModelInput("b", "double"))
    lossless_df = create_df(spark, "a double, b double", [(699.0, NAN), (NAN, 1.0)])
    assert_rows_equal(
        conform_to_signature(lossless_df, inputs), [(699, NAN), (None, 1.0)]
    )
    with pytest.raises(PySparkException, match="a must be bigint, but holds 699.9"):
        conform_to_signature(
            create_df(spark, "a double, b double", [(699.9, 0.0)]), inputs
        ).collect()


def test_catalog_persists_lists_and_rolls_back_custom_model_with_helpers(
    spark, tmp_path
):
    def predict(batch, artifacts):
        import stored_fees

        return batch.assign(fee=stored_fees.BASE * artifacts["factor"])[["fee"]]

    helper_path = tmp_path / "stored_fees.py"
    catalog_path = str(tmp_path / "catalog")
    helper_path.write_text("BASE = 10.0")
    fees_registry, plain_registry = (
        ModelCatalog(spark, catalog_path).model(name) for name in ("Fees", "plain")
    )
    for factor in (1, 2):
        fees_registry.register(
            CustomModel(
                predict, ["x"], "fee double", {"factor": factor}, [str(helper_path)]
            )
        )
    helper_path.write_text("BASE = -1.0")
    plain_registry.set_alias(
        "production", plain_registry.register(make_stump_model(), "v2").name
    )
    with pytest.raises(NameTakenError):
        fees_registry.register(make_stump_model(), "V2")
    for version_name in ("v2", "v1"):
        fees_registry.set_alias("production", version_name)

    reopened_catalog = ModelCatalog(spark, catalog_path)
    assert_rows_equal(
        reopened_catalog.model("FEES")
        .load("Production")
        .apply(create_df(spark, "x int", [(1,)])),
        [(1, 10.0)],
    )
    reopened_catalog.register_functions()
    listing = (
        reopened_catalog.listing().select("model_name", "aliases", "sql_name").collect()
    )
    assert_rows_equal(
        [
            (*row, spark.sql(f"SELECT string({row.sql_name}(700))").first()[0][:4])
            for row in listing
        ],
        [
            ("fees", ["default", "production"], "fees_v1_predict", "{10."),
            ("fees", [], "fees_v2_predict", "{20."),
            ("plain", ["default", "production"], "plain_v2_predict", "0"),
            ("plain", ["default", "production"], "plain_v2_predict_proba", "{0.8"),
        ],
    )


def test_score_shift_attributes_last_week_risk_increase_to_features(spark, tiny_dir):
    shifts = drift.score_shift_by_feature(spark, tiny_dir).collect()
    assert sorted(row.feature for row in shifts) == sorted(FEATURES)
    assert sum(row.margin_shift for row in shifts) > 0
