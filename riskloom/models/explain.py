"""Model explainability: gain-based feature importance and per-row SHAP values.

The value of a feature subset is the expected margin when splits on those features route the row and all other
splits average their children by cover (Lundberg et al. 2020). For a single leaf, that value is a product with one
factor per feature on its path, so a Shapley value is the integral of a polynomial (Owen 1972),
which Gauss-Legendre quadrature computes exactly.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, explode, lit

from riskloom.functions import sql
from riskloom.functions.policy import DECLINE_THRESHOLD
from riskloom.models.predictor import preprocess_inputs
from riskloom.models.scoring import (
    to_double_arrays,
    matrix_to_list_array,
    explode_with_labels,
    probability,
)
from riskloom.models.version import ModelVersion, Tree

# Chains with up to this many splits precompute the contributions for every combination of outcomes, once per task.
_MAX_LOOKUP_DEPTH = 6


class _Split(NamedTuple):
    feature: int
    threshold: float
    missing_left: bool

    def answers(self, feature_matrix: np.ndarray) -> np.ndarray:
        values = feature_matrix[self.feature]
        return (
            ~(values > self.threshold)
            if self.missing_left
            else values <= self.threshold
        ).view(np.uint8)


def _leaf_paths(tree: Tree, path: tuple[int, ...] = (0,)) -> Iterator[tuple[int, ...]]:
    node = tree[path[-1]]
    if node.feature is None:
        yield path
    else:
        yield from _leaf_paths(tree, (*path, node.left_child))
        yield from _leaf_paths(tree, (*path, node.right_child))


class _SplitChain:
    """A path of splits starting at the root, with attached leaves that depend only on those splits."""

    def __init__(
        self,
        tree: Tree,
        splits: tuple[int, ...],
        paths: list[tuple[int, ...]],
        feature_names: list[str],
    ):
        self.splits = [
            _Split(
                feature_names.index(tree[s].feature),
                tree[s].threshold,
                tree[s].missing_left,
            )
            for s in splits
        ]
        self.features = sorted({split.feature for split in self.splits})
        self.leaf_values = np.array([tree[path[-1]].leaf_value for path in paths])
        # Indexed by leaf and feature: a bitmask of the splits that test the feature (asked), the outcomes
        # required to reach the leaf (wanted), and the fraction of cover that those splits retain (shares).
        self.asked = np.zeros((len(paths), len(self.features)), dtype=np.int64)
        self.wanted = np.zeros_like(self.asked)
        self.shares = np.ones(self.asked.shape)
        for leaf, path in enumerate(paths):
            for depth, (parent, child) in enumerate(zip(path, path[1:])):
                index = leaf, self.features.index(self.splits[depth].feature)
                self.asked[index] |= 1 << depth
                self.wanted[index] |= (child == tree[parent].left_child) << depth
                self.shares[index] *= tree[child].cover / tree[parent].cover
        self.table = None

    def add_to(
        self,
        shap: np.ndarray,
        goes_left: Mapping[_Split, np.ndarray],
        quadrature: Sequence[np.ndarray],
    ) -> None:
        """Add these leaves' contributions to ``shap`` in place. Each row's split outcomes are encoded as a bitmask."""
        use_lookup_table = len(self.splits) <= _MAX_LOOKUP_DEPTH
        outcomes = np.zeros(
            shap.shape[1], dtype=np.uint8 if use_lookup_table else np.int64
        )
        for split in reversed(self.splits):
            outcomes += outcomes
            outcomes += goes_left[split]
        if use_lookup_table:
            if self.table is None:
                self.table = self._contributions(
                    np.arange(1 << len(self.splits)), *quadrature
                )
            table = self.table
            indices = outcomes.astype(np.intp)
        else:
            unique_outcomes, indices = np.unique(outcomes, return_inverse=True)
            table = self._contributions(unique_outcomes, *quadrature)
        for feature, shap_by_outcome in zip(self.features, table):
            shap[feature] += shap_by_outcome.take(indices, mode="clip")

    def _contributions(
        self, outcomes: np.ndarray, points: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        follows_path = (outcomes[:, None, None] & self.asked) == self.wanted
        factors = (
            self.shares + (follows_path - self.shares) * points[:, None, None, None]
        )
        integrals = np.tensordot(
            weights, factors.prod(axis=-1, keepdims=True) / factors, axes=1
        )
        return np.einsum(
            "alf,l->fa",
            (follows_path - self.shares) * integrals,
            self.leaf_values,
            order="C",
        )


def _build_split_chains(tree: Tree, feature_names: list[str]) -> list[_SplitChain]:
    chain_by_split: dict[int, tuple[int, ...]] = {}
    paths_by_chain: dict[tuple[int, ...], list[tuple[int, ...]]] = {}
    for path in sorted(_leaf_paths(tree), key=len, reverse=True):
        for split in path[:-1]:
            chain_by_split.setdefault(split, path[:-1])
        if len(path) > 1:
            paths_by_chain.setdefault(chain_by_split[path[-2]], []).append(path)
    return [
        _SplitChain(tree, splits, paths, feature_names)
        for splits, paths in paths_by_chain.items()
    ]


def base_value(version: ModelVersion) -> float:
    """Return the SHAP base value: the expected margin when no feature values are known."""
    leaves = (
        (node, tree[0].cover)
        for tree in version.trees
        for node in tree
        if node.feature is None
    )
    return version.base_margin + sum(
        leaf.leaf_value * leaf.cover / root_cover for leaf, root_cover in leaves
    )


def contributions(version: ModelVersion) -> Column:
    """Return an array column of each row's SHAP values in log-odds, in the model's feature order."""
    chains = [
        chain
        for tree in version.trees
        for chain in _build_split_chains(tree, version.features)
    ]
    splits = {split for chain in chains for split in chain.splits}
    degree = max((len(chain.features) for chain in chains), default=1)
    points, weights = np.polynomial.legendre.leggauss((degree + 1) // 2)
    quadrature = (points + 1) / 2, weights / 2
    inputs = version.inputs
    infinite_is_missing = version.infinite_is_missing

    @arrow_udf("array<double>")
    def shapley_values(*features: pa.Array) -> pa.Array:
        feature_matrix = preprocess_inputs(
            inputs, infinite_is_missing, to_double_arrays(features)
        )
        shap = np.zeros_like(feature_matrix)
        goes_left = {split: split.answers(feature_matrix) for split in splits}
        for chain in chains:
            chain.add_to(shap, goes_left, quadrature)
        return matrix_to_list_array(shap.T)

    return shapley_values(*sql.quote_identifiers(version.features))


def shap_values(
    df: DataFrame, version: ModelVersion, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per input row and feature. An input row's SHAP values plus ``base_value`` sum to its margin."""
    feature_literals = [sql.text(name) for name in version.features]
    shap_df = explode_with_labels(
        df,
        contributions(version),
        feature_literals,
        passthrough_cols,
        "feature",
        "shap_value",
    )
    return shap_df.withColumn("base_value", lit(base_value(version)))


def rank_features_by_shap(df: DataFrame, version: ModelVersion) -> DataFrame:
    """Rank features by mean absolute SHAP value across all rows."""
    agg_exprs = sql.named_columns(
        mean_abs_shap="avg(abs(shap_value))",
        mean_shap="avg(shap_value)",
        n_rows="count(*)",
    )
    rank_expr = "row_number() OVER (ORDER BY mean_abs_shap DESC, feature) AS shap_rank"
    return (
        shap_values(df, version)
        .groupBy("feature")
        .agg(*agg_exprs)
        .selectExpr("*", rank_expr)
    )


def attribute_margin_shift(
    df: DataFrame, baseline_df: DataFrame, version: ModelVersion
) -> DataFrame:
    """Decompose the change in mean margin from ``baseline_df`` to ``df`` into additive per-feature contributions."""
    features = sql.quote_identifiers(version.features)
    combined_df = df.selectExpr(*features, "true AS _recent").union(
        baseline_df.selectExpr(*features, "false")
    )
    agg_exprs = sql.named_columns(
        mean_shap="avg(shap_value) FILTER (WHERE _recent)",
        baseline_shap="avg(shap_value) FILTER (WHERE NOT _recent)",
    )
    feature_means_df = (
        shap_values(combined_df, version, ["_recent"])
        .groupBy("feature")
        .agg(*agg_exprs)
    )
    return feature_means_df.selectExpr("*", "mean_shap - baseline_shap AS margin_shift")


def decline_reasons(
    df: DataFrame,
    version: ModelVersion,
    passthrough_cols: Sequence[str],
    max_reasons: int = 3,
    threshold: float = DECLINE_THRESHOLD,
) -> DataFrame:
    """Return the features that increased risk the most for each declined row. Approved rows are excluded."""
    names_expr = f"array({', '.join(map(sql.text, version.features))})"
    pairs_expr = f"zip_with(_shap, {names_expr}, (value, feature) -> struct(-value AS lowered, feature AS feature))"
    reasons_expr = f"slice(sort_array(filter({pairs_expr}, reason -> reason.lowered < 0)), 1, {max_reasons})"
    # Drop approved rows by exploding a zero- or one-element array. A DataFrame filter would score every row twice.
    declined_score = explode(
        F.filter(array(probability(version)), lambda score: score > threshold)
    )
    return (
        df.withColumn("prob_default", declined_score)
        .withColumn("_shap", contributions(version))
        .selectExpr(
            *sql.quote_identifiers(passthrough_cols),
            f"posexplode({reasons_expr}) AS (_position, _reason)",
            "prob_default",
        )
        .selectExpr(
            *sql.quote_identifiers(passthrough_cols),
            "_position + 1 AS reason_rank",
            "_reason.feature",
            "-_reason.lowered AS shap_value",
            "prob_default",
        )
    )


def feature_importance(versions_df: DataFrame, trees_df: DataFrame) -> DataFrame:
    """Rank each version's input features by mean split gain, normalized by the version's total."""
    gains_df = (
        trees_df.selectExpr("version_name", "inline(nodes)")
        .groupBy("version_name", "feature")
        .agg(*sql.named_columns(n_splits="count(*)", avg_gain="avg(gain)"))
    )
    importance_expr = "coalesce(try_divide(avg_gain, sum(avg_gain) OVER (PARTITION BY version_name)), 0) AS importance"
    rank_expr = "row_number() OVER (PARTITION BY version_name ORDER BY importance DESC, feature) AS importance_rank"
    return (
        versions_df.selectExpr("version_name", "explode(inputs.feature) AS feature")
        .join(gains_df, ["version_name", "feature"], "left")
        .fillna(0, ["n_splits", "avg_gain"])
        .selectExpr("*", importance_expr)
        .selectExpr("*", rank_expr)
    )
