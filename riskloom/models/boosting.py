"""Histogram-based gradient boosting for large datasets, with Spark aggregating histograms over binned blocks.

The loss, binning and seeded row and feature sampling match ``GBTClassifier``, so both grow the same trees.
They can diverge only through floating-point rounding, such as when two splits have equal gain.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from riskloom.models.histograms import MAX_DEPTH, BinnedRows, Split, BoostingStep
from riskloom.models.version import MAX_NODES, Node, Tree

# Below this row count, Spark ML's runtime is dominated by job startup overhead, which blocks do not reduce.
_MIN_ROWS = 100_000
# Bin edges are computed from a collected sample of this size, or of max_bins squared if that is larger.
_BINNING_SAMPLE_ROWS = 10_000
_MAX_BINS = 256


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. The defaults are the project's standard settings for the default model."""

    n_estimators: int = 200
    max_depth: int = 5
    learning_rate: float = 0.1
    subsample: float = 0.8
    colsample: float = 0.8
    seed: int = 42
    # Spark does not regularize leaf values, so a minimum leaf size is what prevents overfitting.
    min_leaf_rows: int = 20
    max_bins: int = 64

    def __post_init__(self) -> None:
        if not all(
            0 < fraction <= 1
            for fraction in (self.learning_rate, self.subsample, self.colsample)
        ):
            raise ValueError(
                "learning_rate, subsample and colsample must be above 0 and at most 1"
            )
        if (
            self.n_estimators < 1
            or self.max_depth < 0
            or self.min_leaf_rows < 1
            or self.max_bins < 2
        ):
            raise ValueError(
                "There must be at least one tree, a depth of 0, one row in a leaf and two bins"
            )
        if self.n_estimators * 2 ** (self.max_depth + 1) > MAX_NODES:
            raise ValueError(
                f"These settings allow a model of more than {MAX_NODES} nodes"
            )


@dataclass
class _GrowingNode:
    """A node of a tree under construction, with the row count and scaled residual sum of its sampled rows."""

    n_rows: int
    total: int
    split: int | None = None
    gain: float = 0.0


class _JvmRandomSampler:
    """Samples rows and features with the JVM's RNGs, so a seed gives the same samples as in ``GBTClassifier``."""

    def __init__(self, spark: SparkSession):
        self._seeds = spark._jvm.java.util.Random()
        self._uniform = spark._jvm.org.apache.spark.util.random.XORShiftRandom()

    def sample(self, df: DataFrame, fraction: float, seed: int) -> DataFrame:
        self._uniform.setSeed(seed)
        sampled_rdd = df._jdf.javaRDD().sample(False, fraction, self._uniform.nextInt())
        return DataFrame(
            df._jdf.sparkSession().createDataFrame(sampled_rdd, df._jdf.schema()),
            df.sparkSession,
        )

    def feature_sets(
        self, n_features: int, fraction: float, seed: int
    ) -> Iterator[list[int]]:
        self._seeds.setSeed(seed)
        subset_size = math.ceil(fraction * n_features)
        while True:
            self._uniform.setSeed(self._seeds.nextLong())
            reservoir = list(range(subset_size))
            for feature in range(subset_size, n_features):
                if (
                    slot := int(self._uniform.nextDouble() * (feature + 1))
                ) < subset_size:
                    reservoir[slot] = feature
            yield reservoir


def suits_blocks(n_rows: int, params: BoostingParams) -> bool:
    """Return whether ``fit_boosted_trees`` supports these parameters and is faster than Spark ML at this row count."""
    return (
        n_rows >= _MIN_ROWS
        and params.max_depth <= MAX_DEPTH
        and params.max_bins <= _MAX_BINS
    )


def fit_boosted_trees(
    train_df: DataFrame, n_rows: int, features: Sequence[str], params: BoostingParams
) -> tuple[Tree, ...]:
    """Fit boosted trees on all ``n_rows`` materialized training rows, running one Spark job per tree level."""
    sampler = _JvmRandomSampler(train_df.sparkSession)
    bin_edges = _find_bin_edges(train_df, n_rows, params, sampler)
    seeds = range(params.seed, params.seed + params.n_estimators)
    steps: list[BoostingStep] = []
    trees = []
    with closing(
        BinnedRows(
            train_df, n_rows, bin_edges, params.subsample, [seed + 1 for seed in seeds]
        )
    ) as binned_rows:
        for seed in seeds:
            splits, nodes = _grow_tree(
                binned_rows,
                steps,
                sampler.feature_sets(len(features), params.colsample, seed),
                params,
            )
            # The trees fit half the log-odds, and the learning rate does not apply to the first tree.
            weight = 2 * (params.learning_rate if steps else 1)
            leaf_values = np.array(
                [
                    weight * node.total / max(1, node.n_rows) / binned_rows.scale
                    for node in nodes
                ]
            )
            steps.append((splits, leaf_values))
            trees.append(_build_tree(steps[-1], nodes, features, bin_edges))
    return tuple(trees)


def _find_bin_edges(
    train_df: DataFrame, n_rows: int, params: BoostingParams, sampler: _JvmRandomSampler
) -> list[np.ndarray]:
    """Compute each feature's bin edges from a sample whose size does not grow with the row count."""
    fraction = min(1.0, max(params.max_bins**2, _BINNING_SAMPLE_ROWS) / n_rows)
    columns = np.array(
        sampler.sample(train_df, fraction, params.seed).drop("label").collect()
    ).T
    return [
        _equal_frequency_edges(column, fraction * n_rows, min(params.max_bins, n_rows))
        for column in columns
    ]


def _equal_frequency_edges(
    sample: np.ndarray, expected_size: float, n_bins: int
) -> np.ndarray:
    """Return midpoints that form roughly equal-frequency bins. The zero count is inferred from ``expected_size``."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (n_zeros := expected_size - counts.sum()) > 0.5:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= n_bins:
        return midpoints
    edges = []
    target_rank = bin_size = expected_size / n_bins
    ranks = counts.cumsum()
    for midpoint, rank, next_rank in zip(midpoints, ranks, ranks[1:]):
        if abs(rank - target_rank) < abs(next_rank - target_rank):
            edges.append(midpoint)
            target_rank += bin_size
    return np.array(edges)


def _grow_tree(
    binned_rows: BinnedRows,
    steps: Sequence[BoostingStep],
    feature_sets: Iterator[list[int]],
    params: BoostingParams,
) -> tuple[list[Split], list[_GrowingNode]]:
    """Grow one tree. Only the smaller sibling is aggregated; the other is derived by histogram subtraction."""
    splits: list[Split] = []
    (root_hist,) = binned_rows.histograms(steps, splits, [0])
    nodes = [_GrowingNode(*root_hist[:, -1].sum(axis=1).tolist())]
    level_hists = {0: root_hist}
    for depth in range(1, params.max_depth + 1):
        level_splits = []
        # Iteration order determines each node's feature subset. Nodes with constant residuals do not consume one.
        for node_id, histogram in reversed(level_hists.items()):
            node = nodes[node_id]
            counts, sums = histogram
            if np.array_equal(sums, counts * (node.total // max(1, node.n_rows))):
                continue
            node.gain, feature, last_bin = _find_best_split(
                histogram, next(feature_sets), params.min_leaf_rows
            )
            if node.gain > 0:
                node.gain /= binned_rows.scale**2
                node.split = len(splits)
                splits.append((node_id, feature, last_bin))
                left = _GrowingNode(
                    *histogram[:, feature, : last_bin + 1].sum(axis=1).tolist()
                )
                level_splits.append((histogram, (len(nodes), len(nodes) + 1)))
                nodes += [
                    left,
                    _GrowingNode(node.n_rows - left.n_rows, node.total - left.total),
                ]
        if not level_splits or depth == params.max_depth:
            break
        smaller_ids = [
            min(children, key=lambda child: nodes[child].n_rows)
            for _, children in level_splits
        ]
        level_hists = {
            child: smaller_hist if child == smaller_id else parent_hist - smaller_hist
            for (parent_hist, children), smaller_id, smaller_hist in zip(
                level_splits,
                smaller_ids,
                binned_rows.histograms(steps, splits, smaller_ids),
            )
            for child in children
        }
    return splits, nodes


def _find_best_split(
    histogram: np.ndarray, candidate_features: list[int], min_leaf_rows: int
) -> tuple[float, int, int]:
    """Return the best split's gain (squared error reduction), feature and last left bin. Gain is 0 if none is valid."""
    left = histogram[:, candidate_features].cumsum(axis=2)
    (n_left, sum_left), (n_right, sum_right) = left.astype(float), (
        left[:, :, -1:] - left
    ).astype(float)
    with np.errstate(invalid="ignore"):
        gains = (
            n_left
            * n_right
            / (n_left + n_right)
            * (sum_left / n_left - sum_right / n_right) ** 2
        )
    gains[np.minimum(n_left, n_right) < min_leaf_rows] = 0
    best_index, last_bin = divmod(int(gains.argmax()), gains.shape[1])
    return float(gains[best_index, last_bin]), candidate_features[best_index], last_bin


def _build_tree(
    step: BoostingStep,
    nodes: Sequence[_GrowingNode],
    features: Sequence[str],
    bin_edges: Sequence[np.ndarray],
) -> Tree:
    """Build a tree with its nodes in preorder, converting bin indices to feature thresholds."""
    splits, leaf_values = step

    def build_subtree(node_id: int, position: int) -> list[Node]:
        node = nodes[node_id]
        if node.split is None:
            return [
                Node(leaf_value=float(leaf_values[node_id]), cover=max(1, node.n_rows))
            ]
        _, feature, last_bin = splits[node.split]
        left = build_subtree(2 * node.split + 1, position + 1)
        children = position + 1, position + 1 + len(left)
        root = Node(
            features[feature],
            float(bin_edges[feature][last_bin]),
            True,
            *children,
            None,
            node.n_rows,
            node.gain,
        )
        return [root, *left, *build_subtree(2 * node.split + 2, children[1])]

    return tuple(build_subtree(0, 0))
