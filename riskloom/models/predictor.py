"""Vectorized inference for a model version's trees on one batch of rows, inside a Spark task."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd

from riskloom.models.version import ModelInput, ModelVersion, Tree

MAX_TABLE_BYTES = 512 * 1024 * 1024
_WORD_BITS = 32
_ALL_BITS = 2**_WORD_BITS - 1
_CELLS_IN_CACHE = 65_536


def preprocess_inputs(
    inputs: Sequence[ModelInput],
    infinite_is_missing: bool,
    columns: Sequence[np.ndarray],
) -> np.ndarray:
    """Impute and scale raw columns as at training time. Values that are not imputed remain NaN."""
    feature_matrix = np.array(columns, dtype=np.float64)
    if infinite_is_missing:
        feature_matrix[np.isinf(feature_matrix)] = np.nan
    for values, model_input in zip(feature_matrix, inputs, strict=True):
        if model_input.fill_value is not None:
            values[np.isnan(values)] = model_input.fill_value
        values -= model_input.center
        values /= model_input.spread
    return feature_matrix


class Predictor:
    """A model version compiled into bitmask lookup tables, based on QuickScorer (Lucchese et al. 2015).

    Each leaf is one bit. For each feature, a table maps a value to the mask of leaves still reachable.
    The bitwise AND of a row's masks leaves one bit set per tree, so no tree traversal is needed.
    """

    def __init__(self, version: ModelVersion):
        self.inputs = version.inputs
        self.infinite_is_missing = version.infinite_is_missing
        self.base_margin = version.base_margin
        splits_by_feature = defaultdict(list)
        words: list[list[float]] = []
        self._last_word = []
        for tree in version.trees:
            leaves, leaf_masks = _index_leaves(tree)
            for offset in range(0, len(leaves), _WORD_BITS):
                for node in tree:
                    if node.feature is not None:
                        child_masks = (
                            leaf_masks[child] >> offset & _ALL_BITS
                            for child in (node.left_child, node.right_child)
                        )
                        splits_by_feature[node.feature].append(
                            (
                                node.threshold,
                                node.missing_left,
                                len(words),
                                *child_masks,
                            )
                        )
                # A tree may span several words. Words that don't contain the row's leaf select the trailing 0.
                words.append(
                    (leaves[offset : offset + _WORD_BITS] + [0.0] * _WORD_BITS)[
                        : _WORD_BITS + 1
                    ]
                )
            self._last_word.append(len(words) - 1)
        self._leaf_values = np.array(words, dtype=np.float64).reshape(
            len(words), _WORD_BITS + 1
        )
        n_bins = sum(
            len({split[0] for split in splits}) + 2
            for splits in splits_by_feature.values()
        )
        if 4 * n_bins * len(words) > MAX_TABLE_BYTES:
            raise ValueError(
                f"Version {version.name!r} is too large to send to executors"
            )
        self._tables = {
            version.features.index(name): _table(splits, len(words))
            for name, splits in splits_by_feature.items()
        }

    def margins(
        self, columns: Sequence[np.ndarray], tree_counts: Sequence[int] | None = None
    ) -> np.ndarray:
        """Return each row's margin or, given ``tree_counts``, its staged margin after each number of trees."""
        feature_matrix = preprocess_inputs(
            self.inputs, self.infinite_is_missing, columns
        )
        lookups = [
            (table, np.searchsorted(edges, feature_matrix[i]))
            for i, (edges, table) in self._tables.items()
        ]
        n_rows = feature_matrix.shape[1]
        n_words = len(self._leaf_values)
        stages = [self._last_word[count - 1] for count in tree_counts or ()]
        sums = np.empty((n_rows, len(stages)) if stages else n_rows)
        word_offsets = np.arange(n_words) * (_WORD_BITS + 1)
        chunk_size = 1 + _CELLS_IN_CACHE // max(1, n_words)
        for start in range(0, n_rows, chunk_size):
            chunk = slice(start, min(n_rows, start + chunk_size))
            reachable_mask = np.full(
                (chunk.stop - start, n_words), _ALL_BITS, dtype=np.uint32
            )
            for table, bin_indices in lookups:
                reachable_mask &= table.take(bin_indices[chunk], axis=0)
            lowest_bit = np.bitwise_count(~reachable_mask & (reachable_mask - 1))
            leaf_values = self._leaf_values.take(word_offsets + lowest_bit)
            sums[chunk] = (
                leaf_values.cumsum(axis=1)[:, stages]
                if stages
                else leaf_values.sum(axis=1)
            )
        return self.base_margin + sums

    def probabilities(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-self.margins(columns)))

    def predict_proba(self, batch: pd.DataFrame) -> np.ndarray:
        """Return the probability of default for each row of a pandas DataFrame, matching columns by name."""
        return self.probabilities(
            [
                batch[i.feature].to_numpy(np.float64, na_value=np.nan)
                for i in self.inputs
            ]
        )


def _index_leaves(tree: Tree) -> tuple[list[float], dict[int, int]]:
    """Return a tree's leaf values from left to right, and a bitmask of the leaves in each node's subtree."""
    leaves: list[float] = []
    leaf_masks: dict[int, int] = {}

    def visit(node_index: int) -> int:
        node = tree[node_index]
        if node.feature is None:
            leaf_masks[node_index] = 1 << len(leaves)
            leaves.append(node.leaf_value)
        else:
            leaf_masks[node_index] = visit(node.left_child) | visit(node.right_child)
        return leaf_masks[node_index]

    visit(0)
    return leaves, leaf_masks


def _table(splits: list[tuple], n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Build one feature's upper bin edges and per-bin masks of reachable leaves. NaN sorts last, into its own bin."""
    edges = sorted({split[0] for split in splits} | {np.inf})
    next_bin = {edge: i + 1 for i, edge in enumerate(edges)}
    unreachable_masks = np.zeros((len(edges) + 1, n_words), dtype=np.uint32)
    for threshold, missing_left, word_index, left_mask, right_mask in splits:
        unreachable_masks[: next_bin[threshold], word_index] |= right_mask
        unreachable_masks[next_bin[threshold] : -1, word_index] |= left_mask
        unreachable_masks[-1, word_index] |= right_mask if missing_left else left_mask
    return np.array(edges), ~unreachable_masks
