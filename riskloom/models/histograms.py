"""Cache training data as blocks of bin indices, and compute the histograms used for split finding.

Spark distributes the blocks across executors and aggregates their histograms. Only histograms reach the driver.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, expr

from riskloom.functions import sql
from riskloom.session import tuned

# (node ID, feature index, last bin routed left). Split i of a tree creates nodes 2i + 1 and 2i + 2.
Split = tuple[int, int, int]
# A tree's splits, and the log-odds that each node contributes if it is a leaf.
BoostingStep = tuple[Sequence[Split], np.ndarray]
# Per-row arrays: bin indices (label last), sampling flags, and current margins in log-odds.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]

# Node IDs must fit in one byte, as must a row's sampling flags for the trees in one stage.
MAX_DEPTH = 7
_TREES_PER_STAGE = 8
_ROWS_PER_CHUNK = 10_000
_CHUNKS_PER_BLOCK = 10
# Limit how often blocks are re-cached with updated margins, so the lineage to recompute a lost partition stays short.
_MAX_RENEWALS = 5
_MAX_ROWS_PER_TASK = 4_000_000
_MAX_COLLECTED_SUMS = 256
_DENSE_SHARE = 0.7
# A joint histogram over several columns is only worthwhile if it is tiny or has far fewer cells than input rows.
_MIN_ROWS_PER_CELL = 4
_FREE_CELLS = 256


class BinnedRows:
    """Binned training data for one fit. Sums are integers, so they do not depend on task count or order."""

    def __init__(
        self,
        train_df: DataFrame,
        n_rows: int,
        cuts: Sequence[np.ndarray],
        share: float,
        seeds: Sequence[int],
    ):
        """Bin and cache the rows. Each tree samples about ``share`` of them, using its own seed from ``seeds``."""
        spark = train_df.sparkSession
        # Residuals are in [-4, 4], so per-block sums are exact as doubles and global sums fit in 64 bits.
        self.scale = 2.0 ** min(
            51 - (_ROWS_PER_CHUNK * _CHUNKS_PER_BLOCK).bit_length(),
            60 - n_rows.bit_length(),
        )
        self._widths = [*(len(edges) + 1 for edges in cuts), 2]
        n_cores = spark.sparkContext.defaultParallelism
        self._tasks = n_cores * math.ceil(n_rows / (n_cores * _MAX_ROWS_PER_TASK))
        flag_exprs = (
            " | ".join(
                f"if(rand({seed}L) < {sql.number(share)}, {1 << bit}, 0)"
                for bit, seed in enumerate(stage_seeds)
            )
            for stage_seeds in batched(seeds, _TREES_PER_STAGE)
        )
        values_col = array(*train_df.columns[:-1]).alias("values")
        flagged_df = train_df.select(
            values_col, "label", array(*map(expr, flag_exprs)).alias("flags")
        )
        bin_type = np.min_scalar_type(max(self._widths))
        packed_df = flagged_df.mapInArrow(
            partial(_pack_batches, cuts, bin_type),
            "n_rows int, bins binary, flags binary",
        )
        # The sampling expressions for all trees are too large for the JVM to compile as one generated method.
        with tuned(spark, {"spark.sql.codegen.hugeMethodLimit": "8000"}):
            packed_rdd = packed_df.repartition(self._tasks).rdd
        self._blocks = packed_rdd.mapPartitions(
            partial(_unpack_blocks, bin_type)
        ).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._n_applied = 0
        self._trees_per_renewal = len(seeds) / _MAX_RENEWALS
        self._stage = None
        self._stage_start = None

    def histograms(
        self,
        steps: Sequence[BoostingStep],
        splits: Sequence[Split],
        nodes: Sequence[int],
    ) -> np.ndarray:
        """Compute histograms for ``nodes`` of the current tree, given the previous ``steps`` and its ``splits`` so far.

        Each holds row counts and residual sums times ``scale``, indexed by column and bin. The last column is the label.
        """
        stage_start = len(steps) - len(steps) % _TREES_PER_STAGE
        if stage_start != self._stage_start:
            self._begin_stage(steps[:stage_start])
        compute_histograms = partial(
            _compute_block_histograms,
            steps[stage_start:],
            not steps,
            splits,
            nodes,
            self._widths,
            self.scale,
        )
        return self._stage.map(compute_histograms).treeReduce(
            add, depth=1 if self._tasks <= _MAX_COLLECTED_SUMS else 2
        )

    def close(self) -> None:
        self._drop_stage()
        self._blocks.unpersist()

    def _begin_stage(self, steps: Sequence[BoostingStep]) -> None:
        """Cache only the data needed by the trees in the next stage."""
        self._drop_stage()
        updated_blocks = self._blocks.map(
            partial(_apply_steps, steps[self._n_applied :])
        )
        if len(steps) - self._n_applied >= self._trees_per_renewal:
            updated_blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER).count()
            self._blocks.unpersist()
            self._blocks, self._n_applied = updated_blocks, len(steps)
        self._stage = updated_blocks.map(
            partial(_select_stage_flags, len(steps) // _TREES_PER_STAGE)
        )
        self._stage.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._stage_start = len(steps)

    def _drop_stage(self) -> None:
        if self._stage is not None:
            self._stage.unpersist()


def _pack_batches(
    cuts: Sequence[np.ndarray], bin_type: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(offset, _ROWS_PER_CHUNK)
        for batch in batches
        for offset in range(0, len(batch), _ROWS_PER_CHUNK)
    )
    for chunk in chunks:
        values, flags = (
            chunk[name].flatten().to_numpy().reshape(len(chunk), -1).T
            for name in ("values", "flags")
        )
        if np.isnan(values).any():
            raise ValueError("A feature's values are too large to be scaled")
        bins = np.array(
            [*map(np.searchsorted, cuts, values), chunk["label"].to_numpy()],
            dtype=bin_type,
        )
        yield pa.record_batch(
            {
                "n_rows": pa.array([len(chunk)], pa.int32()),
                "bins": [bins.tobytes()],
                "flags": [flags.astype(np.uint8).tobytes()],
            }
        )


def _unpack_blocks(bin_type: np.dtype, packed: Iterable[Row]) -> Iterator[Block]:
    for chunks in batched(packed, _CHUNKS_PER_BLOCK):
        bins = [
            np.frombuffer(chunk.bins, bin_type).reshape(-1, chunk.n_rows)
            for chunk in chunks
        ]
        flags = [
            np.frombuffer(chunk.flags, np.uint8).reshape(-1, chunk.n_rows)
            for chunk in chunks
        ]
        yield np.hstack(bins), np.hstack(flags), np.zeros(
            sum(chunk.n_rows for chunk in chunks)
        )


def _apply_steps(steps: Sequence[BoostingStep], block: Block) -> Block:
    bins, flags, margins = block
    return bins, flags, _update_margins(margins.copy(), bins, steps)


def _select_stage_flags(stage: int, block: Block) -> Block:
    bins, flags, margins = block
    return bins, flags[stage], margins


def _update_margins(
    margins: np.ndarray, bins: np.ndarray, steps: Sequence[BoostingStep]
) -> np.ndarray:
    for splits, leaf_values in steps:
        margins += leaf_values.take(_route_to_nodes(bins, splits))
    return margins


def _route_to_nodes(bins: np.ndarray, splits: Sequence[Split]) -> np.ndarray:
    """Return each row's leaf node ID. Vectorized arithmetic on byte columns is faster than filtering rows per node.

    Splits are processed bottom-up, each selecting between a row's leaf in its left subtree and in its right.
    """
    subtree_leaf_ids: dict[int, np.ndarray] = {}
    for split_index, (node, feature, last_bin) in reversed(list(enumerate(splits))):
        left = 2 * split_index + 1
        right = 2 * split_index + 2
        leaf_ids = (bins[feature] > last_bin).view(np.uint8)
        if left in subtree_leaf_ids or right in subtree_leaf_ids:
            leaf_ids *= subtree_leaf_ids.pop(right, right) - subtree_leaf_ids.get(
                left, left
            )
        leaf_ids += subtree_leaf_ids.pop(left, left)
        subtree_leaf_ids[node] = leaf_ids
    return subtree_leaf_ids[0] if splits else np.zeros(bins.shape[1], np.uint8)


def _compute_block_histograms(
    recent: Sequence[BoostingStep],
    first_tree: bool,
    splits: Sequence[Split],
    nodes: Sequence[int],
    widths: Sequence[int],
    scale: float,
    block: Block,
) -> np.ndarray:
    bins, flags, margins = block
    leaf_ids = _route_to_nodes(bins, splits)
    node_slots = np.zeros_like(leaf_ids)
    for slot, node in enumerate(nodes, start=1):
        node_slots += (leaf_ids == node).view(np.uint8) * slot
    row_mask = (node_slots > 0) & (flags & 1 << len(recent) > 0)
    # When most rows are selected, zero-weighting the rest is cheaper than filtering them out.
    if np.count_nonzero(row_mask) < _DENSE_SHARE * len(row_mask):
        row_indices = np.flatnonzero(row_mask)
        bins = bins.take(row_indices, axis=1)
        node_slots = node_slots.take(row_indices)
        margins = margins.take(row_indices)
        row_mask = True
    signs = 2.0 * bins[-1] - 1
    with np.errstate(over="ignore"):
        residuals = (
            signs
            if first_tree
            else 4
            * signs
            / (1 + np.exp(signs * _update_margins(margins.copy(), bins, recent)))
        )
    # Pack each row's count and residual into a complex number to accumulate both in one pass.
    row_stats = np.empty(len(signs), complex)
    row_stats.real, row_stats.imag = row_mask, np.rint(residuals * scale) * row_mask
    histograms = _sum_by_bin(
        row_stats, node_slots - (node_slots > 0), len(nodes), bins, widths
    )
    return np.stack([histograms.real, histograms.imag], axis=1).astype(np.int64)


def _sum_by_bin(
    row_stats: np.ndarray,
    node_slots: np.ndarray,
    n_nodes: int,
    bins: np.ndarray,
    widths: Sequence[int],
) -> np.ndarray:
    """Sum ``row_stats`` by node slot, column and bin, building one joint histogram per column group in a single pass."""
    histograms = np.zeros((n_nodes, len(bins), max(widths)), complex)
    for group in _group_columns(
        widths, max(_FREE_CELLS, len(row_stats) // (_MIN_ROWS_PER_CELL * n_nodes))
    ):
        joint_hist = np.zeros(
            n_nodes * math.prod(widths[column] for column in group), complex
        )
        flat_index = node_slots.astype(np.min_scalar_type(joint_hist.size))
        for column in group:
            flat_index *= widths[column]
            flat_index += bins[column]
        np.add.at(joint_hist, flat_index.astype(np.intp), row_stats)
        for column in group:
            joint_hist = joint_hist.reshape(n_nodes, widths[column], -1)
            histograms[:, column, : widths[column]] = joint_hist.sum(axis=2)
            joint_hist = joint_hist.sum(axis=1)
    return histograms


def _group_columns(widths: Sequence[int], max_cells: int) -> list[list[int]]:
    """Group columns by first-fit decreasing. Only single-column groups may exceed ``max_cells`` bin combinations."""
    groups: list[list[int]] = []
    cell_counts: list[int] = []
    for column in sorted(range(len(widths)), key=widths.__getitem__, reverse=True):
        for group_index, n_cells in enumerate(cell_counts):
            if n_cells * widths[column] <= max_cells:
                groups[group_index].append(column)
                cell_counts[group_index] *= widths[column]
                break
        else:
            groups.append([column])
            cell_counts.append(widths[column])
    return groups
