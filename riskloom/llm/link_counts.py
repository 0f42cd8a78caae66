"""Count similar pairs within tiles of ordered sets without materializing the pairs.

A tile contains a ``left`` and a ``right`` block of sets, or a single block that is compared with itself.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

TOKEN_BATCH_SIZE = 2_048


def count_in_tiles(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[tuple[int, int]]:
    """Yield, per tile, the id of each set with matches and their total ``copies``. Rows must be sorted by ``tile``."""

    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            scalar_columns = "tile", "left", "right", "set_id", "size", "copies"
            arrays = (
                (np.asarray(row.values) for row in batch[name])
                for name in ("tokens", "rests")
            )
            yield from zip(
                *(batch[name].to_pylist() for name in scalar_columns), *arrays
            )

    for _, tile_rows in groupby(iter_rows(), itemgetter(0)):
        _, *scalars, tokens, suffix_sizes = zip(*tile_rows)
        left, right, ids, sizes, copies = map(np.array, scalars)
        overlaps = _count_overlaps(tokens, suffix_sizes, left, right)
        is_unique_pair = ~right[left, None] | (ids[left, None] < ids[right])
        is_match = is_unique_pair & (
            (100 + percent) * overlaps >= percent * (sizes[left, None] + sizes[right])
        )
        counts = np.zeros_like(copies)
        counts[left] += is_match @ copies[right]
        counts[right] += copies[left] @ is_match
        yield from zip(ids[counts > 0].tolist(), counts[counts > 0].tolist())


def _count_overlaps(
    tokens: Sequence[np.ndarray],
    suffix_sizes: Sequence[np.ndarray],
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return the intersection size of each left set with each right set."""
    lengths = np.fromiter(map(len, tokens), np.int64)
    row = np.repeat(np.arange(len(tokens)), lengths)
    flat_suffix_sizes = np.concatenate(suffix_sizes)
    weights = flat_suffix_sizes.copy()
    weights[:-1] -= flat_suffix_sizes[1:] * (row[1:] == row[:-1])
    _, token_index, frequencies = np.unique(
        np.concatenate(tokens), return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    column = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[token_index]
    n_columns = is_shared.sum()
    overlaps = np.zeros((left.sum(), right.sum()))
    for start in range(0, n_columns, TOKEN_BATCH_SIZE):
        in_batch = (column >= start) & (column < start + TOKEN_BATCH_SIZE)
        matrix = np.zeros((len(tokens), min(TOKEN_BATCH_SIZE, n_columns - start)))
        matrix[row[in_batch], column[in_batch] - start] = weights[in_batch]
        overlaps += matrix[left] @ np.sign(matrix[right]).T
    return overlaps
