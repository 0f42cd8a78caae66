"""Deterministic sampling and exact-size train/test splits."""

import math
from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from riskloom.functions import sql
from riskloom.operators.skew import get_shuffle_partitions
from riskloom.session import materialize

COPIES_PER_TASK = 100_000
DRAW_BITS = 63
BITS_PER_PASS = 11


def filter_labelled(rows: DataFrame, label: str) -> DataFrame:
    """Return the rows usable for training: those whose label is 0 or 1."""
    return rows.filter(f"{sql.quote_identifier(label)} IN (0, 1)")


def snapshot(
    rows: DataFrame, share: float = 0.3, seed: int = 42, without: Sequence[str] = ()
) -> DataFrame:
    """Sample rows with probability ``share`` and drop the ``without`` columns. Depends only on the data and seed."""
    return (
        with_sampling_hash(rows, seed)
        .filter(f"_draw / pow(2, {DRAW_BITS}) < {sql.number(share)}")
        .drop("_draw", *without)
    )


def stratified_split(
    rows: DataFrame, label: str, test_share: float = 0.3, seed: int = 42
) -> DataFrame:
    """Return the labelled rows with a ``data_split`` column, assigning exactly ``test_share`` of each class to ``test``.

    The result depends only on the data and the seed, not on row order or file layout.
    """
    if not 0 <= test_share <= 1:
        raise ValueError("test_share must lie within 0 to 1")
    hashed_df = materialize(with_sampling_hash(filter_labelled(rows, label), seed))
    cutoffs = _find_test_cutoffs(hashed_df, label, Fraction(str(test_share)))
    is_test = " OR ".join(
        f"{sql.quote_identifier(label)} = {label_value} AND _draw <= {cutoff}L"
        for label_value, cutoff in cutoffs.items()
    )
    split_expr = f"if({is_test or 'false'}, 'test', 'train') AS data_split"
    return hashed_df.selectExpr(*sql.quote_identifiers(rows.columns), split_expr)


def with_sampling_hash(rows: DataFrame, seed: int) -> DataFrame:
    """Add a ``_draw`` hash computed from the seed, the row's values and its index among its duplicates.

    Duplicates are collapsed to counts before the shuffle and expanded after it, with large groups spread across tasks.
    """
    columns = sql.quote_identifiers(rows.columns)
    counts_df = rows.groupBy(*columns).agg(*sql.named_columns(_copies="count(*)"))
    small_groups_df = counts_df.filter(f"_copies <= {COPIES_PER_TASK}").selectExpr(
        "*", "1L AS _first"
    )
    large_groups_df = counts_df.filter(f"_copies > {COPIES_PER_TASK}").selectExpr(
        "*", f"explode(sequence(1L, _copies, {COPIES_PER_TASK})) AS _first"
    )
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    expanded_df = small_groups_df.union(
        large_groups_df.repartition(num_partitions, "_first", *columns)
    ).selectExpr(
        *columns,
        f"explode(sequence(_first, least(_copies, _first + {COPIES_PER_TASK - 1}))) AS _copy",
    )
    # xxhash64 ignores nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(
        [f"{seed}L", "_copy", *columns, *(f"{column} IS NULL" for column in columns)]
    )
    return expanded_df.selectExpr(
        *columns, f"shiftrightunsigned(xxhash64({hash_inputs}), 1) AS _draw"
    )


def _find_test_cutoffs(
    hashed_df: DataFrame, label: str, share: Fraction
) -> dict[int, int]:
    """Find each class's inclusive ``_draw`` cutoff that selects exactly the required number of test rows.

    Uses radix selection to avoid sorting the data. Each pass builds a histogram of the next hash bits
    within the range known to contain the cutoff, so it collects at most 2,048 counts per class.
    """
    cutoffs: dict[int, int] = {}
    remaining: dict[int, int] = {}
    prefixes = {0: 0, 1: 0}
    shift = DRAW_BITS
    while prefixes:
        in_range = " OR ".join(
            f"{sql.quote_identifier(label)} = {label_value} AND shiftright(_draw, {shift}) = {prefix}L"
            for label_value, prefix in prefixes.items()
        )
        shift = max(0, shift - BITS_PER_PASS)
        keys = sql.named_columns(
            value=f"int({sql.quote_identifier(label)})",
            prefix=f"shiftright(_draw, {shift})",
        )
        histograms = defaultdict(list)
        for label_value, prefix, n in sorted(
            hashed_df.filter(in_range).groupBy(*keys).count().collect()
        ):
            histograms[label_value].append((prefix, n))
        prefixes = {}
        for label_value, histogram in histograms.items():
            remaining.setdefault(
                label_value,
                math.floor(share * sum(n for _, n in histogram) + Fraction(1, 2)),
            )
            for prefix, n in histogram:
                if n > remaining[label_value]:
                    if remaining[label_value] and shift:
                        prefixes[label_value] = prefix
                    break
                remaining[label_value] -= n
                cutoffs[label_value] = ((prefix + 1) << shift) - 1
    return cutoffs
