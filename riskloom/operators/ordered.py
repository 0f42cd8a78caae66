"""Exact running totals over groups of any size.

ROC curves, deciles and distribution distances all process a group's values in sorted order. A window
over a whole group would run in a single task. Instead, rows are first aggregated to counts by value,
which collapses ties, and the counts of large groups are range-partitioned into slices. The window then
runs within each slice, offset by the total of the preceding slices.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from riskloom.functions import sql
from riskloom.operators.skew import get_rows_per_task
from riskloom.session import materialize

SLICE = "_slice"
SAMPLED_PER_SLICE = 50


def _group_hash(group_cols: Sequence[str]) -> str:
    return f"xxhash64({sql.listed(group_cols) or 0})"


class SliceBoundaries(NamedTuple):
    """The ascending boundaries (``_cuts``) of each large ``_group``; ``most`` is the maximum number per group.

    ``table`` is materialized, so Spark broadcasts it if it is small and otherwise splits skewed groups in the join.
    """

    table: DataFrame
    most: int


def is_sampled(counts: DataFrame) -> str:
    """Build a hash-based SQL predicate that samples about ``SAMPLED_PER_SLICE`` rows per task-sized slice."""
    return f"pmod(xxhash64({sql.listed(counts.columns)}), {get_rows_per_task(counts.sparkSession)}) < {SAMPLED_PER_SLICE}"


def sample_counts(counts: DataFrame) -> DataFrame:
    return counts.filter(is_sampled(counts))


def compute_slice_boundaries(
    sample_df: DataFrame, group_cols: Sequence[str], value: str
) -> SliceBoundaries | None:
    """Return the quantiles that split each large group into task-sized slices, or None if no group is large."""
    stride = min(get_rows_per_task(sample_df.sparkSession), SAMPLED_PER_SLICE)
    sorted_values = f"sort_array(collect_list({sql.quote_identifier(value)}))"
    agg_cols = sql.named_columns(
        _cuts=f"array_distinct(filter({sorted_values}, (cut, place) -> place > 0 AND place % {stride} = 0))"
    )
    cuts = (
        sample_df.groupBy(*sql.named_columns(_group=_group_hash(group_cols)))
        .agg(*agg_cols)
        .filter("size(_cuts) > 0")
    )
    max_cuts = cuts.selectExpr("max(size(_cuts))").first()[0]
    return max_cuts and SliceBoundaries(materialize(cuts), max_cuts)


def assign_slices_sql(
    counts: str, cuts: str, group_cols: Sequence[str], value: str, max_cuts: int
) -> str:
    """Build a query that adds a slice ID: 0 for groups without boundaries, otherwise from 1 in value order.

    The four-way search is unrolled so that it stays in generated code and does not copy the boundary array.
    """
    query = f"SELECT counts.*, _cuts, 0 AS _below FROM {counts} counts LEFT JOIN {cuts} ON _group = {_group_hash(group_cols)}"
    for level in reversed(range(math.ceil(max_cuts.bit_length() / 2))):
        comparisons = (
            f"get(_cuts, _below + {quartile * 4**level - 1}) <= {sql.quote_identifier(value)}"
            for quartile in (1, 2, 3)
        )
        query = f"SELECT * EXCEPT (_below), _below + {4**level} * {sql.count_true(comparisons)} AS _below FROM ({query})"
    return f"SELECT * EXCEPT (_cuts, _below), nvl2(_cuts, _below + 1, 0) AS {SLICE} FROM ({query})"


def slice_counts(counts: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """Materialize the counts and add a slice ID to each row."""
    materialized_df = materialize(counts)
    return assign_slices(
        materialized_df,
        compute_slice_boundaries(sample_counts(materialized_df), group_cols, value),
        group_cols,
        value,
    )


def assign_slices(
    counts: DataFrame,
    cuts: SliceBoundaries | None,
    group_cols: Sequence[str],
    value: str,
) -> DataFrame:
    """Add a slice ID to each row using precomputed boundaries."""
    if cuts is None:
        return counts.withColumn(SLICE, lit(0))
    query = assign_slices_sql("{counts}", "{cuts}", group_cols, value, cuts.most)
    return counts.sparkSession.sql(query, counts=counts, cuts=cuts.table).withMetadata(
        SLICE, {"cut": True}
    )


def running_totals(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    weight_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add the inclusive cumulative sum ``<weight>_running`` and the group total ``<weight>_total``.

    ``sliced_df`` must come from ``slice_counts`` and have one row per group and non-null value.
    """
    direction = "DESC" if descending else "ASC"
    slice_window = f"{sql.partition_by([SLICE, *group_cols])} ORDER BY {sql.quote_identifier(value)} {direction} NULLS FIRST"
    unbounded_window = (
        f"{slice_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    columns = sql.quote_identifiers(name for name in sliced_df.columns if name != SLICE)
    running_exprs = [
        f"sum({w}) OVER ({slice_window} ROWS UNBOUNDED PRECEDING) AS {w}_running"
        for w in weight_cols
    ]
    if not sliced_df.schema[SLICE].metadata.get("cut"):
        return sliced_df.selectExpr(
            *columns,
            *running_exprs,
            *(f"sum({w}) OVER ({unbounded_window}) AS {w}_total" for w in weight_cols),
        )

    # Prepend an offset row to each slice of a large group. It has a null value and holds the sum of preceding slices.
    group_window = sql.partition_by(group_cols)
    preceding_window = f"{group_window} ORDER BY {SLICE} {direction} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets_df = (
        sliced_df.groupBy(*sql.quote_identifiers(group_cols), SLICE)
        .agg(*sql.named_columns(**{w: f"sum({w})" for w in weight_cols}))
        .selectExpr(
            *sql.quote_identifiers([*group_cols, SLICE]),
            f"count(*) OVER ({group_window}) AS _slices",
            *(f"sum({w}) OVER ({group_window}) AS {w}_total" for w in weight_cols),
            *(f"sum({w}) OVER ({preceding_window}) AS {w}" for w in weight_cols),
        )
        .filter("_slices > 1")
    )
    total_exprs = (
        f"coalesce(max({w}_total) OVER ({unbounded_window}), sum({w}) OVER ({unbounded_window})) AS {w}_total"
        for w in weight_cols
    )
    with_offsets_df = sliced_df.unionByName(offsets_df, allowMissingColumns=True)
    return with_offsets_df.selectExpr(*columns, *running_exprs, *total_exprs).filter(
        f"{sql.quote_identifier(value)} IS NOT NULL"
    )
