"""Wasserstein distance: the area between a period's CDF and the baseline CDF, in the column's units.

The usual approach merges the baseline into every period, replicating it once per period.
Here the period and baseline counts are shuffled together once, partitioned by column and slice.
A period's CDF is constant between consecutive values, so the area over each step can be computed
from the integral of the baseline CDF at both endpoints and at the point where the two CDFs cross.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast

from riskloom.functions import sql
from riskloom.operators.columns import unpivot_columns, restore_column_names
from riskloom.operators.ordered import SLICE, slice_counts

# Cell width as a fraction of (baseline standard deviation + distance from the mean). Replacing values with their
# cell mean changes the area by less than 0.81% of a standard deviation plus 0.21% of the area.
CELL_WIDTH = 0.004
# Bounds memory usage: the intermediate arrays take a few hundred bytes per count row.
MAX_COUNTS_PER_CHUNK = 50_000
_SLICE_AREAS_UDF_NAME = "riskloom_slice_areas"


def _compute_slice_areas(slices: pa.Array) -> pa.Array:
    """Process an Arrow batch in chunks of at most one slice plus ``MAX_COUNTS_PER_CHUNK`` count rows."""
    chunk_ids = (
        np.cumsum(slices.value_lengths().to_numpy(), dtype=np.int64)
        // MAX_COUNTS_PER_CHUNK
    )
    bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(slices)]
    return pa.concat_arrays(
        [_compute_chunk_areas(slices[start:end]) for start, end in pairwise(bounds)]
    )


def _compute_chunk_areas(slices: pa.Array) -> pa.Array:
    """Compute each period's count and area for all slices in a chunk. Baseline rows have a null day.

    When a group spans multiple slices, each slice has a boundary row for the baseline and for every period. That row
    has a null value and holds the cumulative count before the slice, the ``total`` count and the next slice's start.
    """
    dates, *numeric_columns = slices.flatten().flatten()
    day, value, n, total, high = (
        column.cast(pa.float64()).to_numpy(zero_copy_only=False)
        for column in (dates.cast(pa.int32()), *numeric_columns)
    )
    slice_ids = np.repeat(np.arange(len(slices)), slices.value_lengths())

    def reduce_by_slice(
        ufunc: np.ufunc, values: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        result = np.full(len(slices), np.nan)
        ufunc.at(result, slice_ids[rows], values[rows])
        return np.nan_to_num(result)

    low = reduce_by_slice(np.fmin, value)
    high = reduce_by_slice(np.fmax, np.fmax(value, high))
    value = np.where(np.isnan(value), low[slice_ids], value)
    order = np.lexsort((value, day, slice_ids))
    period_idx = order[~np.isnan(day[order])]
    baseline_idx = order[np.isnan(day[order])]
    period_offsets = np.flatnonzero(
        (np.diff(slice_ids[period_idx], prepend=-1) != 0)
        | (np.diff(day[period_idx], prepend=0) != 0)
    )
    period_slices = slice_ids[period_idx][period_offsets]
    # A slice without boundary rows contains its entire group, so its own counts are the totals.
    period_totals = np.fmax(
        np.add.reduceat(n[period_idx], period_offsets),
        np.fmax.reduceat(total[period_idx], period_offsets),
    )
    baseline_totals = np.fmax(
        np.bincount(slice_ids[baseline_idx], n[baseline_idx], len(slices)),
        reduce_by_slice(np.fmax, total, baseline_idx),
    )

    # Prepend a zero-weight knot at the slice's minimum value to each slice's baseline.
    baseline_offsets = np.searchsorted(slice_ids[baseline_idx], np.arange(len(slices)))
    knot_slices = np.insert(
        slice_ids[baseline_idx], baseline_offsets, np.arange(len(slices))
    )
    baseline_cdf = (
        _running(np.insert(n[baseline_idx], baseline_offsets, 0), knot_slices)
        / np.maximum(baseline_totals, 1)[knot_slices]
    )
    period_ids, *steps = _build_cdf_steps(
        value[period_idx],
        n[period_idx],
        period_offsets,
        period_totals,
        low[period_slices],
        high[period_slices],
    )
    step_areas = _compute_step_areas(
        period_slices[period_ids],
        *steps,
        knot_slices,
        np.insert(value[baseline_idx], baseline_offsets, low),
        baseline_cdf,
    )
    areas = np.bincount(period_ids, step_areas, len(period_offsets)).astype(np.float64)
    columns = {
        "day": pa.array(day[period_idx][period_offsets].astype(np.int32)),
        "n": pa.array(period_totals.astype(np.int64)),
        "area": pa.array(
            areas,
            mask=(period_totals == 0)
            | (baseline_totals[period_slices] == 0)
            | np.isnan(areas),
        ),
    }
    list_offsets = np.searchsorted(period_slices, np.arange(len(slices) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays(columns.values(), columns)
    )


def _running(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return cumulative sums per group, so outliers in one group do not reduce precision in another."""
    return pd.Series(values).groupby(groups).cumsum().to_numpy()


def _build_cdf_steps(
    values: np.ndarray,
    n: np.ndarray,
    offsets: np.ndarray,
    totals: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the period index, start, end and level of every CDF step. Each period's first step has level 0."""
    period_ids = np.repeat(
        np.arange(len(offsets)), np.diff(offsets, append=len(values)) + 1
    )
    starts = np.insert(values, offsets, low)
    ends = np.where(
        np.diff(period_ids, append=-1) == 0, np.roll(starts, -1), high[period_ids]
    )
    return (
        period_ids,
        starts,
        ends,
        _running(np.insert(n, offsets, 0), period_ids)
        / np.maximum(totals, 1)[period_ids],
    )


def _compute_step_areas(
    step_slices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    levels: np.ndarray,
    knot_slices: np.ndarray,
    knots: np.ndarray,
    baseline_cdf: np.ndarray,
) -> np.ndarray:
    """Compute the area between each step and its slice's baseline CDF, given as ``baseline_cdf`` at ``knots``."""
    same_slice = np.diff(knot_slices, prepend=-1) == 0
    integrals = _running(
        np.where(same_slice, np.roll(baseline_cdf, 1) * np.diff(knots, prepend=0), 0),
        knot_slices,
    )
    # Complex numbers sort by real part first, so they act as composite keys and one search covers all slices.
    knot_keys = knot_slices + 1j * knots
    cdf_keys = knot_slices + 1j * baseline_cdf
    crossing_idx = np.searchsorted(cdf_keys, step_slices + 1j * levels)
    crossings = np.where(
        np.append(knot_slices, -1)[crossing_idx] == step_slices,
        np.append(knots, np.inf)[crossing_idx],
        np.inf,
    )
    points = starts, np.clip(crossings, starts, ends), ends
    start, crossing, end = (
        (point, np.searchsorted(knot_keys, step_slices + 1j * point, "right") - 1)
        for point in points
    )

    def integrate_difference(
        left: np.ndarray, first: np.ndarray, right: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Integrate the baseline CDF minus the step level. End intervals are computed separately, as outliers fall there."""
        left_diff = baseline_cdf[first] - levels
        right_diff = baseline_cdf[last] - levels
        second = np.minimum(first + 1, last)
        inner_area = (
            integrals[last] - integrals[second] - levels * (knots[last] - knots[second])
        )
        total_area = (
            left_diff * (knots[second] - left)
            + inner_area
            + right_diff * (right - knots[last])
        )
        return np.where(first == last, left_diff * (right - left), total_area)

    return np.abs(integrate_difference(*start, *crossing)) + np.abs(
        integrate_difference(*crossing, *end)
    )


def wasserstein_sql(spark: SparkSession, relation: str, by: Sequence[str]) -> str:
    """Build the SQL for ``wasserstein`` over a relation of sliced counts ``n`` by ``day`` and ``value``.

    Also registers the Arrow UDF used by the query, which receives each slice as one array of bounded length.
    """
    spark.udf.register(
        _SLICE_AREAS_UDF_NAME,
        arrow_udf(
            _compute_slice_areas, "array<struct<day int, n bigint, area double>>"
        ),
    )
    keys = sql.listed(by)
    partition_clause = sql.partition_by(by)
    # A period needs a boundary row even in slices where it has no values. Filter with HAVING: a plain slice filter
    # would be pushed down into the slice lookup, duplicating generated code at each level until it is too large to JIT.
    boundary_rows_sql = f"""
        SELECT {keys}, opened, day, NULL, if(opened > {SLICE}, upto, upto - n), total,
               if(opened = {SLICE}, next_low, NULL)
        FROM (
            SELECT *, sum(n) OVER own AS upto, sum(n) OVER ({partition_clause}, day) AS total,
                   coalesce(lag({SLICE}) OVER own + 1, min({SLICE}) OVER ({partition_clause})) AS first_slice,
                   nvl2(lead({SLICE}) OVER own, {SLICE}, max({SLICE}) OVER ({partition_clause})) AS last_slice,
                   min(low) OVER ({partition_clause} ORDER BY {SLICE} DESC
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS next_low
            FROM (SELECT {keys}, day, {SLICE}, sum(n) AS n, min(value) AS low
                  FROM {relation} GROUP BY ALL HAVING max({SLICE}) > 0)
            WINDOW own AS ({partition_clause}, day ORDER BY {SLICE}))
        LATERAL VIEW explode(sequence(first_slice, last_slice)) AS opened"""
    # Group by a hash first: Spark sorts rows for collect_list and can compare only the first key without fetching a row.
    return f"""
        SELECT date_from_unix_date(day) AS day, {keys}, sum(area) AS wasserstein, max(n) AS count_used
        FROM (SELECT {keys}, {_SLICE_AREAS_UDF_NAME}(collect_list(struct(day, value, n, total, high))) AS areas
              FROM (SELECT {keys}, {SLICE}, day, value, n, NULL AS total, NULL AS high FROM {relation}
                    UNION ALL {boundary_rows_sql})
              GROUP BY xxhash64({SLICE}, {keys}), {SLICE}, {keys})
        LATERAL VIEW OUTER inline(areas) periods
        GROUP BY ALL HAVING day IS NOT NULL"""


def union_with_baseline(
    df: DataFrame,
    baseline_df: DataFrame,
    values: Mapping[str, str],
    segment_keys: Sequence[str] = (),
) -> DataFrame:
    """Unpivot and union the period and baseline values. Periods are keyed by ``day``; baseline rows have a null day."""
    periods_df = unpivot_columns(
        df.where("day IS NOT NULL"), values, ["day", *segment_keys]
    )
    return periods_df.unionByName(
        unpivot_columns(baseline_df, values, segment_keys), allowMissingColumns=True
    )


def _compute_distances(
    counts_df: DataFrame, column_names: Sequence[str], segment_keys: Sequence[str] = ()
) -> DataFrame:
    spark = counts_df.sparkSession
    by = [*segment_keys, "column_no"]
    distances_df = spark.sql(
        wasserstein_sql(spark, "{counts}", by),
        counts=slice_counts(counts_df, by, "value"),
    )
    return restore_column_names(distances_df, column_names)


def wasserstein(
    df: DataFrame,
    baseline_df: DataFrame,
    values: Mapping[str, str],
    segment_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the exact first Wasserstein distance (Vallender 1974) for each ``day`` and column.

    If ``segment_keys`` is given, each segment of a period is compared with the same segment of the baseline.
    """
    combined_df = union_with_baseline(df, baseline_df, values, segment_keys)
    # Null values get a count of 0, which keeps their period in the result without affecting the distance.
    counts_df = combined_df.groupBy(*sql.quote_identifiers(combined_df.columns)).agg(
        *sql.named_columns(n="count(value)")
    )
    return _compute_distances(counts_df, list(values), segment_keys)


def _aggregate_by_cell(
    long_df: DataFrame, scales_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the count and mean per cell. ``scales_df`` has one row per column, so it is safe to broadcast."""
    z_score = "(value - center) / spread"
    cell = sql.named_columns(
        cell=f"floor(signum({z_score}) * log1p(abs({z_score})) / {CELL_WIDTH}D)"
    )
    grouped = long_df.join(broadcast(scales_df), "column_no", "left").groupBy(
        *by, "column_no", *cell
    )
    return grouped.agg(*sql.named_columns(value="avg(value)", n="count(value)")).drop(
        "cell"
    )


def summarize_baseline(baseline_df: DataFrame, values: Mapping[str, str]) -> DataFrame:
    """Summarize the baseline as weighted points, dense near the mean and sparse in the tails.

    None of n values can be more than sqrt(n) standard deviations from the mean, so even 10^15 rows
    produce fewer than 9,000 points per column.
    """
    long_df = unpivot_columns(baseline_df, values).where("value IS NOT NULL")
    spread = "if(stddev_pop(value) > 0 AND stddev_pop(value) < double('inf'), stddev_pop(value), 1)"
    scales_df = long_df.groupBy("column_no").agg(
        *sql.named_columns(center="avg(value)", spread=spread)
    )
    return restore_column_names(
        _aggregate_by_cell(long_df, scales_df, ["center", "spread"]), values
    )


def approximate_wasserstein(
    df: DataFrame, summary_df: DataFrame, values: Mapping[str, str]
) -> DataFrame:
    """Estimate ``wasserstein`` against a baseline summary, shuffling cells instead of distinct values."""
    column_no_expr = f"int(array_position(array({', '.join(map(sql.text, values))}), column_name)) - 1 AS column_no"
    points_df = summary_df.selectExpr("*", column_no_expr).where("column_no >= 0")
    scales_df = points_df.select("column_no", "center", "spread").distinct()
    cells_df = _aggregate_by_cell(
        unpivot_columns(df.where("day IS NOT NULL"), values, ["day"]),
        scales_df,
        ["day"],
    )
    counts_df = cells_df.unionByName(
        points_df.select("column_no", "value", "n"), allowMissingColumns=True
    )
    return _compute_distances(counts_df, list(values))
