"""Histogram bins for drift metrics, fitted on a baseline.

A column with at most ten distinct values gets one bin per value plus a catch-all bin. This matters for
zero-inflated counts, whose deciles would all coincide. Other columns are split at their distinct
deciles into right-closed intervals, with the first and last unbounded.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from riskloom.functions import sql
from riskloom.operators.columns import (
    aggregate_columns,
    unpivot_columns,
    restore_column_names,
)
from riskloom.operators.ordered import slice_counts, running_totals
from riskloom.session import create_local_df

MAX_DISTINCT_VALUES = 10
MAX_BINS = MAX_DISTINCT_VALUES + 1
PROFILE_SCHEMA = "column_name string, bin_no int, bin_kind string, upper_edge double, n bigint, share double"
_EDGES = [f"edge_{position}" for position in range(MAX_BINS - 1)]
_BIN_CASE_BRANCHES = (
    f"WHEN value <= {edge} THEN if(is_range OR value = {edge}, {n}, rest)"
    for n, edge in enumerate(_EDGES)
)
_BIN_INDEX_EXPR = (
    f"CASE WHEN value IS NULL THEN -1 {' '.join(_BIN_CASE_BRANCHES)} ELSE rest END"
)


@dataclass(frozen=True)
class ColumnBins:
    """Bins for one column. ``counts`` holds the baseline counts; its last entry is the catch-all bin."""

    kind: str = "value"
    edges: tuple[float, ...] = ()
    counts: tuple[int, ...] = (0,)

    def histogram_sql(self) -> str:
        padded = (*self.counts, *[0] * MAX_BINS)[:MAX_BINS]
        return f"array({', '.join(f'{n}L' for n in padded)})"


@dataclass(frozen=True)
class BaselineProfile:
    """Bins for all monitored columns, at most eleven per column regardless of baseline size."""

    columns: Mapping[str, ColumnBins]

    @classmethod
    def fit(
        cls, baseline_df: DataFrame, value_exprs: Mapping[str, str]
    ) -> "BaselineProfile":
        """Fit exact bins in one scan. ``value_exprs`` maps each column to a SQL expression for its valid values."""
        valid_df = unpivot_columns(baseline_df, value_exprs).filter("value IS NOT NULL")
        counts_df = valid_df.groupBy("column_no", "value").agg(
            *sql.named_columns(n="count(*)", distinct_values="1L")
        )
        sliced_df = slice_counts(counts_df, ["column_no"], "value")
        reaches_decile = (
            "least(9, 10 * n_running div n_total) > 10 * (n_running - n) div n_total"
        )
        is_edge = f"distinct_values_total <= {MAX_DISTINCT_VALUES} OR {reaches_decile}"
        totals_df = running_totals(
            sliced_df, ["column_no"], "value", ["n", "distinct_values"]
        )
        bins_by_column = {}
        for name, edges in _collect_by_column(
            restore_column_names(totals_df.filter(is_edge), value_exprs), "value"
        ).items():
            cumulative_counts = [
                0,
                *(edge.n_running for edge in edges),
                edges[0].n_total,
            ]
            bins_by_column[name] = ColumnBins(
                (
                    "value"
                    if edges[0].distinct_values_total <= MAX_DISTINCT_VALUES
                    else "range"
                ),
                tuple(edge.value for edge in edges),
                tuple(
                    current - previous
                    for previous, current in pairwise(cumulative_counts)
                ),
            )
        return cls(bins_by_column)

    @classmethod
    def from_frame(cls, profile_df: DataFrame) -> "BaselineProfile":
        bins_by_column = {}
        for name, bins in _collect_by_column(profile_df, "bin_no").items():
            edges = tuple(row.upper_edge for row in bins[:-1])
            bins_by_column[name] = ColumnBins(
                bins[0].bin_kind, edges, tuple(row.n for row in bins)
            )
        return cls(bins_by_column)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        records = (
            {
                "column_name": name,
                "bin_no": bin_no,
                "bin_kind": bins.kind,
                "upper_edge": edge,
                "n": n,
                "share": n / sum(bins.counts),
            }
            for name, bins in self.columns.items()
            for bin_no, (edge, n) in enumerate(
                zip((*bins.edges, None), bins.counts), start=1
            )
        )
        return create_local_df(spark, records, PROFILE_SCHEMA).coalesce(1)

    def bins(self, name: str) -> ColumnBins:
        return self.columns.get(name, ColumnBins())

    def histograms(
        self,
        df: DataFrame,
        value_exprs: Mapping[str, str],
        group_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Compute ``bins`` per group and column: an array of counts, zero-padded to a fixed length."""
        count_exprs = ", ".join(
            f"sum(if(bin = {i}, count, 0))" for i in range(MAX_BINS)
        )
        group_keys = [*sql.quote_identifiers(group_cols), "column_no"]
        bin_counts_df = (
            self.with_bins(
                unpivot_columns(df, value_exprs, group_cols), list(value_exprs)
            )
            .groupBy(*group_keys, "bin")
            .count()
        )
        return restore_column_names(
            bin_counts_df.groupBy(*group_keys).agg(
                *sql.named_columns(bins=f"array({count_exprs})")
            ),
            value_exprs,
        )

    def with_bins(self, long_df: DataFrame, names: Sequence[str]) -> DataFrame:
        """Add the zero-based ``bin`` index of each ``value``, or -1 for null. ``column_no`` indexes into ``names``."""
        # Broadcast join the edges, one row per column. As literals they make the generated code too large for the JIT.
        edges_df = broadcast(self._edges(long_df.sparkSession, names))
        return long_df.join(edges_df, "column_no").selectExpr(
            *sql.quote_identifiers(long_df.columns), f"{_BIN_INDEX_EXPR} AS bin"
        )

    def _edges(self, spark: SparkSession, names: Sequence[str]) -> DataFrame:
        records = (
            dict(
                zip(_EDGES, bins.edges),
                column_no=column_no,
                is_range=bins.kind == "range",
                rest=len(bins.edges),
            )
            for column_no, bins in enumerate(map(self.bins, names))
        )
        edge_fields = ", ".join(f"{edge} double" for edge in _EDGES)
        return create_local_df(
            spark, records, f"column_no int, is_range boolean, rest int, {edge_fields}"
        )

    def own_histogram(self, names: Sequence[str]) -> str:
        """Return SQL that looks up the baseline ``bins`` array by ``column_name``."""
        entries = (
            f"{sql.text(name)}, {self.bins(name).histogram_sql()}" for name in names
        )
        return f"map({', '.join(entries)})[column_name]"


def _collect_by_column(bins_df: DataFrame, order_col: str) -> dict[str, list]:
    """Collect sorted rows grouped by ``column_name``. Expects at most ``MAX_BINS`` rows per column."""
    rows_by_column: dict[str, list] = {}
    for row in sorted(
        bins_df.collect(), key=lambda row: (row.column_name, row[order_col])
    ):
        rows_by_column.setdefault(row.column_name, []).append(row)
    return rows_by_column


def approximate_deciles(
    df: DataFrame, value_exprs: Mapping[str, str], rank_error: float = 0.001
) -> DataFrame:
    """Estimate nine decile edges per column with a quantile sketch, which shuffles summaries instead of raw values."""
    quantiles = ", ".join(sql.number(decile / 10) for decile in range(1, 10))
    edges_expr = (
        f"percentile_approx(value, array({quantiles}), {round(2 / rank_error)})"
    )
    return (
        aggregate_columns(
            df, value_exprs, [], edges=edges_expr, count_used="count(value)"
        )
        .selectExpr(
            "column_name", "posexplode(edges) AS (position, edge)", "count_used"
        )
        .selectExpr("column_name", "position + 1 AS decile", "edge", "count_used")
    )
