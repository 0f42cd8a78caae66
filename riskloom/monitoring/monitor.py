"""Model monitor that computes metrics on demand over a scored table."""

import datetime
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from riskloom.functions import sql
from riskloom.monitoring.spec import MonitorSpec, Windows
from riskloom.operators import drift
from riskloom.operators.bins import BaselineProfile
from riskloom.operators.columns import column_statistics, numeric_columns
from riskloom.operators.performance import classifier_metrics, regression_metrics
from riskloom.operators.wasserstein import wasserstein

SEGMENT_COLUMNS = ["segment_column", "segment_value"]
OVERALL = "overall"
METRIC_ROWS_SCHEMA = (
    "day date, segment_column string, segment_value string, family string, metric string, "
    "column_name string, metric_value double, count_used bigint"
)

# Map each user-facing metric name to the result columns that hold its value and row count.
CLASSIFIER_METRICS = {
    "ROC_AUC": ("roc_auc", "auc_rows"),
    "PRECISION": ("precision", "class_rows"),
    "RECALL": ("recall", "class_rows"),
    "F1_SCORE": ("f1_score", "class_rows"),
    "CLASSIFICATION_ACCURACY": ("accuracy", "class_rows"),
}
FORECAST_METRICS = {
    "MSE": ("mse", "error_rows"),
    "RMSE": ("rmse", "error_rows"),
    "MAE": ("mae", "error_rows"),
    "MAPE": ("mape", "relative_rows"),
}
HISTOGRAM_METRICS = {
    "POPULATION_STABILITY_INDEX": ("psi", "count_used"),
    "JENSEN_SHANNON": ("js_distance", "count_used"),
}
WASSERSTEIN_METRICS = {"WASSERSTEIN": ("wasserstein", "count_used")}
MEAN_METRICS = {"DIFFERENCE_OF_MEANS": ("mean_difference", "count_used")}
STATISTICS = {
    "COUNT": ("n_values", "n_values"),
    "COUNT_NULL": ("n_null", "n_values + n_null"),
    "MIN": ("min_value", "n_finite"),
    "MAX": ("max_value", "n_finite"),
    "AVG": ("avg_value", "n_finite"),
    "SUM": ("sum_value", "n_finite"),
}


class BaselineNotSetError(ValueError):
    def __init__(self) -> None:
        super().__init__(
            "Drift needs a baseline, and this monitor has none; set one first"
        )


def unpivot_metrics(
    wide_df: DataFrame, metrics: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Unpivot a monitor result into ``metric``, ``metric_value`` and ``count_used`` without an extra scan."""
    key_cols = [
        name
        for name in ("day", *SEGMENT_COLUMNS, "column_name")
        if name in wide_df.columns
    ]
    stack_rows = [
        [sql.text(name), f"double({value})", count]
        for name, (value, count) in metrics.items()
    ]
    return wide_df.selectExpr(
        *key_cols, sql.stack(stack_rows, ("metric", "metric_value", "count_used"))
    )


class Monitor:
    """Compute performance metrics, drift metrics and column statistics for a scored table.

    Every result has a ``day`` column holding the window start date. Passing ``segments`` adds
    ``segment_column`` and ``segment_value``: each segment column is grouped independently, null forms its
    own group, and ``overall`` covers all rows. Drift compares each segment with the matching baseline
    segment, starting from ``baseline_since``. Pass a stored ``profile`` to avoid refitting the bins.
    """

    def __init__(
        self,
        source: DataFrame,
        spec: MonitorSpec,
        baseline: DataFrame | None = None,
        baseline_since: datetime.date | None = None,
        profile: BaselineProfile | None = None,
    ):
        self.source = source
        self.spec = spec
        self.roles = spec.roles(source.schema)
        self.baseline = baseline
        self.baseline_since = baseline_since
        self._profile = profile

    @property
    def features(self) -> list[str]:
        return [name for name, role in self.roles.items() if role == "feature"]

    @property
    def watched(self) -> list[str]:
        """The monitored columns: features, predictions and actuals."""
        return [
            name
            for name, role in self.roles.items()
            if role not in ("id", "timestamp", "segment", "ignored")
        ]

    @property
    def actuals(self) -> list[str]:
        return [name for name, role in self.roles.items() if role.startswith("actual")]

    @property
    def undeclared_metrics(self) -> list[str]:
        """The performance metrics that do not apply to this model type."""
        if not self.spec.predicted_value:
            return list(FORECAST_METRICS)
        return (
            []
            if self.spec.score or self.spec.predicted_class
            else list(CLASSIFIER_METRICS)
        )

    @property
    def date_column(self) -> str:
        """The column used for date filters: the partition column if present, otherwise the timestamp."""
        return (
            self.spec.partition
            if self.spec.partition in self.source.columns
            else self.spec.timestamp
        )

    def rows_in(self, windows: Windows) -> DataFrame:
        return windows.assign(self.source, self.date_column)

    def numeric(self, columns: Sequence[str]) -> list[str]:
        numeric_cols = numeric_columns(self.source)
        return [name for name in columns if name in numeric_cols]

    def usable_rule(self, column: str) -> Callable[[str], str]:
        rules = {
            "prediction_score": sql.probability,
            "prediction_class": sql.binary,
            "actual_class": sql.binary,
        }
        return rules.get(self.roles[column], sql.finite)

    def usable_values(self, columns: Sequence[str]) -> dict[str, str]:
        """Map each numeric column to a SQL expression for its valid drift inputs, based on its role."""
        if invalid_cols := [
            name for name in columns if name not in self.numeric(columns)
        ]:
            raise ValueError(
                f"The source has no numeric column named {', '.join(invalid_cols)}"
            )
        return {name: self.usable_rule(name)(name) for name in columns}

    def profile(self, columns: Sequence[str]) -> BaselineProfile:
        return self._profile or BaselineProfile.fit(
            self._required_baseline(), self.usable_values(columns)
        )

    def performance(
        self, windows: Windows = Windows(), segments: Sequence[str] = ()
    ) -> DataFrame:
        df, segment_keys = self.in_segments(self.rows_in(windows), segments)
        columns = self.spec.score, self.spec.predicted_class, self.spec.actual_class
        return classifier_metrics(df, *columns, ["day", *segment_keys])

    def forecast_errors(
        self, windows: Windows = Windows(), segments: Sequence[str] = ()
    ) -> DataFrame:
        df, segment_keys = self.in_segments(self.rows_in(windows), segments)
        return regression_metrics(
            df,
            self.spec.predicted_value,
            self.spec.actual_value,
            ["day", *segment_keys],
        )

    def statistics(
        self,
        columns: Sequence[str],
        windows: Windows = Windows(),
        segments: Sequence[str] = (),
    ) -> DataFrame:
        df, segment_keys = self.in_segments(self.rows_in(windows), segments)
        return column_statistics(df, columns, ["day", *segment_keys])

    def histogram_drift(
        self,
        columns: Sequence[str],
        windows: Windows = Windows(),
        segments: Sequence[str] = (),
    ) -> DataFrame:
        current_df, baseline_df, segment_keys = self.drift_sides(windows, segments)
        profile = self.profile(columns)
        value_exprs = self.usable_values(columns)
        if segment_keys:
            return drift.histogram_drift_by_segment(
                current_df, baseline_df, profile, value_exprs, ["day"], segment_keys
            )
        return drift.histogram_drift(current_df, profile, value_exprs, ["day"])

    def category_drift(
        self,
        columns: Sequence[str],
        windows: Windows = Windows(),
        segments: Sequence[str] = (),
    ) -> DataFrame:
        current_df, baseline_df, segment_keys = self.drift_sides(windows, segments)
        return drift.category_drift(
            current_df, baseline_df, columns, ["day"], segment_keys
        )

    def binned_drift(
        self,
        columns: Sequence[str],
        windows: Windows = Windows(),
        segments: Sequence[str] = (),
    ) -> DataFrame:
        """Compute ``psi`` and ``js_distance``: ``histogram_drift`` if numeric, otherwise ``category_drift``."""
        numeric_cols = self.numeric(columns)
        categorical_cols = [name for name in columns if name not in numeric_cols]
        methods = (self.histogram_drift, numeric_cols), (
            self.category_drift,
            categorical_cols,
        )
        drift_dfs = (
            compute(names, windows, segments).drop("n_unseen")
            for compute, names in methods
            if names
        )
        return reduce(DataFrame.unionByName, drift_dfs)

    def mean_drift(
        self,
        columns: Sequence[str],
        windows: Windows = Windows(),
        segments: Sequence[str] = (),
    ) -> DataFrame:
        current_df, baseline_df, segment_keys = self.drift_sides(windows, segments)
        return drift.mean_drift(
            current_df, baseline_df, self.usable_values(columns), ["day"], segment_keys
        )

    def wasserstein(
        self,
        columns: Sequence[str],
        windows: Windows = Windows(),
        segments: Sequence[str] = (),
    ) -> DataFrame:
        current_df, baseline_df, segment_keys = self.drift_sides(windows, segments)
        return wasserstein(
            current_df, baseline_df, self.usable_values(columns), segment_keys
        )

    def metric(
        self,
        name: str,
        column: str | None = None,
        windows: Windows = Windows(),
        segments: Sequence[str] = (),
    ) -> DataFrame:
        """Return a single metric in the ``METRIC_ROWS_SCHEMA`` format.

        Drift metrics and statistics require ``column``. Metric and column names are case-insensitive.
        """
        name = name.upper()
        columns = [
            source_col
            for source_col in self.roles
            if source_col.lower() == (column or "").lower()
        ]
        for family, compute, metrics in (
            ("performance", self.performance, CLASSIFIER_METRICS),
            ("performance", self.forecast_errors, FORECAST_METRICS),
            ("statistic", partial(self.statistics, columns), STATISTICS),
            ("drift", partial(self.binned_drift, columns), HISTOGRAM_METRICS),
            ("drift", partial(self.mean_drift, columns), MEAN_METRICS),
            ("drift", partial(self.wasserstein, columns), WASSERSTEIN_METRICS),
        ):
            if name in metrics:
                if family != "performance" and not columns:
                    raise ValueError(
                        f"{name} needs a column of the source, not {column!r}"
                    )
                return union_metric_rows(
                    [(family, compute(windows, segments), {name: metrics[name]})]
                )
        raise ValueError(f"There is no metric named {name}")

    def accuracy_metrics(
        self, windows: Windows = Windows(), segments: Sequence[str] = ()
    ) -> DataFrame:
        """Return all performance metrics the declared columns support, in the ``METRIC_ROWS_SCHEMA`` format."""
        results = []
        if self.spec.predicted_value:
            results.append(
                (
                    "performance",
                    self.forecast_errors(windows, segments),
                    FORECAST_METRICS,
                )
            )
        if self.spec.score or self.spec.predicted_class or not results:
            results.append(
                ("performance", self.performance(windows, segments), CLASSIFIER_METRICS)
            )
        return union_metric_rows(results)

    def column_metrics(
        self,
        columns: Sequence[str],
        windows: Windows = Windows(),
        segments: Sequence[str] = (),
    ) -> DataFrame:
        """Return column statistics, plus drift metrics if a baseline is set, in the ``METRIC_ROWS_SCHEMA`` format."""
        results = [
            ("statistic", self.statistics(columns, windows, segments), STATISTICS)
        ]
        if self.baseline is not None:
            results.append(
                (
                    "drift",
                    self.binned_drift(columns, windows, segments),
                    HISTOGRAM_METRICS,
                )
            )
        if self.baseline is not None and (numeric_cols := self.numeric(columns)):
            results.append(
                (
                    "drift",
                    self.mean_drift(numeric_cols, windows, segments),
                    MEAN_METRICS,
                )
            )
            results.append(
                (
                    "drift",
                    self.wasserstein(numeric_cols, windows, segments),
                    WASSERSTEIN_METRICS,
                )
            )
        return union_metric_rows(results)

    def drift_sides(
        self, windows: Windows = Windows(), segments: Sequence[str] = ()
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return the source rows to evaluate for drift, the baseline rows and their join keys."""
        baseline_df, segment_keys = self.in_segments(
            self._required_baseline(), segments
        )
        current_df = self.rows_in(windows)
        if self.baseline_since:
            current_df = current_df.filter(
                f"{sql.quote_identifier(self.date_column)} >= {sql.date(self.baseline_since)}"
            )
        return self.in_segments(current_df, segments)[0], baseline_df, segment_keys

    def _required_baseline(self) -> DataFrame:
        if self.baseline is None:
            raise BaselineNotSetError
        return self.baseline

    def in_segments(
        self, df: DataFrame, segments: Sequence[str]
    ) -> tuple[DataFrame, list[str]]:
        """Explode each row into one row per segment column, so a single aggregation covers all segments."""
        if not segments:
            return df, []
        if unknown := [
            name
            for name in segments
            if name != OVERALL and name not in self.spec.segments
        ]:
            raise ValueError(f"Not declared as segment columns: {', '.join(unknown)}")
        stack_rows = [
            [
                sql.text(name),
                "string(NULL)" if name == OVERALL else sql.quote_identifier(name),
            ]
            for name in segments
        ]
        return (
            df.selectExpr("*", sql.stack(stack_rows, SEGMENT_COLUMNS)),
            SEGMENT_COLUMNS,
        )


def union_metric_rows(
    results: Sequence[tuple[str, DataFrame, Mapping[str, tuple[str, str]]]],
) -> DataFrame:
    defaults = {
        "segment_column": sql.text(OVERALL),
        "segment_value": "string(NULL)",
        "column_name": "string(NULL)",
    }
    output_cols = [column.split()[0] for column in METRIC_ROWS_SCHEMA.split(", ")]
    metric_dfs = []
    for family, wide_df, metrics in results:
        missing = {
            name: value
            for name, value in defaults.items()
            if name not in wide_df.columns
        }
        long_df = unpivot_metrics(wide_df, metrics).select(
            "*", *sql.named_columns(family=sql.text(family), **missing)
        )
        metric_dfs.append(long_df.selectExpr(*output_cols))
    return reduce(DataFrame.union, metric_dfs)
