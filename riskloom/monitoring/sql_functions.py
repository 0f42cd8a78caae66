"""SQL table functions that expose monitor metrics to dashboards.

    SELECT * FROM monitor_performance_metric('credit', 'ROC_AUC', '7 DAY', DATE '2024-01-01', current_date())
    SELECT * FROM monitor_drift_metric('credit', 'JENSEN_SHANNON', 'channel', '1 DAY', NULL, NULL, 'product_type')
    SELECT * FROM monitor_stat_metric('credit', 'AVG', 'prob_default', '1 DAY', NULL, NULL)

Each function returns one row per window from the start date (inclusive) to the end date (exclusive), or one row
per window and segment value if the optional last argument names a segment column. Calls read only the monitor's
stored aggregates. Each function is a UNION ALL with one branch per monitor and metric type. Constant folding
prunes it to a single branch, which scans only the requested segment level, column and date range.
"""

import re
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import SparkSession

from riskloom.functions import sql
from riskloom.monitoring.aggregates import Pooled, pooled_statements
from riskloom.monitoring.monitor import (
    CLASSIFIER_METRICS,
    FORECAST_METRICS,
    HISTOGRAM_METRICS,
    MEAN_METRICS,
    OVERALL,
    STATISTICS,
    WASSERSTEIN_METRICS,
    BaselineNotSetError,
)
from riskloom.monitoring.spec import FIRST_MONDAY, GRANULARITY_PATTERN, window_start
from riskloom.monitoring.store import StoredMonitor

_WINDOW_DAYS_SQL = (
    f"try_cast(regexp_extract(granularity, {sql.text(GRANULARITY_PATTERN)}) AS int)"
)
_SEGMENT_SQL = f"coalesce(segment, {sql.text(OVERALL)})"
_RESULT_COLUMN_TYPES = {
    "event_timestamp": "timestamp_ntz",
    "segment_column": "string",
    "segment_value": "string",
    "metric": "string",
    "column_name": "string",
    "metric_value": "double",
    "count_used": "bigint",
}
_FUNCTIONS = {
    "performance": (
        "monitor_performance_metric",
        [*CLASSIFIER_METRICS, *FORECAST_METRICS],
    ),
    "drift": (
        "monitor_drift_metric",
        [*HISTOGRAM_METRICS, *WASSERSTEIN_METRICS, *MEAN_METRICS],
    ),
    "statistic": ("monitor_stat_metric", [*STATISTICS]),
}


def register_metric_functions(
    spark: SparkSession, monitors: Mapping[str, StoredMonitor]
) -> None:
    """Register the three table functions for ``monitors``, keyed by name. Call again after refreshing a monitor."""
    branches = [
        branch
        for name, monitor in monitors.items()
        for branch in _register_monitor_views(name, monitor)
    ]
    for family, (function_name, metrics) in _FUNCTIONS.items():
        statements = [
            *(
                statement
                for branch_family, statement in branches
                if branch_family == family
            ),
            _raise_error_if(
                f"NOT {_is_one_of('monitor_name', monitors)}",
                f"Known monitors are {', '.join(monitors)}",
            ),
            _raise_error_if(
                f"NOT {_is_one_of('metric_name', metrics)}",
                f"Known {family} metrics are {', '.join(metrics)}",
            ),
            _raise_error_if(
                f"{_WINDOW_DAYS_SQL} IS NULL",
                "The granularity must be whole days, such as '7 DAY'",
            ),
        ]
        column_param = "" if family == "performance" else "for_column string, "
        spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION {function_name}(
                    monitor_name string, metric_name string, {column_param}granularity string,
                    start_date date, end_date date, segment string DEFAULT NULL)
                RETURNS TABLE ({", ".join(f"{name} {data_type}" for name, data_type in _RESULT_COLUMN_TYPES.items())})
                RETURN {" UNION ALL ".join(statements)}""")


def _register_monitor_views(
    name: str, monitor: StoredMonitor
) -> Iterator[tuple[str, str]]:
    """Register temp views over a monitor's aggregates and yield ``(family, SQL)`` for each union branch."""
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"{name!r} must consist of letters, digits and underscores")
    aggregates = monitor.aggregates()
    view_name = f"monitor_{name}_{{}}".format
    for role, table in aggregates.tables().items():
        table.createOrReplaceTempView(view_name(role))
    declared_monitor = monitor.declared()
    monitor_filter = _is_one_of("monitor_name", [name])
    numeric_cols = declared_monitor.numeric(declared_monitor.watched)
    columns_by_kind = {
        "numeric": numeric_cols,
        "text": [
            column for column in declared_monitor.watched if column not in numeric_cols
        ],
    }

    relations = (
        _windowed_aggregates_sql(view_name("source")),
        _windowed_aggregates_sql(view_name("drifting")),
        aggregates.baseline and view_name("baseline"),
    )
    for query in pooled_statements(
        monitor.spark, *relations, aggregates.cuts, view_name("cuts")
    ):
        supported_cols = [
            column for kind in query.kinds for column in columns_by_kind[kind]
        ]
        if not query.kinds:
            yield query.family, _union_branch_sql(query, monitor_filter)
        elif supported_cols:
            yield query.family, _union_branch_sql(
                query,
                f"{monitor_filter} AND column_name = {_match_name('for_column', supported_cols)}",
            )

    segments = monitor.definition["stored_segments"]
    unknown_segment = f"{monitor_filter} AND NOT {_is_one_of(_SEGMENT_SQL, segments)}"
    unknown_column = (
        f"{monitor_filter} AND NOT {_is_one_of('for_column', declared_monitor.watched)}"
    )
    for family in _FUNCTIONS:
        yield family, _raise_error_if(
            unknown_segment, f"Monitor {name} stores the segments {', '.join(segments)}"
        )
        if family != "performance":
            yield family, _raise_error_if(
                unknown_column,
                f"Monitor {name} offers this for {', '.join(declared_monitor.watched)}",
            )
    unsupported_text_metric = f"{_is_one_of('for_column', columns_by_kind['text'])} AND NOT {_is_one_of('metric_name', HISTOGRAM_METRICS)}"
    yield "drift", _raise_error_if(
        f"{monitor_filter} AND {unsupported_text_metric}",
        f"Drift on text is {' or '.join(HISTOGRAM_METRICS)}",
    )
    if aggregates.baseline is None:
        yield "drift", _raise_error_if(monitor_filter, str(BaselineNotSetError()))


def _windowed_aggregates_sql(view_name: str) -> str:
    """Return a subquery for the aggregates in the requested date range, with ``day`` set to the window start."""
    start_expr = window_start(
        "day", _WINDOW_DAYS_SQL, f"coalesce(start_date, {sql.date(FIRST_MONDAY)})"
    )
    date_filter = "(start_date IS NULL OR day >= start_date) AND (end_date IS NULL OR day < end_date)"
    return f"(SELECT {start_expr} AS day, * EXCEPT (day) FROM {view_name} WHERE {date_filter})"


def _union_branch_sql(query: Pooled, condition: str) -> str:
    value_cases, count_cases = (
        " ".join(
            f"WHEN {sql.text(name)} THEN {exprs[i]}"
            for name, exprs in query.metrics.items()
        )
        for i in (0, 1)
    )
    return f"""
        SELECT CAST(day AS timestamp_ntz), segment_column, segment_value, upper(metric_name), column_name,
               double(CASE upper(metric_name) {value_cases} END), CASE upper(metric_name) {count_cases} END
        FROM ({query.statement})
        WHERE {condition} AND {_is_one_of("metric_name", query.metrics)} AND lower(segment_column) = lower({_SEGMENT_SQL})"""


def _match_name(argument: str, names: Iterable[str]) -> str:
    """Return SQL that resolves ``argument`` case-insensitively to one of ``names``, or null if none match."""
    when_clauses = (
        f"WHEN {sql.text(name.lower())} THEN {sql.text(name)}" for name in names
    )
    return f"CASE lower({argument}) {' '.join(when_clauses)} END"


def _is_one_of(argument: str, names: Iterable[str]) -> str:
    literals = ", ".join(sql.text(name.lower()) for name in names)
    return f"lower({argument}) IN ({literals})" if literals else "false"


def _raise_error_if(condition: str, message: str) -> str:
    """Return a union branch that produces no rows and raises an error when ``condition`` is true."""
    null_columns = ", ".join(
        f"CAST(NULL AS {data_type})" for data_type in _RESULT_COLUMN_TYPES.values()
    )
    return f"SELECT {null_columns} WHERE if({condition}, raise_error({sql.text(message)}), false)"
