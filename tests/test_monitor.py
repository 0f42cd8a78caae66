import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from riskloom.monitoring import alerts, reports
from riskloom.monitoring.monitor import OVERALL, Monitor
from riskloom.monitoring.spec import MonitorSpec, Windows
from riskloom.operators.skew import ROWS_PER_TASK_SETTING
from tests.helpers import NAN, assert_rows_equal, at, day, create_df

SCHEMA = "id string, time timestamp_ntz, x double, p double, taken int, actual int, shop string, guess double, loss double"
SPEC = MonitorSpec(
    "time", ["id"], "p", "taken", "actual", "guess", "loss", segments=["shop"]
)


def generate_scored_rows(seed, day_numbers):
    rng = random.Random(seed)

    def make_row(day_number):
        p = round(rng.random(), 2)
        x = rng.choice([None, NAN, *[rng.gauss(day_number, 3)] * 8])
        return (
            "id",
            at(day_number),
            x,
            p,
            int(p > 0.35),
            int(rng.random() < p),
            rng.choice(["a", None]),
            p,
            x,
        )

    return [make_row(day_number) for day_number in day_numbers for _ in range(20)]


@pytest.fixture(scope="module")
def monitor(spark):
    baseline_df = create_df(spark, SCHEMA, generate_scored_rows(1, [1, 2])).drop("time")
    return Monitor(
        create_df(
            spark, SCHEMA, generate_scored_rows(2, [1, 2, 3, 5, 9]) + [{"p": 0.5}]
        ),
        SPEC,
        baseline_df,
    )


def test_columns_without_a_role_are_inferred_as_features(monitor):
    extended_monitor = Monitor(
        monitor.source.selectExpr(
            "*", "1 AS extra", "'text' AS region", "date(time) AS day"
        ),
        SPEC,
    )
    assert extended_monitor.features == ["x", "extra", "region"]


@pytest.mark.parametrize(
    "changes, error",
    [
        ({"score": "absent"}, "lacks"),
        ({"segments": ["x"]}, "cannot be a segment"),
        ({"timestamp": "x"}, "cannot be a timestamp"),
        ({"segments": list("abcdef")}, "at most 5"),
        ({"ignored": ["P"]}, "only one role"),
    ],
)
def test_rejects_invalid_column_roles(monitor, changes, error):
    with pytest.raises((ValueError, TypeError), match=error):
        Monitor(monitor.source, replace(SPEC, **changes))


def test_enforces_limit_of_500_features(spark):
    def make_wide_df(n_features):
        feature_exprs = (f"id % {n + 2} AS f{n}" for n in range(n_features))
        return spark.range(30).selectExpr(
            "TIMESTAMP_NTZ '2024-01-01' AS time", *feature_exprs
        )

    monitor = Monitor(make_wide_df(500), MonitorSpec("time"), make_wide_df(500))
    assert_rows_equal(
        monitor.histogram_drift(monitor.features).select("psi", "count_used"),
        [(0.0, 30)] * 500,
    )
    with pytest.raises(ValueError, match="500 features"):
        Monitor(make_wide_df(501), MonitorSpec("time"))


def test_class_metrics_are_null_without_predicted_class_column(monitor):
    report_df = reports.performance_report(
        Monitor(monitor.source, replace(SPEC, predicted_class=None)), day(6), 3
    )
    rows = report_df.collect()
    assert [row.day for row in rows] == [day(5)] * 5 + [day(3)] * 5
    assert [row.metric for row in rows if row.value is not None] == ["ROC_AUC"] * 2


def test_reports_include_all_metrics_for_empty_day(monitor):
    assert [
        row.value for row in reports.drift_report(monitor, "x", day(5)).collect()
    ] == [None] * 5
    assert [
        row.value for row in reports.stat_report(monitor, "x", day(5)).collect()
    ] == [0, None, 0]


def test_windows_are_aligned_to_start_date(monitor):
    counts_df = monitor.statistics(["p"], Windows("3 days", day(2), day(9))).select(
        "day", "n_values"
    )
    assert_rows_equal(counts_df, [(day(2), 40), (day(5), 20)])
    with pytest.raises(ValueError, match="whole days"):
        Windows("1 HOUR")


def test_metric_lookup_by_name(monitor):
    last_day = Windows(start=day(9))
    assert_rows_equal(
        monitor.metric("count", "P", last_day),
        [(day(9), OVERALL, None, "statistic", "COUNT", "p", 20.0, 20)],
    )
    assert_rows_equal(
        monitor.metric("recall").select("day", "metric_value"),
        monitor.performance().select("day", "recall"),
    )
    assert (
        0
        <= monitor.metric("JENSEN_SHANNON", "shop", last_day).first().metric_value
        <= 1
    )
    for metric_name in ("WASSERSTEIN", "MEDIAN"):
        with pytest.raises(ValueError, match=metric_name):
            monitor.metric(metric_name)


def test_approval_rate_deviation_equal_to_tolerance_is_normal(spark):
    def make_decisions(day_number, shop, n_approved):
        return [
            {"time": at(day_number), "shop": shop, "taken": int(n >= n_approved)}
            for n in range(10)
        ]

    rows = (
        make_decisions(1, None, 8)
        + make_decisions(2, None, 9)
        + make_decisions(3, None, 5)
        + make_decisions(3, "new", 5)
    )
    monitor = Monitor(
        create_df(spark, SCHEMA, rows),
        SPEC,
        create_df(spark, SCHEMA, make_decisions(1, None, 7)),
    )
    assert_rows_equal(
        alerts.approval_rate_alerts(monitor, "shop").select("day", "shop", "status"),
        [
            (day(1), None, "NORMAL"),
            (day(2), None, "HIGH"),
            (day(3), None, "LOW"),
            (day(3), "new", "NO_BASELINE"),
        ],
    )


MINIMAL_SPEC = MonitorSpec("time", ["id"], "p", "taken", "actual")
SMALL_TASK_CONF = {
    ROWS_PER_TASK_SETTING: "5000",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def make_distinct_values_df(spark, n_rows=4_000):
    """Return one day of rows with no duplicate values in the score or any of the nine feature columns."""
    feature_exprs = (f"sqrt(id + {i}) AS x{i}" for i in range(9))
    class_exprs = "int(id % 2) AS taken", "int(id % 3 = 0) AS actual"
    key_exprs = "string(id) AS id", "TIMESTAMP_NTZ '2024-01-01 12:00:00' AS time"
    return spark.range(n_rows, numPartitions=2).selectExpr(
        *key_exprs, f"id / {n_rows} AS p", *class_exprs, *feature_exprs
    )


def count_rows_per_file(directory, pattern):
    return [pq.read_metadata(file).num_rows for file in directory.glob(pattern)]
