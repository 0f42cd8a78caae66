import math
import random
import tracemalloc
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest

from riskloom.functions import sql
from riskloom.operators.bins import BaselineProfile, ColumnBins
from riskloom.operators.drift import category_drift, histogram_drift, mean_drift
from riskloom.operators.wasserstein import (
    _compute_slice_areas,
    approximate_wasserstein,
    summarize_baseline,
    wasserstein,
)
from riskloom.plans import drift, drift_sql
from riskloom.plans.inputs_sql import FEATURE_VALUES, SCORE_VALUES, unpivot_columns
from tests.helpers import INF, NAN, assert_rows_equal, day, create_df

FEATURE_EXPRESSIONS = {"x": sql.finite("x")}


def make_baseline_df(spark, values, data_type="double"):
    return create_df(spark, f"x {data_type}", [(value,) for value in values])


def make_daily_df(spark, *daily_values, data_type="double"):
    rows = [
        (day(day_number), value)
        for day_number, values in enumerate(daily_values, start=1)
        for value in values
    ]
    return create_df(spark, f"day date, x {data_type}", rows)


def reference_wasserstein_distance(current, baseline):
    def ecdf(values, x):
        return sum(value <= x for value in values) / len(values)

    intervals = pairwise(sorted({*current, *baseline}))
    return float(
        sum(
            (right - left) * abs(ecdf(current, left) - ecdf(baseline, left))
            for left, right in intervals
        )
    )


@pytest.mark.parametrize(
    "values, expected",
    [
        ([0, 0, 0, 2, None, NAN, INF], ColumnBins("value", (0, 2), (3, 1, 0))),
        (range(10), ColumnBins("value", tuple(range(10)), (1,) * 10 + (0,))),
        (range(1, 21), ColumnBins("range", tuple(range(2, 20, 2)), (2,) * 10)),
        ([0] * 85 + list(range(1, 16)), ColumnBins("range", (0, 5), (85, 5, 10))),
        (list(range(11)) + [50] * 189, ColumnBins("range", (50,), (200, 0))),
        ([None], ColumnBins()),
    ],
)
def test_baseline_profile_fits_bins_and_round_trips(spark, any_size, values, expected):
    profile = BaselineProfile.fit(make_baseline_df(spark, values), FEATURE_EXPRESSIONS)
    assert profile.bins("x") == expected
    assert BaselineProfile.from_frame(profile.to_frame(spark)) == profile


def test_histogram_drift_matches_known_values(spark):
    profile = BaselineProfile.fit(make_baseline_df(spark, [0, 1]), FEATURE_EXPRESSIONS)
    daily_df = make_daily_df(spark, [0, 1, 1, 1], [1, 0], [0.5, 7], [None, NAN])
    unseen_psi = (1 - 1e-6) * math.log(1e6) + 2 * (0.5 - 1e-6) * math.log(0.5e6)
    assert_rows_equal(
        histogram_drift(daily_df, profile, FEATURE_EXPRESSIONS, ["day"]).selectExpr(
            "day", "psi", "round(js_distance, 6)", "count_used"
        ),
        [
            (day(1), math.log(3) / 4, 0.220896, 4),
            (day(2), 0.0, 0.0, 2),
            (day(3), unseen_psi, 1.0, 2),
            (day(4), None, None, 0),
        ],
    )


def test_empty_baseline_returns_null_drift(spark, any_size):
    baseline_df = make_baseline_df(spark, [None])
    daily_df = make_daily_df(spark, range(9))
    assert (
        histogram_drift(
            daily_df,
            BaselineProfile.fit(baseline_df, FEATURE_EXPRESSIONS),
            FEATURE_EXPRESSIONS,
            ["day"],
        )
        .first()
        .psi
        is None
    )
    assert (
        mean_drift(daily_df, baseline_df, FEATURE_EXPRESSIONS, ["day"])
        .first()
        .mean_difference
        is None
    )
    assert_rows_equal(
        wasserstein(daily_df, baseline_df, FEATURE_EXPRESSIONS),
        [(day(1), "x", None, 9)],
    )
    assert_rows_equal(
        approximate_wasserstein(
            daily_df,
            summarize_baseline(baseline_df, FEATURE_EXPRESSIONS),
            FEATURE_EXPRESSIONS,
        ),
        [(day(1), "x", None, 9)],
    )


def test_wasserstein_of_shifted_distribution_equals_absolute_shift(spark, any_size):
    baseline_df = make_baseline_df(spark, [0, 1, 3])
    daily_df = make_daily_df(spark, [5, 6, 8], [-2, -1, 1], [3, 1, 0], [NAN])
    assert_rows_equal(
        wasserstein(daily_df, baseline_df, FEATURE_EXPRESSIONS),
        [
            (day(1), "x", 5.0, 3),
            (day(2), "x", 2.0, 3),
            (day(3), "x", 0.0, 3),
            (day(4), "x", None, 0),
        ],
    )


@pytest.mark.parametrize("seed", range(3))
def test_wasserstein_matches_reference_with_ties_gaps_and_outliers(
    spark, any_size, seed
):
    rng = random.Random(seed)
    baseline = [round(rng.gauss(0, 3), seed) for _ in range(80)]
    daily_values = [
        [round(rng.gauss(0, 3), seed) for _ in range(60)],
        [rng.choice([-9.0, 9.0]) for _ in range(7)],
        [0.0],
        [-1e300, 0.5, 1e300],
        baseline[:40],
    ]
    expected = [
        (day(n), "x", reference_wasserstein_distance(values, baseline), len(values))
        for n, values in enumerate(daily_values, start=1)
    ]
    assert_rows_equal(
        wasserstein(
            make_daily_df(spark, *daily_values),
            make_baseline_df(spark, baseline),
            FEATURE_EXPRESSIONS,
        ),
        expected,
    )


def test_wasserstein_uses_per_segment_baseline(spark, any_size):
    baseline_df = create_df(
        spark,
        "part string, x double",
        [("a", 1), ("a", 3), (None, 10), ("gone", 0)] * 3,
    )
    daily_df = create_df(
        spark,
        "day date, part string, x double",
        [(day(1), segment, 4) for segment in ("a", None, "new")],
    )
    distances_df = wasserstein(
        daily_df, baseline_df, FEATURE_EXPRESSIONS, ["part"]
    ).select("part", "wasserstein")
    assert_rows_equal(distances_df, [("a", 2.0), (None, 6.0), ("new", None)])


def test_category_drift_matches_reference_sum_over_all_bins(spark, any_size):
    baseline = ["card"] * 5 + ["auto"] * 3 + ["", "Card"]
    daily_values = [["card", "card", "solar", "auto ", ""], baseline, ["solar"]]

    def compute_expected_drift(values):
        counts = Counter(value if value in baseline else None for value in values)
        proportions = [
            (counts[category] / len(values), baseline.count(category) / 10)
            for category in {*baseline, None}
        ]
        clipped = [(max(p, 1e-6), max(q, 1e-6)) for p, q in proportions]
        divergence = sum(
            prob * math.log2(2 * prob / (p + q))
            for p, q in proportions
            for prob in (p, q)
            if prob
        )
        return (
            sum((p - q) * math.log(p / q) for p, q in clipped),
            divergence / 2,
            counts[None],
        )

    daily_df = make_daily_df(spark, *daily_values, [None], data_type="string")
    baseline_df = make_baseline_df(spark, [*baseline, None], "string")
    result_df = category_drift(daily_df, baseline_df, ["x"], ["day"]).selectExpr(
        "day", "psi", "pow(js_distance, 2)", "n_unseen"
    )
    expected = [
        (day(n), *compute_expected_drift(values))
        for n, values in enumerate(daily_values, start=1)
    ]
    assert_rows_equal(result_df, [*expected, (day(4), None, None, 0)])


@pytest.fixture(scope="module")
def baseline_values(duck):
    non_null_query = f"FROM {unpivot_columns('monitor_baseline', FEATURE_VALUES | SCORE_VALUES)} WHERE value IS NOT NULL"
    return {
        column_name: group.value.to_numpy()
        for column_name, group in duck.sql(non_null_query).df().groupby("column_name")
    }


def test_approximate_wasserstein_is_within_error_bound(
    spark, data_dir, duck, baseline_values
):
    exact = {
        (date, column_name): rest
        for date, column_name, *rest in duck.sql(drift_sql.DRIFT_WASSERSTEIN).fetchall()
    }
    estimates = drift.drift_wasserstein_approx(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for date, column_name, estimate, count in estimates:
        exact_distance, exact_count = exact[date, column_name]
        assert count == exact_count
        assert estimate == pytest.approx(
            exact_distance,
            abs=0.0081 * baseline_values[column_name].std()
            + 0.0021 * (exact_distance or 0),
        )


def test_approximate_wasserstein_with_constant_baseline(spark):
    summary = summarize_baseline(make_baseline_df(spark, [2, 2]), FEATURE_EXPRESSIONS)
    estimate_df = approximate_wasserstein(
        make_daily_df(spark, [1.9999, 2.0001]), summary, FEATURE_EXPRESSIONS
    )
    assert_rows_equal(estimate_df, [(day(1), "x", 0.0001, 2)])


def test_approximate_deciles_are_observed_values_within_rank_tolerance(
    spark, data_dir, baseline_values
):
    edges = drift.baseline_deciles_approx(spark, data_dir).collect()
    assert len(edges) == 9 * len(baseline_values)
    for column_name, decile, edge, count in edges:
        values = baseline_values[column_name]
        tolerance = 0.001 + 1 / count
        assert count == len(values) and edge in values
        assert (
            (values < edge).mean() - tolerance
            <= decile / 10
            <= (values <= edge).mean() + tolerance
        )


def test_slice_areas_peak_memory_does_not_scale_with_batch_size():
    numeric_fields = {
        "value": pa.float64(),
        "n": pa.int64(),
        "total": pa.int64(),
        "high": pa.float64(),
    }
    baseline = [{"value": float(n), "n": 1} for n in range(30_000)]
    shifted = [{"day": day(1), "value": n + 2.0, "n": 1} for n in range(30_000)]
    slices = pa.array(
        [baseline + shifted, baseline * 2],
        pa.list_(pa.struct({"day": pa.date32(), **numeric_fields})),
    )
    memory_peaks = []
    for n_copies in (1, 8):
        batch = pa.concat_arrays([slices] * n_copies)
        tracemalloc.start()
        results = _compute_slice_areas(batch).to_pylist()
        memory_peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        areas = [
            [(period["n"], period["area"]) for period in periods] for periods in results
        ]
        assert areas == [[(30_000, pytest.approx(2.0))], []] * n_copies
    assert memory_peaks[1] < 1.5 * memory_peaks[0]


def test_slice_lookup_is_not_inlined_into_filters_or_joins(spark, as_if_large):
    daily_df = create_df(
        spark, "day date, x double", [(day(1), n + 2.0) for n in range(40)]
    )
    distances_df = wasserstein(
        daily_df, make_baseline_df(spark, map(float, range(40))), FEATURE_EXPRESSIONS
    )
    plan_lines = (
        distances_df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    )
    assert not [
        line
        for line in plan_lines
        if "_cuts" in line and ("Filter" in line or "Join" in line)
    ]
    assert_rows_equal(distances_df.select("wasserstein"), [(2.0,)])
