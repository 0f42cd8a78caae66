from riskloom.functions.policy import COARSE_CREDIT_BANDS
from riskloom.operators.profile import (
    nullify_out_of_range,
    find_range_violations,
    run_sanity_checks,
)
from riskloom.schema import Feature
from tests.helpers import INF, NAN, assert_rows_equal, create_df

UNIT_RANGE_FEATURES = [Feature("x", "double", 0, 1)]
VALUE_ROWS = list(enumerate([0.0, 1.0, -0.5, INF, NAN, None]))


def test_finds_range_violations(spark):
    assert_rows_equal(
        find_range_violations(
            create_df(spark, "id int, x double", VALUE_ROWS),
            UNIT_RANGE_FEATURES,
            ["id"],
        ),
        [
            (2, "x", "BELOW", -0.5),
            (3, "x", "ABOVE", None),
            (4, "x", "MISSING", None),
            (5, "x", "MISSING", None),
        ],
    )


def test_nullify_out_of_range_does_not_count_existing_nulls(spark):
    assert_rows_equal(
        nullify_out_of_range(
            create_df(spark, "id int, x double", VALUE_ROWS), UNIT_RANGE_FEATURES
        ),
        [
            (0, 0.0, 0),
            (1, 1.0, 0),
            (2, None, 1),
            (3, None, 1),
            (4, None, 1),
            (5, None, 0),
        ],
    )


def test_sanity_checks_fail_on_increasing_default_rate_and_constant_column(spark):
    df = create_df(
        spark,
        "score int, flat double, label int",
        [(500, 0.1, 0), (600, 0.1, 9), (700, 0.1, 1)],
    )
    assert_rows_equal(
        run_sanity_checks(
            df, "score", "label", COARSE_CREDIT_BANDS, {"flat": ("flat", 1)}
        ),
        [
            ("1: <580", 1, 0.0, True),
            ("3: 670-739", 1, 1.0, False),
            ("flat", 3, None, False),
        ],
    )
