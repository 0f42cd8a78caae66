"""Data profiling for application tables: correlations, rates by band and range checks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.functions import sql
from riskloom.functions.policy import Bands
from riskloom.schema import Feature


def correlation(left: str, right: str) -> str:
    """Build a SQL aggregate for Pearson's r. It returns null instead of failing if either expression is constant."""
    return f"try_divide(regr_sxy({left}, {right}), sqrt(regr_sxx({left}, {right}) * regr_syy({left}, {right})))"


def mean_by_band(
    df: DataFrame, column: str, bands: Bands, value_expr: str
) -> DataFrame:
    """Compute the row count, and the count and mean of ``value_expr``, for each ``band`` of a column.

    Rows where the column is missing are assigned to the last band and counted in ``n_missing``.
    """
    return df.groupBy(bands.of(column, missing_in_last=True).alias("band")).agg(
        *sql.named_columns(
            n="count(*)",
            n_missing=f"count_if({sql.is_missing(column)})",
            n_used=f"count({value_expr})",
            mean=f"round(avg({value_expr}), 3)",
        )
    )


def run_sanity_checks(
    df: DataFrame,
    score_col: str,
    label_col: str,
    bands: Bands,
    expected_signs: Mapping[str, tuple[str, int]],
) -> DataFrame:
    """Check in one scan that a table shows the patterns expected of credit bureau data.

    The default rate must not increase from one band of ``score_col`` to the next. ``expected_signs`` maps
    each check name to a column and the expected sign of its correlation with ``score_col``.
    """
    checks = {}
    for band in bands.labels:
        label_in_band = f"if(_band = {sql.text(band)}, {sql.binary(label_col)}, NULL)"
        checks[band] = (
            f"count({label_in_band}) AS n, avg({label_in_band}) AS observed, 0 AS sign"
        )
    for name, (other_col, sign) in expected_signs.items():
        left = sql.finite(score_col)
        right = sql.finite(other_col)
        checks[name] = (
            f"count({left}, {right}) AS n, {correlation(left, right)} AS observed, {sign} AS sign"
        )
    check_structs = ", ".join(
        f"struct({sql.text(name)} AS check_name, {check})"
        for name, check in checks.items()
    )
    previous_rate = "if(i = 0, NULL, checks[i - 1].observed)"
    passed_expr = f"""if(c.sign = 0, coalesce(round(c.observed, 3) <= round({previous_rate}, 3), true),
                    coalesce(round(c.observed, 3) * c.sign > 0, false))"""
    result_struct = f"struct(c.check_name, c.n, round(c.observed, 3) AS observed, {passed_expr} AS passed)"
    return (
        df.withColumn("_band", bands.of(score_col, missing_in_last=True))
        .agg(*sql.named_columns(checks=f"array({check_structs})"))
        .selectExpr("filter(checks, c -> c.sign != 0 OR c.n > 0) AS checks")
        .selectExpr(f"inline(transform(checks, (c, i) -> {result_struct}))")
    )


def find_range_violations(
    df: DataFrame, features: Sequence[Feature], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return one row for each value that is ``MISSING``, or ``BELOW`` or ``ABOVE`` its feature's range."""
    stack_rows = [
        [
            sql.text(name),
            f"double({sql.quote_identifier(name)})",
            sql.number(low),
            sql.number(high),
        ]
        for name, _, low, high in features
    ]
    violation_expr = f"CASE WHEN {sql.is_missing('value')} THEN 'MISSING' WHEN value < low THEN 'BELOW' ELSE 'ABOVE' END"
    return (
        df.filter(f"NOT ({' AND '.join(map(_in_range, features))}) <=> true")
        .selectExpr(
            *sql.quote_identifiers(passthrough_cols),
            sql.stack(stack_rows, ("feature", "value", "low", "high")),
        )
        .filter("NOT (value >= low AND value <= high) <=> true")
        .select(
            *sql.quote_identifiers(passthrough_cols),
            "feature",
            *sql.named_columns(violation=violation_expr, observed=sql.finite("value")),
        )
    )


def nullify_out_of_range(df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Replace NaN and out-of-range values with null, and count them per row in ``n_cleared``."""
    nullify_exprs = {
        f.name: f"if({_in_range(f)}, {sql.quote_identifier(f.name)}, NULL)"
        for f in features
    }
    columns = {
        name: nullify_exprs.get(name, sql.quote_identifier(name)) for name in df.columns
    }
    n_cleared = sql.count_true(f"NOT {_in_range(feature)}" for feature in features)
    return df.select(*sql.named_columns(**columns, n_cleared=n_cleared))


def _in_range(feature: Feature) -> str:
    column = sql.quote_identifier(feature.name)
    return f"({column} >= {sql.number(feature.low)} AND {column} <= {sql.number(feature.high)})"
