"""Compute statistics for many columns in a single pass.

Columns are unpivoted into ``column_no`` and ``value``, so even 500 columns need only one scan and one
aggregation. Integer indexes are cheaper to hash and shuffle than names, so names are restored at the end.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from riskloom.functions import sql

_FINITE_VALUE = sql.finite("value")
STATISTIC_AGGREGATES = {
    "n_values": "count(value)",
    "n_null": "count(*) - count(value)",
    "n_finite": f"count({_FINITE_VALUE})",
    "min_value": f"min({_FINITE_VALUE})",
    "max_value": f"max({_FINITE_VALUE})",
    "avg_value": f"try_divide(sum({_FINITE_VALUE}), count({_FINITE_VALUE}))",
    "sum_value": f"sum({_FINITE_VALUE})",
}


def numeric_columns(rows: DataFrame) -> list[str]:
    return [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]


def unpivot_columns(
    rows: DataFrame, value_exprs: Mapping[str, str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and entry of ``value_exprs``, which maps column names to SQL expressions."""
    return rows.selectExpr(
        *sql.quote_identifiers(id_cols),
        f"posexplode(array({', '.join(value_exprs.values())})) AS (column_no, value)",
    )


def restore_column_names(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Replace the ``column_no`` index with the corresponding ``column_name``."""
    name_expr = f"array({', '.join(map(sql.text, names))})[column_no] AS column_name"
    return df.selectExpr(
        *(
            name_expr if name == "column_no" else sql.quote_identifier(name)
            for name in df.columns
        )
    )


def aggregate_columns(
    rows: DataFrame,
    value_exprs: Mapping[str, str],
    group_cols: Sequence[str],
    **aggregates: str,
) -> DataFrame:
    """Apply the given aggregates to ``value`` for each group and ``column_name``."""
    grouped = unpivot_columns(rows, value_exprs, group_cols).groupBy(
        *sql.quote_identifiers(group_cols), "column_no"
    )
    return restore_column_names(
        grouped.agg(*sql.named_columns(**aggregates)), value_exprs
    )


def statistic_input_exprs(rows: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return SQL casting each column to double. Non-numeric values become NaN, so they only affect counts."""
    numeric_cols = set(numeric_columns(rows))
    non_numeric_template = "if({} IS NULL, NULL, double('NaN'))"
    return {
        name: ("double({})" if name in numeric_cols else non_numeric_template).format(
            sql.quote_identifier(name)
        )
        for name in columns
    }


def column_statistics(
    rows: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each column's non-null and null counts, and the min, max, mean and sum of its finite values."""
    return aggregate_columns(
        rows, statistic_input_exprs(rows, columns), group_cols, **STATISTIC_AGGREGATES
    )
