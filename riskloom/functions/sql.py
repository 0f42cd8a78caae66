"""SQL string builders for expressions that are repeated across many columns or shared with SQL functions.

``finite``, ``probability`` and ``binary`` define which values are valid for metrics. They replace invalid
values with null, which aggregates ignore, so the row's other columns still contribute.
"""

import datetime
import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quote_identifier(name) for name in names]


def listed(names: Iterable[str]) -> str:
    return ", ".join(quote_identifiers(names))


def partition_by(names: Iterable[str]) -> str:
    columns = listed(names)
    return f"PARTITION BY {columns}" if columns else ""


def null_safe_join_condition(left: str, right: str, join_keys: Iterable[str]) -> str:
    """Build an equi-join condition in which null keys match each other, as they do in GROUP BY."""
    return (
        " AND ".join(
            f"{left}.{key} <=> {right}.{key}" for key in quote_identifiers(join_keys)
        )
        or "true"
    )


def text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number(value: float | None) -> str:
    """Format ``value`` as a double literal that round-trips exactly."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def date(value: datetime.date) -> str:
    return f"DATE '{value.isoformat()}'"


def finite(name: str) -> str:
    """Cast the column to double, replacing NaN and infinite values with null."""
    return f"if(abs(double({quote_identifier(name)})) < double('inf'), double({quote_identifier(name)}), NULL)"


def probability(name: str) -> str:
    """Cast the column to double, replacing values outside [0, 1] with null. Negative zero is normalized to 0."""
    return f"if({quote_identifier(name)} >= 0 AND {quote_identifier(name)} <= 1, abs(double({quote_identifier(name)})), NULL)"


def binary(name: str) -> str:
    """Cast the column to integer, replacing values other than 0 and 1 with null."""
    return (
        f"if({quote_identifier(name)} IN (0, 1), int({quote_identifier(name)}), NULL)"
    )


def is_missing(name: str) -> str:
    return f"({quote_identifier(name)} IS NULL OR isnan({quote_identifier(name)}))"


def count_true(conditions: Iterable[str]) -> str:
    """Count how many of the conditions are true for each row."""
    return (
        "("
        + (" + ".join(f"if({condition}, 1, 0)" for condition in conditions) or "0")
        + ")"
    )


def exact_product(left: str, right: str) -> str:
    """Multiply two counts as decimals, since the product can overflow 64 bits on a large table."""
    return f"(CAST({left} AS decimal(18, 0)) * CAST({right} AS decimal(18, 0)))"


def stack(rows: Sequence[Sequence[str]], columns: Sequence[str]) -> str:
    """Unpivot each input row into several. Each entry of ``rows`` has one expression per output column."""
    return f"stack({len(rows)}, {', '.join(cell for row in rows for cell in row)}) AS ({listed(columns)})"


def aliased_select_list(expressions: Mapping[str, str]) -> str:
    return ", ".join(
        f"{expression} AS {quote_identifier(name)}"
        for name, expression in expressions.items()
    )


def named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by their keyword names, for ``agg`` and ``select``."""
    return [
        expr(f"{expression} AS {quote_identifier(name)}")
        for name, expression in expressions.items()
    ]
