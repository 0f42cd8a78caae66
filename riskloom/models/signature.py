"""Schema validation of tables against a model version's input signature."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions import sql
from riskloom.models.version import ModelInput
from riskloom.session import run_in_parallel
from riskloom.sources.tables import replace_table


class MissingInputsError(ValueError):
    """A table is missing required input columns. They are never imputed, since that would mask the problem."""

    def __init__(self, missing_inputs: Sequence[str]):
        super().__init__(
            f"The table lacks these model inputs: {', '.join(missing_inputs)}"
        )
        self.absent = list(missing_inputs)


def find_missing_inputs(df: DataFrame, inputs: Sequence[ModelInput]) -> list[str]:
    column_names = {name.lower() for name in df.columns}
    return [
        model_input.feature
        for model_input in inputs
        if model_input.feature.lower() not in column_names
    ]


def require_inputs(df: DataFrame, inputs: Sequence[ModelInput]) -> None:
    if missing_inputs := find_missing_inputs(df, inputs):
        raise MissingInputsError(missing_inputs)


def _lossless_cast(model_input: ModelInput, source_type: str) -> str:
    column = sql.quote_identifier(model_input.feature)
    if source_type == model_input.data_type.lower():
        return column
    cast_expr = f"try_cast({column} AS {model_input.data_type})"
    error_prefix = sql.text(
        f"{model_input.feature} must be {model_input.data_type}, but holds "
    )
    return f"""CASE WHEN {column} IS NULL OR isnan(try_cast({column} AS double)) THEN NULL
                    WHEN {cast_expr} = {column} THEN {cast_expr} ELSE raise_error({error_prefix} || string({column})) END"""


def conform_to_signature(df: DataFrame, inputs: Sequence[ModelInput]) -> DataFrame:
    """Select the non-input columns, followed by the inputs with the signature's order, casing and types.

    When a column is cast, NaN becomes null, and a lossy cast fails the job with an error naming the column.
    """
    require_inputs(df, inputs)
    source_types = {name.lower(): data_type for name, data_type in df.dtypes}
    cast_exprs = {
        i.feature: _lossless_cast(i, source_types[i.feature.lower()]) for i in inputs
    }
    features = {name.lower() for name in cast_exprs}
    passthrough_cols = [name for name in df.columns if name.lower() not in features]
    return df.select(
        *sql.quote_identifiers(passthrough_cols), *sql.named_columns(**cast_exprs)
    )


def write_conforming_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    inputs: Sequence[ModelInput],
    output_dir: str,
) -> dict[str, list[str]]:
    """Conform and write each table that has all inputs, under its name. Return each rejected table's missing inputs."""
    rejected = {
        name: missing_inputs
        for name, df in tables.items()
        if (missing_inputs := find_missing_inputs(df, inputs))
    }
    accepted = {
        name: conform_to_signature(df, inputs)
        for name, df in tables.items()
        if name not in rejected
    }
    run_in_parallel(
        spark,
        *(
            partial(replace_table, df, f"{output_dir}/{name}")
            for name, df in accepted.items()
        ),
    )
    return rejected


def signature_report(df: DataFrame, inputs: Sequence[ModelInput]) -> DataFrame:
    """Return one row per input, with whether its column is present and its count of null or NaN values."""
    missing_inputs = find_missing_inputs(df, inputs)
    count_exprs = [
        (
            "bigint(NULL)"
            if i.feature in missing_inputs
            else f"count_if({sql.is_missing(i.feature)})"
        )
        for i in inputs
    ]
    report_rows = [
        [
            sql.text(i.feature),
            str(n + 1),
            sql.text(i.data_type),
            str(i.feature not in missing_inputs),
            f"missing[{n}]",
        ]
        for n, i in enumerate(inputs)
    ]
    return df.agg(
        *sql.named_columns(missing=f"array({', '.join(count_exprs)})")
    ).selectExpr(
        sql.stack(
            report_rows,
            ("feature", "arg_position", "data_type", "is_present", "n_missing"),
        ),
        f"{not missing_inputs} AS accepted",
    )
