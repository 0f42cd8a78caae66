"""Scoring with a model version, from the DataFrame API or from SQL.

Only the feature columns are sent to Python workers, as Arrow batches, and there is no shuffle. Spark
re-evaluates a Python UDF when a filter uses its result, so materialize scores before filtering on them.
"""

import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, posexplode

from riskloom.functions import sql
from riskloom.functions.policy import (
    DECLINE_THRESHOLD,
    CLASSIFICATION_THRESHOLD,
    decision,
)
from riskloom.models.predictor import Predictor
from riskloom.models.version import ModelVersion

MODEL_NAME = "credit_default_model"
# Fields of the prediction struct: the probabilities of non-default and default, in that order.
CLASS_FIELDS = ("output_feature_0", "output_feature_1")


def to_double_arrays(columns: Sequence[pa.Array]) -> list[np.ndarray]:
    """Convert numeric Arrow columns to float64 NumPy arrays, with nulls as NaN."""
    # Cast decimals via string: Arrow's direct cast may not round to the nearest double, which matters at a threshold.
    arrays = (
        column.cast(pa.string()) if pa.types.is_decimal(column.type) else column
        for column in columns
    )
    return [
        column.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
        for column in arrays
    ]


def probability(version: ModelVersion) -> Column:
    """Return a column with the probability of default. It is never null, even when features are missing."""
    predictor = Predictor(version)

    @arrow_udf("double")
    def default_probability(*features: pa.Array) -> pa.Array:
        return pa.array(predictor.probabilities(to_double_arrays(features)))

    return default_probability(*sql.quote_identifiers(version.features))


def count_imputed(version: ModelVersion) -> Column:
    """Count the feature values that the version imputes in each row."""
    imputed_features = [
        model_input.feature
        for model_input in version.inputs
        if model_input.fill_value is not None
    ]
    if version.infinite_is_missing:
        return expr(
            sql.count_true(f"{sql.finite(name)} IS NULL" for name in imputed_features)
        )
    return expr(sql.count_true(map(sql.is_missing, imputed_features)))


def decide(
    rows: DataFrame, version: ModelVersion, threshold: float = DECLINE_THRESHOLD
) -> DataFrame:
    """Add the version's unrounded ``prob_default`` and the policy's ``decision``."""
    scored_df = rows.withColumn("prob_default", probability(version))
    return scored_df.withColumn("decision", decision("prob_default", threshold))


def score_with_versions(
    rows: DataFrame, versions: Sequence[ModelVersion], keep: Sequence[str]
) -> DataFrame:
    """Return ``version_name`` and ``prob_default`` for each input row and version, in a single scan."""
    predictors = [Predictor(version) for version in versions]
    feature_names = list(
        dict.fromkeys(feature for version in versions for feature in version.features)
    )

    @arrow_udf("array<double>")
    def default_probabilities(*features: pa.Array) -> pa.Array:
        columns = dict(zip(feature_names, to_double_arrays(features)))
        scores = [
            predictor.probabilities([columns[i.feature] for i in predictor.inputs])
            for predictor in predictors
        ]
        return matrix_to_list_array(np.column_stack(scores))

    scores = default_probabilities(*sql.quote_identifiers(feature_names))
    labels = [sql.text(version.name) for version in versions]
    return explode_with_labels(
        rows, scores, labels, keep, "version_name", "prob_default"
    )


def staged_margins(
    rows: DataFrame, version: ModelVersion, every: int, keep: Sequence[str]
) -> DataFrame:
    """Return each row's cumulative ``margin`` at intervals of ``every`` trees, with the tree count in ``tree_no``."""
    predictor = Predictor(version)
    tree_counts = list(range(every, len(version.trees) + 1, every))
    if not tree_counts:
        return rows.selectExpr(
            *sql.quote_identifiers(keep), "0 AS tree_no", "0D AS margin"
        ).filter("false")

    @arrow_udf("array<double>")
    def margins_by_stage(*features: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            predictor.margins(to_double_arrays(features), tree_counts)
        )

    labels = [str(count) for count in tree_counts]
    return explode_with_labels(
        rows,
        margins_by_stage(*sql.quote_identifiers(version.features)),
        labels,
        keep,
        "tree_no",
        "margin",
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def explode_with_labels(
    rows: DataFrame,
    array_col: Column,
    labels: Sequence[str],
    keep: Sequence[str],
    label: str,
    value: str,
) -> DataFrame:
    """Explode an array column and label each element with the SQL literal at the same index in ``labels``."""
    exploded_df = rows.select(
        *sql.quote_identifiers(keep), posexplode(array_col).alias("_position", value)
    )
    return exploded_df.selectExpr(
        *sql.quote_identifiers(keep),
        f"array({', '.join(labels)})[_position] AS {label}",
        value,
    )


def versioned_name(model_name: str, version_name: str) -> str:
    """Return the lowercase UDF name prefix for a version or alias, escaping special characters as hex code points."""
    return re.sub(
        r"[^a-z0-9_]",
        lambda match: f"_{ord(match[0]):x}_",
        f"{model_name}_{version_name}".lower(),
    )


def register_functions(
    spark: SparkSession, version: ModelVersion, name: str = MODEL_NAME
) -> list[str]:
    """Register a version as SQL UDFs that take its inputs positionally, and return the UDF names.

    ``<name>_predict_proba`` returns both class probabilities, and ``<name>_predict`` the predicted class.
    """
    predictor = Predictor(version)

    def score_batch(columns: Sequence[pa.Array]) -> np.ndarray:
        if len(columns) != len(predictor.inputs):
            raise TypeError(
                f"{name} takes {len(predictor.inputs)} arguments, not {len(columns)}"
            )
        return predictor.probabilities(to_double_arrays(columns))

    @arrow_udf(", ".join(f"{field} double" for field in CLASS_FIELDS))
    def predict_proba(*columns: pa.Array) -> pa.Array:
        prob_default = score_batch(columns)
        return pa.StructArray.from_arrays(
            [pa.array(1 - prob_default), pa.array(prob_default)], CLASS_FIELDS
        )

    @arrow_udf("int")
    def predict(*columns: pa.Array) -> pa.Array:
        return pa.array(
            (score_batch(columns) > CLASSIFICATION_THRESHOLD).astype(np.int32)
        )

    udfs = {f"{name}_predict_proba": predict_proba, f"{name}_predict": predict}
    for udf_name, udf in udfs.items():
        spark.udf.register(udf_name, udf)
    return list(udfs)


def score_in_sql(
    rows: DataFrame, version: ModelVersion, name: str = MODEL_NAME
) -> DataFrame:
    """Add ``prob_default`` by calling a versioned UDF from SQL. The model's unversioned UDFs are not overwritten."""
    return make_sql_scorer(rows.sparkSession, version, name)(rows)


def make_sql_scorer(
    spark: SparkSession, version: ModelVersion, name: str = MODEL_NAME
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable equivalent of ``score_in_sql``, compiling and registering the version only once."""
    udf_name, _ = register_functions(spark, version, versioned_name(name, version.name))
    score_expr = f"{udf_name}({sql.listed(version.features)}).{CLASS_FIELDS[1]}"
    return lambda rows: spark.sql(
        f"SELECT *, {score_expr} AS prob_default FROM {{rows}}", rows=rows
    )
