"""Mean imputation and standard scaling, fitted on training data and applied unchanged to other data."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions import sql
from riskloom.operators.columns import aggregate_columns
from riskloom.sources.files import Journal


class Moments(NamedTuple):
    """The mean and population standard deviation of a feature's finite values, and their fraction of all rows."""

    mean: float | None = None
    deviation: float | None = None
    finite_share: float = 0.0

    @property
    def filled_deviation(self) -> float:
        """The standard deviation after mean imputation."""
        return (self.deviation or 0.0) * math.sqrt(self.finite_share)


@dataclass(frozen=True)
class FeatureStatistics:
    moments: Mapping[str, Moments]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> "FeatureStatistics":
        finite_exprs = {name: sql.finite(name) for name in features}
        agg_exprs = {
            "mean": "avg(value)",
            "deviation": "stddev_pop(value)",
            "share": "count(value) / count(*)",
        }
        moments = {
            name: Moments(*stats)
            for name, *stats in aggregate_columns(
                train_df, finite_exprs, [], **agg_exprs
            ).collect()
        }
        return cls({name: moments.get(name, Moments()) for name in features})

    def save(self, spark: SparkSession, path: str) -> None:
        Journal(spark, path).add(
            {name: moments._asdict() for name, moments in self.moments.items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureStatistics":
        saved_stats = Journal(spark, path).latest()
        if saved_stats is None:
            raise FileNotFoundError(f"No statistics are stored at {path}")
        return cls({name: Moments(**moments) for name, moments in saved_stats.items()})

    def fill(self, df: DataFrame) -> DataFrame:
        """Cast the features to double and impute null, NaN and infinite values with the training mean."""
        imputed_exprs = {
            name: f"coalesce({sql.finite(name)}, {sql.number(m.mean)})"
            for name, m in self.moments.items()
        }
        return _with_columns(df, imputed_exprs)

    def scale(self, df: DataFrame) -> DataFrame:
        """Center the features and divide by their standard deviation, or by 1 if it is 0. Missing values stay null."""
        scaled_exprs = {
            name: f"({sql.finite(name)} - {sql.number(m.mean)}) / {sql.number(m.deviation or 1)}"
            for name, m in self.moments.items()
        }
        return _with_columns(df, scaled_exprs)


def _with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    return df.withColumns(dict(zip(expressions, sql.named_columns(**expressions))))
