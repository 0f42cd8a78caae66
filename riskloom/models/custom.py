"""User-defined models for logic that a single version cannot express: cascades, rules or multiple outputs."""

import io
import uuid
import zipfile
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from pathlib import Path
from typing import Any

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf

from riskloom.functions import sql
from riskloom.models.predictor import Predictor
from riskloom.models.version import ModelVersion
from riskloom.schema import FEATURE_DEFINITIONS, Feature
from riskloom.sources.files import Folder

MAX_ARTIFACT_BYTES = 1024 * 1024 * 1024


@dataclass(frozen=True)
class CustomModel:
    """A user-defined model that maps a batch of input rows to the same number of output rows.

    ``predict(batch, artifacts)`` receives the ``inputs`` as a pandas DataFrame of any length and returns the
    columns declared in the ``outputs`` schema. Artifacts that are model versions are passed as ``Predictor`` objects.
    ``code_paths`` lists the Python files or zip archives that the code imports.
    """

    predict: Callable[[pd.DataFrame, Mapping[str, Any]], pd.DataFrame]
    inputs: Sequence[str]
    outputs: str
    artifacts: Mapping[str, Any] = field(default_factory=dict)
    code_paths: Sequence[str] = ()
    name: str = ""
    metrics: Mapping[str, float | None] = field(default_factory=dict)
    comment: str | None = None

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the code, the artifacts and a copy of the helper modules to a new directory."""
        folder = Folder(spark, path)
        for code_path in map(Path, self.code_paths):
            zip_buffer = io.BytesIO(
                code_path.read_bytes() if code_path.suffix == ".zip" else b""
            )
            if code_path.suffix != ".zip":
                with zipfile.ZipFile(zip_buffer, "w") as archive:
                    archive.writestr(code_path.name, code_path.read_bytes())
            # Spark identifies distributed files by file name only, so each name must be unique.
            folder.write(f"helpers-{uuid.uuid4().hex}.zip", zip_buffer.getvalue())
        folder.write(
            "model.pickle", cloudpickle.dumps(vars(replace(self, code_paths=())))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CustomModel":
        """Load a saved model and distribute its helper modules. Unpickling executes code, so the path must be trusted.

        A session imports each module name once, so versions with different helpers need different module names.
        """
        folder = Folder(spark, path)
        for name in folder.names():
            if name.endswith(".zip"):
                spark.sparkContext.addPyFile(f"{folder.path}/{name}")
        return cls(**cloudpickle.loads(folder.read("model.pickle")))

    def apply(self, df: DataFrame) -> DataFrame:
        """Append the model's output columns to ``df``."""
        outputs = self._function(df.sparkSession)(*sql.quote_identifiers(self.inputs))
        return df.withColumn("_outputs", outputs).select(
            *sql.quote_identifiers(df.columns), "_outputs.*"
        )

    def register(self, spark: SparkSession, name: str) -> None:
        """Register the model as a SQL UDF that takes its inputs positionally and returns a struct."""
        spark.udf.register(name, self._function(spark))

    def _function(self, spark: SparkSession) -> Callable[..., Column]:
        for path in self.code_paths:
            spark.sparkContext.addPyFile(path)
        artifacts = {
            name: (
                Predictor(artifact) if isinstance(artifact, ModelVersion) else artifact
            )
            for name, artifact in self.artifacts.items()
        }
        if len(cloudpickle.dumps(artifacts)) > MAX_ARTIFACT_BYTES:
            raise ValueError(
                "The artifacts are too large to send to executors; join such data as a table"
            )
        predict, inputs = self.predict, list(self.inputs)

        @pandas_udf(self.outputs)
        def custom_predict(*columns: pd.Series) -> pd.DataFrame:
            return predict(
                pd.DataFrame(dict(zip(inputs, columns, strict=True))), artifacts
            )

        return custom_predict


def build_cascade_model(
    screening_model: ModelVersion, full_model: ModelVersion, low: float, high: float
) -> CustomModel:
    """Build a cascade that runs the full model only on rows that a cheap screening model scores in ``[low, high)``."""

    def predict(
        batch: pd.DataFrame, artifacts: Mapping[str, Predictor]
    ) -> pd.DataFrame:
        screen_prob = artifacts["screen"].predict_proba(batch)
        result = pd.DataFrame(
            {
                "screen_prob": screen_prob,
                "decided_by": "screen",
                "prob_default": screen_prob,
            }
        )
        is_borderline = (screen_prob >= low) & (screen_prob < high)
        result.loc[is_borderline, "decided_by"] = "full"
        result.loc[is_borderline, "prob_default"] = artifacts["full"].predict_proba(
            batch[is_borderline]
        )
        return result

    return CustomModel(
        predict,
        inputs=list(dict.fromkeys(screening_model.features + full_model.features)),
        outputs="screen_prob double, decided_by string, prob_default double",
        artifacts={"screen": screening_model, "full": full_model},
    )


@dataclass(frozen=True)
class RangeGuard:
    """A preprocessor that sets out-of-range values to missing or, with ``clamp``, clips them to the nearest bound."""

    clamp: bool = False
    features: Sequence[Feature] = FEATURE_DEFINITIONS

    def transform(self, batch: pd.DataFrame) -> tuple[pd.DataFrame, pd.Series]:
        """Return the cleaned features and the number of values changed per row. Missing values pass through."""
        bounds = (
            pd.DataFrame(self.features, columns=Feature._fields)
            .set_index("name")
            .reindex(batch.columns)
        )
        values = batch.astype("float64")
        out_of_range = values.lt(bounds.low) | values.gt(bounds.high)
        cleaned = (
            values.clip(bounds.low, bounds.high, axis=1)
            if self.clamp
            else values.mask(out_of_range)
        )
        return cleaned, out_of_range.sum(axis=1)


def build_guarded_model(preprocessor: RangeGuard, version: ModelVersion) -> CustomModel:
    """Build a model that preprocesses its inputs before scoring and reports the number of values changed per row."""

    def predict(batch: pd.DataFrame, artifacts: Mapping[str, Any]) -> pd.DataFrame:
        cleaned, n_changed = artifacts["preprocessor"].transform(batch)
        return pd.DataFrame(
            {
                "prob_default": artifacts["model"].predict_proba(cleaned),
                "n_changed": n_changed,
            }
        )

    artifacts = {"preprocessor": preprocessor, "model": version}
    return CustomModel(
        predict, version.features, "prob_default double, n_changed int", artifacts
    )
