"""Gradient-boosted tree training, using Spark ML or, for large datasets, boosting over binned blocks."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions import sql
from riskloom.models.boosting import BoostingParams, fit_boosted_trees, suits_blocks
from riskloom.models.preprocessing import FeatureStatistics
from riskloom.models.version import ModelInput, ModelVersion, Node, Tree
from riskloom.operators.sampling import filter_labelled, with_sampling_hash
from riskloom.session import checkpoint, new_shared_path

# Spark ML trees don't support missing values, so they train on this sentinel, which is below every real value.
# A split can then isolate missing values, and they go left at every other split.
_MISSING_SENTINEL = -1e300
# Task count and rows per task both grow with the square root of the row count, between these two task sizes.
_ROWS_FOR_ONE_TASK = 5_000
_MAX_ROWS_PER_TASK = 1_000_000


def train(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    params: BoostingParams = BoostingParams(),
    fill_and_scale: bool = False,
) -> ModelVersion:
    """Fit an unnamed model version on all rows labelled 0 or 1. Non-finite values are treated as missing.

    With ``fill_and_scale``, mean imputation and standard scaling are also fitted on these rows,
    and the version applies both at scoring time.
    """
    return TrainingSet(rows, features, label, fill_and_scale).train(params)


class TrainingSet:
    """Labelled training data, preprocessed and checkpointed once for reuse across fits."""

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        label: str,
        fill_and_scale: bool = False,
    ):
        train_df = filter_labelled(rows, label)
        self.features = features
        self.label = label
        self.inputs = _fit_inputs(train_df, features, fill_and_scale)
        self.n_rows = train_df.count()
        self.examples = _prepare_examples(train_df, self.n_rows, self.inputs, label)

    def train(self, params: BoostingParams) -> ModelVersion:
        if suits_blocks(self.n_rows, params):
            trees = fit_boosted_trees(self.examples, self.n_rows, self.features, params)
        else:
            trees = self._fit_classifier(params)
        return ModelVersion(
            name="",
            inputs=self.inputs,
            trees=trees,
            infinite_is_missing=True,
            source_columns=(*self.features, self.label),
        )

    def _fit_classifier(self, params: BoostingParams) -> tuple[Tree, ...]:
        classifier = GBTClassifier(
            maxIter=params.n_estimators,
            maxDepth=params.max_depth,
            stepSize=params.learning_rate,
            subsamplingRate=params.subsample,
            featureSubsetStrategy=str(float(params.colsample)),
            minInstancesPerNode=params.min_leaf_rows,
            maxBins=params.max_bins,
            seed=params.seed,
        )
        assembler = VectorAssembler(
            inputCols=self.examples.columns[:-1], outputCol="features"
        )
        assembled_df = assembler.transform(self.examples).select("features", "label")
        return _export_trees(
            assembled_df.sparkSession, classifier.fit(assembled_df), self.features
        )


def _fit_inputs(
    train_df: DataFrame, features: Sequence[str], fill_and_scale: bool
) -> tuple[ModelInput, ...]:
    data_types = [
        data_type
        for _, data_type in train_df.selectExpr(*sql.quote_identifiers(features)).dtypes
    ]
    if not fill_and_scale:
        return tuple(map(ModelInput, features, data_types))
    moments = FeatureStatistics.fit(train_df, features).moments.values()
    return tuple(
        ModelInput(name, data_type, m.mean, m.mean or 0.0, m.filled_deviation or 1.0)
        for name, data_type, m in zip(features, data_types, moments)
    )


def _prepare_examples(
    train_df: DataFrame, n_rows: int, inputs: Sequence[ModelInput], label: str
) -> DataFrame:
    """Return the preprocessed features followed by the label, as doubles, with deterministic partitioning.

    Spark samples rows by position within a partition, so this makes the same data and seed produce the same trees on
    any cluster. The checkpoint preserves row order when a partition is recomputed after an executor is lost.
    """
    if not n_rows:
        raise ValueError(f"No row has a {label} of 0 or 1 to learn from")
    n_partitions = math.ceil(
        max(math.sqrt(n_rows / _ROWS_FOR_ONE_TASK), n_rows / _MAX_ROWS_PER_TASK)
    )
    feature_exprs = {}
    for i, (feature, _, fill_value, center, spread) in enumerate(inputs):
        imputed_expr = f"coalesce({sql.finite(feature)}, {sql.number(fill_value)})"
        scaled_expr = f"({imputed_expr} - {sql.number(center)}) / {sql.number(spread)}"
        feature_exprs[f"x{i}"] = (
            f"greatest({scaled_expr}, {sql.number(_MISSING_SENTINEL)})"
        )
    examples_df = train_df.select(
        *sql.named_columns(
            **feature_exprs, label=f"double({sql.quote_identifier(label)})"
        )
    )
    sorted_df = (
        with_sampling_hash(examples_df, seed=0)
        .repartition(n_partitions, "_draw")
        .sortWithinPartitions("_draw")
    )
    return checkpoint(sorted_df.drop("_draw"))


def _export_trees(
    spark: SparkSession, model: GBTClassificationModel, features: Sequence[str]
) -> tuple[Tree, ...]:
    """Extract the trees by saving the model and reading it back, the only way Spark exposes all of its nodes."""
    path = new_shared_path(spark, "fit")
    model.save(path)
    node_rows = (
        spark.read.parquet(f"{path}/data")
        .toDF("tree", "node")
        .select("tree", "node.*")
        .collect()
    )
    weights = model.treeWeights
    trees = defaultdict(list)
    for row in sorted(node_rows, key=lambda row: (row.tree, row.id)):
        cover = max(1, row.rawCount)
        if row.leftChild < 0:
            # Spark's weighted sum of leaves is half the log-odds. A tree with an empty subsample predicts NaN.
            value = (
                0.0
                if math.isnan(row.prediction)
                else 2 * weights[row.tree] * row.prediction
            )
            node = Node(leaf_value=value, cover=cover)
        else:
            feature = features[row.split.featureIndex]
            threshold = row.split.leftCategoriesOrThreshold[0]
            node = Node(
                feature,
                threshold,
                True,
                row.leftChild,
                row.rightChild,
                None,
                cover,
                row.gain * cover,
            )
        trees[row.tree].append(node)
    return tuple(map(tuple, trees.values()))
