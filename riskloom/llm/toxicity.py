"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression.

In addition to a seed lexicon, lexicons are mined from the labelled data, so any language is supported. Training
is cross-fitted: a document's training features come from lexicons mined without it, and the calibration is
fitted only on out-of-fold scores.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    expr,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from riskloom.llm.batches import compute_feature_arrays, split_batches
from riskloom.llm.frames import wrap_row_in_struct, get_consistent_labels, sanitize_text
from riskloom.llm.toxicity_features import SEED_LEXICON, measure_texts, terms_in_context
from riskloom.session import run_in_parallel, create_local_df, materialize

LEXICON_FOLDS = 6
TREE_FOLDS = 3
# A term's evidence is the log-likelihood ratio of it being a toxicity marker with this precision versus neutral.
MARKER_PRECISION = 0.9
EVIDENCE_TIERS = (5.0, 10.0, 25.0)


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training parameters. Training uses a hash-based sample of at most ``max_labelled_rows`` labels."""

    max_labelled_rows: int = 30_000
    max_mined_terms: int = 20_000
    seed_lexicon: tuple[str, ...] = SEED_LEXICON
    n_trees: int = 20
    max_depth: int = 3
    learning_rate: float = 0.2
    min_leaf_rows: int = 5
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: lexicons, one GBT ensemble per fold, and a calibration of their average probability."""

    lexicons: Sequence[pa.Array]
    ensembles: Sequence[GBTClassificationModel]
    calibration: IsotonicRegressionModel

    def _scored(self, docs: DataFrame) -> DataFrame:
        df = wrap_row_in_struct(
            docs,
            features=_build_feature_vector(docs.sparkSession, self.lexicons),
            raw=lit(0.0),
        )
        for model in self.ensembles:
            df = _with_probability(df, model).withColumn(
                "raw", col("raw") + col("p") / len(self.ensembles)
            )
        return self.calibration.transform(df)

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if ``score >= threshold``, else 0).

        Requires no shuffle. Empty texts are scored, and duplicate rows and null ids are preserved.
        """
        predicted = (col("score") >= threshold).cast("int")
        return self._scored(docs).select(
            "row.doc_id", "score", predicted.alias("predicted")
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, with all their columns."""
        return self._scored(docs).filter(col("score") < threshold).select("row.*")


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id``, ``label``), where 1 means toxic.

    Labels that are null, not 0 or 1, conflicting or for unknown documents are ignored, and texts are deduplicated.
    With no labels every score is 0; with too few to fit trees, scores approximate the fraction of toxic labels.
    """
    spark = docs.sparkSession
    sample_df = _sample_labelled_texts(docs, labels, config)
    evidence = _mine_terms(sample_df, config.max_mined_terms)

    def featurize_fold(fold: int) -> DataFrame:
        features = _build_feature_vector(spark, _build_lexicons(evidence, fold, config))
        return sample_df.filter(col("fold") == fold).withColumn("features", features)

    features_df = reduce(DataFrame.union, map(featurize_fold, range(LEXICON_FOLDS)))
    # The sample size is bounded, and a single sorted partition makes the trees independent of the cluster layout.
    training_df = materialize(
        features_df.drop("text").repartition(1).sortWithinPartitions("text_hash")
    )

    def fit_fold(fold: int) -> tuple[GBTClassificationModel, DataFrame] | None:
        is_held_out = col("fold") % TREE_FOLDS == fold
        if training_df.filter(~is_held_out).select("label").distinct().count() < 2:
            return None
        model = GBTClassifier(
            maxIter=config.n_trees,
            maxDepth=config.max_depth,
            stepSize=config.learning_rate,
            minInstancesPerNode=config.min_leaf_rows,
            maxBins=128,
            seed=config.seed,
        ).fit(training_df.filter(~is_held_out))
        return model, _with_probability(
            training_df.filter(is_held_out), model
        ).selectExpr("p AS raw", "label")

    fold_results = list(
        filter(
            None,
            run_in_parallel(
                spark, *(partial(fit_fold, fold) for fold in range(TREE_FOLDS))
            ),
        )
    )
    # A synthetic point at each end of the score range keeps the calibration defined even with little or no data.
    calibration_df = create_local_df(
        spark,
        [{"raw": 0.0, "label": 0.0}, {"raw": 1.0, "label": 1.0}],
        "raw double, label double",
    )
    for held_out_df in [scores_df for _, scores_df in fold_results] or [
        training_df.selectExpr("0D AS raw", "label")
    ]:
        calibration_df = calibration_df.unionByName(held_out_df)
    calibration = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(
        calibration_df
    )
    return ToxicityModel(
        _build_lexicons(evidence, LEXICON_FOLDS, config),
        [model for model, _ in fold_results],
        calibration,
    )


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, config: ToxicityTrainingConfig
) -> DataFrame:
    """Sample distinct labelled texts and assign each to a fold. The sample limit also bounds the broadcast size."""
    valid_labels_df = materialize(get_consistent_labels(labels))
    sample_key = pmod(xxhash64("doc_id", lit(config.seed)), lit(1 << 40)) / (1 << 40)
    candidates_df = valid_labels_df.filter(
        sample_key * valid_labels_df.count() < 2 * config.max_labelled_rows
    )
    sampled_labels_df = candidates_df.orderBy(sample_key, "doc_id").limit(
        config.max_labelled_rows
    )
    texts_df = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    deduplicated_df = texts_df.groupBy("text").agg(F.round(avg("label")).alias("label"))
    hashed_df = deduplicated_df.withColumn(
        "text_hash", xxhash64("text", lit(config.seed))
    )
    return materialize(
        hashed_df.withColumn("fold", pmod("text_hash", lit(LEXICON_FOLDS)).cast("int"))
    )


def _mine_terms(sample_df: DataFrame, limit: int) -> pa.Table:
    """Return the top ``limit`` terms by evidence, with one column per held-out fold and a last one for all folds.

    In toxic texts a term counts once per distinct context, so near-duplicate texts do not inflate its evidence.
    """
    occurrences_df = sample_df.select("text", "label", "fold").mapInArrow(
        lambda batches: map(terms_in_context, split_batches(batches)),
        "label double, fold int, term string, context long",
    )
    context = expr("if(label = 1, context, fold) AS context")
    grouped_by_context = occurrences_df.filter("term != ''").groupBy(
        "term", "label", context
    )
    context_counts_df = grouped_by_context.agg(
        expr("bit_or(shiftleft(1, fold)) AS folds"),
        expr("if(label = 1, 1, count(*)) AS uses"),
    )
    held_out_folds = range(LEXICON_FOLDS + 1)
    count_exprs = [
        expr(
            f"sum(if(label = {label} AND getbit(folds, {fold}) = 0, uses, 0)) AS {name}_{fold}"
        )
        for fold in held_out_folds
        for label, name in enumerate(("clean", "toxic"))
    ]
    term_counts_df = materialize(context_counts_df.groupBy("term").agg(*count_exprs))
    n_clean, n_toxic = (
        n or 0
        for n in term_counts_df.agg(
            F.sum(f"clean_{held_out_folds[-1]}"), F.sum(f"toxic_{held_out_folds[-1]}")
        ).first()
    )
    base_rate = min((n_toxic + 1) / (n_toxic + n_clean + 2), MARKER_PRECISION)
    toxic_weight = math.log(MARKER_PRECISION / base_rate)
    clean_weight = math.log((1 - MARKER_PRECISION) / (1 - base_rate))
    evidence_cols = {
        str(fold): col(f"toxic_{fold}") * toxic_weight
        + col(f"clean_{fold}") * clean_weight
        for fold in held_out_folds
    }
    max_evidence = greatest(*evidence_cols.values())
    top_terms_df = (
        term_counts_df.filter(max_evidence >= EVIDENCE_TIERS[0])
        .orderBy(max_evidence.desc(), "term")
        .limit(limit)
    )
    return (
        top_terms_df.withColumns(evidence_cols).select("term", *evidence_cols).toArrow()
    )


def _build_lexicons(
    evidence: pa.Table, held_out_fold: int, config: ToxicityTrainingConfig
) -> list[pa.Array]:
    """Return the seed lexicon plus high-evidence terms, the seed lexicon alone, and one lexicon per evidence tier."""
    seed_terms = pa.array(config.seed_lexicon, pa.string())
    terms = evidence["term"].combine_chunks()
    tiers = [
        terms.filter(
            pc.greater_equal(evidence[str(held_out_fold)].combine_chunks(), threshold)
        )
        for threshold in EVIDENCE_TIERS
    ]
    return [pa.concat_arrays([seed_terms, tiers[1]]), seed_terms, *tiers]


def _build_feature_vector(spark: SparkSession, lexicons: Sequence[pa.Array]) -> Column:
    broadcast_lexicons = spark.sparkContext.broadcast(list(lexicons))

    @arrow_udf("array<double>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            compute_feature_arrays(
                texts, partial(measure_texts, lexicons=broadcast_lexicons.value)
            )
            for texts in batches
        )

    # Mark the UDF nondeterministic so Spark does not inline it into every expression that uses its result.
    return array_to_vector(extract_features.asNondeterministic()(sanitize_text()))


def _with_probability(df: DataFrame, model: GBTClassificationModel) -> DataFrame:
    scored_df = model.transform(df).withColumn("p", vector_to_array("probability")[1])
    return scored_df.drop("rawPrediction", "probability", "prediction")
