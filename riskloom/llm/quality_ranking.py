"""Document quality scoring with a Bradley-Terry model trained on pairwise preferences.

A document's strength is a weighted sum of its text features. The probability that it is preferred over another
is the logistic function of their strength difference. Preferences determine only these differences, so the
rejection threshold is chosen after training, at a quantile of the whole corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    xxhash64,
    zip_with,
)

from riskloom.llm.batches import TokenizedWords, as_numpy, compute_feature_arrays
from riskloom.llm.frames import with_global_rank, get_consistent_labels, sanitize_text
from riskloom.session import run_in_parallel, materialize

FEATURES = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "letter_share",
    "digit_share",
    "symbol_share",
    "shouted_words",
    "letterless_words",
    "short_words",
    "sentence_ends",
    "exclaimed_words",
    "stuttered_words",
    "repeated_trigrams",
)
# Strengths are rounded down to a step and clipped to bound the histogram size. Quantiles are exact for these values.
QUANTIZATION_STEP = 0.01
MAX_QUANTIZATION_STEPS = 50_000


def measure_texts(texts: pa.Array) -> np.ndarray:
    """Compute one row of language-independent ``FEATURES`` per text. An empty text yields all zeros."""
    words = TokenizedWords(texts)
    vocabulary = words.distinct
    n_words = np.maximum(words.counts, 1)
    lengths = as_numpy(pc.utf8_length(vocabulary))
    n_chars = np.maximum(words.total(lengths), 1)
    non_letters = pc.replace_substring_regex(vocabulary, r"[\pL\pM]+", "")
    n_letters = lengths - as_numpy(pc.utf8_length(non_letters))
    repeats_previous = np.zeros(len(words.code))
    repeats_previous[1:] = (words.code[1:] == words.code[:-1]) & (
        words.text[1:] == words.text[:-1]
    )
    n_distinct_trigrams = np.array([len(trigrams) for trigrams in words.ngram_sets(3)])
    return np.column_stack(
        [
            np.log(n_words),
            np.log(n_chars / n_words),
            np.log1p(words.counts / (as_numpy(pc.count_substring(texts, "\n")) + 1)),
            words.total(n_letters) / n_chars,
            words.total(pc.count_substring_regex(non_letters, r"\pN")) / n_chars,
            words.total(pc.count_substring_regex(non_letters, r"[\pS#%&*@\\_{}]"))
            / n_chars,
            words.total(as_numpy(pc.utf8_is_upper(vocabulary)) & (n_letters > 1))
            / n_words,
            words.total(n_letters == 0) / n_words,
            words.total((n_letters > 0) & (lengths <= 3)) / n_words,
            words.total(pc.match_substring_regex(non_letters, r"[.?。]$")) / n_words,
            words.total(pc.ends_with(vocabulary, "!")) / n_words,
            words.total_of_occurrences(repeats_previous) / n_words,
            np.maximum(words.counts - 2 - n_distinct_trigrams, 0) / n_words,
        ]
    )


def text_features() -> Column:
    """Return the ``FEATURES`` of the ``text`` column as an array column."""

    @arrow_udf("array<double>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (compute_feature_arrays(texts, measure_texts) for texts in batches)

    return extract_features(sanitize_text())


def featurize(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``features`` for each row, materialized so that the texts are read only once."""
    return materialize(docs.select("doc_id", text_features().alias("features")))


def pairs_from_labels(labels: DataFrame, partners: int = 3, seed: int = 0) -> DataFrame:
    """Build preference pairs of a ``winner`` with ``label`` 1 and a ``loser`` with ``label`` 0.

    Both classes are ordered randomly, and each majority-class document is paired round-robin with ``partners``
    minority-class documents. Every document is used, and the pair count is linear in the labels, not quadratic.
    """
    valid_labels = materialize(
        get_consistent_labels(labels).withColumn("draw", xxhash64("doc_id", lit(seed)))
    )
    minority_count = min(
        valid_labels.agg(
            count_if(col("label") == 1), count_if(col("label") == 0)
        ).first()
    )

    def rank_class(label: int) -> DataFrame:
        return with_global_rank(
            valid_labels.filter(col("label") == label), ["draw", "doc_id"]
        )

    winners, losers = run_in_parallel(
        labels.sparkSession, lambda: rank_class(1), lambda: rank_class(0)
    )
    n_buckets = max(minority_count, 1)
    bucket_ids = array(
        *(
            (col("rank") + offset) % n_buckets
            for offset in range(min(partners, n_buckets))
        )
    )
    bucketed_winners = winners.select(
        col("doc_id").alias("winner"), explode(bucket_ids).alias("table")
    )
    return bucketed_winners.join(
        losers.selectExpr("doc_id AS loser", f"rank % {n_buckets} AS table"), "table"
    ).drop("table")


def fit_weights(
    features: DataFrame, pairs: DataFrame, ridge: float = 0.002
) -> tuple[float, ...]:
    """Fit a logistic regression on the pairs' feature differences. Return all-zero weights if no pair is usable."""
    sides = {
        side: features.selectExpr(f"doc_id AS {side}", f"features AS of_{side}")
        for side in ("winner", "loser")
    }
    pair_features = (
        pairs.select("winner", "loser")
        .join(sides["winner"], "winner")
        .join(sides["loser"], "loser")
    )
    # Emit each pair in both directions, which leaves the loss unchanged and gives the solver the two classes it needs.
    symmetric_pairs = pair_features.withColumn("label", explode(lit([0.0, 1.0])))
    difference = zip_with(
        "of_winner",
        "of_loser",
        lambda winner, loser: (winner - loser) * (2 * col("label") - 1),
    )
    differences = materialize(
        symmetric_pairs.select("label", difference.alias("difference"))
    )
    if differences.isEmpty():
        return (0.0,) * len(FEATURES)
    estimator = LogisticRegression(fitIntercept=False, regParam=ridge, maxIter=100)
    model = estimator.fit(
        differences.select("label", array_to_vector("difference").alias("features"))
    )
    # Round away floating-point noise caused by the nondeterministic order in which task results are summed.
    return tuple(np.round(model.coefficients.toArray(), 5).tolist())


@dataclass(frozen=True)
class QualityRanker:
    """A linear ranker with feature ``weights`` and a threshold ``cut``, the minimum strength to keep a document."""

    weights: tuple[float, ...]
    cut: float = 0.0

    def strength(self, features: Column) -> Column:
        products = zip_with(
            features, lit(list(self.weights)), lambda value, weight: value * weight
        )
        return aggregate(products, lit(0.0), lambda acc, product: acc + product)

    def score(self, features: Column) -> Column:
        """Return the probability of being preferred over a document whose strength equals the threshold."""
        return 1 / (1 + exp(self.cut - self.strength(features)))

    def cut_at_quantile(
        self, features: DataFrame, reject_share: float
    ) -> "QualityRanker":
        """Return a ranker whose threshold rejects at most ``reject_share`` of all rows. Ties are never split."""
        bins, (counts,) = self._histogram(features, count("*"))
        if not len(bins):
            return self
        n_rejected_bins = np.searchsorted(
            np.cumsum(counts) / counts.sum(), reject_share, "right"
        )
        return QualityRanker(
            self.weights, float(_get_candidate_thresholds(bins)[n_rejected_bins])
        )

    def best_reject_share(self, features: DataFrame, labels: DataFrame) -> float:
        """Return the corpus quantile that minimizes misclassified labels. Ties go to the most central threshold."""
        label_counts = (count_if(col("label") == label) for label in (1, 0))
        with_labels = features.join(get_consistent_labels(labels), "doc_id", "left")
        bins, (counts, positives, negatives) = self._histogram(
            with_labels, count("*"), *label_counts
        )
        if not (positives.any() and negatives.any()):
            return 0.0
        thresholds = _get_candidate_thresholds(bins)
        errors = np.r_[0, np.cumsum(positives - negatives)]
        best = np.flatnonzero(errors == errors.min())
        n_rejected_bins = best[
            np.argmin(
                np.abs(
                    thresholds[best] - (thresholds[best[0]] + thresholds[best[-1]]) / 2
                )
            )
        ]
        return float(counts[:n_rejected_bins].sum() / counts.sum())

    def _histogram(
        self, features: DataFrame, *count_exprs: Column
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        unclipped = floor(self.strength(col("features")) / QUANTIZATION_STEP)
        bin_index = greatest(
            least(unclipped, lit(MAX_QUANTIZATION_STEPS)), lit(-MAX_QUANTIZATION_STEPS)
        )
        bins, *columns = (
            features.groupBy(bin_index.alias("step"))
            .agg(*count_exprs)
            .toArrow()
            .sort_by("step")
            .columns
        )
        return bins.to_numpy(), [column.to_numpy() for column in columns]


def _get_candidate_thresholds(bins: np.ndarray) -> np.ndarray:
    """Return the strengths at both outer edges of the non-empty bins and at the midpoint of each gap between them."""
    return (
        np.r_[bins[0], (bins[:-1] + 1 + bins[1:]) / 2, bins[-1] + 1] * QUANTIZATION_STEP
    )


def train_ranker(
    features: DataFrame, labels: DataFrame, reject_share: float | None = None
) -> QualityRanker:
    """Train a ranker on ``labels`` (``doc_id``, ``label``) and set its threshold at the ``reject_share`` quantile.

    By default, the threshold minimizes misclassified labels. Training uses all labeled documents, and the
    quantile is computed over all rows. Labels that are null, not 0 or 1, conflicting or for unknown documents
    are ignored. If either class is missing, every score is 0.5.
    """
    matched_labels = materialize(
        labels.select("doc_id", "label").join(features, "doc_id", "left_semi")
    )
    ranker = QualityRanker(fit_weights(features, pairs_from_labels(matched_labels)))
    quantile = (
        ranker.best_reject_share(features, matched_labels)
        if reject_share is None
        else reject_share
    )
    return ranker.cut_at_quantile(features, quantile)


def score_documents(features: DataFrame, ranker: QualityRanker) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if the score is at least 0.5, else 0).

    Empty texts are scored normally, duplicate rows and null ids pass through, and empty input yields no rows.
    """
    scored = features.select("doc_id", ranker.score(col("features")).alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def keep_high_quality(docs: DataFrame, ranker: QualityRanker) -> DataFrame:
    """Return rows that score at least 0.5, with all columns. Features are recomputed to avoid shuffling the texts."""
    return docs.filter(ranker.score(text_features()) >= 0.5)
