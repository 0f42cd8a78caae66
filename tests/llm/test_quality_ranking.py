from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.quality_ranking import (
    FEATURES,
    QualityRanker,
    featurize,
    fit_weights,
    keep_high_quality,
    measure_texts,
    pairs_from_labels,
    score_documents,
    train_ranker,
)
from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    words,
)

LABEL_SCHEMA = "doc_id long, label int"
VECTOR_SCHEMA = "doc_id long, features array<double>"


def generate_corrupted_text(seed):
    """Generate low-quality text using one of four corruption patterns, selected by the seed."""
    tokens = words(seed, 30 + seed % 70)
    variants = (
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        "### ".join(tokens),
        " ".join(sorted(tokens[:3] * 20)),
    )
    return variants[seed // 4 % 4]


def test_features_are_finite_and_independent_of_batching():
    texts = [text or "" for text in (*EDGE_CASE_TEXTS, "go go", "go go go go go")]
    batch_features = measure_texts(pa.array(texts))
    assert (
        batch_features.shape == (len(texts), len(FEATURES))
        and np.isfinite(batch_features).all()
    )
    assert np.array_equal(
        batch_features, np.vstack([measure_texts(pa.array([text])) for text in texts])
    )


def test_held_out_documents_are_ranked_and_filtered(spark):
    rows = [
        (i, generate_text(i, 30 + i % 90) if i % 4 else generate_corrupted_text(i))
        for i in range(300)
    ]
    dirty_labels = [(0, 1), (1, None), (2, 9), (3, 1), (None, 1), (5_000, 0)]
    labels = create_df(
        spark, LABEL_SCHEMA, [*((i, int(i % 4 > 0)) for i in range(150)), *dirty_labels]
    )
    features = featurize(create_corpus_df(spark, rows + make_edge_case_rows()))
    ranker = train_ranker(features, labels)
    scores = score_documents(features, ranker).collect()
    assert len(scores) == len(rows + make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert all(
        row.predicted == (row.doc_id % 4 > 0)
        for row in scores
        if row.doc_id in range(150, 300)
    )
    assert_rows_equal(
        keep_high_quality(create_corpus_df(spark, rows), ranker),
        [(*row, *CONFLICTING_COLUMNS) for row in rows if row[0] % 4],
    )


def test_fit_recovers_true_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 3))
    true_weights = np.array([1.5, -0.7, 0.0])
    a, b = rng.integers(300, size=(2, 6_000))
    a_wins = rng.random(6_000) < 1 / (
        1 + np.exp((vectors[b] - vectors[a]) @ true_weights)
    )
    pairs = create_df(
        spark,
        "winner long, loser long",
        zip(np.where(a_wins, a, b), np.where(a_wins, b, a)),
    )
    fitted_weights = fit_weights(
        create_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist())), pairs, ridge=0.0
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.1)


@pytest.mark.parametrize("n_good", [10, 90])
def test_pairs_use_every_label_without_growing_quadratically(spark, n_good):
    labels = create_df(spark, LABEL_SCHEMA, [(i, int(i < n_good)) for i in range(100)])
    pairs = pairs_from_labels(labels, partners=3).collect()
    assert len(set(pairs)) == len(pairs) == 270
    assert all(winner < n_good <= loser for winner, loser in pairs)
    assert len(Counter(doc_id for pair in pairs for doc_id in pair)) == 100


@pytest.mark.parametrize(
    ("share", "n_rejected"), [(0.0, 0), (0.3, 30), (0.7, 50), (1.0, 100)]
)
def test_threshold_matches_quantile_without_splitting_ties(spark, share, n_rejected):
    features = create_df(
        spark, VECTOR_SCHEMA, [(i, [min(i, 50) * 0.07 - 0.35]) for i in range(100)]
    )
    ranker = QualityRanker((1.0,)).cut_at_quantile(features, share)
    assert (
        score_documents(features, ranker).filter("predicted = 0").count() == n_rejected
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_text(1)), (2, None)]], ids=["no rows", "one class"]
)
def test_keeps_all_documents_without_preference_pairs(spark, rows):
    features = featurize(create_corpus_df(spark, rows))
    ranker = train_ranker(features, create_df(spark, LABEL_SCHEMA, [(1, 1)]))
    assert_rows_equal(
        score_documents(features, ranker), [(doc_id, 0.5, 1) for doc_id, _ in rows]
    )
