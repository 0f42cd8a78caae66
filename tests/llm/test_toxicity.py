import random

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import toxicity
from riskloom.llm.toxicity import ToxicityTrainingConfig, train_toxicity
from riskloom.llm.toxicity_features import measure_texts, normalize_terms
from tests.helpers import assert_rows_equal, get_executed_plan, create_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    words,
)

LABEL_SCHEMA = "doc_id long, label int"
# All toxic text in these tests is synthetic. These three terms are in no lexicon, so training must mine them.
INVENTED_INSULTS = ["zorgle", "blivet", "snarfu"]


def generate_toxic_text(seed):
    rng = random.Random(seed)
    tokens = words(seed, 60)
    for insult in rng.sample(
        INVENTED_INSULTS if seed % 2 else ["idiot", "m0r0n", "Loser!"], 2
    ):
        tokens.insert(rng.randrange(60), insult)
    return " ".join(tokens)


ROWS = [
    (i, " ".join(words(i, 62)) if i % 5 else generate_toxic_text(i)) for i in range(500)
]


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [
        (2_000 + i, f"harmless marker words {generate_toxic_text(0)} {i}")
        for i in range(30)
    ]
    valid_labels = [
        *((i, int(i % 5 == 0)) for i in range(350)),
        *((doc_id, 1) for doc_id, _ in near_duplicates),
    ]
    labels = create_df(
        spark,
        LABEL_SCHEMA,
        [*valid_labels, (1, 1), (2, None), (3, 9), (None, 1), (1_000, 0), (9_999, 1)],
    )
    return train_toxicity(
        create_corpus_df(spark, ROWS + near_duplicates + make_edge_case_rows()),
        labels,
        ToxicityTrainingConfig(n_trees=5),
    )


def test_obfuscated_terms_are_normalized_and_flagged():
    normalized, is_obfuscated = normalize_terms(
        pa.array(["Idiot,", "1d10t", "s.c.u.m.", "stuuupid!", "2024", "...", "don't"])
    )
    assert normalized.to_pylist() == [
        "idiot",
        "idiot",
        "scum",
        "stupid",
        "2024",
        "",
        "don't",
    ]
    assert is_obfuscated.tolist() == [False, True, True, True, False, False, False]


def test_context_windows_do_not_cross_document_boundaries():
    texts = [
        "you utter 1d10t, idiot",
        "thank you",
        "idiot " + "word " * 60 + "idiot",
        "",
    ]
    features = measure_texts(pa.array(texts), [pa.array(["idiot"])])
    hit_counts, _, _, burst_counts, targeted_counts = features.T[:5].tolist()
    assert (hit_counts, burst_counts, targeted_counts) == (
        [2, 0, 2, 0],
        [2, 0, 1, 0],
        [2, 0, 0, 0],
    )
    assert not features[-1].any()


def test_classifies_held_out_documents_with_calibrated_scores(spark, model):
    scores = model.score(create_corpus_df(spark, ROWS[350:]), 0.3).collect()
    assert all(row.predicted == (row.doc_id % 5 == 0) for row in scores)
    assert np.mean([row.score for row in scores]) == pytest.approx(0.2, abs=0.03)


def test_mines_unknown_insults_but_not_terms_from_near_duplicates(model):
    mined_terms = set(model.lexicons[0].to_pylist())
    assert mined_terms >= set(INVENTED_INSULTS) and "harmless" not in mined_terms


def test_edge_case_rows_are_scored_and_filter_preserves_columns(spark, model):
    scores = model.score(create_corpus_df(spark, make_edge_case_rows())).collect()
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= row.score < 0.3 for row in scores
    )
    assert_rows_equal(
        model.drop_toxic(create_corpus_df(spark, ROWS[400:])),
        [(*row, *CONFLICTING_COLUMNS) for row in ROWS[400:] if row[0] % 5],
    )
    assert model.score(create_corpus_df(spark, [])).count() == 0


def test_scoring_plan_has_one_udf_pass_and_no_shuffle(spark, model, tiny_dir):
    plan = get_executed_plan(
        model.score(spark.read.parquet(f"{tiny_dir}/documents.parquet"))
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_training_sample_size_is_capped(spark):
    labels = create_df(spark, LABEL_SCHEMA, [(doc_id, 0) for doc_id, _ in ROWS])
    assert (
        toxicity._sample_labelled_texts(
            create_corpus_df(spark, ROWS),
            labels,
            ToxicityTrainingConfig(max_labelled_rows=40),
        ).count()
        == 40
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_text(1)), (2, None)]], ids=["no rows", "one class"]
)
def test_predicts_non_toxic_without_positive_examples(spark, rows):
    untrained_model = train_toxicity(
        create_corpus_df(spark, rows), create_df(spark, LABEL_SCHEMA, [(1, 0), (2, 0)])
    )
    assert_rows_equal(
        untrained_model.score(create_corpus_df(spark, [(7, "idiot")])), [(7, 0.0, 0)]
    )
