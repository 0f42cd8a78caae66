"""Tests for the predefined queries and the corpus pipeline, run on the smallest datasets."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from riskloom.llm import queries, queries_sql
from riskloom.llm.bpe import SPLIT_PATTERN
from riskloom.llm.transducers import parse_ranks
from riskloom.sources.tables import read_table
from tests.helpers import assert_matches_sql, assert_rows_equal, connect_duckdb
from tests.llm.corpus import create_corpus_df, make_edge_case_rows
from tests.llm.test_jaccard_join import brute_force_clusters as brute_force_components
from tests.llm.test_quality_rules import COUNT_COLUMNS, brute_force_counts
from tests.llm.test_token_files import expected_documents


@pytest.fixture(scope="module")
def rows(tiny_dir):
    return connect_duckdb(tiny_dir).sql("SELECT doc_id, text FROM documents").fetchall()


@pytest.fixture(scope="module")
def encode():
    ranks = parse_ranks(
        Path(queries.get_vocabulary_path(queries.BYTE_RANKS)).read_bytes()
    )
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(
    "name", ["warc_round_trip", "url_verdicts", "ngram_jaccard_components"]
)
def test_queries_match_reference_sql(spark, tiny_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, tiny_dir),
        connect_duckdb(tiny_dir),
        getattr(queries_sql, name.upper()),
    )


def test_token_files_match_reference_tokenizer(spark, tiny_dir, rows):
    expected = expected_documents(rows, queries.WORD_TOKENIZER, 1)
    assert_rows_equal(
        queries.seekable_token_files(spark, tiny_dir),
        [(*row[:3], zlib.crc32(row[3])) for row in expected],
    )


def test_byte_bpe_matches_tiktoken(spark, tiny_dir, rows, encode):
    encoded_docs = [np.array(encode(text), "<u4") for _, text in rows]
    expected = [
        (doc_id, len(ids), sha256(ids), sha256(text.encode()))
        for (doc_id, text), ids in zip(rows, encoded_docs)
    ]
    assert_rows_equal(queries.byte_bpe_round_trip(spark, tiny_dir), expected)


def test_rule_counts_match_brute_force(spark, tiny_dir, rows):
    assert_rows_equal(
        queries.line_quality_rules(spark, tiny_dir).select(*COUNT_COLUMNS),
        [brute_force_counts(*row) for row in rows],
    )


def test_shards_are_balanced_and_contain_every_document(spark, tiny_dir, rows):
    assignments = queries.hilbert_shards(spark, tiny_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in rows
    ]
    assert_rows_equal([row[:3] for row in assignments], expected)
    assert Counter(row.shard for row in assignments) == dict.fromkeys(
        range(40), len(rows) // 40
    )


def test_decontamination_flags_exactly_the_documents_with_benchmark_items(
    spark, data_dir
):
    contains_item_sql = "EXISTS (FROM benchmark WHERE contains(lower(documents.text), lower(benchmark.text)))"
    flagged_df = queries.template_decontamination(spark, data_dir).select(
        "doc_id", "contaminated"
    )
    assert_matches_sql(
        flagged_df,
        connect_duckdb(data_dir),
        f"SELECT doc_id, {contains_item_sql} AS contaminated FROM documents",
    )


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [
        (queries.pairwise_quality, "quality", 0.97),
        (queries.boosted_toxicity, "toxic", 0.92),
    ],
)
def test_classifiers_are_accurate_on_held_out_labels(
    spark, data_dir, query, label, least
):
    held_out_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    assert held_out_df.selectExpr(f"avg(int(predicted = {label}))").first()[0] >= least


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, tiny_dir, rows, encode, monkeypatch
):
    original_read = corpus_pipeline.read_table
    original_materialize = corpus_pipeline.materialize
    stage_outputs = []
    docs = create_corpus_df(spark, rows + make_edge_case_rows())
    monkeypatch.setattr(
        corpus_pipeline,
        "read_table",
        lambda *args: docs if "documents" in args else original_read(*args),
    )
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df: stage_outputs.append(original_materialize(df)) or stage_outputs[-1],
    )
    tokens = corpus_pipeline.run(spark, tiny_dir)

    assert all(df.columns == docs.columns for df in stage_outputs[:-1])
    ranked, cleaned, deduplicated, decontaminated = (
        df.select("doc_id", "text").collect() for df in stage_outputs[:-1]
    )
    assert (
        docs.count()
        > len(ranked)
        > len(cleaned)
        > len(deduplicated)
        > len(decontaminated)
        > len(rows) / 2
    )
    assert {row.doc_id for row in deduplicated} - {None} == {
        component_id for _, _, component_id in brute_force_components(cleaned)
    }
    benchmark_items = [
        row.text for row in original_read(spark, tiny_dir, "benchmark").collect()
    ]
    assert_rows_equal(
        decontaminated,
        [
            row
            for row in deduplicated
            if not any(item in row.text for item in benchmark_items)
        ],
    )
    assert_rows_equal(
        tokens,
        [
            (doc_id, len(encode(text)), encode(text), sha256(text.encode()))
            for doc_id, text in decontaminated
        ],
    )


def test_every_stage_handles_empty_corpus(spark, tiny_dir):
    docs = read_table(spark, tiny_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tiny_dir).count() == 0
