"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and runs over whole tables.

The queries read ``documents``, ``pages``, ``labels`` and ``benchmark``. Vocabularies are loaded from the directory
in the ``TOKENIZER_DIR`` environment variable, and files are written to a new directory under ``spark.checkpoint.dir``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, sha2

from riskloom.llm import (
    bpe,
    decontamination,
    jaccard_join,
    quality_ranking,
    quality_rules,
    sharding,
    token_files,
    toxicity,
    url_filter,
    warc,
)
from riskloom.session import create_local_df, new_shared_path
from riskloom.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
END_ID = 1
N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
TOXIC_FROM = 0.3
# Maps each label to (number of folds, fold held out from training).
HELD_OUT_FOLDS = {"quality": (3, 1), "toxic": (4, 2)}
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _is_held_out(label: str) -> Column:
    n_folds, fold = HELD_OUT_FOLDS[label]
    return (crc32(col("doc_id").cast("string")) % n_folds == fold).alias("held_out")


def training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Return ``doc_id`` and the given column of ``labels`` as ``label``, excluding held-out documents."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out(label))
        .select("doc_id", col(label).alias("label"))
    )


def seekable_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset, length and checksum."""
    output_dir = new_shared_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, output_dir, get_vocabulary_path(WORD_TOKENIZER), END_ID, by_word=True
    )
    tokenized_docs = token_files.read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads and return the record metadata read by the split reader."""
    output_dir = new_shared_path(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), output_dir)
    records = warc.read_warc(warc.list_committed_files(spark, output_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def pairwise_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a ranker trained without the ``held_out`` labels."""
    features = quality_ranking.featurize(read_table(spark, data_dir, "documents"))
    ranker = quality_ranking.train_ranker(
        features, training_labels(spark, data_dir, "quality")
    )
    scores = quality_ranking.score_documents(features, ranker)
    return scores.select("doc_id", _is_held_out("quality"), "score", "predicted")


def template_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_documents(docs, benchmark)


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards with balanced row counts, clustered by language, source and size."""
    docs = read_table(spark, data_dir, "documents")
    content = coalesce(col("text"), lit("")).cast("binary")
    size = octet_length(content).cast("long") + RECORD_OVERHEAD_BYTES
    metadata_columns = size.alias("size"), crc32(content).alias("text_crc32")
    return sharding.assign_shards(
        docs, ["lang", "source", "n_chars"], N_SHARDS, keep=metadata_columns
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def line_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, line removal metrics and filter result."""
    evaluated = quality_rules.evaluate_documents(
        read_table(spark, data_dir, "documents")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "n_removed_lines",
        "lost_share",
        "line_faults"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest match in ``URL_RULES`` and verdict. Unmatched pages are allowed."""
    rule_records = (dict(zip(("action", "host", "path"), rule)) for rule in URL_RULES)
    rules = create_local_df(
        spark, rule_records, "action string, host string, path string"
    )
    return url_filter.evaluate_urls(read_table(spark, data_dir, "pages"), rules)


def boosted_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated toxicity score from a model trained without the ``held_out`` labels."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train_toxicity(docs, training_labels(spark, data_dir, "toxic"))
    return model.score(docs, TOXIC_FROM).select(
        "doc_id", _is_held_out("toxic"), "score", "predicted"
    )


def ngram_jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and link count (5-word shingles, Jaccard similarity >= 0.8)."""
    return jaccard_join.similarity_components(
        read_table(spark, data_dir, "documents"), count_links=True
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return the digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = bpe.encode_documents(
        docs, get_vocabulary_path(BYTE_RANKS), packed=True, round_trip=True
    )
    digests = sha2("ids", 256).alias("ids_sha256"), sha2("text", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests)
