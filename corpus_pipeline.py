"""Corpus pipeline from raw documents to token ids: quality filtering, deduplication, decontamination, byte-level BPE.

Each stage reads the output of the previous one. Results are checkpointed as Parquet under
``spark.checkpoint.dir`` before the next stage starts, so executor loss never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from riskloom.llm import (
    bpe,
    decontamination,
    jaccard_join,
    quality_ranking,
    quality_rules,
)
from riskloom.llm.queries import BYTE_RANKS, training_labels, get_vocabulary_path
from riskloom.session import materialize
from riskloom.sources.tables import read_table


def rank_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a ranker on the quality labels and drop documents that score below its threshold."""
    ranker = quality_ranking.train_ranker(
        quality_ranking.featurize(docs), training_labels(spark, sf_dir, "quality")
    )
    return quality_ranking.keep_high_quality(docs, ranker)


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that are short, repetitive or lose too much text in cleaning."""
    cleaned_df = quality_rules.clean_documents(docs)
    return (
        cleaned_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids`` and a SHA-256 digest of the decoded text for round-trip validation."""
    encoded_df = bpe.encode_documents(
        docs, get_vocabulary_path(BYTE_RANKS), round_trip=True
    )
    return encoded_df.select(
        "doc_id", "n_tokens", "ids", sha2("text", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_classifier", rank_quality),
    ("quality_rules", clean_lines),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
