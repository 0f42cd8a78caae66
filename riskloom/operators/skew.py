"""Task sizing and hot key detection for handling data skew."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions import sql
from riskloom.session import tuned

ROWS_PER_TASK_SETTING = "spark.riskloom.groupRowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000
# Expected sample count for a key at the row limit, high enough to reliably detect a key at twice the limit.
SAMPLES_PER_TASK = 100
# Spark settings that control partition and batch sizes, each mapped to its byte budget per row.
_BYTES_PER_ROW = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16,
    "spark.sql.execution.arrow.maxBytesPerBatch": 16,
    "spark.sql.files.maxPartitionBytes": 64,
}
_MIN_SIZE_BYTES = 64 * 1024


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_task_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits each task or Arrow batch to about ``get_rows_per_task`` rows.

    This applies to scanned rows and value counts. Spark sizes tasks by compressed bytes, and value counts
    are roughly 20 times larger in memory.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    byte_limits = {
        key: max(_MIN_SIZE_BYTES, get_rows_per_task(spark) * row_bytes)
        for key, row_bytes in _BYTES_PER_ROW.items()
    }
    return tuned(
        spark,
        {
            key: str(limit)
            for key, limit in byte_limits.items()
            if parse_bytes(spark.conf.get(key)) > limit
        },
    )


def build_hot_key_condition(df: DataFrame, key: str) -> str | None:
    """Return a SQL predicate matching hot keys, or None if there are none. Scans the key column once.

    A key can only slow a shuffle if it has more rows than an average partition, and there are fewer such keys
    than partitions. The predicate only affects how work is distributed, so sampling error and hash collisions
    cannot change query results.
    """
    rows_per_task = get_rows_per_task(df.sparkSession)
    sample_fraction = min(1.0, SAMPLES_PER_TASK / rows_per_task)
    key_hash = f"xxhash64({sql.quote_identifier(key)})"
    key_counts_df = (
        df.selectExpr(f"{key_hash} AS hash")
        .sample(sample_fraction, seed=0)
        .groupBy("hash")
        .count()
    )
    hot_keys_df = key_counts_df.filter(
        f"count > {rows_per_task * sample_fraction}"
    ).orderBy("count", ascending=False)
    hot_hashes = [
        f"{row.hash}L"
        for row in hot_keys_df.take(get_shuffle_partitions(df.sparkSession))
    ]
    return f"{key_hash} IN ({', '.join(hot_hashes)})" if hot_hashes else None
