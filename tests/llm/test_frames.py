from itertools import accumulate

import pyarrow as pa
from pyspark.sql.functions import col, count, lit, spark_partition_id

from riskloom.llm import batches
from riskloom.llm.batches import BoundedCache, iter_text_slices
from riskloom.llm.frames import with_global_rank, with_group_totals
from tests.helpers import assert_rows_equal


def test_group_totals_keep_skewed_key_spread_across_partitions(spark, as_if_large):
    skewed_df = spark.range(3_000).selectExpr("id", "if(id % 3 > 0, -1, id) AS key")
    totals_df = with_group_totals(
        skewed_df, ["key"], "id", last=("max", "id"), n=("sum", lit(1))
    )
    assert_rows_equal(
        totals_df,
        [(-1, n, 2_999, 2_000) if n % 3 else (n, n, n, 1) for n in range(3_000)],
    )
    partition_sizes_df = totals_df.groupBy(spark_partition_id()).agg(
        count("last").alias("rows")
    )
    assert max(row.rows for row in partition_sizes_df.collect()) < 1_500


def test_running_totals_continue_across_range_partitions(spark, as_if_large):
    ranked_df = with_global_rank(spark.range(100).repartition(3), ["id"], col("id"))
    assert_rows_equal(
        ranked_df,
        [
            (n, n, prefix_sum, 4_950)
            for n, prefix_sum in zip(range(100), accumulate(range(100), initial=0))
        ],
    )


def test_text_slices_split_batch_by_byte_size(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    texts = pa.array(["", "x" * 9, "x" * 30, "", "x", "x" * 10])
    assert [
        (text_slice.start, text_slice.stop) for text_slice in iter_text_slices(texts)
    ] == [(0, 3), (3, 5), (5, 6)]
    assert not list(iter_text_slices(texts[:0]))


def test_bounded_cache_returns_all_values_when_full():
    cache, computed_keys = BoundedCache(limit=1), []

    def compute(keys):
        computed_keys.extend(keys)
        return map(str.encode, keys)

    assert [cache.get(list(keys), compute) for keys in ("a", "bab", "ab")] == [
        [b"a"],
        [b"b", b"a", b"b"],
        [b"a", b"b"],
    ]
    assert computed_keys == ["a", "b", "b"]
