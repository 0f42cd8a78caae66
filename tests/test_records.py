import pytest

from riskloom.operators.decisions import review_queue
from riskloom.operators.records import skew_safe_join, filter_new_keys, prune_history
from riskloom.operators.skew import ROWS_PER_TASK_SETTING
from tests.helpers import (
    assert_rows_equal,
    at,
    day,
    get_executed_plan,
    create_df,
    settings,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key"
    return spark.range(0, 24_000, numPartitions=8).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, skewed, how):
    lookup_df = create_df(
        spark,
        "key string, extra int",
        [("hot", 1), ("4", 2), (None, 3), ("unknown", 4)],
    )
    assert_rows_equal(
        skew_safe_join(skewed, lookup_df, "key", how),
        skewed.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_hot_and_null_keys_across_partitions(
    spark, as_if_large, skewed
):
    with settings(spark, {ROWS_PER_TASK_SETTING: "2000"}):
        joined_df = skew_safe_join(skewed, skewed.groupBy("key").count(), "key")
    rows = joined_df.selectExpr(
        "key", "count", "spark_partition_id() AS task"
    ).collect()
    for key in ("hot", None):
        assert len({row.task for row in rows if row.key == key}) >= 4


def test_null_key_in_history_does_not_filter_out_new_keys(spark):
    applicants_df = create_df(
        spark, "id string", [("A",), ("a",), ("A ",), ("",), (None,)]
    )
    history_df = create_df(spark, "id string", [("A",), ("A",), (None,)])
    assert_rows_equal(
        filter_new_keys(applicants_df, history_df, "id"), [("a",), ("A ",), ("",)]
    )


def test_review_queue_is_sorted_and_ties_share_rank(spark):
    queue_df = review_queue(
        create_df(spark, "prob_default double", [(0.1,), (0.9004,), (0.5,), (0.8996,)])
    )
    assert [tuple(row) for row in queue_df.collect()] == [
        (0.9, 1),
        (0.9, 1),
        (0.5, 3),
        (0.1, 4),
    ]


def test_filter_new_keys_prunes_and_filters_history_before_shuffle(spark, tmp_path):
    spark.range(100_000).write.parquet(str(tmp_path / "log"))
    history_df = spark.read.parquet(str(tmp_path / "log"))
    batch_df = create_df(spark, "id long", [(5_000,), (200_000,), (None,)])
    assert prune_history(history_df, batch_df, "id").count() == 1
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        new_keys_df = filter_new_keys(batch_df, history_df, "id")
        plan_above_scan, scan = get_executed_plan(new_keys_df).split("FileScan")
    assert (
        "BroadcastHashJoin"
        in plan_above_scan.rpartition("Exchange hashpartitioning")[2]
    )
    assert "GreaterThanOrEqual(id,5000)" in scan
    assert_rows_equal(new_keys_df, [(200_000,)])
