import math

import pytest

from riskloom.jobs.scoring import assign_synthetic_timestamps
from riskloom.operators import sampling
from riskloom.plans import drift, training
from riskloom.sources.tables import read_table
from tests.helpers import NAN, assert_rows_equal, day, create_df

SCHEMA = "id string, a double, b double, label int"


def count_by_label_and_split(split_df):
    return {
        (row.label, row.data_split): row["count"]
        for row in split_df.groupBy("label", "data_split").count().collect()
    }


def test_split_has_exact_counts_preserves_rows_and_ignores_partitioning(spark):
    rows = [(f"id{n}", float(n), None, 0) for n in range(91)] + [
        (None, NAN, None, 0),
        (None, None, NAN, 0),
    ] * 2
    rows += [("same", 1.0, 1.0, 1)] * 5
    df = create_df(spark, SCHEMA, rows + [("x", 1.0, 1.0, None), ("y", 1.0, 1.0, 9)])
    split_df = sampling.stratified_split(df, "label")
    assert count_by_label_and_split(split_df) == {
        (0, "test"): 29,
        (0, "train"): 66,
        (1, "test"): 2,
        (1, "train"): 3,
    }
    assert_rows_equal(split_df.drop("data_split"), rows)
    assert_rows_equal(
        sampling.stratified_split(
            create_df(spark, SCHEMA, rows[::-1]).repartition(5), "label"
        ),
        split_df,
    )
    reseeded_df = sampling.stratified_split(df, "label", seed=7)
    assert (
        count_by_label_and_split(reseeded_df) == count_by_label_and_split(split_df)
        and reseeded_df.exceptAll(split_df).count() > 0
    )


def test_large_duplicate_group_is_split_proportionally(spark, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_PER_TASK", 700)
    df = spark.range(30_000).selectExpr("if(id < 10000, -1, id) AS id", "1 AS label")
    split_df = sampling.stratified_split(df, "label")
    assert count_by_label_and_split(split_df) == {
        (1, "test"): 9_000,
        (1, "train"): 21_000,
    }
    for condition in ("id = -1", "id BETWEEN 10000 AND 19999", "id >= 20000"):
        assert split_df.filter(
            f"{condition} AND data_split = 'test'"
        ).count() == pytest.approx(3_000, abs=200)


@pytest.mark.parametrize(
    "share, expected",
    [(0, {(1, "train"): 1}), (0.3, {(1, "train"): 1}), (1, {(1, "test"): 1})],
)
def test_split_handles_single_row(spark, share, expected):
    assert (
        count_by_label_and_split(
            sampling.stratified_split(
                create_df(spark, SCHEMA, [("a", 1.0, 1.0, 1)]), "label", share
            )
        )
        == expected
    )


def test_split_preserves_labelled_applications(spark, tiny_dir):
    split_df = training.stratified_split(spark, tiny_dir).drop("data_split")
    labelled_df = read_table(spark, tiny_dir, "loan_applications").filter(
        "default_18m IN (0, 1)"
    )
    assert_rows_equal(split_df, labelled_df.select(split_df.columns))


def test_snapshot_is_deterministic_sample_without_timestamp(spark, data_dir):
    source_df = read_table(spark, data_dir, "scored_applications").drop("scored_at")
    snapshot_df = drift.baseline_snapshot(spark, data_dir)
    assert snapshot_df.count() == pytest.approx(
        0.3 * source_df.count(), abs=3 * math.sqrt(source_df.count())
    )
    assert snapshot_df.exceptAll(source_df).isEmpty()
    assert_rows_equal(drift.baseline_snapshot(spark, data_dir), snapshot_df)


def test_sampling_ignores_partitioning_and_samples_duplicates_independently(spark):
    def create_duplicates_df(n_partitions):
        return spark.range(6_000, numPartitions=n_partitions).selectExpr(
            "id % 2 AS day", "id % 6 AS value"
        )

    sample_counts = [
        sampling.snapshot(create_duplicates_df(n))
        .groupBy("day", "value")
        .count()
        .collect()
        for n in (1, 7)
    ]
    assert_rows_equal(*sample_counts)
    assert all(
        n == pytest.approx(300, abs=3 * math.sqrt(1_000))
        for _, _, n in sample_counts[0]
    )
    daily_counts = [
        assign_synthetic_timestamps(create_duplicates_df(n), day(40))
        .groupBy("scored_at")
        .count()
        .collect()
        for n in (1, 7)
    ]
    assert_rows_equal(*daily_counts)
    assert [n for _, n in daily_counts[0]] == [
        pytest.approx(150, abs=math.sqrt(6_000))
    ] * 40
