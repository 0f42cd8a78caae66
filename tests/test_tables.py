from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from riskloom.session import new_shared_path
from riskloom.sources.files import Journal
from riskloom.sources.tables import (
    AppendLog,
    KeyedTable,
    PartitionedTable,
    open_table,
    replace_table,
)
from tests.helpers import assert_rows_equal, day, create_df


def test_append_is_idempotent_per_entry_name(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path / "log"), "id bigint")
    assert log.read().isEmpty()
    assert log.append(spark.range(2), "first")
    assert not log.append(spark.range(5), "first")
    log.append(spark.range(1))
    assert_rows_equal(log.read(), [(0,), (1,), (0,)])


def test_failed_append_commits_nothing(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path / "log"), "id bigint")
    with pytest.raises(PySparkException):
        log.append(
            spark.range(100).selectExpr("if(id = 99, raise_error('lost'), id) AS id"),
            "first",
        )
    assert log.read().isEmpty() and not log.has("first")


def test_append_log_preserves_existing_parquet_data(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "log"))
    log = AppendLog(spark, str(tmp_path / "log"), "id bigint")
    log.append(spark.range(1, 2))
    assert_rows_equal(log.read(), [(0,), (1,)])


def test_replace_table_refuses_to_overwrite_its_source_or_unrelated_files(
    spark, tmp_path
):
    path = str(tmp_path / "a table")
    replace_table(spark.range(3), path)
    stored_df = replace_table(spark.range(1), path)
    with pytest.raises(ValueError, match="read from it"):
        replace_table(stored_df, path)
    with pytest.raises(FileExistsError):
        replace_table(spark.range(1), str(tmp_path))
    assert_rows_equal(open_table(spark, path), [(0,)])


def test_replace_table_backs_up_old_data_and_changes_nothing_on_failure(
    spark, tmp_path
):
    path = str(tmp_path / "scores")
    replace_table(spark.range(2), path)
    replace_table(spark.range(5, 6), f"{path}/")
    with pytest.raises(PySparkException):
        replace_table(
            spark.range(100).selectExpr("if(id = 99, raise_error('lost'), id) AS id"),
            path,
        )
    assert_rows_equal(open_table(spark, path), [(5,)])
    (backup_path,) = (tmp_path / "_replaced" / "scores").iterdir()
    assert_rows_equal(open_table(spark, str(backup_path)), [(0,), (1,)])


def test_nested_partitions_with_special_characters_and_nulls_are_replaced_and_backed_up(
    spark, tmp_path
):
    schema = "segment string, day date, n int"
    table = PartitionedTable(spark, str(tmp_path), schema, ["segment", "day"])
    table.replace_partitions(
        create_df(
            spark,
            schema,
            [("a/b: 5%", day(1), 1), ("a/b: 5%", day(2), 2), (None, None, 3)],
        )
    )
    table.replace_partitions(
        create_df(spark, schema, [("a/b: 5%", day(2), 20), (None, None, 30)])
    )
    assert_rows_equal(
        table.read(),
        [("a/b: 5%", day(1), 1), ("a/b: 5%", day(2), 20), (None, None, 30)],
    )
    assert len(list((tmp_path / "_replaced").rglob("*.parquet"))) == 2


def test_upsert_keeps_latest_row_per_key(spark, tmp_path):
    schema = "key string, time int, value string"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], ["time"])
    table.upsert(create_df(spark, schema, [("a", 2, "new"), ("b", None, "undated")]))
    table.upsert(create_df(spark, schema, [("a", 1, "old"), ("b", 1, "dated")]))
    assert_rows_equal(table.read(), [("a", 2, "new"), ("b", 1, "dated")])
    assert_rows_equal(
        table.read(create_df(spark, "key string", [("b",), ("b",)])),
        [("b", 1, "dated")],
    )


def test_replace_partitions_preserves_other_partitions(spark, tmp_path):
    schema = "day date, n int"
    table = PartitionedTable(spark, str(tmp_path / "daily"), schema, ["day"])
    table.replace_partitions(
        create_df(spark, schema, [(day(1), 1), (day(2), 1), (day(2), 2)])
    )
    table.replace_partitions(create_df(spark, schema, [(day(2), 5)]))
    table.replace_partitions(create_df(spark, schema, []))
    assert_rows_equal(table.read(), [(day(1), 1), (day(2), 5)])


def test_replace_table_creates_missing_catalog_namespace(spark):
    replace_table(spark.range(3), "fresh_namespace.numbers")
    replace_table(spark.range(1), "fresh_namespace.numbers")
    assert_rows_equal(open_table(spark, "fresh_namespace.numbers"), [(0,)])


def test_journal_preserves_record_order_and_is_readable_as_json(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    assert journal.latest() is None
    for number in range(11):
        journal.add({"number": number, "note": "größer"})
    assert [record["number"] for record in journal.records()] == list(range(11))
    assert journal.latest() == {"number": 10, "note": "größer"}
    assert spark.read.json(str(tmp_path / "journal")).count() == 11


def mock_cluster_session(checkpoint_dir):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: checkpoint_dir)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_path_requires_checkpoint_dir_on_cluster():
    assert new_shared_path(mock_cluster_session("hdfs:///shared/"), "step").startswith(
        "hdfs:///shared/riskloom/step-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_shared_path(mock_cluster_session(None), "step")


def test_compacted_table_reads_only_snapshot_and_later_entries(spark, tmp_path):
    schema = "key int, version int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], ["version"])
    for version in (1, 2):
        table.upsert(
            create_df(spark, schema, [(1, version), (2, version)]), f"run-{version}"
        )
    table.compact()
    assert not table.upsert(create_df(spark, schema, [(1, 9)]), "run-2")
    table.upsert(create_df(spark, schema, [(2, 3)]), "run-3")
    assert_rows_equal(table.history.read(), [(1, 2), (2, 2), (2, 3)])
    assert_rows_equal(table.read(create_df(spark, "key int", [(2,)])), [(2, 3)])
