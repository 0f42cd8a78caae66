"""Queries that load credit bureau CSV extracts. Each first writes the stored lines to files in a staging directory."""

import datetime
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions import sql
from riskloom.operators.records import skew_safe_join
from riskloom.schema import BUREAU_EXTRACT_SCHEMA
from riskloom.session import materialize, new_shared_path
from riskloom.sources.csv_files import CsvTable, stage_lines, staged_files
from riskloom.sources.tables import read_table
from riskloom.streaming.ingest import CsvIngest
from riskloom.streaming.replay import Replay

SECOND_LOAD_START_DATE = datetime.date(2024, 1, 21)


class _InjectedFailure(Exception):
    """Raised to simulate a load failure just before the commit."""


def csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all well-formed lines as typed rows, mapping fields to columns by position."""
    return _load(
        read_table(spark, data_dir, "bureau_extract_lines"), by_name=False
    ).rows.read()


def csv_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines rejected by the last load, with rejection reasons, for the supplier to fix."""
    return (
        _load(read_table(spark, data_dir, "bureau_extract_lines"), by_name=False)
        .rejected()
        .drop("load_id")
    )


def csv_match_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed rows from all files that have a header, mapping fields to columns by header name."""
    return _load(
        read_table(spark, data_dir, "bureau_extract_lines"), by_name=True
    ).rows.read()


def csv_auto_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all files from the stream as they land and return load statistics per file."""
    replay = Replay(spark)
    path = new_shared_path(spark, "ingest")
    landing = replay.add_files(
        "extracts", read_table(spark, data_dir, "bureau_extract_lines")
    )
    table = CsvTable(spark, f"{path}/bureau_extract", BUREAU_EXTRACT_SCHEMA)
    replay.play(CsvIngest(spark, path, landing, table).drain)
    return table.report("applicant_id").withColumnRenamed("n_ids", "n_applicants")


def csv_load_and_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate purging the stage and return each file's row counts and whether it is still staged.

    The early files are loaded and purged. A load-and-purge of the remaining files fails before its commit,
    which must not remove any files or write any rows, and is then retried without purging.
    """
    lines_df = read_table(spark, data_dir, "bureau_extract_lines")
    path = new_shared_path(spark, "csv")
    stage_dir = f"{path}/stage"
    archive_dir = f"{path}/archive"
    is_early = sql.named_columns(
        early=f"min(landed_at) < {sql.date(SECOND_LOAD_START_DATE)}"
    )
    files_df = materialize(lines_df.groupBy("file_name").agg(*is_early))
    flagged_lines_df = skew_safe_join(lines_df, files_df, "file_name", "inner")
    table = CsvTable(spark, f"{path}/bureau_extract", BUREAU_EXTRACT_SCHEMA)

    stage_lines(flagged_lines_df.filter("early"), f"{stage_dir}/early")
    table.load(stage_dir, archive=archive_dir)
    stage_lines(flagged_lines_df.filter("NOT early"), f"{stage_dir}/late")
    with suppress(_InjectedFailure):
        table.load(stage_dir, archive=archive_dir, check=_inject_failure)
    table.load(stage_dir)

    staged_df = staged_files(spark, stage_dir).selectExpr(
        "file_name", "true AS in_stage"
    )
    report_df = files_df.join(table.report("applicant_id"), "file_name", "left").join(
        staged_df, "file_name", "left"
    )
    fill_values = {"rows_loaded": 0, "rows_rejected": 0, "in_stage": False}
    return report_df.fillna(fill_values).select("file_name", *fill_values)


def _inject_failure(parsed: DataFrame) -> None:
    raise _InjectedFailure


def _load(lines_df: DataFrame, by_name: bool) -> CsvTable:
    path = new_shared_path(lines_df.sparkSession, "csv")
    stage_lines(lines_df, f"{path}/stage")
    table = CsvTable(
        lines_df.sparkSession, f"{path}/bureau_extract", BUREAU_EXTRACT_SCHEMA
    )
    table.load(f"{path}/stage", by_name)
    return table
