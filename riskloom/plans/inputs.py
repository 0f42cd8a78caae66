"""Shared inputs and settings for the queries."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.registry import DEFAULT_ALIAS, ModelTables
from riskloom.models.version import ModelVersion
from riskloom.monitoring.monitor import Monitor
from riskloom.monitoring.spec import CREDIT_MONITOR
from riskloom.schema import FEATURES
from riskloom.sources.tables import read_table

# As-of date for reports: the day after the last full day of scoring.
REPORT_DATE = datetime.date(2024, 2, 10)
FEATURES_AND_SCORE = (*FEATURES, "prob_default")


def submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read new applications, deduplicated on ``submission_id`` to drop redelivered rows."""
    return read_table(spark, data_dir, "new_applications").dropDuplicates(
        ["submission_id"]
    )


def load_model_version(
    spark: SparkSession, data_dir: str, name: str = DEFAULT_ALIAS
) -> ModelVersion:
    return ModelTables.read(spark, data_dir).load(name)


def build_source_monitor(spark: SparkSession, data_dir: str) -> Monitor:
    """Build the credit monitor without a baseline, which performance metrics and statistics do not need."""
    return Monitor(read_table(spark, data_dir, "scored_applications"), CREDIT_MONITOR)


def build_drift_monitor(spark: SparkSession, data_dir: str) -> Monitor:
    source_df, baseline_df = (
        read_table(spark, data_dir, name)
        for name in ("scored_applications", "monitor_baseline")
    )
    return Monitor(source_df, CREDIT_MONITOR, baseline_df)
