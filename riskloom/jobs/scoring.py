"""Scheduled batch scoring jobs."""

import datetime
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr

from riskloom.functions import sql
from riskloom.functions.policy import DECLINE_THRESHOLD, predicted_class
from riskloom.models.registry import DEFAULT_ALIAS, ModelTables
from riskloom.models.scoring import CLASS_FIELDS, decide, probability
from riskloom.models.signature import require_inputs
from riskloom.models.version import ModelVersion
from riskloom.monitoring.health import validate_source
from riskloom.monitoring.spec import CREDIT_MONITOR
from riskloom.operators.profile import nullify_out_of_range
from riskloom.operators.records import skew_safe_join
from riskloom.operators.sampling import with_sampling_hash
from riskloom.schema import DECISION_LOG_SCHEMA, FEATURE_DEFINITIONS, LABEL, Feature
from riskloom.sources.files import Journal
from riskloom.sources.tables import AppendLog, open_table, replace_table


def decision_log(spark: SparkSession, path: str) -> AppendLog:
    """Return the decision log at ``path``. The log is created on first append."""
    return AppendLog(spark, path, DECISION_LOG_SCHEMA)


def get_run_timestamp(run_time: datetime.datetime | None = None) -> Column:
    """Return ``run_time``, or the current local time, as a ``TIMESTAMP_NTZ`` literal."""
    return expr(
        f"TIMESTAMP_NTZ {sql.text((run_time or datetime.datetime.now()).isoformat())}"
    )


def score_new_applicants(
    applications_df: DataFrame,
    log: AppendLog,
    version: ModelVersion,
    run_time: datetime.datetime | None = None,
    threshold: float = DECLINE_THRESHOLD,
) -> None:
    """Score every application whose applicant is not yet in the log, and append the decisions.

    The append is atomic, so an interrupted run commits either all of its decisions or none.
    """
    require_inputs(applications_df, version.inputs)
    existing_ids_df = log.read().select("applicant_id").distinct()
    valid_df = applications_df.filter("applicant_id IS NOT NULL").selectExpr(
        "applicant_id", *sql.quote_identifiers(version.features)
    )
    unscored_df = skew_safe_join(valid_df, existing_ids_df, "applicant_id", "left_anti")
    log.append(
        decide(unscored_df, version, threshold).withColumn(
            "scored_at", get_run_timestamp(run_time)
        )
    )


def score_table(
    spark: SparkSession,
    source: str,
    output: str,
    models: ModelTables,
    version_name: str = DEFAULT_ALIAS,
    condition: str = "applicant_id IS NOT NULL",
    namespace_path: str | None = None,
) -> str:
    """Score the source rows that match ``condition`` and overwrite the output table.

    An unknown version or a missing feature column fails the run before the output is modified.
    """
    version = models.load(version_name)
    source_df = open_table(spark, source)
    require_inputs(source_df, version.inputs)
    no_default_col, default_col = CLASS_FIELDS
    passthrough_cols = ["applicant_id", *sql.quote_identifiers(version.features)]
    scored_df = source_df.filter(condition).withColumn(
        default_col, probability(version)
    )
    replace_table(
        scored_df.selectExpr(
            *passthrough_cols, f"1 - {default_col} AS {no_default_col}", default_col
        ),
        output,
        namespace_path,
    )
    return "OK"


class MonthlyScoringPipeline:
    """Resumable monthly pipeline that cleans, then scores. Rerunning the same ``run_id`` skips completed steps."""

    def __init__(self, spark: SparkSession, path: str, run_id: str):
        self.spark = spark
        self.cleaned_table = f"{path}/cleaned"
        self.scored_table = f"{path}/scored"
        self.steps = Journal(spark, f"{path}/steps/{run_id}")

    def run(
        self,
        applications_df: DataFrame,
        version: ModelVersion,
        features: Sequence[Feature] = FEATURE_DEFINITIONS,
    ) -> DataFrame:
        def clean() -> None:
            deduplicated_df = applications_df.filter(
                "applicant_id IS NOT NULL"
            ).distinct()
            replace_table(
                nullify_out_of_range(deduplicated_df, features), self.cleaned_table
            )

        def score() -> None:
            decisions_df = decide(open_table(self.spark, self.cleaned_table), version)
            replace_table(
                decisions_df.select(
                    "applicant_id", "n_cleared", "prob_default", "decision"
                ),
                self.scored_table,
            )

        self._once("clean", clean)
        self._once("score", score)
        return open_table(self.spark, self.scored_table)

    def _once(self, step: str, action: Callable[[], None]) -> None:
        if any(
            record["step"] == step and record["status"] == "SUCCEEDED"
            for record in self.steps.records()
        ):
            return
        attempt = {"step": step, "started_at": datetime.datetime.now(datetime.UTC)}
        try:
            action()
        except Exception as error:
            self.steps.add({**attempt, "status": "FAILED", "error": str(error)})
            raise
        self.steps.add({**attempt, "status": "SUCCEEDED", "error": None})


def assign_synthetic_timestamps(
    df: DataFrame, end_date: datetime.date, days: int = 40, seed: int = 42
) -> DataFrame:
    """Set ``scored_at`` to midnight on one of the last ``days`` days, to simulate history for a demo monitor.

    The assignment is deterministic for a given input and seed. Duplicate rows are assigned dates independently.
    """
    timestamp_expr = (
        f"CAST(date_sub({sql.date(end_date)}, int(_draw % {days})) AS timestamp_ntz)"
    )
    return (
        with_sampling_hash(df, seed)
        .withColumn("scored_at", expr(timestamp_expr))
        .drop("_draw")
    )


def build_monitor_source(
    applications_df: DataFrame,
    version: ModelVersion,
    output: str,
    scored_at: Column | None = None,
    label: str = LABEL,
    segments: Sequence[str] = (),
) -> tuple[DataFrame, Row]:
    """Overwrite a monitor's source table, partitioned by day, and return it with its invalid row counts.

    The ``segments`` columns are passed through. ``scored_at`` defaults to the run timestamp.
    """
    require_inputs(applications_df, version.inputs)
    scored_df = applications_df.select(
        *sql.quote_identifiers(["applicant_id", *version.features, *segments]),
        probability(version).alias("prob_default"),
        col(sql.quote_identifier(label)).alias("actual_default"),
        (get_run_timestamp() if scored_at is None else scored_at).alias("scored_at"),
    )
    partition_col = CREDIT_MONITOR.partition
    derived_cols = {
        "predicted_default": predicted_class("prob_default"),
        partition_col: col("scored_at").cast("date"),
    }
    source_df = replace_table(
        scored_df.withColumns(derived_cols), output, partitions=[partition_col]
    )
    return source_df, validate_source(source_df, CREDIT_MONITOR).first()
