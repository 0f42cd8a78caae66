import datetime
import math

import pytest
from pyspark.errors import AnalysisException

from riskloom.jobs.scoring import (
    MonthlyScoringPipeline,
    build_monitor_source,
    decision_log,
    score_new_applicants,
    score_table,
)
from riskloom.models.registry import ModelRegistry, UnknownVersionError
from riskloom.models.version import ModelInput, ModelVersion
from riskloom.plans import monitoring
from riskloom.plans.inputs_sql import scored
from riskloom.schema import FEATURE_DEFINITIONS, FEATURES
from riskloom.sources.tables import replace_table
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    connect_duckdb,
    create_df,
    logistic,
    make_stump_model,
)


@pytest.fixture
def applications(spark):
    rows = [("a", 700, 0), ("b", 600, 1), ("b", 600, 1), ("c", 9000, 0), (None, 700, 0)]
    return create_df(
        spark, "applicant_id string, fico_score bigint, default_18m int", rows
    )


def test_weekly_scoring_creates_log_and_skips_already_scored_applicants(
    spark, tmp_path, applications
):
    log = decision_log(spark, str(tmp_path / "log"))
    score_new_applicants(
        applications.filter("applicant_id = 'a'"), log, make_stump_model(), at(1)
    )
    score_new_applicants(applications, log, make_stump_model(), at(8))
    score_new_applicants(applications, log, make_stump_model())
    assert_rows_equal(
        log.read().drop("prob_default"),
        [
            ("a", "APPROVE", at(1)),
            ("b", "DECLINE", at(8)),
            ("b", "DECLINE", at(8)),
            ("c", "APPROVE", at(8)),
        ],
    )


def test_monthly_scoring_overwrites_output_unless_version_is_unknown(
    spark, tmp_path, applications
):
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    registry.register(make_stump_model())
    source_path = str(tmp_path / "applications")
    output_table = "monthly_test.scored_output"
    replace_table(applications, source_path)
    assert (
        score_table(spark, source_path, output_table, registry.tables(), "V1") == "OK"
    )
    score_table(
        spark,
        source_path,
        output_table,
        registry.tables(),
        condition="applicant_id = 'a'",
    )
    with pytest.raises(UnknownVersionError):
        score_table(spark, source_path, output_table, registry.tables(), "v7")
    assert_rows_equal(
        spark.table(output_table), [("a", 700, logistic(2), logistic(-2))]
    )


def test_rerun_retries_failed_step_and_skips_completed_step(
    spark, tmp_path, applications
):
    job = MonthlyScoringPipeline(spark, str(tmp_path), "2024-02")
    features = FEATURE_DEFINITIONS[:1]
    with pytest.raises(AnalysisException):
        job.run(
            applications,
            ModelVersion("broken", (ModelInput("no_such_column"),), ()),
            features,
        )
    result_df = job.run(applications.limit(0), make_stump_model(), features)
    assert_rows_equal(
        result_df.drop("prob_default"),
        [("a", 0, "APPROVE"), ("b", 0, "DECLINE"), ("c", 1, "DECLINE")],
    )
    history = [(record["step"], record["status"]) for record in job.steps.records()]
    assert history == [
        ("clean", "SUCCEEDED"),
        ("score", "FAILED"),
        ("score", "SUCCEEDED"),
    ]


def test_monitor_source_uses_run_timestamp(spark, tmp_path, applications):
    start_time = datetime.datetime.now()
    source_df, quality_metrics = build_monitor_source(
        applications, make_stump_model(), str(tmp_path / "source")
    )
    assert (
        quality_metrics.n,
        quality_metrics.null_prob,
        quality_metrics.out_of_range,
        quality_metrics.distinct_days,
    ) == (5, 0, 0, 1)
    assert start_time <= source_df.first().scored_at <= datetime.datetime.now()


def test_synthetic_monitor_source_is_scored_with_uniform_timestamps(spark, tiny_dir):
    source_df = monitoring.build_monitor_source(spark, tiny_dir)
    expected_sql = f"""SELECT applicant_id, {", ".join(FEATURES)}, p AS prob_default, default_18m AS actual_default,
                          (p > 0.35)::INT AS predicted_default FROM {scored("loan_applications")}"""
    assert_matches_sql(
        source_df.drop("scored_at"), connect_duckdb(tiny_dir), expected_sql
    )
    n_rows = source_df.count()
    daily_counts = dict(source_df.groupBy("scored_at").count().collect())
    assert daily_counts == {
        at(day_number, hour=0): pytest.approx(n_rows / 40, abs=math.sqrt(n_rows))
        for day_number in range(1, 41)
    }
    assert_rows_equal(monitoring.build_monitor_source(spark, tiny_dir), source_df)
