"""Summary statistics and data quality checks for the application tables."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions import sql
from riskloom.functions.policy import COARSE_CREDIT_BANDS, CREDIT_BANDS
from riskloom.operators.profile import (
    correlation,
    mean_by_band,
    find_range_violations,
    run_sanity_checks,
)
from riskloom.schema import FEATURE_DEFINITIONS, LABEL
from riskloom.sources.tables import read_table


def portfolio_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the training table: row count, default rate, mean FICO and utilization, and zero-delinquency rate."""
    aggregations = sql.named_columns(
        total_rows="count(*)",
        default_rate=f"round(avg({sql.binary(LABEL)}), 3)",
        avg_fico=f"round(avg({sql.finite('fico_score')}), 1)",
        avg_utilization=f"round(avg({sql.finite('revolving_utilization_pct')}), 1)",
        pct_zero_delinq="round(try_divide(count_if(num_delinq_30_12m = 0), count(*)), 3)",
    )
    return read_table(spark, data_dir, "loan_applications").agg(*aggregations)


def default_rate_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the application count and default rate for each of the six credit score bands."""
    applications_df = read_table(spark, data_dir, "loan_applications")
    band_stats_df = mean_by_band(
        applications_df, "fico_score", CREDIT_BANDS, sql.binary(LABEL)
    )
    return band_stats_df.selectExpr(
        "band AS fico_band", "n", "n_missing", "mean AS default_rate"
    ).orderBy("fico_band")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among the main bureau features and the default label, excluding invalid values pairwise."""
    fico = sql.finite("fico_score")
    utilization = sql.finite("revolving_utilization_pct")
    pairs = {
        "fico_vantage": (fico, sql.finite("vantage_score")),
        "fico_util": (fico, utilization),
        "fico_delinq": (fico, sql.finite("num_delinq_30_12m")),
        "util_default": (utilization, sql.binary(LABEL)),
        "fico_default": (fico, sql.binary(LABEL)),
    }
    correlations = {
        name: f"round({correlation(*pair)}, 3)" for name, pair in pairs.items()
    }
    return read_table(spark, data_dir, "loan_applications").agg(
        *sql.named_columns(**correlations)
    )


def application_sanity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a newly loaded table: the default rate falls as FICO rises, and correlations have the expected signs."""
    expected_signs = {
        "fico_vs_vantage": ("vantage_score", 1),
        "fico_vs_utilization": ("revolving_utilization_pct", -1),
        "fico_vs_delinquency": ("num_delinq_30_12m", -1),
    }
    applications_df = read_table(spark, data_dir, "loan_applications")
    return run_sanity_checks(
        applications_df, "fico_score", LABEL, COARSE_CREDIT_BANDS, expected_signs
    )


def feature_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every submitted value that is missing or outside the range allowed by the intake form."""
    raw_submissions_df = read_table(spark, data_dir, "new_applications")
    # Deduplicate redelivered rows on the small set of violations rather than on the full table.
    return find_range_violations(
        raw_submissions_df, FEATURE_DEFINITIONS, ["submission_id", "applicant_id"]
    ).distinct()
