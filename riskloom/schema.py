"""Model feature definitions and schemas for the lender's tables and feeds."""

from typing import NamedTuple


class Feature(NamedTuple):
    name: str
    data_type: str
    low: float
    high: float


# Bureau features in model input order, with the range allowed by the intake form.
FEATURE_DEFINITIONS = (
    Feature("fico_score", "bigint", 300, 850),
    Feature("vantage_score", "bigint", 300, 850),
    Feature("num_open_trades", "bigint", 1, 30),
    Feature("num_trades_ever", "bigint", 2, 60),
    Feature("revolving_utilization_pct", "double", 0, 100),
    Feature("total_revolving_balance", "double", 0, 200_000),
    Feature("num_delinq_30_12m", "bigint", 0, 8),
    Feature("num_delinq_60_12m", "bigint", 0, 5),
    Feature("num_delinq_90_ever", "bigint", 0, 10),
    Feature("months_since_oldest_trade", "bigint", 6, 480),
    Feature("months_since_newest_trade", "bigint", 0, 60),
    Feature("num_inquiries_6m", "bigint", 0, 12),
    Feature("bankruptcy_flag", "int", 0, 1),
    Feature("total_installment_balance", "double", 0, 300_000),
    Feature("payment_velocity_trend", "double", -1, 1),
    Feature("balance_trend_12m", "double", -1, 1),
    Feature("vendor_bankruptcy_score", "bigint", 1, 999),
)
FEATURES = tuple(feature.name for feature in FEATURE_DEFINITIONS)
BUREAU_SCORES = ("fico_score", "vantage_score", "vendor_bankruptcy_score")
LABEL = "default_18m"

_FEATURE_COLUMNS = ", ".join(
    f"{feature.name} {feature.data_type}" for feature in FEATURE_DEFINITIONS
)
_SCORE_COLUMNS = ", ".join(f"{name} bigint" for name in BUREAU_SCORES)

SUBMISSIONS_SCHEMA = (
    f"submission_id bigint, applicant_id string, {_FEATURE_COLUMNS}, "
    "submitted_at timestamp_ntz, load_date date"
)
BUREAU_PULLS_SCHEMA = f"pull_id bigint, applicant_id string, {_SCORE_COLUMNS}, pulled_at timestamp_ntz, load_date date"
BUREAU_EXTRACT_SCHEMA = f"applicant_id string, {_SCORE_COLUMNS}, remark string"
DECISION_LOG_SCHEMA = (
    "applicant_id string, prob_default double, decision string, scored_at timestamp_ntz"
)
SCORED_APPLICATIONS_SCHEMA = (
    f"applicant_id string, {_FEATURE_COLUMNS}, prob_default double, actual_default int, "
    "scored_at timestamp_ntz, predicted_default int, product_type string, channel string, "
    "originator_id string, predicted_loss double, actual_loss double, load_date date"
)
OUTCOMES_SCHEMA = "outcome_id bigint, applicant_id string, actual_default int, reported_at timestamp_ntz, load_date date"

# Sort keys for selecting an applicant's latest record: timestamp (nulls first), then ID as a tiebreaker.
SUBMISSION_ORDER = ("submitted_at", "submission_id")
PULL_ORDER = ("pulled_at", "pull_id")
OUTCOME_ORDER = ("reported_at", "outcome_id")
