"""Lending policy: approve/decline thresholds and score bands for reporting."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from riskloom.functions import sql

DECLINE_THRESHOLD = 0.35
CLASSIFICATION_THRESHOLD = 0.5


def predicted_class(score_col: str, threshold: float = DECLINE_THRESHOLD) -> Column:
    """Return 1 if the score exceeds the threshold, else 0. A missing score yields null."""
    return _apply_threshold(score_col, threshold, "1", "0")


def decision(score_col: str, threshold: float = DECLINE_THRESHOLD) -> Column:
    """Return ``DECLINE`` above the threshold, else ``APPROVE``. A missing score yields null, never an approval."""
    return _apply_threshold(score_col, threshold, "'DECLINE'", "'APPROVE'")


def _apply_threshold(
    score_col: str, threshold: float, above_expr: str, else_expr: str
) -> Column:
    exceeds = f"{sql.quote_identifier(score_col)} > {sql.number(threshold)}"
    return expr(
        f"CASE WHEN {sql.is_missing(score_col)} THEN NULL WHEN {exceeds} THEN {above_expr} ELSE {else_expr} END"
    )


@dataclass(frozen=True)
class Bands:
    """Labelled bins defined by ascending cut points. Boundary values fall in the upper bin unless ``ties_go_down``."""

    cuts: tuple[float, ...]
    labels: tuple[str, ...]
    ties_go_down: bool = False

    def __post_init__(self) -> None:
        if not self.cuts or list(self.cuts) != sorted(set(self.cuts)):
            raise ValueError("Bands need at least one cut, and cuts must ascend")
        if len(self.labels) != len(self.cuts) + 1:
            raise ValueError("Bands need one label more than cuts")

    def of(self, column: str, missing_in_last: bool = False) -> Column:
        """Map a column to band labels. Null and NaN yield null, or the last label if ``missing_in_last`` is set."""
        comparison_op = "<=" if self.ties_go_down else "<"
        branches = (
            [] if missing_in_last else [f"WHEN {sql.is_missing(column)} THEN NULL"]
        )
        for cut, label in zip(self.cuts, self.labels):
            branches.append(
                f"WHEN {sql.quote_identifier(column)} {comparison_op} {sql.number(cut)} THEN {sql.text(label)}"
            )
        return expr(f"CASE {' '.join(branches)} ELSE {sql.text(self.labels[-1])} END")


# Credit score bands and default probability tiers used in reports.
CREDIT_BANDS = Bands(
    (580, 620, 670, 740, 800),
    (
        "1: <580 (Deep Subprime)",
        "2: 580-619 (Subprime)",
        "3: 620-669 (Near Prime)",
        "4: 670-739 (Prime)",
        "5: 740-799 (Super Prime)",
        "6: 800+ (Exceptional)",
    ),
)
COARSE_CREDIT_BANDS = Bands(
    (580, 670, 740), ("1: <580", "2: 580-669", "3: 670-739", "4: 740+")
)
RISK_TIERS = Bands(
    (0.15, 0.35, 0.50, 0.70),
    (
        "1: Very Low Risk",
        "2: Low Risk",
        "3: Medium Risk",
        "4: High Risk",
        "5: Very High Risk",
    ),
)
APPLICANT_TIERS = Bands(
    RISK_TIERS.cuts,
    ("Very Low", "Low", "Medium", "High", "Very High"),
    ties_go_down=True,
)
