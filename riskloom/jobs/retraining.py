"""Drift-triggered retraining: train a challenger and promote it only if it has a higher AUC on recent data."""

import datetime
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from riskloom.functions import sql
from riskloom.jobs.training import EXPERIMENT_NAME, ModelProject
from riskloom.models.registry import PRODUCTION_ALIAS
from riskloom.models.runs import Run
from riskloom.models.scoring import probability
from riskloom.models.training import BoostingParams, train
from riskloom.monitoring.spec import Windows
from riskloom.operators.performance import aggregate_by_score
from riskloom.operators.ranking import compute_roc_auc
from riskloom.operators.sampling import filter_labelled
from riskloom.schema import FEATURES
from riskloom.session import run_in_parallel, create_local_df

EVALUATION_SCHEMA = (
    "retrained boolean, train_rows bigint, test_rows bigint, incumbent_auc double, "
    "challenger_auc double, promoted boolean"
)


@dataclass(frozen=True)
class RetrainPolicy:
    """Retrain when the mean score of the last ``signal_days`` differs from the baseline by more than ``max_shift``.

    The last ``holdout_days`` are excluded from training and used to compare the incumbent and the challenger.
    If the challenger is not promoted, a retraining loop retries once the label count has grown by the
    fraction ``retry_label_growth``.
    """

    signal_days: int = 7
    max_shift: float = 0.05
    holdout_days: int = 5
    retry_label_growth: float = 0.25
    params: BoostingParams = BoostingParams()
    features: Sequence[str] = FEATURES

    def signals(self, shift: float | None) -> bool:
        return shift is not None and abs(shift) > self.max_shift

    def split(
        self, labelled_df: DataFrame, today: datetime.date
    ) -> tuple[DataFrame, DataFrame]:
        """Split by ``scored_at`` into training and holdout sets."""
        cutoff = sql.date(today - datetime.timedelta(days=self.holdout_days))
        return labelled_df.filter(f"scored_at < {cutoff}"), labelled_df.filter(
            f"scored_at >= {cutoff}"
        )


def score_shift(recent_df: DataFrame, baseline_df: DataFrame) -> float | None:
    """Return the recent mean ``prob_default`` minus the baseline mean, or None if either has no valid scores."""
    score_expr = f"{sql.probability('prob_default')} AS score"
    combined_df = recent_df.selectExpr(score_expr, "true AS recent").union(
        baseline_df.selectExpr(score_expr, "false")
    )
    return combined_df.selectExpr(
        "avg(score) FILTER (WHERE recent) - avg(score) FILTER (WHERE NOT recent)"
    ).first()[0]


def run_champion_challenger(
    project: ModelProject,
    train_df: DataFrame,
    holdout_df: DataFrame,
    policy: RetrainPolicy,
    challenger_name: str | None,
) -> dict[str, Any]:
    """Evaluate the incumbent on the holdout and, if a challenger is named, train it and promote it on a higher AUC.

    Training is skipped if there are no labelled rows. An already registered challenger is reused, so an
    interrupted run can be retried. Returns a record matching ``EVALUATION_SCHEMA``.
    """
    train_rows, (test_rows, incumbent_auc) = run_in_parallel(
        project.spark, train_df.count, lambda: _evaluate_holdout(holdout_df)
    )
    row_counts = {"train_rows": train_rows, "test_rows": test_rows}
    result = {
        **row_counts,
        "incumbent_auc": incumbent_auc,
        "retrained": False,
        "challenger_auc": None,
        "promoted": False,
    }
    if challenger_name is None or not train_rows:
        return result

    if project.registry.has(challenger_name):
        auc = project.registry.load(challenger_name).metrics["auc"]
    else:
        version = train(train_df, policy.features, "actual_default", policy.params)
        _, auc = _evaluate_holdout(
            holdout_df.select(
                "actual_default", probability(version).alias("prob_default")
            )
        )
        metrics = {"auc": auc, "incumbent_auc": incumbent_auc}
        project.runs.log(
            EXPERIMENT_NAME,
            Run(challenger_name, {**asdict(policy.params), **row_counts}, metrics),
        )
        project.registry.register(
            replace(version, metrics=metrics, comment="Retrained after drift"),
            challenger_name,
        )
    promoted = auc is not None and incumbent_auc is not None and auc > incumbent_auc
    if promoted:
        project.registry.set_alias(PRODUCTION_ALIAS, challenger_name)
    return {**result, "retrained": True, "challenger_auc": auc, "promoted": promoted}


def retrain_if_drifted(
    project: ModelProject,
    scored_df: DataFrame,
    baseline_df: DataFrame,
    today: datetime.date | None = None,
    policy: RetrainPolicy = RetrainPolicy(),
) -> DataFrame:
    """Check the monitor source for score drift, retrain if needed, and return one row with the shift and outcome."""
    today = today or datetime.date.today()
    shift = score_shift(
        Windows.last_days(policy.signal_days, today).assign(scored_df, "scored_at"),
        baseline_df,
    )
    challenger_name = project.registry.next_name() if policy.signals(shift) else None
    labelled_df = filter_labelled(scored_df, "actual_default").filter(
        f"{sql.probability('prob_default')} IS NOT NULL"
    )
    evaluation = run_champion_challenger(
        project, *policy.split(labelled_df, today), policy, challenger_name
    )
    return create_local_df(
        project.spark,
        [{"score_shift": shift, **evaluation}],
        f"score_shift double, {EVALUATION_SCHEMA}",
    )


def _evaluate_holdout(holdout_df: DataFrame) -> tuple[int, float | None]:
    auc_row = compute_roc_auc(
        aggregate_by_score(holdout_df, "prob_default", "actual_default", [])
    ).first()
    return auc_row.n_pos + auc_row.n_neg, auc_row.auc
