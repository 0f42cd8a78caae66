"""Automated retraining: score new applications, monitor score drift, retrain and update the production alias."""

import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit

from riskloom.functions import sql
from riskloom.functions.policy import predicted_class
from riskloom.jobs.retraining import (
    EVALUATION_SCHEMA,
    RetrainPolicy,
    run_champion_challenger,
)
from riskloom.jobs.training import ModelProject
from riskloom.models.registry import PRODUCTION_ALIAS
from riskloom.models.scoring import probability
from riskloom.monitoring.spec import Windows
from riskloom.operators.outcomes import attach_actuals, usable_outcomes
from riskloom.schema import FEATURES, OUTCOMES_SCHEMA, SCORED_APPLICATIONS_SCHEMA
from riskloom.session import create_local_df, materialize
from riskloom.sources.files import Journal
from riskloom.sources.tables import AppendLog
from riskloom.streaming.feeds import ArrivalJob, read_feed, rows_of, side_by_side
from riskloom.streaming.metrics import label_table

_CYCLE_SCHEMA = (
    "cycle int, as_of date, scored_with string, n_scored bigint, n_outcomes bigint, score_shift double, "
    f"signal boolean, {EVALUATION_SCHEMA}, production string"
)
# Initial values of the state carried between cycles.
_INITIAL_STATE = {
    "cycle": 0,
    "entry": None,
    "signal": False,
    "promoted": False,
    "last_scoring_date": None,
    "usual_scores": {},
    "n_labels": 0,
    "n_labels_tried": 0,
}


class RetrainingLoop(ArrivalJob):
    """Runs one cycle for each ``load_date`` on which applications or outcomes arrive.

    Each cycle ingests only the rows for its own date, so a multi-date backfill produces the same cycles as daily
    runs, and future outcomes never leak into training. A cycle scores its applications with the production version
    and compares the recent mean score with that version's baseline. Drift raises the retraining signal, and a
    challenger is trained on the labels available so far. If it is not promoted, the signal stays active, and
    training is retried once the label count has grown by more than ``policy.retry_label_growth``. A promoted
    version is used from the next cycle, and its mean score on the recent rows becomes its baseline.
    """

    def __init__(
        self,
        project: ModelProject,
        applications: str,
        outcomes: str,
        baseline: DataFrame,
        policy: RetrainPolicy = RetrainPolicy(),
    ):
        spark = project.spark
        path = f"{project.path}/loop"
        feeds_df = side_by_side(
            application=read_feed(spark, applications, SCORED_APPLICATIONS_SCHEMA),
            outcome=usable_outcomes(read_feed(spark, outcomes, OUTCOMES_SCHEMA)),
        )
        as_of = "coalesce(application.load_date, outcome.load_date, raise_error('A row lacks its load_date')) AS as_of"
        super().__init__(spark, path, feeds_df.selectExpr("*", as_of))
        self.project = project
        self.baseline = baseline
        self.policy = policy
        self.scored = AppendLog(
            spark,
            f"{path}/scored",
            f"{SCORED_APPLICATIONS_SCHEMA}, version_name string",
        )
        self.labels = label_table(spark, f"{path}/labels")
        self.cycles = Journal(spark, f"{path}/cycles")
        self._starts = Journal(spark, f"{path}/starts")
        self._scores: dict[str, Column] = {}

    def history(self) -> DataFrame:
        """Return one row per completed cycle, oldest first."""
        records = (
            {**cycle, "as_of": datetime.date.fromisoformat(cycle["as_of"])}
            for cycle in self.cycles.records()
        )
        return create_local_df(self.spark, records, _CYCLE_SCHEMA)

    def process(self, batch_df: DataFrame, entry_id: str) -> None:
        count_exprs = sql.named_columns(
            n_scored="count(application)",
            n_outcomes="count(outcome)",
            n_new_labels="count_if(coalesce(application.actual_default, outcome.actual_default) IN (0, 1))",
        )
        for counts in sorted(batch_df.groupBy("as_of").agg(*count_exprs).collect()):
            previous = self.cycles.latest() or _INITIAL_STATE
            if (
                previous["entry"] != entry_id
                or previous["as_of"] < counts.as_of.isoformat()
            ):
                cycle = {
                    **counts.asDict(),
                    "entry": entry_id,
                    "cycle": previous["cycle"] + 1,
                }
                self.cycles.add(
                    self._run_cycle(
                        batch_df.filter(f"as_of = {sql.date(counts.as_of)}"),
                        cycle,
                        previous,
                    )
                )

    def _run_cycle(
        self, cycle_df: DataFrame, cycle: dict[str, Any], previous: dict[str, Any]
    ) -> dict[str, Any]:
        champion = self._incumbent(cycle["cycle"])
        challenger = f"retrained_{cycle['cycle']}"
        self._take_in(cycle_df, cycle, champion)
        iso_date = max(
            previous["last_scoring_date"] or "",
            cycle["as_of"].isoformat() if cycle["n_scored"] else "",
        )
        scoring_date = datetime.date.fromisoformat(iso_date) if iso_date else None
        baseline_scores = dict(previous["usual_scores"])
        signal_active = previous["signal"] and not previous["promoted"]
        shift, signal = None, signal_active
        if cycle["n_scored"]:
            if champion not in baseline_scores:
                baseline_scores[champion] = self._mean_score(self.baseline, champion)
            recent_mean = self._recent_score(scoring_date, champion)
            shift = (
                None
                if None in (recent_mean, baseline_scores[champion])
                else recent_mean - baseline_scores[champion]
            )
            signal = self.policy.signals(shift)

        n_labels = previous["n_labels"] + cycle["n_new_labels"]
        n_labels_tried = previous["n_labels_tried"]
        evaluation = {"retrained": False, "promoted": False}
        if signal and (
            not signal_active
            or n_labels > n_labels_tried * (1 + self.policy.retry_label_growth)
        ):
            evaluation = run_champion_challenger(
                self.project,
                *self._known_rows(scoring_date, champion),
                self.policy,
                challenger,
            )
            n_labels_tried = n_labels if evaluation["retrained"] else 0
        if evaluation["promoted"]:
            baseline_scores[challenger] = self._recent_score(scoring_date, challenger)
        return {
            **cycle,
            **evaluation,
            "scored_with": champion,
            "score_shift": shift,
            "signal": signal,
            "production": challenger if evaluation["promoted"] else champion,
            "last_scoring_date": scoring_date,
            "usual_scores": baseline_scores,
            "n_labels": n_labels,
            "n_labels_tried": n_labels_tried,
        }

    def _incumbent(self, cycle_number: int) -> str:
        """Pin and return the cycle's champion, so a retry uses the same version even if the alias has since moved."""
        start_record = self._starts.latest() or {"cycle": 0}
        if start_record["cycle"] != cycle_number:
            start_record = {
                "cycle": cycle_number,
                "scored_with": self.project.registry.target_of(PRODUCTION_ALIAS),
            }
            self._starts.add(start_record)
        return start_record["scored_with"]

    def _score(self, version_name: str) -> Column:
        if version_name not in self._scores:
            self._scores[version_name] = probability(
                self.project.registry.load(version_name)
            )
        return self._scores[version_name]

    def _take_in(
        self, cycle_df: DataFrame, cycle: dict[str, Any], champion: str
    ) -> None:
        entry_id = f"cycle-{cycle['cycle']:09d}"
        if cycle["n_scored"]:
            scored_df = rows_of(cycle_df, "application").withColumn(
                "prob_default", self._score(champion)
            )
            prediction_cols = {
                "predicted_default": predicted_class("prob_default"),
                "version_name": lit(champion),
            }
            self.scored.append(scored_df.withColumns(prediction_cols), entry_id)
        if cycle["n_outcomes"]:
            self.labels.upsert(rows_of(cycle_df, "outcome"), entry_id)

    def _recent_score(
        self, scoring_date: datetime.date, version_name: str
    ) -> float | None:
        """Return a version's mean score on recent rows, rescoring only those scored by a different version."""
        recent_df = Windows.last_days(self.policy.signal_days, scoring_date).assign(
            self.scored.read(), "scored_at"
        )
        is_same_version = col("version_name") == version_name
        rescored_df = recent_df.filter(~is_same_version).select(
            self._score(version_name)
        )
        return (
            recent_df.filter(is_same_version)
            .select("prob_default")
            .union(rescored_df)
            .agg(avg("prob_default"))
            .first()[0]
        )

    def _mean_score(self, df: DataFrame, version_name: str) -> float | None:
        return (
            df.select(self._score(version_name).alias("score"))
            .agg(avg("score"))
            .first()[0]
        )

    def _known_rows(
        self, scoring_date: datetime.date, champion: str
    ) -> tuple[DataFrame, DataFrame]:
        """Split the labeled applications into a training set and a holdout set scored by the champion."""
        features = dict.fromkeys([*FEATURES, *self.policy.features])
        applications_df = self.scored.read().selectExpr(
            "applicant_id", "scored_at", "actual_default", *features
        )
        labeled_df = attach_actuals(applications_df, self.labels.history.read()).filter(
            "actual_default IS NOT NULL"
        )
        train_df, holdout_df = self.policy.split(materialize(labeled_df), scoring_date)
        return train_df, holdout_df.withColumn("prob_default", self._score(champion))
