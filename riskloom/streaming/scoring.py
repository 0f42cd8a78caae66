"""Scoring jobs triggered by data arrival, so a late feed never causes a run on stale data."""

import datetime
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from riskloom.functions import sql
from riskloom.models.scoring import decide
from riskloom.models.version import ModelVersion
from riskloom.monitoring.spec import filter_by_days
from riskloom.operators.records import (
    deduplicate_new_records,
    latest_per_key,
    skew_safe_join,
    filter_new_keys,
    prune_history,
)
from riskloom.schema import (
    BUREAU_PULLS_SCHEMA,
    BUREAU_SCORES,
    PULL_ORDER,
    SUBMISSION_ORDER,
    SUBMISSIONS_SCHEMA,
)
from riskloom.session import run_in_parallel, materialize
from riskloom.sources.files import Journal
from riskloom.sources.tables import AppendLog, KeyedTable
from riskloom.streaming.feeds import ArrivalJob, read_feed, rows_of, side_by_side

_DECISION_SCHEMA_TEMPLATE = "submission_id bigint, applicant_id string, {}, prob_default double, decision string"


class ScoreEachSubmission(ArrivalJob):
    """Scores each submission exactly once, ignoring duplicate deliveries."""

    def __init__(
        self, spark: SparkSession, path: str, landing: str, version: ModelVersion
    ):
        super().__init__(spark, path, read_feed(spark, landing, SUBMISSIONS_SCHEMA))
        self.version = version
        self.decisions = AppendLog(
            spark,
            f"{path}/decisions",
            _DECISION_SCHEMA_TEMPLATE.format("load_date date"),
        )

    def process(self, batch_df: DataFrame, entry_id: str) -> None:
        new_df = deduplicate_new_records(
            batch_df, self.decisions.read(), "submission_id"
        )
        self.decisions.append(decide(new_df, self.version), entry_id)


class DecideEachApplicantOnce(ArrivalJob):
    """Appends a decision for each applicant's first submission, skipping applicants already in the log."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        landing: str,
        version: ModelVersion,
        log: AppendLog,
    ):
        super().__init__(spark, path, read_feed(spark, landing, SUBMISSIONS_SCHEMA))
        self.version = version
        self.log = log

    def process(self, batch_df: DataFrame, entry_id: str) -> None:
        earliest_df = latest_per_key(
            batch_df, ["applicant_id"], ["load_date", "submission_id"], reverse=True
        )
        decisions_df = decide(
            filter_new_keys(earliest_df, self.log.read(), "applicant_id"), self.version
        )
        self.log.append(
            decisions_df.withColumn(
                "scored_at", col("load_date").cast("timestamp_ntz")
            ),
            entry_id,
        )


class _TwoFeedJob(ArrivalJob):
    """Base job for the application and bureau feeds. The fresher bureau scores override those on the application."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        applications: str,
        bureau: str,
        version: ModelVersion,
    ):
        feeds_df = side_by_side(
            submission=read_feed(spark, applications, SUBMISSIONS_SCHEMA),
            pull=read_feed(spark, bureau, BUREAU_PULLS_SCHEMA),
        )
        super().__init__(spark, path, feeds_df)
        self.version = version

    def _decide(self, submissions_df: DataFrame) -> DataFrame:
        """Compute decisions for submissions whose bureau record is in the nullable struct column ``pull``."""
        score_cols = {
            name: expr(f"coalesce(pull.{name}, {name})") for name in BUREAU_SCORES
        }
        return decide(
            submissions_df.withColumns({**score_cols, "pull_id": col("pull.pull_id")}),
            self.version,
        )


class ScoreWhenEitherArrives(_TwoFeedJob):
    """Maintains one current decision per applicant, based on their latest submission and bureau record."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        applications: str,
        bureau: str,
        version: ModelVersion,
    ):
        super().__init__(spark, path, applications, bureau, version)
        key_cols = ["applicant_id"]
        self.submissions = KeyedTable(
            spark, f"{path}/submissions", SUBMISSIONS_SCHEMA, key_cols, SUBMISSION_ORDER
        )
        self.pulls = KeyedTable(
            spark, f"{path}/pulls", BUREAU_PULLS_SCHEMA, key_cols, PULL_ORDER
        )
        decision_schema = _DECISION_SCHEMA_TEMPLATE.format(
            "submitted_at timestamp_ntz, pulled_at timestamp_ntz, pull_id bigint"
        )
        self.decisions = KeyedTable(
            spark,
            f"{path}/decisions",
            decision_schema,
            key_cols,
            SUBMISSION_ORDER + PULL_ORDER,
        )

    def process(self, batch_df: DataFrame, entry_id: str) -> None:
        def upsert_feed(feed: str, table: KeyedTable) -> DataFrame:
            table.upsert(
                rows_of(batch_df, feed).filter("applicant_id IS NOT NULL"), entry_id
            )
            return table.history.read_entries(entry_id).select("applicant_id")

        upserts = partial(upsert_feed, "submission", self.submissions), partial(
            upsert_feed, "pull", self.pulls
        )
        submission_keys_df, pull_keys_df = run_in_parallel(self.spark, *upserts)
        affected_keys_df = submission_keys_df.union(pull_keys_df)
        latest_pulls_df = self.pulls.read(affected_keys_df).selectExpr(
            "applicant_id", "pulled_at", "struct(*) AS pull"
        )
        current_df = self.submissions.read(affected_keys_df).join(
            latest_pulls_df, "applicant_id", "left"
        )
        self.decisions.upsert(self._decide(current_df), entry_id)


def compute_run_dates(
    left_dates: Collection[datetime.date], right_dates: Collection[datetime.date]
) -> list[datetime.date]:
    """Return the run dates for two feeds' pending load dates. Each run consumes all deliveries up to its date."""
    run_dates: list[datetime.date] = []
    while left_dates and right_dates:
        run_dates.append(max(min(left_dates), min(right_dates)))
        left_dates, right_dates = (
            [day for day in days if day > run_dates[-1]]
            for days in (left_dates, right_dates)
        )
    return run_dates


class ScoreWhenBothArrive(_TwoFeedJob):
    """Buffers submissions until both feeds have new data, then scores each submission once.

    Run dates come from the feeds' ``load_date``, so a multi-date backfill produces the same decisions
    as daily runs: a submission is never joined to a bureau record loaded after its run date.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        applications: str,
        bureau: str,
        version: ModelVersion,
    ):
        super().__init__(spark, path, applications, bureau, version)
        self.submissions = AppendLog(
            spark, f"{path}/submissions", SUBMISSIONS_SCHEMA, ["load_date"]
        )
        self.pulls = AppendLog(spark, f"{path}/pulls", BUREAU_PULLS_SCHEMA)
        self.decisions = AppendLog(
            spark,
            f"{path}/decisions",
            _DECISION_SCHEMA_TEMPLATE.format("run_date date, pull_id bigint"),
        )
        self.ledger = Journal(spark, f"{path}/ledger")

    def process(self, batch_df: DataFrame, entry_id: str) -> None:
        previous = self.ledger.latest() or {"waiting": {"submission": [], "pull": []}}
        if previous.get("entry") == entry_id:
            return
        dates_df = batch_df.selectExpr(
            "submission.load_date AS submission", "pull.load_date AS pull"
        ).distinct()
        date_rows, *_ = run_in_parallel(
            self.spark,
            dates_df.collect,
            lambda: self.submissions.append(rows_of(batch_df, "submission"), entry_id),
            lambda: self.pulls.append(rows_of(batch_df, "pull"), entry_id),
        )
        pending = {
            feed: sorted(
                {
                    *map(datetime.date.fromisoformat, days),
                    *(row[feed] for row in date_rows if row[feed]),
                }
            )
            for feed, days in previous["waiting"].items()
        }
        run_dates = compute_run_dates(*pending.values())
        remaining = {
            feed: [day for day in days if not run_dates or day > run_dates[-1]]
            for feed, days in pending.items()
        }
        if run_dates:
            load_dates = [day for day in pending["submission"] if day <= run_dates[-1]]
            self.decisions.append(self._score(load_dates, run_dates), entry_id)
        high_water_mark = (
            run_dates[-1] if run_dates else previous.get("consumed_through")
        )
        self.ledger.add(
            {
                "entry": entry_id,
                "runs": run_dates,
                "consumed_through": high_water_mark,
                "waiting": remaining,
            }
        )

    def _score(
        self, load_dates: list[datetime.date], run_dates: list[datetime.date]
    ) -> DataFrame:
        run_date_expr = f"get(filter(array({', '.join(map(sql.date, run_dates))}), run -> run >= load_date), 0) AS run_date"
        pending_df = filter_by_days(self.submissions.read(), "load_date", load_dates)
        submissions_df = materialize(
            deduplicate_new_records(pending_df, self.decisions.read(), "submission_id")
        )
        available_pulls_df = self.pulls.read().filter(
            f"load_date <= {sql.date(run_dates[-1])}"
        )
        pulls_df = prune_history(
            available_pulls_df, submissions_df, "applicant_id"
        ).selectExpr("*", run_date_expr)
        # Keep at most one bureau record per applicant and run date, however many pulls the applicant has.
        pull_struct = f"struct({sql.listed([*PULL_ORDER, *BUREAU_SCORES])}, run_date)"
        pull_history_df = (
            latest_per_key(pulls_df, ["applicant_id", "run_date"], PULL_ORDER)
            .groupBy("applicant_id")
            .agg(*sql.named_columns(pulls=f"collect_list({pull_struct})"))
        )
        joined_df = skew_safe_join(
            submissions_df.selectExpr("*", run_date_expr),
            pull_history_df,
            "applicant_id",
        ).selectExpr(
            "* EXCEPT (pulls)",
            "array_max(filter(pulls, pull -> pull.run_date <= run_date)) AS pull",
        )
        return self._decide(joined_df)
