from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.jobs.scoring import decision_log
from riskloom.schema import BUREAU_PULLS_SCHEMA, SUBMISSIONS_SCHEMA
from riskloom.sources.files import Journal
from riskloom.streaming import scoring
from tests.helpers import (
    LandingFolder,
    assert_rows_equal,
    at,
    connect_duckdb,
    day,
    drain_with_restart,
    create_df,
    make_stump_model,
)


@pytest.fixture
def forms(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "forms", SUBMISSIONS_SCHEMA)


@pytest.fixture
def pulls(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "pulls", BUREAU_PULLS_SCHEMA)


def form(submission_id, applicant_id, fico_score, load_day, submitted_at=None):
    dates = {"load_date": day(load_day), "submitted_at": submitted_at}
    return {
        "submission_id": submission_id,
        "applicant_id": applicant_id,
        "fico_score": fico_score,
        **dates,
    }


def pull(pull_id, applicant_id, fico_score, load_day, pulled_at=None):
    dates = {"load_date": day(load_day), "pulled_at": pulled_at}
    return {
        "pull_id": pull_id,
        "applicant_id": applicant_id,
        "fico_score": fico_score,
        **dates,
    }


def scored(applicant_id, scored_day, prob_default, actual_default):
    return {
        "applicant_id": applicant_id,
        "scored_at": at(scored_day),
        "prob_default": prob_default,
        "actual_default": actual_default,
    }


def test_empty_runs_write_nothing_and_submissions_are_scored_exactly_once(
    spark, tmp_path, forms
):
    job = scoring.ScoreEachSubmission(
        spark, str(tmp_path / "job"), forms.path, make_stump_model()
    )
    job.drain()
    assert job.decisions.entries() == []
    forms.deliver(*(form(n, None, 700, 1) for n in [0, *range(50)]))
    drain_with_restart(job)
    job.drain()
    assert (len(job.decisions.entries()), job.decisions.read().count()) == (1, 50)


def test_running_query_processes_new_files_and_deduplicates_across_batches(
    spark, tmp_path, forms
):
    job = scoring.ScoreEachSubmission(
        spark, str(tmp_path / "job"), forms.path, make_stump_model()
    )
    query = job.watch("200 milliseconds")
    try:
        for submission_ids in ([1, 2], [2, 3]):
            forms.deliver(*(form(n, "a", 700, 1) for n in submission_ids))
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.decisions.read().select("submission_id"), [(1,), (2,), (3,)])


def test_scores_only_first_submission_of_new_applicant(spark, tmp_path, forms):
    log = decision_log(spark, str(tmp_path / "log"))
    log.append(create_df(spark, log.schema.toDDL(), [{"applicant_id": "known"}, {}]))
    job = scoring.DecideEachApplicantOnce(
        spark, str(tmp_path / "job"), forms.path, make_stump_model(), log
    )
    forms.deliver(
        form(5, "a", 600, 1),
        form(6, "a", 700, 1),
        form(1, "a", 700, 2),
        form(7, "known", 700, 1),
    )
    drain_with_restart(job)
    forms.deliver(form(0, "a", 700, 3), form(8, None, 700, 3))
    job.drain()
    decisions_df = log.read().drop("prob_default")
    assert_rows_equal(
        decisions_df,
        [("known", None, None), (None, None, None), ("a", "DECLINE", at(1, hour=0))],
    )


@pytest.mark.parametrize(
    "first, second, expected",
    [
        ([1, 2], [], []),
        ([1], [1], [1]),
        ([1, 2, 6], [3, 4, 9], [3, 6]),
        ([5], [1, 2, 7], [5]),
    ],
)
def test_compute_run_dates(first, second, expected):
    assert scoring.compute_run_dates(
        list(map(day, first)), list(map(day, second))
    ) == list(map(day, expected))


def test_submissions_wait_for_bureau_feed_across_restarts(
    spark, tmp_path, forms, pulls
):
    job = scoring.ScoreWhenBothArrive(
        spark, str(tmp_path / "job"), forms.path, pulls.path, make_stump_model()
    )
    forms.deliver(form(1, "a", 700, 1), form(2, None, 700, 1))
    drain_with_restart(job)
    assert job.decisions.read().isEmpty()

    pulls.deliver(
        pull(1, "a", 600, 2, at(2)), pull(2, "a", 800, 2), pull(3, None, 600, 2)
    )
    pulls.deliver(pull(4, "a", None, 3, at(3)))
    with patch.object(Journal, "add", side_effect=OSError), pytest.raises(
        StreamingQueryException
    ):
        job.drain()
    forms.deliver(form(3, "a", 700, 4), form(4, "a", 700, 5))
    job.drain()
    assert_rows_equal(
        job.decisions.read().select("submission_id", "run_date", "pull_id", "decision"),
        [
            (1, day(2), 1, "DECLINE"),
            (2, day(2), None, "APPROVE"),
            (3, day(4), 4, "APPROVE"),
        ],
    )
    assert job.ledger.latest()["waiting"] == {"submission": ["2024-01-05"], "pull": []}


def test_either_feed_upserts_decision_and_ignores_stale_rows(
    spark, tmp_path, forms, pulls
):
    job = scoring.ScoreWhenEitherArrives(
        spark, str(tmp_path / "job"), forms.path, pulls.path, make_stump_model()
    )
    pulls.deliver(pull(1, "early", 600, 1, at(5)), pull(2, "never applies", 600, 1))
    forms.deliver(form(1, "b", 700, 1, at(5)))
    drain_with_restart(job)
    forms.deliver(form(2, "early", 700, 2), form(3, "b", 500, 2, at(4)))
    pulls.deliver(pull(3, "early", 800, 2, at(4)), pull(4, "b", 600, 2))
    job.drain()
    decisions_df = job.decisions.read().select(
        "applicant_id", "submission_id", "pull_id", "decision"
    )
    assert_rows_equal(
        decisions_df, [("early", 2, 1, "DECLINE"), ("b", 1, 4, "DECLINE")]
    )
