"""Experiment tracking: evaluate runs from their predictions, log them to a table and compare them."""

import datetime
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions import sql
from riskloom.operators.performance import aggregate_by_score
from riskloom.operators.ranking import ranking_metrics, compute_roc_auc
from riskloom.operators.sampling import filter_labelled
from riskloom.session import create_local_df
from riskloom.sources.tables import KeyedTable

SPLIT_STATS = ("train_rows", "test_rows", "target_default_rate")
HOLDOUT_METRICS = ("auc", "ks_statistic", "gini")
_RUN_SCHEMA = "experiment string, run_id string, run_name string, params map<string,string>, metrics map<string,double>"


class Run(NamedTuple):
    name: str
    params: Mapping[str, Any]
    metrics: Mapping[str, float | None]


class RunLog:
    """A table of runs keyed by experiment and run ID. Writes are upserts, so logging a run again replaces it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._table = KeyedTable(
            spark,
            path,
            f"{_RUN_SCHEMA}, logged_at timestamp",
            ["experiment", "run_id"],
            ["logged_at"],
        )

    def log(self, experiment: str, *runs: Run) -> None:
        records = (
            {
                "experiment": experiment,
                "run_id": run.name,
                "run_name": run.name,
                "params": [(name, str(value)) for name, value in run.params.items()],
                "metrics": list(run.metrics.items()),
            }
            for run in runs
        )
        self.log_table(create_local_df(self.spark, records, _RUN_SCHEMA))

    def log_table(self, runs_df: DataFrame) -> None:
        now_expr = (
            f"timestamp({sql.text(datetime.datetime.now(datetime.UTC).isoformat())})"
        )
        self._table.upsert(
            runs_df.selectExpr(
                "* EXCEPT (run_id)", "string(run_id)", f"{now_expr} AS logged_at"
            )
        )

    def read(self) -> DataFrame:
        return self._table.read()


def evaluate_splits(
    predictions_df: DataFrame, score: str, label: str, run_key: str
) -> DataFrame:
    """Compute split sizes, the training default rate and test metrics, grouped by the ``run_key`` column."""
    split_stats_df = (
        filter_labelled(predictions_df, label)
        .groupBy(run_key)
        .agg(
            *sql.named_columns(
                train_rows="count_if(data_split = 'train')",
                test_rows="count_if(data_split = 'test')",
                target_default_rate=f"round(avg(if(data_split = 'train', {sql.binary(label)}, NULL)), 3)",
            )
        )
    )
    metrics_df = ranking_metrics(
        predictions_df.filter("data_split = 'test'"), score, label, [run_key]
    )
    return split_stats_df.join(
        metrics_df.selectExpr(
            run_key, *(f"round({m}, 4) AS {m}" for m in HOLDOUT_METRICS)
        ),
        run_key,
        "left",
    )


def build_run_records(
    runs_df: DataFrame, predictions_df: DataFrame, score: str, label: str
) -> DataFrame:
    """Build ``RunLog`` records, with split statistics merged into ``params`` and test metrics in ``metrics``."""
    evaluated_df = runs_df.join(
        evaluate_splits(predictions_df, score, label, "run_id"), "run_id", "left"
    )
    params_expr = f"map_filter(params, (name, value) -> name NOT IN ({', '.join(map(sql.text, SPLIT_STATS))}))"
    stat_entries = ", ".join(
        f"{sql.text(name)}, string({name})" for name in SPLIT_STATS
    )
    metric_entries = ", ".join(f"{sql.text(name)}, {name}" for name in HOLDOUT_METRICS)
    return evaluated_df.fillna(0, ["train_rows", "test_rows"]).selectExpr(
        "experiment",
        "run_id",
        "run_name",
        f"map_concat({params_expr}, map({stat_entries})) AS params",
        f"map({metric_entries}) AS metrics",
    )


def compare_runs(
    runs_df: DataFrame,
    predictions_df: DataFrame,
    score: str,
    label: str,
    params: Sequence[str],
) -> DataFrame:
    """Rank the runs of each experiment by test ROC AUC, breaking ties by earliest start time."""
    auc_df = compute_roc_auc(
        aggregate_by_score(predictions_df, score, label, ["run_id", "data_split"]),
        ["run_id", "data_split"],
    )
    auc_exprs = {
        f"{split}_auc": f"round(max(if(data_split = '{split}', auc, NULL)), 4)"
        for split in ("train", "test")
    }
    rank_expr = "row_number() OVER (PARTITION BY experiment ORDER BY test_auc DESC NULLS LAST, started_at, run_id)"
    return (
        runs_df.join(
            auc_df.groupBy("run_id").agg(*sql.named_columns(**auc_exprs)),
            "run_id",
            "left",
        )
        .select(
            "run_id",
            "experiment",
            "run_name",
            *sql.named_columns(
                **{name: f"params[{sql.text(name)}]" for name in params}
            ),
            *auc_exprs,
            *sql.named_columns(run_rank=rank_expr),
        )
        .selectExpr("*", "run_rank = 1 AND test_auc IS NOT NULL AS is_best")
    )
