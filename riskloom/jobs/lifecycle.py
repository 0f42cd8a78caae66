"""End-to-end model lifecycle: train, register, score daily batches with SQL, and monitor the results."""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame

from riskloom.functions import sql
from riskloom.functions.policy import decision
from riskloom.jobs.training import EXPERIMENT_NAME, ModelProject
from riskloom.models.runs import Run
from riskloom.models.scoring import probability, make_sql_scorer
from riskloom.models.training import BoostingParams, train
from riskloom.monitoring.spec import distinct_days
from riskloom.operators.performance import classifier_metrics
from riskloom.operators.records import deduplicate_new_records
from riskloom.operators.sampling import filter_labelled
from riskloom.schema import FEATURES, LABEL
from riskloom.session import new_shared_path
from riskloom.sources.tables import AppendLog, open_table, replace_table

PACKAGED_MODEL = "credit_default_packaged"
_DECISIONS_SCHEMA = (
    "submission_id bigint, applicant_id string, load_date date, fico_score bigint, "
    "prob_default double, decision string"
)


class LifecyclePipeline:
    """Incremental train, score and monitor pipeline. Reruns skip completed work and score only new submissions."""

    def __init__(
        self,
        project: ModelProject,
        version_name: str = "v1",
        params: BoostingParams = BoostingParams(),
    ):
        self.spark = project.spark
        self.project = project
        self.version_name = version_name
        self.params = params
        self.decisions = AppendLog(
            self.spark, f"{project.path}/decisions", _DECISIONS_SCHEMA
        )
        self.baseline_table = project.evaluation_table(version_name, "baseline")
        self.metrics_table = f"{project.path}/delivery_metrics"

    def run(self, training_table: str, submissions_table: str) -> DataFrame:
        """Run the pipeline and return volume, approval rate and drift from the training baseline per load date."""
        if not self.project.registry.has(self.version_name):
            self._train(training_table)
        self._score(open_table(self.spark, submissions_table))
        return self._monitor()

    def _train(self, table: str) -> None:
        train_df = filter_labelled(open_table(self.spark, table), LABEL)
        version = train(train_df, FEATURES, LABEL, self.params, fill_and_scale=True)
        baseline_df = replace_table(
            train_df.withColumn("prob_default", probability(version)),
            self.baseline_table,
        )
        train_stats = classifier_metrics(
            baseline_df, "prob_default", None, LABEL
        ).first()
        metrics = {
            "train_auc": train_stats.roc_auc,
            "train_mean_probability": train_stats.avg_prob,
        }
        run_params = {
            **asdict(self.params),
            "train_rows": train_stats.n_rows,
            "num_features": len(FEATURES),
        }
        self.project.runs.log(
            EXPERIMENT_NAME, Run(self.version_name, run_params, metrics)
        )
        self.project.registry.register(
            replace(version, metrics=metrics, source_table=table), self.version_name
        )

    def _score(self, submissions_df: DataFrame) -> None:
        version = self.project.registry.load(self.version_name)
        input_df = submissions_df.selectExpr(
            "submission_id", "applicant_id", *FEATURES, "load_date"
        )
        unscored_df = deduplicate_new_records(
            input_df, self.decisions.read(), "submission_id"
        )
        # Partition by load date so the loop below can prune partitions instead of rescanning the whole backlog.
        path = new_shared_path(self.spark, "backlog")
        unscored_df.write.partitionBy("load_date").parquet(path)
        backlog_df = self.spark.read.schema(unscored_df.schema).parquet(path)
        scorer = make_sql_scorer(self.spark, version, PACKAGED_MODEL)
        for load_date in distinct_days(backlog_df, "load_date"):
            scored_df = scorer(backlog_df.filter(f"load_date = {sql.date(load_date)}"))
            self.decisions.append(
                scored_df.withColumn("decision", decision("prob_default"))
            )

    def _monitor(self) -> DataFrame:
        baseline_df = open_table(self.spark, self.baseline_table)
        baseline_score, baseline_fico = baseline_df.selectExpr(
            "avg(prob_default)", "avg(fico_score)"
        ).first()
        metrics = sql.named_columns(
            n_scored="count(*)",
            avg_prob="avg(prob_default)",
            approval_rate="count_if(decision = 'APPROVE') / count(*)",
            score_shift=f"avg(prob_default) - {sql.number(baseline_score)}",
            fico_shift=f"avg(fico_score) - {sql.number(baseline_fico)}",
        )
        return replace_table(
            self.decisions.read().groupBy("load_date").agg(*metrics), self.metrics_table
        )
