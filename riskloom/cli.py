"""The command line, through which a scheduler runs the jobs: ``python -m riskloom --help``."""

import argparse
import datetime
import json
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from riskloom.functions.policy import DECLINE_THRESHOLD
from riskloom.jobs.retraining import retrain_if_drifted
from riskloom.jobs.scoring import decision_log, score_new_applicants, score_table
from riskloom.jobs.training import ModelProject, train_and_register
from riskloom.models.registry import (
    DEFAULT_ALIAS,
    ModelTables,
    NameTakenError,
    UnknownVersionError,
    list_versions,
)
from riskloom.models.signature import MissingInputsError
from riskloom.models.training import BoostingParams
from riskloom.monitoring.health import describe_columns
from riskloom.monitoring.spec import CREDIT_MONITOR, MonitorSpec
from riskloom.monitoring.store import StoredMonitor
from riskloom.plans import all_queries
from riskloom.schema import BUREAU_EXTRACT_SCHEMA, FEATURES, LABEL
from riskloom.session import build_session
from riskloom.sources.csv_files import CsvTable
from riskloom.sources.tables import open_table, replace_table
from riskloom.streaming.scoring import DecideEachApplicantOnce

Arguments = argparse.Namespace


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query over a folder of tables."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        replace_table(result, args.output)
    else:
        result.show(50, truncate=False)


def load_csv(spark: SparkSession, args: Arguments) -> None:
    """Load the CSV files of a stage folder, and count the rejected lines."""
    table = CsvTable(spark, args.table, args.schema)
    load_id = table.load(args.stage, args.by_name, archive=args.archive)
    table.rejected(load_id).groupBy("file_name", "reason").count().show(truncate=False)


def train(spark: SparkSession, args: Arguments) -> None:
    """Train, evaluate and register a version."""
    params = BoostingParams(args.trees, args.depth)
    settings = args.features, args.label, args.version, params, args.fill_and_scale
    train_and_register(ModelProject(spark, args.project), args.table, *settings).show()


def import_versions(spark: SparkSession, args: Arguments) -> None:
    """Copy the versions and aliases of a data folder into a project's registry."""
    ModelProject(spark, args.project).registry.add_all(
        ModelTables.read(spark, args.data_dir)
    )


def versions(spark: SparkSession, args: Arguments) -> None:
    """List a project's versions with their aliases, metrics, source and SQL functions."""
    listing = list_versions(ModelProject(spark, args.project).registry.tables())
    listing.select(
        "version_name", "aliases", "sql_name", "metrics", "source_table"
    ).show(1000, truncate=False)


def set_alias(spark: SparkSession, args: Arguments) -> None:
    """Point an alias at a version, to promote it or to roll back."""
    ModelProject(spark, args.project).registry.set_alias(args.alias, args.version)


def score(spark: SparkSession, args: Arguments) -> None:
    """Replace a table with the probabilities of another's rows."""
    models = ModelProject(spark, args.project).registry.tables()
    print(score_table(spark, args.table, args.output, models, args.version, args.where))


def decide(spark: SparkSession, args: Arguments) -> None:
    """Append decisions on the applicants whom a log does not know yet."""
    version = ModelProject(spark, args.project).registry.load(args.version)
    score_new_applicants(
        open_table(spark, args.table),
        decision_log(spark, args.log),
        version,
        None,
        args.threshold,
    )


def decide_on_arrival(spark: SparkSession, args: Arguments) -> None:
    """Decide the submissions that have landed since the last run, or keep watching for them."""
    version = ModelProject(spark, args.project).registry.load(args.version)
    job = DecideEachApplicantOnce(
        spark, args.state, args.landing, version, decision_log(spark, args.log)
    )
    if args.every:
        job.watch(args.every).awaitTermination()
    else:
        job.drain()


def compact_log(spark: SparkSession, args: Arguments) -> None:
    """Rewrite a decision log as few files in the order of its applicants."""
    decision_log(spark, args.log).compact(["applicant_id"])


def declare_monitor(spark: SparkSession, args: Arguments) -> None:
    """Declare a monitor over a scored table, and describe its columns."""
    monitor = StoredMonitor(spark, args.monitor)
    spec = MonitorSpec(**args.roles) if args.roles else CREDIT_MONITOR
    monitor.declare(
        args.table, spec, open_table(spark, args.baseline) if args.baseline else None
    )
    describe_columns(monitor.live()).show(1000, truncate=False)


def refresh_monitor(spark: SparkSession, args: Arguments) -> None:
    """Recompute a monitor's stored metrics."""
    monitor = StoredMonitor(spark, args.monitor)
    monitor.refresh(args.days)
    print(json.dumps(monitor.status()))


def retrain(spark: SparkSession, args: Arguments) -> None:
    """Train a challenger if the score has shifted, and promote it if it wins."""
    tables = open_table(spark, args.table), open_table(spark, args.baseline)
    retrain_if_drifted(ModelProject(spark, args.project), *tables, args.today).show()


def _build_parser() -> argparse.ArgumentParser:
    epilog = (
        "A table is given as a Parquet path or, without a slash, as a catalog name."
    )
    parser = argparse.ArgumentParser("riskloom", epilog=epilog)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable[[SparkSession, Arguments], None], *positional: str
    ) -> Callable[..., object]:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name in positional:
            command.add_argument(name)
        return command.add_argument

    option = add(query)
    option(
        "name", choices=sorted(all_queries()), metavar="name", help="one of %(choices)s"
    )
    option("data_dir")
    option("--output", help="store the result in this table instead of showing it")
    option = add(load_csv, "stage", "table")
    option("--schema", default=BUREAU_EXTRACT_SCHEMA)
    option(
        "--by-name",
        action="store_true",
        help="bind fields by header name, not by position",
    )
    option(
        "--archive",
        help="purge the stage: move its files to this folder once they are loaded",
    )
    option = add(train, "project", "table")
    option("--features", nargs="+", default=FEATURES)
    option("--label", default=LABEL)
    option("--version", help="made up if left out")
    option("--trees", type=int, default=BoostingParams.n_estimators)
    option("--depth", type=int, default=BoostingParams.max_depth)
    option(
        "--fill-and-scale",
        action="store_true",
        help="package mean filling and scaling with the trees",
    )
    add(import_versions, "project", "data_dir")
    add(versions, "project")
    add(set_alias, "project", "alias", "version")
    option = add(score, "project", "table", "output")
    option("--version", default=DEFAULT_ALIAS)
    option("--where", default="applicant_id IS NOT NULL")
    option = add(decide, "project", "table", "log")
    option("--version", default=DEFAULT_ALIAS)
    option("--threshold", type=float, default=DECLINE_THRESHOLD)
    option = add(decide_on_arrival, "project", "landing", "log", "state")
    option("--version", default=DEFAULT_ALIAS)
    option(
        "--every",
        help="keep running, and look for files at this interval, such as '30 seconds'",
    )
    add(compact_log, "log")
    option = add(declare_monitor, "monitor", "table")
    option("--baseline")
    option(
        "--roles",
        type=json.loads,
        help="a MonitorSpec as JSON; by default the credit monitor's",
    )
    add(refresh_monitor, "monitor")(
        "--days", nargs="+", type=datetime.date.fromisoformat
    )
    add(retrain, "project", "table", "baseline")(
        "--today", type=datetime.date.fromisoformat
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    try:
        args.run(build_session(), args)
    except (
        UnknownVersionError,
        NameTakenError,
        MissingInputsError,
        FileExistsError,
    ) as refusal:
        raise SystemExit(f"riskloom: {refusal}") from refusal
