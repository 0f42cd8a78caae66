"""Monitor setup job: score raw traffic and create a monitor that dashboards can query."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.jobs.scoring import build_monitor_source
from riskloom.models.version import ModelVersion
from riskloom.monitoring.spec import CREDIT_MONITOR, Windows
from riskloom.monitoring.store import StoredMonitor
from riskloom.sources.tables import replace_table


def set_up_monitor(
    traffic_df: DataFrame,
    version: ModelVersion,
    path: str,
    baseline_period: Windows,
    segments: Sequence[str] = (),
) -> StoredMonitor:
    """Score ``traffic_df`` into a source table, snapshot the baseline period, then declare and refresh a monitor.

    The input must contain the version's features, ``applicant_id``, ``scored_at``, ``actual_default`` and the
    ``segments`` columns. Existing scores and predicted classes are ignored. All output is written under ``path``.
    """
    spec = replace(CREDIT_MONITOR, segments=tuple(segments))
    table = f"{path}/source"
    source_df, invalid_counts = build_monitor_source(
        traffic_df, version, table, col("scored_at"), "actual_default", segments
    )
    logging.getLogger(__name__).info(
        "Checked the monitor source: %s", invalid_counts.asDict()
    )
    baseline_df = baseline_period.assign(source_df, spec.partition).drop(
        "day", spec.timestamp, spec.partition
    )
    monitor = StoredMonitor(traffic_df.sparkSession, f"{path}/monitor")
    monitor.declare(
        table,
        spec,
        replace_table(baseline_df, f"{path}/baseline"),
        stored_segments=segments,
    )
    monitor.refresh(tabulate=False)
    return monitor
