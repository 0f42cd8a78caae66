"""Monitor configuration: source column roles and reporting time windows."""

import datetime
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    AtomicType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
)

from riskloom.functions import sql

MAX_FEATURES = 500
MAX_SEGMENT_COLUMNS = 5

_ROLE_TYPES = {
    "id": AtomicType,
    "timestamp": TimestampNTZType,
    "prediction_score": NumericType,
    "prediction_class": NumericType,
    "actual_class": NumericType,
    "prediction_value": NumericType,
    "actual_value": NumericType,
    "segment": StringType,
    "feature": AtomicType,
    "ignored": object,
}


@dataclass(frozen=True)
class MonitorSpec:
    """Column roles for a monitor. Source columns without a declared role are treated as features.

    A classifier declares ``score``, ``predicted_class`` and ``actual_class``; a forecast declares
    ``predicted_value`` and ``actual_value``. A metric is null if its input columns are not declared.
    If the source has the ``partition`` column, it must hold the timestamp's date; date filters then use
    partition pruning. A source column named ``day`` is ignored because results use that name.
    """

    timestamp: str
    ids: Sequence[str] = ()
    score: str | None = None
    predicted_class: str | None = None
    actual_class: str | None = None
    predicted_value: str | None = None
    actual_value: str | None = None
    segments: Sequence[str] = ()
    ignored: Sequence[str] = ()
    partition: str | None = None

    def roles(self, schema: StructType) -> dict[str, str]:
        """Map each source column to its role. Raise if a declared column is missing or has the wrong type."""
        if len(self.segments) > MAX_SEGMENT_COLUMNS:
            raise ValueError(
                f"A monitor takes at most {MAX_SEGMENT_COLUMNS} segment columns"
            )
        declared_roles = self._declared_roles()
        source_cols = {name.lower() for name in schema.names}
        if missing := [
            name
            for name, role in declared_roles.items()
            if name not in source_cols and role != "ignored"
        ]:
            raise ValueError(f"The source lacks these columns: {', '.join(missing)}")
        roles = {
            field.name: declared_roles.get(field.name.lower(), "feature")
            for field in schema
        }
        for field in schema:
            role = roles[field.name]
            if not isinstance(field.dataType, _ROLE_TYPES[role]):
                raise TypeError(
                    f"{field.name} of type {field.dataType.simpleString()} cannot be a {role} column"
                )
        if list(roles.values()).count("feature") > MAX_FEATURES:
            raise ValueError(
                f"A monitor takes at most {MAX_FEATURES} features; list the rest as ignored"
            )
        return roles

    def _declared_roles(self) -> dict[str, str]:
        columns_by_role = {
            "id": self.ids,
            "timestamp": [self.timestamp],
            "prediction_score": [self.score],
            "prediction_class": [self.predicted_class],
            "actual_class": [self.actual_class],
            "prediction_value": [self.predicted_value],
            "actual_value": [self.actual_value],
            "segment": self.segments,
            "ignored": [*self.ignored, self.partition],
        }
        column_roles = [
            (name.lower(), role)
            for role, names in columns_by_role.items()
            for name in names
            if name
        ]
        if len(dict(column_roles)) < len(column_roles):
            raise ValueError("A column can have only one role")
        return {"day": "ignored", **dict(column_roles)}


CREDIT_MONITOR = MonitorSpec(
    timestamp="scored_at",
    ids=("applicant_id",),
    score="prob_default",
    predicted_class="predicted_default",
    actual_class="actual_default",
    segments=("product_type", "channel", "originator_id"),
    ignored=("predicted_loss", "actual_loss", "load_date"),
    partition="scored_on",
)

GRANULARITY_PATTERN = r"(?i)\A\s*([1-9][0-9]*)\s+DAYS?\s*\Z"
FIRST_MONDAY = datetime.date(1970, 1, 5)


def window_start(day: str, window_days: str, origin: str) -> str:
    """Return SQL for the start date of the window containing ``day``, with windows aligned to ``origin``."""
    return f"date_sub({day}, pmod(datediff({day}, {origin}), {window_days}))"


@dataclass(frozen=True)
class Windows:
    """Tumbling windows of whole days from ``start`` (inclusive) to ``end`` (exclusive).

    If ``start`` is not set, multi-day windows are aligned to a Monday. Empty windows are omitted.
    """

    granularity: str = "1 DAY"
    start: datetime.date | None = None
    end: datetime.date | None = None

    def __post_init__(self) -> None:
        if not re.match(GRANULARITY_PATTERN, self.granularity):
            raise ValueError(
                f"The granularity must be whole days, such as '7 DAY', not {self.granularity!r}"
            )

    @classmethod
    def last_days(cls, num_days: int, today: datetime.date | None = None) -> "Windows":
        """Return daily windows for the ``num_days`` full days before today."""
        today = today or datetime.date.today()
        return cls(start=today - datetime.timedelta(days=num_days), end=today)

    def assign(self, df: DataFrame, timestamp_col: str) -> DataFrame:
        """Filter rows to the date range and add a ``day`` column with each row's window start date."""
        quoted_col = sql.quote_identifier(timestamp_col)
        conditions = [f"{quoted_col} IS NOT NULL"]
        if self.start:
            conditions.append(f"{quoted_col} >= {sql.date(self.start)}")
        if self.end:
            conditions.append(f"{quoted_col} < {sql.date(self.end)}")
        window_days = re.match(GRANULARITY_PATTERN, self.granularity)[1]
        day_expr = f"date({quoted_col})"
        start_expr = (
            day_expr
            if window_days == "1"
            else window_start(
                day_expr, window_days, sql.date(self.start or FIRST_MONDAY)
            )
        )
        return df.filter(" AND ".join(conditions)).withColumn("day", expr(start_expr))


def filter_by_days(
    df: DataFrame, timestamp_col: str, days: Sequence[datetime.date]
) -> DataFrame:
    """Filter rows to the given days, using range predicates so the scan can skip other dates."""
    ordinals = {day.toordinal() for day in days}
    range_starts = sorted({day for day in days if day.toordinal() - 1 not in ordinals})
    range_ends = sorted({day for day in days if day.toordinal() + 1 not in ordinals})
    day_expr = f"date({sql.quote_identifier(timestamp_col)})"
    predicates = (
        f"{day_expr} >= {sql.date(start)} AND {day_expr} <= {sql.date(end)}"
        for start, end in zip(range_starts, range_ends)
    )
    return df.filter(" OR ".join(predicates) or "false")


def distinct_days(df: DataFrame, timestamp_col: str) -> list[datetime.date]:
    """Return the sorted distinct dates. Safe to collect: the size is bounded by date range, not row count."""
    days_df = (
        df.selectExpr(f"date({sql.quote_identifier(timestamp_col)}) AS day")
        .dropna()
        .distinct()
    )
    return sorted(row.day for row in days_df.collect())
