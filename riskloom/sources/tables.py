"""Table readers and four retry-safe write modes for plain Parquet: overwrite, append, upsert and partition overwrite.

Each table supports one writer at a time. A table that has not been written yet reads as empty. Path-based tables
never delete data: replaced tables and partitions are archived in a hidden ``_replaced`` directory and can be restored.
"""

import uuid
from collections.abc import Callable, Sequence
from pathlib import PurePosixPath
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from riskloom.functions import sql
from riskloom.operators.records import latest_per_key, prune_history
from riskloom.session import create_local_df
from riskloom.sources.files import Folder, Journal


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def open_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a table by Parquet path, or by catalog name if ``location`` contains no slash."""
    return spark.read.parquet(location) if "/" in location else spark.table(location)


def replace_table(
    rows: DataFrame,
    location: str,
    namespace_path: str | None = None,
    partitions: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table with ``rows`` and return the stored table.

    A path-based table is swapped only after the new data is fully written, so a failed write leaves it unchanged.
    A catalog table's namespace is created if missing, at ``namespace_path`` if given and otherwise in the warehouse.
    """
    spark = rows.sparkSession
    writer = (rows.hint("rebalance", *partitions) if partitions else rows).write
    writer = writer.format("parquet").partitionBy(*partitions)
    if "/" in location:
        target_dir = Folder(spark, location)
        _require_replaceable(rows, target_dir, partitions)
        parent_dir = Folder(spark, f"{target_dir.path}/..")
        staging_path = parent_dir.draft()
        writer.save(staging_path)
        parent_dir.replace(staging_path, PurePosixPath(target_dir.absolute_path()).name)
        return spark.read.schema(rows.schema).parquet(location)
    namespace = ".".join(sql.quote_identifiers(location.split(".")[:-1]))
    if namespace:
        location_clause = (
            f"LOCATION {sql.text(namespace_path)}" if namespace_path else ""
        )
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} {location_clause}")
    writer.mode("overwrite").saveAsTable(location)
    return spark.table(location)


def _require_replaceable(
    rows: DataFrame, target_dir: Folder, partitions: Sequence[str]
) -> None:
    """Raise if the target contains unrelated files or inputs of ``rows``, to guard against a mistyped path."""
    if not target_dir.has():
        return
    allowed_prefixes = ("part-", *(f"{column}=" for column in partitions))
    if not all(name.startswith(allowed_prefixes) for name in target_dir.names()):
        raise FileExistsError(
            f"{target_dir.path} holds something other than one table's files"
        )
    target_prefix = f"{target_dir.absolute_path()}/"
    if any(
        unquote(urlparse(uri).path).startswith(target_prefix)
        for uri in rows.inputFiles()
    ):
        raise ValueError(
            f"{target_dir.path} cannot be replaced by rows that are read from it"
        )


class _ParquetTable:
    """A Parquet directory with a declared schema. Each file is sorted by ``order`` to enable data skipping.

    Rows are shuffled by ``partitions`` to avoid small files, unless ``clustered`` indicates that each task
    already holds only a few partition values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partitions: Sequence[str] = (),
        order: Sequence[str] = (),
        clustered: bool = False,
    ):
        self.spark = spark
        self.partitions = list(partitions)
        self.order = list(order)
        self.clustered = clustered
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def read(self) -> DataFrame:
        if not self.folder.has():
            return create_local_df(self.spark, [], self.schema.toDDL())
        return self._read(self.folder.path)

    def _read(self, *paths: str) -> DataFrame:
        read_options = (
            {"basePath": self.folder.path}
            if self.partitions
            else {"recursiveFileLookup": "true"}
        )
        df = self.spark.read.schema(self.schema).options(**read_options).parquet(*paths)
        return df.selectExpr(*sql.quote_identifiers(self.schema.names))

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        conformed_df = rows.selectExpr(*sql.quote_identifiers(self.schema.names)).to(
            self.schema.toNullable()
        )
        if not self.partitions:
            return (
                conformed_df.sortWithinPartitions(*self.order)
                if self.order
                else conformed_df
            ).write
        clustered_df = (
            conformed_df
            if self.clustered
            else conformed_df.hint("rebalance", *self.partitions)
        )
        return clustered_df.sortWithinPartitions(
            *self.partitions, *self.order
        ).write.partitionBy(*self.partitions)


class AppendLog(_ParquetTable):
    """An append-only table in which each entry is a subdirectory that is committed atomically.

    Parquet files that were in the directory before the first entry are also part of the table.
    """

    def read(self) -> DataFrame:
        last_compaction = self._compactions().latest()
        if last_compaction is None:
            return super().read()
        snapshot = _ParquetTable(
            self.spark,
            self._snapshot_path(last_compaction["snapshot"]),
            self.schema,
            self.partitions,
        )
        uncompacted_paths = [
            f"{self.folder.path}/{name}"
            for name in sorted(
                set(self.folder.names()) - set(last_compaction["covers"])
            )
        ]
        return (
            snapshot.read().union(self._read(*uncompacted_paths))
            if uncompacted_paths
            else snapshot.read()
        )

    def compact(
        self,
        order: Sequence[str],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact all existing entries into a snapshot sorted by ``order``, so reads by that key can skip most files.

        Readers switch to the snapshot atomically. The original entries are retained as a record of what each run added.
        """
        compacted_names = self.folder.names()
        snapshot_id = uuid.uuid4().hex
        sorted_df = transform(self.read()).orderBy(*self.partitions, *order)
        sorted_df.write.partitionBy(*self.partitions).parquet(
            self._snapshot_path(snapshot_id)
        )
        self._compactions().add({"snapshot": snapshot_id, "covers": compacted_names})

    def _compactions(self) -> Journal:
        return Journal(self.spark, f"{self.folder.path}/_compacted/journal")

    def _snapshot_path(self, snapshot_id: str) -> str:
        return f"{self.folder.path}/_compacted/{snapshot_id}"

    def has(self, entry_id: str) -> bool:
        return self.folder.has(f"entry={entry_id}")

    def append(self, rows: DataFrame, entry_id: str | None = None) -> bool:
        """Append ``rows`` as one entry and return whether it was written. An existing entry is left unchanged."""
        entry_id = entry_id or f"run-{uuid.uuid4().hex}"
        if self.has(entry_id):
            return False
        staging_path = self.folder.draft()
        self._writer(rows).parquet(staging_path)
        self.adopt(staging_path, entry_id)
        return True

    def adopt(self, source_path: str, entry_id: str) -> None:
        """Move a fully written directory of Parquet files into the table as a new entry."""
        self.folder.create()
        self.folder.publish(source_path, f"entry={entry_id}")

    def entries(self) -> list[str]:
        return [name.removeprefix("entry=") for name in self.folder.names()]

    def partition_values(self, entry_id: str) -> list[str]:
        """Return an entry's values for the first partition column, parsed from its directory names."""
        return [
            name.partition("=")[2]
            for name in Folder(
                self.spark, f"{self.folder.path}/entry={entry_id}"
            ).names()
        ]

    def read_entries(self, *entry_ids: str) -> DataFrame:
        if not entry_ids:
            return self.read().limit(0)
        return self._read(
            *(f"{self.folder.path}/entry={entry_id}" for entry_id in entry_ids)
        )


class KeyedTable:
    """A merge-on-read table that returns the latest row for each key, as determined by ``order``.

    An upsert writes only the incoming rows, and reads deduplicate by key. Upsert cost is therefore
    independent of table size, and a late-arriving older row never overrides a newer one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        order: Sequence[str],
    ):
        self.history = AppendLog(spark, path, schema)
        self.key = list(key)
        self.order = list(order)

    def upsert(self, rows: DataFrame, entry_id: str | None = None) -> bool:
        projected_df = rows.selectExpr(
            *sql.quote_identifiers(self.history.schema.names)
        )
        return self.history.append(
            latest_per_key(projected_df, self.key, self.order), entry_id
        )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally restricted to the keys in ``keys_df``."""
        history_df = self.history.read()
        if keys_df is not None:
            history_df = prune_history(history_df, keys_df, self.key[0]).join(
                keys_df, self.key, "left_semi"
            )
        return latest_per_key(history_df, self.key, self.order)

    def compact(self) -> None:
        """Compact the history into a snapshot of the latest row for each key, sorted by key."""
        self.history.compact(
            self.key, lambda df: latest_per_key(df, self.key, self.order)
        )


class PartitionedTable(_ParquetTable):
    """A table, typically of daily metrics, that is refreshed by overwriting whole partitions."""

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, leaving the others unchanged."""
        staging_path = self.folder.draft()
        self._writer(rows).parquet(staging_path)
        partition_paths = [staging_path]
        for _ in self.partitions:
            partition_paths = [
                f"{path}/{name}"
                for path in partition_paths
                for name in Folder(self.spark, path).names()
            ]
        for partition_path in partition_paths:
            self.folder.replace(
                partition_path, partition_path.removeprefix(f"{staging_path}/")
            )
