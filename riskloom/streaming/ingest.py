"""Incremental ingestion of CSV files from a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.csv_files import CsvTable, archive_files, with_origin
from riskloom.streaming.feeds import ArrivalJob


class CsvIngest(ArrivalJob):
    """Loads each file under ``landing`` into ``table`` exactly once.

    If ``archive`` is set, each batch's source files are moved there as soon as its load is committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        landing: str,
        table: CsvTable,
        by_name: bool = False,
        archive: str | None = None,
    ):
        reader = spark.readStream.schema("value string").option(
            "recursiveFileLookup", "true"
        )
        super().__init__(spark, path, with_origin(reader.text(landing)))
        self.landing = landing
        self.table = table
        self.by_name = by_name
        self.archive = archive

    def process(self, batch_df: DataFrame, entry_id: str) -> None:
        loaded_files = self.table.load_lines(batch_df, self.by_name, entry_id)
        if self.archive:
            archive_files(
                self.spark, loaded_files, self.landing, f"{self.archive}/{entry_id}"
            )
