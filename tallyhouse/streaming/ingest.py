"""Streaming ingestion of delivered CSV files, and deduplication and validation across batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.cleaning import cast_dates_to_timestamps
from tallyhouse.plans.deliveries.loads import load_by_position
from tallyhouse.sources import files
from tallyhouse.streaming.arrivals import watch_files
from tallyhouse.streaming.job import MergingJob, StreamJob
from tallyhouse.streaming.state import first_row_per_key
from tallyhouse.tables import Table


class CsvIngest(StreamJob):
    """Appends each data line of a table's CSV files as a typed row, exactly once. Pass ``arrivals()`` to ``start``."""

    def __init__(
        self, spark: SparkSession, folder: str, landing_area: str, table: Table
    ):
        super().__init__(spark, folder)
        self._landing_area = landing_area
        self._declared = table
        self._rows = self._log(table.name, table.processed_schema)

    def arrivals(self) -> DataFrame:
        return watch_files(self.spark, f"{self._landing_area}/{self._declared.name}")

    def writer(self, file_stream: DataFrame) -> DataStreamWriter:
        return self._each_batch(file_stream, self._append)

    def _append(self, new_files: DataFrame, batch_id: int) -> None:
        if paths := files.collect_paths(new_files):
            self._rows.write(
                load_by_position(self.spark, self._landing_area, self._declared, paths),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self._rows.read()


class ProcessedTable(MergingJob):
    """Maintains a processed table that matches the result of batch cleaning all raw rows received so far.

    An invalid row selected by deduplication stays in the state and suppresses valid duplicates that sort after it.
    """

    def __init__(self, spark: SparkSession, folder: str, table: Table):
        super().__init__(spark, folder)
        self._declared = table
        self._rows = self._table(table.name, table.processed_schema, table.key)

    def changes(self, raw_df: DataFrame) -> DataFrame:
        return cast_dates_to_timestamps(
            first_row_per_key(raw_df, [self._declared.key]), self._declared
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        rule = self._declared.rule
        self._rows.commit(batch, batch_id, removed=~rule.passes() if rule else False)

    def read(self) -> DataFrame:
        return self._rows.read()
