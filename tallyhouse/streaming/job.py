"""Base classes for streaming jobs, each with one directory for its checkpoint and output tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.sources.parquet import overwrite_table, read_table
from tallyhouse.sources.versioned import BatchLog, UpsertTable
from tallyhouse.workspace import new_scratch_path, short_lived_scratch

# State never expires, so keep it on disk in RocksDB and upload only the changelog with each batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_START_LOCK = Lock()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings not already set on the session. A query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder`` and resumes from there on restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running with trigger interval ``every`` (e.g. "1 minute")."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.writer(*streams)
            .trigger(**trigger)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        with _START_LOCK, _apply_default_settings(self.spark, STATE_SETTINGS):
            return writer.start()

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's streaming query and sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's output as of the last completed batch."""

    def _each_batch(
        self, stream: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Return a writer that calls ``write_batch`` on each micro-batch and then cleans up its scratch tables."""

        def write_with_cleanup(batch: DataFrame, batch_id: int) -> None:
            with short_lived_scratch(self.spark, "batch"):
                write_batch(batch, batch_id)

        return stream.writeStream.foreachBatch(write_with_cleanup)

    def _log(self, name: str, schema: StructType) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/{name}", schema)


class MergingJob(StreamJob):
    """A job that runs a streaming aggregation in update mode and merges each batch's updated keys into tables.

    On restart, Spark restores the state and replays the unfinished batch with the same batch ID. Every write in
    ``merge`` uses that ID as its version, so the replay overwrites any output of the first attempt.
    """

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    @abstractmethod
    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the aggregation's output. ``batch`` must be evaluated exactly once."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        return self._each_batch(self.changes(*streams), self.merge).outputMode("update")

    def _stored(self, batch: DataFrame) -> DataFrame:
        """Materialize the batch and read it in the job's own session, where AQE is enabled and can handle skew."""
        path = new_scratch_path(self.spark, "rows")
        overwrite_table(batch, path)
        return read_table(self.spark, path, batch.schema)

    def _table(
        self,
        name: str,
        schema: StructType,
        *key_cols: str,
        sorted_by: Sequence[str] = (),
    ) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.folder}/{name}", schema, key_cols, sorted_by=sorted_by
        )
