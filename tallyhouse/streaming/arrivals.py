"""Streaming file discovery. New files are parsed by the same readers that batch jobs use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from tallyhouse.sources import files
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.parquet import overwrite_table
from tallyhouse.streaming.job import StreamJob

# Approximate micro-batch size per shuffle partition when processing a backlog.
BATCH_BYTES_PER_PARTITION = 1 << 27

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def stream_reader(spark: SparkSession, schema: StructType | str) -> DataStreamReader:
    """Return a stream reader with recursive file lookup and a bounded micro-batch size."""
    max_bytes = BATCH_BYTES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_bytes
    )


def watch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream with the ``path`` of each new file, without opening the files."""
    return (
        stream_reader(spark, _FILE_SCHEMA)
        .format("binaryFile")
        .load(folder)
        .select("path")
    )


class CsvFeed(StreamJob):
    """Parses the CSV files discovered by ``watch_files`` into a stream of typed rows for a downstream job.

    If ``read_csv`` rejects a file's header or quoting, the feed fails until the file is fixed. Each batch is
    staged and then moved into an inbox directory, so the downstream job sees it atomically and exactly once.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        super().__init__(spark, folder)
        self._schema = schema
        self._inbox = f"{folder}/inbox"
        files.make_folder(spark, self._inbox)

    def writer(self, file_stream: DataFrame) -> DataStreamWriter:
        return self._each_batch(file_stream, self._parse)

    def rows(self) -> DataFrame:
        return stream_reader(self.spark, self._schema).parquet(self._inbox)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(
            self._inbox, recursiveFileLookup=True
        )

    def _parse(self, new_files: DataFrame, batch_id: int) -> None:
        if (paths := files.collect_paths(new_files)) and not files.exists(
            self.spark, f"{self._inbox}/batch-{batch_id}"
        ):
            staging_path = f"{self.folder}/batch-{batch_id}"
            overwrite_table(read_csv(self.spark, paths, self._schema), staging_path)
            files.move_into(self.spark, staging_path, self._inbox)
