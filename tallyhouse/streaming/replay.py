"""Backfill a streaming job from archived rows.

Rows are moved into a temporary input directory one batch at a time. The job starts for each batch and stops
once it has caught up, like a scheduled run, so every batch after the first resumes from the checkpoint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.concurrency import run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.landing import restore_files
from tallyhouse.streaming.arrivals import stream_reader
from tallyhouse.streaming.ingest import CsvIngest
from tallyhouse.streaming.job import StreamJob
from tallyhouse.tables import Table
from tallyhouse.workspace import temporary_folder

DEFAULT_NUM_BATCHES = 3


def replay_rows(
    job: StreamJob, *inputs: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay each input as a stream, split round-robin into batches, and return the job's output table."""
    spark = job.spark
    with temporary_folder(spark, "replay") as root:
        feeds = {f"{root}/feed-{index}": df for index, df in enumerate(inputs)}
        streams = run_concurrently(
            spark,
            lambda feed: _stage_batches(feeds[feed], feed, num_batches),
            list(feeds),
        )
        for batch_id in range(num_batches):
            for feed in feeds:
                for path in files.glob_paths(
                    spark, f"{feed}/waiting/delivery={batch_id}"
                ):
                    files.move_into(spark, path, f"{feed}/inbox")
            job.start(*streams).awaitTermination()
    return job.read()


def _stage_batches(df: DataFrame, feed_dir: str, num_batches: int) -> DataFrame:
    """Stage all batches in a single pass and return a stream over the initially empty input directory."""
    batched_df = df.withColumn(
        "delivery", F.monotonically_increasing_id() % num_batches
    )
    files.compressed_writer(batched_df).partitionBy("delivery").parquet(
        f"{feed_dir}/waiting"
    )
    files.make_folder(df.sparkSession, f"{feed_dir}/inbox")
    return stream_reader(df.sparkSession, df.schema).parquet(f"{feed_dir}/inbox")


def replay_files(
    lines: DataFrame,
    table: Table,
    output_dir: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Ingest a table's archived CSV files into ``output_dir`` in batches and return the ingested rows."""
    spark = lines.sparkSession
    batched_df = lines.withColumn(
        "delivery", F.pmod(F.xxhash64("file_name"), F.lit(num_batches))
    )
    with temporary_folder(spark, "landing") as landing_dir:
        job = CsvIngest(spark, output_dir, landing_dir, table)
        for batch_id in range(num_batches):
            restore_files(
                batched_df.where(F.col("delivery") == batch_id).drop("delivery"),
                table,
                landing_dir,
            )
            job.start(job.arrivals()).awaitTermination()
    return job.read()
