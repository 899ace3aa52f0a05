"""Scratch storage that survives executor loss.

Data is stored under the shared directory set by ``spark.checkpoint.dir``. Use ``temporary_folder`` for data
needed only while a job runs. Everything else is retained because the DataFrames that jobs return still read
from it, so configure a retention policy on the shared directory.
"""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import files

_SCRATCH_PARENT: ContextVar[str | None] = ContextVar("scratch_parent", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Local sessions fall back to a temporary one, deleted at process exit."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tallyhouse-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_path(
    spark: SparkSession, purpose: str, base_dir: str | None = None
) -> str:
    """Return a unique path in the shared directory, or under the scratch directory ``base_dir`` if given."""
    parent = base_dir or _SCRATCH_PARENT.get() or f"{shared_folder(spark)}/tallyhouse"
    return f"{parent}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a uniquely named directory and delete it when the ``with`` block exits."""
    path = new_scratch_path(spark, purpose)
    file_system, hadoop_path = files.resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def short_lived_scratch(spark: SparkSession, purpose: str) -> Iterator[None]:
    """Place the ``with`` block's scratch paths under one temporary directory. For jobs that return no DataFrame."""
    with temporary_folder(spark, purpose) as parent:
        token = _SCRATCH_PARENT.set(parent)
        try:
            yield
        finally:
            _SCRATCH_PARENT.reset(token)


def materialize(df: DataFrame, purpose: str, base_dir: str | None = None) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so it is computed only once.

    Parquet is used rather than ``checkpoint()`` because it gives the planner accurate size
    statistics and allows column pruning in downstream steps.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, purpose, base_dir)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(
    df: DataFrame, key: str, base_dir: str | None = None
) -> DataFrame:
    """Materialize ``df`` bucketed by ``key``, so joins on it avoid shuffling this side and filters skip most data.

    Spark only supports bucketing for catalog tables. The table is dropped immediately, leaving its files in place.
    """
    spark = df.sparkSession
    table_name = f"buckets_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        files.compressed_writer(df.repartition(num_buckets, key))
        .bucketBy(num_buckets, key)
        .sortBy(key)
    )
    writer.saveAsTable(
        table_name, "parquet", path=new_scratch_path(spark, key, base_dir)
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df
