"""Hadoop FileSystem helpers for file operations that DataFrame readers and writers do not provide."""

import re

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def compressed_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a zstd writer for Parquet tables.

    Much of the data is random IDs, which Spark's default codec compresses poorly.
    """
    return rows.write.option("compression", "zstd").option(
        "parquet.compression.codec.zstd.level", 1
    )


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Resolve a URI to a Hadoop ``FileSystem`` and ``Path`` using the session's configuration."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the file's modification time in epoch milliseconds, or 0 if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    return (
        fs.getFileStatus(hadoop_path).getModificationTime()
        if fs.exists(hadoop_path)
        else 0
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark reports it: absolute and including the scheme."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, including marker files that Spark's readers ignore."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def collect_paths(listing: DataFrame) -> list[str]:
    """Collect the ``path`` column of a file listing, escaping glob characters.

    Collecting is safe because Spark already holds the listing in driver memory.
    """
    return [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.path)
        for row in listing.select("path").collect()
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Fails if the file already exists."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def try_create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file, or return ``False`` if another process created it first."""
    try:
        touch(spark, path)
    except Py4JJavaError:
        if not exists(spark, path):
            raise
        return False
    return True


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def move_into(spark: SparkSession, path: str, folder: str) -> None:
    """Move a file or folder into an existing folder on the same file system."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.rename(
        hadoop_path, resolve_path(spark, f"{folder}/{hadoop_path.getName()}")[1]
    ):
        raise OSError(f"Could not move {path} into {folder}.")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new, small file. Fails if the file already exists."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
