"""Crash-safe overwrite of a table with data derived from that same table.

New rows are staged in the sibling directory ``_staged/<table>``, then the table is truncated and the files moved in.
``finish_rewrite`` recovers an interrupted rewrite, so call it before reading a table that you intend to rewrite.
"""

import logging
import posixpath
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources import files, parquet
from tallyhouse.sources.parquet import DATE_COLUMN, read_table

logger = logging.getLogger(__name__)

# Prefix of the marker files that record which run completed a table. Rewrites preserve them.
FINISHED_MARKER = "_FINISHED"

_READY = "_READY"
_EMPTIED = "_EMPTIED"
_APPLIED = "_APPLIED"

# Suppress _SUCCESS: the table is incomplete until the last staged file has been moved in.
overwrite_table = partial(parquet.overwrite_table, is_complete=False)


def rewrite_table(rows: DataFrame, path: str, by_date: bool = False) -> None:
    """Overwrite the whole table or, with ``by_date``, only the date partitions present in ``rows``.

    No shuffle is performed, so ``rows`` should already be clustered by date, as it is when read from the table.
    """
    spark = rows.sparkSession
    staged = f"{_staging_path(path)}/{uuid.uuid4().hex}"
    files.compressed_writer(rows).parquet(
        staged, partitionBy=DATE_COLUMN if by_date else None
    )
    _copy_markers(spark, path, staged)
    files.touch(spark, f"{staged}/{_READY}")
    _commit_staged(spark, staged, path, rows.schema, by_date)
    file_system, hadoop_path = files.resolve_path(spark, staged)
    file_system.delete(hadoop_path, True)


def append_to_table(rows: DataFrame, path: str) -> None:
    """Append ``rows`` as new files. A failure may leave a partial append, but the rest is never committed later."""
    spark = rows.sparkSession
    staged = f"{_staging_path(path)}/{uuid.uuid4().hex}"
    file_system, hadoop_path = files.resolve_path(spark, staged)
    try:
        files.compressed_writer(rows).parquet(staged)
        _move_files(spark, staged, path)
    finally:
        file_system.delete(hadoop_path, True)


def finish_rewrite(
    spark: SparkSession, path: str, schema: StructType, by_date: bool = False
) -> None:
    """Complete an interrupted rewrite, unless the table was fully overwritten after the rewrite was staged."""
    for ready_marker in files.glob_paths(spark, f"{_staging_path(path)}/*/{_READY}"):
        staged = posixpath.dirname(ready_marker)
        if files.exists(spark, f"{staged}/{_APPLIED}"):
            continue
        if files.get_modification_time(
            spark, f"{path}/_SUCCESS"
        ) > files.get_modification_time(spark, ready_marker):
            files.touch(spark, f"{staged}/{_APPLIED}")
        else:
            _commit_staged(spark, staged, path, schema, by_date)
        logger.warning(
            "A stopped rewrite of %s is settled. Its copy at %s can be deleted.",
            path,
            staged,
        )


def _staging_path(path: str) -> str:
    zone, table_name = posixpath.split(path)
    return f"{zone}/_staged/{table_name}"


def _commit_staged(
    spark: SparkSession, staged: str, path: str, schema: StructType, by_date: bool
) -> None:
    is_truncated = files.exists(spark, f"{staged}/{_EMPTIED}")
    is_partial_overwrite = (
        by_date
        and not is_truncated
        and not _list_date_partitions(spark, path)
        <= _list_date_partitions(spark, staged)
    )
    if is_partial_overwrite:
        writer = files.compressed_writer(read_table(spark, staged, schema)).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(path, "overwrite", DATE_COLUMN)
    else:
        rewrite_marker = f"{path}/_REWRITE_{posixpath.basename(staged)}"
        if not is_truncated:
            overwrite = (
                partial(overwrite_table, by_date=True) if by_date else overwrite_table
            )
            overwrite(read_table(spark, staged, schema).limit(0), path)
            files.touch(spark, rewrite_marker)
            files.touch(spark, f"{staged}/{_EMPTIED}")
        elif not files.exists(spark, rewrite_marker):
            raise OSError(
                f"Another write of {path} began during its rewrite and did not end. Repeat that write."
            )
        _move_files(spark, staged, path)
    _copy_markers(spark, staged, path)
    if not is_partial_overwrite:
        files.try_create_marker(spark, f"{path}/_SUCCESS")
    files.touch(spark, f"{staged}/{_APPLIED}")


def _list_date_partitions(spark: SparkSession, path: str) -> set[str]:
    return {
        posixpath.basename(folder)
        for folder in files.glob_paths(spark, f"{path}/{DATE_COLUMN}=*")
    }


def _move_files(spark: SparkSession, staged: str, path: str) -> None:
    for source_path in files.glob_paths(
        spark, f"{staged}/{{*.parquet,{DATE_COLUMN}=*}}"
    ):
        files.move_into(spark, source_path, path)


def _copy_markers(spark: SparkSession, source: str, target: str) -> None:
    for marker in files.glob_paths(spark, f"{source}/{FINISHED_MARKER}*"):
        if not files.exists(
            spark, target_marker := f"{target}/{posixpath.basename(marker)}"
        ):
            files.touch(spark, target_marker)
