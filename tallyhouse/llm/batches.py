"""Helpers for running NumPy code on executors over size-limited Arrow batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tallyhouse
from tallyhouse.sources import files
from tallyhouse.workspace import new_scratch_path, shared_folder

# Spark's default 64 MB batches are held in several off-heap copies, and that memory is not released.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 22

# Slicing batches to this size keeps their working arrays in the CPU cache.
SLICE_BYTES = 1 << 18

Columns = Sequence[pa.Array | np.ndarray | list]

_shipped_app_ids: set[str] = set()


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or binary array, about ``slice_bytes`` each, without splitting values."""
    slice_ids = (
        np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64) // slice_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


def add_computed_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    compute: Callable[[pa.Array], Columns],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed from slices of the non-null string or binary ``input_col``.

    Only ``input_col`` is sent to Python. Existing columns with the same names are replaced; all others pass through.
    """
    _configure_arrow_batches(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    @F.arrow_udf(output_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in iter_slices(batch, slice_bytes):
                yield _to_record_batch(compute(values), arrow_schema).to_struct_array()
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic; otherwise a filter on its result would be pushed down and evaluate it twice.
    temp_col = f"computed_{uuid.uuid4().hex}"
    df = df.withColumn(temp_col, compute_udf.asNondeterministic()(input_col))
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in output_schema.names}
    ).drop(temp_col)


def map_batches(
    df: DataFrame,
    schema: StructType | str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Map each partition's Arrow batches to any number of output batches matching ``schema``."""
    _configure_arrow_batches(df.sparkSession)
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in compute(batches):
            yield _to_record_batch(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, output_schema)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), schema=schema)


def _configure_arrow_batches(spark: SparkSession) -> None:
    """Reduce the session's Arrow batch size unless it is already configured. This does not affect results."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _ship_library_to_executors(spark)


def _ship_library_to_executors(spark: SparkSession) -> None:
    """Ship this package to executors once per application, if it runs from a source directory they may not have."""
    package_dir = Path(tallyhouse.__file__).parent
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'library', shared_folder(spark))}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(files.qualify_path(spark, path))
    _shipped_app_ids.add(sc.applicationId)
