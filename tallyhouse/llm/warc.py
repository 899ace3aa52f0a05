"""Web archives stored as seekable Zstandard bundles of WARC records, with payload deduplication.

An archive is a folder with ``bundles/*.warc.zst`` and an ``index`` table that maps every record id to its bundle,
its frame, and its offset and length in that frame. Each task attempt writes bundles under unique names, and readers
rely on the index, which Spark commits. Partial files left by a lost executor are therefore never read.

Executors open the bundles through Arrow's file systems: shared mounts, HDFS, S3, Google Cloud Storage and Azure.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import accumulate, chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.concurrency import repartition_for_compute
from tallyhouse.llm.batches import Columns, map_batches
from tallyhouse.llm.documents import sanitize_text
from tallyhouse.llm.seekable_zstd import SeekableReader, SeekableWriter
from tallyhouse.llm.warc_records import RECORD_SCHEMA, Record, parse, serialize
from tallyhouse.operators.joins import lookup_join, skew_join
from tallyhouse.sources import files
from tallyhouse.workspace import materialize, temporary_folder

MIN_REVISIT_BYTES = 100
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28

INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)

# Partition reads into runs of this many consecutive frames, so that each task opens only a few bundles.
_FRAMES_PER_RUN = 16

Frame = list[tuple[Record, bytes]]


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> None:
    """Write a WARC record for each row of ``page_id``, ``url`` and ``html``, dated ``fetched_at`` (default: now).

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the record with the smallest page id is
    the response and the others are revisits that refer to it. Null ids sort last, and a hash breaks ties between
    equal ids. A null ``html`` is written as an empty payload, and a null or empty URL is read back as null.
    Duplicate rows are written as identical records. Records are never split, regardless of size. Other columns are
    ignored. Raises ``FileExistsError`` if ``archive_dir`` already has a committed index.
    """
    spark = pages.sparkSession
    if files.exists(spark, f"{archive_dir}/index/_SUCCESS"):
        raise FileExistsError(f"{archive_dir} holds an archive already.")
    files.make_folder(spark, f"{archive_dir}/bundles")
    bundles_uri = _resolve_bundle_uri(spark, archive_dir)
    warc_date = f"{(fetched_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        frames = _iter_frames((Record(*row) for row in _rows(batches)), frame_bytes)
        for first_frame in frames:
            yield from map(
                _rows_to_columns,
                _write_bundle(bundles_uri, chain([first_frame], frames), bundle_bytes),
            )

    with temporary_folder(spark, "archive") as temp_dir:
        records = _mark_revisits(
            _build_records(pages, warc_date), min_revisit_bytes, temp_dir
        ).select(*Record._fields)
        map_batches(records, INDEX_SCHEMA, write_partition).write.parquet(
            f"{archive_dir}/index"
        )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{archive_dir}/index")


def read_records(index_entries: DataFrame, archive_dir: str) -> DataFrame:
    """Read the record for each index entry. Only the frames that contain them are read, each exactly once."""
    bundles_uri = _resolve_bundle_uri(index_entries.sparkSession, archive_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        file_system, path = FileSystem.from_uri(bundles_uri)
        for bundle, bundle_entries in groupby(
            _rows(batches), key=lambda entry: entry[0]
        ):
            with file_system.open_input_file(f"{path}/{bundle}") as file:
                reader = SeekableReader(file)
                for frame_idx, entries in groupby(
                    bundle_entries, key=lambda entry: entry[1]
                ):
                    content = reader.frame(frame_idx)
                    yield _rows_to_columns(
                        next(parse(content[start : start + size]))
                        for _, _, start, size in entries
                    )

    with_runs = index_entries.withColumn(
        "run", F.floor(F.col("frame") / _FRAMES_PER_RUN)
    )
    locations = repartition_for_compute(with_runs, "bundle", "run").select(
        "bundle", "frame", "offset", "length"
    )
    return map_batches(
        locations.sortWithinPartitions("bundle", "frame", "offset"),
        RECORD_SCHEMA,
        read_partition,
    )


def audit_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` for every record.

    Size and digest are recomputed from the stored payload. A revisit uses the payload of its response, and
    ``refers_to`` is that response's page id. Evaluation fails if a digest does not match the record's header.
    """
    records = read_records(read_index(spark, archive_dir), archive_dir)
    payload_stats = F.struct(
        "page_id",
        F.octet_length("payload").cast("long").alias("bytes"),
        F.sha2("payload", 256).alias("digest"),
    )
    record_stats = records.select(
        "record_id", "refers_to", "payload_digest", payload_stats.alias("own")
    )
    record_stats = materialize(record_stats, "records")
    is_response = F.col("refers_to").isNull()
    responses = record_stats.where(is_response).withColumn("source", F.col("own"))
    sources = responses.select(
        F.col("record_id").alias("refers_to"), "source"
    ).distinct()
    resolved = responses.unionByName(
        skew_join(record_stats.where(~is_response), sources, ["refers_to"], "left")
    )

    mismatch = F.raise_error(
        F.concat(F.lit("The payload does not match the digest of record "), "record_id")
    )
    digest = F.when(
        F.col("source.digest") == F.col("payload_digest"), F.col("source.digest")
    ).otherwise(mismatch)
    return resolved.select(
        "own.page_id",
        F.col("source.bytes").alias("payload_bytes"),
        digest.alias("payload_digest"),
        F.when(is_response, "response").otherwise("revisit").alias("record_type"),
        F.when(~is_response, F.col("source.page_id")).alias("refers_to"),
    )


def _build_records(pages: DataFrame, warc_date: str) -> DataFrame:
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select(
        F.col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        F.lit(warc_date).alias("date"),
        F.sha2(payload, 256).alias("payload_digest"),
        payload.alias("payload"),
    )
    return records.withColumn("record_id", _record_id())


def _record_id() -> Column:
    """Derive a version 8 UUID from the row's content, so that it is stable across recomputation and task retries."""
    content = F.concat_ws(
        " ",
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        "payload_digest",
        "url",
    )
    return F.regexp_replace(
        F.sha2(content, 256),
        "(.{8})(.{4})(.{3})(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )


def _mark_revisits(records: DataFrame, min_bytes: int, temp_dir: str) -> DataFrame:
    """Deduplicate payloads by digest, keeping one response and marking the other records as revisits of it."""
    response_id = F.min(F.struct(F.col("page_id").isNull(), "page_id", "record_id"))[
        "record_id"
    ]
    by_digest = records.where(F.octet_length("payload") >= min_bytes).groupBy(
        "payload_digest"
    )
    duplicates = by_digest.agg(
        response_id.alias("response"), F.count("*").alias("records")
    ).where(F.col("records") > 1)
    records = lookup_join(
        records,
        materialize(duplicates.drop("records"), "repeated", temp_dir),
        ["payload_digest"],
        "left",
    )
    records = records.withColumn("refers_to", F.nullif("response", "record_id"))
    return records.withColumn(
        "payload", F.when(F.col("refers_to").isNull(), F.col("payload"))
    )


def _iter_frames(records: Iterable[Record], frame_bytes: int) -> Iterator[Frame]:
    frame, size = [], 0
    for record in records:
        frame.append((record, serialize(record)))
        size += len(frame[-1][1])
        if size >= frame_bytes:
            yield frame
            frame, size = [], 0
    if frame:
        yield frame


def _write_bundle(
    bundles_uri: str, frames: Iterable[Frame], bundle_bytes: int
) -> Iterator[list[tuple]]:
    """Write frames to a new bundle until it reaches ``bundle_bytes``, yielding the index entries of each frame.

    Entries are streamed per frame because revisit records are so small that a bundle may hold millions of them.
    """
    file_system, path = FileSystem.from_uri(bundles_uri)
    bundle = f"{uuid.uuid4().hex}.warc.zst"
    with file_system.open_output_stream(f"{path}/{bundle}", compression=None) as file:
        writer = SeekableWriter(file)
        for frame in frames:
            frame_idx = writer.write_frame(b"".join(content for _, content in frame))
            offsets = accumulate((len(content) for _, content in frame), initial=0)
            yield [
                (
                    record.record_id,
                    record.page_id,
                    bundle,
                    frame_idx,
                    offset,
                    len(content),
                )
                for (record, content), offset in zip(frame, offsets)
            ]
            if file.tell() >= bundle_bytes:
                break
        writer.finish()


def _resolve_bundle_uri(spark: SparkSession, archive_dir: str) -> str:
    """Return the URI of the bundles folder, using a file system scheme that Arrow recognizes."""
    return quote(
        re.sub("^s3[an]:", "s3:", files.qualify_path(spark, f"{archive_dir}/bundles")),
        safe=":/@",
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )


def _rows_to_columns(rows: Iterable[tuple]) -> Columns:
    return [list(column) for column in zip(*rows)]
