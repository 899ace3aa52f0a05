"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing.

The algorithm follows Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First" (2001).
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.concurrency import get_parallelism
from tallyhouse.llm.batches import Columns, add_computed_columns, map_batches
from tallyhouse.llm.documents import sanitize_text
from tallyhouse.llm.word_tokenizer import load_tokenizer

CAPACITY = 4096
MAX_OPEN_BINS = 1024
DOCUMENTS_PER_STREAM = 20_000

_ID_BYTES = 4
_STREAM_BITS = 36
_TOKENIZE_SLICE_BYTES = 1 << 20


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split into chunks of ``capacity`` tokens if it is longer.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start``, ``length``, ``token_ids`` (little-endian
    uint32) and their checksum ``ids_crc32``. ``tokenizer_path`` is a JSON file in the ``tokenizers`` library format.

    Null or empty text yields one chunk containing only the EOS token. Every row is treated as a separate document,
    regardless of its id or any duplicates. Other columns are ignored.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    eos_bytes = eos_token_id.to_bytes(_ID_BYTES, "little")
    bytes_per_chunk = capacity * _ID_BYTES

    def tokenize_batch(texts: pa.Array) -> Columns:
        ids_with_eos = (
            ids + eos_bytes
            for ids in load_tokenizer(broadcast_tokenizer.value).encode(texts)
        )
        return [
            [
                [
                    ids[start : start + bytes_per_chunk]
                    for start in range(0, len(ids), bytes_per_chunk)
                ]
                for ids in ids_with_eos
            ]
        ]

    texts = documents.select("doc_id", "text")
    chunked = add_computed_columns(
        texts,
        sanitize_text(),
        "pieces array<binary>",
        tokenize_batch,
        _TOKENIZE_SLICE_BYTES,
    )
    return chunked.select(
        "doc_id", F.posexplode("pieces").alias("piece", "token_ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("token_ids") / _ID_BYTES).cast("long").alias("length"),
        F.crc32("token_ids").alias("ids_crc32"),
        "token_ids",
    )


def get_stream_count(
    documents: DataFrame, documents_per_stream: int = DOCUMENTS_PER_STREAM
) -> int:
    """Return the stream count, at most one per shuffle partition. Longer streams leave fewer partially filled bins."""
    target_streams = math.ceil(documents.count() / documents_per_stream)
    return max(1, min(target_streams, get_parallelism(documents.sparkSession)))


def pack(
    chunks: DataFrame,
    streams: int,
    capacity: int = CAPACITY,
    open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it. Sequences are filled contiguously from 0.

    Chunks are distributed round-robin over ``streams`` partitions, so even identical ones spread evenly, and then
    sorted by hash. This interleaves long and short chunks and keeps placement deterministic across task retries.
    Ties in remaining capacity go to the most recently used bin. Other columns pass through, except that existing
    columns with the output names are overwritten. A ``length`` outside 1 to ``capacity`` raises an error.
    """
    chunks = chunks.drop("sequence_id", "offset")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        bins = OpenBins(
            capacity,
            open_bins,
            first_id=TaskContext.get().partitionId() << _STREAM_BITS,
        )
        for batch in batches:
            placements = np.array(
                [bins.place(length) for length in batch["length"].to_pylist()]
            ).reshape(-1, 2)
            yield [*batch.columns, placements[:, 0], placements[:, 1]]

    key_columns = [
        name
        for name in ("doc_id", "piece", "length", "ids_crc32")
        if name in chunks.columns
    ]
    shuffled = chunks.repartition(streams).sortWithinPartitions(
        F.xxhash64(*key_columns), *key_columns
    )
    # Columns passed to the Python worker need simple names, so rename them by position.
    shuffled = shuffled.toDF(
        *(
            name if name == "length" else f"_{index}"
            for index, name in enumerate(chunks.columns)
        )
    )
    output_schema = StructType(
        [
            *chunks.schema,
            StructField("sequence_id", LongType()),
            StructField("offset", LongType()),
        ]
    )
    return map_batches(shuffled, output_schema, pack_partition)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids`` and the ordered ``doc_ids`` and ``offsets`` of its chunks."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id", token_ids, "pieces.doc_id", "pieces.offset"
    ).toDF("sequence_id", "token_ids", "doc_ids", "offsets")


class OpenBins:
    """A best-fit packer with at most ``max_open_bins`` open bins.

    A bitset tracks free space: bit ``n`` is set if any open bin has a remaining capacity of exactly ``n``.
    """

    def __init__(self, capacity: int, max_open_bins: int, first_id: int = 0) -> None:
        self._capacity = capacity
        self._limit = max_open_bins
        self._next_id = first_id
        self._rooms = 0
        self._bins_by_room: dict[int, list[int]] = defaultdict(list)
        self._open = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin, or a new one if none fits, and return the bin id and offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit a sequence of {self._capacity}."
            )
        if fit_mask := self._rooms >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if self._open == self._limit:
                self._take(_lowest_set_bit(self._rooms))
            free_space, bin_id = self._capacity, self._next_id
            self._next_id += 1
        if free_space > length:
            self._bins_by_room[free_space - length].append(bin_id)
            self._rooms |= 1 << (free_space - length)
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_room[free_space]
        if len(bins) == 1:
            self._rooms ^= 1 << free_space
        self._open -= 1
        return bins.pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
