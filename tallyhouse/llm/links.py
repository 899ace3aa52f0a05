"""Shared helpers for similarity search: exact deduplication, bucket tiling and clustering of linked items.

Exact duplicates collapse into one *item*, identified by ``node``. A bucket's items are compared in tiles of bounded
size. Rather than the matching pairs, a tile emits each item's link count and one edge that preserves connectivity.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import Columns, map_batches
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join, skew_join
from tallyhouse.workspace import materialize

LINK_STATS_SCHEMA = "node long, root long, links long, weight double"

_TILES_PER_BATCH = 256


def empty_link_stats(spark: SparkSession) -> DataFrame:
    return spark.read.schema(LINK_STATS_SCHEMA).parquet()


def count_and_representative_aggs() -> list[Column]:
    """Return aggregates for an item's row count and representative: the first row by ``id`` (nulls last), ``key``."""
    sort_key = F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")
    return [F.count("*").alias("copies"), F.min(sort_key).alias("leader")]


def assign_node_ids(items: DataFrame, work: str) -> DataFrame:
    """Assign each item a ``node`` id, and materialize the result so the ids stay stable after executor loss."""
    return materialize(
        items.withColumn("node", F.monotonically_increasing_id()), "items", work
    )


def assign_tiles(members: DataFrame) -> DataFrame:
    """Split each bucket into ``blocks`` blocks, and assign one tile per pair of blocks, including self-pairs."""
    num_blocks = F.col("blocks")
    return _replicate_to_tiles(
        members, _hash_to_block(num_blocks), F.sequence(F.lit(0), num_blocks - 1)
    )


def assign_search_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles comparing ``searching`` members, placed in a bucket's first ``searching_blocks``, to all others."""
    num_blocks = F.col("blocks")
    num_query_blocks = F.col("searching_blocks")
    in_query_block = F.col("searching") | (num_blocks == num_query_blocks)
    block = F.when(in_query_block, _hash_to_block(num_query_blocks)).otherwise(
        num_query_blocks + _hash_to_block(num_blocks - num_query_blocks)
    )
    return _replicate_to_tiles(
        members,
        block,
        F.sequence(
            F.lit(0), F.when(in_query_block, num_blocks).otherwise(num_query_blocks) - 1
        ),
    )


def assign_first_block_tiles(members: DataFrame) -> DataFrame:
    """Assign only the tiles involving each bucket's first block, which connect a dense cluster at linear cost."""
    block = _hash_to_block(F.col("blocks"))
    return _replicate_to_tiles(
        members,
        block,
        F.sequence(F.lit(0), F.when(block == 0, F.col("blocks") - 1).otherwise(0)),
    )


def into_connecting_tiles(
    members: DataFrame, bucket: Sequence[str], tallies: DataFrame, work: str
) -> DataFrame:
    """Assign tiles that could still merge components, skipping pairs within a bucket's current largest component."""
    components = connected_components(tallies, "node", "root")
    members = members.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    members = materialize(members, "connected", work)
    largest_component = F.max(F.struct("count", "component")).alias("largest")
    bucket_stats = (
        members.groupBy(*bucket, "component")
        .count()
        .groupBy(*bucket)
        .agg(largest_component, F.sum("count").alias("all"))
    )

    # Members outside the largest component go in the leading query blocks, which are paired with every block.
    # Blocks of the largest component are not paired with each other.
    num_blocks = F.col("blocks")
    in_largest_component = F.col("component") == F.col("largest.component")
    num_query_blocks = F.ceil(num_blocks * (1 - F.col("largest.count") / F.col("all")))
    block = F.when(
        in_largest_component, num_query_blocks + _hash_to_block(num_blocks)
    ).otherwise(_hash_to_block(num_query_blocks))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_largest_component, num_query_blocks).otherwise(
            num_query_blocks + num_blocks
        )
        - 1,
    )
    candidates = skew_join(members, bucket_stats, bucket).where(num_query_blocks > 0)
    return _replicate_to_tiles(candidates, block, paired_blocks).drop(
        "component", "largest", "all"
    )


def _hash_to_block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), blocks)


def _replicate_to_tiles(
    members: DataFrame, block: Column, paired_blocks: Column
) -> DataFrame:
    members = members.withColumn("block", block).withColumn(
        "other", F.explode(paired_blocks)
    )
    tile_columns = {
        "low_block": F.least("block", "other"),
        "high_block": F.greatest("block", "other"),
    }
    return members.withColumns(tile_columns).drop("blocks", "other")


def map_tiles(
    tiles: DataFrame,
    bucket: Sequence[str],
    order_by: Sequence[Column | str],
    schema: StructType | str,
    process_tile: Callable[[pa.RecordBatch], pa.RecordBatch],
) -> DataFrame:
    """Apply ``process_tile`` to each tile, sorted by ``order_by``. The ``bucket`` columns must be integers."""
    tile_keys = [*bucket, "low_block", "high_block"]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        results = (process_tile(tile) for tile in _iter_key_groups(batches, tile_keys))
        while chunk := list(islice(results, _TILES_PER_BATCH)):
            yield pa.concat_batches(chunk).columns

    return map_batches(
        tiles.repartition(*tile_keys).sortWithinPartitions(*tile_keys, *order_by),
        schema,
        process_partition,
    )


def is_pair_owned_by_tile(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs this tile should compare. Same-block pairs belong to that block's diagonal tile."""
    blocks = tile["block"].to_numpy()
    return (blocks[left] != blocks[right]) | (
        tile["low_block"][0] == tile["high_block"][0]
    )


class LinkStats:
    """Accumulator for the links within a tile. A link to an item counts once for each of its ``copies``."""

    def __init__(self, tile: pa.RecordBatch) -> None:
        self._nodes = tile["node"].to_numpy()
        self._copies = tile["copies"].to_numpy()
        self._links = np.zeros(len(tile), np.int64)
        self._weights = np.zeros(len(tile))
        self._roots = np.arange(len(tile))

    def add(
        self, left: np.ndarray, right: np.ndarray, weights: np.ndarray | float = 1.0
    ) -> None:
        for src, dst in (left, right), (right, left):
            np.add.at(self._links, src, self._copies[dst])
            np.add.at(self._weights, src, weights)
        while len(left):
            left = self._roots[left]
            right = self._roots[right]
            left, right = left[left != right], right[left != right]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def rows(self) -> pa.RecordBatch:
        """Return each linked node with its component root within the tile, link count and total link weight."""
        columns = self._nodes, self._nodes[self._roots], self._links, self._weights
        return pa.record_batch(
            [column[self._links > 0] for column in columns],
            ["node", "root", "links", "weight"],
        )


def classes(
    rows: DataFrame, items: DataFrame, tallies: DataFrame, work: str
) -> DataFrame:
    """Assign each row to a cluster, returning its ``id``, ``n_links``, ``class_id``, ``kept`` and ``key``.

    Rows are joined to items on ``fingerprint``. An unmatched row forms a singleton cluster.
    """
    link_counts = tallies.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = link_counts.join(
        connected_components(tallies, "node", "root"), "node", "left"
    )
    clustered_items = items.join(linked_nodes, "node", "left").select(
        "fingerprint",
        "leader",
        F.coalesce("component", "node").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    clustered_items = materialize(
        clustered_items.where(F.col("n_links") > 0), "grouped", work
    )
    representatives = clustered_items.groupBy("component").agg(
        F.min("leader").alias("leader")
    )
    cluster_lookup = materialize(
        skew_join(clustered_items.drop("leader"), representatives, ["component"]).drop(
            "component"
        ),
        "led",
        work,
    )
    return lookup_join(rows, cluster_lookup, ["fingerprint"], "left").select(
        "id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("leader.id", "id").alias("class_id"),
        F.coalesce(F.col("leader.key") == F.col("key"), F.lit(True)).alias("kept"),
        "key",
    )


def _iter_key_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of consecutive rows with equal keys, merging runs that span input batches."""
    group_slices, current_key = [], None
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        starts = [
            0,
            *(
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            ).tolist(),
        ]
        for start, end, key in zip(
            starts, [*starts[1:], len(batch)], key_values[starts].tolist()
        ):
            if group_slices and key != current_key:
                yield pa.concat_batches(group_slices)
                group_slices = []
            current_key = key
            group_slices.append(batch.slice(start, end - start))
    if group_slices:
        yield pa.concat_batches(group_slices)
