"""Near-duplicate detection for embeddings using cross-polytope LSH with exact verification of candidate pairs.

The number of buckets scales with the input so that each bucket holds a few hundred vectors, enough to verify its
candidates efficiently with one matrix product. Each pair is counted only in the first hash table where it collides.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import links
from tallyhouse.llm.batches import Columns, map_batches
from tallyhouse.llm.cross_polytope import PolytopeHash, probes_home_bucket
from tallyhouse.llm.ragged import Ragged
from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import materialize, temporary_folder

SIMILARITY_THRESHOLD = 0.9
RECALL = 0.9999
PROBES = 4
BUCKET_SIZE = 512
BLOCK_SIZE = 4096

# Number of hash tables searched per pass. Limits how many copies of each vector a single shuffle holds.
_TABLES_PER_PASS = 8

# Vectors above this dimension count as multiple vectors when sizing blocks.
_TYPICAL_DIMENSION = 1024

_INDEXED_VECTORS_PER_BATCH = 128
_BUCKET_KEYS = ["dimension", "table", "bucket"]

HashPlans = Mapping[int, PolytopeHash]


def find_embedding_components(
    embeddings: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    recall: float = RECALL,
    probes: int = PROBES,
    bucket_size: int = BUCKET_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per input row with ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if the cosine similarity of their ``embedding`` values, computed in double precision, is at
    least ``threshold``. A pair exactly at the threshold is found with probability ``recall``, more similar pairs
    with higher probability, and there are no false positives. ``component_id`` is the smallest id in the component,
    and ``kept`` flags the row with that id. Buckets with more than ``block_size`` vectors are split across tasks
    but still compared exhaustively.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked. Neither are
    vectors of different dimensions. Repeated rows count as duplicates and get identical results. Null ids sort
    last, and if different vectors share an id, a hash determines which is kept. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    rows = _add_fingerprints(embeddings)
    with temporary_folder(spark, "embeddings") as work_dir:
        valid_rows = rows.where(F.col("fingerprint").isNotNull())
        nodes = valid_rows.groupBy(
            "fingerprint", F.size("embedding").alias("dimension")
        )
        nodes = links.assign_node_ids(
            nodes.agg(
                F.first("embedding").alias("embedding"),
                *links.count_and_representative_aggs(),
            ),
            work_dir,
        )
        # Build one hash plan per embedding dimension. Most inputs have only one.
        plans = {
            dimension: PolytopeHash.plan(
                dimension, count / bucket_size, threshold, recall, probes
            )
            for dimension, count in nodes.groupBy("dimension")
            .count()
            .where(F.col("count") > 1)
            .collect()
        }

        vectors = nodes.where(F.col("dimension").isin(*plans)).select(
            "node", "copies", "embedding", "dimension"
        )
        link_stats = links.empty_link_stats(spark)
        for first_table in range(
            0,
            max((plan.tables for plan in plans.values()), default=0),
            _TABLES_PER_PASS,
        ):
            tiled = _build_probe_tiles(
                vectors,
                plans,
                range(first_table, first_table + _TABLES_PER_PASS),
                block_size,
                work_dir,
            )
            pass_stats = links.map_tiles(
                tiled,
                _BUCKET_KEYS,
                ["node"],
                links.LINK_STATS_SCHEMA,
                partial(_tally, plans, threshold),
            )
            link_stats = link_stats.union(materialize(pass_stats, "tallies", work_dir))

        result = links.classes(
            rows.drop("embedding"), nodes, link_stats, work_dir
        ).drop("key")
        return materialize(
            result.withColumnsRenamed({"id": "vec_id", "class_id": "component_id"}),
            "components",
        )


def _add_fingerprints(embeddings: DataFrame) -> DataFrame:
    """Add a 128-bit ``fingerprint`` to each finite, nonzero vector without null elements.

    Spark orders NaN above infinity, so the upper bound check also rejects NaN.
    """
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    is_valid = (
        (max_abs > 0)
        & (max_abs < float("inf"))
        & (F.size(F.array_compact("embedding")) == F.size("embedding"))
    )
    fingerprint = F.struct(
        F.xxhash64("embedding").alias("high"),
        F.xxhash64(F.lit(1), "embedding").alias("low"),
    )
    return embeddings.select(
        F.col("vec_id").alias("id"),
        F.struct(
            F.xxhash64("vec_id").alias("id_hash"),
            F.xxhash64("embedding").alias("vector_hash"),
        ).alias("key"),
        F.when(is_valid, fingerprint).alias("fingerprint"),
        "embedding",
    )


def _to_scaled_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix.

    Each row is scaled by a power of two, which prevents overflow when squaring without adding rounding error.
    """
    vectors = (
        batch["embedding"]
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(batch), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _build_probe_tiles(
    vectors: DataFrame, plans: HashPlans, tables: range, block_size: int, work_dir: str
) -> DataFrame:
    """Replicate each vector to the buckets it probes in ``tables`` and split oversized buckets into tiles."""

    def compute_probe_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for dimension, plan in plans.items():
                rows = batch.filter(batch["dimension"].to_numpy() == dimension)
                if len(rows) and (
                    plan_tables := range(tables.start, min(tables.stop, plan.tables))
                ):
                    matrix = _to_scaled_matrix(rows)
                    buckets = np.hstack(
                        [plan.buckets(matrix, table) for table in plan_tables]
                    )
                    lengths = np.full(len(rows), buckets.shape[1])
                    yield [
                        *rows.columns,
                        lengths // len(plan_tables),
                        Ragged(buckets.ravel(), lengths).to_arrow(),
                    ]

    probed = map_batches(
        vectors,
        f"{vectors.schema.toDDL()}, probes long, buckets array<long>",
        compute_probe_buckets,
    )
    members = materialize(probed, "probes", work_dir).select(
        "*", F.posexplode("buckets").alias("place", "bucket")
    )
    table = (tables.start + F.floor(F.col("place") / F.col("probes"))).cast("int")
    is_home = F.col("place") % F.col("probes") == 0
    members = members.select(
        *vectors.columns, table.alias("table"), "bucket", is_home.alias("is_home")
    )

    row_weight = F.least(
        F.ceil(F.col("dimension") / _TYPICAL_DIMENSION), F.lit(block_size)
    )
    block_counts = members.groupBy(*_BUCKET_KEYS).agg(
        F.ceil(F.sum(row_weight) / block_size).alias("blocks")
    )
    members = lookup_join(
        members,
        materialize(block_counts.where(F.col("blocks") > 1), "crowded", work_dir),
        _BUCKET_KEYS,
        "left",
    )
    return links.assign_tiles(members.fillna({"blocks": 1}))


def _tally(plans: HashPlans, threshold: float, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Compute a tile's link statistics by comparing the vectors indexed in its bucket with all that probe it."""
    plan = plans[tile["dimension"][0].as_py()]
    table = tile["table"][0].as_py()
    vectors = _to_scaled_matrix(tile)
    link_stats = links.LinkStats(tile)
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    home_rows = np.flatnonzero(tile["is_home"].to_numpy(zero_copy_only=False))
    for batch_rows in np.split(
        home_rows,
        range(_INDEXED_VECTORS_PER_BATCH, len(home_rows), _INDEXED_VECTORS_PER_BATCH),
    ):
        indexed_rows, query_rows = np.nonzero(
            vectors[batch_rows]
            @ vectors.T
            / np.sqrt(np.outer(squared_norms[batch_rows], squared_norms))
            >= threshold
        )
        indexed_rows = batch_rows[indexed_rows]
        pairs = np.array([indexed_rows, query_rows])[
            :,
            (indexed_rows != query_rows)
            & links.is_pair_owned_by_tile(tile, indexed_rows, query_rows),
        ]
        link_stats.add(*_filter_first_collisions(plan, table, vectors, pairs))
    return link_stats.rows()


def _filter_first_collisions(
    plan: PolytopeHash, table: int, vectors: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Keep the (indexed, query) pairs that did not collide in an earlier hash table.

    If both vectors probe each other's home bucket, keep only the pair with the lower row index first.
    """
    for other_table in range(table + 1):
        if not pairs.size:
            break
        is_paired = np.bincount(pairs.ravel(), minlength=len(vectors)) > 0
        indexed_buckets, query_buckets = plan.buckets(
            vectors[is_paired], other_table
        ).take((np.cumsum(is_paired) - 1)[pairs], axis=0)
        has_reverse_collision = probes_home_bucket(indexed_buckets, query_buckets)
        is_duplicate = (
            has_reverse_collision & (pairs[0] > pairs[1])
            if other_table == table
            else has_reverse_collision
            | probes_home_bucket(query_buckets, indexed_buckets)
        )
        pairs = pairs[:, ~is_duplicate]
    return pairs
