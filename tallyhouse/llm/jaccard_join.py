"""Jaccard similarity self-join of documents based on their word shingles.

The search starts at the leaves of a MinHash LSH forest. Texts that share a branch in any tree are compared exactly,
and each pair is compared only in the first tree where it collides. The expected number of missed links for a text is
estimated from the links found so far and how close they are to the threshold. Texts with too many expected misses
query the whole forest again with shorter prefixes until every text reaches the target recall. Most texts have no
links and stop after the first level, but can still be matched by the remaining queries.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import links
from tallyhouse.llm.batches import Columns, add_computed_columns
from tallyhouse.llm.documents import document_key, sanitize_text
from tallyhouse.llm.lsh_forest import LshForest
from tallyhouse.llm.ragged import Ragged
from tallyhouse.llm.words import (
    distinct_values,
    mix64,
    hash_ngrams,
    split_on_whitespace,
)
from tallyhouse.operators.joins import lookup_join, skew_join
from tallyhouse.operators.top import first_n_per_group
from tallyhouse.workspace import materialize, temporary_folder

SHINGLE_WORDS = 5
DEFAULT_FOREST = LshForest(threshold=0.8, recall=0.9999, trees=40)

# Oversized branches are split into blocks of roughly BLOCK_SHINGLES shingles and at most roughly _BLOCK_TEXTS texts.
BLOCK_SHINGLES = 1 << 19
_BLOCK_TEXTS = 1 << 10

_BRANCH_KEYS = ["tree", "prefix"]
_COMPARED_WORDS = 1 << 18


def find_jaccard_clusters(
    documents: DataFrame,
    forest: LshForest = DEFAULT_FOREST,
    shingle_words: int = SHINGLE_WORDS,
    block_shingles: int = BLOCK_SHINGLES,
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns one row per input row with ``doc_id``, ``n_links``, ``class_id``, ``kept`` and the document's ``key``.

    Two rows are linked if their similarity is greater than or equal to the forest's threshold. Texts are tokenized
    on ASCII whitespace, and a text shorter than one shingle is treated as a single shingle. ``class_id`` is the
    smallest id in the connected component, and ``kept`` flags the document with that id.

    Counting the links among n near-duplicates takes O(n^2) comparisons. With ``count_links=False``, ``n_links`` is
    omitted and the same clusters are found without comparing already connected texts in oversized branches.

    Texts with no words are duplicates of each other, but a null text is treated as unknown and is never linked.
    Repeated rows also count as duplicates and get identical results. Null ids sort last, and if different texts
    share an id, a hash determines which is kept. Other columns are ignored.
    """
    texts = documents.select(
        F.col("doc_id").alias("id"), document_key().alias("key"), "text"
    )
    with temporary_folder(documents.sparkSession, "jaccard") as work_dir:
        signatures = materialize(
            _compute_signatures(texts, forest, shingle_words), "signatures", work_dir
        )
        nodes = signatures.where(F.col("fingerprint").isNotNull()).groupBy(
            "fingerprint", "size"
        )
        nodes = links.assign_node_ids(
            nodes.agg(
                F.first("paths").alias("paths"), *links.count_and_representative_aggs()
            ),
            work_dir,
        )

        level = _LevelSearch(forest, forest.height)
        indexed = nodes.where(F.col("size") > 0).withColumns(
            {"searching": F.lit(True), "searched_depth": F.lit(0)}
        )
        shingles, link_stats = None, links.empty_link_stats(documents.sparkSession)
        while True:
            members = level.members(indexed, block_shingles, work_dir)
            large_branch_members = members.where(
                F.lit(not count_links) & (F.col("blocks") > 1)
            )
            tiled = (
                links.assign_search_tiles(members)
                if count_links
                else links.assign_first_block_tiles(members)
            )
            tiled = materialize(level.candidates(tiled), "candidates", work_dir)
            candidate_nodes = _filter_by_nodes(
                nodes,
                tiled.select("node").union(large_branch_members.select("node")),
                work_dir,
            )
            if not shingles:
                shingles = _recompute_shingles(
                    texts, candidate_nodes, shingle_words, work_dir
                )
            elif not (
                new_nodes := candidate_nodes.join(
                    shingles.select("node"), "node", "anti"
                )
            ).isEmpty():
                shingles = shingles.union(
                    _recompute_shingles(texts, new_nodes, shingle_words, work_dir)
                )
            link_stats = link_stats.union(level.verified(tiled, shingles, work_dir))
            if not large_branch_members.isEmpty():
                tiled = level.candidates(
                    links.into_connecting_tiles(
                        large_branch_members, _BRANCH_KEYS, link_stats, work_dir
                    )
                )
                link_stats = link_stats.union(level.verified(tiled, shingles, work_dir))

            weights = link_stats.groupBy("node").agg(F.sum("weight").alias("weight"))
            low_recall_nodes = materialize(
                weights.where(F.col("weight") > forest.affordable_links(level.depth)),
                "short",
                work_dir,
            )
            max_weight = low_recall_nodes.agg(F.max("weight")).first()[0]
            if max_weight is None or level.depth == 1:
                break
            indexed = level.handed_on(indexed, low_recall_nodes)
            level = _LevelSearch(forest, forest.depth_for(max_weight))

        clusters = links.classes(
            signatures, nodes, link_stats, work_dir
        ).withColumnRenamed("id", "doc_id")
        return materialize(
            clusters if count_links else clusters.drop("n_links"), "classes"
        )


def drop_near_duplicates(
    documents: DataFrame, forest: LshForest = DEFAULT_FOREST
) -> DataFrame:
    """Keep one row, with all columns, per ``find_jaccard_clusters`` cluster. Repeated rows are deduplicated too."""
    key_col = f"key_{uuid.uuid4().hex}"
    key_counts = (
        find_jaccard_clusters(documents, forest, count_links=False)
        .groupBy(F.col("key").alias(key_col), "kept")
        .count()
    )
    duplicate_keys = materialize(
        key_counts.where(~F.col("kept") | (F.col("count") > 1)), "exceptions"
    )

    keyed = documents.withColumn(key_col, document_key())
    deduplicated = lookup_join(keyed, duplicate_keys.select(key_col), [key_col], "anti")
    repeated_keys = duplicate_keys.where("kept").select(key_col)
    if not repeated_keys.isEmpty():
        deduplicated = deduplicated.union(
            first_n_per_group(
                lookup_join(keyed, repeated_keys, [key_col], "semi"),
                [key_col],
                ["doc_id"],
            )
        )
    return deduplicated.drop(key_col)


def _filter_by_nodes(df: DataFrame, nodes: DataFrame, work_dir: str) -> DataFrame:
    """Semi-join ``df`` with ``nodes``. Paths and shingles are large, so unneeded rows are pruned before other joins."""
    return lookup_join(
        df,
        materialize(nodes.select("node").distinct(), "nodes", work_dir),
        ["node"],
        "semi",
    )


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    return distinct_values(
        hash_ngrams(split_on_whitespace(texts).hashes(), shingle_words, pad_short=True)
    )


def _compute_signatures(
    texts: DataFrame, forest: LshForest, shingle_words: int
) -> DataFrame:
    """Replace each text with the ``size``, 128-bit ``fingerprint`` and LSH forest ``paths`` of its shingle set."""

    def compute_batch_signatures(batch: pa.Array) -> Columns:
        shingle_sets = _build_shingle_sets(batch, shingle_words)
        fingerprint_halves = [
            shingle_sets.sums(values, np.uint64).view(np.int64)
            for values in (shingle_sets.values, mix64(shingle_sets.values))
        ]
        paths = Ragged(
            forest.paths(shingle_sets).ravel(), np.full(len(shingle_sets), forest.trees)
        )
        return [
            shingle_sets.lengths,
            pa.StructArray.from_arrays(fingerprint_halves, ["high", "low"]),
            paths.to_arrow(),
        ]

    schema = "size long, fingerprint struct<high long, low long>, paths array<long>"
    signatures = add_computed_columns(
        texts, sanitize_text(), schema, compute_batch_signatures
    )
    return signatures.withColumn(
        "fingerprint", F.when(F.col("text").isNotNull(), F.col("fingerprint"))
    ).drop("text")


def _recompute_shingles(
    texts: DataFrame, nodes: DataFrame, shingle_words: int, work_dir: str
) -> DataFrame:
    """Recompute the shingles of one text per node, which is cheaper than storing shingles for the whole corpus."""
    representative_keys = materialize(
        nodes.select("leader.key", "node"), "wanted", work_dir
    )
    representatives = first_n_per_group(
        lookup_join(texts, representative_keys, ["key"]).select("node", "text"),
        ["node"],
        ["node"],
    )
    shingled = add_computed_columns(
        representatives,
        sanitize_text(),
        "shingles binary",
        lambda batch: [_serialize_sets(_build_shingle_sets(batch, shingle_words))],
    )
    return materialize(shingled.drop("text"), "shingles", work_dir)


def _serialize_sets(shingle_sets: Ragged) -> list[bytes]:
    return [
        values.tobytes()
        for values in np.split(shingle_sets.values, shingle_sets.starts[1:])
    ]


def _trie_order() -> list[Column | str]:
    return [F.col("paths")[F.col("tree")], "node"]


@dataclass(frozen=True)
class _LevelSearch:
    """Search one forest level for nodes that share a prefix of ``depth`` labels with a query node in any tree.

    Query nodes are flagged by ``searching``, and ``searched_depth`` is the last depth at which a node was a query.
    At the leaves, every node is a query.
    """

    forest: LshForest
    depth: int

    @property
    def at_leaves(self) -> bool:
        return self.depth == self.forest.height

    def members(
        self, nodes: DataFrame, block_shingles: int, work_dir: str
    ) -> DataFrame:
        """Return the members and ``blocks`` count of each branch that a query node shares with other nodes."""
        entries = nodes.select(
            "node", "size", "searching", F.posexplode("paths").alias("tree", "path")
        )
        entries = entries.withColumn(
            "prefix", F.shiftright("path", self.forest.shift(self.depth))
        )
        if not self.at_leaves:
            query_branches = materialize(
                entries.where("searching").select(*_BRANCH_KEYS).distinct(),
                "visited",
                work_dir,
            )
            entries = lookup_join(entries, query_branches, _BRANCH_KEYS, "semi")
        block_fraction = F.greatest(
            F.least(F.col("size") / block_shingles, F.lit(1.0)), F.lit(1 / _BLOCK_TEXTS)
        )
        branches = entries.groupBy(*_BRANCH_KEYS).agg(
            F.count("*").alias("members"),
            F.bit_xor(F.xxhash64("node")).alias("membership"),
            F.ceil(F.sum(block_fraction)).alias("blocks"),
            F.ceil(F.sum(F.when(F.col("searching"), block_fraction))).alias(
                "searching_blocks"
            ),
        )
        # Deduplicate branches with identical members, since those in later trees add no new pairs.
        shared_branches = first_n_per_group(
            branches.where(F.col("members") > 1), ["members", "membership"], ["tree"]
        )
        shared_branches = materialize(
            shared_branches.select(*_BRANCH_KEYS, "blocks", "searching_blocks"),
            "branches",
            work_dir,
        )

        members = materialize(
            lookup_join(
                entries.select("node", *_BRANCH_KEYS), shared_branches, _BRANCH_KEYS
            ),
            "members",
            work_dir,
        )
        member_nodes = _filter_by_nodes(nodes, members, work_dir)
        return members.join(
            member_nodes.select(
                "node", "copies", "size", "paths", "searching", "searched_depth"
            ),
            "node",
        )

    def handed_on(self, nodes: DataFrame, low_recall_nodes: DataFrame) -> DataFrame:
        """Return the nodes for the next level, flagging those still below the target recall as ``searching``."""
        searched_depth = F.when(F.col("searching"), self.depth).otherwise(
            F.col("searched_depth")
        )
        nodes = nodes.withColumn("searched_depth", searched_depth).drop("searching")
        flagged = lookup_join(
            nodes,
            low_recall_nodes.select("node", F.lit(True).alias("searching")),
            ["node"],
            "left",
        )
        return flagged.fillna({"searching": False})

    def candidates(self, tiled: DataFrame) -> DataFrame:
        """Filter each tile to the members that appear in at least one of its candidate pairs."""
        return links.map_tiles(
            tiled, _BRANCH_KEYS, _trie_order(), tiled.schema, self._paired_members
        )

    def verified(
        self, tiled: DataFrame, shingles: DataFrame, work_dir: str
    ) -> DataFrame:
        """Verify the candidate pairs in all tiles and return their link statistics.

        Each link is weighted by its miss probability, normalized so that a link at the threshold has weight 1.
        """
        members = skew_join(
            tiled, _filter_by_nodes(shingles, tiled, work_dir), ["node"]
        )
        link_stats = links.map_tiles(
            members, _BRANCH_KEYS, _trie_order(), links.LINK_STATS_SCHEMA, self._tally
        )
        return materialize(link_stats, "tallies", work_dir)

    def _pairs(self, tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs that first collide in this tile and whose set size ratio is at least the threshold."""
        sizes = tile["size"].to_numpy()
        indices = np.arange(len(tile))
        is_tile_pair = (indices[:, None] < indices) & links.is_pair_owned_by_tile(
            tile, indices[:, None], indices
        )
        paths = tile["paths"].flatten().to_numpy().reshape(len(tile), -1)
        earlier_prefixes = paths[:, : tile["tree"][0].as_py()] >> self.forest.shift(
            self.depth
        )
        is_query = tile["searching"].to_numpy(zero_copy_only=False)
        left, right = np.nonzero(is_tile_pair & (is_query[:, None] | is_query))
        for prefixes in earlier_prefixes.T:
            if not len(left):
                break
            prefix_differs = prefixes[left] != prefixes[right]
            left = left[prefix_differs]
            right = right[prefix_differs]
        if len(left) and not self.at_leaves:
            # Two nodes have already collided if they share the shortest prefix that either has queried.
            searched_depths = tile["searched_depth"].to_numpy()
            shifts = self.forest.shift(
                np.minimum(searched_depths[left], searched_depths[right])
            )
            for path in paths.T:
                prefix_differs = (path[left] ^ path[right]) >> shifts != 0
                left = left[prefix_differs]
                right = right[prefix_differs]
                shifts = shifts[prefix_differs]
        passes_size_filter = (
            np.minimum(sizes[left], sizes[right])
            / np.maximum(sizes[left], sizes[right])
            >= self.forest.threshold
        )
        return left[passes_size_filter], right[passes_size_filter]

    def _paired_members(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        return tile.take(np.flatnonzero(np.bincount(np.concatenate(self._pairs(tile)))))

    def _tally(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        forest = self.forest
        sizes = tile["size"].to_numpy()
        link_stats = links.LinkStats(tile)
        shingle_sets = Ragged(
            np.frombuffer(b"".join(tile["shingles"].to_pylist()), np.uint64), sizes
        )
        for left, right, intersection_sizes in _iter_intersection_sizes(
            shingle_sets, *self._pairs(tile)
        ):
            similarity = intersection_sizes / (
                sizes[left] + sizes[right] - intersection_sizes
            )
            is_linked = similarity >= forest.threshold
            miss_probabilities = forest.miss_chance(similarity[is_linked], self.depth)
            link_stats.add(
                left[is_linked],
                right[is_linked],
                miss_probabilities / forest.miss_chance(forest.threshold, self.depth),
            )
        return link_stats.rows()


def _iter_intersection_sizes(
    shingle_sets: Ragged, left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of pairs with their intersection sizes, using bitsets with one bit per shared shingle."""
    codes = pa.array(shingle_sets.values).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    bit_positions = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
    words_per_set = is_shared.sum() // 64 + 1
    bitsets = np.zeros(len(shingle_sets) * words_per_set, np.uint64)
    np.add.at(
        bitsets,
        shingle_sets.owners()[shared_mask] * words_per_set + (bit_positions >> 6),
        np.uint64(1) << (bit_positions & 63).view(np.uint64),
    )
    bitsets = bitsets.reshape(-1, words_per_set)

    batch_size = _COMPARED_WORDS // words_per_set + 1
    for start in range(0, len(left), batch_size):
        left_batch = left[start : start + batch_size]
        right_batch = right[start : start + batch_size]
        intersections = bitsets.take(left_batch, axis=0) & bitsets.take(
            right_batch, axis=0
        )
        yield left_batch, right_batch, np.bitwise_count(intersections).sum(
            axis=1, dtype=np.int64
        )
