"""Parameter selection and hashing for a MinHash LSH forest (Bawa, Condie and Ganesan, "LSH Forest", 2005).

Each set has one path of labels per tree, and each label comes from a separate MinHash. A path is packed into one
integer, root label first, so sorting paths gives depth-first trie order and a right shift extracts a prefix.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tallyhouse.llm.ragged import Ragged
from tallyhouse.llm.words import mix64

_PATH_BITS = 63
_MAX_LEVELS = 12


@dataclass(frozen=True)
class LshForest:
    """An LSH forest that finds all of a set's neighbours at similarity >= ``threshold`` with probability ``recall``."""

    threshold: float
    recall: float
    trees: int

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1.")
        if self.miss_chance(self.threshold, 1) > 1 - self.recall:
            raise ValueError(
                f"{self.trees} trees are too few for this recall at so low a threshold."
            )

    @cached_property
    def height(self) -> int:
        """The number of levels per tree. Deeper levels would miss the target recall even for a set with one link."""
        return self.depth_for(1.0)

    def miss_chance(
        self, similarity: np.ndarray | float, depth: int
    ) -> np.ndarray | float:
        """Return the probability that two sets do not share a prefix of ``depth`` labels in any tree."""
        return (1 - similarity**depth) ** self.trees

    def affordable_links(self, depth: int) -> float:
        """Return the maximum number of links at the threshold for which a search to ``depth`` meets the recall."""
        return (1 - self.recall) / max(
            self.miss_chance(self.threshold, depth), np.finfo(float).tiny
        )

    def depth_for(self, num_links: float) -> int:
        """Return the maximum prefix length that meets the recall for a set with ``num_links`` links at the threshold."""
        return next(
            (
                depth
                for depth in range(_MAX_LEVELS, 1, -1)
                if num_links <= self.affordable_links(depth)
            ),
            1,
        )

    def shift(self, depth: int) -> int:
        """Return the right shift, in bits, that truncates a path to its first ``depth`` labels."""
        return (self.height - depth) * (_PATH_BITS // self.height)

    def paths(self, shingle_sets: Ragged) -> np.ndarray:
        """Return a row of paths, one per tree, for each set of hashed shingles. Paths of empty sets are placeholders."""
        is_nonempty = shingle_sets.lengths > 0
        shingles = (shingle_sets.values >> 32).astype(np.uint32)
        starts = shingle_sets.starts[is_nonempty]
        multipliers = (
            mix64(np.arange(1, self.trees * self.height + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        minhashes = np.array(
            [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in multipliers
            ]
        )

        labels = mix64(minhashes.T.astype(np.uint64)) >> (
            64 - _PATH_BITS // self.height
        )
        shifts = np.array(
            [self.shift(level + 1) for level in range(self.height)], np.uint64
        )
        paths = np.zeros((len(shingle_sets), self.trees), np.int64)
        paths[is_nonempty] = (
            labels.reshape(-1, self.trees, self.height) << shifts
        ).sum(axis=2)
        return paths
