"""Map-side pre-filtering, to avoid shuffling rows that a join or window does not need.

``Sieve`` is a blocked Bloom filter, built by an aggregation and applied by a broadcast join. It has no false
negatives but some false positives, so an exact step must follow. Its size is bounded: beyond some tens of
millions of keys the false positive rate keeps rising, which costs time but does not change the result.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import BROADCAST_ROWS

_WORDS = 4

# Short fingerprints reduce shuffle size. Collisions only cause false positives.
_FINGERPRINT_BITS = 40


class Sieve:
    """A Bloom filter over keys, including null. Probe columns must have the same types as those used to build it."""

    def __init__(self, fingerprints: DataFrame, blocks: int):
        self._blocks = blocks
        block, masks = self._place(F.col("fingerprint"))
        words = (F.bit_or(mask).alias(f"_sieve_{i}") for i, mask in enumerate(masks))
        self._words = fingerprints.groupBy(block.alias("_sieve_block")).agg(*words)

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], blocks: int = BROADCAST_ROWS
    ) -> "Sieve":
        """Build a filter from all keys in ``df``."""
        return cls(df.select(_fingerprint(keys).alias("fingerprint")), blocks)

    @classmethod
    def of_repeated(
        cls, df: DataFrame, keys: Sequence[str], blocks: int = BROADCAST_ROWS
    ) -> "Sieve":
        """Build a filter from the duplicate keys in ``df``."""
        return cls(
            df.groupBy(_fingerprint(keys).alias("fingerprint"))
            .count()
            .where(F.col("count") > 1),
            blocks,
        )

    def candidates(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key may be in the set. Rows with equal keys are either all kept or all dropped."""
        return self._sifted(df, keys, "semi")

    def others(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the complement of ``candidates``: the rows whose key is definitely not in the set."""
        return self._sifted(df, keys, "anti")

    def _sifted(self, df: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
        block, masks = self._place(_fingerprint(keys))
        bit_is_unset = (
            F.col(f"_sieve_{i}").bitwiseAND(mask).eqNullSafe(0)
            for i, mask in enumerate(masks)
        )
        return df.join(
            F.broadcast(self._words),
            [block == F.col("_sieve_block"), ~reduce(or_, bit_is_unset)],
            how,
        )

    def _place(self, fingerprint: Column) -> tuple[Column, list[Column]]:
        """Return a fingerprint's block index and a single-bit mask for each word in the block."""
        hashed = F.xxhash64(fingerprint)
        one = F.lit(1).cast("long")
        positions = (
            F.shiftright(hashed, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_WORDS)
        )
        return fingerprint % self._blocks, [
            F.call_function("shiftleft", one, position) for position in positions
        ]


def _fingerprint(keys: Sequence[str]) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*keys), 64 - _FINGERPRINT_BITS)
