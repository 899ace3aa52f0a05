"""Find all pairs of texts at edit distance 1 without an all-pairs comparison.

Two distinct texts are one edit apart exactly when they match a common single-wildcard pattern: ``ann?`` is both
``anna`` and ``anne`` with a character masked, and ``ann`` with a wildcard inserted. Joining on the hashes of
these patterns finds every true pair and, hash collisions aside, nothing else. The number of distinct texts
per pattern is bounded by the alphabet size, so no pattern becomes a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.concurrency import repartition_for_compute
from tallyhouse.operators.joins import skew_join

# Text outside the wildcard's block is hashed once per block, so a long text is not rescanned for each position.
_MIN_BLOCK = 64


def _wildcard_pattern_hashes(
    texts: DataFrame, blocking_keys: Sequence[str], blanked: int
) -> DataFrame:
    """Hash each pattern whose wildcard replaces one character (``blanked=1``) or is inserted (``blanked=0``)."""
    text, start, width, block, offset = map(
        F.col, ("text", "start", "width", "block", "at")
    )
    pattern_length = F.length(text) + 1 - blanked
    context_hash = F.xxhash64(
        *blocking_keys,
        pattern_length,
        start,
        F.left(text, start),
        F.substr(text, start + width + blanked),
    )
    return (
        repartition_for_compute(texts, "id")
        .withColumn(
            "width", F.greatest(F.sqrt(pattern_length).cast("int"), F.lit(_MIN_BLOCK))
        )
        .withColumn("start", F.explode(F.sequence(F.lit(0), pattern_length - 1, width)))
        .select(
            "id",
            context_hash.alias("outside"),
            F.substr(text, start + 1, width - 1 + blanked).alias("block"),
        )
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.length(block) - blanked)))
        .select(
            "id",
            F.xxhash64(
                "outside",
                offset,
                F.left(block, offset),
                F.substr(block, offset + 1 + blanked),
            ).alias("pattern"),
        )
    )


def find_one_edit_pairs(
    df: DataFrame, key: str, text_col: str, blocking_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the key pairs (``lesser``, ``greater``) of texts that differ by one insertion, deletion or substitution.

    Only rows with equal ``blocking_keys`` are paired. Within each such group, texts must be distinct and non-empty.
    """
    texts = df.select(
        F.col(key).alias("id"), F.col(text_col).alias("text"), *blocking_keys
    )
    substitution_patterns = _wildcard_pattern_hashes(texts, blocking_keys, blanked=1)
    all_patterns = substitution_patterns.unionByName(
        _wildcard_pattern_hashes(texts, blocking_keys, blanked=0)
    ).withColumnRenamed("id", "partner")
    candidates = (
        substitution_patterns.join(all_patterns.hint("shuffle_merge"), "pattern")
        .where(F.col("id") != F.col("partner"))
        .select(
            F.least("id", "partner").alias("lesser"),
            F.greatest("id", "partner").alias("greater"),
        )
        .distinct()
    )
    for side in ("lesser", "greater"):
        details = texts.select(
            F.col("id").alias(side),
            F.struct("text", *blocking_keys).alias(f"{side}_row"),
        )
        candidates = skew_join(candidates, details, [side])
    is_match = F.levenshtein("lesser_row.text", "greater_row.text", threshold=1) == 1
    for name in blocking_keys:
        is_match &= F.col(f"lesser_row.{name}") == F.col(f"greater_row.{name}")
    return candidates.where(is_match).select("lesser", "greater")
