"""Text sampling for model training and calibration."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import sanitize_text
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.top import first_n_per_group
from tallyhouse.workspace import materialize, temporary_folder

_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class SampleLimit:
    """The maximum number of texts and total bytes to collect to the driver. Texts are never truncated."""

    texts: int
    bytes: int


def is_calibration_text() -> Column:
    """Hold out one text in five. Splitting by text hash keeps duplicates of training texts out of calibration."""
    return F.pmod(_text_hash(), F.lit(_CALIBRATION_FOLDS)) == 0


def resolve_majority_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one ``label`` per ``doc_id`` by majority vote. Nulls are ignored and ties resolve to 1."""
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col(label_column).isNotNull()
    )
    return valid_labels.groupBy("doc_id").agg(_majority_label(label_column))


def sample_texts(documents: DataFrame, limit: SampleLimit) -> pa.Array:
    """Sample distinct texts up to ``limit``, ordered deterministically by text hash."""
    candidates = documents.select(*_hash_and_size()).distinct()
    return _collect_sampled_texts(documents, _take_within_limit(candidates, limit))[
        "text"
    ].combine_chunks()


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, limit: SampleLimit
) -> tuple[pa.Array, np.ndarray]:
    """Sample distinct texts and their labels, excluding calibration texts.

    ``labels`` is the output of ``resolve_majority_labels``. ``limit`` applies to each of the two classes separately.
    """
    train_hashes = documents.where(~is_calibration_text()).select(
        "doc_id", *_hash_and_size()
    )
    candidates = (
        skew_join(train_hashes, labels, ["doc_id"])
        .groupBy("text_hash", "size")
        .agg(_majority_label("label"))
    )
    with temporary_folder(documents.sparkSession, "sample") as temp_dir:
        candidates = materialize(candidates, "candidates", temp_dir)
        class_samples = [
            _take_within_limit(candidates.where(F.col("label") == label), limit)
            for label in (0, 1)
        ]
    sample = _collect_sampled_texts(documents, reduce(DataFrame.union, class_samples))
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def iter_minibatches(
    texts: pa.Array, batch_size: int, epochs: int, max_bytes: int = 1 << 20
) -> Iterator[np.ndarray]:
    """Yield the row indices of each minibatch, reshuffling every epoch. Batches of long texts are split further."""
    rng = np.random.default_rng(0)
    byte_sizes = pc.binary_length(texts).to_numpy()
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), batch_size):
            indices = order[start : start + batch_size]
            yield from np.array_split(
                indices, min(len(indices), 1 + byte_sizes[indices].sum() // max_bytes)
            )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _hash_and_size() -> list[Column]:
    return [
        _text_hash().alias("text_hash"),
        F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"),
    ]


def _majority_label(label_column: str) -> Column:
    return (F.avg(F.col(label_column).cast("double")) >= 0.5).cast("int").alias("label")


def _take_within_limit(candidates: DataFrame, limit: SampleLimit) -> DataFrame:
    head = candidates.orderBy("text_hash").limit(limit.texts).toArrow()
    mask, remaining_bytes = [], limit.bytes
    for size in head["size"].to_pylist():
        mask.append(size <= remaining_bytes)
        remaining_bytes -= size * mask[-1]
    return candidates.sparkSession.createDataFrame(
        head.filter(pa.array(mask, pa.bool_())), candidates.schema
    )


def _collect_sampled_texts(documents: DataFrame, sampled_hashes: DataFrame) -> pa.Table:
    texts = documents.select(_text_hash().alias("text_hash"), "text").join(
        F.broadcast(sampled_hashes), "text_hash"
    )
    return (
        first_n_per_group(texts, ["text_hash"], ["size"])
        .withColumn("text", sanitize_text())
        .toArrow()
        .sort_by("text_hash")
    )
