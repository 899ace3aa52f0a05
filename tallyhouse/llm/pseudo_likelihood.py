"""Score documents by masked pseudo-likelihood (Salazar et al., "Masked Language Model Scoring", 2020).

Tokens are lowercased words without punctuation. A window network predicts each from its left and right context. The
most frequent words each have an output class. The rest share one out-of-vocabulary (OOV) class, whose probability is
split by corpus frequency. Word counts stay in a table and are joined, so none are pruned however large the corpus is.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    Columns,
    add_computed_columns,
    map_batches,
    iter_slices,
)
from tallyhouse.llm.documents import sanitize_text
from tallyhouse.llm.ragged import Ragged
from tallyhouse.llm.samples import SampleLimit, sample_texts
from tallyhouse.llm.window_network import WindowNetwork
from tallyhouse.llm.words import split_normalized_words
from tallyhouse.operators.joins import skew_join
from tallyhouse.workspace import materialize, temporary_folder

VOCABULARY_SIZE = 1 << 16
MASK_FRACTION = 0.15
WARM_UP_SAMPLE_LIMIT = SampleLimit(texts=2_000, bytes=4 << 20)

_OOV_INDEX = 0
_SLICES_PER_COUNT = 64
_BLOCK_WEIGHTS = 4096


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A trained masked language model and its corpus word counts.

    ``vocabulary`` holds the word hashes of output classes 1 and up. ``counts`` is the materialized ``count`` of every
    ``word`` hash. Within the OOV class (0), a word has the add-one smoothed probability ``(count + 1) / rare_total``,
    which reserves probability mass for unseen words.
    """

    vocabulary: np.ndarray
    network: WindowNetwork
    counts: DataFrame
    rare_total: int


def train_masked_model(
    documents: DataFrame,
    vocabulary_size: int = VOCABULARY_SIZE,
    epochs: int = 1,
    mask_fraction: float = MASK_FRACTION,
    warm_up: SampleLimit = WARM_UP_SAMPLE_LIMIT,
) -> MaskedLanguageModel:
    """Count words and train on the full corpus, masking ``mask_fraction`` of the words.

    In each epoch, every task trains a network replica on its partition and the weights are averaged. Averaging only
    works from a shared initialization whose hidden units have already specialized, hence the warm-up on a bounded
    sample. Null and empty texts are ignored, duplicate rows count each time, and frequency ties are broken by hash.
    """
    texts = documents.select(sanitize_text().alias("text"))
    word_counts = materialize(_count_words(texts), "word-counts")
    num_distinct_words, num_tokens = word_counts.agg(
        F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
    ).first()
    # At most 64 * vocabulary_size words can pass this filter, which bounds the size of the sort.
    top_words = word_counts.where(F.col("count") >= num_tokens / (64 * vocabulary_size))
    top_words = (
        top_words.orderBy(F.col("count").desc(), "word")
        .limit(vocabulary_size)
        .toArrow()
    )
    vocabulary = top_words["word"].to_numpy()
    frequencies = top_words["count"].to_numpy()

    num_oov_tokens = num_tokens - int(frequencies.sum())
    network = WindowNetwork.untrained(
        np.append(num_oov_tokens + 1, frequencies if len(frequencies) else 1)
    )
    vocab_index = pd.Index(vocabulary)
    text_slices = iter_slices(sample_texts(documents, warm_up))
    network.learn(
        (
            _to_vocabulary_ids(_hash_words(text_slice), vocab_index)
            for text_slice in text_slices
        ),
        1.0,
        np.random.default_rng(0),
    )
    for epoch in range(epochs):
        network = _train_epoch(texts, vocabulary, network, mask_fraction, epoch)
    return MaskedLanguageModel(
        vocabulary,
        network,
        word_counts,
        num_oov_tokens + num_distinct_words - len(vocabulary) + 1,
    )


def score_pseudo_likelihood(
    documents: DataFrame, model: MaskedLanguageModel
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``pseudo_perplexity`` for each input row.

    The log-likelihood is the sum of each token's natural log probability given its context. Text that is null or has
    no words gets a log-likelihood of 0 and a null perplexity. Rows are scored independently, so null ids and
    duplicate rows are preserved. Other columns are ignored.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(
        (pd.Index(model.vocabulary), model.network)
    )

    def score_batch(texts: pa.Array) -> Columns:
        vocab_index, network = broadcast_model.value
        word_hashes = _hash_words(texts)
        token_ids = _to_vocabulary_ids(word_hashes, vocab_index)
        oov_words = word_hashes.where(token_ids.values == _OOV_INDEX)
        return [
            word_hashes.lengths,
            word_hashes.sums(network.log_probabilities(token_ids)),
            oov_words.to_arrow(),
        ]

    schema = "n_tokens long, of_outputs double, rare_words array<long>"
    scored = add_computed_columns(
        documents.select("doc_id", "text"), sanitize_text(), schema, score_batch
    ).drop("text")
    with temporary_folder(spark, "scores") as work_dir:
        scored = materialize(
            scored.withColumn("row", F.monotonically_increasing_id()),
            "outputs",
            work_dir,
        )
        oov_stats = skew_join(
            scored.select("row", F.explode("rare_words").alias("word")),
            model.counts,
            ["word"],
            "left",
        )
        oov_probability = (F.coalesce("count", F.lit(0)) + 1) / model.rare_total
        oov_stats = oov_stats.groupBy("row").agg(
            F.sum(F.log(oov_probability)).alias("of_rare_words")
        )
        log_likelihood = F.col("of_outputs") + F.coalesce("of_rare_words", F.lit(0.0))
        perplexity = F.exp(F.try_divide(-log_likelihood, "n_tokens"))
        scores = scored.join(oov_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            log_likelihood.alias("log_likelihood"),
            perplexity.alias("pseudo_perplexity"),
        )
        return materialize(scores, "pseudo-likelihood")


def _hash_words(texts: pa.Array) -> Ragged:
    word_hashes = split_normalized_words(texts).hashes()
    return word_hashes.with_values(word_hashes.values.view(np.int64))


def _to_vocabulary_ids(word_hashes: Ragged, vocab_index: pd.Index) -> Ragged:
    return word_hashes.with_values(vocab_index.get_indexer(word_hashes.values) + 1)


def _iter_hashed_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Ragged]:
    return (
        _hash_words(text_slice)
        for batch in batches
        for text_slice in iter_slices(batch["text"])
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        hashed_slices = _iter_hashed_slices(batches)
        while hash_arrays := [
            word_hashes.values
            for word_hashes in islice(hashed_slices, _SLICES_PER_COUNT)
        ]:
            yield pa.chunked_array(hash_arrays).value_counts().flatten()

    return (
        map_batches(texts, "word long, count long", count_partition)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _train_epoch(
    texts: DataFrame,
    vocabulary: np.ndarray,
    network: WindowNetwork,
    mask_fraction: float,
    epoch: int,
) -> WindowNetwork:
    """Train one replica per partition and average them, weighted by the number of words each trained on.

    The weights are split into blocks that are aggregated in parallel.
    """
    broadcast_model = texts.sparkSession.sparkContext.broadcast(
        (pd.Index(vocabulary), network)
    )

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        vocab_index, initial_network = broadcast_model.value
        replica = initial_network.with_weights(initial_network.weights)
        rng = np.random.default_rng([epoch, TaskContext.get().partitionId()])
        if num_words := replica.learn(
            (
                _to_vocabulary_ids(word_hashes, vocab_index)
                for word_hashes in _iter_hashed_slices(batches)
            ),
            mask_fraction,
            rng,
        ):
            blocks = np.split(
                replica.weights,
                range(_BLOCK_WEIGHTS, len(replica.weights), _BLOCK_WEIGHTS),
            )
            yield [
                np.arange(len(blocks)),
                np.full(len(blocks), num_words),
                [block.tobytes() for block in blocks],
            ]

    def average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for block_id, block_rows in groupby(rows, key=lambda row: row[0].as_py()):
            weighted_sum, total_words = 0.0, 0
            for _, num_words, weights in block_rows:
                weighted_sum += np.frombuffer(
                    weights.as_buffer(), np.float32
                ) * np.float64(num_words.as_py())
                total_words += num_words.as_py()
            yield [
                [block_id],
                [(weighted_sum / total_words).astype(np.float32).tobytes()],
            ]

    replica_blocks = map_batches(
        texts, "block long, words long, weights binary", train_replica
    ).repartition("block")
    averaged_blocks = map_batches(
        replica_blocks.sortWithinPartitions("block"),
        "block long, weights binary",
        average_weights,
    )
    weights = b"".join(
        averaged_blocks.toArrow().sort_by("block")["weights"].to_pylist()
    )
    broadcast_model.unpersist()
    return (
        network.with_weights(np.frombuffer(weights, np.float32)) if weights else network
    )
