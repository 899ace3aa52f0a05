"""Tests for the masked language model: normalized probabilities, bidirectional context and scoring of unseen texts."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tallyhouse.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from tallyhouse.llm.ragged import Ragged
from tallyhouse.llm.samples import SampleLimit
from tallyhouse.llm.window_network import WindowNetwork
from tallyhouse.llm.words import split_normalized_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    to_string_array,
    with_conflicting_columns,
)

VOCAB_SIZE = 30


def generate_markov_texts(seed, count):
    """Yield word lists from a Markov chain in which each word has two possible successors."""
    rng = random.Random(seed)
    for _ in range(count):
        steps = np.cumsum([rng.randrange(VOCAB_SIZE), *rng.choices([1, 7], k=200)])
        yield [f"w{step % VOCAB_SIZE}" for step in steps]


def mean_perplexity(spark, model, texts):
    scored_df = score_pseudo_likelihood(
        make_documents_df(spark, enumerate(map(" ".join, texts))), model
    )
    return np.mean([row.pseudo_perplexity for row in scored_df.collect()])


def test_probabilities_sum_to_one_and_use_bidirectional_context_window():
    network = WindowNetwork.untrained(np.arange(1, VOCAB_SIZE + 1) ** 2)
    network = network.with_weights(
        np.random.default_rng(0).normal(0, 0.3, len(network.weights))
    )

    def predict_masked(left_context, right_context):
        texts = Ragged(
            np.ravel(
                [[*left_context, word, *right_context] for word in range(VOCAB_SIZE)]
            ),
            np.full(VOCAB_SIZE, 7),
        )
        return np.exp(network.log_probabilities(texts)[3::7])

    probabilities = predict_masked([1, 2, 3], [4, 5, 6])
    assert probabilities.sum() == pytest.approx(1, abs=1e-5)
    assert np.allclose(probabilities, predict_masked([9, 2, 3], [4, 5, 9]))
    assert not np.allclose(probabilities, predict_masked([1, 9, 3], [4, 5, 6]))
    assert not np.allclose(probabilities, predict_masked([1, 2, 3], [4, 9, 6]))


def test_distributed_training_learns_word_order(spark):
    corpus_df = make_documents_df(
        spark, enumerate(map(" ".join, generate_markov_texts(0, 2000)))
    )
    warm_up_model, trained_model = (
        train_masked_model(corpus_df, epochs=n, warm_up=SampleLimit(20, 1 << 20))
        for n in (0, 3)
    )
    unseen_texts = list(generate_markov_texts(1, 20))
    shuffled_texts = [
        random.Random(2).sample(words, len(words)) for words in unseen_texts
    ]
    assert mean_perplexity(spark, trained_model, unseen_texts) < min(
        VOCAB_SIZE / 5, mean_perplexity(spark, warm_up_model, unseen_texts) / 2
    )
    assert mean_perplexity(spark, trained_model, shuffled_texts) > VOCAB_SIZE


def test_edge_case_scores_sum_over_all_words_including_rare_and_unseen(
    spark, as_if_large
):
    def hash_words(text):
        return (
            split_normalized_words(to_string_array([text or ""]))
            .hashes()
            .values.view(np.int64)
        )

    generator = TextGenerator()
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generator.text(100_000), generator.text(9)]),
        (None, "twice over"),
        (None, "twice over"),
    ]
    model = train_masked_model(
        with_conflicting_columns(make_documents_df(spark, rows), "word"),
        vocabulary_size=50,
    )
    word_counts = Counter(word for _, text in rows for word in hash_words(text))
    vocab_index = pd.Index(model.vocabulary)
    assert model.rare_total == 1 + sum(
        count + 1 for word, count in word_counts.items() if word not in vocab_index
    )

    rows.append((99, "never seen before"))
    scored_rows = score_pseudo_likelihood(
        with_conflicting_columns(make_documents_df(spark, rows), "n_tokens"), model
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored_rows:
        words = hash_words(dict(rows)[row.doc_id])
        log_likelihood = model.network.log_probabilities(
            Ragged(vocab_index.get_indexer(words) + 1, np.array([len(words)]))
        ).sum()
        log_likelihood += sum(
            math.log((word_counts[word] + 1) / model.rare_total)
            for word in words
            if word not in vocab_index
        )
        assert (row.n_tokens, row.log_likelihood) == (
            len(words),
            pytest.approx(log_likelihood, rel=1e-5),
        )
        assert row.pseudo_perplexity == (
            pytest.approx(math.exp(-log_likelihood / len(words)), rel=1e-4)
            if len(words)
            else None
        )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        score_pseudo_likelihood(empty_df, train_masked_model(empty_df)).collect() == []
    )
