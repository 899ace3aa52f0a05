"""Tests for the base quality metrics against a pure Python reference, and for the classifier on unseen texts."""

import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.quality import score_quality, train_quality_model
from tallyhouse.llm.samples import (
    SampleLimit,
    sample_labelled_texts,
    resolve_majority_labels,
)
from tests.builders import frame
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def train(spark, texts, labels):
    return train_quality_model(
        make_documents_df(spark, enumerate(texts)),
        frame(spark, LABELS_SCHEMA, enumerate(labels)),
    )


@pytest.fixture(scope="module")
def untrained(spark):
    return train(spark, [], [])


def test_metrics_match_reference_on_edge_case_rows(spark, untrained):
    generator = TextGenerator()
    numbers = [str(number) for number in range(100)]
    passage = generator.text(9)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(numbers[:count]) for count in (19, 20)),
        *(" ".join(numbers[:count] + numbers[:15]) for count in (84, 85)),
        *(f"{passage} {generator.text(30)}" for _ in range(2)),
        "x " * 8,
        "x " * 9,
        "a <b> #1\n \na <b> #1\n \n a <b> #1\na <b> #1\r\n$%&|*\n$%&|*",
        f"{passage}\n{generator.text(100_000)}\n{passage}",
        "y" * 1_000_000,
    ]
    rows = [*enumerate(texts), (None, passage), (None, passage)]
    scored_df = score_quality(
        with_conflicting_columns(make_documents_df(spark, rows), "kept", "n_words"),
        untrained,
    )
    expected = [
        (
            doc_id,
            *(metrics := compute_expected_metrics(text or "")),
            not metrics[-1],
            0.5,
            "extra",
        )
        for doc_id, text in rows
    ]
    assert_rows(
        scored_df.select("doc_id", *METRIC_COLUMNS, "kept", "probability", "size"),
        expected,
    )


def test_rejects_junk_and_keeps_prose_on_unseen_texts(spark):
    generator = TextGenerator()
    labels = [int(i % 5 > 0) for i in range(800)]
    texts = [
        (generator.text if is_high_quality else generator.junk)(
            generator.chance.randint(20, 200)
        )
        for is_high_quality in labels
    ]
    scored_df = score_quality(
        make_documents_df(spark, enumerate(texts[500:])),
        train(spark, texts[:500], labels[:500]),
    )
    assert_rows(scored_df.select("doc_id", "kept"), enumerate(map(bool, labels[500:])))


def test_probabilities_are_calibrated_on_noisy_labels(spark):
    generator = TextGenerator()
    positive_rates = [0.8, 0.3] * 1500
    texts = [
        (generator.text if rate > 0.5 else generator.junk)(40)
        for rate in positive_rates
    ]
    model = train(
        spark,
        texts[200:],
        [int(generator.chance.random() < rate) for rate in positive_rates[200:]],
    )
    scored_table = (
        score_quality(make_documents_df(spark, enumerate(texts[:200])), model)
        .toArrow()
        .sort_by("doc_id")
    )
    assert np.allclose(
        scored_table["probability"].to_numpy().reshape(-1, 2).mean(axis=0),
        positive_rates[:2],
        atol=0.07,
    )


def test_sample_respects_limits_and_deduplicates_texts(spark):
    generator = TextGenerator()
    texts = [generator.text(10) for _ in range(100)] * 3 + ["z" * 5000, None]
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(len(texts))),
        (None, 1),
        (0, None),
        (1, 0),
    ]
    labels_df = resolve_majority_labels(frame(spark, LABELS_SCHEMA, labels), "quality")
    for limit, max_count in (SampleLimit(texts=7, bytes=4000), 14), (
        SampleLimit(texts=1000, bytes=1000),
        None,
    ):
        sample, sampled_labels = sample_labelled_texts(
            make_documents_df(spark, enumerate(texts)), labels_df, limit
        )
        sampled_texts = sample.to_pylist()
        assert (
            len(set(sampled_texts)) == len(sampled_texts) <= (max_count or 30)
            and len("".join(sampled_texts).encode()) <= 2 * limit.bytes
        )
        assert sampled_labels.tolist() == [
            texts.index(text or None) % 2 for text in sampled_texts
        ] and set(sampled_labels) == {0, 1}


def test_empty_input_returns_no_rows(spark, untrained):
    assert score_quality(make_documents_df(spark, []), untrained).collect() == []
