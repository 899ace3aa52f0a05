"""Tests for the toxicity classifier on unseen texts and for threshold calibration. The toxic words are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.text_cnn import fit_text_cnn
from tallyhouse.llm.toxicity import (
    ToxicityModel,
    calibrate_language_thresholds,
    score_toxicity,
    train_toxicity_model,
)
from tests.builders import frame
from tests.comparison import assert_rows
from tests.llm.corpus import (
    TOXIC_WORDS,
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    to_string_array,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def make_english_documents_df(spark, rows):
    return make_documents_df(spark, rows).withColumn("lang", F.lit("en"))


def generate_labelled_texts(seed, count):
    generator = TextGenerator(seed)
    labels = [int(i % 8 == 0) for i in range(count)]
    return [
        (generator.toxic if is_toxic else generator.text)(
            generator.chance.randint(5, 150)
        )
        for is_toxic in labels
    ], labels


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = generate_labelled_texts(0, 800)
    labels = frame(
        spark, LABELS_SCHEMA, [*enumerate(labels), (None, 1), (1, None), (0, 1)]
    )
    return train_toxicity_model(
        make_english_documents_df(
            spark, [*enumerate(texts), (None, None), (0, texts[0])]
        ),
        labels,
    )


def test_classifies_unseen_texts_correctly(spark, model, as_if_large):
    texts, labels = generate_labelled_texts(1, 400)
    scored_df = score_toxicity(
        make_english_documents_df(spark, enumerate(texts)), model
    )
    assert_rows(scored_df.select("doc_id", "rejected"), enumerate(map(bool, labels)))


def test_scores_edge_case_rows_and_detects_toxic_word_at_end_of_long_text(spark, model):
    long_text = TextGenerator(2).text(200_000)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        *[(None, f"{long_text} {TOXIC_WORDS[0].upper()}!")] * 2,
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(
            make_english_documents_df(spark, rows), "score", "threshold", "rejected"
        ),
        model,
    )
    result_df = scored_df.select(
        "doc_id", F.col("score").between(0, 1), "rejected", "label"
    )
    assert_rows(
        result_df, [(doc_id, True, doc_id is None, "extra") for doc_id, _ in rows]
    )


def test_batch_scores_match_individual_scores(model):
    texts = [
        "",
        TOXIC_WORDS[0],
        "",
        TextGenerator().text(3),
        f"{TextGenerator().text(5)} {TOXIC_WORDS[1]}",
        TextGenerator().text(1),
    ]
    individual_scores = [
        model.network.scores(to_string_array([text]))[0] for text in texts
    ]
    assert np.allclose(
        model.network.scores(to_string_array(texts)), individual_scores, atol=1e-5
    )


def test_wider_filters_learn_toxic_phrase_of_individually_benign_words():
    generator = TextGenerator()
    labels = np.arange(3000) % 2
    texts = [
        generator.with_inserted(12, *(["flurb off"] if is_toxic else ["off flurb"]))
        for is_toxic in labels
    ]
    network = fit_text_cnn(to_string_array(texts[400:]), labels[400:])
    assert (
        np.mean((network.scores(to_string_array(texts[:400])) >= 0.5) == labels[:400])
        > 0.95
    )


def test_calibrates_threshold_per_language(spark, model):
    scores_by_lang = {
        "low": (0.12, 0.22),
        "high": (0.72, 0.9),
        "plain": (0.1, 0.9),
        None: (0.01, 0.06),
    }
    rows = [
        (lang, scores[label], label)
        for lang, scores in scores_by_lang.items()
        for label in (0, 1)
    ] * 20 + [("few", 0.8, 0)]
    thresholds = calibrate_language_thresholds(
        frame(spark, "lang string, score double, label int", rows)
    )
    expected = [
        ("low", 0.2),
        ("high", 0.75),
        ("plain", 0.5),
        (None, 0.05),
        ("few", 0.5),
        ("unlabelled", 0.5),
    ]
    texts_df = frame(
        spark, "lang string, text string", [(lang, "same text") for lang, _ in expected]
    )
    scored_df = score_toxicity(texts_df, ToxicityModel(model.network, thresholds))
    assert_rows(scored_df.select("lang", "threshold"), expected)
    assert scored_df.select("score").distinct().count() == 1


def test_untrained_model_rejects_nothing_and_handles_empty_input(spark):
    untrained_model = train_toxicity_model(
        make_english_documents_df(spark, []), frame(spark, LABELS_SCHEMA, [])
    )
    assert (
        not score_toxicity(
            make_english_documents_df(spark, [(1, TOXIC_WORDS[0])]), untrained_model
        )
        .first()
        .rejected
    )
    assert (
        score_toxicity(make_english_documents_df(spark, []), untrained_model).collect()
        == []
    )
