"""Toxicity detection with a convolutional classifier and per-language thresholds."""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import add_computed_columns
from tallyhouse.llm.documents import sanitize_text
from tallyhouse.llm.samples import (
    SampleLimit,
    is_calibration_text,
    sample_labelled_texts,
    resolve_majority_labels,
)
from tallyhouse.llm.text_cnn import TextCnn, fit_text_cnn
from tallyhouse.operators.joins import lookup_join, skew_join
from tallyhouse.workspace import materialize

DEFAULT_SAMPLE_LIMIT = SampleLimit(texts=4_000, bytes=12 << 20)
DEFAULT_THRESHOLD = 0.5

_CANDIDATE_THRESHOLDS = [step / 20 for step in range(1, 20)]

# Regularize towards the default threshold: a shift of 0.1 must avoid more than one misclassification.
_ERRORS_PER_SHIFT = 10


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and a materialized table with the ``threshold`` for each ``lang``."""

    network: TextCnn
    thresholds: DataFrame


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, limit: SampleLimit = DEFAULT_SAMPLE_LIMIT
) -> ToxicityModel:
    """Train a classifier on ``labels.toxic`` and calibrate its thresholds.

    The training sample is capped at ``limit`` per class. One labelled text in five is held out, and the entire
    holdout set is used for calibration. Null labels and null ids are ignored, training texts are deduplicated, and
    conflicting labels are resolved by majority vote. With no labels, no text is classified as toxic.
    """
    labels = resolve_majority_labels(labels, "toxic")
    network = fit_text_cnn(*sample_labelled_texts(documents, labels, limit))
    scored = _with_scores(
        documents.where(is_calibration_text()).select("doc_id", "lang", "text"), network
    )
    thresholds = calibrate_language_thresholds(
        skew_join(scored.drop("text"), labels, ["doc_id"])
    )
    return ToxicityModel(network, materialize(thresholds, "toxicity-thresholds"))


def calibrate_language_thresholds(scored: DataFrame) -> DataFrame:
    """Return the lowest-cost ``threshold`` on ``score`` for each ``lang``. Ties resolve to the lowest threshold.

    The cost is the number of errors against ``label`` plus a penalty for deviating from the default threshold.
    """

    def threshold_cost(threshold: float) -> Column:
        errors = F.count_if((F.col("score") >= threshold) != (F.col("label") == 1))
        shift = abs(threshold - DEFAULT_THRESHOLD)
        return F.struct(
            (errors + _ERRORS_PER_SHIFT * shift).alias("cost"),
            F.lit(threshold).alias("threshold"),
        )

    return scored.groupBy("lang").agg(
        F.least(*map(threshold_cost, _CANDIDATE_THRESHOLDS))["threshold"].alias(
            "threshold"
        )
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text, the ``threshold`` for its ``lang``, and a ``rejected`` flag.

    The score depends only on the text. A text is rejected if its score is at or above the threshold, which defaults
    to 0.5 for a language without labels. A null ``lang`` is treated as its own language. A null or empty text is
    scored like a text of out-of-vocabulary words. Rows are scored independently, so null ids and duplicate rows are
    preserved. Existing columns with the same names as the new ones are overwritten; all others pass through.
    """
    join_key = f"language_{uuid.uuid4().hex}"
    thresholds = model.thresholds.select(
        F.xxhash64("lang").alias(join_key), "threshold"
    )
    scored = _with_scores(documents.drop("threshold"), model.network).withColumn(
        join_key, F.xxhash64("lang")
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    joined = lookup_join(scored, thresholds, [join_key], "left")
    return joined.withColumns(
        {"threshold": threshold, "rejected": F.col("score") >= threshold}
    ).drop(join_key)


def _with_scores(documents: DataFrame, network: TextCnn) -> DataFrame:
    network_bc = documents.sparkSession.sparkContext.broadcast(network)
    return add_computed_columns(
        documents,
        sanitize_text(),
        "score double",
        lambda texts: [network_bc.value.scores(texts)],
    )
