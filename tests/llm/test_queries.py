"""Tests for the corpus queries on the sample tables."""

import zlib

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import crosscheck, queries
from tests.comparison import assert_matches_sql, assert_rows, collect_rows


@pytest.fixture
def corpus(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.embedding_near_duplicates, crosscheck.EMBEDDING_NEAR_DUPLICATES_SQL),
        (queries.shared_line_removal, crosscheck.SHARED_LINE_REMOVAL_SQL),
        (queries.near_duplicate_classes, crosscheck.NEAR_DUPLICATE_CLASSES_SQL),
        (queries.warc_round_trip, crosscheck.WARC_ROUND_TRIP_SQL),
    ],
    ids=["embeddings", "lines", "texts", "archives"],
)
def test_query_matches_reference_sql(spark, corpus, query, statement):
    assert_matches_sql(query(spark, corpus), statement, corpus)


def test_byte_bpe_round_trip_is_lossless(spark, corpus):
    result_df = queries.byte_bpe_round_trip(spark, corpus).select(
        "doc_id", "decoded_sha256"
    )
    assert_matches_sql(
        result_df,
        "SELECT doc_id, sha256(text) AS decoded_sha256 FROM documents",
        corpus,
    )


def test_toxicity_has_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, data_dir
):
    corpus_dir = f"{data_dir}/sf0.1"
    scored_df = queries.toxicity_scores(spark, corpus_dir).join(
        queries.read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        scored_df.where("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01


def test_held_out_labels_do_not_leak_into_toxicity_scores(spark, corpus, tmp_path):
    documents_df, labels_df = (
        queries.read_table(spark, corpus, name) for name in ("documents", "labels")
    )
    held_out_ids = [
        doc_id
        for (doc_id,) in collect_rows(labels_df.select("doc_id"))
        if zlib.crc32(b"%d" % doc_id) % 5 == 0
    ]
    flipped_label = F.when(
        F.col("doc_id").isin(held_out_ids), 1 - F.col("toxic")
    ).otherwise(F.col("toxic"))
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_rows(
        queries.toxicity_scores(spark, str(tmp_path)),
        collect_rows(queries.toxicity_scores(spark, corpus)),
    )
