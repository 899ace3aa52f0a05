"""Queries that run the corpus operators on a folder's ``documents``, ``labels``, ``embeddings`` and ``pages`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import byte_bpe, packing, warc
from tallyhouse.llm.embedding_dedup import find_embedding_components
from tallyhouse.llm.jaccard_join import find_jaccard_clusters
from tallyhouse.llm.line_dedup import drop_shared_lines
from tallyhouse.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from tallyhouse.llm.quality import score_quality, train_quality_model
from tallyhouse.llm.toxicity import (
    DEFAULT_THRESHOLD,
    score_toxicity,
    train_toxicity_model,
)
from tallyhouse.workspace import new_scratch_path

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count at cosine similarity >= 0.9, connected component and keep flag."""
    return find_embedding_components(read_table(spark, folder, "embeddings"))


def byte_bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    documents = read_table(spark, folder, "documents")
    return byte_bpe.encode(
        documents,
        resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir),
        round_trip=True,
    ).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, calibrated probability of being high quality and keep flag."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train_quality_model(documents, read_table(spark, folder, "labels"))
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return score_quality(documents, model).select(
        "doc_id", *metric_columns, "base_failed", "kept", "probability"
    )


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and dropped line counts and the SHA-256 digest of its deduplicated text."""
    deduplicated = drop_shared_lines(read_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, and classify it at both 0.5 and its language's threshold.

    Held-out labels are excluded from training.
    """
    documents = read_table(spark, folder, "documents")
    model = train_toxicity_model(
        documents, read_table(spark, folder, "labels").where(~_is_held_out())
    )
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int")
    return score_toxicity(documents, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "rejected",
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences, and return each chunk's placement and token id checksum."""
    documents = read_table(spark, folder, "documents")
    chunks = packing.tokenize_and_chunk(
        documents,
        resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    return packing.pack(chunks.drop("token_ids"), packing.get_stream_count(documents))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's link count at Jaccard similarity >= 0.8, cluster and keep flag."""
    return find_jaccard_clusters(read_table(spark, folder, "documents")).select(
        "doc_id", "class_id", "n_links", "kept"
    )


def pseudo_likelihood_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudo-likelihood under a masked language model trained on the full corpus."""
    documents = read_table(spark, folder, "documents")
    return score_pseudo_likelihood(documents, train_masked_model(documents))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive in shared scratch storage, then read back and audit each page's record."""
    archive_path = new_scratch_path(spark, "web-archive")
    warc.write_archive(read_table(spark, folder, "pages"), archive_path)
    return warc.audit_archive(spark, archive_path)


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
