"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Stage outputs are materialized as Parquet in the shared
directory, so losing an executor only reruns tasks of the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import packing
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.line_dedup import drop_shared_lines
from tallyhouse.llm.quality import score_quality, train_quality_model
from tallyhouse.llm.queries import (
    END_OF_DOCUMENT_ID,
    WORD_TOKENIZER_FILE,
    read_table,
    resolve_tokenizer_path,
)
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity_model
from tallyhouse.workspace import materialize

_INPUTS = ("doc_id", "text", "lang")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score at or above their language's threshold. Other rows are unchanged."""
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return _restore_original_columns(
        docs,
        score_toxicity(_rename_passthrough_columns(docs), model).where(
            ~F.col("rejected")
        ),
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules (including null or empty text) or are rejected by the classifier."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return _restore_original_columns(
        docs, score_quality(_rename_passthrough_columns(docs), model).where("kept")
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents and recompute ``n_chars``. Rows are kept even if their text becomes empty."""
    return _restore_original_columns(
        docs, drop_shared_lines(_rename_passthrough_columns(docs))
    ).withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact and near duplicates. Empty texts form one group."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per text chunk, with its token ids and its position in a 4096-token sequence."""
    chunks_df = packing.tokenize_and_chunk(
        docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    return packing.pack(chunks_df, packing.get_stream_count(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, training on its ``labels``. Empty input yields empty output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _get_safe_column_names(docs: DataFrame) -> list[str]:
    return [
        name if name in _INPUTS else f"carried_{index}"
        for index, name in enumerate(docs.columns)
    ]


def _rename_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename passthrough columns so that operator output columns cannot overwrite them."""
    return docs.toDF(*_get_safe_column_names(docs))


def _restore_original_columns(docs: DataFrame, result_df: DataFrame) -> DataFrame:
    return result_df.select(*_get_safe_column_names(docs)).toDF(*docs.columns)
