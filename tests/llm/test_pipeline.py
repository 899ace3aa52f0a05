"""Tests for the pipeline stages on a synthetic corpus with injected defects and on edge-case rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm.queries import read_table
from tallyhouse.workspace import materialize
from tests.builders import frame
from tests.comparison import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
FOOTER = "This footer is long enough to count as a shared line."

CLEAN = range(400)
WITH_FOOTER = range(10)
COPIES = range(400, 420)
JUNK = range(420, 520)
TOXIC = range(520, 600)


def make_documents_df(spark, rows):
    return frame(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "en", "web", text and len(text) or 0) for doc_id, text in rows],
    )


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write the test corpus. The footer also appears in a toxic document with a higher ID, which must not be its owner."""
    generator = TextGenerator()
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    texts = [
        generator.text(100) + f"\n{FOOTER}" * (doc_id in WITH_FOOTER)
        for doc_id in CLEAN
    ]
    texts += [texts[doc_id - 300] + " more" * (doc_id % 2) for doc_id in COPIES]
    texts += [generator.junk(60) for _ in JUNK] + [generator.toxic(60) for _ in TOXIC]
    texts[-1] += f"\n{FOOTER}"
    labels = [
        (doc_id, int(doc_id not in JUNK), int(doc_id in TOXIC))
        for doc_id in range(len(texts))
        if doc_id % 4
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    frame(spark, LABELS_SCHEMA, labels).write.parquet(f"{corpus_dir}/labels.parquet")
    return corpus_dir


def test_each_stage_removes_only_its_injected_defects(spark, corpus):
    documents_df = read_table(spark, corpus, "documents")
    expected_ids_per_stage = [
        [*CLEAN, *COPIES, *JUNK],
        [*CLEAN, *COPIES],
        [*CLEAN, *COPIES],
        CLEAN,
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_per_stage
    ):
        input_df = documents_df
        documents_df = materialize(stage(spark, documents_df, corpus), name)
        assert documents_df.dtypes == input_df.dtypes
        assert_rows(
            documents_df.select("doc_id", F.length("text") == F.col("n_chars")),
            [(doc_id, True) for doc_id in expected_ids],
        )
    assert_rows(
        documents_df.where(F.col("text").contains(FOOTER)).select("doc_id"),
        [(max(WITH_FOOTER),)],
    )


def test_end_to_end_run_packs_clean_documents(spark, corpus):
    packed_df = corpus_pipeline.run(spark, corpus)
    assert_rows(
        packed_df.select("doc_id", F.col("offset") + F.col("length") <= 4096),
        [(doc_id, True) for doc_id in CLEAN],
    )


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [
        ("toxicity", 12),
        ("quality", 2),
        ("line_dedup", 12),
        ("near_dedup", 8),
        ("packing", 12),
    ],
)
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, corpus, name, rows_left
):
    source_df = make_documents_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS, 1000),
            *[(None, TextGenerator().text(50_000))] * 2,
        ],
    )
    source_df = source_df.union(frame(spark, DOCUMENTS_SCHEMA, [(None,) * 5]))
    documents_df = with_conflicting_columns(
        source_df, "score", "rejected", "kept", "n_lines", "offset", "carried_3"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, documents_df, corpus)
    if name == "packing":
        assert result_df.where("piece = 0").count() == rows_left
    else:
        assert result_df.dtypes == documents_df.dtypes
        assert_rows(
            result_df.select("score", "kept", "n_lines", "carried_3"),
            [("extra",) * 4] * rows_left,
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    frame(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    frame(spark, LABELS_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
