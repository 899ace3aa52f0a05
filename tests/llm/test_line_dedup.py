"""Tests for line-level deduplication against a pure Python reference implementation."""

import random
from collections import defaultdict

import pytest

from tallyhouse.llm import line_dedup
from tallyhouse.llm.line_dedup import drop_shared_lines, keep_bitmaps
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    with_conflicting_columns,
)

FOOTER = "This footer is long enough to count as a shared line."


def reference_line_dedup(rows):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    owner_by_line = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def assert_matches_reference(spark, rows):
    result_df = drop_shared_lines(
        with_conflicting_columns(make_documents_df(spark, rows), "n_lines", "kept")
    )
    expected = [(*row, "extra", "extra") for row in reference_line_dedup(rows)]
    assert_rows(
        result_df.select("doc_id", "text", "n_lines", "n_dropped", "key", "kept"),
        expected,
    )


@pytest.mark.parametrize(
    "probed_share", [0.0, 0.3, 1.0], ids=["no hot lines", "some hot", "many hot"]
)
def test_matches_reference_regardless_of_hot_line_detection(
    spark, as_if_large, monkeypatch, probed_share
):
    monkeypatch.setattr(line_dedup, "_PROBED_SHARE", probed_share)
    rng, generator = random.Random(3), TextGenerator()
    variants = [
        FOOTER,
        FOOTER.upper(),
        f" \t{FOOTER}\x0b\r",
        f" {FOOTER}",
        f"\x00{FOOTER}",
        "",
        "short",
    ]
    unicode_lines = [char * count for char in "éÉİıiKK😀" for count in (39, 40)]
    line_pool = [
        *variants * 5,
        *unicode_lines,
        *(generator.text(8) for _ in range(150)),
    ]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(9))) for _ in range(250)]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS], -20))
    assert_matches_reference(
        spark, [*rows, *rows[:30], (3, texts[99]), (None, texts[5]), (None, FOOTER)]
    )


def test_counts_distinct_documents_not_rows_or_occurrences(spark):
    four_doc_line = "In four documents, " + FOOTER
    five_doc_line = "In five, one of them without an id, " + FOOTER
    assert_matches_reference(
        spark,
        [
            *[
                (
                    doc_id,
                    f"{four_doc_line}\n{five_doc_line}\n{four_doc_line}\n{five_doc_line}",
                )
                for doc_id in range(4)
            ]
            * 2,
            (None, five_doc_line),
        ],
    )


def test_heavily_duplicated_row_counts_as_one_document(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_PROBED_SHARE", 1.0)
    assert_matches_reference(spark, [*[(None, FOOTER), (1, FOOTER)] * 50, (2, FOOTER)])


def test_long_text_stores_bitmap_words_only_for_dropped_lines(spark):
    lines = [f"line {i}" for i in range(100_000)]
    for position in 0, 63, 64, 99_999:
        lines[position] = FOOTER
    rows = [(0, "\n".join(lines)), *((doc_id, FOOTER) for doc_id in range(1, 5))]
    assert_matches_reference(spark, rows)
    bitmaps = {
        row.doc_id: row.keep
        for row in keep_bitmaps(make_documents_df(spark, rows)).collect()
    }
    assert bitmaps == {
        0: {0: 2**63 - 2, 1: ~1, 1562: ~(1 << 31)},
        1: {0: ~1},
        2: {0: ~1},
        3: {0: ~1},
    }


def test_empty_input_returns_no_rows(spark):
    assert_matches_reference(spark, [])
