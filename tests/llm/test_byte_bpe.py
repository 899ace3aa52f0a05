"""Test the tree-reduction BPE encoder against tiktoken applied to whole texts."""

import base64
import struct
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import byte_bpe
from tallyhouse.llm.queries import BYTE_RANKS_FILE, resolve_tokenizer_path
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    with_conflicting_columns,
)

FRAGMENTS = [*"aaeslrt' \n\t1=.-é漢😀י ՘\x1c", "'ll", "'re", "the", "ing", "  ", "00"]
fragment_runs = st.tuples(
    st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 7, 40])
)
edge_case_texts = st.lists(fragment_runs, max_size=25).map(
    lambda runs: "".join(fragment * n for fragment, n in runs)
)


def make_reference_encoder(name):
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "whole",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module", params=[BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def codecs(request):
    """Return a tree codec and the tiktoken encoder. Single-character leaves force nearly all merges into ``join``."""
    codec = byte_bpe.TreeCodec(
        Path(resolve_tokenizer_path(request.param)).read_bytes(), leaf_size=1
    )
    return codec, make_reference_encoder(request.param).encode_ordinary


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(edge_case_texts, edge_case_texts)
def test_join_matches_encoding_of_concatenated_text(codecs, left, right):
    codec, encode = codecs
    assert (
        codec.join(encode(left), encode(right))
        == encode(left + right)
        == codec.encode(left + right)
    )
    assert codec.decode(encode(left)) == left.encode()


def test_boundary_merge_can_cascade_through_entire_word(codecs):
    codec, encode = codecs
    assert codec.join(encode("a"), encode("a" * 4000)) == encode("a" * 4001)


def test_very_long_word_round_trips():
    codec = byte_bpe.TreeCodec(
        Path(resolve_tokenizer_path(BYTE_RANKS_FILE)).read_bytes()
    )
    text = "".join(TextGenerator().words(200_000))
    assert codec.decode(codec.encode(text)) == text.encode()
    assert codec.encode(text[:20_000]) == make_reference_encoder(
        BYTE_RANKS_FILE
    ).encode_ordinary(text[:20_000])


def test_edge_case_rows_match_tiktoken_and_round_trip(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, TextGenerator().text(50_000)]),
        (None, "twice"),
        (None, "twice"),
    ]
    path = resolve_tokenizer_path(BYTE_RANKS_FILE)
    encode = make_reference_encoder(BYTE_RANKS_FILE).encode_ordinary
    encodings = [encode(text or "") for _, text in rows]
    expected = [
        (
            doc_id,
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            (text or "").encode(),
            "extra",
        )
        for (doc_id, text), token_ids in zip(rows, encodings)
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, rows), "token_ids", "decoded"
    )
    for result in byte_bpe.encode(df, path, round_trip=True), byte_bpe.decode(
        byte_bpe.encode(df, path), path
    ):
        assert_rows(result.select("doc_id", "token_ids", "decoded", "`a.b`"), expected)


def test_replaces_invalid_utf8_bytes(spark):
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61ff")).cast("string").alias("text")
    )
    assert (
        byte_bpe.encode(
            invalid_df, resolve_tokenizer_path(BYTE_RANKS_FILE), round_trip=True
        )
        .first()
        .decoded
        == "a�".encode()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        byte_bpe.encode(
            make_documents_df(spark, []), resolve_tokenizer_path(BYTE_RANKS_FILE)
        ).collect()
        == []
    )
