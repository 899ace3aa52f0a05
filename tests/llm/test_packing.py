"""Tests for sequence packing against a reference best-fit bin packer and whole-text tokenization."""

import math
import random
import struct
import zlib
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.packing import (
    OpenBins,
    assemble_sequences,
    pack,
    get_stream_count,
    tokenize_and_chunk,
)
from tallyhouse.llm.queries import WORD_TOKENIZER_FILE, resolve_tokenizer_path
from tallyhouse.llm.word_tokenizer import WordTokenizer
from tests.builders import frame
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    to_string_array,
    with_conflicting_columns,
)

many_examples = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
FRAGMENTS = [
    *"aZéÉßÿİΣ漢1 \n\x1c ́.,'!(<|×",
    "'s",
    "'LL",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def pack_token_ids(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


@many_examples
@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_uses_best_fit_and_evicts_fullest_bin_first(lengths, max_open_bins):
    bins = OpenBins(20, max_open_bins)
    free_space_by_bin = {}
    next_bin_id = 0
    for length in lengths:
        candidates = [
            bin_id
            for bin_id in reversed(free_space_by_bin)
            if free_space_by_bin[bin_id] >= length
        ]
        if not candidates:
            if len(free_space_by_bin) == max_open_bins:
                del free_space_by_bin[
                    min(reversed(free_space_by_bin), key=free_space_by_bin.get)
                ]
            candidates, free_space_by_bin[next_bin_id], next_bin_id = (
                [next_bin_id],
                20,
                next_bin_id + 1,
            )
        best_bin_id = min(candidates, key=free_space_by_bin.get)
        free_space = free_space_by_bin.pop(best_bin_id)
        assert bins.place(length) == (best_bin_id, 20 - free_space)
        if free_space > length:
            free_space_by_bin[best_bin_id] = free_space - length


@pytest.mark.parametrize("length", [0, 21])
def test_invalid_item_length_raises(length):
    with pytest.raises(ValueError, match="does not fit"):
        OpenBins(20, 2).place(length)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def tokenizers(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    word_tokenizer = WordTokenizer(tokenizer_json)
    assert word_tokenizer.works_by_word == (request.param == WORD_TOKENIZER_FILE)
    return word_tokenizer, Tokenizer.from_str(tokenizer_json)


@many_examples
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=15).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_tokenization_matches_whole_text_tokenization(tokenizers, texts):
    word_tokenizer, reference_tokenizer = tokenizers
    expected = [
        pack_token_ids(reference_tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert word_tokenizer.encode(to_string_array(["left out", *texts])[1:]) == expected


def test_edge_case_rows_round_trip_through_chunking_and_packing(spark, as_if_large):
    generator = TextGenerator()
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generator.text(20_000),
        *(generator.text(size % 30) for size in range(200)),
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in rows:
        token_ids = [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
        chunks = [
            token_ids[start : start + 64] for start in range(0, len(token_ids), 64)
        ]
        expected += [
            (
                doc_id,
                i,
                64 * i,
                len(chunk),
                zlib.crc32(pack_token_ids(chunk)),
                pack_token_ids(chunk),
            )
            for i, chunk in enumerate(chunks)
        ]

    chunks_df = tokenize_and_chunk(
        with_conflicting_columns(make_documents_df(spark, rows), "piece", "pieces"),
        tokenizer_path,
        1,
        capacity=64,
    )
    packed_df = pack(
        with_conflicting_columns(chunks_df, "offset"),
        streams=3,
        capacity=64,
        open_bins=8,
    )
    assert_rows(packed_df.select(*chunks_df.columns), expected)
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 4 * 64
    assert all(
        sequences[row.sequence_id].startswith(row.token_ids, 4 * row.offset)
        for row in packed_df.collect()
    )


def test_packing_is_near_optimal_on_sorted_input(spark):
    rng = random.Random(1)
    lengths = sorted(
        min(4096, math.ceil(rng.lognormvariate(6.3, 1))) for _ in range(20_000)
    )
    packed_df = pack(
        frame(spark, "doc_id long, length long", enumerate(lengths)), streams=1
    )
    assert (
        packed_df.select("sequence_id").distinct().count() <= 1.01 * sum(lengths) / 4096
    )


def test_duplicate_rows_are_balanced_across_streams(spark):
    packed_df = pack(
        frame(spark, "doc_id long, length long", [(1, 1)] * 900), streams=3
    )
    assert all(
        290 < row["count"] < 310
        for row in packed_df.groupBy("sequence_id").count().collect()
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        pack(
            tokenize_and_chunk(
                empty_df, resolve_tokenizer_path(WORD_TOKENIZER_FILE), 1
            ),
            get_stream_count(empty_df),
        ).collect()
        == []
    )
