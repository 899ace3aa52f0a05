"""Tests for vectorized tokenization and hashing, using plain Python as the reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.batches import iter_slices
from tallyhouse.llm.words import (
    distinct_values,
    hash_ngrams,
    split_normalized_words,
    split_on_whitespace,
)
from tests.llm.corpus import to_string_array

many_examples = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)
text_fragments = st.sampled_from(
    ["a", "b", "é", "😀", "\x00", "\x1f", " ", "\n", "\x0b", "abcdefgh", " "]
)
batches = st.lists(
    st.lists(text_fragments, max_size=25).map("".join), min_size=1, max_size=8
)


def assert_one_to_one(hashed, expected):
    actual = hashed.to_arrow().to_pylist()
    assert list(map(len, actual)) == list(map(len, expected))
    pairs = {
        pair for hashes, items in zip(actual, expected) for pair in zip(hashes, items)
    }
    assert (
        len(pairs)
        == len({hash_value for hash_value, _ in pairs})
        == len({item for _, item in pairs})
    )


@many_examples
@given(batches)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    sliced = to_string_array(["left out", *texts])[1:]
    assert_one_to_one(
        split_on_whitespace(sliced).hashes(), [text.encode().split() for text in texts]
    )


@many_examples
@given(batches, st.booleans())
def test_ngrams_do_not_cross_text_boundaries(texts, pad_short):
    tokenized_texts = [tuple(text.encode().split()) for text in texts]
    expected_ngrams = [
        [words[i : i + 3] for i in range(len(words) - 2)]
        or [words] * (pad_short and bool(words))
        for words in tokenized_texts
    ]
    hashed = hash_ngrams(
        split_on_whitespace(to_string_array(texts)).hashes(), 3, pad_short
    )
    assert_one_to_one(hashed, expected_ngrams)
    assert distinct_values(hashed).lengths.tolist() == [
        len(set(ngrams)) for ngrams in expected_ngrams
    ]


def test_normalized_words_ignore_case_and_punctuation():
    punctuated_hashes, plain_hashes = (
        split_normalized_words(to_string_array(["«Été», “ZWÖLF”—x1!", "été zwölf x1"]))
        .hashes()
        .to_arrow()
        .to_pylist()
    )
    assert punctuated_hashes == plain_hashes


def test_slices_cover_all_values_without_splitting_any():
    texts = to_string_array(["", "a" * 5, "b" * 100, "", "c" * 7, "d" * 7])
    slices = list(iter_slices(texts, 10))
    assert len(slices) > 1 and pa.concat_arrays(slices) == texts
