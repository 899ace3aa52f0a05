"""Tokenize a batch of texts and hash the words, operating directly on the Arrow buffer."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.ragged import Ragged, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# UTF-8 sequence length by lead byte for the punctuation and symbol blocks (U+0080 to U+00BF, U+2000 to U+2FFF).
_SYMBOL_LENGTH_BY_LEAD_BYTE = {0xC2: 2, 0xE2: 3}


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """Tokenized texts: the bytes of each text, plus each word's offset in the flat buffer and its byte length."""

    text: Ragged
    begins: Ragged
    sizes: np.ndarray

    def hashes(self, stem_bytes: int | None = None) -> Ragged:
        """Return a 64-bit hash of each word, or of its first ``stem_bytes`` bytes."""
        starts = self.begins.values
        sizes = np.minimum(self.sizes, stem_bytes) if stem_bytes else self.sizes
        data = np.append(self.text.values, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
        hashes = mix64(
            (uint64_view[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip"))
            + sizes.view(np.uint64) * _GOLDEN_RATIO_64
        )

        long_word_idx = np.flatnonzero(sizes > 8)
        extra_chunk_counts = (sizes[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_chunk_counts)
        offsets = 8 * concat_ranges(
            np.ones_like(extra_chunk_counts), extra_chunk_counts
        )
        chunks = uint64_view[starts[word_idx] + offsets] & _LOW_BYTE_MASKS.take(
            sizes[word_idx] - offsets, mode="clip"
        )
        hashes[long_word_idx] += Ragged(chunks, extra_chunk_counts).sums(
            mix64(chunks - offsets.view(np.uint64) * _GOLDEN_RATIO_64), np.uint64
        )
        return self.begins.with_values(hashes)


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, preserving case and punctuation."""
    text = _text_bytes(texts)
    return _words(text, (text.values != 0x20) & (text.values - 0x09 > 0x0D - 0x09))


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words, treating punctuation as a delimiter."""
    text = _text_bytes(pc.utf8_lower(texts))
    data = text.values
    in_word = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    for lead_byte, length in _SYMBOL_LENGTH_BY_LEAD_BYTE.items():
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    return _words(text, in_word)


def hash_ngrams(word_hashes: Ragged, size: int, pad_short: bool = False) -> Ragged:
    """Hash each n-gram of ``size`` words. With ``pad_short``, a shorter non-empty text yields one padded n-gram."""
    values, starts = word_hashes.padded(size - 1)
    ngram_hashes = np.zeros(len(values) - size + 1, np.uint64)
    for offset in range(size):
        ngram_hashes *= _GOLDEN_RATIO_64
        ngram_hashes += values[offset : offset + len(ngram_hashes)]
    counts = np.maximum(
        word_hashes.lengths - size + 1, pad_short & (word_hashes.lengths > 0)
    )
    return Ragged(mix64(ngram_hashes.take(concat_ranges(starts, counts))), counts)


def distinct_values(lists: Ragged) -> Ragged:
    """Sort and deduplicate each list."""
    values = lists.values.copy()
    for start, length in zip(lists.starts.tolist(), lists.lengths.tolist()):
        values[start : start + length].sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    is_first[lists.starts[lists.lengths > 0]] = True
    return lists.with_values(values).where(is_first)


def _text_bytes(texts: pa.Array) -> Ragged:
    """Return the bytes of each text, with a trailing space so that no word spans two texts."""
    padded = pc.binary_join_element_wise(texts, "", " ")
    _, offsets, data = padded.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(padded) + 1).astype(np.int64)
    return Ragged(np.frombuffer(data, np.uint8, offsets[-1]), np.diff(offsets))


def _words(text: Ragged, in_word: np.ndarray) -> Words:
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    counts = np.diff(np.searchsorted(starts, text.starts), append=len(starts))
    return Words(text, Ragged(starts, counts), ends - starts)
