"""Byte-level BPE as a tree reduction.

Encodings form a monoid: the empty encoding is the identity, and ``join(encode(a), encode(b)) == encode(a + b)`` for
any split point. Text is recursively halved into short leaves, which are encoded independently and joined bottom-up.
The BPE merge routine therefore only processes short spans, even if the text is a single very long word.
"""

import base64
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Columns, add_computed_columns
from tallyhouse.llm.documents import sanitize_text

# The pre-tokenization pattern used by the vocabularies, and the character classes it distinguishes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_WHITESPACE_CLASS = r"\s"
_CHARACTER_CLASSES = (r"\p{L}", r"\p{N}", _WHITESPACE_CLASS)

LEAF_SIZE = 1024


def encode(
    docs: DataFrame,
    ranks_path: str,
    leaf_size: int = LEAF_SIZE,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids``: the token ids of the full text, packed as little-endian unsigned 32-bit integers.

    ``ranks_path`` is a tiktoken rank file, and the ids match tiktoken's output without special tokens.
    With ``round_trip``, the same pass also adds ``decoded``, the bytes decoded from those ids.

    Null or empty text yields no tokens. Rows are encoded independently, so null document ids and duplicate rows are
    preserved. Existing columns with the same names as the outputs are replaced; all others pass through.
    """
    ranks_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(ranks_path).read_bytes()
    )

    def encode_batch(texts: pa.Array) -> Columns:
        codec = _get_codec(ranks_broadcast.value, leaf_size)
        encodings = [codec.encode(text) for text in texts.to_pylist()]
        packed_ids = [np.array(ids, "<u4").tobytes() for ids in encodings]
        return (
            [packed_ids, [codec.decode(ids) for ids in encodings]]
            if round_trip
            else [packed_ids]
        )

    schema = "token_ids binary, decoded binary" if round_trip else "token_ids binary"
    return add_computed_columns(docs, sanitize_text(), schema, encode_batch)


def decode(
    encoded_df: DataFrame, ranks_path: str, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Add ``decoded``, the bytes decoded from ``token_ids``. Null yields empty bytes; unknown ids raise an error."""
    ranks_broadcast = encoded_df.sparkSession.sparkContext.broadcast(
        Path(ranks_path).read_bytes()
    )

    def decode_batch(packed_ids: pa.Array) -> Columns:
        codec = _get_codec(ranks_broadcast.value, leaf_size)
        return [
            [
                codec.decode(np.frombuffer(ids, "<u4").tolist())
                for ids in packed_ids.to_pylist()
            ]
        ]

    return add_computed_columns(
        encoded_df, F.coalesce("token_ids", F.lit(b"")), "decoded binary", decode_batch
    )


class TreeCodec:
    """BPE encoder and decoder. Assumes every vocabulary token is reachable by merges, as BPE training guarantees."""

    def __init__(self, rank_file: bytes, leaf_size: int = LEAF_SIZE) -> None:
        if leaf_size < 1:
            raise ValueError("A leaf must hold at least one character.")
        lines = (line.split() for line in rank_file.splitlines() if line)
        self._merger = _merger(
            SPLIT_PATTERN, {base64.b64decode(token): int(rank) for token, rank in lines}
        )
        self._leaf_size = leaf_size

    def encode(self, text: str) -> list[int]:
        if len(text) <= self._leaf_size:
            return self._merger.encode_ordinary(text)
        middle = len(text) // 2
        return self.join(self.encode(text[:middle]), self.encode(text[middle:]))

    def decode(self, ids: Sequence[int]) -> bytes:
        if len(ids) <= self._leaf_size:
            return self._merger.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Join the encodings of two adjacent texts by re-encoding an expanding window around their boundary.

        A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent pair.
        Pairs inside and outside the window come from valid encodings, so they qualify. If the window's first and
        last tokens are unchanged, the pairs spanning its edges are unchanged too, so no outside token is
        affected. The edges are aligned to safe split points (anchors), so pre-tokenization is also unaffected.
        """
        radius = 2
        while True:
            start = next(
                (
                    index
                    for index in range(len(left) - radius, 0, -1)
                    if self._is_anchor(left, index)
                ),
                0,
            )
            stop = next(
                (
                    index
                    for index in range(radius, len(right))
                    if self._is_anchor(right, index)
                ),
                len(right),
            )
            old_ids = left[start:] + right[:stop]
            new_ids = self._merger.encode_ordinary(
                self._merger.decode_bytes(old_ids).decode()
            )
            if (start == 0 or new_ids[0] == old_ids[0]) and (
                stop == len(right) or new_ids[-1] == old_ids[-1]
            ):
                return left[:start] + new_ids + right[stop:]
            radius *= 2

    def _is_anchor(self, ids: list[int], index: int) -> bool:
        """Check whether splitting before the token at ``index`` preserves all other pre-tokenization boundaries.

        This holds where the pattern always splits: at a change of character class, except after whitespace or an
        apostrophe, which may attach to the following text. It also holds inside a run of one class, beyond the span
        of a contraction (two letters) and of the lookahead (one character).
        """
        next_bytes = self._merger.decode_bytes(ids[index : index + 8])
        if next_bytes[0] & 0xC0 == 0x80:
            return False
        before = self._merger.decode_bytes(ids[max(index - 12, 0) : index]).decode(
            errors="ignore"
        )[-3:]
        after = next_bytes.decode(errors="ignore")[:2]
        char_class = _get_character_class(before[-1])
        if char_class != _get_character_class(after[0]):
            return char_class != _WHITESPACE_CLASS and before[-1] != "'"
        return [*map(_get_character_class, before + after)] == [char_class] * 5


@lru_cache(maxsize=2)
def _get_codec(rank_file: bytes, leaf_size: int) -> TreeCodec:
    return TreeCodec(rank_file, leaf_size)


def _merger(pattern: str, ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@lru_cache
def _get_pattern_matcher(pattern: str) -> tiktoken.Encoding:
    return _merger(pattern, {bytes([byte]): byte for byte in range(256)})


@lru_cache(maxsize=1 << 16)
def _get_character_class(character: str) -> str | None:
    """Classify a character with tiktoken's regex engine, since its Unicode version may differ from Python's."""
    return next(
        (
            pattern
            for pattern in _CHARACTER_CLASSES
            if _get_pattern_matcher(pattern).encode_ordinary(character)
        ),
        None,
    )
