"""Batch tokenization with the ``tokenizers`` library, cached per distinct word when that gives identical output."""

import re
import struct
from collections.abc import Sequence
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_MAX_CACHED_WORDS = 170_000
_MAX_CACHED_WORD_LENGTH = 64

# Latin-1 letters, which normalization preserves, then punctuation that cannot start a contraction or special token.
_LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_PLAIN_WORD_PATTERN = re.compile(f"({_LETTER_PATTERN}+)([!-&(-/:;?]*)")

_PROBE_TEXT = " One twö,\n\tThree3 it's  ÉTÉ?! ÀßÿZ (x) "


class WordTokenizer(dict):
    """A bounded cache that maps words to their token ids, packed as little-endian unsigned 32-bit integers.

    Per-word tokenization is exact if the tokenizer lowercases, drops whitespace and splits letters from
    punctuation. This is checked with a probe text; other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letters = (
            re.findall(_LETTER_PATTERN, bytes(range(256)).decode("latin-1"))
            if pre_tokenizer
            else []
        )
        self._spelling = {
            ord(letter): pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in letters
        }
        self.works_by_word = b"".join(
            self[word] for word in _PROBE_TEXT.split()
        ) == self._whole(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text, without adding special tokens."""
        if not self.works_by_word:
            return [self._whole(text) for text in texts.to_pylist()]
        if len(self) > _MAX_CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached early.
            for _ in range(len(self) // 3):
                self.popitem()
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        ids = pa.array(
            [self[word] for word in words.dictionary.to_numpy(zero_copy_only=False)],
            pa.binary(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids.take(words.indices)), b""
        ).to_pylist()

    def __missing__(self, word: str) -> bytes:
        match = _PLAIN_WORD_PATTERN.fullmatch(word)
        if not match:
            ids = self._whole(word)
        elif word == (lowercased := match[1].lower()):
            ids = _pack_token_ids(
                [
                    token.id
                    for token in self._tokenizer.model.tokenize(
                        word.translate(self._spelling)
                    )
                ]
            )
        else:
            return self[lowercased] + self[match[2]]
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def _whole(self, text: str) -> bytes:
        return _pack_token_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> WordTokenizer:
    """Return the process-wide tokenizer, so that all tasks in the process share its word cache."""
    return WordTokenizer(definition)


def _pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
