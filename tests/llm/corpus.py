"""Small test corpora. All words are synthetic, including the placeholders for toxic terms."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import frame

SYLLABLES = "ka lo mi ren tu vas nö dé shi por an el".split()
TOXIC_WORDS = ("grobnak", "zwurfel", "plagoth")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\x0b\x0c\r",
    "one",
    "a\x00b \x1c c d e",
    "ÄÖÜ İı ΣΑΣ straße 😀😀 漢字 é",
    "it's 'll 12.5% <|endoftext|>  \r\n  end ",
]


class TextGenerator:
    """Generates text by sampling a fixed vocabulary with a Zipf distribution."""

    def __init__(self, seed: int = 0, vocab_size: int = 600) -> None:
        vocab_rng = random.Random(1)
        self.vocabulary = sorted(
            {"".join(vocab_rng.choices(SYLLABLES, k=3)) for _ in range(vocab_size)}
        )
        self.chance = random.Random(seed)

    def words(self, count: int) -> list[str]:
        return self.chance.choices(
            self.vocabulary,
            [1 / (rank + 5) for rank in range(len(self.vocabulary))],
            k=count,
        )

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def with_inserted(self, count: int, *phrases: str) -> str:
        words = self.words(count)
        for phrase in phrases:
            words.insert(self.chance.randrange(len(words) + 1), phrase)
        return " ".join(words)

    def toxic(self, count: int) -> str:
        return self.with_inserted(count, *self.chance.choices(TOXIC_WORDS, k=2))

    def junk(self, count: int) -> str:
        add_noise = self.chance.choice(
            [lambda word: f"{word.upper()}!!", lambda word: f"{word}###", "{} |".format]
        )
        return " ".join(map(add_noise, self.words(count)))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return frame(spark, "doc_id long, text string", rows)


def to_string_array(texts: Iterable[str]) -> pa.Array:
    return pa.array(list(texts), pa.string())


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns set to 'extra' whose names need escaping or may collide with output or intermediate columns."""
    intermediate_cols = "id key node size line lines keep position _position count label row payload file".split()
    return df.withColumns(
        {name: F.lit("extra") for name in (*intermediate_cols, "a.b", "c`d", *names)}
    )
