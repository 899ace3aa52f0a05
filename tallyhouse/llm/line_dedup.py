"""Dropping the lines that many documents share, with built-in functions only.

Lines are sorted as 128-bit hashes, and the verdicts come out as compressed bitmaps. Texts move only once, whole,
to meet their bitmaps.
"""

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.documents import document_key, sanitize_text
from tallyhouse.operators.joins import skew_join
from tallyhouse.workspace import materialize, temporary_folder

MIN_LENGTH = 40
MIN_DOCUMENTS = 5

_WHITESPACE = " \t\n\x0b\x0c\r"
_HASH_COLUMNS = ["high", "low"]
_WORD_BITS = 64
_KEEP_ALL_MASK = -1

# Hot lines are spotted in this share of the lines. It decides how the work is divided, never which lines go.
_PROBED_SHARE = 0.01
_MIN_SAMPLE_OCCURRENCES = 20
_MAX_HOT_LINES = 100_000


def drop_shared_lines(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Remove shared lines from ``text``, and add the counts ``n_lines`` (before) and ``n_dropped``.

    A line's key is the line without outer ASCII white space and with A to Z in lower case. A key of at least
    ``min_length`` characters that occurs in at least ``min_documents`` documents stays only in the one with
    the largest ``doc_id``, there as often as it occurs.

    A null or empty text is one empty line and comes back empty, as does a text that loses every line. Rows with
    the same id, repeated or not, count as one document and each keeps its row. A null id is the smallest id.
    Other columns pass through, but for those named like the new ones, which are replaced.
    """
    return apply_keep_bitmaps(
        documents, keep_bitmaps(documents, min_length, min_documents)
    )


def keep_bitmaps(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """The ``doc_id``, ``key`` and ``keep`` bitmap of each document that loses a line.

    Bit ``i % 64`` of ``keep[i // 64]`` is set if line ``i`` stays. Words that are all ones are left out.
    """
    with temporary_folder(documents.sparkSession, "lines") as work:
        lines = materialize(_hash_lines(documents, min_length), "hashes", work)
        hot = F.broadcast(_aggregate_hot_lines(lines, work))
        counted = _with_first_document(
            lines.join(hot, _HASH_COLUMNS, "anti")
        ).unionByName(lines.join(hot, _HASH_COLUMNS))
        is_dropped = (F.col("documents") >= min_documents) & ~F.col(
            "doc_id"
        ).eqNullSafe(F.col("first_doc"))
        return materialize(
            _build_keep_bitmaps(counted.where(is_dropped)), "keep-bitmaps"
        )


def apply_keep_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Cut each text down to the lines that its bitmap keeps, and count the lines."""
    key, keep, lines, kept = (
        f"{name}_{uuid.uuid4().hex}" for name in ("key", "keep", "lines", "kept")
    )

    def stays(_: Column, position: Column) -> Column:
        word = F.coalesce(
            F.try_element_at(keep, _bitmap_word_index(position)), F.lit(_KEEP_ALL_MASK)
        )
        return F.bit_get(word, position % _WORD_BITS) == 1

    # The bitmaps are a small fraction of the texts, so hashing them saves sorting the corpus.
    bitmaps = bitmaps.select(F.col("key").alias(key), F.col("keep").alias(keep)).hint(
        "shuffle_hash"
    )
    rows = skew_join(documents.withColumn(key, document_key()), bitmaps, [key], "left")
    rows = rows.withColumn(lines, F.split(sanitize_text(), "\n")).withColumn(
        kept, F.filter(lines, stays)
    )
    return rows.withColumns(
        {
            "text": F.array_join(kept, "\n"),
            "n_lines": F.size(lines).cast("long"),
            "n_dropped": (F.size(lines) - F.size(kept)).cast("long"),
        }
    ).drop(key, keep, lines, kept)


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    keyed = documents.select(
        "doc_id", document_key().alias("key"), sanitize_text().alias("text")
    )
    lines = keyed.select(
        "doc_id", "key", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    lines = lines.withColumn("line", F.btrim("line", F.lit(_WHITESPACE))).where(
        F.length("line") >= min_length
    )
    return lines.withColumn("line", _fold_ascii_case(F.col("line"))).select(
        F.xxhash64("line").alias("high"),
        F.xxhash64(F.lit(1), "line").alias("low"),
        "doc_id",
        "key",
        "position",
    )


def _fold_ascii_case(line: Column) -> Column:
    """A text that is equal for two lines exactly if they differ only in the case of A to Z.

    The UTF-8 bytes are read as Latin-1 and lowered, which is several times faster than ``translate``. Besides
    A to Z that only shifts the first byte of two-byte characters, all alike, so É and é stay apart.
    """
    return F.lower(F.decode(line.cast("binary"), "ISO-8859-1"))


def _with_first_document(lines: DataFrame) -> DataFrame:
    """Sort the hashes into ranges, each hash by falling document and position, and go through them once.

    The first occurrence of a hash gives all the following ones their ``first_doc``.
    """
    falling = F.col("doc_id").desc()
    ranged = lines.repartitionByRange(*_HASH_COLUMNS).sortWithinPartitions(
        *_HASH_COLUMNS, falling, "position"
    )
    so_far = (
        Window.partitionBy(*_HASH_COLUMNS)
        .orderBy(falling)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = ranged.withColumns(
        {
            "first_doc": F.first("doc_id").over(so_far),
            "documents": F.dense_rank().over(so_far),
        }
    )
    return ranked.withColumn(
        "documents", F.max("documents").over(Window.partitionBy(*_HASH_COLUMNS))
    )


def _aggregate_hot_lines(lines: DataFrame, work: str) -> DataFrame:
    """The same ``first_doc`` and number of ``documents``, by partial aggregation, for lines that would swamp a range.

    Each holds more than one in ``_MOST_HOT_LINES`` of the probed lines, so there are fewer than that many.
    """
    probed = lines.sample(_PROBED_SHARE, seed=0)
    least = max(_MIN_SAMPLE_OCCURRENCES, probed.count() // _MAX_HOT_LINES + 1)
    hot = lines.join(
        F.broadcast(
            probed.groupBy(*_HASH_COLUMNS).count().where(F.col("count") >= least)
        ),
        _HASH_COLUMNS,
        "semi",
    )
    documents = F.count_distinct(F.struct("doc_id")).alias("documents")
    return materialize(
        hot.groupBy(*_HASH_COLUMNS).agg(F.max("doc_id").alias("first_doc"), documents),
        "hot",
        work,
    )


def _bitmap_word_index(position: Column) -> Column:
    return F.floor(position / _WORD_BITS).cast("int")


def _build_keep_bitmaps(dropped: DataFrame) -> DataFrame:
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("position") % _WORD_BITS
    )
    words = dropped.groupBy(
        "doc_id", "key", _bitmap_word_index(F.col("position")).alias("word")
    )
    words = words.agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
    keep = F.map_from_entries(F.sort_array(F.collect_list(F.struct("word", "bits"))))
    return words.groupBy("doc_id", "key").agg(keep.alias("keep"))
