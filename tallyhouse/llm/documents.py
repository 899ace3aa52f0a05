"""Expressions on the ``doc_id`` and ``text`` columns of documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitize_text(col_name: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name), F.lit("")))


def document_key() -> Column:
    """Build a composite key from the id and text hashes, to distinguish documents with null or duplicate ids."""
    return F.struct(
        F.xxhash64("doc_id").alias("id_hash"), F.xxhash64("text").alias("text_hash")
    )
