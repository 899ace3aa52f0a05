"""Normalization of names and contact details for record matching."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, leaving other characters unchanged."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def normalize_email(email: str) -> Column:
    """Return the normalized email address, or null for a placeholder without ``@``."""
    return F.when(F.col(email).contains("@"), normalize_text(email))


def normalize_phone(phone: str) -> Column:
    """Return the digits of a phone number, or null if it has none."""
    return F.nullif(F.regexp_replace(phone, "[^0-9]", ""), F.lit(""))


def distinct_words(text: Column | str) -> Column:
    """Return the distinct alphanumeric tokens of the lowercased text."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)
    )
