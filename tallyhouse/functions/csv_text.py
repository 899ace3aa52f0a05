"""CSV field parsing and strict conversion to declared types.

``from_csv`` needs the field count in advance, which is unknown for files with schema drift.
Spark's casts are also too lenient for input validation: they accept ``2025-1-5``, ``1e3`` and ``NaN``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, IntegerType

from tallyhouse.functions.dates import midnight_utc

# A quoted RFC 4180 field. Possessive quantifiers keep matching linear in long fields.
_QUOTED_VALUE_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'

# A comma-prefixed field, and a sequence of such fields with no unclosed quotes.
_FIELD_PATTERN = rf",({_QUOTED_VALUE_PATTERN}(?=,|\z)|[^,]*+)"
_COMPLETE_RECORD_PATTERN = rf'\A(?:,(?:{_QUOTED_VALUE_PATTERN}|(?!"))[^,]*+)++\z'

# The only formats accepted for each declared type.
_TYPE_PATTERNS = {
    DateType(): r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    DoubleType(): r"\A-?[0-9]+(\.[0-9]+)?\z",
    IntegerType(): r"\A-?[0-9]+\z",
}


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted, untrimmed fields. Empty fields become null."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1
    )
    return F.transform(
        F.when(line.contains('"'), raw_fields).otherwise(F.split(line, ",")),
        _unquote_field,
    )


def is_complete_record(line: Column) -> Column:
    """Return false if a quoted value may continue on the next line. Quotes inside unquoted values are literal."""
    return F.concat(F.lit(","), line).rlike(_COMPLETE_RECORD_PATTERN)


def has_malformed_closing_quote(line: Column) -> Column:
    """Check whether a line that starts inside a quoted value closes the quote before the end of the field."""
    return F.concat(F.lit('"'), line).rlike(rf"\A{_QUOTED_VALUE_PATTERN}[^,]")


def strip_quoted_values(record: Column) -> Column:
    """Remove quoted values from a record, keeping the field delimiters."""
    return F.regexp_replace(record, f"(?<![^,]){_QUOTED_VALUE_PATTERN}", "")


def _unquote_field(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def parse_typed_value(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null if malformed. Dates become timestamps at midnight UTC."""
    if data_type not in _TYPE_PATTERNS:
        return text
    value = F.when(text.rlike(_TYPE_PATTERNS[data_type]), text.try_cast(data_type))
    return midnight_utc(value) if data_type == DateType() else value
