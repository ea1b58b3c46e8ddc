"""String normalization for ids, names and free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_code(column: Column | str) -> Column:
    """Trim and uppercase an id or code. Only spaces are trimmed, not tabs."""
    return F.upper(F.trim(column))


def clean_name(column: Column | str) -> Column:
    """Trim a name and capitalize each space-separated word."""
    return F.initcap(F.trim(column))


def has_lowercase(column: Column) -> Column:
    return column.rlike("[a-z]")


def is_padded(column: Column) -> Column:
    return column.startswith(" ") | column.endswith(" ")


def is_blank(column: Column) -> Column:
    """Return true if the value is null, empty or only Unicode whitespace."""
    return column.isNull() | ~column.rlike(r"(?U)\S")


def words(column: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric words.

    Tokens are extracted before lowercasing, which can expand a letter into a letter and a combining mark.
    """
    tokens = F.regexp_extract_all(column, F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.array_remove(F.split(F.lower(F.array_join(tokens, " ")), " "), "")
