"""Strict parsers for raw string columns. Malformed values become null, even in ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, DoubleType, IntegralType

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _cast_if_matches(text: Column, pattern: str, data_type: DataType) -> Column:
    # Null out non-matching strings first, since each failed cast throws a costly internal exception.
    return F.when(text.rlike(pattern), text).try_cast(data_type)


def iso_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return _cast_if_matches(text, ISO_DATE_PATTERN, DateType())


def iso_month(text: Column) -> Column:
    """Return the yyyy-MM prefix of a string that `iso_date` accepts."""
    return F.when(iso_date(text).isNotNull(), F.substring(text, 1, 7))


def decimal_number(text: Column) -> Column:
    """Parse a finite double. Unlike a cast, reject 'NaN', 'Infinity' and suffixes as in '1d'."""
    number = _cast_if_matches(text, DECIMAL_PATTERN, DoubleType())
    return F.when(F.abs(number) < float("inf"), number)


def parse(text: Column, data_type: DataType) -> Column:
    """Parse a string column as `data_type`."""
    if isinstance(data_type, DateType):
        return iso_date(text)
    if isinstance(data_type, DoubleType):
        return decimal_number(text)
    if isinstance(data_type, IntegralType) or (
        isinstance(data_type, DecimalType) and data_type.scale == 0
    ):
        return _cast_if_matches(text, INTEGER_PATTERN, data_type)
    return text.try_cast(data_type)
