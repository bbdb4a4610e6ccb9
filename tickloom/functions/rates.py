"""Rate parsing and validation against the quote tables' constraints."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.defaults import MAX_CODE_LENGTH
from tickloom.functions.binding import ColumnOrName, as_column

# A plain cast also accepts Java literals such as "1f" or "0x1p3". Restricting the characters
# allows only decimal and exponent notation, NaN and Infinity, with optional surrounding spaces.
_NUMERIC_CHARS_PATTERN = r"^[-+.0-9eE ]*+(?:Infinity *|(?<![-+])NaN *)?\z"


def _parse_number(text: ColumnOrName, data_type: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(_NUMERIC_CHARS_PATTERN), text.try_cast(data_type))


def parse_float(text: ColumnOrName) -> Column:
    """Parse text to the nearest 32-bit float, the storage type for rates; null if invalid."""
    return _parse_number(text, "float")


def parse_double(text: ColumnOrName) -> Column:
    """Parse text to the nearest 64-bit float; null if invalid."""
    return _parse_number(text, "double")


def is_finite(number: ColumnOrName) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    # A plain comparison would be pushed down to databases, which have no literal for infinity.
    return F.abs(number) < math.inf


def is_positive_finite(number: ColumnOrName) -> Column:
    """Check that a number is finite and positive, and so safe as a divisor or logarithm input."""
    number = as_column(number)
    return (number > 0) & is_finite(number)


def validate_quote(
    currency: ColumnOrName, rate_text: ColumnOrName, rate: ColumnOrName
) -> Column:
    """Return the first violated constraint, or "valid". `rate` is `parse_float(rate_text)`."""
    return (
        F.when(F.isnull(currency), "missing_code")
        .when(F.length(currency) > MAX_CODE_LENGTH, "long_code")
        .when(F.isnull(rate_text), "missing_rate")
        .when(F.isnull(rate), "unreadable_rate")
        .when(~is_finite(rate), "non_finite_rate")
        .otherwise("valid")
    )
