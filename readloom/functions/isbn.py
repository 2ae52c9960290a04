"""Column expressions for normalizing and validating ISBN-13 values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The weight of each digit in the ISBN-13 checksum, from left to right.
CHECKSUM_WEIGHTS = (1, 3, 1, 3, 1, 3, 1, 3, 1, 3, 1, 3, 1)


def strip_separators(isbn_col: str) -> Column:
    """Remove hyphens and spaces, leaving all other characters unchanged."""
    return F.translate(isbn_col, "- ", "")


def has_thirteen_digits(isbn_col: str) -> Column:
    """Check that the value is exactly 13 ASCII digits, with no trailing newline."""
    return F.col(isbn_col).rlike(r"\A[0-9]{13}\z")


def has_valid_check_digit(isbn_col: str) -> Column:
    """Check that a 13-digit string has a valid ISBN-13 checksum."""
    checksum = sum(
        (F.ascii(F.substring(isbn_col, position, 1)) - ord("0")) * weight
        for position, weight in enumerate(CHECKSUM_WEIGHTS, start=1)
    )
    return checksum % 10 == 0
