"""Numeric parsing for dirty strings, and safe arithmetic that never fails a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_replace, try_divide, when

# Spark's built-in cast also accepts 'nan', '1e3' and '5d', which are not valid numbers in the feeds.
PLAIN_DECIMAL = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++) *+\z"


def plain_decimal(text: Column) -> Column:
    """Parse a decimal string with optional sign and padding as a double; null for any other input."""
    return when(text.rlike(PLAIN_DECIMAL), text).cast("double")


def whole_number(number: Column) -> Column:
    """Truncate toward zero; null for NaN and values outside the int range."""
    return number.try_cast("int")


def without_flags(text: Column) -> Column:
    """Strip quality flags and plus signs, keeping only digits, decimal points and minus signs."""
    return regexp_replace(text, "[^0-9.-]", "")


def is_finite(number: Column) -> Column:
    """Return whether a number is neither NaN nor infinite; null for null input."""
    return F.abs(number) < float("inf")


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
