"""Column expressions for parsing and validating numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, nanvl, octet_length, when

DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"

# Enough optional decimal places to format the smallest double without an exponent.
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340


def is_finite(value: Column) -> Column:
    """Return true if ``value`` is not null, NaN or infinite. The result is never null."""
    return value.isNotNull() & (F.abs(value.cast("double")) < math.inf)


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number, returning null if it is invalid.

    Stricter than a cast, which also accepts 'NaN', 'Infinity', '1d' and hexadecimal floats.
    """
    # Modulo infinity maps overflow to NaN and preserves finite values, so only one cast is needed.
    finite_value = nanvl(text.try_cast("double") % math.inf, lit(None))
    return when(text.rlike(DECIMAL_PATTERN), finite_value)


def code_text(text: Column) -> Column:
    """Normalise a numeric code so that '2.0', ' 2' and '2' map to the same category."""
    without_negative_zero = parse_decimal(text) + 0.0
    plain = call_function(
        "format_number", without_negative_zero, lit(_PLAIN_DECIMAL_FORMAT)
    )
    is_single_digit = (octet_length(text) == 1) & text.between("0", "9")
    return when(is_single_digit, text).otherwise(plain)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact for counts beyond double precision."""
    return call_function("div", dividend, lit(divisor))
