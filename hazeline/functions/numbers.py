"""Column expressions for parsing numeric strings and handling missing values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, transform, when

from hazeline.functions.sql_text import quote_identifier

# An ASCII decimal with optional sign and exponent. Possessive quantifiers reject long invalid input in linear time.
DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"


def null_if_nan(col_name: str) -> Column:
    """Replace NaN with null in a floating-point column, since Spark aggregates skip only nulls."""
    return expr(
        f"if(isnan({quote_identifier(col_name)}), null, {quote_identifier(col_name)})"
    )


def parse_numbers(texts: Column) -> Column:
    """Parse an array of strings as doubles, ignoring surrounding whitespace. Anything but a finite decimal is null."""
    pattern = rf"\A\s*+{DECIMAL_PATTERN}\s*+\z"
    numbers = transform(
        texts, lambda text: when(text.rlike(pattern), text.try_cast("double"))
    )
    return transform(numbers, lambda number: when(F.abs(number) < math.inf, number))


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or ``nan`` (case-insensitive). Whitespace-only strings are not blank."""
    return text.isNull() | text.rlike(r"\A(?:\s*+[+-]?(?i:nan)\s*+)?\z")
