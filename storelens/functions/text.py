"""Till id formatting and parsing, and text normalisation. All functions are locale-independent."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    length,
    lit,
    lpad,
    substr,
    translate,
    trim,
    when,
)

TILL_ID_DIGITS = 8


def format_till_id(number: Column) -> Column:
    """Format a transaction number as a till id (T00000042), zero-padded but never truncated."""
    digits = number.cast("string")
    padded = (
        when(length(digits) >= TILL_ID_DIGITS, digits)
        .when(number < 0, format_string(f"%0{TILL_ID_DIGITS}d", number))
        .otherwise(lpad(digits, TILL_ID_DIGITS, "0"))
    )
    return concat(lit("T"), padded)


def parse_till_id(text: Column) -> Column:
    """Parse the number from a till id; return null unless it is T followed by 1 to 18 digits."""
    return when(text.rlike(r"\AT[0-9]{1,18}\z"), substr(text, lit(2)).try_cast("long"))


def normalise_lower(text: Column | str) -> Column:
    """Trim spaces and convert ASCII letters to lower case."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)


def normalise_upper(text: Column | str) -> Column:
    """Trim spaces and convert ASCII letters to upper case."""
    return translate(trim(text), ascii_lowercase, ascii_uppercase)
