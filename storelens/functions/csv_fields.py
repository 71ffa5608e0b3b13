"""Strict parsing and validation of individual CSV lines.

Spark's CSV reader repairs stray quotes and its casts accept '1e3' or '2025-5-1'. Till ingestion
must reject such lines instead, so line structure and field formats are validated before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substring,
    trim,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType

# Possessive quantifiers keep matching linear, however long a field is.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes; return null if the quoting is malformed."""
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")),
    )


def field_text(field: Column) -> Column:
    """Unquote and trim a field; return null if the result is empty."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return nullif(trim(when(field.startswith('"'), unquoted).otherwise(field)), lit(""))


def strict_cast(
    text: Column, data_type: DataType, max_length: int | None = None
) -> Column:
    """Cast text to ``data_type``; return null if it is malformed, out of range or too long."""
    if isinstance(data_type, IntegralType):
        pattern = "-?[0-9]++"
    elif isinstance(data_type, DecimalType):
        pattern = rf"-?[0-9]++(\.[0-9]{{1,{data_type.scale}}})?"
    elif isinstance(data_type, DateType):
        pattern = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    else:
        return text if max_length is None else when(length(text) <= max_length, text)
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
