"""Column expressions for words and n-grams, and a helper to add result columns to any DataFrame."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    crc32,
    from_json,
    greatest,
    lit,
    replace,
    size,
    split,
    transform,
    xxhash64,
)

# Word separators other than the space character.
WHITESPACE_CONTROL_CHARS = "\t\n\x0b\x0c\r"


class ColumnScope:
    """Give a DataFrame's columns numbered aliases to avoid collisions with intermediate columns.

    ``rows`` contains the aliased columns plus the operator's ``inputs``.
    """

    def __init__(self, df: DataFrame, **inputs: Column):
        self._names = {f"_aside_{index}": name for index, name in enumerate(df.columns)}
        input_cols = (column.alias(name) for name, column in inputs.items())
        self.rows = df.select("*", *input_cols).toDF(*self._names, *inputs)

    def aside(self, name: str) -> str:
        """Return the alias of an original column in ``rows``."""
        return {original.lower(): alias for alias, original in self._names.items()}[
            name.lower()
        ]

    def finish(self, df: DataFrame, *result_cols: str) -> DataFrame:
        """Restore the remaining original columns and append ``result_cols``.

        A result column replaces any original column of the same name.
        """
        available_cols = set(df.columns)
        restored_cols = (
            col(alias).alias(name)
            for alias, name in self._names.items()
            if alias in available_cols and name.lower() not in result_cols
        )
        return df.select(*restored_cols, *result_cols)


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def normalise_whitespace(text: Column | str) -> Column:
    """Replace each word separator with a space, preserving word offsets."""
    text = empty_if_null(text)
    for separator in WHITESPACE_CONTROL_CHARS:
        text = replace(text, lit(separator), lit(" "))
    return text


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace; return an empty array for null.

    Splitting on one fixed character needs no regular expression, which halves the cost.
    """
    return array_remove(split(normalise_whitespace(text), " "), "")


def hash_words(word_list: Column) -> Column:
    """Compute a 64-bit hash of each word."""
    return transform(word_list, lambda word: xxhash64(word))


def hash_ngrams(hashes_col: str, n: int) -> Column:
    """Compute a 64-bit hash of each word n-gram from a column of word hashes."""
    word_hashes = col(hashes_col)
    start_hashes = F.slice(
        word_hashes, 1, greatest(size(word_hashes) - (n - 1), lit(0))
    )
    return transform(
        start_hashes,
        lambda start_hash, index: xxhash64(
            start_hash, *(word_hashes[index + offset] for offset in range(1, n))
        ),
    )


def array_literal(value: list | dict, data_type: str) -> Column:
    """Build one literal from a model's lookup table. ``lit`` would make a JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def fold(key_col: str, num_folds: int) -> Column:
    """Assign a fold by CRC-32 of the key string modulo ``num_folds``, reproducible in any tool."""
    return crc32(col(key_col).cast("string")) % num_folds
