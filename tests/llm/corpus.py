"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
SYLLABLES = ["ka", "lo", "mi", "ré", "tu", "sen", "ß", "or"]
VOCABULARY = [first + second for first in SYLLABLES for second in SYLLABLES]
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "words",
    "key",
    "range",
    "lane",
    "pool",
    "shape",
    "features",
    "_aside_0",
    "a.b",
]


def prose(seed: int, length: int = 120) -> str:
    """Generate text of Zipf-distributed words, ten per line."""
    weights = [1 / rank for rank in range(5, len(VOCABULARY) + 5)]
    words = random.Random(seed).choices(VOCABULARY, weights, k=length)
    return "\n".join(
        " ".join(words[start : start + 10]) for start in range(0, length, 10)
    )


def junk(seed: int, length: int = 120) -> str:
    """Generate low-quality text using one of two corruptions, chosen by the seed's parity."""
    words = prose(seed, length).split()
    return " ".join(f"{word.upper()}!!" if seed % 2 else f"{word}$$$" for word in words)


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\x0b\x0c\r\n", "a"),
    (4, "One", "B"),
    (None, "ÀB AB\u00a0ab 竹😀\x1c x\u2028y", "B"),
    (6, prose(6), "a"),
    (6, prose(6), "a"),
    (7, prose(7, 30_000), None),
    (8, "x" * 20_000, "é"),
]


def make_documents(texts) -> DataFrame:
    """Build a single-source documents DataFrame with IDs starting at 0."""
    return table(
        DOCUMENTS_SCHEMA,
        rows=[(doc_id, text, "a") for doc_id, text in enumerate(texts)],
    )


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_columns``, each with its own name as its value."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def make_edge_case_documents(*extra_columns: str) -> DataFrame:
    """Build null, empty, very long and duplicate documents with conflicting column names."""
    return add_conflicting_columns(
        table(DOCUMENTS_SCHEMA, rows=EDGE_CASE_ROWS), *extra_columns
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    """Assert that ``rows`` is non-empty and its conflicting columns are unchanged."""
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
