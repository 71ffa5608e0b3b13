"""Validate bronze fact rows, setting ``data_quality_flag`` to the first failed check or OK.

The checks are NULL_VALUE, ORPHAN, INVALID and DUPLICATE, in that order. They apply the audit's
blocking rules at row level, so rows flagged OK pass the quality gate.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, desc, lit, when

from storelens.functions.dates import date_id
from storelens.operators.conform import conform
from storelens.operators.joins import flag_known_keys
from storelens.operators.quality import impossible_line_rules, as_of_date
from storelens.operators.ranking import mark_first
from storelens.operators.sizing import build_hot_key_predicate
from storelens.schema import Star

QUALITY_FLAG_COLUMN = "data_quality_flag"
OK = "OK"

# When deduplicating payroll by store-day, keep the row that ranks highest on these columns.
PAYROLL_PRECEDENCE = (
    "total_labour_cost",
    "actual_hours",
    "contracted_hours",
    "hourly_rate",
)

_DIMENSION_BY_KEY = {
    "store_id": "dim_store",
    "product_id": "dim_product",
    "date_id": "dim_date",
}


def check_sales_lines(
    lines: DataFrame, dimensions: Star, max_date: Column
) -> tuple[DataFrame, dict[str, Column]]:
    """Look up sales lines in the bronze dimensions and return them with a predicate per failure."""
    with_date_id = lines.withColumn("date_id", date_id("transaction_date"))
    joined, is_orphan = _lookup_dimension_keys(
        with_date_id, dimensions, "store_id", "product_id", "date_id"
    )
    return joined, {
        "NULL_VALUE": _any_null("transaction_date", "store_id", "unit_price"),
        "ORPHAN": is_orphan,
        "INVALID": _any(
            [*impossible_line_rules().values(), col("transaction_date") > max_date]
        ),
    }


def flag_transactions(bronze: Star, as_of: date | None = None) -> DataFrame:
    """Flag sales lines. Only the earliest valid line per id is OK; null ids always fail."""
    columns = [
        name for name in bronze.fact_transactions.columns if name != QUALITY_FLAG_COLUMN
    ]
    lines, failures = check_sales_lines(
        bronze.fact_transactions, bronze, as_of_date(as_of)
    )
    failures["DUPLICATE"] = col("transaction_id").isNull()
    flagged = lines.select(*columns, _first_failure_flag(failures))
    order = [asc_nulls_last(name) for name in ("transaction_date", *columns)]
    return _flag_duplicates(
        flagged, bronze.fact_transactions, ["transaction_id"], order
    )


def flag_labour(bronze: Star) -> DataFrame:
    """Flag payroll rows, leaving at most one OK row per store-day. A cost of 0 is valid."""
    with_date_id = bronze.fact_labour.withColumn("date_id", date_id("shift_date"))
    joined, is_orphan = _lookup_dimension_keys(
        with_date_id, bronze, "store_id", "date_id"
    )
    failures = {
        "NULL_VALUE": _any_null("store_id", "shift_date", "total_labour_cost"),
        "ORPHAN": is_orphan,
        "INVALID": col("total_labour_cost") < 0,
    }
    flagged = joined.select(*bronze.fact_labour.columns, _first_failure_flag(failures))
    order = [desc(name) for name in PAYROLL_PRECEDENCE]
    return _flag_duplicates(
        flagged, bronze.fact_labour, ["store_id", "shift_date"], order
    )


def flag_shrinkage(bronze: Star) -> DataFrame:
    """Flag incidents with unknown stores. Duplicates cannot be detected as incidents have no id."""
    joined, is_orphan = _lookup_dimension_keys(
        bronze.fact_shrinkage, bronze, "store_id"
    )
    return joined.select(
        *bronze.fact_shrinkage.columns, _first_failure_flag({"ORPHAN": is_orphan})
    )


def _lookup_dimension_keys(
    df: DataFrame, dimensions: Star, *keys: str
) -> tuple[DataFrame, Column]:
    for key in keys:
        table = _DIMENSION_BY_KEY[key]
        df = flag_known_keys(df, conform(dimensions[table], table), key, f"{key}_known")
    return df, _any(~col(f"{key}_known") for key in keys)


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def _any_null(*columns: str) -> Column:
    return _any(col(name).isNull() for name in columns)


def _first_failure_flag(failures: Mapping[str, Column]) -> Column:
    flags = (when(condition, flag) for flag, condition in failures.items())
    return coalesce(*flags, lit(OK)).alias(QUALITY_FLAG_COLUMN)


def _flag_duplicates(
    flagged: DataFrame, source: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    is_valid = col(QUALITY_FLAG_COLUMN) == OK
    is_hot_key = build_hot_key_predicate(
        source.dropna(subset=keys), keys
    )  # Null keys are already flagged
    flag = when(is_valid & ~col("is_first"), "DUPLICATE").otherwise(
        col(QUALITY_FLAG_COLUMN)
    )
    return (
        mark_first(flagged, keys, order, is_valid, is_hot_key)
        .withColumn(QUALITY_FLAG_COLUMN, flag)
        .drop("is_first")
    )
