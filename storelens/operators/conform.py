"""Ingest source extracts into bronze and conform bronze to the star schema, keeping every row."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from storelens.functions.dates import date_id
from storelens.schema import EXTRACT_SCHEMAS, STAR_SCHEMAS, Star
from storelens.sources.tables import cast_to_schema

# Dimension attributes supplied by the source extracts. Other columns are maintained by the chain.
DIMENSION_ATTRIBUTES = {
    "dim_store": (
        "store_name",
        "region",
        "store_format",
        "store_size_sqft",
        "open_date",
    ),
    "dim_product": ("product_name", "category", "subcategory", "unit_cost"),
}

_RENAMES = {
    "dim_store": {
        "format": "store_format",
        "size_sqft": "store_size_sqft",
        "opening_date": "open_date",
    },
    "dim_product": {"cost_price": "unit_cost"},
    "fact_labour": {
        "contracted_hours": "hours_scheduled",
        "actual_hours": "hours_worked",
    },
}
_FACT_DATE_COLUMNS = {
    "fact_transactions": "transaction_date",
    "fact_labour": "shift_date",
    "fact_shrinkage": "shrinkage_date",
}


def add_load_metadata(lines: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add a UTC load timestamp (default: now) and a PENDING quality flag to sales lines."""
    load_time = loaded_at or datetime.now(UTC)
    if load_time.tzinfo is not None:
        load_time = load_time.astimezone(UTC).replace(tzinfo=None)
    load_timestamp = lit(load_time.isoformat()).cast("timestamp_ntz")
    return lines.withColumns(
        {"load_timestamp": load_timestamp, "data_quality_flag": lit("PENDING")}
    )


def bronze_ingest(
    extract: DataFrame, table: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Cast an extract to its declared schema, adding load metadata to sales lines."""
    typed = cast_to_schema(extract, EXTRACT_SCHEMAS[table])
    return (
        add_load_metadata(typed, loaded_at) if table == "fact_transactions" else typed
    )


def conform(df: DataFrame, table: str) -> DataFrame:
    """Conform a bronze table to the star schema.

    Missing columns are added as typed nulls and extra columns are passed through. Source fiscal
    weeks are dropped, since weeks come from the date dimension.
    """
    if table == "dim_date":
        return _conform_calendar(df)
    df = df.withColumnsRenamed(_RENAMES.get(table, {}))
    if date_column := _FACT_DATE_COLUMNS.get(table):
        df = df.withColumn(date_column, date_id(date_column)).withColumnRenamed(
            date_column, "date_id"
        )
    missing_fields = (
        f for f in StructType.fromDDL(STAR_SCHEMAS[table]) if f.name not in df.columns
    )
    null_columns = {
        field.name: lit(None).cast(field.dataType) for field in missing_fields
    }
    return df.withColumns(null_columns).drop("fiscal_week")


def conform_bronze(bronze: Mapping[str, DataFrame]) -> Star:
    """Conform all given bronze tables to the star schema."""
    return Star(lambda table: conform(bronze[table], table), bronze)


def _conform_calendar(calendar: DataFrame) -> DataFrame:
    if "date_id" in calendar.columns:
        return calendar  # A chain may share one already conformed calendar across all layers
    return calendar.select(
        col("date_key").cast("long").alias("date_id"),
        "full_date",
        col("day_name").alias("day_of_week"),
        (col("day_of_week") + 1).alias("day_number"),
        "week_number",
        "fiscal_week",
        col("month").alias("month_number"),
        "month_name",
        "quarter",
        "year",
        col("is_weekend").cast("boolean"),
        col("is_bank_holiday").cast("boolean"),
        "fiscal_year",
    )
