"""Readers for a snapshot: a folder of Parquet tables with a retail chain's data at three stages.

star      dim_date, dim_store, dim_product, fact_transactions, fact_labour, fact_shrinkage
bronze    bronze_store, bronze_product, bronze_transactions, bronze_labour, bronze_shrinkage
landing   till_export
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from storelens.schema import BRONZE_SCHEMAS, STAR_SCHEMAS, TILL_LINES_SCHEMA, Star
from storelens.sources.files import SharedPath
from storelens.sources.tables import read_star, read_table

AS_OF_DATE = date(2025, 5, 31)
LOAD_TIME = datetime(2025, 5, 31, 23, 59, 59)
STAR_END = date(2024, 12, 31)
FEED_START = date(2025, 1, 1)

FEEDS = {
    "dim_store": "bronze_store",
    "dim_product": "bronze_product",
    "fact_transactions": "bronze_transactions",
    "fact_labour": "bronze_labour",
    "fact_shrinkage": "bronze_shrinkage",
}


def star(spark: SparkSession, data_dir: str) -> Star:
    """Read the star tables from a snapshot, or a layer like gold, whose till ids stay strings."""
    if SharedPath(spark, f"{data_dir}/fact_transactions").exists():
        return read_star(spark, data_dir)
    return Star(lambda name: read_table(spark, data_dir, name, STAR_SCHEMAS[name]))


def bronze(spark: SparkSession, data_dir: str) -> Star:
    """Read the five bronze feeds, keyed by table name, plus the star schema's date dimension."""
    schemas = BRONZE_SCHEMAS | {"dim_date": STAR_SCHEMAS["dim_date"]}
    return Star(
        lambda name: read_table(spark, data_dir, FEEDS.get(name, name), schemas[name])
    )


def read_till_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw till file lines awaiting ingestion."""
    return read_table(spark, data_dir, "till_export", TILL_LINES_SCHEMA)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Call this only after all arithmetic is done."""
    select_exprs = (
        f"CAST(c{i} AS double)" if dtype.startswith("decimal") else f"c{i}"
        for i, (_, dtype) in enumerate(df.dtypes)
    )
    # Select by position, since user-supplied SQL may produce duplicate column names.
    positional_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    return positional_df.selectExpr(*select_exprs).toDF(*df.columns)
