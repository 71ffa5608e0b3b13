"""Data ingestion and promotion through the bronze, silver and gold layers of a new warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from storelens.functions.dates import date_from_id
from storelens.functions.money import zero_if_null
from storelens.operators import cleaning, conform, performance
from storelens.operators.profile import distinct_counts, profile_columns
from storelens.plans import promotion, reports
from storelens.plans.loads import build_folder_manifest, load_from_manifest
from storelens.plans.till_ingest import TillIngest
from storelens.queries.snapshot import (
    FEEDS,
    LOAD_TIME,
    AS_OF_DATE,
    cast_decimals_to_double,
    bronze,
    star,
    read_till_lines,
)
from storelens.schema import BRONZE_SCHEMAS, EXTRACT_SCHEMAS
from storelens.sources import catalog
from storelens.sources.csv import export_tables
from storelens.sources.scratch import work_folder
from storelens.sources.tables import (
    cast_to_schema,
    read_star,
    read_table,
    replace_tables,
)


def create_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the three layers and six bronze tables using the feed schemas; list their columns."""
    feed_schemas = {
        table: read_table(spark, data_dir, feed).schema.toDDL()
        for table, feed in FEEDS.items()
    }
    catalog.create_layers(
        spark, catalog.session_warehouse(spark), BRONZE_SCHEMAS | feed_schemas
    )
    return catalog.describe_layer(spark, "bronze")


def bronze_manifest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five feeds from CSV into bronze; the manifest's calendar is reported missing."""
    feeds = bronze(spark, data_dir)
    extracts_dir = work_folder(spark, "extracts")
    export_tables(
        {name: cast_to_schema(feeds[name], EXTRACT_SCHEMAS[name]) for name in FEEDS},
        extracts_dir,
    )
    return load_from_manifest(
        spark, build_folder_manifest(extracts_dir), _new_warehouse(spark).bronze
    )


def star_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star tables as CSV, reload them with schema inference and profile each column."""
    source = star(spark, data_dir)
    folder = work_folder(spark, "star")
    export_tables(source, f"{folder}/csv")
    load_from_manifest(
        spark,
        build_folder_manifest(f"{folder}/csv", dict.fromkeys(source)),
        f"{folder}/star",
    )
    loaded = read_star(spark, f"{folder}/star")

    def sum_text_length(table: str, column: str) -> Column:
        if dict(source[table].dtypes)[column] != "string":
            return lit(None).cast("long")
        return zero_if_null(F.sum(length(column)))

    def get_inferred_type(table: str, column: str) -> Column:
        return lit(dict(loaded[table].dtypes)[column])

    return profile_columns(
        loaded, text_length=sum_text_length, inferred_type=get_inferred_type
    )


def store_review_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five analyst reports from a star schema CSV export and count alerts by level."""
    folder = work_folder(spark, "review")
    export_tables(star(spark, data_dir), f"{folder}/csv")
    return reports.store_review_run(spark, f"{folder}/csv", folder)


def till_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw till files into bronze and return the ingested lines."""
    return cast_decimals_to_double(_load_till_files(spark, data_dir).lines())


def till_export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw till files and return the quarantined lines with their rejection reasons."""
    return _load_till_files(spark, data_dir).rejects()


def conform_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five feeds in the star schema; return row, null and distinct counts per column."""
    conformed = conform.conform_bronze(bronze(spark, data_dir))
    stored = replace_tables(
        {name: conformed[name] for name in FEEDS}, work_folder(spark, "star")
    )
    counts = distinct_counts(stored, unique=["transaction_id"])
    column_stats = profile_columns(stored).join(
        counts, ["table_name", "column_name"], "left"
    )
    return column_stats.fillna({"distinct_count": 0})


def silver_transactions(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Split the sales feed into silver and quarantine; return their union with quality flags."""
    flagged = cleaning.flag_transactions(bronze(spark, data_dir), as_of)
    silver, quarantined = promotion.split_by_flag(
        flagged, "fact_transactions", _new_warehouse(spark)
    )
    silver_with_date = silver.withColumn(
        "transaction_date", date_from_id(col("date_id"))
    )
    return cast_decimals_to_double(
        silver_with_date.select(quarantined.columns).union(quarantined)
    )


def silver_labour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split payroll into silver (one row per store-day) and quarantine; return their union."""
    flagged = cleaning.flag_labour(bronze(spark, data_dir))
    silver, quarantined = promotion.split_by_flag(
        flagged, "fact_labour", _new_warehouse(spark)
    )
    combined = silver.unionByName(conform.conform(quarantined, "fact_labour"))
    return cast_decimals_to_double(combined.drop("labour_id", "headcount"))


def gold_publish(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Publish the star tables to gold if all sixteen blocking rules pass; return rule results."""
    return promotion.gold_publish(star(spark, data_dir), _new_warehouse(spark), as_of)


def bronze_to_gold_run(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Clean, validate and publish the feeds to gold; return the labour KPI from gold."""
    gold = promotion.bronze_to_gold(
        bronze(spark, data_dir), _new_warehouse(spark), as_of
    )
    return cast_decimals_to_double(performance.weekly_costs(gold))


def _new_warehouse(spark: SparkSession) -> catalog.Warehouse:
    return catalog.Warehouse(work_folder(spark, "warehouse"))


def _load_till_files(spark: SparkSession, data_dir: str) -> TillIngest:
    ingest = TillIngest(spark, _new_warehouse(spark))
    ingest.load(read_till_lines(spark, data_dir), LOAD_TIME)
    return ingest
