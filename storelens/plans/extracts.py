"""Write one extract folder per manager, containing only that manager's stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2

from storelens.operators.performance import normalize_manager_email, manager_weeks
from storelens.operators.sizing import repartition_by_store
from storelens.schema import STORE_WEEK, Star
from storelens.sources.scratch import checkpoint_rows


def write_manager_extracts(star: Star, output_dir: str) -> DataFrame:
    """Overwrite all extracts, removing those of former managers, and return the rows written.

    Access can be granted per folder. Folders are named by a hash of the email address, so every
    address yields a valid name and directory listings do not expose addresses.
    """
    extract_rows = checkpoint_rows(repartition_by_store(manager_weeks(star)))
    (
        extract_rows.withColumn("extract", _folder_name(col("manager")))
        .sortWithinPartitions("extract", *STORE_WEEK)
        .write.option("partitionOverwriteMode", "static")
        .parquet(output_dir, mode="overwrite", partitionBy="extract")
    )
    return extract_rows


def manager_extract_path(spark: SparkSession, output_dir: str, email: str) -> str:
    """Return the path of a manager's extract, ignoring case and padding in the email address."""
    email_hash = (
        spark.range(1)
        .select(_folder_name(normalize_manager_email(lit(email))))
        .first()[0]
    )
    return f"{output_dir}/extract={email_hash}"


def _folder_name(manager_email: Column) -> Column:
    return sha2(manager_email, 256)
