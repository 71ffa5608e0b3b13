"""Load CSV extracts into tables, overwriting existing data."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from storelens.concurrency import run_concurrently
from storelens.operators.conform import add_load_metadata
from storelens.schema import EXTRACT_SCHEMAS
from storelens.sources.catalog import Warehouse, create_layer, register_tables
from storelens.sources.csv import (
    IrregularExtractError,
    DeferredCsvCheck,
    read_csv,
    extract_path,
)
from storelens.sources.files import SharedPath
from storelens.sources.tables import create_small_df, replace_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ManifestEntry:
    """A CSV extract and its target table. The schema is inferred if none is given."""

    path: str
    table: str
    schema: str | None = None


def build_folder_manifest(
    folder: str, schemas: Mapping[str, str | None] = EXTRACT_SCHEMAS
) -> list[ManifestEntry]:
    """Build the manifest for a folder containing one ``TABLE.csv`` per table in ``schemas``."""
    return [
        ManifestEntry(extract_path(folder, table), table, ddl)
        for table, ddl in schemas.items()
    ]


def load_from_manifest(
    spark: SparkSession,
    manifest: Sequence[ManifestEntry],
    target_dir: str,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Overwrite each manifest table in ``target_dir`` and return per-table and total row counts.

    A missing extract is skipped with a warning; any other failure aborts the job. In both cases
    the affected table is unchanged. If ``target_dir`` is a catalog layer, each new table is
    immediately queryable in SQL. If ``loaded_at`` is set, sales lines also get the two bronze
    audit columns.
    """
    if len({entry.table for entry in manifest}) < len(manifest):
        raise ValueError("a manifest may list each table only once")

    def write_extract(
        entry: ManifestEntry, check: DeferredCsvCheck | None = None
    ) -> int:
        df = read_csv(spark, entry.path, entry.schema, check)
        if loaded_at and entry.table == "fact_transactions":
            df = add_load_metadata(df, loaded_at)
        observation = Observation()
        observed_df = df.observe(observation, count("*").alias("rows"))
        replace_table(observed_df, f"{target_dir}/{entry.table}", check)
        return observation.get["rows"]

    def load_entry(entry: ManifestEntry) -> tuple[str, str, int]:
        if not SharedPath(spark, entry.path).exists():
            log.warning("%s not found; %s is left as it is", entry.path, entry.table)
            return entry.table, "MISSING", 0
        try:
            rows_loaded = write_extract(entry, DeferredCsvCheck())
        except IrregularExtractError as exc:
            log.info("%s is read again: %s", entry.path, exc)
            rows_loaded = write_extract(entry)
        register_tables(spark, target_dir, [entry.table])
        return entry.table, "LOADED", rows_loaded

    results = list(run_concurrently(load_entry, manifest).values())
    total_row = ("TOTAL", "TOTAL", sum(row_count for _, _, row_count in results))
    return create_small_df(
        spark,
        [*results, total_row],
        "table_name string, status string, rows_loaded long",
    )


def load_named_table(
    spark: SparkSession, entry: ManifestEntry, warehouse: Warehouse, layer: str
) -> DataFrame:
    """Load one extract into the catalog table ``layer.table``, creating the layer if needed."""
    create_layer(spark, warehouse, layer)
    return load_from_manifest(spark, [entry], getattr(warehouse, layer))
