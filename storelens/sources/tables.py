"""Read and write path-based Parquet tables. A star schema or layer is a directory of tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from storelens.concurrency import run_concurrently
from storelens.schema import Star
from storelens.sources.files import ScratchFolder, SharedPath

# Spark readers ignore names that start with an underscore.
_DRAFT, _READY = "_draft", "_ready.json"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read ``folder/name.parquet`` or ``folder/name``. Passing a schema avoids a footer read."""
    path = f"{folder}/{name}.parquet"
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(
        path if SharedPath(spark, path).exists() else f"{folder}/{name}"
    )


def read_star(spark: SparkSession, folder: str) -> Star:
    """Read the six star schema tables in ``folder`` using their stored schemas."""
    return Star(partial(read_table, spark, folder))


def create_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new table and read it back. Fail if ``path`` already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_table(
    rows: DataFrame, path: str, check: Callable[[], None] | None = None
) -> DataFrame:
    """Overwrite one table's schema and data and read it back. See ``replace_tables``."""
    folder, _, name = SharedPath(rows.sparkSession, path).uri().rpartition("/")
    return replace_tables({name: rows}, folder, check)[name]


def replace_tables(
    tables: Mapping[str, DataFrame],
    folder: str,
    check: Callable[[], None] | None = None,
) -> dict[str, DataFrame]:
    """Overwrite multiple tables in ``folder`` and read them back.

    All new tables are staged before any existing table is modified, so they may be derived from
    the existing tables, and a failed write changes nothing. Staged files are then moved into
    place, not copied. ``check`` runs just before the move and can abort it by raising.
    """
    spark = next(iter(tables.values())).sparkSession
    resume_table_replacement(spark, folder, tables)
    staging_dir = ScratchFolder(spark, folder, _DRAFT)
    try:
        run_concurrently(
            lambda name: create_table(tables[name], f"{staging_dir}/{name}"), tables
        )
        if check:
            check()
    except Exception:
        staging_dir.remove()
        raise
    schemas = {name: df.schema.toNullable().toDDL() for name, df in tables.items()}
    (staging_dir / _READY).write_json(schemas)
    _commit_staged_tables(spark, staging_dir, folder, schemas)
    staging_dir.remove()
    return {
        name: spark.read.schema(schemas[name]).parquet(f"{folder}/{name}")
        for name in tables
    }


def resume_table_replacement(
    spark: SparkSession, folder: str, tables: Collection[str]
) -> None:
    """Complete any replacement of these tables that was interrupted while moving files."""
    for name in SharedPath(spark, folder).names():
        staging_dir = SharedPath(spark, f"{folder}/{name}")
        # Skip staging directories for other tables: they may belong to a running load, which
        # could delete its manifest mid-read.
        has_staged_table = name.startswith(_DRAFT) and any(
            (staging_dir / table).exists() for table in tables
        )
        if has_staged_table and (schemas := (staging_dir / _READY).read_json()):
            _commit_staged_tables(spark, staging_dir, folder, schemas)


def move_in(draft: SharedPath, target: SharedPath, empty: DataFrame | None) -> None:
    """Move staged data files into a table or partition. Safe to retry if interrupted.

    To overwrite the target, pass an ``empty`` DataFrame with the new schema. Pass None to append.
    """
    started_marker = draft / "_begun"
    if empty is not None and not started_marker.exists():
        if target.exists():
            writer = empty.write.option("partitionOverwriteMode", "static")
            writer.parquet(str(target), "overwrite")
        started_marker.make_folder()
    target.make_folder()
    for name in draft.names():
        if name.startswith("part-"):
            (draft / name).move_to(target / name)


def cast_to_schema(rows: DataFrame, schema: str | StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return rows.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in fields
        )
    )


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(lit(None).cast(fields).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_small_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame of job metadata, using Arrow to avoid starting Python workers."""
    fields = StructType.fromDDL(schema)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(fields.names)}
    return spark.createDataFrame(pa.table(columns), fields)


def _commit_staged_tables(
    spark: SparkSession, draft: SharedPath, folder: str, schemas: Mapping[str, str]
) -> None:
    def commit_table(name: str) -> None:
        move_in(
            draft / name,
            SharedPath(spark, f"{folder}/{name}"),
            create_empty_df(spark, schemas[name]),
        )
        spark.catalog.refreshByPath(f"{folder}/{name}")

    run_concurrently(commit_table, schemas)
    (draft / _READY).write_json({})
