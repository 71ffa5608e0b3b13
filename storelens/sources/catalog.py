"""Warehouse layer paths and the catalog namespaces that expose them to SQL clients."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from storelens.schema import BRONZE_SCHEMAS, STAR_SCHEMAS, Star
from storelens.sources.files import SharedPath
from storelens.sources.scratch import shared_folder
from storelens.sources.tables import create_small_df

LAYERS = ("bronze", "silver", "gold")

_COLUMN_DEFAULTS = {
    "load_timestamp": "convert_timezone('UTC', localtimestamp())",
    "data_quality_flag": "'PENDING'",
}


@dataclass(frozen=True)
class Warehouse:
    """Directory layout under a warehouse root."""

    root: str

    @property
    def bronze(self) -> str:
        """Path to the raw data, written only by ingestion jobs."""
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        """Path to the rows that passed the data quality rules, stored as a star schema."""
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        """Path to the reporting star schema, written only through the quality gate."""
        return f"{self.root}/gold"

    @property
    def quarantine(self) -> str:
        """Path to the rejected rows and their rejection reasons."""
        return f"{self.root}/quarantine"


def create_layers(
    spark: SparkSession,
    warehouse: Warehouse,
    schemas: Mapping[str, str] = BRONZE_SCHEMAS,
) -> None:
    """Create the three namespaces and the empty, typed bronze tables if they do not exist."""
    for layer in LAYERS:
        create_layer(spark, warehouse, layer)
    for table, schema in schemas.items():
        table_path = _layer_folder(spark, warehouse, "bronze") / table
        table_path.make_folder()
        _create_table(
            spark, f"bronze.`{table}`", StructType.fromDDL(schema), table_path
        )


def create_layer(spark: SparkSession, warehouse: Warehouse, layer: str) -> None:
    """Create a layer's namespace if missing. Raise if it belongs to another warehouse."""
    layer_path = _layer_folder(spark, warehouse, layer)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer} LOCATION {_quote_path(layer_path)}")
    if (location := _get_layer_location(spark, layer)) != str(layer_path):
        raise ValueError(
            f"the catalog's {layer} layer lies at {location}, not at {layer_path}"
        )


def session_warehouse(spark: SparkSession) -> Warehouse:
    """Return the warehouse registered in the catalog, or fall back to a per-application one."""
    if bronze_location := _get_layer_location(spark, "bronze"):
        return Warehouse(bronze_location.rpartition("/")[0])
    return Warehouse(
        f"{shared_folder(spark)}/warehouse-{spark.sparkContext.applicationId}"
    )


def register_tables(spark: SparkSession, folder: str, tables: Iterable[str]) -> None:
    """Register or refresh tables in the catalog. No-op unless ``folder`` is a registered layer."""
    layer_path = SharedPath(spark, SharedPath(spark, folder).uri())
    layer = str(layer_path).rpartition("/")[2]
    if layer not in LAYERS or _get_layer_location(spark, layer) != str(layer_path):
        return
    for table in tables:
        name = f"{layer}.`{table}`"
        schema = spark.read.parquet(str(layer_path / table)).schema
        if spark.catalog.tableExists(name):
            spark.catalog.refreshTable(name)
            if spark.table(name).schema.simpleString() == schema.simpleString():
                continue
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} has new columns, but dropping it would remove its files"
                )
            spark.sql(f"DROP TABLE {name}")
        _create_table(spark, name, schema, layer_path / table)


def register_layer(spark: SparkSession, warehouse: Warehouse, layer: str) -> None:
    """Register a layer's existing tables as ``layer.table``. Call ``create_layers`` first."""
    path = _layer_folder(spark, warehouse, layer)
    register_tables(
        spark, str(path), [name for name in STAR_SCHEMAS if (path / name).names()]
    )


def describe_layer(spark: SparkSession, layer: str) -> DataFrame:
    """Return catalog metadata for the layer's six tables, with one row per column."""
    columns = [
        (table, position, name, "timestamp" if dtype.startswith("timestamp") else dtype)
        for table in STAR_SCHEMAS
        for position, (name, dtype) in enumerate(
            spark.table(f"{layer}.{table}").dtypes, start=1
        )
    ]
    schema = (
        "table_name string, column_position int, column_name string, data_type string"
    )
    return create_small_df(spark, columns, schema)


def run_sql(star: Star, query: str) -> DataFrame:
    """Register the star schema tables as temp views and run a Spark SQL query."""
    tables = dict(star)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return next(iter(tables.values())).sparkSession.sql(query)


def _get_layer_location(spark: SparkSession, layer: str) -> str | None:
    if not spark.catalog.databaseExists(layer):
        return None
    details = dict(spark.sql(f"DESCRIBE SCHEMA {layer}").collect())
    return SharedPath(spark, unquote(details["Location"])).uri()


def _create_table(
    spark: SparkSession, name: str, schema: StructType, path: SharedPath
) -> None:
    columns = ", ".join(map(_column_definition, schema))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION {_quote_path(path)}"
    )


def _column_definition(field: StructField) -> str:
    definition = f"`{field.name}` {field.dataType.simpleString()}"
    default = _COLUMN_DEFAULTS.get(field.name)
    return f"{definition} DEFAULT {default}" if default else definition


def _layer_folder(spark: SparkSession, warehouse: Warehouse, layer: str) -> SharedPath:
    """Return the layer's fully qualified path.

    The catalog would resolve a relative path against its own warehouse directory.
    """
    return SharedPath(spark, SharedPath(spark, getattr(warehouse, layer)).uri())


def _quote_path(path: SharedPath) -> str:
    return "'" + str(path).replace("\\", "\\\\").replace("'", "\\'") + "'"
