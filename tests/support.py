"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storelens.operators.calendar import STAR_PERIOD, star_calendar
from storelens.schema import STAR_SCHEMAS, Star

TILL_HEADER = (
    "transaction_id,store_id,product_id,transaction_date,transaction_hour,quantity,unit_price,"
    "net_sales_value,transaction_type"
)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(owner: object, step: str, call: int = 1) -> Iterator[None]:
    """Simulate a crash in the enclosed job just before its n-th call to ``step`` on ``owner``."""
    call_counter = count(1)
    original = getattr(owner, step)

    def crash_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with patch.object(owner, step, crash_on_nth_call), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


def data_dir(scale: str) -> str:
    """Return the path of the shared snapshot for the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(schema: str, columns: str = "", rows=()) -> pa.Table:
    """Build an Arrow table with the full schema, filling columns not provided with nulls.

    Decimals may be given as numbers, and dates and timestamps as ISO strings.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def coerce(name, value):
        dtype = arrow_schema.field(name).type
        if value is not None and pa.types.is_decimal(dtype):
            return Decimal(str(value))
        if isinstance(value, str) and pa.types.is_temporal(dtype):
            return (date if pa.types.is_date(dtype) else datetime).fromisoformat(value)
        return value

    names = columns.split() or arrow_schema.names
    records = [
        {n: coerce(n, v) for n, v in zip(names, row, strict=True)} for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(schema: str, columns: str = "", rows=()) -> DataFrame:
    """Return the result of ``make_arrow_table`` as a DataFrame."""
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, columns, rows), schema
    )


def make_star(schemas=STAR_SCHEMAS, **tables: tuple[str, list] | DataFrame) -> Star:
    """Build a star schema from a DataFrame or (columns, rows) pair per table.

    Omitted tables are empty, except ``dim_date``, which defaults to a 2024 to 2025 calendar.
    """

    def load_table(name: str) -> DataFrame:
        if name == "dim_date" and name not in tables:
            return star_calendar(SparkSession.active(), *STAR_PERIOD)
        spec = tables.get(name, ())
        return spec if isinstance(spec, DataFrame) else table(schemas[name], *spec)

    return Star(load_table)


def make_mini_star() -> Star:
    """Build a three-store star schema small enough to verify every report by hand."""
    return make_star(
        dim_store=(
            "store_id store_name region",
            [(1, "Alpha", "North"), (2, "Beta", "South"), (3, "Gamma", "South")],
        ),
        dim_product=(
            "product_id product_name category subcategory",
            [(1, "Tea", "Ambient", "Hot"), (2, "Milk", "Fresh", "Dairy")],
        ),
        fact_transactions=(
            "transaction_id date_id store_id product_id quantity unit_price",
            [
                (1, 20240102, 1, 1, 10, 5),
                (2, 20240102, 1, 2, 25, 2),
                (3, 20240108, 1, 1, 20, 5),
                (4, 20240122, 1, 2, 150, 2),
                (5, 20240102, 2, 1, 80, 5),
                (5, 20240102, 2, 9999, 10, 10),
                (7, 20240115, 2, 2, 1, 0),
            ],
        ),
        fact_labour=(
            "date_id store_id hours_worked total_labour_cost",
            [
                (20240102, 1, 1, 14),
                (20240108, 1, 1, 14),
                (20240122, 1, 4, 48),
                (20240102, 2, 1, 12),
                (20240115, 2, 1, 12),
            ],
        ),
        fact_shrinkage=(
            "date_id store_id shrinkage_value shrinkage_units cause_code",
            [
                (20240102, 1, 1.5, 1, "THEFT"),
                (20240103, 1, 9, 4, "WASTE"),
                (20240102, 2, 6, 2, "THEFT"),
                (20240102, 2, 6, 3, "WASTE"),
            ],
        ),
    )


def list_parquet_files(folder: Path) -> set[Path]:
    """Return the Parquet files under a folder. A rewrite always produces new file names."""
    return set(folder.rglob("part-*.parquet"))


@contextmanager
def counting_rows(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Count the rows the enclosed jobs read from and write to files, using a Spark event log."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    counts = Counter()
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    log_name = f"events-{uuid4().hex}"
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield counts
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / log_name).read_text().splitlines()):
        if metrics := event.get("Task Metrics"):
            counts["read"] += metrics["Input Metrics"]["Records Read"]
            counts["written"] += metrics["Output Metrics"]["Records Written"]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_multiset(df: DataFrame, columns: str = "") -> Counter:
    """Collect rows as a multiset of tuples: decimals as floats, dates and times as ISO strings."""

    def normalise(value):
        if isinstance(value, Decimal):
            return float(value)
        return str(value) if isinstance(value, date) else value

    rows = df.select(columns.split() or "*").collect()
    return Counter(tuple(map(normalise, row)) for row in rows)


def assert_rows(df: DataFrame, columns: str, expected) -> None:
    """Assert that the selected columns contain exactly the expected rows, in any order."""
    assert collect_multiset(df, columns) == Counter(expected)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in a snapshot."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that columns, types and rows match the DuckDB query; compare doubles to 12 digits."""
    actual, expected = df.toArrow(), connect_duckdb(folder).sql(sql).to_arrow_table()
    assert {f.name: f.type for f in actual.schema} == {
        f.name: f.type for f in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, _ in sort_keys:
        if actual[name].equals(expected[name]):
            continue
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        for i, (actual_value, expected_value) in enumerate(pairs):
            both_floats = isinstance(actual_value, float) and isinstance(
                expected_value, float
            )
            is_close = both_floats and math.isclose(
                actual_value, expected_value, rel_tol=1e-12, abs_tol=1e-11
            )
            assert (
                is_close or actual_value == expected_value
            ), f"{name}: {actual.slice(i, 1).to_pylist()} != {expected.slice(i, 1).to_pylist()}"
