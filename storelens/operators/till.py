"""Validate the lines of raw till files against the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    get,
    lit,
    sort_array,
    transform,
    when,
)
from pyspark.sql.types import StructType

from storelens.functions.csv_fields import field_text, split_fields, strict_cast
from storelens.operators.joins import lookup_join
from storelens.schema import EXTRACT_SCHEMAS
from storelens.sources.scratch import checkpoint_rows

MAX_LENGTHS = {"transaction_id": 12, "transaction_type": 10}


def validate_till_lines(lines_df: DataFrame) -> DataFrame:
    """Return one row per record, with its typed values and a rejection ``reason`` if invalid.

    Line 1 of a file must name exactly the declared columns, in any order, and later lines are
    mapped by that header. Blank lines are skipped and redelivered lines are deduplicated.

        BAD_HEADER  the file's header is missing or does not match the schema
        BAD_SHAPE   the quoting is malformed or the number of fields is wrong
        BAD_VALUE   a value has a bad type or length; ``bad_column`` is the first in schema order
    """
    schema = StructType.fromDDL(EXTRACT_SCHEMAS["fact_transactions"])
    columns = schema.names
    records_df = lines_df.filter("line_no > 1 AND trim(line_text) <> ''").distinct()
    split_df = lookup_join(
        records_df,
        checkpoint_rows(_parse_header_positions(lines_df, columns)),
        "file_name",
        "left",
    ).withColumn("fields", split_fields(col("line_text")))

    text_cols = {name: col(f"{name}_text") for name in columns}
    text_exprs = {
        f"{name}_text": field_text(get("fields", col("positions")[i]))
        for i, name in enumerate(columns)
    }
    cast_exprs = {
        f.name: strict_cast(text_cols[f.name], f.dataType, MAX_LENGTHS.get(f.name))
        for f in schema
    }
    parse_error = when(col("positions").isNull(), "BAD_HEADER").when(
        ~array_size("fields").eqNullSafe(len(columns)), "BAD_SHAPE"
    )
    invalid_cols = (
        when(text_cols[name].isNotNull() & col(name).isNull(), name) for name in columns
    )
    reason = coalesce(parse_error, when(col("bad_column").isNotNull(), "BAD_VALUE"))
    return (
        split_df.withColumns(text_exprs)
        .withColumns(cast_exprs)
        .withColumn("bad_column", when(parse_error.isNull(), coalesce(*invalid_cols)))
        .select(
            *columns,
            "file_name",
            "line_no",
            reason.alias("reason"),
            "bad_column",
            "line_text",
        )
    )


def _parse_header_positions(lines_df: DataFrame, columns: list[str]) -> DataFrame:
    """Return the zero-based position of each declared column, per file with a valid header."""
    header = transform(split_fields(col("line_text")), field_text)
    positions = array(
        *(array_position("header", name).cast("int") - 1 for name in columns)
    )
    return (
        lines_df.filter("line_no = 1")
        .select("file_name", header.alias("header"))
        .distinct()
        .filter(sort_array("header") == lit(sorted(columns)))
        .select("file_name", positions.alias("positions"))
    )
