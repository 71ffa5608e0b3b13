"""Import and export CSV with headers. Quotes are escaped by doubling, as spreadsheets expect.

Spark's CSV reader can either split files or parse multiline values, but not both, and the two
modes handle line endings differently. This module reads files as text instead, in parallel
regardless of size, and applies a single rule: a record ends at an unquoted LF or CRLF, and
unquoted blank lines are skipped. Quoted content is preserved byte for byte.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Callable, Mapping, Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    expr,
    from_csv,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    raise_error,
    replace,
    sort_array,
    split,
    struct,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from storelens.concurrency import run_concurrently
from storelens.sources.files import SharedPath
from storelens.sources.scratch import checkpoint_rows

ROWS_PER_FILE = 2_000_000
# Gzip is not splittable, so write many small part files to keep reads parallel.
ROWS_PER_GZIP_FILE = 250_000

_PLAIN_WRITE_OPTIONS = {"maxRecordsPerFile": ROWS_PER_FILE}
_GZIP_WRITE_OPTIONS = {
    "maxRecordsPerFile": ROWS_PER_GZIP_FILE,
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
}

_QUOTED_PREFIX_PATTERN = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'^(?:(?:{_QUOTED_PREFIX_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_PREFIX_PATTERN}\z'
)
_FIELD_PATTERN = rf'(?:{_QUOTED_PREFIX_PATTERN}"|[^",\n]*+)'
_VALID_RECORD_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"

# Inferable types, narrowest first, with the pattern their values must match.
_TYPE_PATTERNS = {
    "int": r"-?(0|[1-9]\d{0,8})",
    "bigint": r"-?(0|[1-9]\d{0,18})",
    "double": r"-?(0|[1-9]\d{0,14})(\.\d+)?([eE][-+]?\d+)?",
    "boolean": r"(?i)(true|false)",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\d[T ]\d\d:\S+",
}
# Values of these types can match the pattern and still be invalid, e.g. 2025-02-30.
_TYPES_REQUIRING_CAST = {"bigint", "date", "timestamp"}
# Maps each type to the narrower type that can be safely widened to it.
_NARROWER_TYPES = {"bigint": "int", "double": "int", "timestamp": "date"}
# Types whose values cannot contain a line break. Doubles and dates can, as they are trimmed.
_ONE_LINE_TYPES = {"byte", "short", "integer", "long", "decimal", "boolean"}


class IrregularExtractError(Exception):
    """A ``DeferredCsvCheck`` failed. Discard the rows and re-read the extract without one."""


class DeferredCsvCheck:
    """Lets ``read_csv`` validate an extract's lines in the same pass that parses them.

    Call it after all rows have been written and before the output is used.
    """

    def __init__(self) -> None:
        self._seen: Observation | None = None

    def watch(self, lines_df: DataFrame, is_irregular: Column) -> DataFrame:
        """Return ``lines_df`` with the ``is_irregular`` aggregate as an observed metric."""
        self._seen = Observation()
        return lines_df.observe(self._seen, is_irregular.alias("irregular"))

    def __call__(self) -> None:
        if self._seen and self._seen.get["irregular"]:
            raise IrregularExtractError(
                "a line leaves a quote open or repeats the header"
            )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    check: DeferredCsvCheck | None = None,
) -> DataFrame:
    """Read a CSV file or directory with headers. Without a schema, infer types from all values.

    An initial pass validates each file's header against the schema. The read fails if a value does
    not match its type, or if an unquoted value has a stray quote while other values span lines.

    If the schema has only integers, decimals and booleans, every valid record is a single line, so
    callers that can discard the output may pass ``check`` to skip the initial pass.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("text"),
    )
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = fields.names if fields else _read_first_header(lines_df)
    is_long_enough = octet_length("text") >= len(
        ",".join(columns)
    )  # Short lines skip the regex
    is_header = is_long_enough & col("text").rlike(rf"{_header_pattern(columns)}\z")
    if not fields:
        return _parse_with_inferred_schema(lines_df, is_header, columns)

    if check and all(field.dataType.typeName() in _ONE_LINE_TYPES for field in fields):
        files = lines_df.inputFiles()
        if _all_files_start_with(spark, files, _header_pattern(columns)):
            is_irregular = (count_if(is_header) != len(files)) | bool_or(
                _has_unclosed_quote()
            )
            observed_df = check.watch(lines_df.select("text"), is_irregular)
            return _parse_records(observed_df.filter(~is_header & ~_is_blank()), fields)
    return _parse_records(
        _extract_records(
            lines_df, is_header, *_inspect_lines(lines_df, is_header, columns)
        ),
        fields,
    )


def write_csv(df: DataFrame, path: str, *, compressed: bool = False) -> None:
    """Overwrite ``path`` with CSV files with headers. Values round-trip, but '' becomes null."""
    df.write.options(
        **(_GZIP_WRITE_OPTIONS if compressed else _PLAIN_WRITE_OPTIONS),
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    ).csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def extract_path(folder: str, table: str) -> str:
    """Return the path of a table's extract, either a single file or a directory of part files."""
    return f"{folder}/{table}.csv"


def export_tables(
    tables: Mapping[str, DataFrame], folder: str, *, compressed: bool = True
) -> None:
    """Write each table to a CSV extract named after it.

    Uncompressed CSV is several times larger than the stored table, so part files are gzipped
    unless ``compressed`` is false. ``read_csv`` supports both formats.
    """

    def export_table(name: str) -> None:
        write_csv(tables[name], extract_path(folder, name), compressed=compressed)

    run_concurrently(export_table, tables)


def _is_blank() -> Column:
    """Match blank lines. Trimming is slow, so only trim lines that sort before all visible text."""
    return (col("text") < "!") & (btrim("text", lit(" \t\r")) == "")


def _has_unclosed_quote() -> Column:
    return col("text").contains('"') & col("text").rlike(_UNCLOSED_QUOTE_PATTERN)


def _optionally_quoted_pattern(name: str) -> str:
    return '"?' + re.escape(name.replace('"', '""')) + '"?'


def _header_pattern(columns: Sequence[str]) -> str:
    return rf"(?i)^{','.join(map(_optionally_quoted_pattern, columns))}\r?"


def _read_first_header(lines_df: DataFrame) -> list[str]:
    header_row = lines_df.filter((col("block") == 0) & ~_is_blank()).first()
    if header_row is None:
        raise ValueError("an extract without a header needs a schema")
    return next(csv.reader([header_row.text]))


def _all_files_start_with(
    spark: SparkSession, files: Sequence[str], pattern: str
) -> bool:
    """Return whether every file's first line matches ``pattern``, reading only leading bytes."""
    max_bytes = len(pattern.encode())  # The pattern is longer than any line it matches

    def has_header(file: str) -> bool:
        try:
            prefix = SharedPath(spark, unquote(file)).read_start(max_bytes)
        except (
            Py4JJavaError
        ):  # The full scan reports or skips this file, depending on Spark config
            return False
        line, newline, _ = prefix.decode("utf-8-sig", "replace").partition("\n")
        return bool(newline and re.fullmatch(pattern, line, re.ASCII))

    return all(run_concurrently(has_header, files).values())


def _inspect_lines(
    lines_df: DataFrame,
    is_header: Column,
    columns: Sequence[str],
    scan_action: Callable[[DataFrame], None] | None = None,
) -> tuple[bool, bool]:
    """Validate headers and return ``(has_multiline, has_repeated_header)``.

    ``scan_action`` is an action that already scans every line. If each file's first line is the
    header, both flags are collected as observed metrics during that action, avoiding an extra pass.
    """
    if scan_action:
        paths = lines_df.inputFiles()
        if _all_files_start_with(
            lines_df.sparkSession, paths, _header_pattern(columns)
        ):
            observation = Observation()
            has_multiline = bool_or(_has_unclosed_quote()).alias("spans")
            header_count = count_if(is_header).alias("headers")
            scan_action(
                lines_df.select("text").observe(
                    observation, has_multiline, header_count
                )
            )
            return bool(observation.get["spans"]), observation.get["headers"] != len(
                paths
            )
        scan_action(lines_df)

    file_stats_df = (
        lines_df.filter(~_is_blank())
        .groupBy("file", "block")
        .agg(
            min_by(is_header, "serial").alias("headed"),
            count_if(is_header).alias("headers"),
            bool_or(_has_unclosed_quote()).alias("spans"),
        )
        .groupBy("file")
        .agg(
            min_by("headed", "block").alias("headed"),
            F.sum("headers").alias("headers"),
            bool_or("spans").alias("spans"),
        )
    )
    invalid_file, has_multiline, header_count = file_stats_df.selectExpr(
        "min(file) FILTER (WHERE NOT headed)", "bool_or(spans)", "max(headers)"
    ).first()
    if invalid_file:
        raise ValueError(
            f"{invalid_file} does not start with the header {','.join(columns)}"
        )
    return bool(has_multiline), (header_count or 0) > 1


def _extract_records(
    lines_df: DataFrame,
    is_header: Column,
    has_multiline: bool,
    has_repeated_header: bool,
) -> DataFrame:
    """Return the raw records, excluding blank lines and each file's header."""
    records_df = _merge_multiline_records(lines_df) if has_multiline else lines_df
    data_df = records_df.filter(~is_header & ~_is_blank())
    if has_repeated_header:
        row_number = F.row_number().over(
            Window.partitionBy("file").orderBy("block", "serial")
        )
        header_matches_df = records_df.filter(is_header).withColumn("place", row_number)
        data_df = data_df.union(header_matches_df.filter("place > 1").drop("place"))
    return data_df.select("text")


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble multiline records, including those that cross file block boundaries.

    The first and last lines of such a record have an odd number of quotes, so a running count of
    those lines assigns each line to its record. Blocks without multiline records skip the sort.
    """
    quote_count = octet_length("text") - octet_length(replace("text", lit('"')))
    flagged_df = checkpoint_rows(lines_df.withColumn("odd", quote_count % 2))
    block_keys = ["file", "block"]
    count_through_block = F.sum("in_block").over(
        Window.partitionBy("file").orderBy("block")
    )
    multiline_blocks_df = (
        flagged_df.groupBy(*block_keys)
        .agg(F.sum("odd").alias("in_block"))
        .withColumn("before", count_through_block - col("in_block"))
        .filter("in_block > 0 OR before % 2 = 1")
    )
    # Safe to broadcast: at most one row per input split, and Spark already lists those.
    multiline_blocks_df = broadcast(multiline_blocks_df)
    running_count = col("before") + F.sum("odd").over(
        Window.partitionBy(*block_keys).orderBy("serial")
    )
    counted_df = flagged_df.join(multiline_blocks_df, block_keys).withColumn(
        "count", running_count
    )
    is_multiline = expr("odd = 1 OR count % 2 = 1")

    sorted_lines = sort_array(collect_list(struct("block", "serial", "text")))
    record_text = array_join("parts.text", "\n")
    quote_error = raise_error(concat(lit("unbalanced quotes in "), "file"))
    merged_df = (
        counted_df.filter(is_multiline)
        .groupBy("file", expr("(count + 1) div 2"))
        .agg(sorted_lines.alias("parts"))
        .select(
            "file",
            col("parts")[0]["block"],
            col("parts")[0]["serial"],
            when(record_text.rlike(_VALID_RECORD_PATTERN), record_text).otherwise(
                quote_error
            ),
        )
    )
    unaffected_df = flagged_df.join(
        multiline_blocks_df, block_keys, "left_anti"
    ).select(lines_df.columns)
    return unaffected_df.union(
        counted_df.filter(~is_multiline).select(lines_df.columns)
    ).union(merged_df)


def _values(text: Column, schema: StructType, mode: str) -> Column:
    record = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    options = {"escape": '"', "mode": mode}
    return from_csv(record, schema.toNullable().toDDL(), options).alias("values")


def _parse_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    return records_df.select(_values(col("text"), schema, "FAILFAST")).select(
        "values.*"
    )


def _parse_with_inferred_schema(
    lines_df: DataFrame, is_header: Column, columns: Sequence[str]
) -> DataFrame:
    """Parse each column as the narrowest type that fits all its values, falling back to string.

    Types for complete single-line records are inferred during the inspection pass. Only the
    remaining records, such as multiline ones, need an additional pass.
    """
    text, num_columns, detected_types = col("text"), len(columns), []

    def is_complete_record(line: Column) -> Column:
        return line.rlike(
            rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_columns - 1}}}+\r?\z"
        )

    def infer_single_line_types(df: DataFrame) -> None:
        # Keep other lines as nulls, because Spark loses observed metrics if no rows remain.
        flagged_df = df.filter(~_is_blank()).withColumn(
            "doubt", ~is_complete_record(text)
        )
        masked_df = flagged_df.withColumn(
            "text", when(~col("doubt") & ~is_header, text)
        )
        detected_types.extend(_detect_value_types(masked_df, num_columns, "PERMISSIVE"))

    has_multiline, has_repeated_header = _inspect_lines(
        lines_df, is_header, columns, infer_single_line_types
    )
    records_df = _extract_records(
        lines_df, is_header, has_multiline, has_repeated_header
    )
    if has_multiline:
        records_df = checkpoint_rows(records_df)
    if has_repeated_header or any(row.doubt for row in detected_types):
        remaining_df = records_df.filter(
            text.contains("\n") | is_header | ~is_complete_record(text)
        )
        has_embedded_record = text.contains("\n") & exists(
            split(text, "\n"), is_complete_record
        )
        remaining_types = _detect_value_types(
            remaining_df.withColumn("doubt", has_embedded_record), num_columns
        )
        detected_types.extend(remaining_types)
        if any(
            row.doubt for row in remaining_types
        ):  # A line inside a value was read as a record
            detected_types = _detect_value_types(
                records_df.withColumn("doubt", lit(False)), num_columns
            )

    def resolve_column_type(position: int) -> DataType:
        dtypes = {row.kind for row in detected_types if row.pos == position} - {"void"}
        dtypes -= set(map(_NARROWER_TYPES.get, dtypes))
        return DataType.fromDDL(dtypes.pop() if len(dtypes) == 1 else "string")

    fields = [
        StructField(name, resolve_column_type(i)) for i, name in enumerate(columns)
    ]
    return _parse_records(records_df, StructType(fields))


def _detect_value_types(
    records_df: DataFrame, num_columns: int, mode: str = "FAILFAST"
) -> list[Row]:
    """Collect distinct rows of column index (``pos``), value type (``kind``) and ``doubt`` flag."""
    string_schema = StructType(
        [StructField(f"c{i}", StringType()) for i in range(num_columns)]
    )
    parsed_df = records_df.select("doubt", _values(col("text"), string_schema, mode))
    values_df = parsed_df.select("doubt", posexplode(array("values.*")))
    value = col("col")

    def matches_type(dtype: str) -> Column:
        matches_pattern = value.rlike(rf"^{_TYPE_PATTERNS[dtype]}\z")
        return (
            matches_pattern & value.try_cast(dtype).isNotNull()
            if dtype in _TYPES_REQUIRING_CAST
            else matches_pattern
        )

    candidate_types = (when(matches_type(dtype), dtype) for dtype in _TYPE_PATTERNS)
    narrowest_type = coalesce(
        when(value.isNull(), "void"), *candidate_types, lit("string")
    )
    return (
        values_df.select("pos", narrowest_type.alias("kind"), "doubt")
        .distinct()
        .collect()
    )
