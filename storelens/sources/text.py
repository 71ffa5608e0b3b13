"""Read raw text files with line numbers, for validating point-of-sale files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from storelens.sources.scratch import checkpoint_rows

_BLOCK_KEYS = ["file_name", "file_block_start"]


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of text files as ``file_name``, 1-based ``line_no`` and ``line_text``."""
    return number_blocks(with_file_block(spark.read.text(path)))


def with_file_block(text_df: DataFrame) -> DataFrame:
    """Return each line of a batch or streaming text source with its file name and block offset."""
    return text_df.select(
        *(f"_metadata.{name}" for name in _BLOCK_KEYS), col("value").alias("line_text")
    )


def number_blocks(blocks_df: DataFrame) -> DataFrame:
    """Assign per-file line numbers to the output of ``with_file_block``.

    Large files are split into blocks read by separate tasks. Each task numbers its own lines, and
    those numbers are then offset by the line counts of the file's preceding blocks.
    """
    lines_df = checkpoint_rows(
        blocks_df.withColumn("serial", monotonically_increasing_id())
    )
    running_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("file_block_start")
    )
    offsets_df = (
        lines_df.groupBy(*_BLOCK_KEYS)
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(*_BLOCK_KEYS, (running_count - col("last_serial")).alias("shift"))
    )
    # Spark reports URI-encoded file names, in which spaces are escaped but plus signs are not.
    file_name = url_decode(replace("file_name", lit("+"), lit("%2B")))
    return lines_df.join(offsets_df, _BLOCK_KEYS).select(
        file_name.alias("file_name"),
        (col("serial") + col("shift")).alias("line_no"),
        "line_text",
    )
