"""Stream till files into bronze, using the file registry to skip redelivered files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from storelens.plans.till_ingest import TillIngest
from storelens.sources.text import number_blocks, with_file_block
from storelens.streaming.feeds import start_foreach_batch, read_file_stream


def start_till_lines_stream(
    lines: DataFrame,
    ingest: TillIngest,
    loaded_at: datetime | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Ingest a stream of numbered lines. Each till file must arrive in a single micro-batch."""
    return start_foreach_batch(
        lines,
        ingest.files,
        lambda batch_df, _: ingest.load(batch_df, loaded_at),
        trigger_interval,
    )


def start_till_folder_stream(
    spark: SparkSession,
    landing_dir: str,
    ingest: TillIngest,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Ingest raw CSV files as they arrive in a landing directory."""
    blocks = with_file_block(
        read_file_stream(spark, landing_dir, "value string", file_format="text")
    )

    def load_batch(batch_df: DataFrame, _: str) -> None:
        ingest.load(number_blocks(batch_df))

    return start_foreach_batch(blocks, ingest.files, load_batch, trigger_interval)
