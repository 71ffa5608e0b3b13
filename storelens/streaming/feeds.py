"""Read a landing directory as a stream and process its micro-batches with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from storelens.sources.files import SharedPath
from storelens.sources.revisable import JournaledTable


def read_file_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: str,
    files_per_batch: int | None = 10_000,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a landing directory as a file stream with an explicit schema.

    Each micro-batch reads up to ``files_per_batch`` files, or all available files if it is None.
    """
    SharedPath(
        spark, landing_dir
    ).make_folder()  # The job may start before the first file arrives
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).load(landing_dir, file_format, **options)


def start_foreach_batch(
    stream_df: DataFrame,
    target: JournaledTable,
    process_batch: Callable[[DataFrame, str], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and a name that is stable across restarts."""
    checkpoint = SharedPath(target.spark, _get_checkpoint_path(target.path))
    if target.holds("batch-0") and not checkpoint.exists():
        # Batch IDs would restart at 0, so new batches would be mistaken for replays and skipped.
        raise FileNotFoundError(
            f"{target.path} has been fed before, but {checkpoint} is gone"
        )
    writer = stream_df.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(df, f"batch-{batch_id}")
    )
    return start_stream(writer, target.path, trigger_interval)


def start_stream(
    writer: DataStreamWriter, target_path: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a streaming query, checkpointing to ``<target_path>.checkpoint``.

    With a ``trigger_interval`` such as '10 minutes', the query keeps running. Otherwise it
    processes all available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.trigger(**trigger)
        .option("checkpointLocation", _get_checkpoint_path(target_path))
        .start()
    )


def _get_checkpoint_path(target_path: str) -> str:
    return f"{target_path.rstrip('/')}.checkpoint"
