"""Backfill a streaming job by replaying historical data into its landing directories in batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, when
from pyspark.sql.streaming import StreamingQuery

from storelens.sources.files import SharedPath
from storelens.streaming.feeds import read_file_stream


@dataclass(frozen=True, eq=False)
class BackfillSource:
    """Historical rows, their arrival order and an empty landing directory to replay them into."""

    rows: DataFrame
    arrival: Column
    folder: str

    def stream(self) -> DataFrame:
        """Stream the directory with one micro-batch per backfill batch, whatever its file count."""
        spark = self.rows.sparkSession
        if SharedPath(spark, self.folder).names():
            raise FileExistsError(
                f"{self.folder} is not empty, so rows could land twice"
            )
        return read_file_stream(
            spark, self.folder, self.rows.schema.toDDL(), files_per_batch=None
        )

    def instalments(self, num_batches: int) -> list[DataFrame]:
        """Split the rows into roughly equal batches by arrival order, keeping ties together."""
        quantiles = [i / num_batches for i in range(1, num_batches + 1)]
        bounds = (
            self.rows.agg(percentile_approx(self.arrival, quantiles, 100)).first()[0]
            or []
        )
        bounds_exceeded = (
            when(self.arrival > lit(bound), 1).otherwise(0) for bound in bounds[:-1]
        )
        batch_index = sum(bounds_exceeded, lit(0))
        return [self.rows.filter(batch_index == i) for i in range(num_batches)]


def backfill(
    start_query: Callable[..., StreamingQuery],
    *sources: BackfillSource,
    batches: int = 3,
) -> None:
    """Write one batch from each source, run the streaming query to completion, and repeat.

    Every run after the first resumes from the query's checkpoint.
    """
    streams = [source.stream() for source in sources]
    for batch_dfs in zip(
        *(source.instalments(batches) for source in sources), strict=True
    ):
        for source, batch_df in zip(sources, batch_dfs, strict=True):
            batch_df.write.mode("append").parquet(source.folder)
        start_query(*streams).awaitTermination()
