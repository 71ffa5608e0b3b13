"""Update a plain Parquet table in place, exactly once per change, even if the job is interrupted.

Spark cannot overwrite files that it is reading, and an interrupted overwrite loses rows. Each
change is therefore staged next to the table and journaled as pending. Its files are then moved
into their partitions, and finally it is marked as applied. The next writer completes any pending
change before doing anything else. Concurrent writers are not supported.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from storelens.concurrency import run_concurrently
from storelens.sources.files import ScratchFolder, SharedPath
from storelens.sources.scratch import cached
from storelens.sources.tables import cast_to_schema, move_in, create_empty_df

log = logging.getLogger(__name__)

SEED = "seed"


class JournaledTable:
    """A Parquet table with an explicit schema and a commit journal in ``path.journal``.

    ``partition_col`` must be a low-cardinality, non-null column in the schema, such as a month. A
    change rewrites only the affected partitions, or the entire table if it is unpartitioned.
    Pass ``in_order`` to skip the shuffle when writing rows already roughly sorted by partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_col: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.partition = partition_col
        self._in_files = StructType(
            [field for field in self.schema if field.name != partition_col]
        )
        self._journal = SharedPath(spark, f"{self.path}.journal")

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing files in the others."""
        reader = self.spark.read.schema(self.schema)
        if partitions is None:
            return reader.parquet(self.path)
        requested_dirs = {f"{self.partition}={value}" for value in partitions}
        existing_dirs = sorted(
            requested_dirs.intersection(SharedPath(self.spark, self.path).names())
        )
        if not existing_dirs:
            return create_empty_df(self.spark, self.schema)
        partition_paths = (f"{self.path}/{name}" for name in existing_dirs)
        return reader.option("basePath", self.path).parquet(*partition_paths)

    def partitions_of(self, df: DataFrame) -> list:
        """Return the sorted, distinct partition values in ``df``."""
        return sorted(row[0] for row in df.select(self.partition).distinct().collect())

    def applied(self) -> list[str]:
        """Return the names of all applied changes."""
        return (self._journal / "applied").names()

    def holds(self, change: str) -> bool:
        """Return whether ``change`` has been applied."""
        return self._marker(change).exists()

    def recover(self) -> None:
        """Create the table directory if needed and complete any interrupted commit."""
        SharedPath(self.spark, self.path).make_folder()
        pending = (self._journal / "pending.json").read_json()
        if pending and not self.holds(pending["change"]):
            log.warning(
                "%s: finishing %s, which was stopped", self.path, pending["change"]
            )
            self._install(**pending)

    def begin(self, change: str) -> bool:
        """Run recovery and return whether ``change`` still needs to be applied."""
        self.recover()
        if already_applied := self.holds(change):
            log.info("%s: skipping %s, which was applied before", self.path, change)
        return not already_applied

    def record(self, change: str) -> None:
        """Mark ``change`` as applied in the journal."""
        self._marker(change).write_text("")
        log.info("%s: applied %s", self.path, change)

    def seed(self, df: DataFrame, in_order: bool = False) -> None:
        """Run the initial load. Once complete it is never repeated, preserving later changes."""
        if not self.begin(SEED):
            return
        if self.applied():
            raise ValueError(
                f"{self.path} has been revised already and cannot be seeded"
            )
        self._writer(df, in_order).option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite"
        )
        self.record(SEED)

    def write_partition(
        self, value: int | str, df: DataFrame, *subpartition_cols: str
    ) -> None:
        """Idempotently overwrite one partition with rows from another source."""
        writer = cast_to_schema(df, self._in_files).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(
            f"{self.path}/{self.partition}={value}",
            "overwrite",
            list(subpartition_cols),
        )

    def revise(
        self, change: str, df: DataFrame, clear: Sequence = (), in_order: bool = False
    ) -> None:
        """Overwrite the partitions present in ``df``, which may be derived from this table.

        Call ``begin`` first. Partitions in ``clear`` are overwritten too, even if left empty.
        """
        self._commit(change, df, in_order, replace=True, clear=list(clear))

    def append(self, change: str, df: DataFrame) -> None:
        """Append rows without reading or rewriting existing data. Call ``begin`` first."""
        self._commit(change, df, in_order=False, replace=False, clear=[])

    def fold(
        self,
        change: str,
        increment_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge partial aggregates into their partitions exactly once, using ``merge_fn``."""
        if self.begin(change):
            with cached(increment_df):
                existing_df = self.read(self.partitions_of(increment_df))
                combined_df = existing_df.unionByName(
                    increment_df, allowMissingColumns=True
                )
                self.revise(change, merge_fn(combined_df))

    def _commit(
        self, change: str, df: DataFrame, in_order: bool, **commit_options
    ) -> None:
        staging_dir = ScratchFolder(self.spark, str(self._journal), "draft")
        self._writer(df, in_order).parquet(str(staging_dir))
        pending = dict(change=change, draft=staging_dir.name, **commit_options)
        (self._journal / "pending.json").write_json(pending)
        self._install(**pending)
        staging_dir.remove()

    def _install(self, change: str, draft: str, replace: bool, clear: Sequence) -> None:
        source = self._journal / draft
        target = SharedPath(self.spark, self.path)
        empty_df = create_empty_df(self.spark, self._in_files) if replace else None
        if self.partition:
            partition_dirs = {
                name for name in source.names() if name.startswith(f"{self.partition}=")
            }
            partition_dirs.update(f"{self.partition}={value}" for value in clear)
            run_concurrently(
                lambda name: move_in(source / name, target / name, empty_df),
                partition_dirs,
            )
        else:
            move_in(source, target, empty_df)
        self.record(change)

    def _writer(self, df: DataFrame, in_order: bool) -> DataFrameWriter:
        df = cast_to_schema(df, self.schema)
        if not self.partition:
            return df.write
        clustered_df = df if in_order else df.hint("rebalance", self.partition)
        return clustered_df.write.partitionBy(self.partition)

    def _marker(self, change: str) -> SharedPath:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", change):
            raise ValueError(
                f"a change is named with letters, digits and _.- only: {change!r}"
            )
        return self._journal / f"applied/{change}"
