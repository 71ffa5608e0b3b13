"""Materialize intermediate results so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from storelens.sources.files import ScratchFolder
from storelens.sources.tables import create_table


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="storelens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory, for output with no set destination."""
    return str(ScratchFolder(spark, shared_folder(spark), prefix))


def write_scratch_table(rows: DataFrame, prefix: str) -> DataFrame:
    """Write the rows to a new table in the shared directory. The table is not cleaned up."""
    return create_table(rows, work_folder(rows.sparkSession, prefix))


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for reuse, computing it once and truncating its lineage.

    With ``spark.cleaner.referenceTracking.cleanCheckpoints`` enabled, the checkpoint files are
    deleted when the result is garbage collected.
    """
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``write_scratch_table``, but delete the table when the context exits."""
    staging_dir = ScratchFolder(
        rows.sparkSession, shared_folder(rows.sparkSession), "staged"
    )
    try:
        yield create_table(rows, str(staging_dir))
    finally:
        staging_dir.remove()


@contextmanager
def iteration() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that stages each iteration's result and deletes the previous one.

    Checkpoints are unsuitable because they retain the optimizer's size estimate. Each iteration's
    joins square that estimate, until query planning takes longer than execution.
    """
    with ExitStack() as stack:

        def stage_next(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(staged(rows))

        yield stage_next


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lost cache blocks are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
