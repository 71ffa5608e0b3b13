"""Utilities for running this package's Python code on Spark executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import storelens
from storelens.sources.files import ScratchFolder
from storelens.sources.scratch import shared_folder


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, including those that start later."""
    _ship(spark.sparkContext)


@cache
def _ship(context: SparkContext) -> None:
    package_dir = Path(storelens.__file__).parent
    if (
        not package_dir.is_dir()
    ):  # Imported from an archive, which Spark already distributes
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_path in package_dir.rglob("*.py"):
            archive.write(source_path, source_path.relative_to(package_dir.parent))
    spark = SparkSession.active()
    folder = ScratchFolder(spark, shared_folder(spark), "library")
    zip_path = folder / f"{folder.name}.zip"
    zip_path.write_bytes(buffer.getvalue())
    context.addPyFile(zip_path.uri())


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to bytes, where ``split`` and ``lower`` are ASCII-only. Nulls become empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches evenly at row boundaries, up to about ``target_bytes`` of ``text`` each."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
        )
        split_points = np.linspace(
            0, end_offsets[-1], 2 + end_offsets[-1] // target_bytes
        )
        for start, stop in pairwise(
            np.unique(np.searchsorted(end_offsets, split_points, side="right"))
        ):
            yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def map_texts(
    spark: SparkSession,
    func: Callable[[bytes], object],
    return_type: DataType,
    text: Column,
) -> Column:
    """Apply ``func`` to each text as bytes, treating null as empty.

    Texts are transferred in Arrow batches and copied out of each batch one at a time.
    """
    ship_library(spark)
    arrow_type = to_arrow_type(return_type)

    def apply(texts: pa.Array) -> pa.Array:
        binary_texts = texts.cast(pa.large_binary())
        return pa.array(
            [func(text.as_py() or b"") for text in binary_texts], arrow_type
        )

    # Mark the UDF nondeterministic to prevent filter pushdown, which would evaluate it twice.
    return arrow_udf(apply, return_type).asNondeterministic()(text)
