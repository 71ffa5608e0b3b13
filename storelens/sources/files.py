"""Helpers for small marker files on any Hadoop-compatible file system (HDFS, S3, local)."""

from __future__ import annotations

import json
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A minimal path wrapper around the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location.rstrip("/")

    @cached_property
    def _path(self):
        return self._spark._jvm.org.apache.hadoop.fs.Path(self._location or "/")

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> SharedPath:
        child = SharedPath(self._spark, f"{self._location}/{name}")
        child._path, child._file_system = (
            self._path.suffix(f"/{name}"),
            self._file_system,
        )
        return child

    def __str__(self) -> str:
        return self._location

    def uri(self) -> str:
        """Return the normalized, fully qualified URI."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        entries = self._file_system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def move_to(self, target: SharedPath) -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._path)

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_start(self, max_bytes: int) -> bytes:
        """Read up to ``max_bytes`` from the start of the file, decompressing it if needed."""
        codec_factory = (
            self._spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory
        )
        codec = codec_factory(self._file_system.getConf()).getCodec(self._path)
        stream = self._file_system.open(self._path)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            return bytes(stream.readNBytes(max_bytes))
        finally:
            stream.close()

    def read_json(self) -> dict | None:
        """Read a JSON file. Return None if it is missing or malformed, e.g. partially written."""
        try:
            return json.loads(self.read_text()) if self.exists() else None
        except json.JSONDecodeError:
            return None

    def write_json(self, data: dict) -> None:
        """Create or replace a small JSON file."""
        self.write_text(json.dumps(data))

    def write_text(self, text: str) -> None:
        """Create or replace a small text file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create or replace a small file."""
        stream = self._file_system.create(self._path)
        try:
            stream.write(content)
        finally:
            stream.close()


class ScratchFolder(SharedPath):
    """A scratch directory with a unique random name. No other path type supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._file_system.delete(self._path, True)
