"""Versioned JSON manifests stored in a folder."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from quadlake.sinks.folders import Folder


class ConcurrentWriteError(RuntimeError):
    """Raised when another run has already committed the same manifest version."""


class ManifestLog:
    """An append-only log of manifests in which the highest version is current."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Folder(spark, folder)

    def latest(self) -> dict | None:
        """Return the current manifest, or None if the log is empty. Read errors propagate."""
        name = self._folder.last_name("[0-9]*.json")
        return json.loads(self._folder.read(name)) if name else None

    def add(self, version: int, manifest: dict) -> None:
        """Atomically commit ``manifest`` as ``version``."""
        temp_name = f".{uuid.uuid4().hex}.pending"
        self._folder.create(temp_name, json.dumps(manifest, indent=1).encode())
        try:
            self._folder.rename(temp_name, f"{version:012d}.json")
        except FileExistsError as exc:
            raise ConcurrentWriteError(f"{exc} was published by another run") from exc
