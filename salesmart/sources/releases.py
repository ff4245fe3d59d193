"""Versioned release manifests that track which data files are current.

Data is first staged at a path that readers don't use yet. A manifest is then published atomically,
so readers see either the complete old state or the complete new one, even if a writer fails.
"""

from __future__ import annotations

import threading
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from salesmart.sources import files

_PUBLISH_LOCK = threading.Lock()


def records(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of a release's manifests, oldest first."""
    return [
        f"{folder}/{name}"
        for name in files.list_directory(spark, folder)
        if name.endswith(".json")
    ]


def latest(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Return the latest manifest, or an empty dict if none has been published."""
    paths = records(spark, folder)
    return files.read_json(spark, paths[-1]) if paths else {}


def publish(spark: SparkSession, folder: str, changes: Mapping[str, Any]) -> None:
    """Publish a new manifest version with ``changes`` merged over the latest one."""
    with _PUBLISH_LOCK:
        paths = records(spark, folder)
        version = (
            int(paths[-1].rpartition("/")[2].removesuffix(".json")) + 1 if paths else 1
        )
        files.write_json(spark, f"{folder}/next", {**latest(spark, folder), **changes})
        files.rename(spark, f"{folder}/next", f"{folder}/{version:012d}.json")
