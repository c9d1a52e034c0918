"""Numbered versions of a table folder, for replace and merge without deleting.

A versioned table is a root folder holding ``v=<n>`` sub-folders.  Writing
a new content adds the next version; readers take the highest one.  Nothing
is ever removed, so replacing a table that a reader is still scanning is
safe, and older versions stay available until an operator prunes them.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

_VERSION = re.compile(r"^v=(\d+)$")


def _fs_and_path(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def _listed(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    """(version number, committed) for every ``v=<n>`` folder under ``root``."""
    fs, path = _fs_and_path(spark, root)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        match = _VERSION.match(status.getPath().getName())
        if status.isDirectory() and match:
            done = fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append((int(match.group(1)), done))
    return found


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers under ``root``, ascending (empty if none).

    A folder without ``_SUCCESS`` is a write that never finished and is ignored.
    """
    return sorted(n for n, done in _listed(spark, root) if done)


def current_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the latest committed version, or None."""
    found = versions(spark, root)
    return f"{root.rstrip('/')}/v={found[-1]}" if found else None


def next_path(spark: SparkSession, root: str) -> str:
    """Folder for the next version, past any unfinished one; the writer commits it with ``_SUCCESS``."""
    numbers = [n for n, _ in _listed(spark, root)]
    return f"{root.rstrip('/')}/v={max(numbers) + 1 if numbers else 1}"
