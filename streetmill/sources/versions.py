"""Atomic, versioned output.

A run writes to a new subfolder of its output and then adds a numbered commit marker to ``_versions``. Readers
use the highest marker, so they see either the previous output or the new one, never a mix or a partial
write. Older versions are retained for readers that still use them; this module never deletes anything.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from streetmill.errors import ConcurrentWriteError
from streetmill.sources import files


@dataclass
class Version:
    """The output of one run. ``notes`` holds lightweight run metadata that is published with it."""

    root: str
    number: int
    name: str
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def folder(self) -> str:
        return f"{self.root}/{self.name}"


def _commit_marker_path(root: str, number: int) -> str:
    return f"{root}/_versions/{number:010d}.json"


def latest_version(spark: SparkSession, root: str) -> Version | None:
    """Return the latest published version, or None if nothing has been published under ``root``."""

    def is_marker_missing(number: int) -> bool:
        return not files.exists(spark, _commit_marker_path(root, number))

    # Markers are numbered consecutively, so exponential search avoids listing a long-running stream's many markers.
    upper_bound = 1
    while not is_marker_missing(upper_bound):
        upper_bound *= 2
    number = (
        bisect_left(
            range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_marker_missing
        )
        - 1
    )
    if number == 0:
        return None
    return Version(
        root,
        number,
        **json.loads(files.read_text(spark, _commit_marker_path(root, number))),
    )


def current_folder(spark: SparkSession, path: str) -> str:
    """Return the latest version's folder if ``path`` is a job's output, otherwise ``path`` itself."""
    version = latest_version(spark, path)
    return version.folder if version else path


@contextmanager
def new_version(
    spark: SparkSession, root: str, follows: int | None = None
) -> Iterator[Version]:
    """Yield a version to write to, and publish it if the block exits without an error.

    For optimistic concurrency control, a writer passes the number of the version it read as ``follows``. The
    commit then fails rather than overwriting changes that another writer published in the meantime.
    """
    if follows is None:
        latest = latest_version(spark, root)
        follows = latest.number if latest else 0
    version = Version(root, follows + 1, f"v{follows + 1:06d}-{uuid.uuid4().hex[:12]}")
    yield version
    content = json.dumps({"name": version.name, "notes": version.notes})
    if not files.create_if_absent(
        spark, _commit_marker_path(root, version.number), content
    ):
        raise ConcurrentWriteError(
            f"another run has already published version {version.number} of {root}"
        )
