"""A set of named Parquet tables with atomic multi-table commits.

Plain Parquet supports neither transactions nor row updates. A commit publishes all its tables in one version
and writes only deltas: an upsert appends its new rows plus tombstones for the keys they replace, and readers
drop the replaced rows with an anti join (merge-on-read). As deltas accumulate, the smaller ones are compacted;
the whole table is rewritten only once upserts make up a significant fraction of it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from streetmill.errors import StreetmillError
from streetmill.operators.sizing import input_bytes
from streetmill.sources.files import run_concurrently
from streetmill.sources.versions import Version, latest_version, new_version

MAX_CHANGES = 32
REWRITE_SHARE = 0.25

# In delta files, these columns mark an entry as a new row or a tombstone, and hold the version that wrote it.
_ADDED_IN = "_added_in"
_REMOVED_IN = "_removed_in"


@dataclass(frozen=True)
class Change:
    """Append ``rows`` to a table after deleting the existing rows whose key is in ``replaces``.

    The columns of ``replaces`` form the key. A key with no new rows is deleted. Without
    ``replaces``, the change is a plain append.
    """

    rows: DataFrame
    replaces: DataFrame | None = None


def upsert(rows: DataFrame, *key_columns: str) -> Change:
    """Return a change that upserts ``rows`` on ``key_columns``."""
    return Change(rows, rows.select(*key_columns))


class TableStore:
    """A snapshot of the tables under ``root``, as of this object's creation or its own last commit."""

    def __init__(self, spark: SparkSession, root: str, max_changes: int = MAX_CHANGES):
        self.spark = spark
        self.root = root
        self.max_changes = max_changes
        self.version = latest_version(spark, root)

    @property
    def notes(self) -> dict[str, Any]:
        return self.version.notes if self.version else {}

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        if name not in self:
            raise StreetmillError(
                f"no table named {name} has been published under {self.root}"
            )
        return self._read(self._tables[name])

    def preview(self, name: str, change: Change) -> DataFrame:
        """Return the table with ``change`` applied, without committing it."""
        if name not in self:
            return change.rows
        existing = self.read(name)
        if change.replaces is not None:
            existing = existing.join(
                change.replaces, change.replaces.columns, "left_anti"
            ).select(existing.columns)
        return existing.unionByName(change.rows)

    def commit(
        self,
        changes: Mapping[str, DataFrame | Change],
        verify: Callable[[dict[str, DataFrame]], None] | None = None,
        **notes: Any,
    ) -> TableStore:
        """Overwrite each named table with a DataFrame or apply a ``Change`` to it. Other tables are unchanged.

        ``verify`` receives the written tables before they are visible to readers, and can raise to abort the commit.
        """
        with new_version(
            self.spark, self.root, self.version.number if self.version else 0
        ) as version:
            written = run_concurrently(
                self.spark,
                lambda name: self._write(version, name, changes[name]),
                changes,
            )
            manifests = {**self._tables, **dict(zip(changes, written))}
            if verify:
                verify(
                    {name: self._read(manifest) for name, manifest in manifests.items()}
                )
            version.notes.update(notes, tables=manifests)
        self.version = version
        return self

    def folders_in_use(self) -> set[str]:
        """Return the subfolders this version references. A retention policy may delete any other ``v*`` folder."""
        return {
            path.split("/")[0]
            for manifest in self._tables.values()
            for path in [manifest["base"], *manifest["changes"]]
        }

    @property
    def _tables(self) -> dict[str, dict]:
        return self.notes.get("tables", {})

    def _write(self, version: Version, name: str, change: DataFrame | Change) -> dict:
        path = f"{version.name}/{name}"
        manifest = self._tables.get(name)
        if (
            isinstance(change, Change)
            and manifest
            and not self._needs_rewrite(manifest)
        ):
            return self._write_change(manifest, change, path, version.number)
        rows = self.preview(name, change) if isinstance(change, Change) else change
        rows.write.parquet(f"{self.root}/{path}")
        return {
            "schema": rows.schema.jsonValue(),
            "base": path,
            "key": [],
            "changes": [],
        }

    def _needs_rewrite(self, manifest: dict) -> bool:
        if not manifest["key"] or len(manifest["changes"]) < self.max_changes:
            return False
        delta_bytes, base_bytes = (
            input_bytes(self._scan(manifest, paths))
            for paths in (manifest["changes"], [manifest["base"]])
        )
        return delta_bytes >= REWRITE_SHARE * base_bytes

    def _write_change(
        self, manifest: dict, change: Change, path: str, version_number: int
    ) -> dict:
        entries = change.rows.withColumn(_ADDED_IN, lit(version_number))
        key = manifest["key"]
        deltas = manifest["changes"]
        if change.replaces is not None:
            tombstones = change.replaces.withColumn(_REMOVED_IN, lit(version_number))
            entries = entries.unionByName(tombstones, allowMissingColumns=True)
            key = change.replaces.columns
        if len(deltas) >= self.max_changes:
            by_size = sorted(
                deltas,
                key=lambda delta_path: -input_bytes(self._scan(manifest, [delta_path])),
            )
            deltas = by_size[: len(by_size) // 2]
            to_compact = by_size[len(by_size) // 2 :]
            entries = entries.unionByName(
                self._scan(manifest, to_compact), allowMissingColumns=True
            )
        entries.write.parquet(f"{self.root}/{path}")
        return {**manifest, "key": key, "changes": [*deltas, path]}

    def _read(self, manifest: dict) -> DataFrame:
        rows = self._scan(manifest, [manifest["base"], *manifest["changes"]])
        if manifest["key"]:
            tombstones = (
                self._scan(manifest, manifest["changes"])
                .filter(f"{_REMOVED_IN} IS NOT NULL")
                .alias("removal")
            )
            same_key = " AND ".join(
                f"removal.{column} = entry.{column}" for column in manifest["key"]
            )
            is_replaced = expr(
                f"{same_key} AND removal.{_REMOVED_IN} > coalesce(entry.{_ADDED_IN}, 0)"
            )
            rows = (
                rows.filter(f"{_REMOVED_IN} IS NULL")
                .alias("entry")
                .join(tombstones, is_replaced, "left_anti")
            )
        return rows.drop(_ADDED_IN, _REMOVED_IN)

    def _scan(self, manifest: dict, paths: list[str]) -> DataFrame:
        schema = (
            StructType.fromJson(manifest["schema"])
            .add(_ADDED_IN, "integer")
            .add(_REMOVED_IN, "integer")
        )
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{path}" for path in paths)
        )


def publish_table(rows: DataFrame, output: str, name: str) -> DataFrame:
    """Publish a single table, overwriting its previous contents, and read it back."""
    return TableStore(rows.sparkSession, output).commit({name: rows}).read(name)
