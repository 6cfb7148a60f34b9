"""An immutable copy of a large table, sorted by id so that lookups read little more than the matching rows.

Data skipping works at two levels. The ``fences`` table stores the min and max id of every file and is used for file
pruning; other files are never listed. Id range predicates are then pushed down to the scan of the remaining files,
which skips small row groups using Parquet's min/max statistics.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, shiftright, spark_partition_id, xxhash64
from pyspark.sql.types import StructType

from streetmill.operators import sizing
from streetmill.operators.columns import hashable_columns
from streetmill.sources.versions import Version, latest_version, new_version

FILE_ROWS = 2_000_000
GROUP_ROWS = 2_048

# Ids are summarized as at most MAX_SPANS spans for file pruning, and at most MAX_RANGES ranges for row filtering.
MAX_SPANS = 100_000
MAX_RANGES = 4_096

_RANGES_PER_SCAN = 256
# The smallest gaps between spans are also read, as long as they add at most this fraction to the total span width.
_SLACK = 0.25
_FILE_STATS_SCHEMA = "file string, first bigint, last bigint, row_count bigint"


class LookupKeys:
    """Ids summarized as ranges once for reuse across lookups. Providing the expected count saves passes."""

    def __init__(self, ids: DataFrame, expected_count: int = 0):
        self.ids = ids.select("id")
        self.firsts, self.lasts, self.count = _summarize_ranges(
            ids.selectExpr("id AS first", "id AS last"), expected_count
        )


@dataclass(frozen=True)
class Lookup:
    """A lookup table stored under ``folder``. An ``id`` can have any number of rows, which may span several files."""

    spark: SparkSession
    folder: str
    schema: StructType

    @classmethod
    def open(cls, root: str, rows: DataFrame) -> Lookup:
        """Open the lookup table under ``root``, creating it from ``rows`` if it does not exist."""
        version = latest_version(rows.sparkSession, root)
        if version is None:
            with new_version(rows.sparkSession, root) as version:
                cls.write(rows, version, "by_id")
        return cls.of(rows.sparkSession, version, "by_id")

    @classmethod
    def of(cls, spark: SparkSession, version: Version, name: str) -> Lookup:
        return cls(
            spark,
            f"{version.folder}/{name}",
            StructType.fromJson(version.notes["lookups"][name]),
        )

    @staticmethod
    def write(rows: DataFrame, version: Version, name: str) -> None:
        """Write a sorted copy of ``rows`` to an uncommitted version, dropping rows with a null id."""
        folder = f"{version.folder}/{name}"
        salt = xxhash64(spark_partition_id(), *hashable_columns(rows))
        salted = rows.dropna(subset="id").withColumn("_salt", salt)
        sorted_rows = (
            salted.repartitionByRange("id", "_salt")
            .drop("_salt")
            .sortWithinPartitions("id")
        )
        size_options = {
            "maxRecordsPerFile": FILE_ROWS,
            "parquet.block.row.count.limit": GROUP_ROWS,
        }
        # Dictionary encoding is not worth its cost for row groups this small.
        sorted_rows.write.options(**size_options).option(
            "parquet.enable.dictionary", False
        ).parquet(f"{folder}/rows")
        written = rows.sparkSession.read.schema("id bigint").parquet(f"{folder}/rows")
        file_stats = written.groupBy("_metadata.file_name").agg(
            F.min("id"), F.max("id"), count("*")
        )
        file_stats.toDF(*StructType.fromDDL(_FILE_STATS_SCHEMA).names).write.parquet(
            f"{folder}/fences"
        )
        version.notes.setdefault("lookups", {})[name] = rows.schema.jsonValue()

    def rows_for(self, ids: DataFrame | LookupKeys) -> DataFrame:
        """Return the rows whose ``id`` is in ``ids``. Any number of ids is supported; fewer ids read less data."""
        keys = ids if isinstance(ids, LookupKeys) else LookupKeys(ids)
        return sizing.filter_by_keys(
            self._scan(keys.firsts, keys.lasts), keys.ids, keys.count
        )

    def rows_to_join(self, keys: LookupKeys) -> DataFrame:
        """Prefilter for a join on the ids. Like ``rows_for``, but keeps extra rows if removing them needs a shuffle."""
        if keys.count <= sizing.BROADCAST_ROWS:
            return self.rows_for(keys)
        return self._scan(keys.firsts, keys.lasts)

    def rows_around(self, ranges: DataFrame) -> DataFrame:
        """Return each row with an id in any ``first`` to ``last`` range once. May include rows between ranges."""
        starts, ends, _ = _summarize_ranges(ranges)
        return self._scan(starts, ends)

    def _scan(self, starts: np.ndarray, ends: np.ndarray) -> DataFrame:
        file_names, file_min_ids, file_max_ids, row_counts = (
            column.to_numpy() for column in self._fences.columns
        )
        has_overlap = np.searchsorted(ends, file_min_ids) < np.searchsorted(
            starts, file_max_ids, side="right"
        )
        # Cap the range count at a fraction of the row group count; more ranges would skip few additional groups.
        ranges = _coalesce_ranges(
            starts,
            ends,
            min(MAX_RANGES, 1 + row_counts[has_overlap].sum() // (4 * GROUP_ROWS)),
        )
        # Each row group has a single page per column, so page indexes would only add reads.
        reader = self.spark.read.schema(self.schema).option(
            "parquet.filter.columnindex.enabled", False
        )
        scans = [self.spark.createDataFrame([], self.schema).limit(0)]
        for batch in (
            ranges[i : i + _RANGES_PER_SCAN]
            for i in range(0, len(ranges), _RANGES_PER_SCAN)
        ):
            batch_files = file_names[
                has_overlap
                & (file_min_ids <= batch[-1][1])
                & (file_max_ids >= batch[0][0])
            ]
            if len(batch_files):
                scans.append(
                    reader.parquet(
                        *(f"{self.folder}/rows/{name}" for name in batch_files)
                    ).filter(_build_range_predicate(batch))
                )
        return reduce(DataFrame.union, scans)

    @cached_property
    def _fences(self) -> pa.Table:
        """File statistics, one row per file, so comparable in size to Spark's own file listing."""
        return (
            self.spark.read.schema(_FILE_STATS_SCHEMA)
            .parquet(f"{self.folder}/fences")
            .toArrow()
        )


def _summarize_ranges(
    ranges: DataFrame, expected_ranges: int = 0
) -> tuple[np.ndarray, np.ndarray, int]:
    """Cover the ranges with sorted, disjoint spans (exact for few ranges); return starts, ends and the range count."""
    for shift in (
        shift for shift in range(0, 64, 8) if expected_ranges >> shift <= MAX_SPANS
    ):
        grouped = ranges.filter("first <= last").groupBy(
            shiftright("first", shift).alias("span")
        )
        spans = (
            grouped.agg(F.min("first"), F.max("last"), count("*"))
            .limit(MAX_SPANS + 1)
            .toArrow()
        )
        if len(spans) <= MAX_SPANS:
            break
    _, starts, ends, counts = (
        column.to_numpy() for column in spans.sort_by("span").columns
    )
    ends = np.maximum.accumulate(ends)
    overlaps = np.flatnonzero(starts[1:] <= ends[:-1])
    return np.delete(starts, overlaps + 1), np.delete(ends, overlaps), counts.sum()


def _coalesce_ranges(
    starts: np.ndarray, ends: np.ndarray, max_ranges: int
) -> list[tuple[int, int]]:
    """Merge the spans into at most ``max_ranges`` ranges, splitting at the widest gaps."""
    gaps = (starts[1:] - ends[:-1]).astype(np.uint64)
    widest_indices = np.argsort(gaps)[::-1][: max_ranges - 1]
    # Every scanned row is evaluated against the ranges, so splitting at gaps that exclude few rows only adds overhead.
    cumulative_gaps = np.sort(gaps - 1).cumsum(dtype=float)[::-1][: max_ranges - 1]
    splits = np.sort(
        widest_indices[
            cumulative_gaps
            > _SLACK * (ends - starts).astype(np.uint64).sum(dtype=float)
        ]
    )
    return list(zip([*starts[:1], *starts[splits + 1]], [*ends[splits], *ends[-1:]]))


def _build_range_predicate(ranges: list[tuple[int, int]]) -> str:
    """Build a SQL predicate that binary-searches sorted ranges and can be pushed down to Parquet statistics."""
    if len(ranges) == 1:
        return "id >= {}L AND id <= {}L".format(*ranges[0])
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    return f"id < {upper[0][0]}L AND ({_build_range_predicate(lower)}) OR id > {lower[-1][1]}L AND ({_build_range_predicate(upper)})"
