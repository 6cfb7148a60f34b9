"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streetmill.model import SCHEMAS


def write_rows(path: Path, schema: str, rows: Iterable[dict | Sequence]) -> None:
    """Write rows (dicts, or tuples in column order) to a single Parquet file. Missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def write_tables(data_dir: Path, **tables: Iterable[dict | Sequence]) -> str:
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", SCHEMAS[name], rows)
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(data_dir, f"{name}.parquet").exists():
                connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return pa.table(connection.sql(sql))


def plain(value: object) -> object:
    """Normalize a value for comparison: structs and lists become tuples, and datetimes become epoch microseconds."""
    if isinstance(value, dict):
        return plain(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(plain, value))
    return (
        round(value.timestamp() * 1_000_000) if isinstance(value, datetime) else value
    )


def sorted_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return rows as tuples, sorted by non-float values first so floating-point error does not affect the order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    rows = map(plain, result.to_pylist() if isinstance(result, pa.Table) else result)

    def sort_key(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return repr([value for value in row if not isinstance(value, float)]), floats

    return sorted(rows, key=sort_key)


def _equal(left: object, right: object) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable, expected: DataFrame | pa.Table | Iterable
) -> None:
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _equal(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} rows for {len(expected)})"
    assert len(actual) == len(
        expected
    ), f"extra {actual[len(expected) :][:3]}, lacking {expected[len(actual) :][:3]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    for field, expected_field in zip(actual.schema, expected.schema):
        assert (
            not pa.types.is_primitive(field.type)
            or pa.types.is_timestamp(field.type)
            or field.type == expected_field.type
        ), field
    assert_same_rows(actual, expected)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override session config. Keys are unset on exit, so they must start at their defaults."""
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def run_checks_concurrently(
    check: Callable[[str], None], query_names: Iterable[str]
) -> dict[str, Future]:
    """Run a check for each query in a thread pool and return the completed futures by query name."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, name) for name in query_names}


def check_each(check: Callable[[str], None], query_names: Iterable[str]) -> None:
    """Run a check for each query and report all failures in a single assertion."""
    futures = run_checks_concurrently(check, query_names)
    failures = [
        f"{name}: {future.exception()!r:.600}"
        for name, future in futures.items()
        if future.exception()
    ]
    assert not failures, "\n".join(failures)


def distance_m(a: Sequence[float], b: Sequence[float]) -> float:
    """Return the great-circle distance in metres between two (lat, lon) pairs."""
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1, haversine)))


def located_nodes(data_dir: str) -> dict[int, tuple[float, float]]:
    coords_by_id = {
        row["id"]: (row["lat"], row["lon"]) for row in read_table(data_dir, "nodes")
    }
    return {
        id: coords
        for id, coords in coords_by_id.items()
        if None not in coords and abs(coords[0]) <= 90 and abs(coords[1]) <= 180
    }


def tag_values(
    data_dir: str, table: str, key: str, namespace: str = "regular"
) -> dict[int, set[str]]:
    """Return the non-null values of a tag key, grouped by element ID."""
    values = defaultdict(set)
    for row in read_table(data_dir, table):
        if (row["tag_key"], row["tag_type"]) == (key, namespace) and None not in (
            row["id"],
            row["tag_value"],
        ):
            values[row["id"]].add(row["tag_value"])
    return dict(values)


def components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each vertex to the smallest vertex in its connected component."""
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    component_ids = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (vertex := stack.pop()) not in component_ids:
                component_ids[vertex] = start
                stack += neighbours[vertex]
    return component_ids
