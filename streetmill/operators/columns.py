"""Column helpers for DataFrames with arbitrary, caller-defined schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType


def quoted(name: str) -> str:
    """Quote a column name, escaping any backticks, so that dots are not parsed as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in the given DataFrames."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def hashable_columns(df: DataFrame) -> list[str]:
    """Return the quoted names of the columns that Spark can hash, i.e. those containing no map or variant type."""
    return [quoted(field.name) for field in df.schema if _is_hashable(field.dataType)]


def _is_hashable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)
