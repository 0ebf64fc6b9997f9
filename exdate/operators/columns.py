"""Pass extra vendor columns through a job, handling schema drift and name conflicts.

Columns are matched by name, case-insensitively. A column whose type changes is widened to a
common type. A column whose name is reserved by a job is renamed to ``input_<name>``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import reduce, wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from exdate.functions.expressions import quoted

CONFLICT_PREFIX = "input_"

# Type widening chains, each ordered from narrowest to widest.
_WIDENINGS = (
    (ByteType(), ShortType(), IntegerType(), LongType()),
    (DateType(), TimestampNTZType(), TimestampType()),
)

Operator = Callable[..., DataFrame]


def common_type(left: DataType, right: DataType) -> DataType:
    """Merge two types: the wider integer or datetime type, double for mixed numerics, or string."""
    if isinstance(right, NullType) or left.simpleString() == right.simpleString():
        return left
    if isinstance(left, NullType):
        return right
    for widening in _WIDENINGS:
        if left in widening and right in widening:
            return max(left, right, key=widening.index)
    if isinstance(left, NumericType) and isinstance(right, NumericType):
        return DoubleType()
    return StringType()


def common_schema(schemas: Iterable[StructType]) -> StructType:
    """Merge schemas, widening types and preserving first-seen column order and casing."""
    fields: dict[str, StructField] = {}
    for field in (field for schema in schemas for field in schema):
        existing = fields.get(field.name.lower(), field)
        dtype = common_type(existing.dataType, field.dataType)
        fields[field.name.lower()] = StructField(existing.name, dtype)
    return StructType(list(fields.values()))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast to a wider schema, with null for missing columns and JSON for nested-to-string casts."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    source_types = {field.name.lower(): field.dataType for field in df.schema}

    def conform_column(field: StructField) -> Column:
        dtype = source_types.get(field.name.lower())
        column = F.col(quoted(field.name))
        if dtype is None:
            return F.lit(None).cast(field.dataType)
        if dtype.simpleString() == field.dataType.simpleString():
            return column
        is_nested = isinstance(dtype, ArrayType | MapType | StructType)
        return F.to_json(column) if is_nested else column.cast(field.dataType)

    return df.select(*(conform_column(field).alias(field.name) for field in schema))


def align_schemas(*dfs: DataFrame) -> list[DataFrame]:
    """Conform each DataFrame to the merged schema of all inputs."""
    schema = common_schema(df.schema for df in dfs)
    return [conform_to_schema(df, schema) for df in dfs]


def union_frames(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames after aligning their schemas."""
    return reduce(DataFrame.union, align_schemas(*dfs))


def prefix_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Prefix columns matching ``names``, re-prefixing already prefixed ones to avoid collisions."""
    pattern = re.compile(f"({CONFLICT_PREFIX})*({'|'.join(names)})", re.IGNORECASE)
    return _rename_columns(
        df, [CONFLICT_PREFIX + c if pattern.fullmatch(c) else c for c in df.columns]
    )


def restore_prefixed_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop the temporary columns in ``names`` and undo ``prefix_conflicting_columns``."""
    pattern, df = re.compile(
        f"({CONFLICT_PREFIX})+({'|'.join(names)})", re.IGNORECASE
    ), df.drop(*names)
    return _rename_columns(
        df,
        [c[len(CONFLICT_PREFIX) :] if pattern.fullmatch(c) else c for c in df.columns],
    )


def reserve_columns(*names: str) -> Callable[[Operator], Operator]:
    """Reserve ``names`` for an operator's temporary columns, preserving same-named input columns."""

    def decorator(operator: Operator) -> Operator:
        def prefix_conflicts(value: object) -> object:
            return (
                prefix_conflicting_columns(value, *names)
                if isinstance(value, DataFrame)
                else value
            )

        @wraps(operator)
        def wrapper(*args: object, **kwargs: object) -> DataFrame:
            kwargs = {name: prefix_conflicts(value) for name, value in kwargs.items()}
            return restore_prefixed_columns(
                operator(*map(prefix_conflicts, args), **kwargs), *names
            )

        return wrapper

    return decorator


def _rename_columns(df: DataFrame, names: list[str]) -> DataFrame:
    return df if names == df.columns else df.toDF(*names)
