"""Read Parquet files with schema drift: added columns, dropped columns and type changes."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from exdate.operators.columns import conform_to_schema, union_frames
from exdate.sources.folders import connect


def read_with_schema_drift(
    spark: SparkSession, paths: Sequence[str], schema_ddl: str, **options: str
) -> DataFrame:
    """Read Parquet files or folders, returning the ``schema_ddl`` columns followed by any extras.

    Each schema is read with its own types and then widened, as described in ``operators.columns``.
    """
    declared_schema = StructType.fromDDL(schema_ddl)
    declared_names = {name.lower() for name in declared_schema.names}

    def read_and_conform(file_paths: Sequence[str]) -> DataFrame:
        df = spark.read.options(**options).parquet(
            *map(_escape_glob, file_paths), mergeSchema=True
        )
        extra_fields = [
            field for field in df.schema if field.name.lower() not in declared_names
        ]
        return conform_to_schema(df, StructType([*declared_schema, *extra_fields]))

    if not paths:
        return spark.createDataFrame([], declared_schema)
    try:
        return read_and_conform(paths)
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    return union_frames(
        *map(read_and_conform, _group_by_schema(list_parquet(spark, paths)))
    )


def list_parquet(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of the files currently in ``paths``."""
    files_df = spark.read.format("binaryFile").load(list(map(_escape_glob, paths)))
    return files_df.select("path", "length", "modificationTime")


def _group_by_schema(files_df: DataFrame) -> list[list[str]]:
    """Group file paths by schema, reading the Parquet footers on the executors."""

    @F.arrow_udf("STRING")
    def read_schemas(paths: pa.Array) -> pa.Array:
        locations = map(connect, paths.to_pylist())
        schemas = (
            pq.read_schema(path, filesystem=filesystem)
            for filesystem, path in locations
        )
        return pa.array([repr(list(schema)) for schema in schemas], pa.string())

    paths_by_schema = defaultdict(list)
    for path, schema_hash in sorted(
        files_df.select("path", F.xxhash64(read_schemas("path"))).collect()
    ):
        paths_by_schema[schema_hash].append(path)
    return list(paths_by_schema.values())


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
