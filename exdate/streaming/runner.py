"""Stream landing files or replay a static table into stored tables."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from exdate.sources.drift import read_with_schema_drift
from exdate.sources.store import StoredTable
from exdate.sources.tables import SCHEMAS, Market

# Takes a micro-batch and the idempotency tag to use for its writes.
BatchHandler = Callable[[DataFrame, str], None]

_FILES_PER_BATCH = 4
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)

# By default Spark ignores a file that lands with a modification time over a week old.
_MAX_FILE_AGE = "36500d"


def read_stream(
    spark: SparkSession, name: str, path: str, batch_files: int = 1000
) -> DataFrame:
    """Stream the Parquet files that land in ``path``, using the named input table's schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.options(
        maxFilesPerTrigger=batch_files, maxFileAge=_MAX_FILE_AGE
    ).parquet(path)


def watch_files(spark: SparkSession, path: str, batch_files: int = 1000) -> DataFrame:
    """Stream the ``path`` of each file that lands in a folder, for ``with_all_columns`` to read.

    A stream's schema is fixed at startup, so streaming paths instead of rows allows schema drift.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files = reader.options(
        maxFilesPerTrigger=batch_files, maxFileAge=_MAX_FILE_AGE
    ).load(path)
    return files.select("path")


def with_all_columns(name: str, handler: BatchHandler) -> BatchHandler:
    """Wrap ``handler`` to read each batch of files with the table's declared and extra columns."""

    def handle_batch(files: DataFrame, tag: str) -> None:
        paths = [path for (path,) in files.collect()]
        handler(read_with_schema_drift(files.sparkSession, paths, SCHEMAS[name]), tag)

    return handle_batch


def run_stream(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    interval: str | None = None,
) -> None:
    """Run ``handler`` on each micro-batch, resuming from the checkpoint in ``checkpoint_dir``.

    Returns once all available input is processed, or runs indefinitely if ``interval`` is given.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so tags never collide with another stream's.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch, f"{query_id}/{batch_id}")

    writer = stream.writeStream.foreachBatch(handle_batch).trigger(**trigger)
    writer.option("checkpointLocation", checkpoint_dir).start().awaitTermination()


def replay(
    market: Market, name: str, landing_dir: str, num_batches: int = 3
) -> DataFrame:
    """Stream an entire input table in about ``num_batches`` batches to backfill a streaming job."""
    return read_stream(
        market.spark,
        name,
        *_prepare_replay_folder(market, name, landing_dir, num_batches),
    )


def replay_files(
    market: Market, name: str, landing_dir: str, num_batches: int = 3
) -> DataFrame:
    """Like ``replay``, but stream the table's file paths using ``watch_files``."""
    return watch_files(
        market.spark, *_prepare_replay_folder(market, name, landing_dir, num_batches)
    )


def _prepare_replay_folder(
    market: Market, name: str, landing_dir: str, num_batches: int
) -> tuple[str, int]:
    """Return the folder to replay the table from and the number of files per batch.

    A file cannot be split across batches, so a table with too few files is copied once into
    smaller files under ``landing_dir``. Restarts reuse that copy.
    """
    rows = market.table(name)
    source_path = market.path(name)
    landing_table = StoredTable(market.spark, f"{landing_dir}/{name}")
    if len(rows.inputFiles()) < num_batches and not landing_table.exists():
        records_per_file = math.ceil(rows.count() / (num_batches * _FILES_PER_BATCH))
        landing_table.replace(rows, maxRecordsPerFile=records_per_file)
    if landing_table.exists():
        rows, (source_path,) = landing_table.read(), landing_table.folders()
    return source_path, math.ceil(len(rows.inputFiles()) / num_batches)
