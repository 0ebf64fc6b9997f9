"""Folders of small files as DataFrames of ``file_path``, ``file_bytes`` and ``modified_at``.

Spark's writers generate their own file names, but downstream consumers expect
``<ticker>.csv``. Tasks therefore write the files through Arrow filesystems, which support
mounted paths, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from itertools import batched, groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from exdate.functions.expressions import exprs, string_literals
from exdate.session import checkpoint, register_module_by_value
from exdate.sources.filesystem import Folder, glob_to_regex

register_module_by_value(__name__)

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_FILE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
_NULL_MODIFIED_AT = "CAST(NULL AS TIMESTAMP_NTZ) AS modified_at"

# Matches the file names that Spark scans treat as hidden.
_HIDDEN_FILE_REGEX = r"^(\.|_(?!metadata|common_metadata)[^=]*\z)|\._COPYING_\z"

_ENTRIES_PER_BATCH = 10_000


def read_folder(
    spark: SparkSession,
    path: str,
    prefix: str,
    pattern: str = "*",
    keep_empty: bool = False,
) -> DataFrame:
    """Read the files in ``path`` matching a glob ``pattern``, with paths as ``<prefix>/<name>``.

    A missing folder yields no rows. Spark's scan skips zero-byte files, so with ``keep_empty``
    the tasks list and read the files directly, and ``modified_at`` is null.
    """
    if keep_empty:
        paths_df = (
            list_files(spark, path, [""])
            .selectExpr("substr(file_path, 2) AS file_path")
            .filter(f"file_path NOT RLIKE {string_literals([_HIDDEN_FILE_REGEX])}")
            .filter(
                f"file_path RLIKE {string_literals([glob_to_regex(spark, pattern)])}"
            )
        )
        path_expr = f"concat('{prefix}/', file_path) AS file_path"
        return read_files(paths_df, path).selectExpr(
            path_expr, "file_bytes", _NULL_MODIFIED_AT
        )
    if not Folder(spark, path).exists():
        return spark.range(0).selectExpr(
            "'' AS file_path", "binary('') AS file_bytes", _NULL_MODIFIED_AT
        )
    files_df = spark.read.format("binaryFile").load(path, pathGlobFilter=pattern)
    return files_df.filter("length > 0").selectExpr(
        f"concat('{prefix}/', {_FILE_NAME}) AS file_path",
        "content AS file_bytes",
        "CAST(modificationTime AS TIMESTAMP_NTZ) AS modified_at",
    )


def list_files(spark: SparkSession, path: str, folders: Iterable[str]) -> DataFrame:
    """List the ``file_path`` and ``size`` of every file in ``folders``, including hidden files.

    The listing runs as one task per folder each time the DataFrame is evaluated.
    """
    uri, folders = Folder(spark, path).uri(), list(folders)

    def list_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = connect(uri)
        for folder in (
            folders[i] for batch in batches for i in batch["id"].to_pylist()
        ):
            entries = filesystem.get_file_info(
                fs.FileSelector(f"{root}/{folder}", True)
            )
            for entry_batch in batched(
                (entry for entry in entries if entry.is_file), _ENTRIES_PER_BATCH
            ):
                paths = [f"{folder}/{entry.base_name}" for entry in entry_batch]
                yield pa.record_batch(
                    {"file_path": paths, "size": [entry.size for entry in entry_batch]}
                )

    folder_ids_df = spark.range(len(folders), numPartitions=max(len(folders), 1))
    return folder_ids_df.mapInArrow(list_partition, "file_path STRING, size BIGINT")


def read_files(
    paths_df: DataFrame,
    path: str,
    preprocess: Callable[[bytes], bytes] = bytes,
    skip_absent: bool = False,
) -> DataFrame:
    """Read only the given ``file_path`` values under ``path``, in parallel."""
    uri = Folder(paths_df.sparkSession, path).uri()

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = connect(uri)
        for name in (
            name for batch in batches for name in batch["file_path"].to_pylist()
        ):
            if skip_absent and not filesystem.get_file_info(f"{root}/{name}").is_file:
                continue
            with filesystem.open_input_file(f"{root}/{name}") as file:
                yield pa.record_batch(
                    {"file_path": [name], "file_bytes": [preprocess(file.read())]}
                )

    num_partitions = int(paths_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = paths_df.select("file_path").repartition(
        num_partitions, "file_path"
    )
    return partitioned_df.mapInArrow(
        read_partition, "file_path STRING, file_bytes BINARY"
    )


def concat_pieces_by_chunk(pieces_df: DataFrame, chunk_expr: str) -> DataFrame:
    """Sort and concatenate file pieces by chunk, distributing a large file across tasks.

    ``chunk_expr`` must be non-decreasing in ``position``, and becomes the new position.
    """
    content_expr = "listagg(content) WITHIN GROUP (ORDER BY position) AS content"
    chunks_df = pieces_df.groupBy("file_path", *exprs(f"{chunk_expr} AS chunk")).agg(
        *exprs(content_expr)
    )
    return chunks_df.withColumnRenamed("chunk", "position")


def write_files(pieces_df: DataFrame, path: str) -> DataFrame:
    """Write each ``file_path`` under ``path`` from its ``content`` pieces, in ``position`` order.

    Returns one row per file, with an ``error`` if the write failed; other files are still written.
    Files are renamed into place only when complete, so a failed task leaves the old version intact.
    ``pieces_df`` must not depend on reading the files that it overwrites.
    """
    uri = Folder(pieces_df.sparkSession, path).uri()
    is_last = "lead(file_path) OVER (PARTITION BY file_path ORDER BY position) IS NULL"
    write_status_df = (
        pieces_df.selectExpr("*", f"{is_last} AS is_last")
        .sortWithinPartitions("file_path", "position")
        .select("file_path", "content", "is_last")
        .mapInArrow(
            lambda batches: write_partition(batches, uri),
            "file_path STRING, error STRING",
        )
    )
    return checkpoint(write_status_df)


def write_partition(
    batches: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    """Write one sorted partition of ``(file_path, content, is_last)`` rows for ``write_files``."""
    filesystem, root = connect(uri)
    file_slices = (
        file_slice for batch in batches for file_slice in _iter_file_slices(batch)
    )
    errors = {}
    for name, pieces in groupby(file_slices, itemgetter(0)):
        try:
            _write_file(filesystem, root, name, pieces)
            errors[name] = None
        except OSError as error:
            errors[name] = str(error)
    columns = {"file_path": list(errors), "error": list(errors.values())}
    yield pa.record_batch(
        {name: pa.array(values, pa.string()) for name, values in columns.items()}
    )


def raise_on_write_errors(outcomes: DataFrame) -> None:
    """Raise ``OSError`` if ``write_files`` failed to write any file."""
    failure = outcomes.filter("error IS NOT NULL").first()
    if failure:
        raise OSError(f"could not write {failure.file_path}: {failure.error}")


def extract_archive(archive_df: DataFrame, path: str) -> None:
    """Extract an archive table into a folder tree under ``path``."""
    pieces_df = archive_df.selectExpr(
        "file_path", "0 AS position", "file_bytes AS content"
    )
    raise_on_write_errors(write_files(pieces_df, path))


def connect(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and the path within it."""
    scheme, _, location = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, '/:@')}"
    )


def _iter_file_slices(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Buffer, bool]]:
    """Yield the path, contiguous content buffer slice and ``is_last`` flag of each file in a batch."""
    content = batch["content"].cast(pa.large_binary())
    offsets = memoryview(content.buffers()[1]).cast("q")[content.offset :]
    run_ends = pc.run_end_encode(batch["file_path"]).run_ends.to_pylist()
    for start, end in pairwise([0, *run_ends]):
        buffer_slice = content.buffers()[2][offsets[start] : offsets[end]]
        yield batch["file_path"][start].as_py(), buffer_slice, batch["is_last"][
            end - 1
        ].as_py()


def _write_file(
    filesystem: fs.FileSystem, root: str, name: str, pieces: Iterable[tuple]
) -> None:
    if ".." in name.split("/"):
        raise PermissionError("the path leads outside the folder")
    target_path = f"{root}/{name}"
    parent_dir = posixpath.dirname(target_path)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    try:
        is_complete = False
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as stream:
            for _, content, is_last in pieces:
                stream.write(content)
                is_complete = is_last
        # If an executor dies, the input may be truncated without raising an error.
        if not is_complete:
            raise EOFError(f"the rows of {name} ended early")
        filesystem.move(temp_path, target_path)
    except Exception:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
