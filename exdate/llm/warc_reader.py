"""Read WARC records from ZIP packages (WACZ) without extracting them.

A package holds WARC files under ``archive/``, stored without ZIP compression, and CDXJ indexes
under ``indexes/``. ``read_index`` loads the indexes as a DataFrame of byte ranges. Filter it as
needed, then use ``read_records`` to fetch only the remaining ranges, with many tasks per package.
"""

from __future__ import annotations

import base64
import hashlib
import json
import posixpath
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from exdate.llm.frames import salted_join, materialize, shuffle_partitions, unpack_row
from exdate.llm.zip_members import STORED, list_members, read_lines
from exdate.session import register_module_by_value
from exdate.sources.folders import connect

register_module_by_value(__name__)

_INDEX_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "member": pa.string(),
        "url": pa.string(),
        "timestamp": pa.string(),
        "mime": pa.string(),
        "start": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "start": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_INDEX_SUFFIXES = (".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz")
# Records that start in the same block of this size are fetched with a single range request.
_REQUEST_BYTES = 2 << 20


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``package`` URI of every ``*.wacz`` file in a folder without opening the files."""
    files = spark.read.format("binaryFile").load(folder, pathGlobFilter="*.wacz")
    return files.selectExpr("path AS package")


def read_index(packages: DataFrame) -> DataFrame:
    """Return one row per indexed record, with its ``start`` and ``length`` in the ``package`` file.

    Null packages are skipped and duplicates are read once. The job fails with the file's name if a
    package is invalid or truncated, has no index or contains ZIP-compressed archives.
    """
    paths = packages.select("package").where("package IS NOT NULL")
    # Set an explicit partition count, or AQE would coalesce these small rows into one task.
    n_partitions = packages.sparkSession.sparkContext.defaultParallelism
    distinct_paths = paths.repartition(n_partitions, "package").distinct()
    return distinct_paths.mapInArrow(
        _read_index_batches, from_arrow_schema(_INDEX_SCHEMA)
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch and parse the record for each row returned by ``read_index``.

    ``headers`` and ``http_headers`` have lowercase keys. ``payload`` is the body as archived,
    and is empty for a revisit. A record that is corrupt or fails its SHA-1 payload digest check
    is returned with an ``error`` and null headers and payload.
    """
    ranges = index.select("package", "start", "length")
    n_partitions = shuffle_partitions(index)
    return (
        ranges.repartition(
            n_partitions, "package", F.expr(f"start DIV {_REQUEST_BYTES}")
        )
        .sortWithinPartitions("package", "start")
        .mapInArrow(_read_record_batches, from_arrow_schema(_RECORD_SCHEMA))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Set each revisit's payload to that of the record it references, or null if it is missing.

    All other rows and columns are preserved, regardless of column names.
    """
    keyed = materialize(
        records.selectExpr("struct(*) AS row").selectExpr(
            "row",
            "row.headers['warc-type'] <=> 'revisit' AS is_revisit",
            "nvl(row.headers[if(is_revisit, 'warc-refers-to', 'warc-record-id')], '') AS source",
        )
    )
    revisits = keyed.where("is_revisit")
    non_revisits = keyed.where("NOT is_revisit")
    payloads = non_revisits.where("source != ''").select("source", "row.payload")
    joined = salted_join(
        revisits, payloads.dropDuplicates(["source"]), "source", "row.start", "left"
    )
    resolved = joined.select(F.col("row").withField("payload", F.col("payload")))
    return unpack_row(non_revisits.select("row").union(resolved))


def _read_index_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for package in (name for batch in batches for name in batch["package"].to_pylist()):
        fs, path = connect(package)
        with fs.open_input_file(path) as file:
            try:
                for entries in batched(_read_index_entries(file, package), 10_000):
                    yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)
            except ValueError as error:
                raise ValueError(f"{package}: {error}") from error


def _read_index_entries(file: pa.NativeFile, package: str) -> Iterator[dict]:
    members = list_members(file)
    archives = {
        posixpath.basename(m.name): m for m in members if m.name.startswith("archive/")
    }
    indexes = [
        m
        for m in members
        if m.name.startswith("indexes/") and m.name.endswith(_INDEX_SUFFIXES)
    ]
    if not indexes:
        raise ValueError("the package has no index")
    for line in (line for index in indexes for line in read_lines(file, index)):
        if not line.strip() or line.startswith(b"!meta "):
            continue
        _, timestamp, fields = line.decode().split(" ", 2)
        entry = json.loads(fields)
        archive = archives.get(posixpath.basename(entry["filename"]))
        offset = int(entry["offset"])
        length = int(entry["length"])
        if archive is None or archive.method != STORED:
            raise ValueError(
                f"{entry['filename']} is absent or not stored uncompressed"
            )
        if not 0 <= offset <= offset + length <= archive.size:
            raise ValueError(f"the index points outside {archive.name}")
        yield {
            "package": package,
            "member": archive.name,
            "url": entry.get("url"),
            "timestamp": timestamp,
            "mime": entry.get("mime"),
            "start": archive.start + offset,
            "length": length,
        }


def _read_record_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for package, package_rows in groupby(rows, itemgetter(0)):
        fs, path = connect(package)
        with fs.open_input_file(path) as file:
            for _, request_rows in groupby(
                package_rows, lambda row: row[1] // _REQUEST_BYTES
            ):
                ranges = [(start, start + length) for _, start, length in request_rows]
                base_offset = ranges[0][0]
                data = file.read_at(
                    max(end for _, end in ranges) - base_offset, base_offset
                )
                records = [
                    {"package": package, "start": start}
                    | _parse_record(data[start - base_offset : end - base_offset])
                    for start, end in ranges
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _parse_record(record: bytes) -> dict:
    if record.startswith(b"\x1f\x8b"):
        try:
            record = zlib.decompress(record, 16 + zlib.MAX_WBITS)
        except zlib.error as error:
            return {"error": str(error)}
    headers, body = _split_headers(record)
    length = headers.get("content-length", "")
    if (
        not record.startswith(b"WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        return {"error": "not a whole WARC record"}
    http_headers, payload = {}, body[: int(length)]
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = _split_headers(payload)
    algorithm, _, expected_digest = (
        headers.get("warc-payload-digest", "").upper().partition(":")
    )
    if algorithm == "SHA1" and headers.get("warc-type") != "revisit":
        digest = hashlib.sha1(payload).digest()
        if expected_digest not in (
            base64.b32encode(digest).decode(),
            digest.hex().upper(),
        ):
            return {"error": "the payload does not match its digest"}
    return {"headers": headers, "http_headers": http_headers, "payload": payload}


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its header fields and body, skipping the start line."""
    head, _, body = message.partition(b"\r\n\r\n")
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, body
