"""Archive web pages as WARC records in indexed ZIP packages (WACZ), deduplicating payloads."""

from __future__ import annotations

import base64
import hashlib
import json
import string
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame

from exdate.functions.expressions import exprs
from exdate.llm.arrays import slice_batches
from exdate.llm.frames import salted_join, materialize
from exdate.session import register_module_by_value
from exdate.sources.filesystem import Folder
from exdate.sources.folders import connect

register_module_by_value(__name__)

# WARC 1.1 profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ARCHIVE_NAME = "data.warc.gz"
# Limit the records per package because its index is sorted in memory.
_MAX_RECORDS = 200_000


def write_packages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    package_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Archive each row of ``page_id``, ``url`` and ``html``; return ``package`` and ``n_records``.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages with identical payloads of
    at least ``min_revisit_bytes``, those with the smallest id become response records and the rest
    become revisits. Null ids sort last, null URLs become ``about:blank``, and other columns are
    ignored.

    Each task attempt uses unique file names, and packages become visible only when complete. The
    returned DataFrame lists only packages from committed attempts, so use it instead of listing
    the folder.
    """
    uri = Folder(pages.sparkSession, folder).uri()
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches, "payload", 4 << 20)
            for row in batch.to_pylist()
        )
        for first_row in rows:
            fs, root = connect(uri)
            fs.create_dir(root)
            name = f"pages-{uuid.uuid4().hex}.wacz"
            with fs.open_output_stream(
                f"{root}/.{name}.draft", None, 1 << 20
            ) as stream:
                n_records = _write_package(
                    stream, chain([first_row], rows), package_bytes, capture_time
                )
            fs.move(f"{root}/.{name}.draft", f"{root}/{name}")
            yield pa.record_batch(
                {"package": [f"{uri}/{name}"], "n_records": [n_records]}
            )

    records = _mark_revisits(pages, min_revisit_bytes)
    return materialize(
        records.mapInArrow(write_partition, "package STRING, n_records BIGINT")
    )


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` page id that each revisit refers to, and clear the revisit's payload."""
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(nvl(html, '')) AS payload",
    ).selectExpr("*", "unhex(sha1(payload)) AS digest", "length(payload) AS size")
    duplicates = materialize(
        payloads.filter(f"size >= {min_revisit_bytes}")
        .groupBy("digest")
        .agg(*exprs("min(page_id) AS first_id", "count(*) AS count"))
        .filter("count > 1")
    )
    return (
        salted_join(
            payloads, duplicates, "digest", "page_id, url", "left", counts=duplicates
        )
        .selectExpr("*", "if(first_id <=> page_id, NULL, first_id) AS original")
        .selectExpr(
            "* EXCEPT (payload, first_id, count)",
            "nvl2(original, X'', payload) payload",
        )
    )


def _write_package(
    stream: pa.NativeFile,
    pages: Iterable[dict],
    package_bytes: int,
    capture_time: datetime,
) -> int:
    """Write pages until the package is full and return the number of records written."""
    date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{capture_time:%Y%m%d%H%M%S}"
    lines, offset, checksum = [], 0, hashlib.sha256()
    with zipfile.ZipFile(stream, "w") as package:
        with package.open(f"archive/{_ARCHIVE_NAME}", "w", force_zip64=True) as archive:
            for page in pages:
                record, entry = _serialize_record(page, date)
                entry |= {
                    "offset": offset,
                    "length": len(record),
                    "filename": _ARCHIVE_NAME,
                }
                lines.append(
                    f"{_surt_key(entry['url'])} {timestamp} {json.dumps(entry)}\n"
                )
                archive.write(record)
                checksum.update(record)
                offset += len(record)
                if offset >= package_bytes or len(lines) == _MAX_RECORDS:
                    break
        index = "".join(sorted(lines)).encode()
        package.writestr("indexes/index.cdxj", index, zipfile.ZIP_DEFLATED, 1)
        resources = [
            _resource_descriptor(
                f"archive/{_ARCHIVE_NAME}", checksum.hexdigest(), offset
            ),
            _resource_descriptor(
                "indexes/index.cdxj", hashlib.sha256(index).hexdigest(), len(index)
            ),
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(manifest))
    return len(lines)


def _serialize_record(page: dict, date: str) -> tuple[bytes, dict]:
    """Serialize a page's WARC record as one gzip member and return it with its index entry."""
    url = quote(page["url"] or "about:blank", string.punctuation)
    digest = "sha1:" + base64.b32encode(page["digest"]).decode()
    is_revisit = page["original"] is not None
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['size']}\r\n\r\n"
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers) + len(page["payload"]),
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["original"], digest)
        fields["WARC-Refers-To-Page-ID"] = page["original"]
    warc_headers = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = (
        f"WARC/1.1\r\n{warc_headers}\r\n{http_headers}".encode()
        + page["payload"]
        + b"\r\n\r\n"
    )
    mime = "warc/revisit" if is_revisit else "text/html"
    entry = {"url": url, "mime": mime, "status": "200", "digest": digest}
    return zlib.compress(record, 3, 16 + zlib.MAX_WBITS), entry


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{digest}/{page_id}').urn}>"


def _surt_key(url: str) -> str:
    """Build a SURT key, reversing the host labels so a site's pages sort together in the index."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    return ",".join(reversed(host.removeprefix("www.").split("."))) + ")/" + path


def _resource_descriptor(path: str, sha256: str, size: int) -> dict:
    name = path.rpartition("/")[2]
    return {"name": name, "path": path, "hash": f"sha256:{sha256}", "bytes": size}
