import gzip
import io
import json
import random
import zipfile

import pyarrow as pa
import pytest

from exdate.llm.warc_reader import (
    list_packages,
    read_index,
    read_records,
    resolve_revisits,
)
from exdate.llm.warc_writer import write_packages
from exdate.llm.zip_members import list_members, read_lines
from tests.llm.corpora import make_df, make_edge_case_rows, generate_text, sort_rows

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def make_third_party_package(records):
    """Build a third-party-style WACZ package: uncompressed WARC and a block-gzipped index."""
    buffer, index, offset = io.BytesIO(), b"", 0
    for record in records:
        entry = {
            "url": f"u{offset}",
            "offset": offset,
            "length": len(record),
            "filename": "a.warc",
        }
        index += gzip.compress(f"key 2020 {json.dumps(entry)}\n".encode())
        offset += len(record)
    with zipfile.ZipFile(buffer, "w") as package:
        package.writestr("indexes/index.cdx.gz", index, zipfile.ZIP_DEFLATED)
        package.writestr("archive/a.warc", b"".join(records))
    return buffer.getvalue()


@pytest.mark.parametrize("zip64", [False, True])
def test_list_members_supports_zip_and_zip64(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 8)
    buffer = io.BytesIO()
    content = b"first line\nsecond line"
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = b"PK\x05\x06 only looks like an end record"
        package.writestr("packed", content, zipfile.ZIP_DEFLATED)
        package.writestr("archive/é", content)
    data = buffer.getvalue()
    assert (b"PK\x06\x06" in data) == zip64
    deflated, stored = list_members(pa.BufferReader(data))
    assert (stored.name, data[stored.start :][: stored.size]) == ("archive/é", content)
    assert list(read_lines(pa.BufferReader(data), deflated)) == content.split(b"\n")
    with pytest.raises(ValueError, match="cut off"):
        list_members(pa.BufferReader(data[:-3]))


def test_pages_round_trip_with_duplicates_stored_as_revisits(spark, tmp_path):
    rng = random.Random(4)
    duplicate_html = "<p>\r\n\r\nWARC/1.1\r\n\r\n</p>"
    bodies = [generate_text(rng, 80) if i % 2 else duplicate_html for i in range(600)]
    pages = [(i, f"http://example.org/{i}", html) for i, html in enumerate(bodies)]
    pages += [
        (i, rng.choice([None, "a b\r\nX: é"]), text)
        for i, text in make_edge_case_rows(rng)
    ]
    pages_df = make_df(spark, pages, PAGE_SCHEMA, "digest size payload")
    packages = write_packages(
        pages_df, str(tmp_path), min_revisit_bytes=1, package_bytes=50_000
    )
    assert packages.count() == list_packages(spark, str(tmp_path)).count() > 2
    assert all(zipfile.ZipFile(path).testzip() is None for path in tmp_path.iterdir())
    records = read_records(read_index(packages))
    assert records.filter(records.payload == duplicate_html.encode()).count() == 1
    resolved = resolve_revisits(
        records.selectExpr("*", "7 source", "7 is_revisit", "7 row")
    )
    actual = resolved.filter("source = 7 AND is_revisit = 7 AND row = 7").selectExpr(
        "bigint(headers['warc-page-id'])",
        "headers['warc-refers-to-page-id']",
        "string(payload)",
    )
    assert sort_rows(actual.collect()) == sort_rows(
        (i, "0" if html == duplicate_html and i else None, html or "")
        for i, _, html in pages
    )


def test_reads_only_selected_records_and_reports_corruption(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nX: a\r\n b\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    # These two records are deliberately corrupted.
    bad_digest = record.replace(b"X:", b"WARC-Payload-Digest: sha1:")
    truncated = record[:-6]
    (tmp_path / "a b.wacz").write_bytes(
        make_third_party_package([record, record, bad_digest, truncated])
    )
    index = read_index(list_packages(spark, str(tmp_path))).filter("url != 'u0'")
    valid_row, *corrupt_rows = read_records(index).orderBy("start").collect()
    assert (valid_row.payload, valid_row.headers["x"], valid_row.error) == (
        b"hi",
        "a b",
        None,
    )
    assert [row.error.split()[-1] for row in corrupt_rows] == ["digest", "record"]


def test_empty_input_produces_no_records(spark, tmp_path):
    packages = write_packages(make_df(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert read_records(read_index(packages)).collect() == []
