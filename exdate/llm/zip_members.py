"""Locate the members of a ZIP or ZIP64 file using a few range reads.

``zipfile`` only exposes members as streams. This module provides the absolute offset of each
member's data, which tasks need to fetch individual records.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

from exdate.session import register_module_by_value

register_module_by_value(__name__)

STORED, DEFLATED = 0, 8

# ZIP record signatures and struct formats; "x" skips unused fields.
_END, _END_FIELDS = b"PK\x05\x06", "<12xIIH"
_LOCATOR = b"PK\x06\x07"
_LOCATOR_FIELDS = "<8xQ4x"
_END64, _END64_FIELDS = b"PK\x06\x06", "<40xQQ"
_ENTRY = b"PK\x01\x02"
_ENTRY_FIELDS = "<8xHH8xIIHHH8xI"
_LOCAL, _LOCAL_FIELDS = b"PK\x03\x04", "<26xHH"
_ZIP64_EXTRA, _SEE_ZIP64 = 1, 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class Member:
    """A ZIP member with its compression ``method``, ``start`` offset and compressed ``size``."""

    name: str
    method: int
    start: int
    size: int


def list_members(file: pa.NativeFile) -> list[Member]:
    """List members from the central directory, reading local headers to find their data offsets."""
    directory = file.read_at(*_locate_central_directory(file))
    pos = 0
    members = []
    while pos < len(directory):
        (
            flags,
            method,
            size,
            uncompressed_size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = _unpack_record(directory, _ENTRY, _ENTRY_FIELDS, pos)
        pos += struct.calcsize(_ENTRY_FIELDS)
        name = directory[pos : pos + name_len].decode(
            "utf-8" if flags & 0x800 else "cp437"
        )
        extra = directory[pos + name_len : pos + name_len + extra_len]
        _, size, header_offset = _resolve_zip64_values(
            extra, [uncompressed_size, size, header_offset]
        )
        pos += name_len + extra_len + comment_len
        # The local header's name and extra field lengths can differ from the central directory's.
        fixed_len = struct.calcsize(_LOCAL_FIELDS)
        start = (
            header_offset
            + fixed_len
            + sum(
                _unpack_record(
                    file.read_at(fixed_len, header_offset), _LOCAL, _LOCAL_FIELDS
                )
            )
        )
        members.append(Member(name, method, start, size))
    return members


def read_lines(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream the lines of a stored or deflated member, which may itself be a ``.gz`` file."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} uses the unknown compression method {member.method}"
        )
    end = member.start + member.size
    chunks = (
        file.read_at(min(_CHUNK_BYTES, end - pos), pos)
        for pos in range(member.start, end, _CHUNK_BYTES)
    )
    if member.method == DEFLATED:
        chunks = _inflate_chunks(chunks, -zlib.MAX_WBITS)
    if member.name.endswith(".gz"):
        chunks = _inflate_chunks(chunks, 16 + zlib.MAX_WBITS)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _unpack_record(
    data: bytes, signature: bytes, fmt: str, offset: int = 0
) -> tuple[int, ...]:
    if not data.startswith(signature, offset) or len(data) < offset + struct.calcsize(
        fmt
    ):
        raise ValueError(f"the ZIP record {signature!r} is damaged")
    return struct.unpack_from(fmt, data, offset)


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's size and offset from the ZIP or ZIP64 end record."""
    end_len = struct.calcsize(_END_FIELDS)
    locator_len = struct.calcsize(_LOCATOR_FIELDS)
    tail_len = min(file.size(), locator_len + end_len + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_len, file.size() - tail_len)
    pos = max(tail_len - end_len + len(_END), 0)
    # The signature may also appear in a comment, so require the record's comment to end at EOF.
    while (pos := tail.rfind(_END, 0, pos)) >= 0:
        size, start, comment_len = _unpack_record(tail, _END, _END_FIELDS, pos)
        if pos + end_len + comment_len != tail_len:
            continue
        if pos < locator_len or not tail.startswith(_LOCATOR, pos - locator_len):
            return size, start
        (end64_offset,) = _unpack_record(
            tail, _LOCATOR, _LOCATOR_FIELDS, pos - locator_len
        )
        return _unpack_record(
            file.read_at(struct.calcsize(_END64_FIELDS), end64_offset),
            _END64,
            _END64_FIELDS,
        )
    raise ValueError("no ZIP directory: the file is cut off or not a ZIP file")


def _resolve_zip64_values(extra: bytes, values: list[int]) -> list[int]:
    """Replace each value that overflowed 32 bits with the next value in the ZIP64 extra field."""
    pos = 0
    while _SEE_ZIP64 in values and pos + 4 <= len(extra):
        header_id, length = struct.unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        pos += 4 + length
    return values


def _inflate_chunks(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress concatenated streams, such as the blocks of a compressed index."""
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
