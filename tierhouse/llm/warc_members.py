"""Serialize WARC 1.1 records as gzip members and read them starting from any byte offset."""

from __future__ import annotations

import string
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa

PAGE_ID = "X-Page-ID"
REFERS_TO_PAGE_ID = "X-Refers-To-Page-ID"

_GZIP_MAGIC, _GZIP_FORMAT = b"\x1f\x8b\x08", 31
_VERSION, _BLANK_LINE = b"WARC/1.", b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Deflate stores incompressible data verbatim, in blocks of at most this size.
_MAX_STORED_BLOCK_BYTES = 65_535
_READ_BYTES, _INFLATE_BYTES = 1 << 18, 1 << 13


def build_page_member(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    refers_to: int | None,
    stamp: str,
) -> bytes:
    """Build a gzipped response record, or a revisit without the payload if ``refers_to`` is set."""

    def build_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{stamp} {record_page_id} {digest}').urn}>"

    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        payload if refers_to is None else b""
    )
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": stamp,
        "WARC-Target-URI": quote(url or "about:blank", string.punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        PAGE_ID: page_id,
    }
    if refers_to is not None:
        headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = build_record_id(refers_to)
        headers[REFERS_TO_PAGE_ID] = refers_to
    headers |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return zlib.compress(
        _format_headers("WARC/1.1", headers) + block + _BLANK_LINE, 4, _GZIP_FORMAT
    )


class ArchiveReader:
    """Streaming WARC reader that holds one record and one read buffer in memory at a time."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._buffer, self._buffered_at = b"", 0

    def records(self, start: int, end: int) -> Iterator[dict]:
        """Yield the records in a byte range. Ranges that partition a file cover each byte once."""
        end = min(end, self._size)
        offset = self._boundary(start, end) if start else 0
        if offset >= end:
            return
        stop = self._boundary(end, self._size)
        while offset < stop:
            record = self._record(offset)
            if record is None:
                resync_offset = next(
                    filter(self._record, self._magic(offset + 1, stop)), stop
                )
                record = {
                    "offset": offset,
                    "length": resync_offset - offset,
                    "record_type": "damaged",
                }
            yield record
            offset += record["length"]

    def _boundary(self, start: int, end: int) -> int:
        """Return the first verified record offset in ``[start, end)``, or ``end`` if none exists."""
        return next(filter(self._starts_chain, self._magic(start, end)), end)

    def _starts_chain(self, start: int) -> bool:
        """Check whether ``start`` begins a sequence of top-level records.

        An archive nested in a payload also exposes valid records, but only within one stored block.
        Consecutive records that span more than that, or reach EOF, belong to the outer file.
        """
        offset = start
        while offset < self._size and offset - start <= _MAX_STORED_BLOCK_BYTES:
            if (record := self._record(offset)) is None:
                return False
            offset += record["length"]
        return True

    def _magic(self, start: int, end: int) -> Iterator[int]:
        for chunk_start in range(start, end, _INFLATE_BYTES):
            data = self._bytes(
                chunk_start,
                min(_INFLATE_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1,
            )
            position = -1
            while (position := data.find(_GZIP_MAGIC, position + 1)) >= 0:
                yield chunk_start + position

    def _record(self, offset: int) -> dict | None:
        """Return the record at ``offset``, or None if it fails to decompress, validate or parse."""
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        content = bytearray()
        position = offset
        try:
            while not decompressor.eof:
                data = self._bytes(position, _INFLATE_BYTES)
                content += decompressor.decompress(data)
                position += len(data)
                if not data or not _VERSION.startswith(content[: len(_VERSION)]):
                    return None
            length = position - offset - len(decompressor.unused_data)
            return {"offset": offset, "length": length} | _parse_record(bytes(content))
        except (zlib.error, KeyError, ValueError):
            return None

    def _bytes(self, offset: int, count: int) -> bytes:
        count = min(count, self._size - offset)
        if not 0 <= offset - self._buffered_at <= len(self._buffer) - count:
            self._buffer, self._buffered_at = (
                self._file.read_at(_READ_BYTES, offset),
                offset,
            )
        start = offset - self._buffered_at
        return self._buffer[start : start + count]


def _format_headers(start_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}


def _parse_record(content: bytes) -> dict:
    header_bytes, _, body = content.partition(_BLANK_LINE)
    headers = _parse_headers(header_bytes)
    content_length = int(headers["content-length"])
    if content_length < 0 or body[content_length:] != _BLANK_LINE:
        raise ValueError("the block isn't as long as its header says")
    record = {
        "record_type": headers["warc-type"],
        "headers": headers,
        "payload": body[:content_length],
    }
    if headers.get("content-type", "").startswith("application/http"):
        http_header_bytes, _, record["payload"] = record["payload"].partition(
            _BLANK_LINE
        )
        record["http_headers"] = _parse_headers(http_header_bytes)
    return record
