"""Read and write individual WARC records (ISO 28500), uncompressed or as one gzip member per record."""

import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import Any, BinaryIO
from urllib.parse import quote

WARC_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_GZIP_WBITS = zlib.MAX_WBITS + 16
_HEADER_TERMINATOR = b"\r\n\r\n"
_VERSION_LINE_PATTERN = re.compile(rb"WARC/1\.\d\r\n")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def format_record(
    record_id: str, url: str | None, date: str, payload: bytes, refers_to: str | None
) -> bytes:
    """Serialize a response record, or a revisit record if ``refers_to`` identifies a response with the same payload."""
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
    }
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if refers_to:
        headers |= {"WARC-Refers-To": refers_to, "WARC-Profile": _REVISIT_PROFILE}
    else:
        block += payload
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _HEADER_TERMINATOR
    )


def compress(record: bytes) -> bytes:
    return zlib.compress(record, zlib.Z_BEST_SPEED, _GZIP_WBITS)


def find_next_record_offset(
    file: BinaryIO, offset: int, file_size: int, compressed: bool
) -> int | None:
    """Return the offset just past the record at ``offset``, or None if no complete record starts there."""
    file.seek(offset)
    if compressed:
        return _find_gzip_member_end(file)
    headers = _read_headers(file)
    if (
        headers is None
        or (
            end := file.tell()
            + int(headers["content-length"])
            + len(_HEADER_TERMINATOR)
        )
        > file_size
    ):
        return None
    file.seek(end - len(_HEADER_TERMINATOR))
    return end if file.read(len(_HEADER_TERMINATOR)) == _HEADER_TERMINATOR else None


def parse_records(content: bytes, compressed: bool) -> Iterator[dict[str, Any] | None]:
    """Yield the records between two record boundaries. A gzip member may contain several records.

    If the remaining content is corrupt, yield None and stop.
    """
    content = zlib.decompress(content, _GZIP_WBITS) if compressed else content
    stream = io.BytesIO(content)
    while (start := stream.tell()) < len(content):
        if not find_next_record_offset(stream, start, len(content), compressed=False):
            yield None
            return
        stream.seek(start)
        headers = _read_headers(stream)
        yield _build_record_dict(headers, stream.read(int(headers["content-length"])))
        stream.seek(len(_HEADER_TERMINATOR), io.SEEK_CUR)


def _build_record_dict(headers: dict[str, str], block: bytes) -> dict[str, Any]:
    http_headers, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = block.partition(_HEADER_TERMINATOR)
    if headers.get("warc-type") == "revisit":
        length_match = _CONTENT_LENGTH_PATTERN.search(http_headers)
        payload = None
        n_bytes = length_match and int(length_match[1])
        digest = headers.get("warc-payload-digest")
    else:
        n_bytes = len(payload)
        digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "payload_bytes": n_bytes,
        "payload_digest": digest,
        "payload": payload,
    }


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Parse the headers after the version line into a dict keyed by lowercase name.

    Return None if they are malformed or lack a valid Content-Length.
    """
    if not _VERSION_LINE_PATTERN.fullmatch(stream.readline(len(WARC_MAGIC) + 3)):
        return None
    headers, name = {}, None
    while (line := stream.readline()) != b"\r\n":
        text = line.decode(errors="replace")
        if name and text.startswith((" ", "\t")):
            headers[name] = f"{headers[name]} {text.strip()}".strip()
        elif ":" in text and text.endswith("\r\n"):
            name, _, value = text.partition(":")
            headers[name := name.lower()] = value.strip()
        else:
            return None
    return (
        headers
        if re.fullmatch("[0-9]{1,18}", headers.get("content-length", ""))
        else None
    )


def _find_gzip_member_end(file: BinaryIO) -> int | None:
    """Return the end offset of the current gzip member, or None if it is corrupt, truncated or not WARC data.

    Decompresses in small chunks and retains only the leading bytes. The gzip checksum verifies integrity.
    """
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    prefix = b""
    while not decompressor.eof:
        chunk = file.read(8192)
        try:
            prefix = (prefix + decompressor.decompress(chunk)[: len(WARC_MAGIC)])[
                : len(WARC_MAGIC)
            ]
        except zlib.error:
            return None
        if not chunk or not WARC_MAGIC.startswith(prefix):
            return None
    return file.tell() - len(decompressor.unused_data) if prefix == WARC_MAGIC else None
