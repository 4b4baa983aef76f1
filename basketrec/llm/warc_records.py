"""Build and parse WARC 1.1 records (ISO 28500). Each record is a separate gzip member to allow random access."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = zlib.MAX_WBITS | 16
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 16


class Page(NamedTuple):
    page_id: int | None
    url: str | None
    digest: str

    @property
    def record_id(self) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(tuple(self))).urn}>"

    @property
    def target_uri(self) -> str:
        """The URL with whitespace and control characters percent-encoded so it cannot terminate the header line."""
        return re.sub(
            r"[\s\x00-\x1f\x7f]",
            lambda match: quote(match[0]),
            self.url or "about:blank",
        )


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_info_record(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, file_name).urn}>",
    }
    fields |= {
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: basketrec\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Page, payload: bytes, original: Page | None, date: str
) -> bytes:
    """Build a response record, or a revisit record with only the HTTP header if ``original`` stores the payload."""
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": page.target_uri,
        "WARC-Payload-Digest": f"sha1:{page.digest}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.target_uri,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    return _build_gzip_member(
        fields, http_header if original else http_header + payload
    )


def parse_record(member: bytes) -> dict:
    """Parse a gzipped record. Payload size and digest are computed from the data, or read from a revisit's headers."""
    header, _, body = zlib.decompress(member, _GZIP_WBITS).partition(_BLANK_LINE)
    fields = _fields(header)
    length = _number(fields.get("content-length"))
    if (
        not header.startswith(b"WARC/")
        or length is None
        or len(body) < length
        or body[length:].strip()
    ):
        raise ValueError("the gzip member does not hold exactly one WARC record")
    http_header, payload = b"", body[:length]
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_BLANK_LINE)
    record = dict(
        record_type=fields.get("warc-type"),
        page_id=_number(fields.get("page-id")),
        url=fields.get("warc-target-uri"),
        date=fields.get("warc-date"),
        refers_to=_number(fields.get("refers-to-page-id")),
    )
    if record["record_type"] == "revisit":
        digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
        return dict(
            record,
            payload_bytes=_number(_fields(http_header).get("content-length")),
            payload_digest=digest,
        )
    return dict(
        record,
        payload=payload,
        payload_bytes=len(payload),
        payload_digest=payload_digest(payload),
    )


def iter_gzip_members(archive: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and compressed bytes of each gzip member in a file."""
    offset, data = 0, archive.read(_READ_BYTES)
    while data:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        member = bytearray()
        while not decompressor.eof:
            if not data:
                raise ValueError(f"the record at byte {offset} is cut short")
            decompressor.decompress(data)
            member += data[: len(data) - len(decompressor.unused_data)]
            data = decompressor.unused_data or archive.read(_READ_BYTES)
        yield offset, bytes(member)
        offset += len(member)


def _build_gzip_member(fields: dict, block: bytes) -> bytes:
    fields = fields | {
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Content-Length": len(block),
    }
    return zlib.compress(
        _format_header("WARC/1.1", fields) + block + _BLANK_LINE, wbits=_GZIP_WBITS
    )


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _number(text: str | None) -> int | None:
    return int(text) if re.fullmatch(r"-?[0-9]+", text or "") else None
