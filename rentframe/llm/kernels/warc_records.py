"""Read and write WARC 1.1 records (ISO 28500) in the IIPC Zstandard format."""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import zstandard

# Zstandard skippable frames: the dictionary frame's magic number, and an empty frame.
DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HAS_CHECKSUM = 0b100
_NO_URL = "about:blank#unknown"
_VISIBLE_ASCII = bytes(range(0x21, 0x7F)).decode()


def serialize_page(page: dict, date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record if ``refers_to`` is set."""
    payload = page["payload"]
    is_revisit = page.get("refers_to") is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    digest = _digest(payload)
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(date, page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _digest(block),
    }
    if is_revisit:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, page["refers_to"], digest),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Target-URI": _encode_uri(page["refers_to_url"]),
            "WARC-Refers-To-Page-ID": page["refers_to"],
            "WARC-Truncated": "length",
        }
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_headers("WARC/1.1", warc_headers) + block + b"\r\n\r\n"


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build an archive's leading skippable frame, which holds the compressed dictionary."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return struct.pack("<II", DICTIONARY_MAGIC, len(compressed)) + compressed


def read_pages(archive: bytes) -> Iterator[dict]:
    """Yield an archive's response and revisit records, verifying SHA-1 block digests."""
    if not _ends_on_frame_boundary(archive):
        raise ValueError("damaged WARC archive: its last frame is cut off")
    source, dictionary = io.BytesIO(archive), None
    magic, size = struct.unpack_from("<II", archive)
    if magic == DICTIONARY_MAGIC:
        dictionary_bytes = source.read(8 + size)[8:]
        if dictionary_bytes.startswith(zstandard.FRAME_HEADER):
            dictionary_bytes = zstandard.decompress(dictionary_bytes)
        dictionary = zstandard.ZstdCompressionDict(dictionary_bytes)
    stream = zstandard.ZstdDecompressor(dictionary).stream_reader(
        source, read_across_frames=True
    )
    reader = io.BufferedReader(stream)
    while warc_headers := _read_headers(reader):
        block = reader.read(int(warc_headers.get("content-length", 0)))
        has_terminator = reader.read(4) == b"\r\n\r\n"
        expected_digest = warc_headers.get("warc-block-digest", "")
        if (
            not has_terminator
            or expected_digest.startswith("sha1:")
            and expected_digest != _digest(block)
        ):
            raise ValueError(
                f"damaged WARC record {warc_headers.get('warc-record-id')}"
            )
        if warc_headers["warc-type"] in ("response", "revisit"):
            yield _parse_page(warc_headers, io.BytesIO(block))


def _ends_on_frame_boundary(archive: bytes) -> bool:
    """Scan frames and blocks (RFC 8878) for truncation, which the decompressor treats as EOF."""
    offset = 0
    while len(header := archive[offset : offset + 18]) >= 8:
        if not header.startswith(zstandard.FRAME_HEADER):
            offset += 8 + int.from_bytes(header[4:8], "little")
            continue
        offset = offset + zstandard.frame_header_size(header)
        is_last_block = False
        while not is_last_block and offset <= len(archive):
            block_header = int.from_bytes(archive[offset : offset + 3], "little")
            is_last_block = block_header & 1
            is_rle_block = block_header >> 1 & 3 == 1
            offset += 3 + (1 if is_rle_block else block_header >> 3)
        offset += 4 if header[4] & _HAS_CHECKSUM else 0
    return offset == len(archive)


def _parse_page(warc_headers: dict[str, str], block: io.BytesIO) -> dict:
    http_headers = _read_headers(block)
    if warc_headers["warc-type"] == "response":
        payload = block.read()
        size, digest = len(payload), _digest(payload)
    else:
        payload = None
        size = _parse_optional_int(http_headers.get("content-length"))
        digest = warc_headers.get("warc-payload-digest", "")
    url = warc_headers.get("warc-target-uri")
    return {
        "page_id": _parse_optional_int(warc_headers.get("warc-page-id")),
        "url": None if url == _NO_URL else url,
        "record_id": warc_headers.get("warc-record-id"),
        "record_type": warc_headers["warc-type"],
        "refers_to": _parse_optional_int(warc_headers.get("warc-refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest.removeprefix("sha1:"),
        "payload": payload,
    }


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"{start_line}\r\n{''.join(lines)}\r\n".encode()


def _read_headers(stream: io.BufferedIOBase) -> dict[str, str]:
    stream.readline()
    headers = {}
    while line := stream.readline().strip():
        name, _, value = line.decode(errors="replace").partition(":")
        headers[name.lower()] = value.strip()
    return headers


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(date: str, page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url, _VISIBLE_ASCII) if url else _NO_URL


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
