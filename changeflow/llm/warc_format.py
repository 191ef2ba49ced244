"""Read and write Zstandard-compressed WARC files: an optional skippable dictionary frame, then one frame per record."""

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import zstandard

_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
_DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
_SKIPPABLE_MAGICS = {struct.pack("<I", 0x184D2A50 + variant) for variant in range(16)}
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0)

_DICTIONARY_BYTES = 64 << 10
_TRAINING_BYTES = 2 << 20
_RUN_LENGTH_BLOCK = 1
_BLANK_LINE = b"\r\n\r\n"
_MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_URL_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")


class ArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_page_id: int | None,
    date: str,
) -> bytes:
    """Build a page's WARC response record, or a revisit record if it is a duplicate of `original_page_id`."""
    digest = _sha1(payload)
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block = http_headers + payload if original_page_id is None else http_headers
    headers = {
        "WARC-Type": "response" if original_page_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_URL_CHAR_PATTERN.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original_page_id is not None:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original_page_id, digest, date)
        headers["Refers-To-Page-ID"] = original_page_id
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def compress_records(records: Iterator[bytes]) -> Iterator[bytes]:
    """Yield the compressed frames of an archive, training a dictionary on the first records if there are enough."""
    samples, sample_bytes = [], 0
    while (
        sample_bytes < _TRAINING_BYTES and (record := next(records, None)) is not None
    ):
        samples.append(record)
        sample_bytes += len(record)
    try:
        dictionary = zstandard.train_dictionary(
            min(_DICTIONARY_BYTES, sample_bytes // 16), samples, k=256, d=8, steps=1
        )
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed_dictionary = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        yield _DICTIONARY_MAGIC + struct.pack(
            "<I", len(compressed_dictionary)
        ) + compressed_dictionary
    yield from map(
        zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress,
        chain(samples, records),
    )


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[dict]:
    """Yield each record's `offset` with its parsed fields, or with an `error` if it cannot be read."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while frame := _read_next_frame(stream, max_record_bytes):
            if frame.startswith(_FRAME_MAGIC):
                try:
                    yield {
                        "offset": offset,
                        **_parse_record(
                            _decompress(decompressor, frame, max_record_bytes)
                        ),
                    }
                except (ArchiveError, zstandard.ZstdError) as error:
                    yield {"offset": offset, "error": str(error)}
            elif frame.startswith(_DICTIONARY_MAGIC):
                dictionary = frame[8:]
                if dictionary.startswith(_FRAME_MAGIC):
                    dictionary = _decompress(
                        zstandard.ZstdDecompressor(), dictionary, max_record_bytes
                    )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            offset += len(frame)
    except (ArchiveError, zstandard.ZstdError) as error:
        yield {
            "offset": offset,
            "error": f"{error}; the rest of the archive cannot be read",
        }


def _read_next_frame(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read the next frame, or return empty bytes at EOF.

    The frame boundary is found from block headers alone, so corrupt block data does not affect later frames.
    """
    frame = bytearray(stream.read(4))

    def read_into_frame(num_bytes: int) -> bytes:
        if len(frame) + num_bytes > max_bytes:
            raise ArchiveError(f"the frame is larger than {max_bytes} bytes")
        if len(data := stream.read(num_bytes)) < num_bytes:
            raise ArchiveError("the frame is cut off")
        frame.extend(data)
        return data

    if bytes(frame) in _SKIPPABLE_MAGICS:
        read_into_frame(int.from_bytes(read_into_frame(4), "little"))
    elif frame == _FRAME_MAGIC:
        has_checksum = read_into_frame(1)[0] & 0b100
        read_into_frame(zstandard.frame_header_size(frame) - len(frame))
        is_last_block = False
        while not is_last_block:
            header = int.from_bytes(read_into_frame(3), "little")
            is_last_block = header & 1
            block_type = header >> 1 & 0b11
            block_size = header >> 3
            read_into_frame(1 if block_type == _RUN_LENGTH_BLOCK else block_size)
        read_into_frame(4 if has_checksum else 0)
    elif frame:
        raise ArchiveError("no Zstandard frame starts here")
    return bytes(frame)


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise ArchiveError(f"the record is larger than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _parse_record(record: bytes) -> dict:
    version, headers, body = _split_message(record)
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ArchiveError("the record does not start with a WARC version")
    if missing := [name for name in _MANDATORY_HEADERS if not headers.get(name)]:
        raise ArchiveError(f"missing headers: {', '.join(missing)}")
    block = body.removesuffix(_BLANK_LINE)
    if len(block) == len(body) or len(block) != _parse_int(
        headers.get("content-length")
    ):
        raise ArchiveError("Content-Length does not lead to the end of the frame")

    record_type = headers["warc-type"]
    digest = headers.get("warc-payload-digest")
    is_http = headers.get("content-type", "").startswith("application/http")
    _, http_headers, payload = _split_message(block) if is_http else (None, {}, block)
    payload_size = len(payload)
    if record_type == "revisit":
        payload = None
        payload_size = _parse_int(http_headers.get("content-length"))
    elif digest and digest.startswith("sha1:") and not _matches_sha1(payload, digest):
        raise ArchiveError("the payload does not have its stated digest")
    return {
        "record_type": record_type,
        "record_id": headers["warc-record-id"],
        "date": headers["warc-date"],
        "url": headers.get("warc-target-uri"),
        "page_id": _parse_int(headers.get("page-id")),
        "refers_to": _parse_int(headers.get("refers-to-page-id")),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_bytes": payload_size,
        "payload_digest": digest,
        "payload": payload,
    }


def _split_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a WARC or HTTP message into its start line, headers (keyed by lowercase name) and body."""
    head, _, body = message.partition(_BLANK_LINE)
    start_line, *header_lines = re.sub(
        r"\r\n[ \t]+", " ", head.decode(errors="replace")
    ).split("\r\n")
    fields = (line.partition(":") for line in header_lines)
    return (
        start_line,
        {name.lower(): value.strip(" \t") for name, _, value in fields},
        body,
    )


def _parse_int(text: str | None) -> int | None:
    is_integer = (
        text and re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_integer else None


def _sha1(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _matches_sha1(payload: bytes, digest: str) -> bool:
    """Check the payload against a SHA-1 digest, encoded in the usual Base32 or in the hex that some writers use."""
    return (
        digest.upper() == _sha1(payload).upper()
        or digest.lower() == f"sha1:{hashlib.sha1(payload).hexdigest()}"
    )


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    """Return a deterministic record ID, so a revisit can derive its response's ID and task retries reproduce it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"
