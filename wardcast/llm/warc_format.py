"""The .warc.zst binary format: a dictionary in a leading skippable frame, then one Zstandard frame per record."""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import BinaryIO

import zstandard

# Defined by the WARC standard, its Zstandard annex and RFC 8878.
VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
SKIPPABLE_FRAME_MAGICS = range(0x184D2A50, 0x184D2A60)
BLANK_LINE = b"\r\n\r\n"

DICTIONARY_BYTES = 1 << 16
SAMPLE_BYTES = 1 << 20
MAX_RECORD_BYTES = 1 << 30
_MAX_SKIPPABLE_BYTES = 1 << 30
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?Z)?)?)?")


class ArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join([VERSIONS[-1], *lines, f"Content-Length: {len(block)}"])
    return header.encode() + BLANK_LINE + block + BLANK_LINE


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Validate a record and return its WARC headers, HTTP headers and payload. Header names are lowercased."""
    version, fields, body = _split_header(record)
    if version not in VERSIONS:
        raise ArchiveError("The frame does not start with a WARC version")
    if missing := [name for name in REQUIRED_FIELDS if not fields.get(name)]:
        raise ArchiveError(f"The header lacks {', '.join(missing)}")
    if not _DATE_PATTERN.fullmatch(fields["warc-date"]):
        raise ArchiveError("WARC-Date is not a time in UTC")
    length = fields["content-length"]
    if not re.fullmatch("[0-9]{1,18}", length) or body[int(length) :] != BLANK_LINE:
        raise ArchiveError(
            "The frame does not hold exactly one block of Content-Length bytes"
        )
    http_headers, payload = {}, body[: int(length)]
    if payload and fields.get("content-type", "").startswith("application/http"):
        _, http_headers, payload = _split_header(payload)
    algorithm, _, expected_digest = (
        fields.get("warc-payload-digest", "").lower().partition(":")
    )
    if algorithm == "sha1" and fields["warc-type"] != "revisit":
        digest = hashlib.sha1(payload).digest()
        if expected_digest not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower(),
        ):
            raise ArchiveError("The payload does not match WARC-Payload-Digest")
    return fields, http_headers, payload


def compress_records(
    records: Iterator[bytes], level: int = 3, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[bytes]:
    """Yield the compressed frames of one archive.

    The dictionary is trained on the first records. If there are too few to train on, no dictionary is used.
    """
    sample, n_bytes = [], 0
    while n_bytes < SAMPLE_BYTES and (record := next(records, None)):
        sample.append(record)
        n_bytes += len(record)
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, sample, k=512, d=8, level=level
        )
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed_dictionary = zstandard.compress(dictionary.as_bytes())
        yield struct.pack(
            "<II", DICTIONARY_FRAME_MAGIC, len(compressed_dictionary)
        ) + compressed_dictionary
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    for record in chain(sample, records):
        if len(record) > max_record_bytes:
            raise ArchiveError(
                f"A record has {len(record)} bytes, and at most {max_record_bytes} are allowed"
            )
        yield compressor.compress(record)


def read_records(
    stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[dict]:
    """Yield each record's frame `offset` with either its `fields`, `http` and `payload`, or an `error`.

    A corrupt record does not affect the others. If frame boundaries can no longer be determined, one final error is
    yielded and reading stops.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic := stream.read(4):
            frame, magic_number = _read_frame(magic, stream), int.from_bytes(
                magic, "little"
            )
            if magic_number == DICTIONARY_FRAME_MAGIC and offset == 0:
                dictionary_bytes = frame[8:]
                if dictionary_bytes.startswith(zstandard.FRAME_HEADER):
                    dictionary_bytes = _decompress(
                        decompressor, dictionary_bytes, _MAX_SKIPPABLE_BYTES
                    )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary_bytes)
                )
            elif magic_number not in SKIPPABLE_FRAME_MAGICS:
                yield {"offset": offset} | _decode_record(
                    decompressor, frame, max_record_bytes
                )
            offset += len(frame)
    except (ArchiveError, zstandard.ZstdError) as error:
        yield {"offset": offset, "error": str(error)}


def _decode_record(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> dict:
    try:
        return dict(
            zip(
                ("fields", "http", "payload"),
                parse_record(_decompress(decompressor, frame, max_bytes)),
            )
        )
    except (ArchiveError, zstandard.ZstdError) as error:
        return {"error": str(error)}


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise ArchiveError(f"The frame holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _read_frame(magic: bytes, stream: BinaryIO) -> bytes:
    """Read one complete frame, using the block sizes to find its end without decompressing it."""
    parts = [magic]

    def read_exact(n_bytes: int) -> bytes:
        if (
            n_bytes > _MAX_SKIPPABLE_BYTES
            or len(part := stream.read(n_bytes)) < n_bytes
        ):
            raise ArchiveError("The archive ends inside a frame")
        parts.append(part)
        return part

    if int.from_bytes(magic, "little") in SKIPPABLE_FRAME_MAGICS:
        read_exact(int.from_bytes(read_exact(4), "little"))
    elif magic == zstandard.FRAME_HEADER:
        descriptor = read_exact(1)
        read_exact(zstandard.frame_header_size(magic + descriptor) - 5)
        is_last_block = False
        while not is_last_block:
            block_header = int.from_bytes(read_exact(3), "little")
            is_last_block = block_header & 1
            is_rle_block = block_header >> 1 & 3 == 1
            read_exact(1 if is_rle_block else block_header >> 3)
        has_checksum = descriptor[0] & 4
        read_exact(4 if has_checksum else 0)
    else:
        raise ArchiveError("No Zstandard frame starts here")
    return b"".join(parts)


def _split_header(content: bytes) -> tuple[str, dict[str, str], bytes]:
    """Return the first line, header fields and body. Folded lines are unfolded and repeated fields are comma-joined."""
    header, separator, body = content.partition(BLANK_LINE)
    if not separator:
        raise ArchiveError("The header has no end")
    first_line, *lines = re.sub(
        "\r\n[ \t]+", " ", header.decode(errors="replace")
    ).split("\r\n")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not (name and colon):
            raise ArchiveError("A header line has no field name")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return first_line, fields, body
