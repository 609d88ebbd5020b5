"""Serialize and parse WARC 1.1 records and archives in the "Zstandard Compression for WARC Files" format.

An archive starts with a skippable frame containing the dictionary. Each record follows in its own frame, so it can
be read independently given its offset.
"""

import struct
from collections.abc import Iterator, Mapping

import zstandard

_DICTIONARY_MAGIC = 0x184D2A5D
_EXTENSION_MAGIC = 0x184D2A50
_SKIPPABLE_HEADER, _HEADER_BYTES = "<II", 8
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header ``fields`` whose value is None."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's header fields, keyed by lowercase name, and its content block."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields.get("content-length", len(body)))
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("A frame does not hold exactly one WARC record")
    return fields, body[:length]


def extract_http_payload(block: bytes) -> bytes:
    return block.partition(_BLANK_LINE)[2]


def build_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return (
        struct.pack(_SKIPPABLE_HEADER, _DICTIONARY_MAGIC, len(compressed)) + compressed
    )


def build_extension_header(size: int) -> bytes:
    """Build a skippable frame header that makes readers ignore the next ``size`` bytes."""
    return struct.pack(_SKIPPABLE_HEADER, _EXTENSION_MAGIC, size)


def read_frames(archive: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed size and decompressed content of each record frame."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        magic, size = struct.unpack(
            _SKIPPABLE_HEADER,
            archive[offset : offset + _HEADER_BYTES].ljust(_HEADER_BYTES),
        )
        if magic >> 4 == _EXTENSION_MAGIC >> 4:
            offset += _HEADER_BYTES + size
            if magic == _DICTIONARY_MAGIC:
                frame_data = archive[offset - size : offset]
                dictionary = (
                    zstandard.decompress(frame_data)
                    if frame_data.startswith(zstandard.FRAME_HEADER)
                    else frame_data
                )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            continue
        frame = decompressor.decompressobj()
        parts = []
        end = offset
        while not frame.eof:
            if end == len(archive):
                raise ValueError(
                    f"The archive ends inside the record at offset {offset}"
                )
            parts.append(frame.decompress(archive[end : end + _READ_BYTES]))
            end = min(end + _READ_BYTES, len(archive))
        end -= len(frame.unused_data)
        yield offset, end - offset, b"".join(parts)
        offset = end
