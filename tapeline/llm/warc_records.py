"""Encode and parse WARC records (ISO 28500), stored as one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = 31
_GZIP_MAGIC_PATTERN = re.compile(b"\x1f\x8b\x08")
_RECORD_START = b"WARC/"
_READ_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 24


class CorruptRecordError(ValueError):
    """Raised when a record is truncated, malformed or fails digest verification."""


class Record(NamedTuple):
    """A record at `offset` in a file. Field names are lowercase; `damage` is the error, if any."""

    offset: int
    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes
    damage: str | None = None


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as one gzip member, omitting None fields and adding block length and digest."""
    digest = format_sha1_digest(hashlib.sha1(block).digest())
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(header + BLANK_LINE + block + BLANK_LINE, wbits=_GZIP_WBITS)


def format_sha1_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def parse_digest(labelled_digest: str) -> tuple[str, bytes]:
    """Parse a base32 or hex digest such as `sha1:...` into its algorithm and raw bytes."""
    algorithm, _, encoded = labelled_digest.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if len(encoded.rstrip("=")) == 2 * hashlib.new(algorithm).digest_size:
        return algorithm, bytes.fromhex(encoded)
    return algorithm, base64.b32decode(
        encoded + "=" * (-len(encoded) % 8), casefold=True
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield an archive's records in order, holding only one in memory at a time.

    Reading continues after a corrupt record. If decompression fails, a single corrupt record
    covers all bytes up to the next gzip member that starts with the WARC signature.
    """
    reader = _GzipMemberReader(stream)
    while (offset := reader.advance()) is not None:
        try:
            record = _read_record(reader, offset)
        except (zlib.error, EOFError) as error:
            extent = "up to the next record" if reader.find_record() else "from here on"
            record = Record(offset, {}, {}, b"", f"unreadable {extent}: {error}")
        yield record


class _GzipMemberReader:
    """Lazily decompresses the gzip members of a stream, one at a time."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._consumed = 0
        self._input = b""
        self._member_input: list[bytes] = []

    def advance(self) -> int | None:
        """Start the next member and return its offset, or None at EOF."""
        self._inflater, self._member_input = zlib.decompressobj(_GZIP_WBITS), [
            self._input
        ]
        return self._consumed - len(self._input) if self._fill() else None

    def read(self, size: int) -> bytes:
        """Read `size` decompressed bytes, or fewer if the current member ends first."""
        parts = []
        while size > 0 and not self._inflater.eof:
            if not self._fill():
                raise EOFError("the file ends within a record")
            parts.append(self._inflater.decompress(self._input, min(size, 1 << 24)))
            at_eof = self._inflater.eof
            self._input = (
                self._inflater.unused_data if at_eof else self._inflater.unconsumed_tail
            )
            size -= len(parts[-1])
        return b"".join(parts)

    def skip(self) -> None:
        while self.read(_READ_BYTES):
            pass

    def find_record(self) -> bool:
        """Scan for the next record from this member's start, as decompression may have overrun it."""
        unscanned = b"".join(self._member_input)[1:] + self._next_bytes()
        while unscanned:
            lookahead = self._next_bytes()
            self._input = unscanned + lookahead
            for match in _GZIP_MAGIC_PATTERN.finditer(self._input):
                if _begins_record(
                    self._input[match.start() : match.start() + _READ_BYTES]
                ):
                    self._input = self._input[match.start() :]
                    return True
            unscanned = lookahead
        self._input = b""
        return False

    def _fill(self) -> bool:
        if not self._input:
            self._input = self._next_bytes()
            self._member_input.append(self._input)
        return bool(self._input)

    def _next_bytes(self) -> bytes:
        content = self._stream.read(_READ_BYTES)
        self._consumed += len(content)
        return content


def _begins_record(member: bytes) -> bool:
    try:
        return (
            zlib.decompressobj(_GZIP_WBITS).decompress(member, len(_RECORD_START))
            == _RECORD_START
        )
    except zlib.error:
        return False


def _read_record(reader: _GzipMemberReader, offset: int) -> Record:
    try:
        return Record(offset, *_parse_record(reader))
    except ValueError as error:
        reader.skip()
        return Record(offset, {}, {}, b"", str(error))


def _parse_record(
    reader: _GzipMemberReader,
) -> tuple[dict[str, str], dict[str, str], bytes]:
    buffer = reader.read(_READ_BYTES)
    while BLANK_LINE not in buffer and len(buffer) < _MAX_HEADER_BYTES:
        if not (chunk := reader.read(len(buffer))):
            break
        buffer += chunk
    header, separator, body = buffer.partition(BLANK_LINE)
    fields = _fields(header)
    has_valid_framing = separator and fields.get("content-length", "").isdecimal()
    if not (header.startswith(_RECORD_START) and has_valid_framing):
        raise CorruptRecordError("no WARC header with a Content-Length")

    length = int(fields["content-length"])
    body += reader.read(length + len(BLANK_LINE) + 1 - len(body))
    if body[length:] != BLANK_LINE:
        raise CorruptRecordError(
            "the record does not end where its Content-Length says"
        )
    http_header, payload = b"", body[:length]
    _verify(fields, "warc-block-digest", payload)
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(BLANK_LINE)
    if fields.get("warc-type") != "revisit" and "warc-truncated" not in fields:
        _verify(fields, "warc-payload-digest", payload)
    elif "warc-payload-digest" in fields:
        parse_digest(fields["warc-payload-digest"])
    return fields, _fields(http_header), payload


def _fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}


def _verify(fields: Mapping[str, str], digest_field: str, content: bytes) -> None:
    if digest_field in fields:
        algorithm, expected_digest = parse_digest(fields[digest_field])
        if hashlib.new(algorithm, content).digest() != expected_digest:
            raise CorruptRecordError(f"{digest_field} does not match")
