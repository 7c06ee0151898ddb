"""Reading and writing WARC records (ISO 28500) and the HTTP responses they contain."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

RECORD_END = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_CHUNK_HEADER = re.compile(rb"\s*([0-9a-fA-F]+)[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w:.-]+)""", re.IGNORECASE)
# Number of leading bytes to scan for a charset declaration, per the HTML standard.
_CHARSET_SNIFF_BYTES = 1024
# A body that decompresses beyond this size is reported as corrupt to avoid exhausting task memory.
_MAX_INFLATED_BYTES = 2**28


class Message(NamedTuple):
    """A WARC record or an HTTP response."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes

    def get(self, name: str) -> str | None:
        """Return the first value of a header (case-insensitive), or None if it is missing."""
        name = name.lower()
        return next((value for key, value in self.headers if key.lower() == name), None)


class _PartStreamReader(io.RawIOBase):
    """A stream that reassembles a file from parts split on blank lines."""

    def __init__(self, parts: Iterable[bytes]):
        self._parts = (
            RECORD_END + part if index else part for index, part in enumerate(parts)
        )
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            not (size := self._current.readinto(buffer))
            and (part := next(self._parts, None)) is not None
        ):
            self._current = io.BytesIO(part)
        return size


def parse_message(raw: bytes, protocol: str) -> Message:
    """Parse a message into its start line, headers and body. The headers end at the first blank line."""
    if not raw.startswith(f"{protocol}/".encode()):
        raise ValueError(f"no {protocol} version line")
    raw_headers, body, *_ = *_HEADER_END.split(raw, maxsplit=1), b""
    first_line, *lines = _HEADER_FOLD.sub(
        " ", raw_headers.decode(errors="backslashreplace")
    ).split("\n")
    fields = (line.partition(":") for line in lines)
    return Message(
        first_line.strip(),
        [(name.strip(), value.strip()) for name, colon, value in fields if colon],
        body,
    )


def parse_record(raw: bytes) -> Message:
    """Parse a WARC record and truncate its body to the declared Content-Length."""
    record = parse_message(raw, "WARC")
    if len(record.body) < (length := _declared_length(record)):
        raise ValueError("the block is shorter than its Content-Length")
    return record._replace(body=record.body[:length])


def format_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, adding Content-Length and omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + RECORD_END
    )


def split_archive(parts: Iterable[bytes]) -> Iterator[bytes]:
    """Yield the raw records of a WARC file, passed either whole or as parts split on blank lines.

    Record boundaries are determined by Content-Length, so a block may contain arbitrary bytes.
    """
    stream = io.BufferedReader(_PartStreamReader(parts))
    if stream.peek().startswith(_GZIP_MAGIC):
        stream = gzip.open(stream)
    for line in stream:
        header_lines = []
        while line.strip():
            header_lines.append(line)
            line = stream.readline()
        if header_lines:
            raw_headers = b"".join([*header_lines, line])
            length = _declared_length(parse_message(raw_headers, "WARC"))
            if len(block := stream.read(length)) < length:
                raise EOFError("the file ends inside a record")
            yield raw_headers + block + RECORD_END


def digest(content: bytes) -> str:
    """Return the conventional WARC labelled digest: Base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(labelled_digest: str | None, content: bytes) -> bool | None:
    """Check a Base32 or hex digest against the content. Return None for a missing digest or unsupported algorithm."""
    label, _, expected = (labelled_digest or "").lower().partition(":")
    if (algorithm := label.replace("-", "")) not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return expected == actual.hex() or expected.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def payload(response: Message) -> bytes:
    """Return the response body with any chunked transfer encoding removed.

    Some crawlers dechunk the body but keep the Transfer-Encoding header; such bodies are returned as is.
    """
    body, offset, chunks = response.body, 0, []
    if "chunked" not in (
        response.get("Transfer-Encoding") or ""
    ).lower() or not _CHUNK_HEADER.match(body):
        return body
    while (chunk_header := _CHUNK_HEADER.match(body, offset)) and (
        size := int(chunk_header[1], 16)
    ):
        offset = min(chunk_header.end() + size, len(body))
        chunks.append(body[chunk_header.end() : offset])
    return b"".join(chunks)


def decode_text(response: Message, content: bytes) -> str:
    """Decompress a payload and decode it with the charset declared by the response or page, defaulting to UTF-8."""
    encoding = (response.get("Content-Encoding") or "identity").lower()
    if encoding in ("gzip", "x-gzip", "deflate"):
        # Many servers send "deflate" without the zlib header that the standard requires.
        is_raw_deflate = (
            encoding == "deflate"
            and not _has_zlib_header(content)
            and not content.startswith(_GZIP_MAGIC)
        )
        decompressor = zlib.decompressobj(
            -zlib.MAX_WBITS if is_raw_deflate else zlib.MAX_WBITS | 32
        )
        content = decompressor.decompress(content, _MAX_INFLATED_BYTES)
        if decompressor.unconsumed_tail:
            raise ValueError(f"the payload inflates beyond {_MAX_INFLATED_BYTES} bytes")
    elif encoding != "identity":
        raise ValueError(f"unsupported content encoding {encoding}")
    charset_match = _CHARSET.search(
        (response.get("Content-Type") or "").encode()
        + b" "
        + content[:_CHARSET_SNIFF_BYTES]
    )
    try:
        return content.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        ).removeprefix("\ufeff")
    except (LookupError, UnicodeError):
        return content.decode("utf-8-sig", "replace")


def _has_zlib_header(content: bytes) -> bool:
    header = int.from_bytes(content[:2], "big")
    return header >> 8 & 0x0F == zlib.DEFLATED and header % 31 == 0


def _declared_length(record: Message) -> int:
    if not re.fullmatch("[0-9]{1,10}", length := record.get("Content-Length") or ""):
        raise ValueError("no valid Content-Length")
    return int(length)
