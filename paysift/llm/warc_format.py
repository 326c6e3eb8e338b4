"""The bytes of WARC records (ISO 28500), and the files in which tasks keep them."""

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

END_OF_RECORD = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_BYTES = 1 << 20
MAX_HEADER_BYTES = 16 << 20

_FIELD = re.compile(r"^([^\s:]+):[ \t]*([^\r\n]*)", re.MULTILINE)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def target_uri(url: str | None) -> str:
    """A URL that cannot break a header line; the field is mandatory, so none is ``about:blank``."""
    return _UNSAFE.sub(lambda found: quote(found[0]), url) if url else "about:blank"


def format_header(fields: Mapping[str, object]) -> bytes:
    """A record's version line and those of its fields that have a value, up to the blank line."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode()


def parse_header(head: bytes) -> dict[str, str]:
    """The fields of a WARC or HTTP head, under their names in lower case."""
    fields = _FIELD.findall(head.decode(errors="replace"))
    return {name.lower(): value.rstrip(" \t") for name, value in fields}


def split_header(message: bytes) -> tuple[bytes, bytes]:
    """The head with its blank line, and the rest. Without a blank line all is head."""
    blank = _BLANK_LINE.search(message)
    end = blank.end() if blank else len(message)
    return message[:end], message[end:]


def read_records(
    stream: BinaryIO,
) -> Iterator[tuple[bytes, dict[str, str], Iterator[bytes]]]:
    """Each record's head, its fields and its block in chunks, reading the stream once.

    Records are framed by their length alone, so a payload may look like a record itself.
    """
    while line := stream.readline(MAX_HEADER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {line[:20]!r}")
        head = bytearray(line)
        while line not in (b"\r\n", b"\n"):
            head += (line := stream.readline(MAX_HEADER_BYTES))
            if not line or len(head) > MAX_HEADER_BYTES:
                raise ValueError("a record's head does not end")
        fields = parse_header(head)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record has no length")
        block = _read_chunks(stream, int(fields["content-length"]))
        yield bytes(head), fields, block
        for _ in block:
            pass


def _read_chunks(stream: BinaryIO, size: int) -> Iterator[bytes]:
    while size:
        chunk = stream.read(min(size, CHUNK_BYTES))
        if not chunk:
            raise ValueError("a record is cut off")
        size -= len(chunk)
        yield chunk


def open_file(uri: str) -> pa.NativeFile:
    """A file as it is stored, for reading at any offset."""
    system, path = FileSystem.from_uri(uri)
    return system.open_input_file(path)


@contextmanager
def inflated(uri: str) -> Iterator[BinaryIO]:
    """The content of a file that is plain, one gzip stream or many gzip members."""
    with open_file(uri) as stored:
        packed = stored.read(2) == b"\x1f\x8b"
        stored.seek(0)
        yield io.BufferedReader(
            gzip.GzipFile(fileobj=stored) if packed else stored, CHUNK_BYTES
        )


class Draft:
    """A file under a hidden name until it is whole, so that a lost task publishes nothing.

    A draft that leaves its ``with`` block unpublished is closed and removed.
    """

    def __init__(self, folder: str):
        self._system, self._folder = FileSystem.from_uri(folder)
        self._path = f"{self._folder}/.draft-{uuid.uuid4().hex}"
        self._stream = self._system.open_output_stream(self._path, None, CHUNK_BYTES)
        self.size, self._published = 0, False

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, *_) -> None:
        if not self._published:
            self._stream.close()
            self._system.delete_file(self._path)

    def write(self, data: bytes) -> None:
        """Append bytes."""
        self._stream.write(data)
        self.size += len(data)

    def publish(self, name: str) -> None:
        """Close the file and give it its name."""
        self._stream.close()
        self._system.move(self._path, f"{self._folder}/{name}")
        self._published = True
