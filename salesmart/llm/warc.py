"""Write web pages as WARC files (ISO 28500) and scan WARC files record by record.

By convention, each record is compressed as a separate gzip member, so it can be read and checked for
corruption independently of other records. The scanner also supports uncompressed files.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, islice
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.arrays import split_batches
from salesmart.llm.runtime import (
    Batches,
    resolve_filesystem,
    map_batches,
    materialise,
    text_bytes,
)

TARGET_FILE_BYTES = 1 << 30
SUFFIX, PLAIN_SUFFIX = ".warc.gz", ".warc"

_GZIP_WBITS = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_READ_BUFFER_BYTES = 4 << 20
_STEP_BYTES = 16 << 10
_MAX_HEADER_BYTES = 1 << 20

_FILE_SCHEMA = "file string, n_records long, n_bytes long"
_RECORD_SCHEMA = (
    "offset long, length long, digest binary, sound boolean, record_id string, target_uri string, "
    "file string"
)


def build_response_record(
    page_id: int | None, url: str | None, html: bytes, date: str
) -> bytes:
    """Build a gzip-compressed WARC response record. The output is deterministic."""
    http_headers = (
        f"Content-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}"
    )
    block = f"HTTP/1.1 200 OK\r\n{http_headers}".encode() + _BLANK_LINE + html
    digest = base64.b32encode(hashlib.sha256(block).digest()).decode()
    uri = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, f'{page_id} {uri} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "WARC-Target-URI": uri,
    }
    warc_header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return (
        compressor.compress(warc_header.encode() + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def _write_files(batches: Batches, folder: str, date: str, file_bytes: int) -> Batches:
    filesystem, base_path = resolve_filesystem(folder)
    pages = chain.from_iterable(
        zip(*chunk.to_pydict().values()) for chunk in split_batches(batches)
    )
    for file_index, first_page in enumerate(pages):
        file_name = (
            f"pages-{TaskContext.get().partitionId():05}-{file_index:03}{SUFFIX}"
        )
        num_records = 0
        temp_path = f"{base_path}/.{uuid4().hex}"
        with filesystem.open_output_stream(
            temp_path, buffer_size=_READ_BUFFER_BYTES
        ) as sink:
            for page in chain([first_page], pages):
                sink.write(build_response_record(*page, date))
                num_records += 1
                if (size := sink.tell()) >= file_bytes:
                    break
        filesystem.move(temp_path, f"{base_path}/{file_name}")
        yield pa.record_batch(
            {"file": [file_name], "n_records": [num_records], "n_bytes": [size]}
        )


def write_warc(
    pages_df: DataFrame,
    folder: str,
    crawled_at: datetime,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to an empty shared folder.

    Returns each ``file`` with its ``n_records`` and ``n_bytes``. Files are written to a temporary
    path and renamed by partition id once complete, so task retries are idempotent. Null HTML is
    written as empty and a null URL as ``about:blank``. Rows are not deduplicated. Other columns are
    ignored, and empty input produces no files.
    """
    filesystem, path = resolve_filesystem(folder)
    filesystem.create_dir(path)
    if filesystem.get_file_info(fs.FileSelector(path)):
        raise FileExistsError(f"{folder} is not empty")
    date = crawled_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records_df = pages_df.select(
        "page_id", F.col("url").cast("string"), text_bytes("html")
    )
    write_partition = partial(
        _write_files, folder=folder, date=date, file_bytes=file_bytes
    )
    return materialise(
        map_batches(records_df, write_partition, _FILE_SCHEMA), "warc-files"
    )


class FileSegment(NamedTuple):
    """A byte range that holds either a WARC record or unparseable data."""

    offset: int
    length: int
    digest: bytes  # SHA-256 of the raw stored bytes
    sound: bool
    record_id: str | None = None
    target_uri: str | None = None


class _BufferedFile:
    """Random-access file reader that serves small reads from a large read-ahead buffer."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.size = source.size()
        self._source = source
        self._start = 0
        self._held = b""

    def read(self, offset: int, end: int | None = None) -> bytes:
        end = min(offset + _STEP_BYTES, self.size if end is None else end)
        if not self._start <= offset <= end <= self._start + len(self._held):
            self._start, self._held = offset, self._source.read_at(
                _READ_BUFFER_BYTES, offset
            )
        return self._held[offset - self._start : end - self._start]

    def parts(self, start: int, end: int) -> Iterator[bytes]:
        return (self.read(offset, end) for offset in range(start, end, _STEP_BYTES))

    def digest(self, start: int, end: int, algorithm: str = "sha256") -> bytes:
        hasher = hashlib.new(algorithm, usedforsecurity=False)
        for chunk in self.parts(start, end):
            hasher.update(chunk)
        return hasher.digest()


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = header.decode(errors="replace").split("\r\n")[1:]
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _get_record_id_and_uri(fields: dict[str, str]) -> tuple[str | None, str | None]:
    return fields.get("warc-record-id"), fields.get("warc-target-uri")


def _read_compressed_record(file: _BufferedFile, offset: int) -> FileSegment | None:
    """Read the record at ``offset``, or return None if its gzip checksum or framing is invalid."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    hasher = hashlib.sha256()
    end = offset
    header_buffer = b""
    uncompressed_size = 0
    while not decompressor.eof:
        if not (chunk := file.read(end)):
            return None
        try:
            content = decompressor.decompress(chunk)
        except zlib.error:
            return None
        bytes_consumed = len(chunk) - len(decompressor.unused_data)
        hasher.update(chunk[:bytes_consumed])
        end = end + bytes_consumed
        uncompressed_size = uncompressed_size + len(content)
        header_buffer += content[: _MAX_HEADER_BYTES - len(header_buffer)]
    header = header_buffer.partition(_BLANK_LINE)[0]
    fields = _parse_header_fields(header)
    block_size = uncompressed_size - len(header) - 2 * len(_BLANK_LINE)
    is_complete = (
        fields.get("content-length") == str(block_size)
        or len(header) >= _MAX_HEADER_BYTES
    )
    if not (header.startswith(_WARC_MAGIC) and is_complete):
        return None
    return FileSegment(
        offset, end - offset, hasher.digest(), True, *_get_record_id_and_uri(fields)
    )


def _matches_digest(
    file: _BufferedFile, start: int, end: int, expected_digest: str
) -> bool:
    """Check a block against its declared base16, base32 or base64 digest. Unknown algorithms pass."""
    label, _, value = expected_digest.rstrip("=").partition(":")
    if (algorithm := label.lower().replace("-", "")) not in _DIGEST_ALGORITHMS:
        return True
    digest = file.digest(start, end, algorithm)
    encoders = (
        base64.b16encode,
        base64.b32encode,
        base64.b64encode,
        base64.urlsafe_b64encode,
    )
    return value.upper() in (
        encode(digest).decode().rstrip("=").upper() for encode in encoders
    )


def _read_uncompressed_record(file: _BufferedFile, offset: int) -> FileSegment | None:
    """Read the record at ``offset``, or return None if its framing is invalid.

    The ``sound`` field holds the result of the block digest check.
    """
    if not re.match(rb"WARC/\d+\.\d+\r\n", file.read(offset)):
        return None
    header_buffer = b""
    for chunk in file.parts(offset, min(offset + _MAX_HEADER_BYTES, file.size)):
        if _BLANK_LINE in (header_buffer := header_buffer + chunk):
            break
    header, separator, _ = header_buffer.partition(_BLANK_LINE)
    fields = _parse_header_fields(header)
    if not (
        separator
        and re.fullmatch("[0-9]{1,18}", length := fields.get("content-length", ""))
    ):
        return None
    block_start = offset + len(header) + len(_BLANK_LINE)
    block_end = block_start + int(length)
    end = block_end + len(_BLANK_LINE)
    if end > file.size or file.read(block_end, end) != _BLANK_LINE:
        return None
    is_valid = _matches_digest(
        file, block_start, block_end, fields.get("warc-block-digest", "")
    )
    return FileSegment(
        offset,
        end - offset,
        file.digest(offset, end),
        is_valid,
        *_get_record_id_and_uri(fields),
    )


def _read_corrupt_segment(
    file: _BufferedFile, offset: int, magic_bytes: bytes
) -> FileSegment:
    """Read corrupt data from ``offset`` to the next ``magic_bytes``, where a record may start."""
    end = offset + 1
    while end < file.size:
        if (magic_index := file.read(end).find(magic_bytes)) >= 0:
            end += magic_index
            break
        end = min(end + _STEP_BYTES - len(magic_bytes), file.size)
    return FileSegment(offset, end - offset, file.digest(offset, end), False)


def scan_file(source: pa.NativeFile, compressed: bool = True) -> Iterator[FileSegment]:
    """Yield segments that cover every byte exactly once, resuming at the next record after corruption."""
    read_record = _read_compressed_record if compressed else _read_uncompressed_record
    magic_bytes = _GZIP_MAGIC if compressed else _WARC_MAGIC
    file, offset = _BufferedFile(source), 0
    while offset < file.size:
        segment = read_record(file, offset) or _read_corrupt_segment(
            file, offset, magic_bytes
        )
        yield segment
        offset += segment.length


def _scan_files(batches: Batches, folder: str) -> Batches:
    types = [
        pa.int64(),
        pa.int64(),
        pa.binary(),
        pa.bool_(),
        pa.string(),
        pa.string(),
        pa.string(),
    ]
    _, base_path = resolve_filesystem(folder)
    for file_uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        filesystem, path = resolve_filesystem(file_uri)
        with filesystem.open_input_file(path) as source:
            segments = scan_file(source, compressed=path.endswith(SUFFIX))
            rows = (
                (*segment, path.removeprefix(f"{base_path}/")) for segment in segments
            )
            while batch_rows := list(islice(rows, 10_000)):
                columns = list(map(pa.array, zip(*batch_rows, strict=True), types))
                yield pa.record_batch(columns, [*FileSegment._fields, "file"])


def scan_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Scan a folder recursively, returning one row per WARC ``FileSegment`` with its ``file``.

    Reads files named ``*.warc.gz`` (one gzip member per record) or ``*.warc``.
    Files are streamed, so they can be of any size. An empty file produces no rows.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{{{SUFFIX},{PLAIN_SUFFIX}}}", recursiveFileLookup=True
    )
    scan_partition = partial(_scan_files, folder=folder)
    return map_batches(
        reader.load(folder).select("path"), scan_partition, _RECORD_SCHEMA
    )
