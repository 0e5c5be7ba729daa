"""Parse and serialize WARC (ISO 28500) records, and read and write WARC files as DataFrames."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.batches import MAX_BATCH_BYTES
from skyledger.llm.files import locate, new_file, require_new_folder

RECORD_END = b"\r\n\r\n"

_BLANK_LINE_RE = re.compile(rb"\r?\n\r?\n")
_CONTENT_LENGTH_RE = re.compile(
    rb"^content-length:[ \t]*([0-9]{1,18})\s*$", re.IGNORECASE
)
_INDEX_SCHEMA = pa.schema(
    (name, pa.int64() if name in ("offset", "length") else pa.string())
    for name in "record_id file offset length refers_to target_uri problem".split()
)


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP response, consisting of a start line, header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        """Parse a message, splitting at the first blank line and unfolding multi-line headers."""
        header, *body = _BLANK_LINE_RE.split(data, maxsplit=1)
        first_line, *lines = re.sub(
            r"\r?\n[ \t]+", " ", header.decode(errors="replace")
        ).split("\n")
        split_lines = (line.partition(":") for line in lines)
        fields = [
            (name.strip(), value.strip()) for name, colon, value in split_lines if colon
        ]
        return cls(first_line.strip(), fields, b"".join(body))

    def get(self, name: str) -> str | None:
        """Return the first value of a header field (case-insensitive), or `None` if it is absent."""
        name = name.lower()
        return next(
            (value for field, value in self.fields if field.lower() == name), None
        )


def parse_record(record: bytes) -> Message:
    """Parse a WARC record, with its content block as the body.

    Raises `ValueError` if the record is malformed or truncated.
    """
    message = Message.parse(record)
    content_length = message.get("Content-Length") or ""
    if not message.first_line.startswith("WARC/") or not re.fullmatch(
        "[0-9]{1,18}", content_length
    ):
        raise ValueError("not a WARC record")
    if len(message.body) < int(content_length):
        raise ValueError("truncated record")
    return Message(
        message.first_line, message.fields, message.body[: int(content_length)]
    )


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize `block` as a WARC record, adding its length and digest headers.

    Fields set to `None` are omitted, and line breaks in values are percent-encoded.
    """
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    lines = [line.replace("\r", "%0D").replace("\n", "%0A") for line in lines]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + RECORD_END + block + RECORD_END


def digest(data: bytes) -> str:
    """Return the conventional WARC digest of `data`: its Base32 SHA-1, prefixed with `sha1:`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(expected_digest: str | None, data: bytes) -> bool | None:
    """Check `data` against a Base32 or hex digest. Returns `None` if the algorithm is unknown."""
    algorithm, _, value = (
        (expected_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    actual_base32 = base64.b32encode(actual).decode().lower()
    return value.rstrip("=") in (actual.hex(), actual_base32.rstrip("="))


def read_warc(spark: SparkSession, location: str) -> DataFrame:
    """Read the plain or gzipped WARC files at `location` into `file` and `record` columns.

    Spark distributes the files across tasks, which stream them. Malformed or incomplete data is
    returned as a separate row, and a row also marks the point where a gzip file is truncated.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (unquote(uri) for batch in batches for uri in batch[0].to_pylist()):
            file_system, path = locate(uri)
            with io.BufferedReader(
                file_system.open_input_stream(path, compression=None)
            ) as file:
                records = _split(
                    gzip.open(file) if file.peek(2)[:2] == b"\x1f\x8b" else file
                )
                while record_batch := _take_record_batch(records):
                    yield pa.record_batch(
                        {"file": [uri] * len(record_batch), "record": record_batch}
                    )

    files = spark.read.format("binaryFile").load(location).select("_metadata.file_path")
    return files.mapInArrow(read_partition, "file string, record binary")


def write_warc(records: DataFrame, target: str) -> DataFrame:
    """Write each non-null `record` to the new folder `target`, in a subfolder per `record_type`.

    Each record is a separate gzip member, so it can be read directly from its offset. Returns an
    index with the `record_id`, `file`, `offset` and `length` of each record. The index is also saved
    to `target/index`, whose `_SUCCESS` marker signals that the WARC files are complete.
    `target/problems` lists each `problem` with its `refers_to` and `target_uri`, including for rows
    that have no record.
    """
    folder = require_new_folder(records.sparkSession, target).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        streams = {}
        partition_id = TaskContext.get().partitionId()
        with ExitStack() as open_files:
            for batch in batches:
                rows = batch.to_pylist()
                for row in filter(itemgetter("record"), rows):
                    file_name = f"{row['record_type']}/part-{partition_id:05d}.warc.gz"
                    if file_name not in streams:
                        streams[file_name] = open_files.enter_context(
                            new_file(f"{folder}/{file_name}")
                        )
                    gzip_member = gzip.compress(row["record"], 6, mtime=0)
                    row.update(
                        file=file_name,
                        offset=streams[file_name].tell(),
                        length=len(gzip_member),
                    )
                    streams[file_name].write(gzip_member)
                yield pa.RecordBatch.from_pylist(rows, _INDEX_SCHEMA)

    optional_cols = ["refers_to", "target_uri", "problem"]
    missing_cols = {
        name: lit(None).cast("string")
        for name in optional_cols
        if name not in records.columns
    }
    projected = records.withColumns(missing_cols).select(
        "record_type", "record_id", "record", *optional_cols
    )
    schema = from_arrow_schema(_INDEX_SCHEMA)
    projected.mapInArrow(write_partition, schema).write.parquet(f"{folder}/index")
    index = records.sparkSession.read.schema(schema).parquet(f"{folder}/index")
    index.where("problem IS NOT NULL").write.parquet(f"{folder}/problems")
    return index.where("file IS NOT NULL")


def _split(stream: BinaryIO) -> Iterator[bytes]:
    """Split a stream into records by `Content-Length`.

    Delimiters are not enough, since a content block can hold arbitrary bytes, even other records.
    """
    buffer, remaining_bytes = [], None
    try:
        for line in stream:
            if line.startswith(b"WARC/") and buffer:
                yield b"".join(buffer)
                buffer, remaining_bytes = [], None
            if buffer or line.strip():
                buffer.append(line)
            if length_match := _CONTENT_LENGTH_RE.match(line):
                remaining_bytes = (
                    int(length_match[1]) if buffer[0].startswith(b"WARC/") else None
                )
            elif remaining_bytes is not None and not line.strip():
                while remaining_bytes and (
                    chunk := stream.read(min(remaining_bytes, MAX_BATCH_BYTES))
                ):
                    buffer.append(chunk)
                    remaining_bytes -= len(chunk)
                yield b"".join(buffer) + (b"" if remaining_bytes else RECORD_END)
                buffer, remaining_bytes = [], None
    except (EOFError, gzip.BadGzipFile, zlib.error):
        buffer.append(b"")
    if buffer:
        yield b"".join(buffer)


def _take_record_batch(records: Iterator[bytes]) -> list[bytes]:
    batch, batch_bytes = [], 0
    while batch_bytes < MAX_BATCH_BYTES and (record := next(records, None)) is not None:
        batch.append(record)
        batch_bytes += len(record)
    return batch
