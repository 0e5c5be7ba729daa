"""Derive a metadata record and a plain-text record from each archived HTTP response.

These are the WAT and WET records of web archives. Both reference their response in `WARC-Refers-To`
and keep its date, target URI and payload digest. The metadata record also references the text
record. Record ids are derived from the response id, so a retried task produces identical bytes.
"""

import codecs
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode
from pyspark.sql.pandas.types import from_arrow_type

from skyledger.llm.batches import make_text_udf
from skyledger.llm.documents import with_struct_fields
from skyledger.llm.html_text import LINK_ATTRIBUTES, ParsedPage, parse_html
from skyledger.llm.warc import (
    Message,
    digest,
    digest_matches,
    format_record,
    parse_record,
)

HTML_TYPES = ("text/html", "application/xhtml+xml")

_TEXT_COLUMNS = (
    "record_type",
    "record_id",
    "refers_to",
    "target_uri",
    "source_digest",
    "problem",
)
_DERIVED_RECORDS_TYPE = pa.list_(
    pa.struct(
        [*[(name, pa.string()) for name in _TEXT_COLUMNS], ("record", pa.binary())]
    )
)
_CORRUPT_PAYLOAD_ERROR = "corrupt compressed payload"
_DECOMPRESS_CHUNK_SIZE = 1 << 14
_CHARSET_VALUE = rb"""\s*+=\s*+["']?([\w-]++)"""
_HEADER_CHARSET = re.compile(rb"charset" + _CHARSET_VALUE, re.IGNORECASE)
_PAGE_CHARSET = re.compile(
    rb"<(?:meta\s[^<>]*?charset|\?xml\s[^<>]*?encoding)" + _CHARSET_VALUE, re.IGNORECASE
)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,16})[^\r\n]*\r?\n")
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


def derive_records(records_df: DataFrame) -> DataFrame:
    """Replace each raw WARC `record` with its derived records, without a shuffle.

    Adds the columns `record_type` (`metadata` or `conversion`), `record_id`, `refers_to`,
    `target_uri`, `source_digest` (the response's payload digest) and a nullable `problem`.

    * Every response produces a metadata record with all its WARC and HTTP headers and digests.
    * An HTML or plain-text payload also produces a conversion record, even if it is empty.
      Payloads are converted in full, with no size limit.
    * Digest mismatches and truncated, corrupt or incorrectly encoded payloads are reported in
      `problem`. The conversion record contains whatever could be recovered, if anything.
    * A null or malformed record produces one row with only `problem` set. Non-response records
      are dropped.
    * Duplicate responses are not deduplicated, and empty input produces empty output.
    """

    def derive_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [list(_derive_from_record(record)) for record in batch.to_pylist()],
            _DERIVED_RECORDS_TYPE,
        )

    derive_udf = make_text_udf(
        derive_batch, from_arrow_type(_DERIVED_RECORDS_TYPE).simpleString()
    )
    return with_struct_fields(records_df, explode(derive_udf("record")))


def _derive_from_record(raw_record: bytes | None) -> Iterator[dict]:
    try:
        source = parse_record(raw_record or b"")
    except ValueError as error:
        yield {"problem": str(error)}
        return
    if (source.get("WARC-Type") or "").lower() != "response":
        return
    if not (source_id := source.get("WARC-Record-ID")):
        yield {"problem": "response without a record id"}
        return

    is_http = source.body.startswith(b"HTTP/")
    fallback_headers = [("Content-Type", source.get("Content-Type") or "")]
    response = (
        Message.parse(source.body)
        if is_http
        else Message("", fallback_headers, source.body)
    )
    payload = _dechunk_body(response)
    page, problem = _parse_payload(response, payload)
    if source.get("WARC-Truncated"):
        problem = "truncated by the crawler"
    if not _verify_digests(source, response.body, payload):
        problem = "digest mismatch"

    common_fields = {
        "refers_to": source_id,
        "target_uri": source.get("WARC-Target-URI"),
        "source_digest": source.get("WARC-Payload-Digest") or digest(payload),
        "problem": problem,
    }
    conversion_id = _make_derived_id(source_id, "conversion") if page else None

    def build_row(
        record_type: str, record_id: str, content_type: str, block: str
    ) -> dict:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": source.get("WARC-Date"),
            "WARC-Target-URI": common_fields["target_uri"],
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": conversion_id if record_type == "metadata" else None,
            "WARC-Source-Payload-Digest": common_fields["source_digest"],
            "Content-Type": content_type,
        }
        record = format_record(headers, block.encode(errors="replace"))
        return {
            **common_fields,
            "record_type": record_type,
            "record_id": record_id,
            "record": record,
        }

    envelope = json.dumps(
        _build_envelope(source, response, payload, page), ensure_ascii=False
    )
    yield build_row(
        "metadata",
        _make_derived_id(source_id, "metadata"),
        "application/json",
        envelope,
    )
    if page:
        text = "\n".join(filter(None, [page.title, page.text]))
        yield build_row("conversion", conversion_id, "text/plain; charset=utf-8", text)


def _make_derived_id(source_id: str, record_type: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{record_type}').urn}>"


def _verify_digests(source: Message, raw_body: bytes, payload: bytes) -> bool:
    """Return False if the block digest or the payload digest is a mismatch.

    Crawlers differ on whether the payload digest covers chunk framing, so both forms are accepted.
    """
    expected_digest = source.get("WARC-Payload-Digest")
    return digest_matches(
        source.get("WARC-Block-Digest"), source.body
    ) is not False and any(
        digest_matches(expected_digest, data) is not False
        for data in (payload, raw_body)
    )


def _build_envelope(
    source: Message, response: Message, payload: bytes, page: ParsedPage | None
) -> dict:
    status = dict(
        zip(("Version", "Status", "Reason"), response.first_line.split(maxsplit=2))
    )
    http_metadata = {
        "Response-Message": status,
        "Headers": _headers_to_dict(response),
        "Entity-Length": len(payload),
        "Entity-Digest": digest(payload),
    }
    if page:
        links = [
            {"path": f"{tag.upper()}@/{LINK_ATTRIBUTES[tag]}", "url": url}
            for tag, url in page.links
        ]
        http_metadata["HTML-Metadata"] = {"Head": {"Title": page.title}, "Links": links}
    payload_metadata = {
        "Actual-Content-Length": len(source.body),
        "Block-Digest": digest(source.body),
        "HTTP-Response-Metadata": http_metadata,
    }
    return {
        "Envelope": {
            "Format": source.first_line,
            "WARC-Header-Metadata": _headers_to_dict(source),
            "Payload-Metadata": payload_metadata,
        }
    }


def _headers_to_dict(message: Message) -> dict[str, str | list[str]]:
    """Return the headers with their original casing. Repeated headers become lists."""
    headers: dict[str, list[str]] = {}
    for name, value in message.fields:
        headers.setdefault(name, []).append(value)
    return {
        name: values[0] if len(values) == 1 else values
        for name, values in headers.items()
    }


def _dechunk_body(response: Message) -> bytes:
    """Decode a chunked body, falling back to the raw body if it is not validly chunked.

    Some crawlers strip the chunk framing but keep the `Transfer-Encoding` header.
    """
    if "chunked" not in (response.get("Transfer-Encoding") or "").lower():
        return response.body
    chunks, position = [], 0
    while chunk_header := _CHUNK_SIZE.match(response.body, position):
        size = int(chunk_header[1], 16)
        if size == 0:
            return b"".join(chunks)
        position = min(chunk_header.end() + size, len(response.body))
        chunks.append(response.body[chunk_header.end() : position])
    return response.body


def _parse_payload(
    response: Message, payload: bytes
) -> tuple[ParsedPage | None, str | None]:
    """Return the parsed page (None if not text) and any error. Content type defaults to HTML."""
    content_type = response.get("Content-Type") or HTML_TYPES[0]
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*HTML_TYPES, "text/plain"):
        return None, None
    content, decompress_error = _decompress_payload(
        payload, response.get("Content-Encoding")
    )
    if decompress_error and not content:
        return None, decompress_error
    is_html = media_type in HTML_TYPES
    text, decode_error = _decode_content(content, content_type, is_html)
    return (
        parse_html(text) if is_html else ParsedPage(None, text, [])
    ), decompress_error or decode_error


def _decompress_payload(
    payload: bytes, encoding: str | None
) -> tuple[bytes, str | None]:
    """Return as much content as can be decompressed, and an error message if it is incomplete."""
    encoding = (encoding or "identity").lower()
    if encoding == "identity" or not payload:
        return payload, None
    if encoding not in ("gzip", "x-gzip", "deflate"):
        return b"", f"unknown content encoding {encoding}"
    content, error = _decompress_members(payload, 32 + zlib.MAX_WBITS)
    if error == _CORRUPT_PAYLOAD_ERROR and not content:
        # Some servers send a raw deflate stream without the zlib header.
        return _decompress_members(payload, -zlib.MAX_WBITS)
    return content, error


def _decompress_members(payload: bytes, wbits: int) -> tuple[bytes, str | None]:
    parts = []
    decompressor = zlib.decompressobj(wbits)
    try:
        for start in range(0, len(payload), _DECOMPRESS_CHUNK_SIZE):
            remaining = payload[start : start + _DECOMPRESS_CHUNK_SIZE]
            while remaining:
                decompressor = (
                    zlib.decompressobj(wbits) if decompressor.eof else decompressor
                )
                parts.append(decompressor.decompress(remaining))
                remaining = decompressor.unused_data
    except zlib.error:
        return b"".join(parts), _CORRUPT_PAYLOAD_ERROR
    return b"".join(parts), (
        None if decompressor.eof else "compressed payload ends early"
    )


def _decode_content(
    content: bytes, content_type: str, is_html: bool
) -> tuple[str, str | None]:
    """Decode using the first valid charset of: BOM, HTTP header, in-page declaration, UTF-8."""
    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    ]
    declarations = chain(
        _HEADER_CHARSET.finditer(content_type.encode()),
        _PAGE_CHARSET.finditer(content if is_html else b""),
    )
    candidates = chain(
        bom_charsets, (declaration[1].decode() for declaration in declarations)
    )
    charset = next(filter(_is_charset, candidates), "utf-8")
    try:
        return content.decode(charset), None
    except UnicodeError:
        return (
            content.decode(charset, errors="replace"),
            f"bytes that are not {charset}",
        )


def _is_charset(name: str) -> bool:
    try:
        b"\xff".decode(name, errors="replace")
    except (LookupError, UnicodeError):
        return False
    return True
