"""Tests for derived WARC records and file round trips. All pages and headers are synthetic."""

import base64
import gzip
import hashlib
import json
from collections import Counter
from html.parser import HTMLParser
from pathlib import Path

import pytest

from skyledger.llm import jobs
from skyledger.llm.html_text import parse_html
from skyledger.llm.warc import digest, format_record, parse_record, read_warc
from skyledger.llm.warc_derivatives import derive_records
from skyledger.sources.literals import literal_table
from tests.llm.corpus import count_row_values, random_sentences
from tests.support.tables import read_rows

HTML_HEADER = b"Content-Type: text/html"
GZIP_HEADER = b"Content-Encoding: gzip"
PAGE_HTML = (
    "<!DOCTYPE html><html><head><title>Caf&eacute; <3</title><style>p{}</style>"
    "<script>var t='</p>';</script></head><body><!-- <p>hidden --><h1>Tea &amp;\ncake</h1>"
    "<p>1 < 2, <B>bo</B>ld<br><a title='a>b' HREF=\"/x?a=1&amp;b=2&copy=3\">link</a><img src=i.png>"
)
EXPECTED_TEXT = "Café <3\nTea & cake\n1 < 2, bold\nlink"


def make_response_record(payload, *headers, number=1, **fields):
    block = b"\r\n".join([b"HTTP/1.1 200 OK", *headers, b"", payload])
    default_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:made-up:{number}>",
        "WARC-Date": "2020-02-02T02:02:02Z",
        "WARC-Target-URI": "http://example.com/",
        "WARC-Payload-Digest": digest(payload),
    }
    return format_record(default_fields | fields, block)


def derived(spark, records):
    """Return one dict per input record, mapping record type to the derived row."""
    records_df = literal_table(
        spark, enumerate(records), "problem_id int, record binary"
    )
    results = [{} for _ in records]
    for row in derive_records(
        records_df.selectExpr("*", "1 AS problem", "2 AS _fields0")
    ).collect():
        results[row.problem_id][row.record_type] = row
        assert row["_fields0"] == 2
    return results


def test_digest_matches_known_value():
    assert digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_derived_records_are_linked_and_preserve_headers_and_digests(spark):
    raw = make_response_record(
        PAGE_HTML.encode(),
        HTML_HEADER,
        b"Set-Cookie: a",
        b"Set-Cookie: b,\r\n c",
        **{"X-Own": "1"},
    )
    rows, duplicate_rows = derived(spark, [raw, raw])
    source = parse_record(raw)
    metadata, conversion = (
        parse_record(rows[record_type].record)
        for record_type in ("metadata", "conversion")
    )
    assert conversion.body.decode() == EXPECTED_TEXT
    assert metadata.get("WARC-Concurrent-To") == conversion.get("WARC-Record-ID")
    assert rows["metadata"].record_id != rows["conversion"].record_id
    assert duplicate_rows["metadata"].record == rows["metadata"].record
    for record in (metadata, conversion):
        assert record.get("WARC-Refers-To") == "<urn:made-up:1>"
        assert record.get("WARC-Block-Digest") == digest(record.body)
        assert record.get("WARC-Source-Payload-Digest") == digest(PAGE_HTML.encode())
        for name in ("WARC-Date", "WARC-Target-URI"):
            assert record.get(name) == source.get(name)

    envelope = json.loads(metadata.body)["Envelope"]
    assert envelope["WARC-Header-Metadata"] == dict(source.fields)
    http = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert http["Response-Message"] == {
        "Version": "HTTP/1.1",
        "Status": "200",
        "Reason": "OK",
    }
    assert http["Headers"] == {"Content-Type": "text/html", "Set-Cookie": ["a", "b, c"]}
    assert http["HTML-Metadata"]["Links"] == [
        {"path": "A@/href", "url": "/x?a=1&b=2&copy=3"},
        {"path": "IMG@/src", "url": "i.png"},
    ]


def test_payloads_are_decoded(spark):
    chunked_header = b"Transfer-Encoding: chunked"
    cases = {
        make_response_record(
            b"3\r\n<p>\r\n2;x\r\nhi\r\n0\r\n\r\n", HTML_HEADER, chunked_header
        ): "hi",
        make_response_record(
            b"<p>already joined", HTML_HEADER, chunked_header
        ): "already joined",
        make_response_record(
            gzip.compress(b"<p>zipped"), HTML_HEADER, b"Content-Encoding: gzip"
        ): "zipped",
        make_response_record(b"caf\xe9", HTML_HEADER + b"; charset=ISO-8859-1"): "café",
        make_response_record(
            b"<meta charset='cp1251'>\xe4\xe0", HTML_HEADER + b"; charset=nonsense"
        ): "да",
        make_response_record("wide".encode("utf-16"), HTML_HEADER): "wide",
        make_response_record(
            b"<p> stays\n", b"Content-Type: text/plain"
        ): "<p> stays\n",
        make_response_record(
            b"<!--%b--><meta charset=cp1251>\xe4\xe0" % (b"x" * 5000), HTML_HEADER
        ): "да",
        make_response_record(
            "<p>charset=cp1251 да".encode(), HTML_HEADER
        ): "charset=cp1251 да",
        make_response_record(
            gzip.compress(b"<p>one") + gzip.compress(b"<p>two"), GZIP_HEADER
        ): "one\ntwo",
        make_response_record(b'<script src="a.js"/></head><p>body text'): "body text",
        make_response_record(b"<p>before<svg><title/></svg><p>after"): "before\nafter",
        make_response_record(b"&#%b65; &#%b;" % (b"0" * 5000, b"1" * 5000)): "A �",
        make_response_record(b"", HTML_HEADER): "",
        make_response_record(b"<p>word" * 200_000): "\n".join(["word"] * 200_000),
    }
    results = [rows["conversion"] for rows in derived(spark, list(cases))]
    assert [parse_record(row.record).body.decode() for row in results] == list(
        cases.values()
    )
    assert {row.problem for row in results} == {None}


def test_corrupt_payloads_return_recoverable_text_and_report_error(spark, rng):
    # These payloads are deliberately corrupted.
    text = random_sentences(rng, 500).replace("\n", " ")
    compressed = gzip.compress(text.encode())
    cases = {
        make_response_record(
            compressed[: len(compressed) // 2], GZIP_HEADER
        ): "compressed payload ends early",
        make_response_record(
            compressed + b"junk", GZIP_HEADER
        ): "corrupt compressed payload",
        make_response_record(
            b"<p> stays\n\xff", b"Content-Type: text/plain"
        ): "bytes that are not utf-8",
    }
    results = [rows["conversion"] for rows in derived(spark, cases)]
    assert [row.problem for row in results] == list(cases.values())
    partial_text, full_text, garbled_text = (
        parse_record(row.record).body.decode() for row in results
    )
    assert text.startswith(partial_text) and len(partial_text) > len(text) / 3
    assert (full_text, garbled_text) == (text, "<p> stays\n�")


def test_page_decompressing_to_65_mib_is_not_truncated(spark):
    text = b"x" * (65 << 20)
    records_df = literal_table(
        spark,
        [(make_response_record(gzip.compress(text, 1), GZIP_HEADER),)],
        "record binary",
    )
    prefixes_df = derive_records(records_df).selectExpr(
        "problem", "substring(record, 1, 999) AS head"
    )
    (row,) = prefixes_df.where("record_type = 'conversion'").collect()
    assert row.problem is None and f"Block-Digest: {digest(text)}".encode() in row.head


class VisibleTextParser(HTMLParser):
    """Reference parser that collects non-whitespace text outside script and style elements."""

    def __init__(self, html):
        super().__init__()
        self.characters = ""
        self.feed(html)
        self.close()

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            self.characters += "".join(data.split())


def test_sample_pages_match_reference_parser(spark, sample_dir):
    pages = [(page["url"], page["html"]) for page in read_rows(sample_dir, "pages")]
    pages += [(None, "<p>no address"), ("http://example.com/", None), pages[0]]
    records = [
        make_response_record(
            (html or "").encode(),
            HTML_HEADER,
            number=number,
            **{"WARC-Target-URI": url},
        )
        for number, (url, html) in enumerate(pages)
    ]
    for number, ((url, html), rows) in enumerate(
        zip(pages, derived(spark, records), strict=True)
    ):
        assert rows.keys() == {"metadata", "conversion"}
        for record_type in ("metadata", "conversion"):
            header, _, block = bytes(rows[record_type].record[:-4]).partition(
                b"\r\n\r\n"
            )
            fields = dict(
                line.split(": ", 1) for line in header.decode().split("\r\n")[1:]
            )
            assert fields["WARC-Refers-To"] == f"<urn:made-up:{number}>"
            assert fields.get("WARC-Target-URI") == url
            assert int(fields["Content-Length"]) == len(block)
            assert (
                base64.b32decode(fields["WARC-Block-Digest"][5:])
                == hashlib.sha1(block).digest()
            )
        assert (
            "".join(block.decode().split()) == VisibleTextParser(html or "").characters
        )


def test_invalid_records_are_reported(spark):
    # The malformed records below are deliberately corrupted.
    valid_record = make_response_record(b"text", HTML_HEADER)
    digest_mismatch = dict.fromkeys(["metadata", "conversion"], "digest mismatch")
    cases = {
        None: {None: "not a WARC record"},
        b"junk": {None: "not a WARC record"},
        valid_record[:-6]: {None: "truncated record"},
        valid_record.replace(b"\r\ntext", b"\r\nnext"): digest_mismatch,
        make_response_record(b"x", **{"WARC-Record-ID": None}): {
            None: "response without a record id"
        },
        make_response_record(b"x", **{"WARC-Type": "request"}): {},
        make_response_record(b"x", b"Content-Type: image/png"): {"metadata": None},
        make_response_record(b"x", b"Content-Encoding: br"): {
            "metadata": "unknown content encoding br"
        },
        make_response_record(b"\xff\xff", GZIP_HEADER): {
            "metadata": "corrupt compressed payload"
        },
    }
    problems = [
        {record_type: row.problem for record_type, row in rows.items()}
        for rows in derived(spark, cases)
    ]
    assert problems == list(cases.values())
    assert derived(spark, []) == []


@pytest.mark.parametrize(
    "unit", ["<", "<a ", "<!--", "<script>", "<a b='", "<a b= ", "&#1", "9"]
)
def test_pathological_markup_is_parsed_in_linear_time(unit):
    assert parse_html("seen &#" + unit * 100_000).text.startswith("seen")


def test_format_record_prevents_header_injection():
    record = parse_record(
        format_record({"WARC-Target-URI": "a\r\nWARC-Type: fake"}, b"")
    )
    assert record.get("WARC-Type") is None


def test_files_round_trip(spark, tmp_path, target):
    records = [
        make_response_record(PAGE_HTML.encode(), HTML_HEADER, number=n)
        for n in range(6)
    ]
    records[1] = make_response_record(
        b"\r\n\r\n" + records[0], b"Content-Type: text/plain", number=1
    )
    archive_dir = tmp_path / "my archives"
    archive_dir.mkdir()
    (archive_dir / "plain.warc").write_bytes(
        records[0] + b"stray\n" + b"".join(records[1:3])
    )
    gzip_members = [gzip.compress(record) for record in records[3:]]
    (archive_dir / "cut.warc.gz").write_bytes(
        b"".join(gzip_members) + gzip_members[0][:15]
    )
    expected = Counter((record,) for record in [*records, b"stray\n", b""])
    assert count_row_values(read_warc(spark, str(archive_dir)), "record") == expected

    index = jobs.derive_warc_files(spark, str(archive_dir), target).collect()
    assert len(index) == 12
    assert count_row_values(spark.read.parquet(f"{target}/problems"), "problem") == {
        ("not a WARC record",): 2
    }
    for entry in index:
        gzip_member = (Path(target) / entry.file).read_bytes()[entry.offset :][
            : entry.length
        ]
        assert (
            parse_record(gzip.decompress(gzip_member)).get("WARC-Record-ID")
            == entry.record_id
        )
    expected_conversions = Counter(
        (rows["conversion"].record,) for rows in derived(spark, records)
    )
    assert (
        count_row_values(read_warc(spark, f"{target}/conversion"), "record")
        == expected_conversions
    )
