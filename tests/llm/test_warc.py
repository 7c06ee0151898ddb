"""Tests for deriving records from WARC files. All pages and records, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import random
import zlib
from itertools import cycle, islice

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gainwood.llm.kernels.derivatives import derive_rows
from gainwood.llm.kernels.html import parse_page
from gainwood.llm.kernels.records import split_archive
from gainwood.llm.warc import build_derivatives, read_warc, write_derivatives

SAMPLE_HTML = (
    '<!DOCTYPE html><html><head><title>Caf&eacute; <3</title><meta name=robots content="a>b">'
    '<script>var end = "</p>";</script><style>p {}</style></head><body><!-- <p>hidden -->'
    "<h1>One   <b>bo</b>ld</h1><p>1 < 2 &amp; <A HREF='/x?a=1&amp;b'>a <i>link</i></a> on<br>é<img src=i.png>"
)
EXPECTED_TEXT = "Café <3\nOne bold\n1 < 2 & a link on\né"


def sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record(block: bytes, record_type: str = "response", more: str = "") -> bytes:
    header = (
        f"WARC/1.0\r\nWARC-Type: {record_type}\r\nwarc-record-id: <urn:test:{len(block)}>\r\n"
        "WARC-Date: 2020-02-02T00:00:00Z\r\nWARC-Target-URI: http://example.com/é\r\n"
        f"{more}Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def response(body: bytes, headers: str = "Content-Type: text/html") -> bytes:
    return f"HTTP/1.1 200 All Fine\r\n{headers}\r\n\r\n".encode() + body


def opened(derived: dict) -> tuple[dict[str, str], bytes]:
    raw_header, _, rest = derived["record"].partition(b"\r\n\r\n")
    headers = dict(
        line.split(": ", 1) for line in raw_header.decode().split("\r\n")[1:]
    )
    block = rest[: int(headers["Content-Length"])]
    assert rest == block + b"\r\n\r\n" and headers["WARC-Block-Digest"] == derived[
        "block_digest"
    ] == sha1(block)
    return headers, block


def test_derived_records_reference_response_and_preserve_headers_and_digests():
    block = response(
        SAMPLE_HTML.encode(),
        "Content-Type: text/html\r\nVia: one\r\nVia: two\r\n  folded",
    )
    payload_digest = "sha256:" + hashlib.sha256(SAMPLE_HTML.encode()).hexdigest()
    rows = derive_rows(
        record(
            block,
            more=f"WARC-Payload-Digest: {payload_digest}\r\nWARC-IP-Address: 192.0.2.1\r\n",
        )
    )
    assert [(row["record_type"], row["problem"]) for row in rows] == [
        ("metadata", None),
        ("conversion", None),
    ]
    assert len({row["record_id"] for row in rows}) == 2
    for headers, _ in map(opened, rows):
        assert headers["WARC-Refers-To"] == f"<urn:test:{len(block)}>"
        assert (headers["WARC-Target-URI"], headers["WARC-Date"]) == (
            "http://example.com/é",
            "2020-02-02T00:00:00Z",
        )
        assert headers["WARC-Refers-To-Payload-Digest"] == payload_digest
        assert headers["WARC-Refers-To-Block-Digest"] == sha1(block)

    assert opened(rows[1])[1].decode() == EXPECTED_TEXT
    envelope = json.loads(opened(rows[0])[1])["Envelope"]
    assert envelope["WARC-Header-Metadata"]["WARC-IP-Address"] == "192.0.2.1"
    http = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert http["Response-Message"] == {
        "Version": "HTTP/1.1",
        "Status": "200",
        "Reason": "All Fine",
    }
    assert http["Headers"] == {
        "Content-Type": "text/html",
        "Via": ["one", "two folded"],
    }
    assert http["HTML-Metadata"] == {
        "Head": {"Title": "Café <3", "Metas": [{"name": "robots", "content": "a>b"}]},
        "Links": [
            {"path": "A@/href", "url": "/x?a=1&b", "text": "a link"},
            {"path": "IMG@/src", "url": "i.png"},
        ],
    }


@pytest.mark.parametrize(
    "headers, body, text",
    [
        (
            "Content-Type: text/plain; charset=ISO-8859-1",
            b"<b>\xe9\r\n\r\n",
            "<b>é\r\n\r\n",
        ),
        ("Content-Type: text/html", b"<meta charset='koi8-r'>\xc4\xc1", "да"),
        ("Content-Type: text/html; charset=nonsense", b"\xc3\xa9\xff", "é\ufffd"),
        (
            "Content-Type: text/html\r\nTransfer-Encoding: chunked",
            b"3\r\n<p>\r\n2;x\r\nhi\r\n0\r\n\r\n",
            "hi",
        ),
        (
            "Content-Type: text/html\r\nTransfer-Encoding: chunked",
            b"<p>joined already",
            "joined already",
        ),
        (
            "Content-Type: text/html\r\nContent-Encoding: gzip",
            gzip.compress(b"<p>hi", mtime=0),
            "hi",
        ),
        (
            "Content-Type: text/html\r\nContent-Encoding: deflate",
            zlib.compress(b"<p>hi"),
            "hi",
        ),
        (
            "Content-Type: text/html\r\nContent-Encoding: deflate",
            zlib.compress(b"<p>hi")[2:-4],
            "hi",
        ),
        ("Content-Type: text/html", b"", ""),
        ("Content-Type: image/png", b"\x89PNG", None),
    ],
)
def test_payloads_are_decoded_with_declared_encoding(headers, body, text):
    metadata, *conversions = derive_rows(record(response(body, headers)))
    assert metadata["problem"] is None
    assert [opened(row)[1].decode() for row in conversions] == (
        [] if text is None else [text]
    )


@pytest.mark.parametrize(
    "raw, n_records, problem",
    [
        (None, 0, "no WARC version line"),
        (record(response(b"cut short"))[:-9], 0, "shorter than its Content-Length"),
        (record(b"example.com. IN A 192.0.2.1"), 1, "no HTTP version line"),
        (
            record(response(b"x"), more=f"WARC-Block-Digest: {sha1(b'y')}\r\n"),
            2,
            "block differs",
        ),
        (
            record(response(b"x"), more=f"WARC-Payload-Digest: {sha1(b'y')}\r\n"),
            2,
            "payload differs",
        ),
        (
            record(
                response(
                    b"not gzip", "Content-Type: text/html\r\nContent-Encoding: gzip"
                )
            ),
            1,
            "decompressing",
        ),
    ],
)
def test_corrupt_records_are_reported(raw, n_records, problem):
    rows = derive_rows(raw)
    assert rows and all(problem in row["problem"] for row in rows)
    assert sum("record" in row for row in rows) == n_records


@settings(deadline=None)
@given(st.integers(0, 500), st.integers(0, 3), st.binary(max_size=3))
def test_random_corruption_does_not_raise(offset, length, noise):
    raw = record(response(SAMPLE_HTML.encode()))
    for row in derive_rows(raw[:offset] + noise + raw[offset + length :]):
        assert "record" in row or row["problem"]


@pytest.mark.parametrize(
    "markup", ["<", "<a ", "<a b='", "<!--", "<script>", "</", "&#1", "<a href=x>"]
)
def test_repeated_malformed_markup_parses_in_linear_time(markup):
    assert parse_page("start " + markup * 100_000).text.startswith("start")


def test_derivative_files_round_trip(spark, tmp_path):
    nested = record(response(record(b"a record in a page"), "Content-Type: text/plain"))
    records = [
        record(b"about", "warcinfo"),
        record(response(SAMPLE_HTML.encode())),
        nested,
        record(response(b"<p>x" * 10**5)),
    ]
    (crawl_dir := tmp_path / "crawl").mkdir()
    (crawl_dir / "a.warc").write_bytes(b"".join(records[:2]) + nested[:-20])
    (crawl_dir / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[2:])))
    derivatives_df = build_derivatives(read_warc(spark, str(crawl_dir)))
    assert [
        row.path[-6:] for row in derivatives_df.filter("problem IS NOT NULL").collect()
    ] == ["a.warc"]

    write_derivatives(derivatives_df, f"{tmp_path}/out")
    for record_type in ("metadata", "conversion"):
        written_rows = read_warc(
            spark, f"{tmp_path}/out/record_type={record_type}"
        ).collect()
        expected = (
            row["record"]
            for raw in records
            for row in derive_rows(raw)
            if row["record_type"] == record_type
        )
        assert sorted(row.record for row in written_rows) == sorted(expected)


def test_split_archive_yields_records_lazily():
    raw = record(response(b"again"))
    assert (
        list(islice(split_archive(cycle(raw.split(b"\r\n\r\n")[:-1])), 3)) == [raw] * 3
    )


def test_read_preserves_arbitrary_bytes_regardless_of_compression(
    spark, tmp_path, session_setting
):
    session_setting("spark.sql.files.maxPartitionBytes", "1000")
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(1)
    fragments = [
        b"\r",
        b"\n",
        b"\r\n",
        b"\r\n\r\n",
        b"\xff\x00",
        b"\xef\xbb\xbf",
        b"WARC/1.0",
    ]
    records = [
        record(b"".join(rng.choices(fragments, k=length)))
        for length in (*range(200), 100_000, 0)
    ]
    files = {
        "plain.warc": b"".join(records),
        "members.warc.gz": b"".join(map(gzip.compress, records)),
        "misnamed.warc": gzip.compress(b"".join(records)),
        "cut.warc.gz": gzip.compress(
            b"".join(records) + record(b"one byte short")[:-5]
        ),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    actual = read_warc(spark, str(tmp_path)).collect()
    for name in files:
        expected = [*records, None] if name == "cut.warc.gz" else records
        assert [row.record for row in actual if row.path.endswith(name)] == expected


def test_truncated_gzip_fails_unless_ignore_corrupt_files_is_set(
    spark, tmp_path, session_setting
):
    first = record(b"whole")
    second = record(random.Random(2).randbytes(10_000))
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(first) + gzip.compress(second)[:5000]
    )
    with pytest.raises(Exception, match="a.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()
    session_setting("spark.sql.files.ignoreCorruptFiles", "true")
    assert [row.record for row in read_warc(spark, str(tmp_path)).collect()] == [
        first,
        None,
    ]


def test_handles_edge_cases_and_conflicting_column_names(spark):
    raw = record(response(SAMPLE_HTML.encode()))
    columns = {
        "a.b": [1, 1, None, 3],
        "Problem": [0] * 4,
        "record": [raw, raw, None, b""],
    }
    records_df = spark.createDataFrame(pa.table(columns))
    actual = build_derivatives(records_df).collect()
    assert actual[:2] == actual[2:4]
    assert [(row["a.b"], row.problem is None) for row in actual] == [(1, True)] * 4 + [
        (None, False),
        (3, False),
    ]
    assert build_derivatives(records_df.limit(0)).collect() == []
