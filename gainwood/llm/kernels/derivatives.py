"""Derive metadata and conversion records from WARC response records."""

import gzip
import json
import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa

from gainwood.llm.kernels.html import parse_page
from gainwood.llm.kernels.records import (
    Message,
    decode_text,
    digest,
    digest_matches,
    format_record,
    parse_message,
    parse_record,
    payload,
    split_archive,
)

_TEXT_FIELDS = (
    "record_type",
    "record_id",
    "refers_to",
    "target_uri",
    "captured_at",
    "source_block_digest",
    "source_payload_digest",
    "block_digest",
    "problem",
)
_ROW = pa.struct(
    [*((name, pa.string()) for name in _TEXT_FIELDS), ("record", pa.binary())]
)
ROW_SCHEMA = (
    f"STRUCT<{', '.join(f'{name}: STRING' for name in _TEXT_FIELDS)}, record: BINARY>"
)

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_BATCH_BYTES = 2**23


def split_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split archives, given as consecutive ``path`` and ``part`` rows, into ``record`` batches of a few megabytes."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for path, parts in groupby(rows, itemgetter("path")):
        records, n_bytes = [], 0
        try:
            for record in split_archive(map(itemgetter("part"), parts)):
                records.append(record)
                if (n_bytes := n_bytes + len(record)) > _BATCH_BYTES:
                    yield _to_record_batch(path, records)
                    records, n_bytes = [], 0
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error):
            records.append(None)
        yield _to_record_batch(path, records)


def derive_all(records: pa.Array) -> pa.ListArray:
    """Return the list of derived rows for each record."""
    return pa.array(
        [derive_rows(record) for record in records.to_pylist()], pa.list_(_ROW)
    )


def derive_rows(raw_record: bytes | None) -> list[dict]:
    """Return a response's metadata row, plus a conversion row if it has text, or a ``problem`` row if invalid."""
    try:
        source = parse_record(raw_record or b"")
        if (source.get("WARC-Type") or "").lower() != "response":
            return []
        if not source.get("WARC-Record-ID"):
            raise ValueError("no WARC-Record-ID to refer to")
    except ValueError as error:
        return [{"problem": str(error)}]

    payload_meta, text, content, errors = (
        {"Actual-Content-Length": len(source.body)},
        None,
        None,
        [],
    )
    if digest_matches(source.get("WARC-Block-Digest"), source.body) is False:
        errors.append("the block differs from its digest")
    try:
        response = parse_message(source.body, "HTTP")
        content = payload(response)
        # Crawlers differ in whether they hash a chunked body before or after dechunking it.
        if all(
            digest_matches(source.get("WARC-Payload-Digest"), body) is False
            for body in (content, response.body)
        ):
            errors.append("the payload differs from its digest")
        http_meta = payload_meta["HTTP-Response-Metadata"] = _describe_response(
            response, content
        )
        text, http_meta["HTML-Metadata"] = _extract_content(response, content)
    except (ValueError, zlib.error) as error:
        errors.append(str(error))

    lineage = {
        "refers_to": source.get("WARC-Record-ID"),
        "target_uri": source.get("WARC-Target-URI"),
        "captured_at": source.get("WARC-Date"),
        "source_block_digest": source.get("WARC-Block-Digest") or digest(source.body),
        "source_payload_digest": source.get("WARC-Payload-Digest")
        or (None if content is None else digest(content)),
        "problem": "; ".join(errors) or None,
    }
    envelope = {
        "Format": source.first_line,
        "WARC-Header-Metadata": _headers_to_dict(source),
        "Payload-Metadata": payload_meta,
    }
    metadata_row = _build_derived_row(
        lineage, "metadata", "application/json", json.dumps({"Envelope": envelope})
    )
    if text is None:
        return [metadata_row]
    return [
        metadata_row,
        _build_derived_row(lineage, "conversion", "text/plain; charset=utf-8", text),
    ]


def _describe_response(response: Message, content: bytes) -> dict:
    return {
        "Response-Message": dict(
            zip(("Version", "Status", "Reason"), response.first_line.split(maxsplit=2))
        ),
        "Headers": _headers_to_dict(response),
        "Entity-Length": len(content),
        "Entity-Digest": digest(content),
    }


def _extract_content(
    response: Message, content: bytes
) -> tuple[str | None, dict | None]:
    media_type = (response.get("Content-Type") or "").partition(";")[0].strip().lower()
    if media_type in _HTML_TYPES:
        page = parse_page(decode_text(response, content))
        return page.text, {
            "Head": {"Title": page.title, "Metas": page.metas},
            "Links": page.links,
        }
    return decode_text(response, content) if media_type == "text/plain" else None, None


def _headers_to_dict(message: Message) -> dict[str, str | list[str]]:
    """Convert headers to a dict, mapping each repeated header to a list of its values."""
    headers = {}
    for name, value in message.headers:
        headers.setdefault(name, []).append(value)
    return {
        name: values[0] if len(values) == 1 else values
        for name, values in headers.items()
    }


def _build_derived_row(
    lineage: dict, record_type: str, content_type: str, content: str
) -> dict:
    block = content.encode(errors="replace")
    block_digest = digest(block)
    uuid_name = f"{record_type} {lineage['refers_to']} {lineage['source_block_digest']} {block_digest}"
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": lineage["captured_at"],
        "WARC-Target-URI": lineage["target_uri"],
        "WARC-Refers-To": lineage["refers_to"],
        "WARC-Refers-To-Block-Digest": lineage["source_block_digest"],
        "WARC-Refers-To-Payload-Digest": lineage["source_payload_digest"],
        "WARC-Block-Digest": block_digest,
        "Content-Type": content_type,
    }
    record = format_record(headers, block)
    return lineage | {
        "record_type": record_type,
        "record_id": record_id,
        "block_digest": block_digest,
        "record": record,
    }


def _to_record_batch(path: str, records: list[bytes | None]) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.repeat(path, len(records)), pa.array(records, pa.binary())],
        ["path", "record"],
    )
