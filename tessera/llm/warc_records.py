"""Derived WARC records: metadata and plain text of archived responses.

Each response record yields a ``metadata`` record (``application/warc-fields``
with the source's status line and headers, lengths and out-links) and a
``conversion`` record with the page's text. Both name the response in
``WARC-Refers-To``, carry its target address and date, and have digests of
their own blocks; the source's digests are kept in the metadata. Record ids
follow from the source's id, so a repeated run gives the same records.

Chunked and compressed payloads are decoded first. A payload that is no text or
that cannot be decoded (an unknown encoding, damaged data) has metadata only.
Records that are null, not responses or unreadable yield nothing. A response
without a payload yields an empty conversion.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib

from pyspark.sql import DataFrame

from tessera.llm.html_blocks import text_blocks
from tessera.llm.rows import map_rows

VERSION = b"WARC/1.1"
LINK = re.compile(r"<a\b[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)", re.I)
CHUNK = re.compile(rb"\s*([0-9a-fA-F]+)[^\r\n]*\r\n")
TEXT_TYPE = re.compile(r"\s*(?:$|text/|application/(?:[\w.-]+\+)?(?:xml|json|javascript|xhtml))", re.I)  # none counts as a page
CHARSET = re.compile(r"charset\s*=\s*\"?([\w.:-]+)", re.I)


def digest(block: bytes) -> str:
    """Labelled digest as WARC files write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def write_record(headers: dict[str, str], block: bytes) -> bytes:
    """A complete record; length and block digest are added."""
    lines = {**headers, "WARC-Block-Digest": digest(block), "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in lines.items()).encode()
    return VERSION + b"\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


def read_fields(head: bytes) -> list[tuple[str, str]]:
    """Named fields of a header section, folded lines joined, in order."""
    fields: list[tuple[str, str]] = []
    for line in head.decode("utf-8", "replace").split("\r\n"):
        if line[:1] in (" ", "\t") and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        elif ":" in line:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip()))
    return fields


def read_record(record: bytes | None) -> tuple[dict[str, str], bytes] | None:
    """Headers (lower-case names) and block of one record; None if it can't be read."""
    head, end, rest = (record or b"").partition(b"\r\n\r\n")
    if not end or not head.startswith(b"WARC/"):
        return None
    headers = {k.lower(): v for k, v in read_fields(head.partition(b"\r\n")[2])}
    length = headers.get("content-length", "")
    if not length.isdecimal() or int(length) > len(rest):
        return None
    return headers, rest[:int(length)]


def join_chunks(body: bytes) -> bytes:
    """The content of a body in chunks; of one that is cut off or has none, what there is."""
    parts, at = [], 0
    while m := CHUNK.match(body, at):
        size = int(m[1], 16)
        parts.append(body[m.end():m.end() + size])
        at = m.end() + size + 2
        if not size:
            break
    return b"".join(parts) if parts else body


def decoded_payload(body: bytes, fields: dict[str, str]) -> bytes | None:
    """The payload without transfer and content encodings; None if that can't be done."""
    if "chunked" in fields.get("transfer-encoding", "").lower():
        body = join_chunks(body)
    for encoding in reversed(fields.get("content-encoding", "").lower().replace(" ", "").split(",")):
        if encoding in ("gzip", "x-gzip", "deflate"):
            bare = encoding == "deflate" and (len(body) < 2 or body[0] & 15 != 8 or int.from_bytes(body[:2]) % 31)
            try:
                body = zlib.decompressobj(-15 if bare else 47).decompress(body)
            except zlib.error:
                return None
        elif encoding not in ("", "identity"):
            return None
    return body


def derive_records(record: bytes | None) -> list[tuple[str, str, str, str, bytes]]:
    """``(type, record id, refers to, target, record)`` of a response's derivatives."""
    read = read_record(record)
    if not read or read[0].get("warc-type") != "response" or "warc-record-id" not in read[0]:
        return []
    source, block = read
    head, _, payload = block.partition(b"\r\n\r\n")
    status, _, fields = head.partition(b"\r\n")
    sent = read_fields(fields)
    named = {k.lower(): v for k, v in sent}
    content_type = named.get("content-type", "")
    charset = CHARSET.search(content_type)
    content = decoded_payload(payload, named) if TEXT_TYPE.match(content_type) else None
    try:
        page = (content or b"").decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:  # an encoding that nobody knows
        page = content.decode("utf-8", "replace")
    markup = not content_type or "ml" in content_type.lower()
    about = [("source-status", status.decode("utf-8", "replace")), *[(f"source-header-{k.lower()}", v) for k, v in sent],
             ("source-length", str(len(payload))),
             *[(f"source-{k}", source[f"warc-{k}"]) for k in ("block-digest", "payload-digest") if f"warc-{k}" in source],
             *[("outlink", link) for link in LINK.findall(page if markup else "")]]
    blocks = {"metadata": ("application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in about).encode())}
    if content is not None:
        text = "\n".join(t for _, t in text_blocks(page)) if markup else page
        blocks["conversion"] = ("text/plain; charset=utf-8", text.encode())
    target, out = source.get("warc-target-uri", ""), []
    for kind, (written_as, body) in blocks.items():
        name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, source['warc-record-id'] + kind)}>"
        headers = {"WARC-Type": kind, "WARC-Record-ID": name, "WARC-Refers-To": source["warc-record-id"],
                   "WARC-Target-URI": target, "WARC-Date": source.get("warc-date", ""), "Content-Type": written_as}
        out.append((kind, name, source["warc-record-id"], target, write_record(headers, body)))
    return out


def derive_warc(responses: DataFrame, key: str = "page_id", record: str = "record") -> DataFrame:
    """Two rows per response (one if it is no text): ``key, warc_type, record_id, refers_to, target_uri, record``."""

    def make():
        return lambda keys, records: [(k, *d) for k, r in zip(keys, records) for d in derive_records(r)]

    kind = responses.schema[key].dataType.simpleString()
    return map_rows(responses.select(key, record), make,
                    f"`{key}` {kind}, warc_type string, record_id string, refers_to string, target_uri string, record binary",
                    slice_rows=128)
