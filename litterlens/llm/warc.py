"""Derived WARC records: page metadata and plain text from stored responses.

Each ``response`` record gives two records of its own. A ``metadata`` record has the
title, language, character set, HTTP status and links of the page; a ``conversion``
record has its text. Both name the response in ``WARC-Refers-To`` and keep its
target, date and payload digest, so that they can be joined with the source in
either direction, and carry a digest of their own block.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION = "WARC/1.1"
RECORDS = ("record_id string, warc_type string, refers_to string, target_uri string, "
           "warc_date string, content_type string, source_digest string, block_digest string, "
           "content_length long, source_headers array<struct<name: string, value: string>>, block string")
COLUMNS = ["record_id", "warc_type", "refers_to", "target_uri", "warc_date", "content_type",
           "source_digest", "block_digest", "content_length", "source_headers", "block"]

# What opens a part that no reader sees, and what ends it.
_OPEN = re.compile(r"(?i)<!--|<!doctype|<(?:script|style|template|noscript)\b")
_ENDS = {"<!--": re.compile("-->"), "<!doctype": re.compile(">")} | {
    f"<{tag}": re.compile(rf"(?i)</{tag}\s*>") for tag in ("script", "style", "template", "noscript")}
_BREAK = re.compile(r"(?i)</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|title|article|section|nav|header"
                    r"|footer|blockquote|pre|td|th)\b[^>]*>")
_TAG = re.compile(r"<[a-zA-Z/!][^>]*>")
_TITLE, _TITLE_END = re.compile(r"(?i)<title[^>]*>"), re.compile(r"(?i)</title\s*>")
_HTML, _LANG = re.compile(r"(?i)<html\b[^>]*>"), re.compile(r"""(?i)\blang\s*=\s*["']?([\w-]+)""")
_LINK, _HREF = re.compile(r"(?i)<a\b[^>]*>"), re.compile(r"(?i)\bhref\s*=\s*")
_VALUE = re.compile(r"""(?s)"([^"]*)"|'([^']*)'|([^\s>"']+)""")
_CHARSET = re.compile(rb"""(?i)charset\s*=\s*["']?([\w-]+)""")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def visible(page: str) -> str:
    """A page without scripts, styles and comments. One that never ends hides nothing, and
    no end is looked for twice, so a page of unclosed tags takes no longer than others."""
    parts, kept, at, endless = [], 0, 0, set()
    while found := _OPEN.search(page, at):
        kind, at = found[0].lower(), found.end()
        end = None if kind in endless else _ENDS[kind].search(page, at)
        if end is None:
            endless.add(kind)
        else:
            parts += [page[kept:found.start()], " "]
            kept = at = end.end()
    return "".join(parts) + page[kept:]


def _tagged(page: str) -> int:
    """Where the last tag of a page ends. Patterns for tags stop here: further on they
    would look for an end that is not there."""
    return page.rfind(">") + 1


def page_text(seen: str) -> str:
    """The readable text of the visible part of an HTML page, one line per block."""
    end = _tagged(seen)
    body = _TAG.sub("", _BREAK.sub("\n", seen[:end])) + seen[end:]
    lines = (" ".join(line.split()) for line in html.unescape(body).split("\n"))
    return "\n".join(line for line in lines if line)


def page_title(page: str) -> str:
    start = _TITLE.search(page, 0, _tagged(page))
    end = start and _TITLE_END.search(page, start.end())
    return " ".join(html.unescape(page[start.end():end.start()]).split()) if end else ""


def page_language(page: str) -> str:
    tag = _HTML.search(page, 0, _tagged(page))
    lang = tag and _LANG.search(tag[0])
    return lang[1] if lang else ""


def page_links(seen: str) -> Iterator[str]:
    """The addresses that the visible part of a page links to."""
    for tag in _LINK.finditer(seen, 0, _tagged(seen)):
        name = _HREF.search(seen, tag.start(), tag.end())
        value = name and _VALUE.match(seen, name.end())
        if value:
            yield html.unescape(next(filter(None, value.groups()), "")).strip()


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers in their order (names in lower case) and payload of an HTTP
    response."""
    head, found, payload = block.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"HTTP/"):
        return "", [], block
    status, *lines = head.decode("latin-1").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return status, [(name.strip().lower(), value.strip()) for name, _, value in pairs], payload


def derive(record_id: str, target: str | None, date: str | None, block: bytes,
           payload_digest: str | None = None) -> Iterator[dict]:
    """The metadata and the conversion record of one response."""
    status, headers, payload = split_response(block)
    named = _CHARSET.search(dict(headers).get("content-type", "").encode("latin-1")) or _CHARSET.search(payload[:2048])
    charset = named[1].decode().lower() if named else "utf-8"
    try:
        page = payload.decode(charset, "replace")
    except (LookupError, ValueError):  # no such name, or one that decodes nothing
        page = payload.decode("utf-8", "replace")
    seen = visible(page)
    facts = [("title", page_title(page)), ("language", page_language(page)), ("charset", charset),
             ("status", status)] + [(f"http-header-{name}", value) for name, value in headers]
    for address in page_links(seen):
        try:
            facts.append(("outlink", urljoin(target or "", address)))
        except ValueError:
            facts.append(("outlink", address))
    notes = "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in facts if value)
    for kind, content, text in (("metadata", "application/warc-fields", notes),
                                ("conversion", "text/plain; charset=utf-8", page_text(seen))):
        data = text.encode("utf-8", "replace")
        yield {"record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {record_id}')}>",
               "warc_type": kind, "refers_to": record_id, "target_uri": target, "warc_date": date,
               "content_type": content, "source_digest": payload_digest or digest(payload),
               "block_digest": digest(data), "content_length": len(data),
               "source_headers": headers, "block": data.decode()}


def derived_records(responses: DataFrame) -> DataFrame:
    """Two records for each of ``responses`` (``record_id``, ``target_uri``, ``warc_date``
    and ``block``, the HTTP response with its headers). A column ``payload_digest`` is kept
    as the source's digest; without it, or where it is null, the digest is computed.

    Record ids follow from the response's, so that another run gives the same
    ones. A null or empty block gives records with empty text. A block without
    HTTP headers is taken for the payload. Responses without a record id cannot be
    referred to and give no records; repeated responses give repeated records.
    """
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([record for row in batch.itertuples(index=False)
                                for record in derive(row.record_id, row.target_uri, row.warc_date,
                                                     bytes(row.block or b""), row.payload_digest)],
                               columns=COLUMNS)

    known = F.col("payload_digest") if "payload_digest" in responses.columns else F.lit(None).cast("string")
    wanted = responses.select("record_id", "target_uri", "warc_date", F.col("block").cast("binary"),
                              known.alias("payload_digest"))
    return wanted.where("record_id is not null").mapInPandas(build, RECORDS)


def to_bytes(record: dict) -> bytes:
    """A record as it stands in a WARC file."""
    block = record["block"].encode()
    fields = [("WARC-Type", record["warc_type"]), ("WARC-Record-ID", record["record_id"]),
              ("WARC-Refers-To", record["refers_to"]), ("WARC-Target-URI", record["target_uri"]),
              ("WARC-Date", record["warc_date"]), ("WARC-Source-Payload-Digest", record["source_digest"]),
              ("WARC-Block-Digest", record["block_digest"]), ("Content-Type", record["content_type"]),
              ("Content-Length", str(len(block)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return f"{VERSION}\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record in the plain content of a WARC file."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {name: value.strip() for name, _, value in (line.partition(":") for line in lines)}
        size = int(headers["Content-Length"])
        yield headers, data[end + 4:end + 4 + size]
        at = end + 8 + size


def write_warc(records: DataFrame, path: str) -> DataFrame:
    """Write ``records`` as compressed WARC files below ``path``, one per partition and
    one gzip member per record. Returns ``file`` and ``records`` of the files of
    finished tasks."""
    store = path if ":/" in path else f"file://{path}"

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, count = None, 0
        for batch in batches:
            if out is None:
                files, folder = fs.FileSystem.from_uri(store)
                files.create_dir(folder, recursive=True)
                name = f"{uuid.uuid4().hex}.warc.gz"
                out = files.open_output_stream(f"{folder}/{name}", compression=None)
            for record in batch.to_dict("records"):
                out.write(gzip.compress(to_bytes(record)))
                count += 1
        if out is not None:
            out.close()
            yield pd.DataFrame({"file": [name], "records": [count]})

    listed = records.mapInPandas(write, "file string, records long")
    listed.write.parquet(f"{path}/manifest")
    return records.sparkSession.read.parquet(f"{path}/manifest")
