"""Builds metadata and plain-text conversion records from the responses of web archives (WARC 1.1).

Each HTTP response gives two records that refer to it by its identifier. The conversion record holds the
page's text. The metadata record holds what a later step may want of the source without opening it: its
HTTP status and headers, its digests, the page's title and links, and the conversion's identifier.
"""

from __future__ import annotations

import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

DERIVED_SCHEMA = ("id long, record_id string, warc_type string, refers_to string, target_uri string, source_digest string, "
                  "block_digest string, content string, record binary")
#: Elements whose content is no text of the page, and those that begin a new line.
HIDDEN = {"script", "style", "noscript", "template", "title", "head"}
BREAKS = {"p", "div", "br", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "tr", "table", "section", "article", "header",
          "footer", "nav", "pre", "blockquote", "hr"}
_NAME = re.compile(r"</?([a-zA-Z][a-zA-Z0-9]*)\b|</|<[!?a-zA-Z]")
_HREF = re.compile(r"""\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.I)


def read_headers(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, headers in order (folded lines joined) and what follows the empty line."""
    head, _, rest = block.partition(b"\r\n\r\n")
    first, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    pairs = [line.partition(":") for line in lines if ":" in line]
    return first, [(name.strip(), value.strip()) for name, _, value in pairs], rest


def header(headers: list[tuple[str, str]], name: str) -> str | None:
    return next((value for key, value in headers if key.lower() == name.lower()), None)


class _Finder:
    """Finds patterns further on in a text. One that isn't there is looked for only once, so the work stays linear."""

    def __init__(self, text: str):
        self.text, self.absent = text, set()

    def end(self, pattern: str, start: int) -> int:
        """End of the pattern's first match from ``start`` on, -1 if there is none; starts never go back."""
        if pattern in self.absent:
            return -1
        found = re.compile(pattern, re.I).search(self.text, start)
        if found is None:
            self.absent.add(pattern)
        return found.end() if found else -1


def read_page(markup: str) -> tuple[str | None, str, list[str]]:
    """Title, text and links of a page, read once from start to end.

    The text has one line for each block, without title, scripts, styles, comments and empty lines. What is
    opened but never closed hides nothing.
    """
    finder, pieces, links, title, at = _Finder(markup), [], [], None, 0
    opened = re.search(r"<title\b", markup, re.I)
    begin = markup.find(">", opened.end()) + 1 if opened else 0
    if begin and (close := re.compile("</title", re.I).search(markup, begin)):
        title = " ".join(html.unescape(markup[begin:close.start()]).split())
    while (start := markup.find("<", at)) >= 0:
        pieces.append(markup[at:start])
        tag = _NAME.match(markup, start)
        name = (tag[1] or "").lower() if tag else ""
        end = -1
        if markup.startswith("<!--", start):
            end = finder.end("-->", start + 4)
        elif name in HIDDEN and markup[start + 1] != "/":
            end = finder.end(rf"</{name}\s*>", tag.end())
        if end > 0:
            pieces.append(" ")
        elif tag and (end := finder.end(">", start)) > 0:
            pieces.append("\n" if name in BREAKS else "")
            if name == "a" and (link := _HREF.search(markup, start, end)):
                links.append(next(filter(None, link.groups()), ""))
        else:
            pieces.append("<")
            end = start + 1
        at = end
    text = html.unescape("".join([*pieces, markup[at:]]))
    return title, "\n".join(line for line in (" ".join(raw.split()) for raw in text.split("\n")) if line), links


def _joined_chunks(body: bytes) -> bytes:
    """A body sent in chunks as one; one that isn't in chunks is left as it is."""
    parts, at = [], 0
    while (line := body.find(b"\r\n", at)) >= 0:
        size = body[at:line].partition(b";")[0].strip()
        if not re.fullmatch(rb"[0-9a-fA-F]{1,15}", size):
            break
        if int(size, 16) == 0:
            return b"".join(parts)
        parts.append(body[line + 2:line + 2 + int(size, 16)])
        at = line + 4 + int(size, 16)
    return b"".join(parts) or body


def _members(data: bytes, window: int) -> Iterator[bytes]:
    """The members of compressed bytes one by one; the last may break off."""
    at = 0
    while at < len(data) and (at == 0 or data[at:at + 2] == b"\x1f\x8b"):
        member, parts = zlib.decompressobj(window), []
        while at < len(data) and not member.eof:
            parts.append(member.decompress(data[at:at + 65_536]))
            at = min(at + 65_536, len(data)) - len(member.unused_data)
        yield b"".join(parts)


def decoded_body(body: bytes, headers: list[tuple[str, str]]) -> tuple[str, str | None]:
    """Text of a response body, and the name of an encoding that can't be undone; the text is then empty."""
    if "chunked" in (header(headers, "Transfer-Encoding") or "").lower():
        body = _joined_chunks(body)
    for encoding in reversed([e.strip().lower() for e in (header(headers, "Content-Encoding") or "").split(",") if e.strip()]):
        if encoding in ("gzip", "x-gzip", "deflate"):
            for window in (zlib.MAX_WBITS | 32, *([-zlib.MAX_WBITS] if encoding == "deflate" else [])):
                try:
                    body = b"".join(_members(body, window))
                    break
                except zlib.error:
                    pass  # some servers name an encoding that they didn't apply
        elif encoding != "identity":
            return "", encoding
    named = _CHARSET.search((header(headers, "Content-Type") or "").encode()) or _CHARSET.search(body[:2048])
    try:
        return body.decode(named[1].decode() if named else "utf-8", "replace"), None
    except LookupError:
        return body.decode("utf-8", "replace"), None


def _digest(block: bytes) -> str:
    return f"sha256:{hashlib.sha256(block).hexdigest()}"


def _record(kind: str, record_id: str, source: list[tuple[str, str]], content_type: str, block: bytes) -> bytes:
    fields = [("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Refers-To", header(source, "WARC-Record-ID")),
              ("WARC-Target-URI", header(source, "WARC-Target-URI")), ("WARC-Date", header(source, "WARC-Date")),
              ("WARC-Block-Digest", _digest(block)), ("Content-Type", content_type), ("Content-Length", str(len(block)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def derived_records(record: bytes) -> list[dict]:
    """The metadata and conversion records of one response; none for other records."""
    version, source, block = read_headers(record)
    if not version.startswith("WARC/") or (header(source, "WARC-Type") or "").lower() != "response":
        return []
    length = header(source, "Content-Length")
    block = block[:int(length)] if length and length.isdigit() else block
    status, headers, body = read_headers(block)
    refers_to, uri = header(source, "WARC-Record-ID"), header(source, "WARC-Target-URI")
    # The same response always gives the same identifiers, so a repeated task makes no new ones.
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {kind}')}>" for kind in ("conversion", "metadata")}
    markup, unknown = decoded_body(body, headers)
    title, text, links = read_page(markup)
    fields = [("http-status", status), *[(f"http-header-{name.lower()}", value) for name, value in headers],
              *[(f"source-{name[5:].lower()}", value) for name, value in source if name.lower().endswith("-digest")],
              ("conversion", ids["conversion"]), ("undecoded", unknown), ("title", title),
              *[("outlink", _absolute(uri, link)) for link in links]]
    blocks = {"metadata": ("application/warc-fields", "".join(f"{n}: {v}\r\n" for n, v in fields if v)),
              "conversion": ("text/plain; charset=utf-8", text)}
    digest = header(source, "WARC-Payload-Digest") or header(source, "WARC-Block-Digest")
    return [{"record_id": ids[kind], "warc_type": kind, "refers_to": refers_to, "target_uri": uri, "source_digest": digest,
             "block_digest": _digest(content.encode("utf-8", "replace")), "content": content,
             "record": _record(kind, ids[kind], source, content_type, content.encode("utf-8", "replace"))}
            for kind, (content_type, content) in blocks.items()]


def _absolute(base: str | None, link: str) -> str:
    link = " ".join(html.unescape(link).split())
    try:
        return urljoin(base or "", link)
    except ValueError:  # not an address, kept as written
        return link


def derive(records: DataFrame, id_column: str, record: str = "record") -> DataFrame:
    """Metadata and conversion records of all responses in a column of whole WARC records.

    Columns: ``id`` (of the source row), ``record_id, warc_type, refers_to, target_uri, source_digest,
    block_digest, content`` and ``record``, the new record as it stands in an archive. NULL records, other
    kinds of records and bytes that are no record give no rows; repeated rows each give their records. A
    response without a body gives an empty text, as does one in an encoding that can't be undone, which the
    metadata then name.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.iloc[start:start + 200]
                made = [{"id": None if pd.isna(i) else int(i), **new} for i, r in zip(part["id"].astype(object), part["record"])
                        if r is not None for new in derived_records(bytes(r))]
                if made:
                    yield pd.DataFrame(made).astype({"id": "Int64"})

    return records.selectExpr(f"cast(`{id_column}` as long) as id", f"`{record}` as record").mapInPandas(run, DERIVED_SCHEMA)


def split_records(data: bytes) -> Iterator[bytes]:
    """The records of an archive file, plain or compressed record by record."""
    if data[:2] == b"\x1f\x8b":
        for member in _members(data, zlib.MAX_WBITS | 16):
            yield from split_records(member)
        return
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.find(b"\r\n\r\n", at) + 4
        length = header(read_headers(data[at:end])[1], "Content-Length") if end > 3 else None
        if not length or not length.isdigit():
            return  # the file breaks off in a header
        yield data[at:end + int(length)]
        at = end + int(length)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``file, number, record`` for every record of the archive files under ``path``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, data in zip(batch["path"], batch["content"]):
                for number, record in enumerate(split_records(bytes(data))):
                    yield pd.DataFrame([{"file": name, "number": number, "record": record}])

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(run, "file string, number long, record binary")
