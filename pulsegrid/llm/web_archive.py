"""Derived records of a web archive: metadata and plain text of each response.

Every derived record names the response it comes from (``refers_to``, with its
address and date), keeps the source's headers, and carries the digests of its
block and of the source's payload, so that it can be traced and verified without
the original archive.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORDS = ("warc_type string, record_id string, refers_to string, target_uri string, warc_date string, "
           "content_type string, content_length long, block_digest string, "
           "source_headers map<string,string>, source_digest string, block string")

# What is not closed reaches to the end of the page, as in browsers; so each pattern passes over a page once.
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)", re.I | re.S)
_BREAKS = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|title|head|body)\b[^>]*(?:>|\Z)", re.I)
_TAG = re.compile(r"<[/!?a-z][^>]*(?:>|\Z)", re.I)
_SPACES = re.compile(r"[ \t\r\f\v]+")
_TITLE = re.compile(r"<title[^<>]*>(.*?)(?:</title>|\Z)", re.I | re.S)
_LANGUAGE = re.compile(r"<html[^<>]*\blang=[\"']?([\w-]+)", re.I)
_LINK = re.compile(r"<a\b[^<>]*\bhref=(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def plain_text(page: str) -> str:
    """The visible text of a page, one line per block element, without blank lines."""
    text = html.unescape(_TAG.sub("", _BREAKS.sub("\n", _HIDDEN.sub(" ", page))))
    return "\n".join(line for line in (_SPACES.sub(" ", line).strip() for line in text.split("\n")) if line)


def page_fields(page: str) -> str:
    """Title, language and outgoing links as ``name: value`` lines."""
    fields = [("title", " ".join(html.unescape(m[1]).split())) for m in [_TITLE.search(page)] if m]
    fields += [("language", m[1]) for m in [_LANGUAGE.search(page)] if m]
    fields += [("outlink", html.unescape("".join(link)).strip()) for link in _LINK.findall(_HIDDEN.sub(" ", page))]
    return "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in fields)


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _derived(kind: str, content_type: str, block: str, record: str | None, uri: str | None,
             date: str | None, headers: list | None, source_digest: str | None) -> tuple:
    data = block.encode("utf-8", "replace")
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{kind} {record} {uri} {date}")
    return (kind, f"<urn:uuid:{name}>", record, uri, date, content_type, len(data), _digest(data), headers,
            source_digest, block)


def derive_records(responses: DataFrame) -> DataFrame:
    """One metadata and one conversion record per response.

    ``responses`` has ``record_id``, ``target_uri``, ``warc_date``, ``headers``
    (a map) and ``payload`` (HTML), and may have ``payload_digest``; other columns
    are ignored.  A missing digest is taken from the payload in UTF-8.  A response
    without payload gives its metadata record alone, with an empty block.
    Repeated responses give equal records.
    """

    def derive(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for record, uri, date, headers, payload, digest in zip(*(column.to_pylist() for column in batch.columns)):
                if digest is None and payload is not None:
                    digest = _digest(payload.encode("utf-8", "replace"))
                source = record, uri, date, headers, digest
                rows.append(_derived("metadata", "application/warc-fields", page_fields(payload or ""), *source))
                if payload is not None:
                    rows.append(_derived("conversion", "text/plain; charset=utf-8", plain_text(payload), *source))
            kinds = [pa.string()] * 6 + [pa.int64(), pa.string(), pa.map_(pa.string(), pa.string()), pa.string(), pa.string()]
            columns = list(zip(*rows)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=[part.split()[0] for part in RECORDS.split(", ")])

    digest = F.col("payload_digest") if "payload_digest" in responses.columns else F.lit(None)
    return responses.select("record_id", "target_uri", "warc_date", "headers", "payload",
                            digest.cast("string").alias("payload_digest")).mapInArrow(derive, RECORDS)


def record_text(records: DataFrame) -> DataFrame:
    """``record``: each derived record in archive format.

    Written as text with ``lineSep`` set to two line ends, they form an archive.
    """

    def header(name: str, value: Column) -> Column:
        return F.when(value.isNull(), "").otherwise(F.concat(F.lit(name + ": "), value.cast("string"), F.lit("\r\n")))

    source = F.array_join(F.transform(F.map_entries("source_headers"), lambda e: F.concat(
        F.lit("X-Source-"), e["key"], F.lit(": "), F.coalesce(e["value"], F.lit("")), F.lit("\r\n"))), "")
    return records.select(F.concat(
        F.lit("WARC/1.1\r\n"), header("WARC-Type", F.col("warc_type")), header("WARC-Record-ID", F.col("record_id")),
        header("WARC-Refers-To", F.col("refers_to")), header("WARC-Target-URI", F.col("target_uri")),
        header("WARC-Date", F.col("warc_date")), header("Content-Type", F.col("content_type")),
        header("WARC-Block-Digest", F.col("block_digest")), F.coalesce(source, F.lit("")),
        header("X-Source-Payload-Digest", F.col("source_digest")),
        header("Content-Length", F.col("content_length")), F.lit("\r\n"), F.col("block")).alias("record"))
