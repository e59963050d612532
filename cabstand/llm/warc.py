"""Deduplicated WARC 1.1 web archives: each payload is stored once, and duplicates become revisit records."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    length,
    lit,
    md5,
    regexp_replace,
    replace,
    sha1,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cabstand.operators.joins import join_on_keys
from cabstand.scratch import materialize
from cabstand.sources.filesystem import FileSystem

MIN_REVISIT_BYTES = 1000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_DEFAULT_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_SUFFIX = ".warc.gz"
_GZIP_LEVEL = 3
# A gzip member ends with the most significant byte of its uncompressed size, which is zero up to this limit.
_MEMBER_BYTES = (1 << 24) - 1

# Maps each output column to the WARC header field it is read from.
_TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        **dict.fromkeys(_TEXT_FIELDS, pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID, then URL, becomes
    the response and the others become revisits. That aggregation shuffles only headers, after a map-side combine.
    Records get new IDs, dates, digests and lengths, and each is a separate gzip member, as archive tools expect.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and whitespace in URLs is
    percent-encoded. Null IDs sort lowest. Every row is written, so exact duplicates of a response row are also
    responses. Payloads are never truncated, other columns are ignored, and empty input produces a directory
    with no archives.
    """
    payload = coalesce(pages["html"].cast("binary"), lit(b""))
    url = coalesce(pages["url"], lit(_DEFAULT_URL))
    for char in " \t\r\n":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    captures = pages.select(
        struct(pages["page_id"].cast("long").alias("page_id"), url.alias("url")).alias(
            "page"
        ),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    )
    by_digest = captures.where(length("payload") >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.max("page").alias("original"), count("*").alias("copies")
    ).where("copies > 1")
    resolved = join_on_keys(
        captures, materialize(originals.drop("copies")), ["digest"], "left"
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    # Spark's text writer handles the file commit. Its NUL line separator supplies each record's last gzip byte.
    gzip_members = resolved.select(
        _unterminated_gzip(_serialize_record(date)).cast("string")
    )
    gzip_members.write.text(path, lineSep="\0", compression="none")
    fs = FileSystem(pages.sparkSession)
    for part in fs.entries(path):
        if part.size:
            fs.move(part.path, part.path.removesuffix(".txt") + _SUFFIX)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory's ``.warc.gz`` files into rows of header fields and ``payload`` (null for revisits).

    Files are streamed and records are framed by their declared lengths, so payloads may contain arbitrary bytes.
    A truncated or incorrectly framed record fails the read.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            b"\n".join([*batch[0].to_numpy(zero_copy_only=False), b""])
            for batch in batches
        )
        for records in _parse_records(chunks):
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    lines = spark.read.text(path, lineSep="\n", pathGlobFilter=f"*{_SUFFIX}")
    return lines.select(col("value").cast("binary")).mapInArrow(
        parse, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, inherited: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``inherited`` columns from its response, and add the response's page ID as ``refers_to``.

    Revisits are joined to responses on payload digest. These columns are null if no response matches.
    """
    responses = records.where("record_type = 'response' AND payload_digest IS NOT NULL")
    revisits = records.where("record_type = 'revisit'")
    referenced = join_on_keys(
        responses,
        revisits.select("payload_digest").distinct(),
        ["payload_digest"],
        "left_semi",
    )
    originals = referenced.groupBy("payload_digest").agg(
        F.max(struct("page_id", *inherited)).alias("_original")
    )
    updates = {name: col("_original")[name] for name in inherited} | {
        "refers_to": col("_original.page_id")
    }
    resolved = (
        join_on_keys(revisits, originals, ["payload_digest"], "left")
        .withColumns(updates)
        .drop("_original")
    )
    return records.where("NOT record_type <=> 'revisit'").unionByName(
        resolved, allowMissingColumns=True
    )


def _serialize_record(date: str) -> Column:
    page = col("page")
    original = col("original")
    payload = col("payload")
    is_revisit = original.isNotNull() & (original != page)
    http_header = format_string(_HTTP_HEADER_TEMPLATE, length(payload)).cast("binary")
    block = when(is_revisit, http_header).otherwise(concat(http_header, payload))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page, date),
        "WARC-Date": lit(date),
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(original, date)),
        "WARC-Refers-To-Target-URI": when(is_revisit, original["url"]),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Page-ID": page["page_id"],
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(block),
    }
    return concat(
        _header(fields).cast("binary"), lit(_BLANK_LINE), block, lit(_BLANK_LINE)
    )


def _header(fields: Mapping[str, Column]) -> Column:
    """Build the WARC header: the version line followed by one line per non-null field."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit("WARC/1.1"), *lines)


def _record_id(page: Column, date: str) -> Column:
    """Build a name-based UUID, so revisits can derive their response's ID and task retries are deterministic."""
    hex_digest = md5(concat_ws(" ", lit(date), "digest", page["url"], page["page_id"]))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _unterminated_gzip(record: Column) -> Column:
    def to_gzip_members(data: bytes) -> bytes:
        chunks = (
            data[start : start + _MEMBER_BYTES]
            for start in range(0, len(data), _MEMBER_BYTES)
        )
        return b"".join(zlib.compress(chunk, _GZIP_LEVEL, wbits=31) for chunk in chunks)

    @arrow_udf("binary")
    def compress(records: pa.Array) -> pa.Array:
        return pa.array(
            [to_gzip_members(value.as_py())[:-1] for value in records], pa.binary()
        )

    return compress(record)


def _parse_records(chunks: Iterable[bytes]) -> Iterator[list[dict]]:
    """Parse an archive incrementally, yielding the records completed by each chunk of bytes."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        records = []
        while (header_end := buffer.find(_BLANK_LINE)) >= 0:
            fields = _fields(buffer[:header_end].decode(errors="replace"))
            start = header_end + len(_BLANK_LINE)
            end = start + int(fields["content-length"])
            if len(buffer) < end + len(_BLANK_LINE):
                break
            if not buffer.startswith(_BLANK_LINE, end):
                raise ValueError(
                    f"record {fields.get('warc-record-id')} does not have its declared length"
                )
            records.append(_record_to_row(fields, bytes(buffer[start:end])))
            del buffer[: end + len(_BLANK_LINE)]
        yield records
    if buffer.strip():
        raise ValueError("an archive ends within a record")


def _fields(header: str) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header).split("\r\n")
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not version.startswith("WARC/") or "content-length" not in fields:
        raise ValueError(f"not a WARC record: {header[:80]!r}")
    return fields


def _record_to_row(fields: Mapping[str, str], block: bytes) -> dict:
    row = {column: fields.get(name) for column, name in _TEXT_FIELDS.items()}
    if "page-id" in fields:
        row["page_id"] = int(fields["page-id"])
    if row["record_type"] != "revisit":
        is_http = fields.get("content-type", "").startswith("application/http")
        row["payload"] = block.partition(_BLANK_LINE)[2] if is_http else block
    return row
