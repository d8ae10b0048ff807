"""Build, read and write WARC 1.1 records (ISO 28500) as DataFrame rows.

Each record has two binary columns. ``head`` is everything before the payload, byte for byte: the
WARC header and, for an HTTP message, the HTTP header. ``payload`` is the rest of the record's block.
"""

import gzip
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.llm.batches import SLICE_BYTES
from hemline.operators.joins import LookupTable

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_LINE_END = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)


def build_warc_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 1000
) -> DataFrame:
    """Build one record per row of ``pages`` (``page_id``, ``url``, ``html``), with the UTF-8 HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the
    ``response``, and the others become ``revisit`` records that reference it and have no payload. The id
    is stored in the ``Page-ID`` header field.

    Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. Line breaks, tabs and spaces
    in a URL are percent-encoded. A null id is omitted from the header and sorts lowest. Duplicate rows
    produce identical records. Other columns are ignored.
    """
    uri = F.coalesce("url", F.lit("about:blank"))
    for character in "\r\n\t ":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        F.struct("page_id", uri.alias("uri")).alias("page"), payload.alias("payload")
    )
    captures = captures.withColumn("digest", F.sha2("payload", 256))

    captures_by_digest = captures.filter(
        F.length("payload") >= min_revisit_bytes
    ).groupBy("digest")
    duplicate_digests = captures_by_digest.agg(
        F.max("page").alias("original"), F.count("*").alias("pages")
    ).filter("pages > 1")
    captures = LookupTable(duplicate_digests.drop("pages"), ["digest"]).join(
        captures, "left"
    )

    page, original = F.col("page"), F.col("original")
    is_revisit = original.isNotNull() & ~original.eqNullSafe(page)
    date = F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page, date),
        "WARC-Date": date,
        "WARC-Target-URI": page.uri,
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original, date)),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, original.uri),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Page-ID": page.page_id,
        "Refers-To-Page-ID": F.when(is_revisit, original.page_id),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.length(body),
    }
    head = F.concat(_build_header("WARC/1.1", warc_fields), http_header).cast("binary")
    return captures.select(head.alias("head"), body.alias("payload"))


def header_field(head: Column, name: str) -> Column:
    """Extract a WARC header field by case-insensitive name; null if absent or empty."""
    header = F.substring_index(head.cast("string"), _BLANK_LINE.decode(), 1)
    return F.nullif(
        F.regexp_extract(header, rf"\n(?i){re.escape(name)}:[ \t]*([^\r\n]*)", 1),
        F.lit(""),
    )


def write_warc_files(
    records: DataFrame, output_dir: str, compress: bool = True
) -> None:
    """Write one standard WARC file per partition to a new ``output_dir``, with whole-file gzip by default."""
    # The text writer passes bytes through unchanged, and Spark's commit protocol handles task retries.
    serialized_records = records.select(F.concat("head", "payload").cast("string"))
    serialized_records.write.text(
        output_dir,
        compression="gzip" if compress else "none",
        lineSep=_BLANK_LINE.decode(),
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files. A corrupt file fails the read rather than dropping records.

    Each task loads one raw file into memory, which Spark limits to 2 GB, and decompresses it incrementally.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for content in (cell.as_py() for batch in batches for cell in batch["content"]):
            for head, payload in _split_records(content):
                buffer.append({"head": head, "payload": payload})
                buffered_bytes += len(head) + len(payload)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(
        parse_files, "head binary, payload binary"
    )


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header terminated by a blank line, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws(_LINE_END, F.lit(first_line), *lines, F.lit(_LINE_END))


def _record_id(page: Column, date: Column) -> Column:
    """Build a name-based UUID, so task retries write the same record and a revisit can reference its original."""
    hex_digest = F.md5(F.concat_ws(" ", page.page_id, page.uri, date, "digest"))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _split_records(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError(
                f"A WARC record should begin where the file has {header[:40]!r}."
            )
        while not header.endswith(_BLANK_LINE) and (line := stream.readline()):
            header += line
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                f"A WARC record doesn't have the length that it states: {header[:200]!r}."
            )
        payload_start = (
            block.index(_BLANK_LINE) + len(_BLANK_LINE)
            if _HTTP_CONTENT_TYPE_PATTERN.search(header) and _BLANK_LINE in block
            else 0
        )
        yield header + block[:payload_start], block[payload_start:]
