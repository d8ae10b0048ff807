"""All pages and corrupt files in these tests are synthetic."""

import gzip
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from hemline.llm.archive import ContentArchive
from hemline.llm.warc import (
    header_field,
    build_warc_records,
    read_warc_files,
    write_warc_files,
)
from tests.compare import assert_same_rows
from tests.llm.samples import table, add_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
RECORDS_SCHEMA = "head binary, payload binary"
NOON = datetime(2024, 7, 15, 12, tzinfo=UTC)
LONG_HTML = "<p>é</p>" * 200

THIRD_PARTY_WARC_RECORDS = [
    b"WARC/1.0\r\nwarc-type:warcinfo\r\ncontent-length:  256\r\nX-Odd: \xff\r\n\r\n"
    + bytes(range(256)),
    b"WARC/1.0\r\nContent-Type: application/http\r\nContent-Length: 22\r\n\r\nHTTP/1.0 200\r\n\r\n\r\n\r\n\x00\xfe",
    b"WARC/1.0\r\nContent-Length: 0\r\n\r\n",
]


@pytest.fixture
def archive(spark, tmp_path):
    return ContentArchive(spark, str(tmp_path / "archive"))


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_third_party_warc_records_round_trip_byte_for_byte(
    spark, archive, tmp_path, pack
):
    originals = [record + b"\r\n\r\n" for record in THIRD_PARTY_WARC_RECORDS * 2]
    (tmp_path / "crawl.warc").write_bytes(b"".join(map(pack, originals)))
    archive.store(read_warc_files(spark, str(tmp_path / "crawl.warc")))
    assert sorted(row.payload for row in archive.payloads().collect()) == [
        b"",
        bytes(range(256)),
        b"\r\n\r\n\x00\xfe",
    ]
    write_warc_files(
        archive.records().coalesce(1).sortWithinPartitions("head"),
        str(tmp_path / "out"),
    )
    (exported_file,) = (tmp_path / "out").glob("part-*")
    assert gzip.decompress(exported_file.read_bytes()) == b"".join(sorted(originals))


def test_pages_round_trip_through_warc_and_archive_with_deduplicated_payloads(
    spark, archive, tmp_path
):
    pages = [
        (1, "http://a.test/", LONG_HTML),
        (3, "http://b.test/\r\nWARC-Type: x", LONG_HTML),
        (None, None, LONG_HTML),
    ]
    pages += [
        (4, "u", "small"),
        (5, "u", "small"),
        (5, "u", "small"),
        (6, "u", None),
        (7, "u", "🧵" * 2_000_000),
    ]
    records_df = build_warc_records(
        add_conflicting_columns(
            table(spark, PAGES_SCHEMA, pages), "payload", "digest", "head"
        ),
        NOON,
    )
    write_warc_files(records_df, str(tmp_path / "files"))
    archive.store(read_warc_files(spark, str(tmp_path / "files")))
    assert_same_rows(archive.records().collect(), records_df.collect())
    assert archive.payloads().count() == 4

    fields = [
        header_field(F.col("head"), name)
        for name in ("page-id", "WARC-Type", "Refers-To-Page-ID")
    ]
    expected = [
        (
            page_id and str(page_id),
            *(("revisit", "3") if page_id in (1, None) else ("response", None)),
            html or "",
        )
        for page_id, _, html in pages
    ]
    assert_same_rows(
        archive.captures().select(*fields, F.col("payload").cast("string")).collect(),
        expected,
    )


def test_subsequent_crawl_stores_only_new_payloads(spark, archive):
    first_crawl = [(b"1", b"old"), (b"2", None)]
    second_crawl = [(b"3", b"old"), (b"4", b"old"), (b"5", b"new"), (None, b"")]
    for crawl in (first_crawl, second_crawl):
        archive.store(table(spark, RECORDS_SCHEMA, crawl))
    assert sorted(row.payload for row in archive.payloads().collect()) == [
        b"",
        b"new",
        b"old",
    ]
    assert_same_rows(
        archive.records().collect(),
        [(head, payload or b"") for head, payload in first_crawl + second_crawl],
    )


def test_skewed_payload_is_stored_once_and_read_across_partitions(
    spark, as_if_large, archive
):
    records_df = spark.range(0, 6000, numPartitions=8).selectExpr(
        "binary(string(id)) AS head", "binary('same') AS payload"
    )
    archive.store(records_df)
    assert archive.payloads().count() == 1
    assert (
        max(
            row_count
            for _, row_count in archive.records()
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        <= 3000
    )


@pytest.mark.parametrize("damage", ["binary('forged')", "NULL"])
def test_read_fails_on_corrupt_or_missing_payload(spark, archive, tmp_path, damage):
    archive.store(table(spark, RECORDS_SCHEMA, [(b"head", b"payload")]))
    corrupt_archive = ContentArchive(spark, str(tmp_path / "damaged"))
    archive.heads().write.parquet(f"{corrupt_archive.folder}/heads")
    corrupt_payloads_df = archive.payloads().selectExpr(
        "address", f"binary({damage}) AS payload"
    )
    corrupt_payloads_df.dropna().write.parquet(f"{corrupt_archive.folder}/payloads")
    with pytest.raises(Exception, match="no intact payload"):
        corrupt_archive.records().collect()


def test_read_fails_on_truncated_file(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(THIRD_PARTY_WARC_RECORDS[0][:-9])
    with pytest.raises(Exception, match="length that it states"):
        read_warc_files(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, archive):
    archive.store(build_warc_records(table(spark, PAGES_SCHEMA, []), NOON))
    assert archive.captures().collect() == []
