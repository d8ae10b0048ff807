"""Tests for the CSV readers. All malformed records are synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from hemline.operators.cleaning import clean_marketplace
from hemline.sources.csv_feeds import (
    HeaderError,
    read_international_csv,
    read_marketplace_csv,
)
from tests.samples import INTERNATIONAL_HEADER, MARKETPLACE_HEADER, write_file

ORDER_CSV_LINE = "A,04-30-23,Shipped,Merchant,K-M,Z1,kurta,M,2,150.5,TRUE,,Town"


def invoice(customer) -> str:
    return f"04-30-23,Apr-23,{customer},K,K-M,M,1,10,10"


def test_columns_are_resolved_by_name_and_unknown_columns_pass_through(spark, tmp_path):
    header = "\ufeffindex,B2B,Amount,Qty,Size,Category,SKU,Fulfilment,Status,Date,Order ID,ship-city,Sales Channel "
    write_file(
        tmp_path / "sale report [1].csv",
        header,
        "0,false,9.5,1,M,Top,T,Merchant,Shipped,4-5-23,A,Town,web",
    )
    row = read_marketplace_csv(spark, str(tmp_path)).first()
    assert (row.order_id, row.order_date, row.qty, row.amount, row.b2b) == (
        "A",
        "4-5-23",
        1.0,
        9.5,
        False,
    )
    assert (row.ship_city, row.sales_channel, row["index"]) == ("Town", "web", "0")


@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        (
            "B,04-30-23,Cancelled,Merchant,K-M,Z1,kurta,M,1,5,TRUE,,Town,",
            "surplus fields",
        ),
        ("B,04-30-23,Cancelled,Merchant,K-M,Z1,kurta,M,1,5,TRUE,,,", "surplus fields"),
        (
            "B,04-30-23,Cancelled,Merchant,K-M,Z1,kurta,M,1d,5,TRUE,,Town",
            "non-numeric Qty",
        ),
        (
            'B,no date,,Merchant,K-M,Z1,kurta,M,1,"1,000",TRUE,,Town',
            "non-numeric Amount",
        ),
    ],
)
def test_malformed_order_line_fails_read_even_if_filtered_out(
    spark, tmp_path, record, complaint
):
    feed_df = read_marketplace_csv(
        spark,
        write_file(tmp_path / "a.csv", MARKETPLACE_HEADER, ORDER_CSV_LINE, record),
    )
    with pytest.raises(Exception, match=complaint):
        clean_marketplace(feed_df).filter(F.col("date").isNotNull()).count()


@pytest.mark.parametrize("read", [read_marketplace_csv, read_international_csv])
def test_rejects_missing_files_and_invalid_headers(spark, tmp_path, read):
    for path in (tmp_path, tmp_path / "absent.csv", tmp_path / "*.csv"):
        with pytest.raises(FileNotFoundError):
            read(spark, str(path))
    with pytest.raises(HeaderError, match="lacks the columns"):
        read(spark, write_file(tmp_path / "other.csv", "a,b", "1,2"))
    with pytest.raises(HeaderError, match="no header"):
        read(spark, write_file(tmp_path / "blank.csv", " "))


def test_rejects_mismatched_headers_across_files(spark, tmp_path):
    write_file(tmp_path / "1.csv", INTERNATIONAL_HEADER, invoice("Loom"))
    write_file(
        tmp_path / "2.csv",
        INTERNATIONAL_HEADER.replace("PCS,RATE", "RATE,PCS"),
        invoice("Loom"),
    )
    with pytest.raises(Exception, match="2.csv"):
        read_international_csv(spark, str(tmp_path)).collect()


def test_invoice_records_with_extra_fields_are_skipped_and_short_records_are_padded(
    spark, tmp_path
):
    accepted_lines = [
        invoice("Loom"),
        '04-30-23,,"a,b,c,d,e,f,g,h,i"',
        ",,,,,,,,",
        INTERNATIONAL_HEADER,
        invoice('"NA"'),
    ]
    skipped_lines = [
        invoice("Long") + ",",
        invoice("Long") + ",x",
        ",,,,,,,,,",
        "",
        " \t",
        "\u00a0\u3000",
    ]
    feed_df = read_international_csv(
        spark,
        write_file(
            tmp_path / "a.csv", INTERNATIONAL_HEADER, *skipped_lines, *accepted_lines
        ),
    )
    rows = [
        (row.customer, row.gross_amt) for row in feed_df.orderBy("line_id").collect()
    ]
    assert rows == [
        ("Loom", "10"),
        ("a,b,c,d,e,f,g,h,i", None),
        (None, None),
        ("CUSTOMER", "GROSS AMT"),
        (None, "10"),
    ]
    assert (
        feed_df.count() == len(feed_df.select("sku").collect()) == len(accepted_lines)
    )


def test_line_ids_follow_file_and_split_order(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 900, "spark.sql.files.openCostInBytes": 1}
    )
    write_file(tmp_path / "part 2.csv", INTERNATIONAL_HEADER, *map(invoice, range(5)))
    write_file(
        tmp_path / "part 10.csv", INTERNATIONAL_HEADER, *map(invoice, range(5, 150))
    )
    csv_text = "\n".join([INTERNATIONAL_HEADER, *map(invoice, range(150, 400))])
    (tmp_path / "part 11.csv.gz").write_bytes(gzip.compress(csv_text.encode()))
    feed_df = read_international_csv(spark, str(tmp_path))
    assert feed_df.rdd.getNumPartitions() > 3
    assert [int(row.customer) for row in feed_df.orderBy("line_id").collect()] == list(
        range(400)
    )


def test_line_ids_preserve_order_with_more_splits_than_records(
    spark, tmp_path, configure
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 16, "spark.sql.files.openCostInBytes": 1}
    )
    for file_index in range(3):
        write_file(
            tmp_path / f"{file_index}.csv",
            INTERNATIONAL_HEADER,
            *map(invoice, range(4 * file_index, 4 * file_index + 4)),
        )
    feed_df = read_international_csv(spark, str(tmp_path))
    assert [int(row.customer) for row in feed_df.orderBy("line_id").collect()] == list(
        range(12)
    )


def test_random_fields_round_trip(spark, tmp_path):
    rng = random.Random(3)
    records = [
        [
            "".join(rng.choices(" \",\\#'\t\x00é🧵x", k=rng.randrange(5)))
            for _ in range(rng.randrange(2, 12))
        ]
        for _ in range(3000)
    ]
    buffer = io.StringIO()
    for record in records:
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(record)
    feed_df = read_international_csv(
        spark, write_file(tmp_path / "a.csv", INTERNATIONAL_HEADER, buffer.getvalue())
    )
    padded = [
        record + [""] * (9 - len(record)) for record in records if len(record) <= 9
    ]
    expected = [[field or None for field in record] for record in padded]
    assert [list(row[1:]) for row in feed_df.orderBy("line_id").collect()] == expected
