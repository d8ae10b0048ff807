"""Tests for streaming jobs, including recovery from a failure between a batch write and its checkpoint commit."""

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hemline import cli
from hemline.ml.linear import LinearModel
from hemline.operators.corrections import ORDER_LINE_KEY
from hemline.operators.sales import daily_sales
from hemline.sources.model_store import ModelStore
from hemline.sources.tables import BucketedTable, MonthlyTable, Table
from hemline.sources.warehouse import INTERNATIONAL_SCHEMA
from hemline.streaming import jobs
from hemline.streaming.replay import replay_deliveries
from hemline.streaming.sinks import StreamSettings
from tests.compare import assert_same_rows
from tests.samples import (
    MARKETPLACE_HEADER,
    make_detail_df,
    make_raw_invoices,
    make_raw_orders,
    write_file,
)

DAY = date(2023, 4, 30)


@pytest.fixture
def settings(tmp_path):
    return StreamSettings(str(tmp_path / "progress"))


@pytest.fixture
def deliver(tmp_path, settings):
    """Write a DataFrame to the inbox and run a streaming job until all available input is processed."""

    def write_and_process(job, table, df):
        replay_deliveries(
            [df],
            str(tmp_path / "inbox"),
            lambda stream_df: job(stream_df, table, settings),
        )

    return write_and_process


class FailAfterWriteTable(MonthlyTable):
    def replace_files(self, *args):
        super().replace_files(*args)
        raise OSError("power cut")


def test_csv_file_is_ingested_exactly_once_on_batch_retry(spark, tmp_path, settings):
    inbox = tmp_path / "inbox"
    detail_table = MonthlyTable(spark, str(tmp_path / "detail"))
    write_file(inbox / "1.csv", MARKETPLACE_HEADER, *["A,04-30-23,Shipped"] * 2)
    with pytest.raises(StreamingQueryException, match="power cut"):
        jobs.ingest_csv(
            str(inbox), FailAfterWriteTable(spark, detail_table.path), settings
        ).awaitTermination()
    write_file(inbox / "2.csv", MARKETPLACE_HEADER, "B,04-30-23,Shipped")
    jobs.ingest_csv(str(inbox), detail_table, settings).awaitTermination()
    assert sorted(row.order_id for row in detail_table.read().collect()) == [
        "A",
        "A",
        "B",
    ]

    # The malformed record is synthetic test data.
    write_file(
        inbox / "3.csv",
        MARKETPLACE_HEADER,
        "C,04-30-23,Shipped",
        "D,04-30-23,Cancelled,,,,,,many",
    )
    with pytest.raises(StreamingQueryException, match="non-numeric Qty"):
        jobs.ingest_csv(str(inbox), detail_table, settings).awaitTermination()
    assert detail_table.read().count() == 3


def test_daily_sales_is_idempotent_on_batch_retry_and_accepts_late_data(
    spark, tmp_path, deliver
):
    table = MonthlyTable(spark, str(tmp_path / "daily"))
    with pytest.raises(StreamingQueryException, match="power cut"):
        deliver(
            jobs.daily_sales,
            FailAfterWriteTable(spark, table.path),
            make_raw_orders(spark, {}, {"order_date": "1-1-60"}),
        )
    deliver(jobs.daily_sales, table, make_raw_orders(spark, {"amount": 0.5}))
    expected = [
        (DAY, "kurta", 100.5, 2.0, 2),
        (date(2060, 1, 1), "kurta", 100.0, 1.0, 1),
    ]
    assert_same_rows(table.read().collect(), expected)


def test_scoring_deduplicates_against_batch_written_before_failure(
    spark, tmp_path, deliver
):
    store = ModelStore(spark, str(tmp_path / "models"))
    table = MonthlyTable(spark, str(tmp_path / "scored"))
    store.save_linear(LinearModel(5.0, {"quantity": 10.0}), {}, datetime(2024, 7, 15))
    job = partial(jobs.revenue_scoring, store=store)
    with pytest.raises(StreamingQueryException, match="power cut"):
        deliver(job, FailAfterWriteTable(spark, table.path), make_raw_orders(spark, {}))
    deliver(job, table, make_raw_orders(spark, {}, {"qty": 2.0}))
    assert_same_rows(
        table.read().select("line_id", "prediction").collect(), [(1, 15.0), (2, 25.0)]
    )


def test_new_stream_rejects_existing_table_without_checkpoint(spark, tmp_path, deliver):
    table = MonthlyTable(spark, str(tmp_path / "daily"))
    table.replace(daily_sales(make_detail_df(spark, {})))
    with pytest.raises(ValueError, match="doesn't know"):
        deliver(jobs.daily_sales, table, make_raw_orders(spark, {}))


def test_deduplication_keeps_lowest_line_id_regardless_of_arrival_order(
    spark, tmp_path, deliver
):
    table = MonthlyTable(spark, str(tmp_path / "international"))
    for line_id, expected_revenue in ((5, 5.0), (2, 2.0), (9, 2.0)):
        line = {"line_id": line_id, "customer": None, "gross_amt": str(line_id)}
        deliver(jobs.international_sales, table, make_raw_invoices(spark, line))
        assert_same_rows(
            table.read().collect(),
            [(DAY, None, "K-M", 1.0, expected_revenue, int(expected_revenue))],
        )
    assert not (tmp_path / "progress" / "state").exists()


def test_invoice_merge_is_idempotent_on_batch_retry(spark, tmp_path, deliver):
    table = MonthlyTable(spark, str(tmp_path / "international"))
    with pytest.raises(StreamingQueryException, match="power cut"):
        deliver(
            jobs.international_sales,
            FailAfterWriteTable(spark, table.path),
            make_raw_invoices(spark, {}, {}),
        )
    deliver(
        jobs.international_sales,
        table,
        make_raw_invoices(spark, {"line_id": 7, "customer": "Weft"}),
    )
    assert_same_rows(
        table.read().select("customer", "line_id").collect(), [("Loom", 1), ("Weft", 7)]
    )


def test_invoice_merge_rejects_table_without_line_ids(spark, tmp_path, deliver):
    table = MonthlyTable(spark, str(tmp_path / "international"))
    table.create(INTERNATIONAL_SCHEMA)
    with pytest.raises(ValueError, match="which lines"):
        deliver(jobs.international_sales, table, make_raw_invoices(spark, {}))


def test_stale_or_duplicate_updates_do_not_overwrite_latest_state(
    spark, tmp_path, deliver
):
    table = BucketedTable(spark, str(tmp_path / "lines"), ORDER_LINE_KEY)
    latest = {"line_id": 9, "status": None, "amount": None}
    deliver(jobs.order_line_state, table, make_raw_orders(spark, latest))
    deliver(
        jobs.order_line_state,
        table,
        make_raw_orders(spark, latest, {"line_id": 3}, {"line_id": 4, "sku": None}),
    )
    assert_same_rows(
        table.read().collect(), [("A", "K-M", 9, None, 1.0, None, False, 2)]
    )


def test_refund_lowers_published_sku_rank(spark, tmp_path):
    path_args = [
        f"--{name}={tmp_path / name}" for name in ("inbox", "output", "checkpoint")
    ]
    sales = [{"sku": "a"}, {"sku": "b", "amount": 80.0}]
    refund = [{"sku": "a", "amount": -50.0}]
    for lines, expected_ranking in ((sales, "ab"), (refund, "ba")):
        make_raw_orders(spark, *lines).write.parquet(
            str(tmp_path / "inbox"), mode="append"
        )
        assert cli.main(["stream-top-skus", *path_args], spark) == 0
        published_df = (
            Table(spark, str(tmp_path / "output" / "top_skus"))
            .read()
            .orderBy("position")
        )
        assert "".join(row.sku for row in published_df.collect()) == expected_ranking


def test_single_row_upsert_rewrites_only_one_file(spark, tmp_path, deliver):
    table = BucketedTable(spark, str(tmp_path / "lines"), ORDER_LINE_KEY, buckets=4)
    deliver(
        jobs.order_line_state,
        table,
        make_raw_orders(spark, *({"sku": f"s{i}"} for i in range(40))),
    )
    files_before = set(Path(table.path).glob("key_bucket=*/*.parquet"))
    deliver(
        jobs.order_line_state,
        table,
        make_raw_orders(spark, {"sku": "s3", "line_id": 99}),
    )
    assert (
        len(files_before) >= 4
        and len(files_before - set(Path(table.path).glob("key_bucket=*/*.parquet")))
        == 1
    )
    assert table.read().count() == 40


def test_unranked_sku_enters_top_n_when_top_skus_lose_revenue(spark, tmp_path, deliver):
    report = Table(spark, str(tmp_path / "report"))
    job = partial(jobs.top_skus, limit=2, buckets=3)
    deliver(
        job,
        report,
        make_raw_orders(
            spark, *({"sku": f"s{i}", "amount": float(i)} for i in range(20))
        ),
    )
    deliver(
        job,
        report,
        make_raw_orders(
            spark, *({"sku": f"s{i}", "amount": -50.0} for i in range(10, 20))
        ),
    )
    deliver(job, report, make_raw_orders(spark, {"sku": "s0", "amount": 8.5}))
    assert [row.sku for row in report.read().orderBy("position").collect()] == [
        "s9",
        "s0",
    ]


def test_backlog_is_split_into_micro_batches(spark, tmp_path):
    for i in range(3):
        write_file(
            tmp_path / "inbox" / f"{i}.csv",
            MARKETPLACE_HEADER,
            f"O{i},04-30-23,Shipped",
        )
    table = MonthlyTable(spark, str(tmp_path / "detail"))
    query = jobs.ingest_csv(
        str(tmp_path / "inbox"),
        table,
        StreamSettings(str(tmp_path / "progress"), batch_bytes=1),
    )
    query.awaitTermination()
    assert (query.lastProgress.batchId, table.read().count()) == (2, 3)
