"""End-to-end tests for the batch jobs and their CLI. The malformed feeds are synthetic test data."""

import csv
import json
import logging
from datetime import date
from pathlib import Path

import pytest

from hemline import cli
from hemline.operators import sales
from hemline.operators.cleaning import clean_international, clean_marketplace
from hemline.plans import etl, incremental, nightly
from hemline.plans.dashboard import refresh_dashboard
from hemline.sources.archives import INTERNATIONAL_PREFIX, MARKETPLACE_PREFIX, Archive
from hemline.sources.database import create_embedded_database
from hemline.sources.tables import MissingTableError, Table
from hemline.sources.warehouse import DAILY_TABLE, DETAIL_TABLE, Warehouse
from tests.compare import assert_same_rows
from tests.samples import (
    INTERNATIONAL_HEADER,
    MARKETPLACE_HEADER,
    make_raw_invoices,
    generate_training_rows,
    make_raw_orders,
    write_file,
)

RUN_DATE = date(2024, 7, 15)
INVOICE_CSV_LINES = [
    "04-30-23,,Loom,,K-M,,1,10,10",
    "4-30-23,,Loom,,K-M,,2,10,20",
    "05-01-23,,Weft,,,,3,10,30",
    "soon,,,,,,1,1,1",
]


@pytest.fixture
def feeds(tmp_path):
    template = "O{0},{date:%m-%d-%y},Shipped,{fulfilment},K-{size},Z,{category},{size},{quantity},{amount},{b2b},,Town"
    orders = [
        template.format(i, **line) for i, line in enumerate(generate_training_rows(200))
    ]
    orders_path = write_file(
        tmp_path / "feeds" / "orders.csv",
        MARKETPLACE_HEADER,
        *orders,
        "X,04-30-23,Cancelled",
    )
    return orders_path, write_file(
        tmp_path / "feeds" / "invoices.csv", INTERNATIONAL_HEADER, *INVOICE_CSV_LINES
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run(spark, capsys):
    """Run a CLI command and return its summary, or ``None`` if it exits with an error."""

    def run_command(command: str, **options) -> dict | None:
        status = cli.main(
            [
                command,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ],
            spark,
        )
        stdout = capsys.readouterr().out
        assert (status, bool(stdout)) in ((0, True), (1, False))
        return json.loads(stdout) if stdout else None

    return run_command


def collect_warehouse_rows(warehouse):
    tables = warehouse.daily, warehouse.detail, warehouse.international
    return [sorted(table.read().collect(), key=repr) for table in tables]


def test_load_logs_filter_counts_and_is_idempotent_and_restorable(
    spark, run, feeds, warehouse, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "hemline")
    archive = Archive(spark, str(tmp_path / "archive"))
    options = {
        "marketplace": feeds[0],
        "international": feeds[1],
        "warehouse": warehouse.root,
        "run_time": RUN_DATE,
    }
    summary = run("load", **options)
    snapshot = collect_warehouse_rows(warehouse)
    assert (summary["status"], summary["total_records"]) == ("SUCCESS", 202)
    assert [
        summary[f"{name}_records"] for name in ("daily", "detail", "international")
    ] == list(map(len, snapshot))
    assert "stage shipped: 200 rows kept, 1 removed" in caplog.text
    assert not Path(archive.root).exists()

    assert run("load", **options, archive=archive.root) == summary
    assert collect_warehouse_rows(warehouse) == snapshot
    assert (
        archive.read(INTERNATIONAL_PREFIX, RUN_DATE)
        .filter("source = 'International'")
        .count()
        == 3
    )

    restored_warehouse = Warehouse(spark, str(tmp_path / "restored"))
    for feed in ("marketplace", "international"):
        assert run(
            "restore",
            feed=feed,
            archive=archive.root,
            warehouse=restored_warehouse.root,
        )
    assert collect_warehouse_rows(restored_warehouse) == snapshot


def test_etl_writes_nothing_when_feed_is_missing(spark, feeds, tmp_path):
    with pytest.raises(FileNotFoundError):
        etl.run_etl(
            spark,
            feeds[0],
            str(tmp_path / "absent.csv"),
            str(tmp_path / "w"),
            str(tmp_path / "a"),
            RUN_DATE,
        )
    assert [path.name for path in tmp_path.iterdir()] == ["feeds"]


def test_invalid_feeds_leave_tables_unchanged(
    spark, feeds, warehouse, tmp_path, caplog
):
    etl.run_etl(spark, *feeds, warehouse.root, None, RUN_DATE)
    snapshot = collect_warehouse_rows(warehouse)
    archive = Archive(spark, None)
    malformed_path = write_file(
        tmp_path / "damaged.csv", MARKETPLACE_HEADER, "X,04-30-23,Cancelled,,,,,,two"
    )
    with pytest.raises(Exception, match="non-numeric Qty"):
        etl.load_marketplace(malformed_path, warehouse, archive, RUN_DATE)
    invalid_path = write_file(
        tmp_path / "invalid.csv", INTERNATIONAL_HEADER, INVOICE_CSV_LINES[-1]
    )
    assert etl.load_international(invalid_path, warehouse, archive, RUN_DATE) == 0
    assert "no valid row" in caplog.text
    assert collect_warehouse_rows(warehouse) == snapshot


def test_restore_from_corrupt_archive_leaves_tables_unchanged(
    spark, run, feeds, warehouse, tmp_path
):
    archive = Archive(spark, str(tmp_path / "archive"))
    etl.run_etl(spark, *feeds, warehouse.root, archive.root, RUN_DATE)
    snapshot = collect_warehouse_rows(warehouse)
    write_file(
        Path(archive.path(MARKETPLACE_PREFIX, RUN_DATE), "part-9.csv"),
        "line_id",
        "not a number",
    )
    assert (
        run(
            "restore",
            feed="marketplace",
            archive=archive.root,
            warehouse=warehouse.root,
        )
        is None
    )
    assert collect_warehouse_rows(warehouse) == snapshot


def test_load_fails_when_archive_write_fails(run, feeds, warehouse):
    assert (
        run(
            "load",
            marketplace=feeds[0],
            international=feeds[1],
            warehouse=warehouse.root,
            archive=feeds[0],
        )
        is None
    )


def test_rows_violating_declared_types_are_rejected_without_truncation(spark, tmp_path):
    orders_df = make_raw_orders(
        spark,
        {"qty": None, "size": "🧵" * 50},
        {"qty": 1.5, "size": "x" * 51},
        {"qty": 2.0**31 - 1},
    )
    invoices_df = make_raw_invoices(spark, {"pcs": "2147483648"})
    violations_df = etl.load_declared(
        clean_marketplace(orders_df), clean_international(invoices_df), str(tmp_path)
    )
    expected = [
        ("detail", 2, "size", "too_long"),
        ("detail", 2, "quantity", "not_integer"),
    ]
    assert_same_rows(
        violations_df.collect(),
        [*expected, ("international", 1, "quantity", "not_integer")],
    )
    loaded_df, rejected_df = (
        Table(spark, str(tmp_path / name)).read()
        for name in ("detail", "detail_rejects")
    )
    assert dict(loaded_df.dtypes)["quantity"] == "int"
    assert_same_rows(loaded_df.select("quantity").collect(), [(None,), (2**31 - 1,)])
    assert_same_rows(
        rejected_df.select("quantity", "size").collect(), [(1.5, "x" * 51)]
    )


def test_dashboard_requires_all_tables_but_allows_empty_table(
    spark, warehouse, tmp_path
):
    etl.store_marketplace(clean_marketplace(make_raw_orders(spark, {})), warehouse)
    with pytest.raises(MissingTableError, match="international_sales"):
        refresh_dashboard(spark, warehouse.root, str(tmp_path / "reports"))
    assert not (tmp_path / "reports").exists()
    warehouse.create_tables()
    reports = refresh_dashboard(spark, warehouse.root, str(tmp_path / "reports"))
    assert [table.read().count() for table in reports.values()] == [
        1,
        1,
        1,
        1,
        0,
        0,
        1,
        1,
    ]


def test_query_runs_ad_hoc_sql_on_warehouse_tables(spark, run, warehouse, tmp_path):
    etl.store_marketplace(
        clean_marketplace(make_raw_orders(spark, {}, {"size": "L"}, {"size": "L"})),
        warehouse,
    )
    sql = "SELECT size, count(*) AS lines FROM marketplace_sales_detail GROUP BY size"
    assert run("query", sql=sql, warehouse=warehouse.root, output=tmp_path)["rows"] == 2
    assert_same_rows(
        Table(spark, str(tmp_path / "result")).read().collect(), [("M", 1), ("L", 2)]
    )


def test_report_runs_predefined_query_by_name(run, odd_landing, tmp_path):
    assert (
        run("report", name="top_categories", landing=odd_landing, output=tmp_path)[
            "rows"
        ]
        == 10
    )


def test_quarantines_rejected_records_from_source_files(spark, run, tmp_path):
    reasons_by_line = {
        "5,1,5,K,Loom,4-30-23": "duplicate",
        "x,1,1,K,Loom,4-30-23": "bad_number",
        "1,1,1": "bad_date",
    }
    header = "GROSS AMT,RATE,PCS,SKU,CUSTOMER,DATE"
    write_file(tmp_path / "feed" / "1.csv", header, "1,1,1,K,Loom,04-30-23")
    write_file(tmp_path / "feed" / "2.csv", header, *reasons_by_line)
    assert (
        run("quarantine", international=tmp_path / "feed", output=tmp_path)["rows"] == 3
    )
    quarantine_df = Table(spark, str(tmp_path / "international_quarantine")).read()
    assert dict(quarantine_df.select("csv_line", "reason").collect()) == reasons_by_line


def test_all_records_including_repeated_headers_are_loaded_or_quarantined(
    spark, run, warehouse, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 70})
    records = [
        *INVOICE_CSV_LINES,
        INTERNATIONAL_HEADER,
        "06-01-23,,Warp,,,,1,1,1",
        INTERNATIONAL_HEADER,
    ]
    write_file(tmp_path / "feed" / "1.csv", INTERNATIONAL_HEADER, *records[:5])
    write_file(tmp_path / "feed" / "2.csv", "", INTERNATIONAL_HEADER, *records[5:])
    loaded_count = etl.load_international(
        str(tmp_path / "feed"), warehouse, Archive(spark, None), RUN_DATE
    )
    assert loaded_count + run(
        "quarantine", international=tmp_path / "feed", output=tmp_path
    )["rows"] == len(records)
    lines = [
        row.csv_line
        for row in Table(spark, str(tmp_path / "international_quarantine"))
        .read()
        .collect()
    ]
    assert lines.count(INTERNATIONAL_HEADER) == 2


def test_nightly_pipeline_stops_and_resumes_at_failed_stage(
    spark, run, feeds, tmp_path, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("the storage is away")

    root = tmp_path / "night"
    options = {
        "marketplace": feeds[0],
        "international": feeds[1],
        "output": root,
        "run_time": RUN_DATE,
        "trees": 3,
    }
    with monkeypatch.context() as patch:
        patch.setattr(nightly, "run_training", raise_storage_error)
        assert run("nightly", **options) is None
    assert not (root / "reports").exists()

    monkeypatch.setattr(nightly, "run_etl", raise_storage_error)
    summary = run("nightly", **options)
    expected_revenue = sum(line["amount"] for line in generate_training_rows(200))
    assert (summary["total_records"], summary["categories_analyzed"]) == (202, 4)
    assert summary["total_revenue"] == pytest.approx(expected_revenue)

    metrics = json.loads(
        (
            root / "models" / "revenue_boosted_model_20240715_000000" / "metrics.json"
        ).read_text()
    )
    assert summary["model_test_r2"] == metrics["test_r2"] > 0.8
    part_files = sorted(
        (root / "models" / "category_stats_20240715").glob("part-*.csv")
    )
    categories = [
        row["category"]
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert categories == ["Saree", "Set", "kurta", "Top"]


def test_corrections_move_lines_between_partitions_and_keep_daily_table_in_sync(
    spark, run, warehouse, tmp_path
):
    other_lines = {"order_id": "B", "order_date": "05-02-23"}, {
        "order_id": None,
        "order_date": "1-1-23",
    }
    initial_df = make_raw_orders(spark, {}, {}, *other_lines)
    etl.store_marketplace(clean_marketplace(initial_df), warehouse)
    january_files = sorted(Path(warehouse.detail.path, "year_month=202301").iterdir())
    latest = {"line_id": 8, "order_date": "06-09-23", "amount": 70.0}
    stale = {"line_id": 7, "amount": 1.0}
    updates_df = make_raw_orders(
        spark,
        latest,
        latest,
        stale,
        {"order_id": "B", "status": "Cancelled"},
        {"order_id": None},
    )
    updates_df.write.parquet(str(tmp_path / "updates"))
    for expected_months in ([202304, 202305, 202306], [202306]):
        summary = run(
            "correct",
            updates=tmp_path / "updates",
            warehouse=warehouse.root,
            run_time=RUN_DATE,
        )
        assert summary["months"] == expected_months
        detail_df = warehouse.detail.read()
        expected = [("A", date(2023, 6, 9), 70.0), (None, date(2023, 1, 1), 100.0)]
        assert_same_rows(
            detail_df.select("order_id", "date", "amount").collect(), expected
        )
        assert_same_rows(
            warehouse.daily.read().collect(), sales.daily_sales(detail_df).collect()
        )
    assert (
        sorted(Path(warehouse.detail.path, "year_month=202301").iterdir())
        == january_files
    )
    assert (
        Table(spark, f"{warehouse.root}/updates_without_key/20240715_000000")
        .read()
        .count()
        == 1
    )


def test_incremental_merges_after_full_load_are_idempotent(
    spark, run, warehouse, tmp_path
):
    etl.store_marketplace(clean_marketplace(make_raw_orders(spark, {})), warehouse)
    etl.store_international(
        clean_international(make_raw_invoices(spark, {"gross_amt": "7"})), warehouse
    )
    late_path = write_file(
        tmp_path / "late.csv", MARKETPLACE_HEADER, "L,04-30-23,Shipped,,,,kurta,,2,50"
    )
    invoices_path = write_file(
        tmp_path / "invoices.csv", INTERNATIONAL_HEADER, *INVOICE_CSV_LINES
    )
    for applied in (True, False):
        assert (
            run(
                "merge-daily",
                marketplace=late_path,
                load_no=2,
                warehouse=warehouse.root,
            )["applied"]
            is applied
        )
        assert run(
            "merge-international",
            international=invoices_path,
            load_no=2,
            warehouse=warehouse.root,
        )
    assert_same_rows(
        warehouse.daily.read().collect(), [(date(2023, 4, 30), "kurta", 150.0, 3.0, 2)]
    )
    revenue_df = warehouse.international.read().select("customer", "revenue")
    assert_same_rows(revenue_df.collect(), [("Loom", 7.0), ("Weft", 30.0)])


def test_backfill_clears_month_missing_from_feed(spark, warehouse):
    etl.store_marketplace(
        clean_marketplace(make_raw_orders(spark, {}, {"order_date": "05-02-23"})),
        warehouse,
    )
    incremental.backfill_month(
        make_raw_orders(spark, {}, {}),
        warehouse.detail,
        date(2023, 5, 1),
        warehouse.daily,
    )
    for table in (warehouse.detail, warehouse.daily):
        assert [row.date for row in table.read().collect()] == [date(2023, 4, 30)]


def test_publish_requires_jdbc_url(spark, run, configure, warehouse, tmp_path):
    warehouse.create_tables()
    etl.store_marketplace(clean_marketplace(make_raw_orders(spark, {})), warehouse)
    assert run("publish", warehouse=warehouse.root) is None
    database = create_embedded_database(spark, str(tmp_path / "database"))
    configure({"spark.hemline.jdbc.url": database.url})
    assert run("publish", warehouse=warehouse.root)
    assert (
        database.read_table(spark, DAILY_TABLE).collect()
        == warehouse.daily.read().collect()
    )
    assert (
        database.read_table(spark, DETAIL_TABLE).columns
        == warehouse.detail.read().columns[:10]
    )


def test_reports_and_training_run_on_database_with_declared_types(
    spark, run, configure, feeds, warehouse, tmp_path
):
    etl.run_etl(spark, *feeds, warehouse.root, None, RUN_DATE)
    warehouse.detail.append(
        sales.sales_detail(clean_marketplace(make_raw_orders(spark, {"qty": 1.5})))
    )
    database = create_embedded_database(spark, str(tmp_path / "database"))
    configure({"spark.hemline.jdbc.url": database.url})
    etl.publish_warehouse(warehouse, database, declared_types=True)
    published_df = database.read_table(spark, DETAIL_TABLE)
    assert (dict(published_df.dtypes)["quantity"], published_df.count()) == ("int", 200)
    assert "varchar(50)" in published_df.schema["size"].metadata.values()
    assert [
        row.quantity
        for row in database.read_table(spark, f"{DETAIL_TABLE}_rejects").collect()
    ] == [1.5]

    assert (
        run("train", warehouse="jdbc:", models=tmp_path / "models", trees=3)[
            "model_test_r2"
        ]
        > 0.8
    )
    reports = run("dashboard", warehouse="jdbc:", output=tmp_path / "reports")
    assert Table(spark, reports["sales_kpis"]).read().first().total_orders == 200
