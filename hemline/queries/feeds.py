"""Queries that read and clean the feeds and build the three warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from hemline.queries import inputs
from hemline.queries.views import SHIPPED, with_views
from hemline.sources import csv_feeds


def read_marketplace_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the marketplace CSV export into typed columns, without filtering by status."""
    return csv_feeds.read_marketplace_csv(
        spark, inputs.marketplace_export(spark, sf_dir)
    ).drop("line_id")


MARKETPLACE_RECORDS_SQL = with_views(
    "SELECT * EXCLUDE (line_id) FROM typed_order_records"
)


def read_international_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the international CSV export into string columns, dropping records with too many fields."""
    return csv_feeds.read_international_csv(
        spark, inputs.international_export(spark, sf_dir)
    ).drop("line_id")


INTERNATIONAL_RECORDS_SQL = with_views(
    "SELECT * EXCLUDE (line_id, csv_line, field_count) FROM invoice_records WHERE field_count <= 9"
)


def clean_marketplace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return shipped order lines with dates parsed and null measures and dimensions filled."""
    return inputs.order_lines(spark, sf_dir).drop("received_at")


CLEAN_MARKETPLACE_SQL = with_views(f"""
    SELECT line_id, order_id, date, status, fulfilment, sku, asin, category, size, qty, amount, b2b,
           promotion_ids, ship_city, coalesce(amount, 0) AS total_revenue, coalesce(qty, 0) AS quantity
    FROM all_lines WHERE {SHIPPED}
""")


def clean_international(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return valid invoice lines with typed columns and a source tag, including duplicates."""
    return inputs.invoice_lines(spark, sf_dir).drop("received_at")


CLEAN_INTERNATIONAL_SQL = with_views("""
    SELECT line_id, date, month_label, customer, style, sku, size, pcs, rate, gross_amt,
           gross_amt AS total_revenue, pcs AS quantity, 'International' AS source
    FROM invoices
""")


def sales_detail(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the line-level sales table used for reporting and training."""
    return inputs.detail(spark, sf_dir).drop("line_id")


SALES_DETAIL_SQL = with_views("SELECT * EXCLUDE (line_id) FROM detail")


def daily_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate revenue, quantity and order line count by date and category."""
    return inputs.daily(spark, sf_dir)


DAILY_SALES_SQL = with_views("SELECT * FROM daily")


def dedupe_international(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate invoice lines by date, customer and SKU, keeping the first occurrence."""
    return inputs.international(spark, sf_dir)


INTERNATIONAL_SALES_SQL = with_views(
    "SELECT date, customer, sku, quantity, revenue FROM first_invoices"
)
