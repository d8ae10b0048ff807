"""Queries that replay the landing tables through the streaming jobs, with a restart midway."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hemline.operators.corrections import ORDER_LINE_KEY
from hemline.plans.training import train_linear
from hemline.queries import inputs
from hemline.queries.views import SHIPPED, with_views
from hemline.runtime import create_scratch_folder, new_work_folder
from hemline.sources.csv_feeds import MARKETPLACE_LAYOUT
from hemline.sources.landing import split_into_deliveries, read_landing
from hemline.sources.model_store import ModelStore
from hemline.sources.tables import BucketedTable, MonthlyTable, Table
from hemline.streaming import jobs
from hemline.streaming.replay import replay_deliveries, replay_export
from hemline.streaming.sinks import StreamSettings

# Wide string columns kept only for archiving; no streaming job reads them.
_ARCHIVE_ONLY_COLUMNS = ("asin", "promotion_ids", "ship_city", "month_label", "style")


def _replay_landing_table(
    sf_dir: str,
    source: str,
    job: Callable[[DataFrame, Table, StreamSettings], StreamingQuery],
    table: Table,
) -> DataFrame:
    """Replay a landing table through ``job`` in two delivery batches and return the sink table's contents."""
    scratch_folder = create_scratch_folder(table.spark, "stream")
    feed_df = read_landing(table.spark, sf_dir, source).drop(*_ARCHIVE_ONLY_COLUMNS)
    settings = StreamSettings(f"{scratch_folder.path}/progress")
    batches = split_into_deliveries(feed_df, inputs.DELIVERY_CUTOFFS[:1])
    replay_deliveries(
        batches,
        f"{scratch_folder.path}/inbox",
        lambda stream_df: job(stream_df, table, settings),
    )
    scratch_folder.remove()
    return table.read()


def stream_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally ingest marketplace CSV files from an input folder into the detail table."""
    table = inputs.create_empty_warehouse(spark).detail
    settings = StreamSettings(create_scratch_folder(spark, "stream").path)
    csv_lines_df = read_landing(spark, sf_dir, "marketplace_csv")
    replay_export(
        csv_lines_df,
        MARKETPLACE_LAYOUT,
        lambda source: jobs.ingest_csv(source, table, settings),
    )
    return table.read().drop("line_id")


EXPORTED_DETAIL_SQL = with_views("SELECT * EXCLUDE (line_id) FROM exported_detail")


def stream_daily_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the daily table from a stream of order lines."""
    return _replay_landing_table(
        sf_dir,
        "marketplace_feed",
        jobs.daily_sales,
        inputs.create_empty_warehouse(spark).daily,
    )


def stream_international_dedupe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate a stream of invoice lines into the international table."""
    table = inputs.create_empty_warehouse(spark).international
    return _replay_landing_table(
        sf_dir, "international_feed", jobs.international_sales, table
    ).drop("line_id")


def stream_top_skus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the top 50 SKUs by revenue from a stream of order lines."""
    return _replay_landing_table(
        sf_dir,
        "marketplace_feed",
        jobs.top_skus,
        Table(spark, new_work_folder(spark, "top-skus")),
    )


def stream_order_line_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track the latest state of each order line, handling duplicate and out-of-order updates."""
    table = BucketedTable(spark, new_work_folder(spark, "order-lines"), ORDER_LINE_KEY)
    return _replay_landing_table(
        sf_dir, "marketplace_updates", jobs.order_line_state, table
    )


ORDER_LINE_STATE_SQL = with_views(f"""
    SELECT order_id, sku, line_id, status, qty, amount, {SHIPPED} AS is_shipped, versions
    FROM newest_updates
    JOIN (SELECT order_id, sku, count(DISTINCT line_id) AS versions FROM update_lines GROUP BY ALL)
    USING (order_id, sku)
""")


def stream_detail_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert a stream of possibly out-of-order marketplace updates into the stored detail table."""
    table = inputs.create_empty_warehouse(spark).detail
    table.replace(inputs.detail(spark, sf_dir))
    return _replay_landing_table(
        sf_dir, "marketplace_updates", jobs.corrections, table
    ).drop("line_id")


def stream_feed_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute volume and data quality metrics per arrival date for the marketplace stream."""
    table = MonthlyTable(
        spark, new_work_folder(spark, "feed-health"), jobs.ARRIVAL_DATE
    )
    return _replay_landing_table(sf_dir, "marketplace_feed", jobs.feed_health, table)


FEED_HEALTH_SQL = with_views(f"""
    SELECT received_at::DATE AS arrival_date, count(*) AS line_count, count(*) FILTER (NOT {SHIPPED}) AS not_shipped,
           count(*) - count(date) AS bad_dates, count(*) - count(amount) AS missing_amounts,
           count(*) FILTER (received_at::DATE - date > 2) AS late_lines
    FROM all_lines GROUP BY 1
""")


def stream_revenue_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a linear model on the full feed, save it, and use it to score the stream of marketplace updates."""
    store = ModelStore(spark, new_work_folder(spark, "models"))
    train_linear(inputs.detail(spark, sf_dir), store, inputs.RUN_TIME, test_share=0.0)
    predictions_table = MonthlyTable(spark, new_work_folder(spark, "predictions"))
    job = partial(jobs.revenue_scoring, store=store)
    return _replay_landing_table(
        sf_dir, "marketplace_updates", job, predictions_table
    ).drop("date")
