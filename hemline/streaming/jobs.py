"""Streaming jobs. Each takes a raw stream, starts a query and returns it.

The jobs share their logic with the batch operators, and their results do not depend on micro-batch
boundaries. None sets a watermark, because records can arrive months late and must never be dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hemline.ml.features import has_all_features, with_features
from hemline.operators import quality, reports, sales
from hemline.operators.cleaning import clean_marketplace, normalize_order_lines
from hemline.operators.corrections import (
    ORDER_LINE_KEY,
    get_latest_updates,
    order_line_states,
)
from hemline.plans.incremental import apply_corrections, upsert_earliest_invoice_lines
from hemline.runtime import create_local_dataframe
from hemline.sources.csv_feeds import stream_marketplace_csv
from hemline.sources.model_store import ModelStore
from hemline.sources.tables import BucketedTable, MonthlyTable, Table
from hemline.sources.warehouse import INTERNATIONAL_SCHEMA
from hemline.streaming.sinks import (
    StreamSettings,
    append_exactly_once,
    start_foreach_batch,
    upsert_changes,
)

ARRIVAL_DATE = "arrival_date"


def _build_sales_detail(feed: DataFrame) -> DataFrame:
    return sales.sales_detail(clean_marketplace(feed))


def ingest_csv(
    input_dir: str,
    detail: MonthlyTable,
    settings: StreamSettings,
    header: Sequence[str] | None = None,
) -> StreamingQuery:
    """Watch a directory for marketplace CSV files and append their shipped order lines exactly once."""
    feed = stream_marketplace_csv(settings.reader(detail.spark), input_dir, header)
    return append_exactly_once(_build_sales_detail(feed), detail, settings)


def daily_sales(
    feed: DataFrame, daily: MonthlyTable, settings: StreamSettings
) -> StreamingQuery:
    """Maintain daily sales totals over all order lines streamed so far."""
    return upsert_changes(
        sales.daily_sales(_build_sales_detail(feed)), daily, sales.DAILY_KEY, settings
    )


def international_sales(
    feed: DataFrame, international: MonthlyTable, settings: StreamSettings
) -> StreamingQuery:
    """Keep the earliest invoice line per date, customer and SKU, even if it arrives after its duplicates.

    The query is stateless: the table stores each row's ``line_id``, and every batch is merged into it.
    """
    international.create(f"{INTERNATIONAL_SCHEMA}, line_id bigint")
    international.recover()
    if "line_id" not in international.read().columns:
        raise ValueError(
            f"The table {international.path} doesn't say which lines it holds. Replay into a new one."
        )
    return start_foreach_batch(
        feed,
        "append",
        lambda batch_df, _: upsert_earliest_invoice_lines(batch_df, international),
        settings,
    )


def top_skus(
    feed: DataFrame,
    report: Table,
    settings: StreamSettings,
    limit: int = 50,
    buckets: int = 16,
) -> StreamingQuery:
    """Publish the top SKUs after each batch.

    Refunds can lower a total, so the new ranking can't be derived from the previous one and the changed rows.
    All totals are stored in ``buckets`` hash buckets under the checkpoint directory, along with each
    bucket's top SKUs. Only changed buckets are re-ranked.
    """
    spark, keys = report.spark, ("sku", "category")
    stats_df = reports.line_statistics(_build_sales_detail(feed), *keys)
    sku_totals = BucketedTable(
        spark, f"{settings.checkpoint}/sku_totals", keys, buckets
    )
    top_per_bucket = Table(spark, f"{settings.checkpoint}/bucket_leaders")
    top_per_bucket.create(stats_df.schema)
    report.create(
        reports.rank_skus(
            create_local_dataframe(spark, [], stats_df.schema), limit
        ).schema
    )

    def refresh_report(changed_buckets: list[int]) -> None:
        top_per_bucket.recover()
        ranked_df = reports.rank_skus_per_partition(
            sku_totals.read(changed_buckets), sku_totals.partition(), limit
        )
        top_per_bucket.replace(
            top_per_bucket.read()
            .filter(~sku_totals.partition().isin(changed_buckets))
            .unionByName(ranked_df)
        )
        report.replace(reports.rank_skus(top_per_bucket.read(), limit))

    return upsert_changes(stats_df, sku_totals, keys, settings, refresh_report)


def feed_health(
    feed: DataFrame, health: MonthlyTable, settings: StreamSettings
) -> StreamingQuery:
    """Maintain volume and data quality counts per arrival date.

    ``health`` must be partitioned by ``arrival_date``.
    """
    return upsert_changes(quality.feed_health(feed), health, [ARRIVAL_DATE], settings)


def order_line_state(
    updates: DataFrame, lines: BucketedTable, settings: StreamSettings
) -> StreamingQuery:
    """Maintain the latest state of each order line.

    ``lines`` must be bucketed by order and SKU, the only columns that an update never changes.
    """
    return upsert_changes(order_line_states(updates), lines, ORDER_LINE_KEY, settings)


def corrections(
    updates: DataFrame,
    detail: MonthlyTable,
    settings: StreamSettings,
    daily: MonthlyTable | None = None,
) -> StreamingQuery:
    """Apply corrections from later exports to the detail table, and to ``daily`` if given, as they arrive.

    The query keeps each line's latest update in state, so stale out-of-order updates have no effect.
    """
    return start_foreach_batch(
        get_latest_updates(updates),
        "update",
        lambda latest_df, _: apply_corrections(latest_df, detail, daily),
        settings,
    )


def revenue_scoring(
    feed: DataFrame,
    predictions: MonthlyTable,
    settings: StreamSettings,
    store: ModelStore,
) -> StreamingQuery:
    """Score each distinct order line with complete features once, using the latest saved linear model."""
    lines_df = sales.sales_detail(normalize_order_lines(feed)).filter(
        has_all_features()
    )
    scored_df = (
        store.load_linear()
        .predict(with_features(lines_df))
        .select("line_id", "date", "amount", "prediction")
    )
    return append_exactly_once(
        scored_df.dropDuplicates(["line_id"]), predictions, settings
    )
