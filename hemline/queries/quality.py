"""Queries that report data quality issues in the feeds and how the loads handle them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.operators import corrections, quality
from hemline.plans.etl import quarantine_international
from hemline.queries import inputs
from hemline.queries.views import MONTH_START, SHIPPED, date_of, number_of, with_views
from hemline.runtime import new_work_folder
from hemline.sources.csv_feeds import (
    INTERNATIONAL_LAYOUT,
    MARKETPLACE_LAYOUT,
    split_lines,
)
from hemline.sources.landing import read_landing
from hemline.sources.tables import Table


def row_count_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows kept and removed at each cleaning stage of each feed."""
    marketplace_df = quality.marketplace_audit(
        read_landing(spark, sf_dir, "marketplace_feed")
    )
    return marketplace_df.unionByName(
        quality.international_audit(read_landing(spark, sf_dir, "international_feed"))
    )


ROW_COUNT_AUDIT_SQL = with_views("""
    SELECT feed, stage, rows_kept,
           coalesce(lag(rows_kept) OVER (PARTITION BY feed ORDER BY step) - rows_kept, 0) AS rows_removed
    FROM (SELECT 'marketplace' AS feed, 1 AS step, 'read' AS stage, count(*) AS rows_kept FROM marketplace_feed
          UNION ALL SELECT 'marketplace', 2, 'shipped', count(*) FROM detail
          UNION ALL SELECT 'international', 1, 'read', count(*) FROM international_feed
          UNION ALL SELECT 'international', 2, 'valid_numbers', count(pcs + rate + gross_amt) FROM parsed_invoices
          UNION ALL SELECT 'international', 3, 'valid_date', count(*) FROM invoices
          UNION ALL SELECT 'international', 4, 'deduplicated', count(*) FROM first_invoices)
""")


def key_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find null or duplicate order IDs that would violate a primary key on the detail table."""
    return quality.key_violations(inputs.detail(spark, sf_dir))


KEY_VIOLATIONS_SQL = with_views("""
    SELECT order_id, if(order_id IS NULL, 'null_key', 'repeated_key') AS violation,
           count(*) AS line_count, count(DISTINCT sku) AS distinct_skus
    FROM detail GROUP BY order_id HAVING order_id IS NULL OR count(*) > 1
""")


def international_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine the records rejected by the international load and return them with their rejection reasons."""
    quarantine_table = Table(spark, new_work_folder(spark, "quarantine"))
    records_df = split_lines(
        read_landing(spark, sf_dir, "international_csv"), INTERNATIONAL_LAYOUT
    )
    quarantine_international(records_df, quarantine_table)
    return quarantine_table.read()


DISCARDED_RECORDS_SQL = with_views("""
    SELECT line_id,
           CASE WHEN field_count > 9 THEN 'too_many_fields' WHEN pcs + rate + gross_amt IS NULL THEN 'bad_number'
                WHEN date IS NULL THEN 'bad_date' ELSE 'duplicate' END AS reason,
           csv_line
    FROM parsed_invoice_records ANTI JOIN first_exported_invoices USING (line_id)
""")


def duplicate_loss_by_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the line count and revenue dropped by deduplication for each customer."""
    return quality.duplicate_loss_by_customer(inputs.invoice_lines(spark, sf_dir))


DUPLICATE_LOSS_SQL = with_views("""
    SELECT customer, count(*) AS dropped_lines, count(*) FILTER (conflicts) AS conflicting_lines,
           fsum(gross_amt) AS dropped_revenue
    FROM (SELECT *, pcs <> first(pcs) OVER sale OR gross_amt <> first(gross_amt) OVER sale AS conflicts
          FROM invoices WINDOW sale AS (PARTITION BY date, customer, sku ORDER BY line_id)
          QUALIFY row_number() OVER sale > 1)
    GROUP BY customer
""")


def daily_detail_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile daily and detail table totals per category, breaking down the differences by cause."""
    return quality.daily_detail_reconciliation(inputs.detail(spark, sf_dir))


RECONCILIATION_SQL = with_views("""
    SELECT category, count(*) AS detail_lines, count(order_id) FILTER (date IS NOT NULL) AS daily_orders,
           count(date) FILTER (order_id IS NULL) AS lines_without_id, count(*) - count(date) AS undated_lines,
           coalesce(fsum(amount), 0) AS detail_revenue,
           coalesce(fsum(amount) FILTER (date IS NOT NULL), 0) AS daily_revenue,
           coalesce(fsum(amount) FILTER (date IS NULL), 0) AS undated_revenue
    FROM detail GROUP BY category
""")


def feed_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each column of both feeds: null, distinct and unparseable counts, and maximum string length."""
    marketplace_df, international_df = (
        quality.column_profile(read_landing(spark, sf_dir, f"{feed}_feed")).select(
            F.lit(feed).alias("feed"), "*"
        )
        for feed in ("marketplace", "international")
    )
    return marketplace_df.unionByName(international_df)


def _column_profile_sql(feed: str, column: str) -> str:
    value_sql = (
        f"if(isnan({column}), NULL, {column})"
        if column in ("qty", "amount")
        else column
    )
    max_length_sql = (
        "NULL" if column in ("qty", "amount", "b2b") else f"max(length({column}))"
    )
    parser = (
        date_of
        if column.endswith("_date")
        else number_of if column in ("pcs", "rate", "gross_amt") else None
    )
    invalid_count_sql = (
        f"count({column}) - count({parser(column)})" if parser else "NULL"
    )
    return f"""
        SELECT '{feed}' AS feed, '{column}' AS column_name, count(*) - count({value_sql}) AS null_count,
               count(DISTINCT {value_sql}) AS distinct_count, ({max_length_sql})::INT AS max_length,
               ({invalid_count_sql})::BIGINT AS invalid_count
        FROM {feed}_feed"""


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _column_profile_sql(feed, column)
    for feed, layout in (
        ("marketplace", MARKETPLACE_LAYOUT),
        ("international", INTERNATIONAL_LAYOUT),
    )
    for column in layout.columns.values()
)


def resent_lines_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the monthly count of duplicate (re-sent) shipped lines and the revenue they add."""
    return quality.resent_lines_by_month(inputs.detail(spark, sf_dir))


RESENT_LINES_SQL = with_views(f"""
    SELECT {MONTH_START} AS month_start, count(*) AS line_count, count(*) FILTER (resent) AS resent_lines,
           coalesce(fsum(amount), 0) AS revenue, coalesce(fsum(amount) FILTER (resent), 0) AS resent_revenue
    FROM (SELECT *, order_id IS NOT NULL AND row_number() OVER (
                        PARTITION BY order_id, date, sku, category, size, quantity, amount, status, fulfilment, b2b
                    ) > 1 AS resent
          FROM detail)
    GROUP BY 1
""")


def sku_category_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find SKUs sold under multiple categories, reporting the most frequent category as the likely correct one."""
    return quality.sku_category_conflicts(inputs.detail(spark, sf_dir))


SKU_CATEGORY_CONFLICTS_SQL = with_views("""
    SELECT sku, usual_category, count(DISTINCT category) + 1 AS categories, count(*) AS stray_lines,
           coalesce(fsum(amount), 0) AS stray_revenue
    FROM detail
    JOIN (SELECT sku, category AS usual_category FROM detail GROUP BY sku, category
          QUALIFY row_number() OVER (PARTITION BY sku ORDER BY count(*) DESC, category) = 1) USING (sku)
    WHERE category <> usual_category GROUP BY sku, usual_category
""")


def arrival_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of shipped lines by arrival delay in days, with the cumulative share received."""
    return quality.arrival_delays(inputs.order_lines(spark, sf_dir))


ARRIVAL_DELAYS_SQL = with_views(f"""
    SELECT *, sum(line_count) OVER (ORDER BY delay_days) / sum(line_count) OVER () AS arrived_share
    FROM (SELECT (received_at::DATE - date)::INT AS delay_days, count(*) AS line_count,
                 coalesce(fsum(amount), 0) AS revenue
          FROM all_lines WHERE {SHIPPED} AND date IS NOT NULL GROUP BY 1)
""")


def status_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize order line status transitions caused by marketplace updates, such as shipped to returned."""
    feed_df, updates_df = (
        read_landing(spark, sf_dir, table)
        for table in ("marketplace_feed", "marketplace_updates")
    )
    return corrections.status_transitions(feed_df, updates_df)


STATUS_TRANSITIONS_SQL = with_views("""
    SELECT o.line_id IS NULL AS is_new, o.status AS old_status, n.status AS new_status,
           count(*) AS line_count, coalesce(fsum(n.amount), 0) AS amount
    FROM newest_updates n
    LEFT JOIN (SELECT * FROM all_lines
               QUALIFY row_number() OVER (PARTITION BY order_id, sku ORDER BY line_id DESC) = 1) o
    USING (order_id, sku) GROUP BY 1, 2, 3
""")


def status_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the status distribution per category and fulfilment, including statuses the load filters out."""
    return quality.status_mix(read_landing(spark, sf_dir, "marketplace_feed"))


STATUS_MIX_SQL = with_views(f"""
    SELECT category, fulfilment, status, count(*) AS line_count, coalesce(fsum(amount), 0) AS amount,
           count(*) / sum(count(*)) OVER (PARTITION BY category, fulfilment) AS share, {SHIPPED} AS is_loaded
    FROM all_lines GROUP BY category, fulfilment, status
""")


def daily_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily aggregates changed by marketplace updates, with old and new values."""
    updates_df = read_landing(spark, sf_dir, "marketplace_updates")
    return corrections.daily_restatement(inputs.detail(spark, sf_dir), updates_df)


DAILY_RESTATEMENT_SQL = with_views("""
    SELECT date, category,
           CASE WHEN o.order_count IS NULL THEN 'added' WHEN n.order_count IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           o.total_revenue AS old_revenue, n.total_revenue AS new_revenue,
           o.total_quantity AS old_quantity, n.total_quantity AS new_quantity,
           o.order_count AS old_orders, n.order_count AS new_orders
    FROM daily o FULL JOIN corrected_days n USING (date, category)
    WHERE o.order_count IS DISTINCT FROM n.order_count
       OR abs(o.total_revenue - n.total_revenue) > 0.005 OR abs(o.total_quantity - n.total_quantity) > 0.005
""")
