"""Queries for individual dashboard reports and the full dashboard refresh."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from hemline.operators import reports
from hemline.plans import etl
from hemline.plans.dashboard import refresh_dashboard, report_totals
from hemline.plans.training import export_category_stats
from hemline.queries import inputs
from hemline.queries.feeds import DAILY_SALES_SQL
from hemline.queries.views import with_views
from hemline.runtime import run_concurrently, materialize, new_work_folder


def sales_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the four sales KPIs with their display labels."""
    return reports.sales_kpis(inputs.daily(spark, sf_dir))


SALES_KPIS_SQL = with_views("""
    SELECT *, '₹' || format('{:,}', round_even(round(total_revenue, 2), 0)::BIGINT) AS revenue_label,
           format('{:,}', trunc(total_quantity)::BIGINT) AS quantity_label, format('{:,}', total_orders) AS orders_label
    FROM (SELECT fsum(total_revenue) AS total_revenue, fsum(total_quantity) AS total_quantity,
                 sum(order_count)::BIGINT AS total_orders, count(DISTINCT category) AS categories_count
          FROM daily)
""")


def daily_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the time series for all categories from the stored daily table, oldest first."""
    return reports.daily_timeline(_write_and_read_daily(spark, sf_dir))


def selected_category_timeline(
    spark: SparkSession,
    sf_dir: str,
    categories: Collection[str] = ("kurta", "Set", "Saree", "Unknown"),
) -> DataFrame:
    """Return the time series for ``categories`` from the stored daily table, oldest first."""
    return reports.selected_category_timeline(
        _write_and_read_daily(spark, sf_dir), categories
    )


SELECTED_CATEGORY_TIMELINE_SQL = with_views(
    "SELECT * FROM daily WHERE category IN ('kurta', 'Set', 'Saree', 'Unknown')"
)


def _write_and_read_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    table = inputs.create_empty_warehouse(spark).daily
    table.replace(inputs.daily(spark, sf_dir))
    return table.read()


def category_choices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the category filter options ordered by first sale date, flagging the first five as defaults."""
    return reports.category_choices(inputs.daily(spark, sf_dir))


CATEGORY_CHOICES_SQL = with_views("""
    SELECT category, min(date) AS first_date, row_number() OVER (ORDER BY min(date), category)::INT AS position,
           position <= 5 AS is_default
    FROM daily GROUP BY category
""")


def default_category_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the time series for the dashboard's default categories."""
    return reports.default_category_timeline(materialize(inputs.daily(spark, sf_dir)))


DEFAULT_CATEGORY_TIMELINE_SQL = with_views("""
    SELECT * FROM daily
    WHERE category IN (SELECT category FROM daily GROUP BY category ORDER BY min(date), category LIMIT 5)
""")


def top_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 categories by revenue."""
    return reports.top_categories(inputs.daily(spark, sf_dir))


TOP_CATEGORIES_SQL = with_views("""
    SELECT category, fsum(total_revenue) AS revenue,
           row_number() OVER (ORDER BY round(revenue, 2) DESC, category)::INT AS position
    FROM daily GROUP BY category QUALIFY position <= 10
""")


def size_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 sizes by line count, with their revenue and share of the top 10's lines."""
    return reports.size_distribution(inputs.detail(spark, sf_dir))


SIZE_DISTRIBUTION_SQL = with_views("""
    SELECT *, line_count / sum(line_count) OVER () AS share,
           row_number() OVER (ORDER BY line_count DESC, size)::INT AS position
    FROM (SELECT size, count(*) AS line_count, fsum(amount) AS revenue
          FROM detail GROUP BY size ORDER BY line_count DESC, size LIMIT 10)
""")


def international_daily_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate international quantity and revenue by date and customer, newest first."""
    return reports.international_daily_customer(inputs.international(spark, sf_dir))


INTERNATIONAL_DAILY_CUSTOMER_SQL = with_views("""
    SELECT date, customer, fsum(quantity) AS total_qty, fsum(revenue) AS total_revenue FROM first_invoices GROUP BY ALL
""")


def recent_international(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 most recent international totals by date and customer."""
    return reports.recent_international(inputs.international(spark, sf_dir))


RECENT_INTERNATIONAL_SQL = f"""
    SELECT *, row_number() OVER (ORDER BY date DESC, customer NULLS LAST)::INT AS position
    FROM ({INTERNATIONAL_DAILY_CUSTOMER_SQL}) QUALIFY position <= 20
"""


def top_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 international customers by revenue."""
    return reports.top_customers(inputs.international(spark, sf_dir))


TOP_CUSTOMERS_SQL = with_views("""
    SELECT *, row_number() OVER (ORDER BY round(revenue, 2) DESC, customer NULLS LAST)::INT AS position
    FROM (SELECT customer, fsum(revenue) AS revenue, fsum(quantity) AS quantity FROM first_invoices GROUP BY customer)
    QUALIFY position <= 10
""")


def recent_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 most recent totals by date, category and size."""
    return reports.recent_breakdown(inputs.detail(spark, sf_dir))


RECENT_BREAKDOWN_SQL = with_views("""
    SELECT date, category, size, count(*) AS orders, fsum(quantity) AS qty, fsum(amount) AS revenue,
           row_number() OVER (ORDER BY date DESC NULLS FIRST, category, size)::INT AS position
    FROM detail GROUP BY date, category, size QUALIFY position <= 100
""")


def top_skus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 50 SKU and category pairs by revenue, with display labels."""
    return reports.top_skus(inputs.detail(spark, sf_dir))


BEST_SKUS_SQL = with_views("""
    SELECT sku, category, count(*) AS order_count, fsum(quantity) AS total_quantity,
           fsum(amount) AS total_revenue, favg(amount) AS avg_order_value,
           row_number() OVER (ORDER BY round(total_revenue, 2) DESC NULLS FIRST, sku NULLS LAST, category)::INT
               AS position
    FROM detail GROUP BY sku, category QUALIFY position <= 50
""")

TOP_SKUS_SQL = f"""
    SELECT *, '₹' || round(total_revenue::DECIMAL(38, 8), 2) AS revenue_label,
           '₹' || round(avg_order_value::DECIMAL(38, 8), 2) AS avg_label
    FROM ({BEST_SKUS_SQL})
"""


def category_stats_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return line count, quantity, revenue and mean amount per category, and export them as date-stamped CSV."""
    return export_category_stats(
        inputs.detail(spark, sf_dir), new_work_folder(spark, "exports"), inputs.RUN_DATE
    )


CATEGORY_STATS_SQL = with_views("""
    SELECT category, count(*) AS order_count, fsum(quantity) AS total_quantity,
           fsum(amount) AS total_revenue, favg(amount) AS avg_order_value,
           row_number() OVER (ORDER BY round(total_revenue, 2) DESC NULLS FIRST, category)::INT AS position
    FROM detail GROUP BY category
""")


def dashboard_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the warehouse, write all eight reports from it, and return each report's row count and revenue."""
    warehouse = inputs.create_empty_warehouse(spark)
    load_tasks = [
        lambda: etl.store_marketplace(inputs.order_lines(spark, sf_dir), warehouse),
        lambda: etl.store_international(inputs.invoice_lines(spark, sf_dir), warehouse),
    ]
    run_concurrently(spark, load_tasks)
    return report_totals(
        refresh_dashboard(spark, warehouse.root, new_work_folder(spark, "reports"))
    )


REPORT_TOTALS_SQL = " UNION ALL ".join(
    f"SELECT '{report}' AS report, count(*) AS row_count, coalesce(fsum({revenue_col}), 0) AS revenue FROM ({sql})"
    for report, revenue_col, sql in (
        ("sales_kpis", "total_revenue", SALES_KPIS_SQL),
        ("daily_sales", "total_revenue", DAILY_SALES_SQL),
        ("top_categories", "revenue", TOP_CATEGORIES_SQL),
        ("size_distribution", "revenue", SIZE_DISTRIBUTION_SQL),
        (
            "international_daily_customer",
            "total_revenue",
            INTERNATIONAL_DAILY_CUSTOMER_SQL,
        ),
        ("top_customers", "revenue", TOP_CUSTOMERS_SQL),
        ("recent_breakdown", "revenue", RECENT_BREAKDOWN_SQL),
        ("top_skus", "total_revenue", BEST_SKUS_SQL),
    )
)
