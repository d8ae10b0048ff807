"""Analytical queries beyond the dashboard: trends, SKU assortment, baskets, pricing and approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession

from hemline.operators import assortment, baskets, pricing, sketches, trends
from hemline.queries import inputs
from hemline.queries.views import MONTH_START, with_views
from hemline.runtime import new_work_folder
from hemline.sources.tables import MonthlyTable


def channel_monthly_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly sales per channel, with the previous month's revenue."""
    return trends.channel_monthly_revenue(
        inputs.detail(spark, sf_dir), inputs.international(spark, sf_dir)
    )


_CHANNEL_UNION_SQL = """
    SELECT 'Marketplace' AS channel, date, sku, quantity, amount AS revenue FROM detail
    UNION ALL SELECT 'International', date, sku, quantity, revenue FROM first_invoices
"""

CHANNEL_MONTHLY_REVENUE_SQL = with_views(f"""
    WITH months AS (
        SELECT channel, {MONTH_START} AS month_start, count(*) AS line_count,
               coalesce(fsum(quantity), 0) AS quantity, coalesce(fsum(revenue), 0) AS revenue
        FROM ({_CHANNEL_UNION_SQL}) WHERE date IS NOT NULL GROUP BY ALL)
    SELECT m.*, p.revenue AS previous_revenue
    FROM months m LEFT JOIN months p ON p.channel = m.channel AND p.month_start + INTERVAL 1 MONTH = m.month_start
""")


def sku_channel_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each SKU's quantity and revenue across the two channels."""
    return assortment.sku_channel_comparison(
        inputs.detail(spark, sf_dir), inputs.international(spark, sf_dir)
    )


SKU_CHANNEL_COMPARISON_SQL = with_views("""
    SELECT sku, CASE WHEN i.sku IS NULL THEN 'marketplace' WHEN m.sku IS NULL THEN 'international' ELSE 'both' END
               AS sold_in,
           coalesce(m.quantity, 0) AS marketplace_quantity, coalesce(m.revenue, 0) AS marketplace_revenue,
           coalesce(i.quantity, 0) AS international_quantity, coalesce(i.revenue, 0) AS international_revenue
    FROM (SELECT sku, fsum(quantity) AS quantity, fsum(amount) AS revenue FROM detail GROUP BY sku) m
    FULL JOIN (SELECT sku, fsum(quantity) AS quantity, fsum(revenue) AS revenue FROM first_invoices GROUP BY sku) i
    USING (sku) WHERE sku IS NOT NULL
""")


def sales_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate sales for every combination of month, category, size and fulfilment."""
    return trends.sales_cube(inputs.detail(spark, sf_dir))


SALES_CUBE_SQL = with_views(f"""
    SELECT grouping(month_start, category, size, fulfilment)::INT AS rolled_up, month_start, category, size,
           fulfilment, count(*) AS line_count, coalesce(fsum(quantity), 0) AS quantity,
           coalesce(fsum(amount), 0) AS revenue
    FROM (SELECT *, {MONTH_START} AS month_start FROM detail)
    GROUP BY CUBE (month_start, category, size, fulfilment) HAVING count(*) > 0
""")


def category_moving_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily revenue per category with 7-day and 28-day rolling sums and a running total."""
    return trends.category_moving_revenue(inputs.daily(spark, sf_dir))


CATEGORY_MOVING_REVENUE_SQL = with_views("""
    SELECT d.date, d.category, d.total_revenue AS revenue,
           fsum(e.total_revenue) FILTER (d.date - e.date < 7) AS revenue_7d,
           fsum(e.total_revenue) FILTER (d.date - e.date < 28) AS revenue_28d,
           fsum(e.total_revenue) AS revenue_to_date
    FROM daily d JOIN daily e ON e.category = d.category AND e.date <= d.date GROUP BY 1, 2, 3
""")


def unusual_sales_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find days when a category's revenue is more than twice or less than half its trailing median."""
    return trends.unusual_sales_days(inputs.daily(spark, sf_dir))


UNUSUAL_SALES_DAYS_SQL = with_views("""
    SELECT d.date, d.category, d.total_revenue AS revenue, median(e.total_revenue) AS usual_revenue,
           revenue / usual_revenue AS ratio
    FROM daily d JOIN daily e ON e.category = d.category AND d.date - e.date BETWEEN 1 AND 28
    GROUP BY 1, 2, 3 HAVING count(*) >= 14 AND usual_revenue > 0 AND ratio NOT BETWEEN 0.5 AND 2
""")


def top_skus_per_category_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five SKUs by revenue per category and month."""
    return assortment.top_skus_per_category_month(inputs.detail(spark, sf_dir))


TOP_SKUS_PER_CATEGORY_MONTH_SQL = with_views(f"""
    SELECT *, row_number() OVER (PARTITION BY month_start, category ORDER BY round(revenue, 2) DESC, sku)::INT
                  AS position
    FROM (SELECT {MONTH_START} AS month_start, category, sku, coalesce(fsum(amount), 0) AS revenue,
                 coalesce(fsum(quantity), 0) AS quantity
          FROM detail WHERE date IS NOT NULL AND sku IS NOT NULL GROUP BY ALL)
    QUALIFY position <= 5
""")


def sku_abc_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank SKUs by revenue and assign ABC classes by cumulative share."""
    return assortment.sku_abc_classes(inputs.detail(spark, sf_dir))


SKU_ABC_CLASSES_SQL = with_views("""
    SELECT sku, exact::DOUBLE AS revenue, position, so_far / total AS cumulative_share,
           CASE WHEN so_far - exact < 0.8 * total THEN 'A' WHEN so_far - exact < 0.95 * total THEN 'B' ELSE 'C' END
               AS abc_class
    FROM (SELECT *, row_number() OVER best AS position, sum(exact) OVER best AS so_far, sum(exact) OVER () AS total
          FROM (SELECT sku, round(sum(amount::DECIMAL(30, 8)), 2) AS exact FROM detail GROUP BY sku)
          WHERE sku IS NOT NULL AND exact > 0 WINDOW best AS (ORDER BY exact DESC, sku))
""")


def order_value_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly order counts with mean and median order value."""
    return trends.order_value_by_month(inputs.detail(spark, sf_dir))


ORDER_VALUE_BY_MONTH_SQL = with_views(f"""
    SELECT {MONTH_START} AS month_start, count(*) AS orders, count(*) FILTER (lines > 1) AS multi_line_orders,
           favg(value) AS mean_value, median(value) AS median_value
    FROM (SELECT min(date) AS date, count(*) AS lines, coalesce(fsum(amount), 0) AS value
          FROM detail WHERE order_id IS NOT NULL GROUP BY order_id)
    GROUP BY 1
""")


def customer_cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute cohort retention for international customers, grouped by first purchase month."""
    return trends.customer_cohorts(inputs.international(spark, sf_dir))


CUSTOMER_COHORTS_SQL = with_views(f"""
    WITH joined AS (
        SELECT customer, min({MONTH_START}) AS cohort_month,
               count(*) OVER (PARTITION BY min({MONTH_START})) AS cohort_size
        FROM first_invoices WHERE customer IS NOT NULL GROUP BY customer)
    SELECT cohort_month, date_diff('month', cohort_month, date)::INT AS months_since,
           count(DISTINCT customer) AS active_customers, fsum(revenue) AS revenue,
           active_customers / max(cohort_size) AS retention
    FROM first_invoices JOIN joined USING (customer) GROUP BY 1, 2
""")


def skus_bought_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return SKU pairs that co-occur in orders, with their lift."""
    return baskets.skus_bought_together(inputs.detail(spark, sf_dir))


SKUS_BOUGHT_TOGETHER_SQL = with_views("""
    SELECT sku_a, sku_b, orders_together,
           orders_together * (SELECT count(DISTINCT order_id) FROM order_items) / (orders_a * orders_b) AS lift
    FROM sku_pairs
""")


def sku_bundle_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components in the graph of SKUs that are frequently bought together."""
    return baskets.sku_bundle_groups(inputs.detail(spark, sf_dir))


SKU_BUNDLE_GROUPS_SQL = with_views("""
    WITH RECURSIVE
        links AS (SELECT unnest([sku_a, sku_b]) AS sku, unnest([sku_b, sku_a]) AS other
                  FROM sku_pairs WHERE orders_together * 50 >= greatest(orders_a, orders_b)),
        reach AS (SELECT sku, sku AS other FROM links
                  UNION SELECT reach.sku, links.other FROM reach JOIN links ON links.sku = reach.other)
    SELECT sku, min(other) AS group_sku, count(*) AS group_size FROM reach GROUP BY sku
""")


def unit_price_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find lines whose unit price is far from their SKU's median, e.g. due to a misplaced decimal point."""
    return pricing.unit_price_outliers(inputs.detail(spark, sf_dir))


UNIT_PRICE_OUTLIERS_SQL = with_views("""
    SELECT line_id, sku, amount / quantity AS unit_price,
           median(amount / quantity) OVER (PARTITION BY sku) AS median_price
    FROM priced WHERE sku IS NOT NULL QUALIFY unit_price > 4 * median_price OR unit_price < median_price / 4
""")


def international_rate_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each international sale's rate with the SKU's marketplace price as of the sale date."""
    return pricing.international_rate_gap(
        inputs.invoice_lines(spark, sf_dir), inputs.detail(spark, sf_dir)
    )


INTERNATIONAL_RATE_GAP_SQL = with_views("""
    SELECT s.line_id, s.date, s.sku, s.rate, p.date AS price_date, p.price AS marketplace_price,
           s.rate / p.price AS rate_ratio
    FROM first_invoices s
    ASOF LEFT JOIN (SELECT sku, date, fsum(amount) / fsum(quantity) AS price FROM priced GROUP BY ALL) p
    ON p.sku = s.sku AND p.date <= s.date
""")


def monthly_price_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a monthly price index that controls for changes in SKU mix."""
    return pricing.monthly_price_index(inputs.detail(spark, sf_dir))


def approx_distinct_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write sketches per day and category, then estimate distinct orders and SKUs from the stored sketches."""
    sketch_table = MonthlyTable(spark, new_work_folder(spark, "daily-sketches"))
    sketch_table.replace(sketches.daily_sketches(inputs.detail(spark, sf_dir)))
    return sketches.distinct_by_month(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute five approximate percentiles of the line amount per category."""
    return sketches.amount_quantiles(inputs.detail(spark, sf_dir))


def approx_frequent_skus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find SKUs that appear on at least 0.1% of shipped lines."""
    return sketches.frequent_skus(inputs.detail(spark, sf_dir))


FREQUENT_SKUS_SQL = with_views("""
    SELECT sku, count(*) AS estimated_lines, (sum(count(*)) OVER ())::BIGINT AS total_lines
    FROM detail WHERE sku IS NOT NULL GROUP BY sku QUALIFY estimated_lines * 1000 >= total_lines
""")
