"""Dashboard reports. Each report's first parameter is named after the warehouse table it expects.

Rankings compare amounts rounded to cents, sort null totals first to make them visible, and break ties
by name so that the results are deterministic.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemline.functions.money import (
    format_count,
    exact_mean,
    exact_sum,
    format_whole_currency,
    format_currency,
    round_to_cents,
)
from hemline.operators.ranking import top_n, add_row_number

DEFAULT_CATEGORY_COUNT = 5


def _revenue_desc(revenue_col: str) -> Column:
    return round_to_cents(revenue_col).desc_nulls_first()


def sales_kpis(daily: DataFrame) -> DataFrame:
    """Return a single row with the four sales KPIs and their formatted labels."""
    return daily.agg(
        exact_sum("total_revenue").alias("total_revenue"),
        exact_sum("total_quantity").alias("total_quantity"),
        F.sum("order_count").alias("total_orders"),
        F.count_distinct("category").alias("categories_count"),
    ).withColumns(
        {
            "revenue_label": format_whole_currency(F.col("total_revenue")),
            "quantity_label": format_count(F.col("total_quantity")),
            "orders_label": format_count(F.col("total_orders")),
        }
    )


def daily_timeline(daily: DataFrame) -> DataFrame:
    """Return the daily time series, oldest first."""
    return daily.orderBy("date", "category")


def selected_category_timeline(
    daily: DataFrame, categories: Collection[str]
) -> DataFrame:
    """Return the daily time series for the selected categories, or no rows if none are selected."""
    return daily_timeline(daily.filter(F.col("category").isin(list(categories))))


def _first_sale_dates(daily: DataFrame) -> DataFrame:
    return daily.groupBy("category").agg(F.min("date").alias("first_date"))


def category_choices(
    daily: DataFrame, num_defaults: int = DEFAULT_CATEGORY_COUNT
) -> DataFrame:
    """Return the category filter options ordered by first sale, with the first ``num_defaults`` preselected."""
    numbered = add_row_number(_first_sale_dates(daily), "first_date", "category")
    return numbered.withColumn("is_default", F.col("position") <= num_defaults).orderBy(
        "position"
    )


def default_category_timeline(
    daily: DataFrame, num_defaults: int = DEFAULT_CATEGORY_COUNT
) -> DataFrame:
    """Return the dashboard's default time series, covering the first ``num_defaults`` categories to be sold."""
    preselected = (
        _first_sale_dates(daily)
        .orderBy("first_date", "category")
        .limit(num_defaults)
        .select("category")
    )
    return daily_timeline(
        daily.join(F.broadcast(preselected), "category", "left_semi").select(
            *daily.columns
        )
    )


def top_categories(daily: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top categories by revenue."""
    totals = daily.groupBy("category").agg(exact_sum("total_revenue").alias("revenue"))
    return top_n(totals, limit, _revenue_desc("revenue"), "category")


def size_distribution(detail: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent sizes, with each size's ``share`` of lines among those returned."""
    totals = detail.groupBy("size").agg(
        F.count("*").alias("line_count"), exact_sum("amount").alias("revenue")
    )
    share = F.col("line_count") / F.sum("line_count").over(Window.partitionBy())
    top_sizes = top_n(totals, limit, F.desc("line_count"), "size")
    return top_sizes.select(
        "size", "line_count", "revenue", share.alias("share"), "position"
    )


def _day_and_customer_totals(international: DataFrame) -> DataFrame:
    return international.groupBy("date", "customer").agg(
        exact_sum("quantity").alias("total_qty"),
        exact_sum("revenue").alias("total_revenue"),
    )


def international_daily_customer(international: DataFrame) -> DataFrame:
    """Return quantity and revenue per day and customer, newest first."""
    return _day_and_customer_totals(international).orderBy(
        F.desc("date"), F.asc_nulls_last("customer")
    )


def recent_international(international: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most recent totals per day and customer."""
    return top_n(
        _day_and_customer_totals(international),
        limit,
        F.desc("date"),
        F.asc_nulls_last("customer"),
    )


def top_customers(international: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top customers by revenue. Sales with a null customer form a single group."""
    totals = international.groupBy("customer").agg(
        exact_sum("revenue").alias("revenue"), exact_sum("quantity").alias("quantity")
    )
    return top_n(totals, limit, _revenue_desc("revenue"), F.asc_nulls_last("customer"))


def recent_breakdown(detail: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most recent totals per day, category and size, with null dates first."""
    totals = detail.groupBy("date", "category", "size").agg(
        F.count("*").alias("orders"),
        exact_sum("quantity").alias("qty"),
        exact_sum("amount").alias("revenue"),
    )
    return top_n(totals, limit, F.desc_nulls_first("date"), "category", "size")


def line_statistics(detail: DataFrame, *keys: str) -> DataFrame:
    """Compute line count, quantity, revenue and mean line amount per group. Supports streaming input."""
    return detail.groupBy(*keys).agg(
        F.count("*").alias("order_count"),
        exact_sum("quantity").alias("total_quantity"),
        exact_sum("amount").alias("total_revenue"),
        exact_mean("amount").alias("avg_order_value"),
    )


def rank_skus(sku_stats: DataFrame, limit: int = 50) -> DataFrame:
    """Return the top rows by revenue from :func:`line_statistics` grouped by SKU and category."""
    return top_n(sku_stats, limit, *_sku_sort_order())


def rank_skus_per_partition(
    sku_stats: DataFrame, partition_key: Column, limit: int = 50
) -> DataFrame:
    """Return the rows :func:`rank_skus` would select per ``partition_key``. Each task emits only its local top rows."""
    row_number = F.row_number().over(
        Window.partitionBy(partition_key).orderBy(*_sku_sort_order())
    )
    return (
        sku_stats.withColumn("place", row_number)
        .filter(F.col("place") <= limit)
        .drop("place")
    )


def _sku_sort_order() -> list[Column]:
    return [_revenue_desc("total_revenue"), F.asc_nulls_last("sku"), F.asc("category")]


def top_skus(detail: DataFrame, limit: int = 50) -> DataFrame:
    """Return the top SKU and category pairs by revenue, with formatted labels."""
    return rank_skus(line_statistics(detail, "sku", "category"), limit).withColumns(
        {
            "revenue_label": format_currency(F.col("total_revenue")),
            "avg_label": format_currency(F.col("avg_order_value")),
        }
    )


def category_stats(detail: DataFrame) -> DataFrame:
    """Return :func:`line_statistics` for every category, ordered by descending revenue."""
    ranked = add_row_number(
        line_statistics(detail, "category"), _revenue_desc("total_revenue"), "category"
    )
    return ranked.orderBy("position")
