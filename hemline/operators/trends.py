"""Sales trends: channel totals, a sales cube, rolling sums, order values and customer cohorts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemline.functions.dates import month_start, calendar_months_between
from hemline.functions.money import exact_total
from hemline.operators.cleaning import INTERNATIONAL_SOURCE, filter_dated_rows
from hemline.operators.ranking import exact_medians

MARKETPLACE_SOURCE = "Marketplace"
CUBE_DIMENSIONS = ("month_start", "category", "size", "fulfilment")


def monthly_totals(detail: DataFrame) -> DataFrame:
    """Aggregate line count and revenue per month, grouping undated lines under a null ``month_start``."""
    return detail.groupBy(month_start()).agg(
        F.count("*").alias("line_count"), exact_total("amount").alias("revenue")
    )


def union_channels(detail: DataFrame, international: DataFrame) -> DataFrame:
    """Union both channels into a common schema: ``channel``, ``date``, ``sku``, ``quantity``, ``revenue``."""
    common_cols = ("date", "sku", "quantity")
    marketplace = detail.select(
        F.lit(MARKETPLACE_SOURCE).alias("channel"),
        *common_cols,
        F.col("amount").alias("revenue"),
    )
    return marketplace.union(
        international.select(F.lit(INTERNATIONAL_SOURCE), *common_cols, "revenue")
    )


def channel_monthly_revenue(detail: DataFrame, international: DataFrame) -> DataFrame:
    """Aggregate sales per channel and month, adding the previous calendar month's revenue if it had sales."""
    monthly = (
        filter_dated_rows(union_channels(detail, international))
        .groupBy("channel", month_start())
        .agg(
            F.count("*").alias("line_count"),
            exact_total("quantity").alias("quantity"),
            exact_total("revenue").alias("revenue"),
        )
    )
    window = Window.partitionBy("channel").orderBy("month_start")
    is_consecutive = (
        calendar_months_between("month_start", F.lag("month_start").over(window)) == 1
    )
    return monthly.withColumn(
        "previous_revenue", F.when(is_consecutive, F.lag("revenue").over(window))
    )


def sales_cube(detail: DataFrame) -> DataFrame:
    """Aggregate sales for every subset of :data:`CUBE_DIMENSIONS`; ``rolled_up`` is the grouping ID bitmask.

    Lines are pre-aggregated to the finest grain, so the cube's 16x expansion applies to totals, not raw lines.
    """
    pre_aggregated = detail.groupBy(month_start(), *CUBE_DIMENSIONS[1:]).agg(
        F.count("*").alias("line_count"),
        exact_total("quantity").alias("quantity"),
        exact_total("amount").alias("revenue"),
    )
    cube = pre_aggregated.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("line_count").alias("line_count"),
        exact_total("quantity").alias("quantity"),
        exact_total("revenue").alias("revenue"),
    )
    return cube.select(
        "rolled_up", *CUBE_DIMENSIONS, "line_count", "quantity", "revenue"
    )


def category_moving_revenue(
    daily: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Return daily revenue per category with rolling sums over ``window_days`` calendar days and a running total."""
    window = Window.partitionBy("category").orderBy(F.unix_date("date"))
    revenue = F.sum("total_revenue")
    return daily.select(
        "date",
        "category",
        F.col("total_revenue").alias("revenue"),
        *(
            revenue.over(window.rangeBetween(1 - days, 0)).alias(f"revenue_{days}d")
            for days in window_days
        ),
        revenue.over(window.rangeBetween(Window.unboundedPreceding, 0)).alias(
            "revenue_to_date"
        ),
    )


def unusual_sales_days(
    daily: DataFrame, lookback_days: int = 28, factor: float = 2.0
) -> DataFrame:
    """Find days when a category's revenue is above ``factor`` or below ``1 / factor`` times its baseline.

    The baseline is the median over days with sales in the preceding ``lookback_days``, at least half of
    which must have sales. Outliers indicate sales events, misplaced decimal points or incomplete batches.
    """
    lookback_window = (
        Window.partitionBy("category")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-lookback_days, -1)
    )
    with_history = daily.select(
        "date",
        "category",
        F.col("total_revenue").alias("revenue"),
        F.array_sort(F.collect_list("total_revenue").over(lookback_window)).alias(
            "history"
        ),
    )
    median = F.expr(
        "(get(history, int((size(history) - 1) / 2)) + get(history, int(size(history) / 2))) / 2"
    )
    baselines = (
        with_history.filter(F.size("history") * 2 >= lookback_days)
        .withColumn("usual_revenue", median)
        .drop("history")
    )
    ratio = F.try_divide("revenue", "usual_revenue")
    return baselines.withColumn("ratio", ratio).filter(
        (F.col("usual_revenue") > 0) & ~ratio.between(1 / factor, factor)
    )


def order_value_by_month(detail: DataFrame) -> DataFrame:
    """Compute monthly order counts and mean and exact median order value, dating orders by their earliest line."""
    orders = (
        detail.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min("date").alias("date"),
            exact_total("amount").alias("value"),
            F.count("*").alias("lines"),
        )
    )
    value_counts = orders.groupBy(month_start(), "value").agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("lines") > 1).alias("multi_line_orders"),
    )
    return exact_medians(
        value_counts,
        ["month_start"],
        "value",
        "orders",
        F.sum("orders").alias("orders"),
        F.sum("multi_line_orders").alias("multi_line_orders"),
        (F.sum(F.col("value") * F.col("orders")) / F.sum("orders")).alias("mean_value"),
    ).withColumnRenamed("median", "median_value")


def customer_cohorts(international: DataFrame) -> DataFrame:
    """Compute monthly active customers, revenue and retention for cohorts defined by first purchase month."""
    customer_months = (
        international.filter(F.col("customer").isNotNull())
        .groupBy("customer", month_start())
        .agg(exact_total("revenue").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("customer"))
        )
    )
    cohorts = customer_months.groupBy(
        "cohort_month",
        calendar_months_between("month_start", "cohort_month").alias("months_since"),
    ).agg(
        F.count("*").alias("active_customers"), exact_total("revenue").alias("revenue")
    )
    # Every customer is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("retention", F.col("active_customers") / cohort_size)
