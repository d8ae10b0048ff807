"""Approximate aggregations using bounded-size sketches, for queries whose exact result needs a large shuffle."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemline.functions.dates import month_start
from hemline.operators.cleaning import filter_dated_rows
from hemline.operators.sales import DAILY_KEY, filter_rows_with_sku

# A sketch retains 2**14 hashes (128 KiB): exact up to that many values, with a 0.8% standard error beyond.
_LOG_SKETCH_SIZE = 14
_QUANTILE_ACCURACY = 2_000


def daily_sketches(detail: DataFrame) -> DataFrame:
    """Compute the line count and Theta sketches of order IDs and SKUs per day and category.

    A Theta sketch retains the smallest hashes, so duplicates and row order do not affect it.
    """

    def build_sketch(col_name: str) -> Column:
        # Hash first because the sketch would skip empty strings.
        return F.theta_sketch_agg(
            F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), _LOG_SKETCH_SIZE
        )

    return (
        filter_dated_rows(detail)
        .groupBy(*DAILY_KEY)
        .agg(
            F.count("*").alias("line_count"),
            build_sketch("order_id").alias("orders"),
            build_sketch("sku").alias("skus"),
        )
    )


def _sketch_estimates() -> list[Column]:
    distinct_counts = [
        F.theta_sketch_estimate(F.theta_union_agg(col_name, _LOG_SKETCH_SIZE)).alias(
            f"distinct_{col_name}"
        )
        for col_name in ("orders", "skus")
    ]
    return [F.sum("line_count").alias("line_count"), *distinct_counts]


def distinct_by_month(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and SKUs per category and month; all-time rows have a null ``month_start``."""
    monthly = sketches.select("*", month_start())
    grouping_sets = [["category", "month_start"], ["category"]]
    return monthly.groupingSets(grouping_sets, "category", "month_start").agg(
        *_sketch_estimates()
    )


def distinct_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct orders and SKUs per category over an inclusive date range."""
    return (
        sketches.filter(F.col("date").between(start_date, end_date))
        .groupBy("category")
        .agg(*_sketch_estimates())
    )


def amount_quantiles(
    detail: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of the line amount per category.

    Each result is an observed amount within 0.05 percentage points of the requested rank.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    category_quantiles = (
        detail.filter(F.col("amount").isNotNull())
        .groupBy("category")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("amount", probabilities, _QUANTILE_ACCURACY).alias(
                "amount"
            ),
        )
        .withColumn("percent", F.lit(list(percentiles)))
    )
    quantiles = category_quantiles.select(
        "category", "value_count", F.inline(F.arrays_zip("percent", "amount"))
    )
    return quantiles.select("category", "percent", "value_count", "amount")


def frequent_skus(detail: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find SKUs on at least ``1 / inverse_support`` of lines, without shuffling the long tail.

    A frequent-items sketch yields at most ``2 * inverse_support`` candidates, and a second scan counts them.
    """
    lines = filter_rows_with_sku(detail).select("sku")
    candidates = lines.freqItems(["sku"], 1 / (2 * inverse_support)).select(
        F.explode("sku_freqItems").alias("candidate")
    )
    counts = (
        lines.join(F.broadcast(candidates), F.col("sku") == F.col("candidate"), "left")
        .groupBy(F.col("candidate").alias("sku"))
        .agg(F.count("*").alias("estimated_lines"))
        .withColumn("total_lines", F.sum("estimated_lines").over(Window.partitionBy()))
    )
    return filter_rows_with_sku(counts).filter(
        F.col("estimated_lines") * inverse_support >= F.col("total_lines")
    )
