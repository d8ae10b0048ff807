"""Unit price analysis: outliers, cross-channel price gaps and a monthly price index."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemline.functions.dates import month_start
from hemline.functions.money import exact_sum
from hemline.operators.cleaning import filter_dated_rows
from hemline.operators.joins import LookupTable
from hemline.operators.ranking import exact_medians
from hemline.operators.sales import (
    deduplicate_invoice_lines,
    filter_priced_lines,
    filter_rows_with_sku,
)
from hemline.runtime import create_local_dataframe, materialize


def unit_price_outliers(detail: DataFrame, factor: float = 4.0) -> DataFrame:
    """Return lines whose unit price is more than ``factor`` times above or below their SKU's exact median."""
    lines = filter_rows_with_sku(filter_priced_lines(detail)).select(
        "line_id", "sku", (F.col("amount") / F.col("quantity")).alias("unit_price")
    )
    price_counts = lines.groupBy("sku", "unit_price").agg(F.count("*").alias("lines"))
    min_max_aggs = F.min("unit_price").alias("lowest"), F.max("unit_price").alias(
        "highest"
    )
    sku_stats = exact_medians(
        price_counts, ["sku"], "unit_price", "lines", *min_max_aggs
    )

    lower = F.col("median") / factor
    upper = F.col("median") * factor
    outlier_skus = sku_stats.filter(
        (F.col("lowest") < lower) | (F.col("highest") > upper)
    ).select("sku", "median")
    outliers = (
        LookupTable(outlier_skus, ["sku"])
        .join(lines)
        .filter(~F.col("unit_price").between(lower, upper))
    )
    return outliers.withColumnRenamed("median", "median_price")


def international_rate_gap(cleaned_invoices: DataFrame, detail: DataFrame) -> DataFrame:
    """Compare each international sale's rate with the SKU's latest marketplace price as of the sale date.

    Prices are forward-filled over daily aggregates rather than individual lines, so even the
    best-selling SKU has at most one row per day in its window partition.
    """
    sales = materialize(
        deduplicate_invoice_lines(cleaned_invoices, ["rate"]).select(
            "line_id", "date", "sku", "rate"
        )
    )
    lookup_keys = filter_rows_with_sku(sales).select(
        "sku", "date", F.lit(True).alias("asked")
    )
    marketplace = filter_rows_with_sku(
        filter_dated_rows(filter_priced_lines(detail))
    ).select("sku", "date", "amount", "quantity")
    daily_prices = (
        lookup_keys.unionByName(marketplace, allowMissingColumns=True)
        .groupBy("sku", "date")
        .agg(
            F.bool_or("asked").alias("asked"),
            (exact_sum("amount") / exact_sum("quantity")).alias("price"),
        )
    )
    window = (
        Window.partitionBy("sku")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    forward_filled = daily_prices.withColumns(
        {
            "price_date": F.max(F.when(F.col("price").isNotNull(), F.col("date"))).over(
                window
            ),
            "marketplace_price": F.last("price", ignorenulls=True).over(window),
        }
    )
    price_lookup = LookupTable(
        forward_filled.filter("asked").drop("asked", "price"), ["sku", "date"]
    )
    return price_lookup.join(sales, "left").withColumn(
        "rate_ratio", F.try_divide("rate", "marketplace_price")
    )


def monthly_price_index(detail: DataFrame) -> DataFrame:
    """Compute a monthly price index that controls for changes in the SKU mix.

    Fits log unit prices with SKU and month fixed effects. Spark eliminates the SKU effects, regardless
    of their number, leaving a linear system with one equation per month that is solved exactly.
    """
    log_price = F.log("amount") - F.log("quantity")
    sku_month_stats = materialize(
        filter_rows_with_sku(filter_dated_rows(filter_priced_lines(detail)))
        .groupBy("sku", month_start())
        .agg(F.count("*").alias("lines"), F.avg(log_price).alias("log_price"))
    )
    line_counts = dict(
        sorted(sku_month_stats.groupBy("month_start").sum("lines").collect())
    )
    months = list(line_counts)

    overlap = np.zeros((len(months), len(months)))
    residuals = np.zeros(len(months))
    for row in (
        _build_month_equations(sku_month_stats, months).collect() if months else []
    ):
        month_idx = months.index(row.month_start)
        overlap[month_idx], residuals[month_idx] = row.overlap.toArray(), row.excess
    effects = _solve_month_effects(
        overlap, residuals, np.array(list(line_counts.values()), dtype=float)
    )

    index_rows = [
        {
            "month_start": month,
            "line_count": line_counts[month],
            "price_index": np.exp(effect),
        }
        for month, effect in zip(months, effects)
    ]
    return create_local_dataframe(
        detail.sparkSession,
        index_rows,
        "month_start date, line_count bigint, price_index double",
    )


def _build_month_equations(sku_month_stats: DataFrame, months: list) -> DataFrame:
    """Sum, over each month's lines, the SKU's monthly line shares and the log-price residual from the SKU mean."""
    sku_stats = sku_month_stats.groupBy("sku").agg(
        F.collect_list(F.struct("month_start", "lines", "log_price")).alias("cells"),
        F.sum("lines").alias("sku_lines"),
        (F.sum(F.col("lines") * F.col("log_price")) / F.sum("lines")).alias(
            "sku_log_price"
        ),
    )
    month_shares = F.transform(
        F.lit(months),
        lambda month: F.coalesce(F.try_element_at("by_month", month), F.lit(0))
        / F.col("sku_lines"),
    )
    return (
        sku_stats.filter(F.size("cells") > 1)
        .withColumn("by_month", F.map_from_arrays("cells.month_start", "cells.lines"))
        .withColumn("shares", array_to_vector(month_shares))
        .select("shares", "sku_log_price", F.inline("cells"))
        .groupBy("month_start")
        .agg(
            Summarizer.sum(F.col("shares"), F.col("lines").cast("double")).alias(
                "overlap"
            ),
            F.sum(F.col("lines") * (F.col("log_price") - F.col("sku_log_price"))).alias(
                "excess"
            ),
        )
    )


def _solve_month_effects(
    overlap: np.ndarray, residuals: np.ndarray, line_counts: np.ndarray
) -> np.ndarray:
    """Solve each connected component of months that share SKUs, centring its line-weighted mean effect at 0."""
    adjacency = overlap - np.diag(np.diag(overlap))
    laplacian = np.diag(adjacency.sum(axis=1)) - adjacency
    effects = np.zeros(len(line_counts))
    solved = np.zeros(len(line_counts), dtype=bool)
    while not solved.all():
        component = frontier = np.arange(len(line_counts)) == solved.argmin()
        while frontier.any():
            frontier = (adjacency[frontier] > 0).any(axis=0) & ~component
            component = component | frontier
        free_indices = np.flatnonzero(component)[1:]
        effects[free_indices] = np.linalg.solve(
            laplacian[np.ix_(free_indices, free_indices)], residuals[free_indices]
        )
        effects[component] -= np.average(
            effects[component], weights=line_counts[component]
        )
        solved |= component
    return effects
