"""Forecast next month's unit sales per SKU using exponential smoothing."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.functions.dates import calendar_months_between
from hemline.functions.money import exact_sum
from hemline.operators.sales import filter_rows_with_sku
from hemline.runtime import materialize

log = logging.getLogger(__name__)

SMOOTHING_RATES = (0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)


def sku_demand_forecast(
    detail: DataFrame,
    month: date,
    rates: Sequence[float] = SMOOTHING_RATES,
    backtest_months: int = 3,
) -> DataFrame:
    """Forecast ``month`` for every SKU with earlier sales, alongside actual units for that month and the previous one.

    Each past month is weighted ``1 - rate`` times the month after it, and months without sales count
    as 0. Most SKUs sell too rarely to tune individually, so all share the rate with the lowest absolute
    error over the last ``backtest_months``. Sales in ``month`` are reported but don't affect the forecast.
    """
    months_ago, units = F.col("age"), F.col("units")
    monthly_units_df = (
        filter_rows_with_sku(detail)
        .filter(F.col("quantity") > 0)
        .groupBy("sku", calendar_months_between(F.lit(month), "date").alias("age"))
        .agg(exact_sum("quantity").alias("units"))
    )
    recent_units = [
        F.sum(F.when(months_ago == lag, units).otherwise(0.0))
        for lag in range(backtest_months + 1)
    ]
    initial_levels = [
        F.sum(
            F.when(
                months_ago > backtest_months,
                rate * F.pow(1 - rate, months_ago - backtest_months - 1) * units,
            ).otherwise(0.0)
        )
        for rate in rates
    ]
    sku_history_df = materialize(
        monthly_units_df.groupBy("sku")
        .agg(
            F.array(*recent_units).alias("recent"),
            F.array(*initial_levels).alias("levels"),
            F.max(months_ago).alias("age"),
        )
        .filter(months_ago > 0)
    )

    backtests = [
        _apply_exponential_smoothing(F.col("levels")[index], rate, backtest_months)
        for index, rate in enumerate(rates)
    ]
    errors = sku_history_df.agg(*(F.sum(error) for _, error in backtests)).first()
    best_index = min(range(len(rates)), key=lambda index: errors[index] or 0.0)
    log.info(
        "Forecasting %s with smoothing rate %s.", f"{month:%B %Y}", rates[best_index]
    )
    return sku_history_df.select(
        "sku",
        F.col("recent")[1].alias("last_month_quantity"),
        F.col("recent")[0].alias("actual_quantity"),
        backtests[best_index][0].alias("forecast_quantity"),
    )


def _apply_exponential_smoothing(
    level: Column, rate: float, backtest_months: int
) -> tuple[Column, Column]:
    """Update ``level`` over the backtest months and return the final forecast and the total absolute error."""
    error = F.lit(0.0)
    for lag in range(backtest_months, 0, -1):
        actual_units = F.col("recent")[lag]
        error += F.abs(actual_units - level)
        level = rate * actual_units + (1 - rate) * level
    return level, error
