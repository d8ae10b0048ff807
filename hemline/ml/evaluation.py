"""Regression metrics for predicted amounts, and a baseline to compare models against."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.functions.money import exact_mean
from hemline.ml.features import TEST, TRAIN, filter_train_rows
from hemline.operators.joins import LookupTable


def regression_metrics(
    predictions_df: DataFrame, keys: Sequence[str] = ("split",)
) -> DataFrame:
    """Compute ``row_count``, ``mse`` and ``r2`` of ``prediction`` against ``amount`` per group.

    ``r2`` is null for a group whose amounts are all equal.
    """
    error = F.col("amount") - F.col("prediction")
    mse = F.avg(error * error)
    r2 = F.when(
        F.min("amount") < F.max("amount"), 1 - F.try_divide(mse, F.var_pop("amount"))
    )
    return predictions_df.groupBy(*keys).agg(
        F.count("*").alias("row_count"), mse.alias("mse"), r2.alias("r2")
    )


def aggregate_amount_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and compute the ``amount`` statistics needed for regression metrics."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("lines"),
        F.avg("amount").alias("amount"),
        F.var_pop("amount").alias("variance"),
        F.min("amount").alias("lowest"),
        F.max("amount").alias("highest"),
    )


def regression_metrics_from_stats(
    stats_df: DataFrame, keys: Sequence[str] = ("split",)
) -> DataFrame:
    """Compute :func:`regression_metrics` from :func:`aggregate_amount_stats` rows, each with one ``prediction``."""

    def mean_square(deviation: str) -> Column:
        return F.expr(f"sum(lines * (pow({deviation}, 2) + variance)) / sum(lines)")

    mse = mean_square("amount - prediction")
    variance = mean_square("amount") - F.expr(
        "pow(sum(lines * amount) / sum(lines), 2)"
    )
    r2 = F.when(F.min("lowest") < F.max("highest"), 1 - F.try_divide(mse, variance))
    return stats_df.groupBy(*keys).agg(
        F.sum("lines").alias("row_count"), mse.alias("mse"), r2.alias("r2")
    )


def collect_metrics_by_split(metrics_df: DataFrame) -> dict[str, float | None]:
    """Collect ``train_mse``, ``test_mse``, ``train_r2`` and ``test_r2``, using ``None`` for an empty split."""
    metrics_by_split = {row.split: row.asDict() for row in metrics_df.collect()}
    return {
        f"{split}_{name}": metrics_by_split.get(split, {}).get(name)
        for name in ("mse", "r2")
        for split in (TRAIN, TEST)
    }


def with_time_split(df: DataFrame, first_test_day: date) -> DataFrame:
    """Add a chronological train/test ``split``, mirroring real use: train on past data and test on later data."""
    return df.withColumn(
        "split", F.when(F.col("date") < first_test_day, TRAIN).otherwise(TEST)
    )


def category_mean_baseline(df: DataFrame) -> DataFrame:
    """Predict each category's mean training amount, falling back to the overall mean for unseen categories."""
    stats_df = (
        filter_train_rows(df)
        .groupBy("category")
        .agg(exact_mean("amount").alias("mean"), F.count("*").alias("lines"))
    )
    means = LookupTable(stats_df, ["category"])
    overall_mean = means.table.agg(
        F.sum(F.col("mean") * F.col("lines")) / F.sum("lines")
    ).first()[0]
    prediction = F.coalesce("mean", F.lit(overall_mean))
    return means.join(df, "left").select(*df.columns, prediction.alias("prediction"))
