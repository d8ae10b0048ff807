"""Build features for the revenue models from the detail table."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemline.functions.dates import month_start
from hemline.functions.money import exact_mean
from hemline.operators.cleaning import filter_dated_rows
from hemline.operators.joins import LookupTable
from hemline.operators.sales import filter_priced_lines
from hemline.runtime import create_local_dataframe, materialize

log = logging.getLogger(__name__)

# Label encodings for the main categories, sizes and fulfilment channels. Values without an exact match get 0.
CATEGORY_CODES = {"kurta": 1, "Set": 2, "Western Dress": 3, "Top": 4, "Blouse": 5}
SIZE_CODES = {"S": 1, "M": 2, "L": 3, "XL": 4, "XXL": 5, "3XL": 6, "Free": 7}
FULFILMENT_CODES = {"Amazon": 1}

CATEGORY_MEAN = "category_target_enc"

_CALENDAR_FEATURES = ("day_of_week", "day_of_month", "month", "is_weekend")
_ORDER_LINE_FEATURES = ("size_encoded", "b2b_encoded", "fulfilment_encoded", "quantity")

LINEAR_FEATURES = (*_CALENDAR_FEATURES, "category_encoded", *_ORDER_LINE_FEATURES)
BOOSTED_FEATURES = (*_CALENDAR_FEATURES, *_ORDER_LINE_FEATURES, CATEGORY_MEAN)
ALL_FEATURES = (*LINEAR_FEATURES, CATEGORY_MEAN)
DRIFT_FEATURES = ("category_encoded", *_ORDER_LINE_FEATURES)

TRAIN, TEST = "train", "test"

_SATURDAY = 5


def _encode_categorical(column: str, codes: Mapping[str, int]) -> Column:
    cases = " ".join(f"WHEN '{value}' THEN {code}" for value, code in codes.items())
    return F.expr(f"CASE {column} {cases} ELSE 0 END")


def with_features(detail: DataFrame) -> DataFrame:
    """Add the eight calendar and label-encoded features. Monday is day 0; ``is_weekend`` is 0 for null dates."""
    return detail.withColumns(
        {
            "day_of_week": F.weekday("date"),
            "day_of_month": F.dayofmonth("date"),
            "month": F.month("date"),
            "is_weekend": F.when(F.weekday("date") >= _SATURDAY, 1).otherwise(0),
            "category_encoded": _encode_categorical("category", CATEGORY_CODES),
            "size_encoded": _encode_categorical("size", SIZE_CODES),
            "b2b_encoded": F.col("b2b").cast("int"),
            "fulfilment_encoded": _encode_categorical("fulfilment", FULFILMENT_CODES),
        }
    )


def has_all_features() -> Column:
    """Return a predicate for scorable rows: positive ``quantity`` and non-null ``b2b`` and ``date``."""
    return F.expr("quantity > 0 AND b2b IS NOT NULL AND date IS NOT NULL")


def filter_complete_rows(detail: DataFrame) -> DataFrame:
    """Filter to priced lines with no missing features and add the feature columns for training."""
    return with_features(
        filter_dated_rows(filter_priced_lines(detail)).filter(has_all_features())
    )


def deterministic_uniform(seed: int) -> Column:
    """Hash the seed and ``line_id`` to a uniform value in [0, 1), independent of partitioning and row order."""
    return F.pmod(F.xxhash64(F.lit(seed), "line_id"), F.lit(2**30)) / 2**30


def with_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add a reproducible random ``split`` column with the value 'train' or 'test'."""
    return df.withColumn(
        "split",
        F.when(deterministic_uniform(seed) < test_fraction, TEST).otherwise(TRAIN),
    )


def filter_train_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose ``split`` is 'train'."""
    return df.filter(F.col("split") == TRAIN)


def category_means(df: DataFrame) -> DataFrame:
    """Compute the target encoding: the unsmoothed mean amount per category."""
    return df.groupBy("category").agg(exact_mean("amount").alias(CATEGORY_MEAN))


def category_encoding(means_df: DataFrame) -> LookupTable:
    """Wrap :func:`category_means` output in a lookup table. Unknown categories get null from a left join."""
    return LookupTable(means_df, ["category"])


def log_amount() -> Column:
    """Return the boosted model's target. The log transform keeps bulk order lines from dominating the fit."""
    return F.log1p("amount")


def select_non_constant_features(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Return the features with more than one distinct value, in order. Raise ``ValueError`` if there are none."""
    non_constant_flags = df.agg(
        *(F.min(name) < F.max(name) for name in features)
    ).first()
    return check_selected_features(
        [name for name, flag in zip(features, non_constant_flags) if flag], features
    )


def check_selected_features(selected: list[str], features: Sequence[str]) -> list[str]:
    """Log which ``features`` were selected or dropped as constant. Raise ``ValueError`` if none were selected."""
    if not selected:
        raise ValueError(
            "No feature varies over the training rows, so there is nothing to learn from."
        )
    log.info(
        "Features kept: %s. Dropped as constant: %s.",
        selected,
        [name for name in features if name not in selected],
    )
    return selected


def build_target_encoded_rows(detail: DataFrame) -> DataFrame:
    """Join the complete rows to their category's mean amount, computed over all priced lines."""
    return category_encoding(category_means(filter_priced_lines(detail))).join(
        filter_complete_rows(detail)
    )


def feature_matrix(detail: DataFrame) -> DataFrame:
    """Build the boosted model's input: an array of non-constant features and a ``label`` per complete row."""
    encoded_df = build_target_encoded_rows(detail)
    features = F.array(
        *select_non_constant_features(encoded_df, BOOSTED_FEATURES)
    ).cast("array<double>")
    return encoded_df.select(
        "line_id", features.alias("features"), log_amount().alias("label")
    )


def _value_counts(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Count rows per ``keys``, feature and value, pre-aggregating to limit the fan-out of the unpivot."""
    combinations_df = df.groupBy(*keys, *features).agg(F.count("*").alias("rows"))
    unpivoted_df = combinations_df.unpivot(
        [*keys, "rows"], list(features), "feature", "value"
    )
    return unpivoted_df.groupBy(*keys, "feature", "value").agg(
        F.sum("rows").alias("rows")
    )


def feature_cardinality(
    df: DataFrame, features: Sequence[str] = ALL_FEATURES
) -> DataFrame:
    """Return each feature's exact distinct count and whether training would keep it."""
    feature_names_df = create_local_dataframe(
        df.sparkSession, [{"feature": name} for name in features], "feature string"
    )
    return (
        _value_counts(df, [], features)
        .unionByName(feature_names_df, allowMissingColumns=True)
        .groupBy("feature")
        .agg(F.count("value").alias("distinct_values"))
        .withColumn("kept", F.col("distinct_values") > 1)
    )


def feature_drift(df: DataFrame, features: Sequence[str] = DRIFT_FEATURES) -> DataFrame:
    """Compute the total variation ``distance`` between each feature's monthly and overall distributions.

    Both distributions sum to 1, so half their L1 distance equals the sum of the positive differences
    (monthly minus overall). Values absent from a month therefore need no rows.
    """
    counts_df = materialize(
        _value_counts(df.select(month_start(), *features), ["month_start"], features)
    )
    monthly_totals_df = (
        counts_df.groupBy("month_start", "feature")
        .agg(F.sum("rows").alias("row_count"))
        .withColumn("all_rows", F.sum("row_count").over(Window.partitionBy("feature")))
    )
    overall_counts_df = counts_df.withColumn(
        "overall", F.sum("rows").over(Window.partitionBy("feature", "value"))
    )
    frequency_diff = F.col("rows") / F.col("row_count") - F.col("overall") / F.col(
        "all_rows"
    )
    # monthly_totals_df has at most 1,200 rows per feature, so it is safe to broadcast.
    return (
        overall_counts_df.join(
            F.broadcast(monthly_totals_df), ["month_start", "feature"]
        )
        .groupBy("month_start", "feature", "row_count")
        .agg(F.sum(F.greatest(frequency_diff, F.lit(0.0))).alias("distance"))
    )
