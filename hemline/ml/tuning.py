"""Tune the boosted model's depth, learning rate and number of trees by cross-validation."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from statistics import fmean, pstdev

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.ml.boosted import BoostingSettings, feature_vector, partition_examples
from hemline.ml.boosting import train_boosted_trees
from hemline.ml.evaluation import aggregate_amount_stats
from hemline.ml.features import (
    BOOSTED_FEATURES,
    category_encoding,
    category_means,
    filter_complete_rows,
    deterministic_uniform,
    log_amount,
    filter_train_rows,
    select_non_constant_features,
    with_split,
)
from hemline.runtime import run_concurrently, materialize, materialize_with_metric


@dataclass(frozen=True)
class SearchGrid:
    """The hyperparameter grid to search, which includes the default model's settings.

    Each depth and learning rate pair trains one model per fold, and a fold's models share passes over the
    data. Smaller tree counts need no extra training.
    """

    depths: Sequence[int] = (3, 6)
    learning_rates: Sequence[float] = (0.1, 0.3)
    tree_counts: Sequence[int] = (10, 25, 50, 100, 150, 200)
    folds: int = 3


@dataclass(frozen=True)
class Trial:
    """One candidate's validation MSE on log amounts, as a mean and standard deviation across folds."""

    settings: BoostingSettings
    log_mse: float
    log_mse_stddev: float


@dataclass(frozen=True)
class _Fold:
    """Training (``fitted``) and validation (``held_out``) data for one fold.

    ``held_out`` has one row per distinct feature vector; ``scatter`` is the label variance within those groups.
    """

    fitted: DataFrame
    held_out: DataFrame
    scatter: float

    def error_curves(self, candidates: Sequence[BoostingSettings]) -> list[list[float]]:
        """Return each candidate's validation MSE after each tree, so that one fit covers all smaller tree counts."""
        curves = (
            model.evaluateEachIteration(self.held_out, "squared")
            for model in train_boosted_trees(self.fitted, candidates)
        )
        return [[error + self.scatter for error in curve] for curve in curves]


def cross_validate(
    detail: DataFrame,
    grid: SearchGrid = SearchGrid(),
    base_settings: BoostingSettings = BoostingSettings(),
) -> list[Trial]:
    """Cross-validate every combination in ``grid`` and return the trials, best first.

    Only the train split is used, so the test split gives an unbiased evaluation of the selected model. Each
    fold fits its category encoding on its own training rows. Folds run concurrently and share
    ``base_settings.partitions`` tasks.
    """
    spark = detail.sparkSession
    rows = filter_train_rows(with_split(filter_complete_rows(detail)))
    rows = rows.withColumn(
        "fold", F.floor(deterministic_uniform(base_settings.seed + 1) * grid.folds)
    )
    fold_settings = replace(
        base_settings, partitions=math.ceil(base_settings.partitions / grid.folds)
    )
    folds = run_concurrently(
        spark,
        [
            partial(_prepare_fold, rows, number, fold_settings)
            for number in range(grid.folds)
        ],
    )
    candidates = [
        replace(
            base_settings, depth=depth, learning_rate=rate, trees=max(grid.tree_counts)
        )
        for depth, rate in product(
            sorted(grid.depths, reverse=True), grid.learning_rates
        )
    ]
    curves = run_concurrently(
        spark, [partial(fold.error_curves, candidates) for fold in folds]
    )

    trials = []
    for settings, fold_curves in zip(candidates, zip(*curves)):
        for tree_count in grid.tree_counts:
            errors = [curve[tree_count - 1] for curve in fold_curves]
            trials.append(
                Trial(
                    replace(settings, trees=tree_count), fmean(errors), pstdev(errors)
                )
            )
    return sorted(
        trials,
        key=lambda trial: (trial.log_mse, trial.settings.trees, trial.settings.depth),
    )


def _prepare_fold(rows: DataFrame, number: int, settings: BoostingSettings) -> _Fold:
    rows = rows.withColumn("held_out", F.col("fold") == number)
    encoding = category_encoding(category_means(rows.filter(~F.col("held_out"))))
    encoded_df = materialize(
        encoding.join(rows).select("line_id", "held_out", "amount", *BOOSTED_FEATURES),
        as_table=True,
    )
    train_df = encoded_df.filter(~F.col("held_out"))
    validation_df = encoded_df.filter("held_out")
    if validation_df.isEmpty():
        raise ValueError("There are too few training rows to fill every fold.")
    features = select_non_constant_features(train_df, BOOSTED_FEATURES)
    amount_stats = aggregate_amount_stats(
        validation_df.withColumn("amount", log_amount()), features
    )
    eval_df = amount_stats.repartition(settings.partitions, *features).select(
        feature_vector(features).alias("features"),
        F.col("amount").alias("label"),
        F.col("lines").cast("double").alias("weight"),
        "variance",
    )
    eval_df, within_group_variance = materialize_with_metric(
        eval_df, F.expr("sum(weight * variance) / sum(weight)")
    )
    return _Fold(
        partition_examples(train_df, features, settings), eval_df, within_group_variance
    )
