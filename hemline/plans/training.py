"""Train, evaluate and save the revenue models, score new lines, and export category statistics."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hemline.ml import linear
from hemline.ml.boosted import BoostedModel, BoostingSettings, TrainingSet
from hemline.ml.evaluation import collect_metrics_by_split, regression_metrics
from hemline.ml.features import filter_complete_rows, filter_train_rows, with_split
from hemline.ml.importance import feature_importance
from hemline.ml.linear import LinearModel
from hemline.ml.tuning import SearchGrid, Trial, cross_validate
from hemline.operators.cleaning import normalize_order_lines
from hemline.operators.joins import LookupTable
from hemline.operators.reports import category_stats
from hemline.operators.sales import sales_detail
from hemline.plans.etl import SUCCESS
from hemline.runtime import run_concurrently, materialize
from hemline.sources.archives import write_csv
from hemline.sources.database import Database
from hemline.sources.model_store import ModelStore
from hemline.sources.tables import Table
from hemline.sources.warehouse import DETAIL_TABLE, read_warehouse_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainedModel:
    """A fitted model with its artifact directory and metrics."""

    model: BoostedModel | LinearModel
    folder: str
    metrics: dict[str, Any]

    def score_splits(self, detail: DataFrame) -> DataFrame:
        """Return the complete rows with ``split`` and ``prediction`` columns added."""
        return self.model.predict(with_split(filter_complete_rows(detail)))


@dataclass(frozen=True)
class TrainingSummary:
    """The saved model's test metrics, computed on rupee amounts, and the number of categories exported."""

    status: str
    model_test_r2: float | None
    model_test_mse: float | None
    categories_analyzed: int
    run_time: str


def run_training(
    spark: SparkSession,
    warehouse: str | Database,
    output_root: str,
    run_time: datetime,
    settings: BoostingSettings = BoostingSettings(),
) -> TrainingSummary:
    """Train the boosted model and export category statistics from the detail table in a directory or database."""
    detail = read_warehouse_table(spark, warehouse, DETAIL_TABLE)
    steps = [
        partial(
            train_boosted, detail, ModelStore(spark, output_root), run_time, settings
        ),
        partial(export_category_stats, detail, output_root, run_time.date()),
    ]
    trained_model, statistics = run_concurrently(spark, steps)
    metrics = trained_model.metrics
    n_categories = statistics.count()
    summary = TrainingSummary(
        SUCCESS,
        metrics["test_r2"],
        metrics["test_mse"],
        n_categories,
        run_time.isoformat(),
    )
    log.info("%s", summary)
    return summary


def train_boosted(
    detail: DataFrame,
    store: ModelStore,
    run_time: datetime,
    settings: BoostingSettings = BoostingSettings(),
    encode_on_train_only: bool = False,
) -> TrainedModel:
    """Fit boosted trees on log amounts, evaluate in rupees, and save the model with its metrics."""
    dataset = TrainingSet(detail, encode_on_train_only)
    model = dataset.fit(settings)
    metrics = _build_metrics_record(
        model.measure(dataset.lists),
        model.features,
        "GradientBoostedTrees",
        "log1p",
        run_time,
    )
    metrics["settings"] = asdict(settings)
    return TrainedModel(model, store.save_boosted(model, metrics, run_time), metrics)


def tune_boosted(
    detail: DataFrame,
    store: ModelStore,
    run_time: datetime,
    grid: SearchGrid = SearchGrid(),
    base: BoostingSettings = BoostingSettings(),
) -> tuple[list[Trial], TrainedModel]:
    """Cross-validate ``grid``, then refit on the full train split with the best settings and save that model."""
    trials = cross_validate(detail, grid, base)
    return trials, train_boosted(
        detail, store, run_time, trials[0].settings, encode_on_train_only=True
    )


def train_linear(
    detail: DataFrame,
    store: ModelStore,
    run_time: datetime,
    test_share: float = 0.2,
    robust: bool = False,
) -> TrainedModel:
    """Fit, evaluate and save the linear model. With ``test_share=0`` it trains on every complete row."""
    dataset = with_split(filter_complete_rows(detail), test_share)
    fit, model_type = (
        (linear.fit_robust, "HuberRegression")
        if robust
        else (linear.fit_linear, "LinearRegression")
    )
    model = fit(filter_train_rows(dataset))
    metrics = _build_metrics_record(
        regression_metrics(model.predict(dataset)),
        list(model.weights),
        model_type,
        "none",
        run_time,
    )
    return TrainedModel(model, store.save_linear(model, metrics, run_time), metrics)


def train_per_category(detail: DataFrame, coefficients: Table) -> DataFrame:
    """Fit one linear model per category, save the coefficients, and return goodness-of-fit metrics."""
    complete_rows = filter_complete_rows(detail)
    category_models = LookupTable(linear.fit_per_category(complete_rows), ["category"])
    coefficients.replace(linear.category_coefficients(category_models.table))
    return linear.category_fit_quality(complete_rows, category_models)


def rank_features(detail: DataFrame, store: ModelStore) -> DataFrame:
    """Rank the latest boosted model's features by importance."""
    return feature_importance(store.load_boosted(), detail)


def score_order_lines(feed: DataFrame, store: ModelStore, predictions: Table) -> int:
    """Score each distinct raw order line with the latest boosted model, regardless of status or amount."""
    input_cols = (
        "line_id",
        "date",
        "category",
        "size",
        "quantity",
        "fulfilment",
        "b2b",
    )
    lines = materialize(
        sales_detail(normalize_order_lines(feed)).select(*input_cols).distinct()
    )
    return predictions.replace(
        store.load_boosted().predict(lines).select("line_id", "scored", "prediction")
    )


def export_category_stats(
    detail: DataFrame, output_root: str, run_date: date
) -> DataFrame:
    """Write the ranked category statistics as CSV to ``category_stats_{YYYYMMDD}`` and return them."""
    statistics = materialize(category_stats(detail))
    write_csv(statistics, f"{output_root}/category_stats_{run_date:%Y%m%d}")
    return statistics


def _build_metrics_record(
    metrics_df: DataFrame,
    features: Sequence[str],
    model_type: str,
    target_transform: str,
    run_time: datetime,
) -> dict[str, Any]:
    split_metrics = collect_metrics_by_split(metrics_df)
    log.info("%s: %s", model_type, split_metrics)
    return {
        **split_metrics,
        "features": list(features),
        "model_type": model_type,
        "target_transform": target_transform,
        "timestamp": run_time.isoformat(),
    }
