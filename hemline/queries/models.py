"""Queries for feature engineering, revenue models, demand forecasting and customer segmentation."""

from dataclasses import asdict
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hemline.ml import evaluation, features, forecast, linear, segments
from hemline.operators.sales import filter_priced_lines
from hemline.plans import training
from hemline.queries import inputs
from hemline.queries.views import MONTH_START, with_views
from hemline.runtime import run_concurrently, create_local_dataframe, new_work_folder
from hemline.sources.landing import read_landing
from hemline.sources.model_store import ModelStore
from hemline.sources.tables import Table

_SCORED_COLUMNS = ("line_id", "split", "amount", "prediction")


def _create_empty_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, new_work_folder(spark, "models"))


def training_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the detail table and read back the training input: lines with a positive quantity and amount."""
    table = inputs.create_empty_warehouse(spark).detail
    table.replace(inputs.detail(spark, sf_dir))
    return filter_priced_lines(table.read()).drop("order_id", "line_id")


def engineer_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the priced lines with their eight calendar and encoded categorical features."""
    feature_cols = [name for name in features.LINEAR_FEATURES if name != "quantity"]
    features_df = features.with_features(
        filter_priced_lines(inputs.detail(spark, sf_dir))
    )
    return features_df.select("line_id", "quantity", "amount", *feature_cols)


ENGINEERED_FEATURES_SQL = with_views("""
    SELECT line_id, quantity, amount, day_of_week, day_of_month, month, is_weekend,
           category_encoded, size_encoded, b2b_encoded, fulfilment_encoded
    FROM featured
""")


def category_target_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the target encoding lookup: the mean amount of priced lines per category."""
    return features.category_means(filter_priced_lines(inputs.detail(spark, sf_dir)))


CATEGORY_MEANS_SQL = with_views(
    "SELECT category, favg(amount) AS category_target_enc FROM priced GROUP BY category"
)


def target_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save each category's mean amount for later scoring and join it to the priced lines."""
    priced_df = filter_priced_lines(inputs.detail(spark, sf_dir))
    means_table = Table(spark, new_work_folder(spark, "category-encoding"))
    means_table.replace(features.category_means(priced_df))
    return features.category_encoding(means_table.read()).join(
        priced_df.select("line_id", "category")
    )


TARGET_ENCODING_SQL = with_views(
    "SELECT line_id, category, category_target_enc FROM featured"
)


def target_encode_train_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Target-encode the complete rows using category means from the train split only."""
    df = features.with_split(inputs.training_set(spark, sf_dir)).select(
        "line_id", "category", "amount", "split"
    )
    return features.category_encoding(
        features.category_means(features.filter_train_rows(df))
    ).join(df, "left")


def feature_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct values per feature and flag the constant features that training drops."""
    return features.feature_cardinality(
        features.build_target_encoded_rows(inputs.detail(spark, sf_dir))
    )


FEATURE_CARDINALITY_SQL = with_views(
    " UNION ALL ".join(
        f"SELECT '{name}' AS feature, count(DISTINCT {name}) AS distinct_values, distinct_values > 1 AS kept "
        "FROM complete"
        for name in features.ALL_FEATURES
    )
)


def feature_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the boosted model's input: a feature array and a log-transformed target per complete row."""
    return features.feature_matrix(inputs.detail(spark, sf_dir))


_NON_CONSTANT_FEATURES_SQL = ", ".join(
    f"CASE WHEN min({name}) OVER () < max({name}) OVER () THEN {name}::DOUBLE END"
    for name in features.BOOSTED_FEATURES
)

FEATURE_MATRIX_SQL = with_views(f"""
    SELECT line_id, list_filter(all_values, lambda value: value IS NOT NULL) AS features, ln(1 + amount) AS label
    FROM (SELECT *, [{_NON_CONSTANT_FEATURES_SQL}] AS all_values FROM complete)
""")


def train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign the complete rows to a reproducible random 80/20 train/test split."""
    return features.with_split(inputs.training_set(spark, sf_dir)).select(
        "line_id", "split"
    )


def baseline_regression_metrics(
    spark: SparkSession, sf_dir: str, first_test_day: date = date(2024, 4, 1)
) -> DataFrame:
    """Compute MSE and R-squared per split for the category-mean baseline, testing from ``first_test_day`` onward."""
    split_df = evaluation.with_time_split(
        inputs.training_set(spark, sf_dir), first_test_day
    )
    return evaluation.regression_metrics(evaluation.category_mean_baseline(split_df))


BASELINE_METRICS_SQL = with_views("""
    SELECT split, count(*) AS row_count, favg((amount - prediction) ^ 2) AS mse,
           CASE WHEN min(amount) < max(amount) THEN 1 - mse / var_pop(amount) END AS r2
    FROM (SELECT amount, if(date < '2024-04-01', 'train', 'test') AS split,
                 coalesce(avg(amount) FILTER (date < '2024-04-01') OVER (PARTITION BY category),
                          avg(amount) FILTER (date < '2024-04-01') OVER ()) AS prediction
          FROM complete)
    GROUP BY split
""")


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the drift of each month's feature distributions from those of the full training set."""
    return features.feature_drift(inputs.training_set(spark, sf_dir))


FEATURE_DRIFT_SQL = with_views(f"""
    WITH observed AS (
            SELECT {MONTH_START} AS month_start, feature, value
            FROM complete UNPIVOT (value FOR feature IN ({", ".join(features.DRIFT_FEATURES)}))),
        months AS (SELECT month_start, feature, count(*) AS row_count FROM observed GROUP BY ALL),
        overall AS (SELECT feature, value, count(*) / (SELECT count(*) FROM complete) AS share
                    FROM observed GROUP BY feature, value),
        monthly AS (SELECT month_start, feature, value, count(*) AS seen FROM observed GROUP BY ALL)
    SELECT month_start, feature, row_count, fsum(abs(coalesce(seen, 0) / row_count - share)) / 2 AS distance
    FROM months JOIN overall USING (feature) LEFT JOIN monthly USING (month_start, feature, value) GROUP BY ALL
""")


def linear_revenue_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save the linear model, then score the train and test splits."""
    detail_df = inputs.detail(spark, sf_dir)
    trained_model = training.train_linear(
        detail_df, _create_empty_store(spark), inputs.RUN_TIME
    )
    return trained_model.score_splits(detail_df).select(*_SCORED_COLUMNS)


def robust_revenue_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the coefficients of a linear model robust to outliers such as mistyped amounts and bulk lines."""
    terms = linear.fit_robust(inputs.training_set(spark, sf_dir)).terms()
    rows = [
        {"term": term, "coefficient": coefficient}
        for term, coefficient in terms.items()
    ]
    return create_local_dataframe(spark, rows, "term string, coefficient double")


def stored_model_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save the ordinary and robust linear models, then return their saved metrics for comparison."""
    store = _create_empty_store(spark)
    detail_df = inputs.detail(spark, sf_dir)
    training_tasks = [
        partial(training.train_linear, detail_df, store, inputs.RUN_TIME),
        partial(
            training.train_linear,
            detail_df,
            store,
            inputs.RUN_TIME + timedelta(hours=1),
            robust=True,
        ),
    ]
    run_concurrently(spark, training_tasks)
    return store.history()


def per_category_linear_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save one linear model per category, and return each model's fit metrics."""
    return training.train_per_category(
        inputs.detail(spark, sf_dir),
        Table(spark, new_work_folder(spark, "coefficients")),
    )


def linear_model_backtest(
    spark: SparkSession,
    sf_dir: str,
    first_month: date = date(2024, 1, 1),
    last_month: date = date(2024, 6, 1),
) -> DataFrame:
    """Backtest the linear model, returning each month's error after training on all earlier data."""
    return linear.backtest(inputs.training_set(spark, sf_dir), first_month, last_month)


def boosted_revenue_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save the boosted model, then score the train and test splits."""
    detail_df = inputs.detail(spark, sf_dir)
    trained_model = training.train_boosted(
        detail_df, _create_empty_store(spark), inputs.RUN_TIME
    )
    return trained_model.score_splits(detail_df).select(*_SCORED_COLUMNS)


def ml_full_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the detail table, run the full training job on it, and return the job summary."""
    warehouse = inputs.create_empty_warehouse(spark)
    warehouse.detail.replace(inputs.detail(spark, sf_dir))
    summary = training.run_training(
        spark, warehouse.root, new_work_folder(spark, "models"), inputs.RUN_TIME
    )
    return create_local_dataframe(
        spark,
        [asdict(summary)],
        "status string, model_test_r2 double, model_test_mse double, categories_analyzed bigint",
    )


def score_with_saved_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save the boosted model, then load it to score the marketplace updates."""
    store = _create_empty_store(spark)
    predictions_table = Table(spark, new_work_folder(spark, "predictions"))
    training.train_boosted(inputs.detail(spark, sf_dir), store, inputs.RUN_TIME)
    training.score_order_lines(
        read_landing(spark, sf_dir, "marketplace_updates"), store, predictions_table
    )
    return predictions_table.read()


def boosted_feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save the boosted model, then rank the saved model's features by importance."""
    store = _create_empty_store(spark)
    detail_df = inputs.detail(spark, sf_dir)
    training.train_boosted(detail_df, store, inputs.RUN_TIME)
    return training.rank_features(detail_df, store)


def boosted_model_tuning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank hyperparameter trials by cross-validation error, best first. Refit, save and test the best model."""
    trials, best_model = training.tune_boosted(
        inputs.detail(spark, sf_dir), _create_empty_store(spark), inputs.RUN_TIME
    )
    rows = [
        {
            **asdict(trial),
            **asdict(trial.settings),
            "position": rank,
            "is_best": rank == 1,
        }
        for rank, trial in enumerate(trials, 1)
    ]
    rows[0]["test_r2"] = best_model.metrics["test_r2"]
    return create_local_dataframe(
        spark,
        rows,
        "depth int, learning_rate double, trees int, log_mse double, log_mse_stddev double, "
        "position int, is_best boolean, test_r2 double",
    )


def sku_demand_forecast(
    spark: SparkSession, sf_dir: str, month: date = date(2024, 6, 1)
) -> DataFrame:
    """Forecast units per SKU for ``month``, alongside actuals for that month and the previous one."""
    return forecast.sku_demand_forecast(inputs.detail(spark, sf_dir), month)


def customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group international customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_segments(inputs.international(spark, sf_dir))
