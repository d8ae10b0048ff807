import math
import subprocess
import sys
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hemline.ml.boosted import (
    BoostingSettings,
    TrainingSet,
    feature_vector,
    aggregate_weighted_examples,
    partition_examples,
)
from hemline.ml.features import CATEGORY_MEAN, filter_complete_rows
from hemline.ml.tuning import SearchGrid
from hemline.plans import training
from hemline.queries import inputs, models
from hemline.queries.inputs import RUN_TIME
from hemline.sources.landing import read_landing
from hemline.sources.model_store import BOOSTED_MODEL_KIND, ModelStore
from hemline.sources.tables import Table
from tests.compare import assert_same_rows
from tests.samples import (
    NAN,
    make_detail_df,
    generate_training_rows,
    make_raw_orders,
    write_file,
)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return ModelStore(spark, str(tmp_path_factory.mktemp("models")))


@pytest.fixture(scope="module")
def trained(spark, store, usual_landing):
    """Train the production model with default settings on the full ``usual_landing`` feed."""
    return training.train_boosted(inputs.detail(spark, usual_landing), store, RUN_TIME)


@pytest.fixture(scope="module")
def scored(spark, trained, usual_landing):
    return trained.score_splits(inputs.detail(spark, usual_landing))


def test_scoring_distinct_feature_vectors_matches_per_row_scoring(trained, scored):
    model = trained.model
    df = scored.withColumnRenamed("prediction", "looked_up")
    per_row_df = model.trees.transform(
        model.encoding.join(df).withColumn("features", feature_vector(model.features))
    )
    assert (
        per_row_df.where(F.col("looked_up") == F.expm1("prediction")).count()
        == scored.count()
    )


def test_model_beats_category_mean_baseline_on_both_splits_and_saves_correct_metrics(
    store, trained, scored
):
    scored_pdf = scored.toPandas()
    saved_metrics = store.metrics(trained.folder)
    scored_pdf["target"] = scored_pdf.amount.map(math.log1p)
    train_pdf = scored_pdf[scored_pdf.split == "train"]
    scored_pdf["baseline"] = scored_pdf.category.map(
        train_pdf.groupby("category").target.mean()
    ).fillna(train_pdf.target.mean())
    assert scored_pdf.prediction.map(math.isfinite).all()
    for split, split_pdf in scored_pdf.groupby("split"):
        log_mse = (
            (split_pdf.prediction.map(math.log1p) - split_pdf.target) ** 2
        ).mean()
        assert log_mse < 0.7 * ((split_pdf.baseline - split_pdf.target) ** 2).mean()
        mse = ((split_pdf.prediction - split_pdf.amount) ** 2).mean()
        assert saved_metrics[f"{split}_mse"] == pytest.approx(mse)
        assert saved_metrics[f"{split}_r2"] == pytest.approx(
            1 - mse / split_pdf.amount.var(ddof=0)
        )
    assert saved_metrics["test_r2"] > 0
    assert (
        saved_metrics["target_transform"],
        store.load_boosted().trees.getNumTrees,
    ) == ("log1p", 200)


def test_predictions_are_unchanged_after_save_and_load(
    spark, store, scored, usual_landing
):
    rescored_df = (
        store.load_boosted()
        .predict(inputs.detail(spark, usual_landing))
        .where("scored AND amount > 0")
    )
    assert_same_rows(
        *(df.select("line_id", "prediction").collect() for df in (rescored_df, scored))
    )


def test_new_lines_are_scored_once_and_predictions_beat_mean_baseline(
    spark, store, trained, usual_landing, tmp_path
):
    updates_df = read_landing(spark, usual_landing, "marketplace_updates")
    predictions = Table(spark, str(tmp_path / "out"))
    assert (
        training.score_order_lines(updates_df, store, predictions)
        == updates_df.select("line_id").distinct().count()
    )
    scored_df = (
        predictions.read().join(updates_df, "line_id").where("scored AND amount > 0")
    )
    target = F.log1p("amount")
    log_mse, variance = scored_df.agg(
        F.avg((F.log1p("prediction") - target) ** 2), F.var_pop(target)
    ).first()
    assert log_mse < 0.5 * variance


def test_scores_only_lines_with_complete_features_and_known_category(
    spark, store, trained, tmp_path
):
    scorable = [{}, {"status": "Cancelled", "amount": None}, {"category": None}]
    unscorable = [
        {"category": "Cape"},
        {"qty": 0.0},
        {"qty": NAN},
        {"b2b": None},
        {"order_date": "soon"},
    ]
    predictions = Table(spark, str(tmp_path / "out"))
    training.score_order_lines(
        make_raw_orders(spark, *scorable, *unscorable), store, predictions
    )
    rows = predictions.read().orderBy("line_id").collect()
    assert [(row.scored, row.prediction is not None) for row in rows] == [
        (True, True)
    ] * 3 + [(False, False)] * 5
    assert rows[0].prediction == rows[1].prediction


def test_quantity_and_category_have_highest_importance(
    spark, store, trained, usual_landing
):
    ranking = (
        training.rank_features(inputs.detail(spark, usual_landing), store)
        .orderBy("position")
        .collect()
    )
    assert {row.feature for row in ranking[:2]} == {"quantity", CATEGORY_MEAN}
    assert sum(row.importance for row in ranking) == pytest.approx(1)


def test_loads_latest_complete_model(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.load_boosted()
    rows = [
        {"quantity": float(i % 3 + 1), "amount": 50.0 * (i % 3 + 1)} for i in range(60)
    ]
    model = TrainingSet(make_detail_df(spark, *rows)).fit(
        BoostingSettings(trees=1, row_share=1.0)
    )
    assert model.features == ["quantity"]
    latest_path = store.save_boosted(model, {}, RUN_TIME + timedelta(hours=1))
    write_file(tmp_path / f"{BOOSTED_MODEL_KIND}_20240715_000000" / "model.json", "{}")
    write_file(
        tmp_path / f"{BOOSTED_MODEL_KIND}_20990101_000000" / "metrics.json", "{}"
    )
    assert store.newest(BOOSTED_MODEL_KIND) == latest_path
    assert store.load_boosted().predict(
        make_detail_df(spark, {"quantity": 3.0})
    ).first().prediction == pytest.approx(150)


def test_training_fails_if_every_feature_is_constant(spark):
    with pytest.raises(ValueError, match="No feature varies"):
        TrainingSet(make_detail_df(spark, {"amount": 1.0}, {"amount": 2.0}))


def test_rows_with_identical_features_aggregate_to_one_weighted_example(spark):
    rows = [
        {"amount": math.e - 1},
        {"amount": math.e**3 - 1},
        {"date": date(2023, 5, 1), "amount": math.e - 1},
    ]
    examples_df = aggregate_weighted_examples(
        filter_complete_rows(make_detail_df(spark, *rows)), ["month"]
    )
    assert_same_rows(
        examples_df.select("month", "weight", "label").collect(),
        [(4, 2.0, 2.0), (5, 1.0, 1.0)],
    )


def test_tuning_selects_and_saves_candidate_with_lowest_validation_error(
    spark, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    grid = SearchGrid(depths=(1, 4), learning_rates=(0.5,), tree_counts=(1, 5), folds=2)
    trials, best = training.tune_boosted(
        make_detail_df(spark, *generate_training_rows(1500)), store, RUN_TIME, grid
    )
    candidates = [(trial.settings.depth, trial.settings.trees) for trial in trials]
    assert (len(candidates), candidates[0], candidates[-1]) == (4, (4, 5), (1, 1))
    assert store.load_boosted().trees.getNumTrees == 5 and best.metrics["test_r2"] > 0.9


def test_row_level_sampling_covers_every_feature_vector_in_one_tree(spark):
    rows = [
        {"quantity": float(quantity), "amount": 50.0 * quantity}
        for quantity in (1, 2, 3)
    ]
    model = TrainingSet(make_detail_df(spark, *rows * 1000)).fit(
        BoostingSettings(trees=1)
    )
    predictions_df = model.predict(make_detail_df(spark, *rows)).orderBy("line_id")
    assert [row.prediction for row in predictions_df.collect()] == pytest.approx(
        [50, 100, 150]
    )


def test_duplicate_rows_are_retained_and_evenly_partitioned(spark):
    duplicates_df = filter_complete_rows(make_detail_df(spark, *[{"line_id": 7}] * 30))
    examples_df = partition_examples(
        duplicates_df, ["quantity"], BoostingSettings(partitions=4)
    )
    assert sorted(
        size
        for _, size in examples_df.groupBy(F.spark_partition_id()).count().collect()
    ) == [7, 7, 8, 8]


def small_model_predictions(spark, partitions: int) -> list[float]:
    detail_df = make_detail_df(spark, *generate_training_rows(2000)).repartition(
        partitions
    )
    predictions_df = (
        TrainingSet(detail_df).fit(BoostingSettings(trees=4)).predict(detail_df)
    )
    return [
        round(row.prediction, 6) for row in predictions_df.orderBy("line_id").collect()
    ]


def test_model_is_independent_of_core_count_and_partitioning(spark):
    single_core_script = f"""
from hemline.runtime import build_session
from {__name__} import small_model_predictions
print(small_model_predictions(build_session(settings={{"spark.master": "local[1]"}}), partitions=3))
"""
    stdout = subprocess.check_output(
        [sys.executable, "-c", single_core_script],
        cwd=Path(__file__).parents[1],
        timeout=300,
    )
    assert stdout.decode().splitlines()[-1] == str(
        small_model_predictions(spark, partitions=11)
    )


@pytest.fixture
def shared_trees(monkeypatch, trained):
    """Make queries reuse the trees from ``trained`` instead of retraining the production model."""

    def get_pretrained_trees(_, settings):
        assert settings == BoostingSettings()
        return trained.model.trees

    monkeypatch.setattr("hemline.ml.boosted.grow_trees", get_pretrained_trees)


def test_model_query_scores_every_complete_row(
    spark, shared_trees, scored, usual_landing
):
    result_df = models.boosted_revenue_model(spark, usual_landing)
    assert result_df.dtypes == [
        ("line_id", "bigint"),
        ("split", "string"),
        ("amount", "double"),
        ("prediction", "double"),
    ]
    assert_same_rows(result_df.collect(), scored.select(*result_df.columns).collect())


def test_training_job_reports_saved_metrics(
    spark, shared_trees, trained, usual_landing
):
    num_categories = (
        inputs.detail(spark, usual_landing).select("category").distinct().count()
    )
    expected = (
        "SUCCESS",
        trained.metrics["test_r2"],
        trained.metrics["test_mse"],
        num_categories,
    )
    result_df = models.ml_full_run(spark, usual_landing)
    assert result_df.columns == [
        "status",
        "model_test_r2",
        "model_test_mse",
        "categories_analyzed",
    ]
    assert_same_rows(result_df.collect(), [expected])


def test_scoring_query_returns_predictions_only_for_scored_updates(
    spark, shared_trees, usual_landing
):
    result_df = models.score_with_saved_model(spark, usual_landing)
    update_ids_df = (
        read_landing(spark, usual_landing, "marketplace_updates")
        .select("line_id")
        .distinct()
    )
    assert result_df.dtypes == [
        ("line_id", "bigint"),
        ("scored", "boolean"),
        ("prediction", "double"),
    ]
    assert_same_rows(result_df.select("line_id").collect(), update_ids_df.collect())
    assert {
        (row.scored, row.prediction is not None) for row in result_df.collect()
    } == {(True, True), (False, False)}


def test_importance_query_ranks_every_feature_once(
    spark, shared_trees, trained, usual_landing
):
    ranking_pdf = (
        models.boosted_feature_importance(spark, usual_landing)
        .orderBy("position")
        .toPandas()
    )
    assert list(ranking_pdf) == [
        "feature",
        "importance",
        "log_mse_rise",
        "split_gain",
        "position",
    ]
    assert (
        sorted(ranking_pdf.feature) == sorted(trained.model.features)
        and ranking_pdf.importance.is_monotonic_decreasing
    )


def test_grid_includes_default_settings_and_best_trial_has_lowest_error(
    spark, usual_landing, monkeypatch
):
    grid, defaults = SearchGrid(), BoostingSettings()
    assert defaults.depth in grid.depths and defaults.trees in grid.tree_counts
    assert defaults.learning_rate in grid.learning_rates

    small_grid = SearchGrid(tree_counts=(2, 6))
    monkeypatch.setattr(
        training, "tune_boosted", partial(training.tune_boosted, grid=small_grid)
    )
    trials_pdf = (
        models.boosted_model_tuning(spark, usual_landing).orderBy("position").toPandas()
    )
    assert len(trials_pdf) == 8 and trials_pdf.log_mse.is_monotonic_increasing
    assert (
        list(trials_pdf.is_best)
        == list(trials_pdf.test_r2.notna())
        == [True] + [False] * 7
    )
