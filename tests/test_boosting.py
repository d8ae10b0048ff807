import gc
from dataclasses import replace
from itertools import combinations
from unittest.mock import Mock, patch

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Observation
from pyspark.sql import functions as F

from hemline.ml import boosted, boosting, histograms, tuning
from hemline.ml.boosted import TrainingSet, feature_vector, partition_examples
from hemline.ml.boosting import BoostingSettings, train_boosted_trees
from hemline.ml.features import filter_complete_rows, filter_train_rows
from hemline.ml.importance import feature_importance
from hemline.plans import training
from hemline.queries.inputs import RUN_TIME
from hemline.sources.model_store import ModelStore
from hemline.sources.tables import Table
from hemline.sources.warehouse import Warehouse
from tests.samples import make_detail_df, make_raw_orders

THREE_QUANTITY_ROWS = [
    {"quantity": float(i % 3 + 1), "amount": 50.0 * (i % 3 + 1) + i / 1000}
    for i in range(3000)
]


@pytest.fixture
def aggregated(monkeypatch) -> list[list[int]]:
    """Record, for each trained tree, the weights of the rows aggregated to build its levels."""
    weights, grow_levels = [], boosting._grow_levels

    def grow_levels_spy(sampled_rdd, *args):
        weights.append(sampled_rdd.flatMap(lambda block: block[1].tolist()).collect())
        grow_levels(sampled_rdd, *args)

    monkeypatch.setattr(boosting, "_grow_levels", grow_levels_spy)
    return weights


def noisy_examples(spark):
    return spark.range(0, 3000, numPartitions=2).selectExpr(
        "array(id % 7 + 1D, id % 11 + 1D, id div 600 + 1D) AS features",
        "sin(id % 7) * (id % 11) + sqrt(id div 600) + hash(id) / 4e9 AS label",
        "id % 3 + 1D AS weight",
        "xxhash64(id) AS key",
    )


def with_vectors(examples_df):
    return examples_df.withColumn("features", array_to_vector("features"))


def collect_predictions(trees, examples_df) -> list[float]:
    return [
        row.prediction
        for row in trees.transform(with_vectors(examples_df))
        .select("prediction")
        .collect()
    ]


def test_tree_levels_aggregate_one_row_per_feature_vector_after_row_sampling(
    spark, aggregated
):
    training_set = TrainingSet(make_detail_df(spark, *THREE_QUANTITY_ROWS))
    training_set.fit(BoostingSettings(trees=4))
    assert np.shape(aggregated) == (4, 3) and len(set(map(tuple, aggregated))) == 4
    assert np.sum(aggregated, axis=1) / filter_train_rows(
        training_set.lines
    ).count() == pytest.approx(0.8, abs=0.03)


def test_predictions_and_importances_match_mllib_without_sampling(spark):
    examples_df = noisy_examples(spark)
    [trees] = train_boosted_trees(
        examples_df,
        [BoostingSettings(trees=12, depth=3, row_share=1.0, feature_share=1.0)],
    )
    expected = GBTRegressor(
        weightCol="weight", maxIter=12, maxDepth=3, stepSize=0.1
    ).fit(with_vectors(examples_df))
    assert collect_predictions(trees, examples_df) == pytest.approx(
        collect_predictions(expected, examples_df), abs=1e-5
    )
    assert trees.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray(), abs=1e-5
    )


def test_feature_with_more_values_than_bins_is_split_next_to_its_mode(spark):
    values_df = spark.range(0, 5000, numPartitions=2).selectExpr(
        "id", "IF(id < 4950, 0D, id) AS x"
    )
    examples_df = values_df.selectExpr(
        "array(x) AS features",
        "sign(x) AS label",
        "1D AS weight",
        "xxhash64(id) AS key",
    )
    [trees] = train_boosted_trees(examples_df, [BoostingSettings(trees=1, bins=8)])
    assert collect_predictions(trees, examples_df) == pytest.approx(
        [0] * 4950 + [1] * 50
    )


def test_boosting_rejects_empty_input_and_invalid_settings(spark):
    examples_df = noisy_examples(spark)
    settings = BoostingSettings(trees=1)
    with pytest.raises(ValueError, match="no training rows"):
        train_boosted_trees(examples_df.limit(0), [settings])
    with pytest.raises(ValueError, match="can't be grown"):
        train_boosted_trees(examples_df, [replace(settings, row_share=0.0)])
    with pytest.raises(ValueError, match="differ only"):
        train_boosted_trees(examples_df, [settings, replace(settings, seed=1)])


def test_candidates_in_a_fold_share_one_pass_per_tree(spark, aggregated):
    grid = tuning.SearchGrid(tree_counts=(1, 3), folds=2)
    assert (
        len(tuning.cross_validate(make_detail_df(spark, *THREE_QUANTITY_ROWS), grid))
        == 8
    )
    assert np.shape(aggregated) == (grid.folds * 3, 3)


def test_candidate_validation_error_matches_standalone_training_and_per_row_scoring(
    spark,
):
    df = filter_complete_rows(make_detail_df(spark, *THREE_QUANTITY_ROWS)).selectExpr(
        "*", "line_id % 2 AS fold"
    )
    candidates = [
        BoostingSettings(trees=2, depth=1, learning_rate=0.3),
        BoostingSettings(trees=2),
    ]
    fold = tuning._prepare_fold(df, 0, candidates[0])
    validation_df = df.filter("fold = 0").withColumn(
        "features", feature_vector(["quantity"])
    )
    for settings, curve in zip(candidates, fold.error_curves(candidates), strict=True):
        scored_df = train_boosted_trees(fold.fitted, [settings])[0].transform(
            validation_df
        )
        assert curve[-1] == pytest.approx(
            scored_df.selectExpr("avg(pow(prediction - log1p(amount), 2))").first()[0]
        )


def test_training_job_fits_trees_on_aggregated_warehouse_rows(
    spark, aggregated, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.detail.replace(make_detail_df(spark, *THREE_QUANTITY_ROWS))
    summary = training.run_training(
        spark,
        warehouse.root,
        str(tmp_path / "out"),
        RUN_TIME,
        BoostingSettings(trees=2),
    )
    assert np.shape(aggregated) == (2, 3) and summary.model_test_r2 > 0.99


def test_saved_model_trained_on_aggregates_ranks_predictive_feature_first(
    spark, aggregated, tmp_path
):
    detail_df = make_detail_df(
        spark,
        *({**row, "b2b": i % 2 == 0} for i, row in enumerate(THREE_QUANTITY_ROWS)),
    )
    store = ModelStore(spark, str(tmp_path))
    training.train_boosted(detail_df, store, RUN_TIME, BoostingSettings(trees=2))
    top_ranked = training.rank_features(detail_df, store).filter("position = 1").first()
    assert np.shape(aggregated) == (2, 6)
    assert (
        top_ranked.feature == "quantity"
        and min(top_ranked.importance, top_ranked.split_gain) > 0.99
    )


def test_saved_model_scores_new_lines_without_retraining(spark, aggregated, tmp_path):
    store = ModelStore(spark, str(tmp_path / "models"))
    predictions = Table(spark, str(tmp_path / "out"))
    training.train_boosted(
        make_detail_df(spark, *THREE_QUANTITY_ROWS),
        store,
        RUN_TIME,
        BoostingSettings(trees=2),
    )
    training.score_order_lines(
        make_raw_orders(spark, {"qty": 2.0, "amount": None}), store, predictions
    )
    assert np.shape(aggregated) == (
        2,
        3,
    ) and predictions.read().first().prediction == pytest.approx(101.5, abs=0.2)


@pytest.mark.parametrize("depth, jobs", [(5, 3), (6, 3)])
def test_growing_two_levels_per_job_matches_one_level_per_job(
    spark, monkeypatch, depth, jobs
):
    examples_df = noisy_examples(spark)
    settings = BoostingSettings(trees=3, depth=depth, feature_share=0.5)
    with patch.object(
        RDD, "treeReduce", autospec=True, side_effect=RDD.treeReduce
    ) as tree_reduce_spy:
        [two_level_model] = train_boosted_trees(examples_df, [settings])
        assert tree_reduce_spy.call_count == 1 + settings.trees * jobs
        tree_reduce_spy.reset_mock()
        monkeypatch.setattr(boosting, "_PAIR_CELLS", 0)
        [one_level_model] = train_boosted_trees(examples_df, [settings])
        assert tree_reduce_spy.call_count == 1 + settings.trees * depth
    monkeypatch.setattr(boosting, "_PAIR_CELLS", 1000)
    [mixed_model] = train_boosted_trees(examples_df, [settings])
    assert (
        collect_predictions(two_level_model, examples_df)
        == collect_predictions(one_level_model, examples_df)
        == collect_predictions(mixed_model, examples_df)
    )


def test_sampling_for_ten_trees_in_one_pass_matches_per_tree_sampling(
    spark, monkeypatch
):
    examples_df = noisy_examples(spark).coalesce(1)
    settings = BoostingSettings(trees=12, depth=2)
    pass_count = spark.sparkContext.accumulator(0)
    draw_lines = histograms.draw_lines

    def draw_lines_spy(block, **kwargs):
        pass_count.add(1)
        return draw_lines(block, **kwargs)

    with patch.object(histograms, "draw_lines", draw_lines_spy):
        [batched_model] = train_boosted_trees(examples_df, [settings])
    assert pass_count.value == 2
    monkeypatch.setattr(boosting, "_TREES_PER_UPDATE", 1)
    assert collect_predictions(batched_model, examples_df) == collect_predictions(
        train_boosted_trees(examples_df, [settings])[0], examples_df
    )


def test_permutation_importance_scores_each_distinct_feature_vector_once(spark):
    detail_df = make_detail_df(
        spark,
        *({**row, "b2b": i % 2 == 0} for i, row in enumerate(THREE_QUANTITY_ROWS)),
    )
    model = TrainingSet(detail_df).fit(BoostingSettings(trees=1))
    observation = Observation()
    trees_spy = Mock(featureImportances=model.trees.featureImportances)
    trees_spy.transform = lambda vectors_df: model.trees.transform(
        vectors_df.observe(observation, F.count("*").alias("lists"))
    )
    ranking = (
        feature_importance(replace(model, trees=trees_spy), detail_df)
        .orderBy("position")
        .collect()
    )
    assert observation.get == {"lists": 6}
    assert [row.feature for row in ranking] == ["quantity", "b2b_encoded"] and ranking[
        0
    ].importance > 0.99


def test_saved_model_scores_new_lines_using_both_levels_grown_in_one_job(
    spark, tmp_path
):
    amounts = {
        (1.0, False): 50.0,
        (1.0, True): 70.0,
        (2.0, False): 400.0,
        (2.0, True): 300.0,
    }
    rows = [
        {"quantity": quantity, "b2b": b2b, "amount": amount}
        for (quantity, b2b), amount in amounts.items()
    ]
    store = ModelStore(spark, str(tmp_path / "models"))
    predictions = Table(spark, str(tmp_path / "out"))
    with patch.object(
        RDD, "treeReduce", autospec=True, side_effect=RDD.treeReduce
    ) as tree_reduce_spy:
        training.train_boosted(
            make_detail_df(spark, *rows * 30),
            store,
            RUN_TIME,
            BoostingSettings(trees=1, depth=2),
        )
    assert tree_reduce_spy.call_count == 2
    feed_df = make_raw_orders(
        spark,
        *({"qty": quantity, "b2b": b2b, "amount": None} for quantity, b2b in amounts),
    )
    training.score_order_lines(feed_df, store, predictions)
    scored_rows = predictions.read().orderBy("line_id").collect()
    assert [row.prediction for row in scored_rows] == pytest.approx(
        list(amounts.values())
    )


def test_features_are_emitted_once_per_distinct_vector_not_per_row(spark):
    examples_df = partition_examples(
        filter_complete_rows(make_detail_df(spark, *THREE_QUANTITY_ROWS)),
        ["quantity"],
        BoostingSettings(),
    )
    assert examples_df.agg(F.count("features"), F.sum("weight")).first() == (3, 3000)


@pytest.mark.parametrize(
    "counted, colliding", [(False, False), (True, False), (True, True)]
)
def test_run_encoded_features_train_same_model_as_per_row_features(
    spark, configure, monkeypatch, counted, colliding
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    monkeypatch.setattr(boosted, "_CROWDED_LINES", 50)
    if colliding:
        monkeypatch.setattr(
            boosted,
            "_list_number",
            lambda _: F.expr("IF(a < 2, -1, a * 3 + b) AS list"),
        )
    ids_df = spark.range(600).selectExpr(
        "CASE WHEN id < 500 THEN id WHEN id < 590 THEN id % 9 END AS line_id", "id"
    )
    lines_df = ids_df.selectExpr(
        "line_id", "least(id % 9, 4) AS a", "id % 3 AS b", "id % 18 + 1D AS amount"
    )
    duplicate_index_expr = (
        "row_number() OVER (PARTITION BY line_id, a, b, amount ORDER BY amount) - 1L"
    )
    per_row_df = lines_df.selectExpr(
        "array(a + 1D, b + 1D) AS features",
        "log1p(amount) AS label",
        "1D AS weight",
        f"xxhash64(line_id, log1p(amount), {duplicate_index_expr}) AS key",
    )
    settings = BoostingSettings(trees=2, depth=4, partitions=3)
    vector_counts_df = (
        lines_df.groupBy("a", "b").agg(F.count("*").alias("lines")) if counted else None
    )
    [run_encoded_model] = train_boosted_trees(
        partition_examples(lines_df, ["a", "b"], settings, vector_counts_df), [settings]
    )
    assert collect_predictions(run_encoded_model, per_row_df) == collect_predictions(
        train_boosted_trees(per_row_df, [settings])[0], per_row_df
    )


def test_task_builds_one_histogram_across_multiple_input_blocks(
    spark, configure, monkeypatch
):
    examples_df = noisy_examples(spark).coalesce(1)
    settings = BoostingSettings(trees=2, depth=2)
    [single_block_model] = train_boosted_trees(examples_df, [settings])
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    monkeypatch.setattr(boosting, "_BLOCK_ROWS", 100)
    histogram_count = spark.sparkContext.accumulator(0)
    pair_sums = histograms.pair_sums

    def pair_sums_spy(block, **kwargs):
        histogram_count.add(1)
        return pair_sums(block, **kwargs)

    with patch.object(histograms, "pair_sums", pair_sums_spy):
        [merged_model] = train_boosted_trees(examples_df, [settings])
        assert histogram_count.value == settings.trees
        monkeypatch.setattr(boosting, "_BLOCK_RUNS", 2000)
        [bounded_model] = train_boosted_trees(examples_df, [settings])
        assert histogram_count.value == 3 * settings.trees
    assert (
        collect_predictions(merged_model, examples_df)
        == collect_predictions(bounded_model, examples_df)
        == collect_predictions(single_block_model, examples_df)
    )


def test_low_cardinality_features_share_passes_and_yield_correct_pair_histograms():
    rng = np.random.default_rng(1)
    bin_counts = [5, 2, 9, 2, 3]
    bins = np.array(
        [rng.integers(num_bins, size=5000) for num_bins in bin_counts], np.uint8
    )
    weights = rng.integers(1, 9, 5000)
    residuals = rng.integers(-999, 999, 5000).astype(float)
    stump = histograms.Splits(
        1,
        np.array([2, 0, 0]),
        np.array([3, 256, 256]),
        np.array([1, 1, 2]),
        np.zeros(3),
    )
    with patch.object(np, "bincount", side_effect=np.bincount) as bincount_spy:
        sums = histograms.pair_sums(
            (bins, weights, [residuals]), stump, np.array([2]), bin_counts
        )
    pair_bins = [
        bins[first] * bin_counts[second] + bins[second]
        for first, second in combinations(range(5), 2)
    ]
    assert bincount_spy.call_count == 2
    for measure, (node_sums,) in zip((weights, residuals), sums, strict=True):
        assert list(node_sums) == [
            total
            for cells in pair_bins
            for total in np.bincount(cells, measure * (bins[2] > 3))
        ]


def test_deep_trees_fit_large_labels_exactly(spark):
    values_df = spark.range(512 * 40).selectExpr("id", "id div 40 AS x").coalesce(1)
    examples_df = values_df.selectExpr(
        "array(x div 32 + 1D, x % 32 + 1D) AS features",
        "x * 8D AS label",
        "1D AS weight",
        "xxhash64(id) AS key",
    )
    [trees] = train_boosted_trees(
        examples_df, [BoostingSettings(trees=2, depth=9, feature_share=1.0)]
    )
    assert collect_predictions(trees, examples_df) == [
        row.label for row in examples_df.collect()
    ]


def test_training_excludes_imported_objects_from_gc_on_workers(spark):
    train_boosted_trees(noisy_examples(spark), [BoostingSettings(trees=3, depth=2)])
    tasks_rdd = spark.sparkContext.parallelize(range(64), 64)
    assert tasks_rdd.map(lambda _: gc.get_freeze_count()).max() > 10_000
