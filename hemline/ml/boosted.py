"""Gradient-boosted trees that predict an order line's amount.

Each tree is trained on its own random sample of the training rows. Sampling depends only on the row, the
seed and the tree, so the same data and settings produce the same model on any machine or cluster.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.ml.boosting import BoostingSettings, train_boosted_trees
from hemline.ml.evaluation import aggregate_amount_stats, regression_metrics_from_stats
from hemline.ml.features import (
    BOOSTED_FEATURES,
    CATEGORY_MEAN,
    category_encoding,
    category_means,
    filter_complete_rows,
    has_all_features,
    log_amount,
    filter_train_rows,
    select_non_constant_features,
    with_features,
    with_split,
)
from hemline.operators.joins import LookupTable
from hemline.operators.sales import filter_priced_lines
from hemline.runtime import materialize

_CROWDED_LINES = 10_000


@dataclass(frozen=True)
class BoostedModel:
    """A trained ensemble with the ordered feature names and category encoding needed for scoring."""

    trees: GBTRegressionModel
    features: Sequence[str]
    encoding: LookupTable

    def predict(self, detail: DataFrame) -> DataFrame:
        """Add ``scored`` and ``prediction`` (in rupees; null if a feature is missing or the category is unknown).

        Evaluating 200 trees costs far more than a join, so each distinct feature vector is scored once.
        """
        is_scorable = F.coalesce(
            has_all_features() & F.col(CATEGORY_MEAN).isNotNull(), F.lit(False)
        )
        encoded_df = self.encoding.join(with_features(detail), "left").withColumn(
            "scored", is_scorable
        )
        join_keys = ["scored", *self.features]
        predictions = LookupTable(
            self._in_rupees(encoded_df.filter("scored").select(*join_keys).distinct()),
            join_keys,
        )
        return predictions.join(encoded_df, "left").select(
            *detail.columns, "scored", "prediction"
        )

    def measure(self, lists: DataFrame) -> DataFrame:
        """Compute MSE and R-squared on rupee amounts per split, from the ``lists`` of a :class:`TrainingSet`."""
        return regression_metrics_from_stats(self._in_rupees(lists))

    def predict_logs(self, features_df: DataFrame) -> DataFrame:
        """Add the raw model output, a log amount, as ``prediction``. Input rows must have every feature.

        Each distinct feature vector is scored once and may appear in a few rows, such as one per split.
        """
        # The rows are small but expensive to score, so use more partitions than their size suggests.
        repartitioned_df = features_df.repartition(
            features_df.sparkSession.sparkContext.defaultParallelism, *self.features
        )
        grouped_df = repartitioned_df.groupBy(*self.features).agg(
            F.collect_list(F.struct("*")).alias("rows")
        )
        predictions_df = self.trees.transform(
            grouped_df.withColumn("features", feature_vector(self.features))
        )
        return predictions_df.select(F.inline("rows"), "prediction")

    def _in_rupees(self, features_df: DataFrame) -> DataFrame:
        return self.predict_logs(features_df).withColumn(
            "prediction", F.expm1("prediction")
        )


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the feature columns into an MLlib vector."""
    return array_to_vector(_feature_array(features))


def _feature_array(features: Sequence[str]) -> Column:
    """Build the feature array, adding 1 to each value to match the thresholds of saved models."""
    return F.expr(f"array({', '.join(f'{name} + 1D' for name in features)})")


def aggregate_weighted_examples(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys``, with the row count as ``weight`` and the mean log amount as ``label``."""
    # Round so that summation order can't change how a tie between two splits is broken across runs.
    label = F.round(F.avg(log_amount()), 9)
    return rows.groupBy(*keys).agg(
        F.count("*").cast("double").alias("weight"), label.alias("label")
    )


def partition_examples(
    lines: DataFrame,
    features: Sequence[str],
    settings: BoostingSettings,
    lists: DataFrame | None = None,
) -> DataFrame:
    """Partition and sort training examples by feature vector, spreading skewed vectors across all partitions.

    Each line becomes one example. If row sampling is disabled, lines with identical features are aggregated
    into one weighted example, which preserves every split's squared error. Pass ``lists``, the precomputed
    ``lines`` count per feature vector, to avoid recounting.

    Features make up most of a row's size, so they are shuffled once, in a zero-weight header example that
    precedes the rows sharing them. Callers must therefore preserve the partitioning and row order.
    """
    num_partitions = settings.partitions
    feature_values = _feature_array(features)
    if settings.row_share == 1:
        examples = (
            aggregate_weighted_examples(lines, features)
            .repartition(num_partitions, *features)
            .sortWithinPartitions(*features)
        )
        return examples.select(
            feature_values.alias("features"),
            "label",
            "weight",
            F.xxhash64(*features).alias("key"),
        )

    counts_df = (
        lines.groupBy(*features).agg(F.count("*").alias("lines"))
        if lists is None
        else lists
    )
    flags = (F.sum("lines") > _CROWDED_LINES).alias("crowded"), (
        F.count("*") > 1
    ).alias("ambiguous")
    flagged_hashes = LookupTable(
        counts_df.groupBy(_list_number(features))
        .agg(*flags)
        .filter("crowded OR ambiguous"),
        ["list"],
    )
    duplicate_ids = LookupTable(
        lines.groupBy("line_id").count().filter("count > 1").drop("count"), ["line_id"]
    )

    def with_vector_columns(rows: DataFrame) -> DataFrame:
        return flagged_hashes.join(
            rows.select("*", _list_number(features)), "left"
        ).withColumn("features", feature_values)

    labelled_df = lines.select("line_id", *features, log_amount().alias("label"))
    unique_df = duplicate_ids.join(labelled_df, "left_anti")
    headers_df = _build_zero_weight_examples(
        with_vector_columns(
            unique_df.select(*features).distinct() if lists is None else lists
        ),
        num_partitions,
    )
    duplicates_df = _explode_duplicates(
        with_vector_columns(
            duplicate_ids.join(labelled_df, "left_semi")
            .groupBy(*labelled_df.columns)
            .count()
        ),
        num_partitions,
    )
    # Rows keep their own features when two feature vectors have a hash collision.
    compact_df = with_vector_columns(unique_df).withColumns(
        {"features": F.when(F.col("ambiguous"), feature_values), "copy": F.lit(0)}
    )
    examples = headers_df.unionByName(
        _assign_example_partitions(compact_df, num_partitions)
    ).unionByName(_assign_example_partitions(duplicates_df, num_partitions))
    return (
        examples.repartitionById(num_partitions, F.col("part").cast("int"))
        .sortWithinPartitions(F.expr("list * 2 + int(features IS NULL)"))
        .select("features", "label", "weight", "key")
    )


def _list_number(features: Sequence[str]) -> Column:
    """Hash the features to 63 bits, leaving one bit so that a single sort key can also order header rows first."""
    return F.shiftright(F.xxhash64(*features), 1).alias("list")


def _build_zero_weight_examples(lists: DataFrame, num_partitions: int) -> DataFrame:
    """Build a zero-weight header example for each feature vector in each of its target partitions."""
    partition_expr = f"explode(IF(crowded, sequence(0, {num_partitions - 1}), array(pmod(hash(list), {num_partitions})))) AS part"
    return lists.selectExpr(
        partition_expr, "list", "features", "0D AS label", "0D AS weight", "0L AS key"
    )


def _explode_duplicates(counts_df: DataFrame, num_partitions: int) -> DataFrame:
    """Explode duplicate counts across tasks, numbering rows that share an ID so each is sampled independently."""
    return (
        counts_df.selectExpr(
            "*", f"explode(sequence(0, least(count, {num_partitions}) - 1)) AS turn"
        )
        .repartitionById(
            num_partitions, F.expr(f"int(pmod(hash(line_id) + turn, {num_partitions}))")
        )
        .selectExpr(
            "*", f"explode(sequence(turn, count - 1, {num_partitions})) AS copy"
        )
    )


def _assign_example_partitions(lines: DataFrame, num_partitions: int) -> DataFrame:
    """Assign each line a partition ID and a sampling key. Duplicates are distributed round-robin."""
    partition_expr = (
        f"pmod(IF(crowded, hash(line_id), hash(list)) + copy, {num_partitions}) AS part"
    )
    key_expr = "xxhash64(line_id, label, bigint(copy)) AS key"
    return lines.selectExpr(
        partition_expr, "list", "features", "label", "1D AS weight", key_expr
    )


def grow_trees(examples: DataFrame, settings: BoostingSettings) -> GBTRegressionModel:
    """Train a single model on the output of :func:`partition_examples`."""
    return train_boosted_trees(examples, [settings])[0]


class TrainingSet:
    """The detail table's complete rows, split, encoded and materialized once for training and evaluation.

    Categories are target-encoded with their mean amount over all priced lines. This causes slight target
    leakage from the test split, which ``encode_on_train_only`` avoids. Constant features are dropped.
    Only boosting needs the row-level ``lines``; other steps read ``lists``, aggregated by split and feature vector.
    """

    def __init__(self, detail: DataFrame, encode_on_train_only: bool = False):
        split_df = with_split(filter_complete_rows(detail))
        self.encoding = category_encoding(
            category_means(
                filter_train_rows(split_df)
                if encode_on_train_only
                else filter_priced_lines(detail)
            )
        )
        encoded_df = self.encoding.join(split_df).select(
            "line_id", "split", "amount", *BOOSTED_FEATURES
        )
        self.lines = materialize(encoded_df, as_table=True)
        self.lists = materialize(
            aggregate_amount_stats(self.lines, ["split", *BOOSTED_FEATURES]),
            as_table=True,
        )
        self.features = select_non_constant_features(self.lists, BOOSTED_FEATURES)

    def fit(self, settings: BoostingSettings = BoostingSettings()) -> BoostedModel:
        """Fit a model on the training split."""
        examples = partition_examples(
            filter_train_rows(self.lines),
            self.features,
            settings,
            filter_train_rows(self.lists),
        )
        return BoostedModel(
            grow_trees(examples, settings), self.features, self.encoding
        )
