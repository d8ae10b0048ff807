"""Squared-error gradient boosting using Spark aggregations, optimized for data with many repeated feature vectors.

A single pass samples individual examples for each of the next ten trees and aggregates the samples by feature
vector. Each tree level is built from those aggregates alone, which give the same split errors as the raw examples.
The driver receives one histogram per node, whose size is independent of the data volume. Pairwise feature
histograms also determine the child histograms for any split, so one job can grow two levels.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations, pairwise

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame

from hemline.ml import histograms
from hemline.ml.ensemble import Node, as_mllib_model
from hemline.ml.histograms import FIXED_POINT_SCALE, Splits
from hemline.runtime import get_shared_folder

_BLOCK_ROWS = 500_000
_BLOCK_RUNS = 100_000
_QUANTILE_SAMPLE_SIZE = 2**16
_TREES_PER_UPDATE = 10
_TREES_PER_CHECKPOINT = 50
_MAX_SINGLE_STAGE_PARTITIONS = 64
_PAIR_CELLS = 2**19
# Blocks are read hundreds of times, so they stay uncompressed while in memory.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


@dataclass(frozen=True)
class BoostingSettings:
    """Revenue model hyperparameters. Rows are sampled per tree (``row_share``), features per split (``feature_share``).

    ``partitions`` is the number of training tasks; allow one for every few million rows.
    """

    trees: int = 200
    depth: int = 6
    learning_rate: float = 0.1
    row_share: float = 0.8
    feature_share: float = 0.8
    bins: int = 256
    seed: int = 42
    partitions: int = 8


def train_boosted_trees(
    examples: DataFrame, candidates: Sequence[BoostingSettings]
) -> list[GBTRegressionModel]:
    """Train one model per candidate in shared passes. Candidates may differ only in depth and learning rate.

    ``examples`` must have ``features``, a ``label``, an integer-valued ``weight`` and a random sampling ``key``.
    Null ``features`` are forward-filled from the previous example in the same partition.
    As in MLlib, the first tree fits the labels without shrinkage; later trees fit the gradient, twice the residual.
    """
    _validate_candidates(candidates)
    spark = examples.sparkSession
    shared_settings = candidates[0]
    get_shared_folder(spark)
    packed_df = examples.mapInArrow(
        partial(histograms.pack, block_rows=_BLOCK_ROWS), "block binary"
    )
    blocks = packed_df.rdd.map(histograms.unpack).persist(_STORAGE_LEVEL)
    try:
        row_count = blocks.map(histograms.block_weight).sum()
        if not row_count:
            raise ValueError("There are no training rows to grow trees on.")
        cuts = _compute_split_thresholds(blocks, row_count, shared_settings.bins)
        scored_blocks = blocks.map(
            partial(histograms.into_bins, cuts=cuts, models=len(candidates))
        )
        # Task startup costs more than aggregating a few thousand rows. Coalescing doesn't affect the trees.
        scored_blocks = scored_blocks.coalesce(
            math.ceil(row_count / (_BLOCK_ROWS // 2))
        )
        models = zip(*_iter_boosting_rounds(scored_blocks, cuts, candidates))
    finally:
        blocks.unpersist()
    return [
        as_mllib_model(spark, [tree.nodes for tree in trees], len(cuts))
        for trees in models
    ]


def _validate_candidates(candidates: Sequence[BoostingSettings]) -> None:
    for settings in candidates:
        rates = settings.learning_rate, settings.row_share, settings.feature_share
        if (
            settings.trees < 1
            or settings.depth < 0
            or settings.bins < 2
            or not all(0 < x <= 1 for x in rates)
        ):
            raise ValueError(f"Trees can't be grown with {settings}.")
        if settings != replace(
            candidates[0], depth=settings.depth, learning_rate=settings.learning_rate
        ):
            raise ValueError(
                "Models that are grown together may differ only in depth and learning rate."
            )


def _compute_split_thresholds(blocks: RDD, lines: int, bins: int) -> list[np.ndarray]:
    """Compute thresholds per feature: midpoints of its values, or approximate quantiles above ``bins`` distinct values."""
    candidates = blocks.map(
        partial(
            histograms.cut_candidates,
            bins=bins,
            share=min(1.0, _QUANTILE_SAMPLE_SIZE / lines),
        )
    )
    cuts = []
    for values, sample in candidates.treeReduce(
        partial(histograms.merge_candidates, bins=bins), _get_aggregation_depth(blocks)
    ):
        cut_indices = np.arange(len(values) - 1)
        if len(values) > bins:
            values, counts = np.unique(sample, return_counts=True)
            cut_indices = (
                np.arange(len(values) - 1)
                if len(values) <= bins
                else _find_equal_frequency_cuts(counts, bins)
            )
        # Clamp the midpoint: it can equal the upper value for adjacent doubles or when that value is infinite.
        lower = values[cut_indices]
        upper = values[cut_indices + 1]
        cuts.append(np.minimum((lower + upper) / 2, np.nextafter(upper, lower)))
    return cuts


def _find_equal_frequency_cuts(counts: np.ndarray, bins: int) -> np.ndarray:
    """Return the indices of the values to cut after. Cuts that coincide on a frequent value shift to later values."""
    ranks = np.arange(bins - 1)
    nearest = np.searchsorted(
        counts.cumsum()[:-1] + counts[1:] / 2,
        (ranks + 1) * counts.sum() / bins,
        "right",
    )
    cut_indices = np.maximum.accumulate(nearest - ranks) + ranks
    return cut_indices[cut_indices < len(counts) - 1]


def _get_aggregation_depth(blocks: RDD) -> int:
    return 1 if blocks.getNumPartitions() <= _MAX_SINGLE_STAGE_PARTITIONS else 2


class _Tree:
    """A regression tree grown level by level from histograms. Node values are scaled by the learning rate."""

    def __init__(
        self, settings: BoostingSettings, number: int, cuts: Sequence[np.ndarray]
    ):
        self.nodes = [Node()]
        self._settings = settings
        self._cuts = cuts
        self._depth = 0
        self._slope, self._rate = (
            (2.0, settings.learning_rate) if number else (1.0, 1.0)
        )
        self._random = np.random.default_rng([settings.seed % 2**64, number, 1])
        self._features = np.repeat(
            np.arange(len(cuts)), [len(thresholds) + 1 for thresholds in cuts]
        )
        self._open = np.array([0])
        self._parent_sums = None

    def wanted(self) -> np.ndarray:
        """Return the node IDs to aggregate next. A right child's histogram is its parent's minus its sibling's."""
        return self._open[::2]

    def wanted_in_pairs(self) -> np.ndarray:
        """Return the node IDs to grow two levels from; empty if fewer levels remain or there are too many bin pairs."""
        can_use_pairs = (
            len(self._cuts) > 1
            and len(self._open) * len(self._features) ** 2 <= _PAIR_CELLS
        )
        return (
            self._open
            if can_use_pairs and self._depth + 2 <= self._settings.depth
            else self._open[:0]
        )

    def splits(self) -> Splits:
        node_splits = [
            (
                (
                    node.feature,
                    self._cuts[node.feature].searchsorted(node.threshold),
                    node.left,
                )
                if node.left
                else (0, self._settings.bins, node_id)
            )
            for node_id, node in enumerate(self.nodes)
        ]
        return Splits(
            self._depth,
            *np.array(node_splits).T,
            np.rint([node.value * FIXED_POINT_SCALE for node in self.nodes]),
        )

    def grow(self, left_sums: np.ndarray) -> None:
        """Split each open node on the sampled feature and threshold that reduce the squared error most."""
        if not len(self._open):
            return
        if self._depth:
            left_sums = np.stack(
                [left_sums, self._parent_sums - left_sums], axis=2
            ).reshape(2, len(self._open), -1)
        else:
            self.nodes[0] = self._leaf(*left_sums[:, 0, -1])
        right_sums = left_sums[:, :, -1:] - left_sums
        with np.errstate(all="ignore"):
            mean_diff = (
                (left_sums[1] / left_sums[0] - right_sums[1] / right_sums[0])
                * self._slope
                / FIXED_POINT_SCALE
            )
            gains = (
                left_sums[0] * right_sums[0] * (mean_diff / left_sums[0, :, -1:]) ** 2
            )
        gains = np.where(
            (left_sums[0] > 0)
            & (right_sums[0] > 0)
            & self._draw_features()[:, self._features],
            gains,
            0,
        )
        split_rows = np.flatnonzero(
            (gains.max(axis=1) > 0) & (self._depth < self._settings.depth)
        )
        first_child = len(self.nodes)
        for row, best_bin in zip(split_rows, gains[split_rows].argmax(axis=1)):
            node = self.nodes[self._open[row]]
            node.feature, node.gain, node.left = (
                int(self._features[best_bin]),
                gains[row, best_bin],
                len(self.nodes),
            )
            node.threshold = self._cuts[node.feature][
                best_bin - self._features.searchsorted(node.feature)
            ]
            self.nodes += [
                self._leaf(*child_sums[:, row, best_bin])
                for child_sums in (left_sums, right_sums)
            ]
        self._depth, self._parent_sums = self._depth + 1, left_sums[:, split_rows]
        self._open = np.arange(
            first_child, len(self.nodes) if self._depth < self._settings.depth else 0
        )

    def grow_twice(self, pair_sums: np.ndarray) -> None:
        """Grow two levels, as :meth:`grow` would, from the pairwise histograms for :meth:`wanted_in_pairs`."""
        spans = [
            slice(*bounds)
            for bounds in pairwise(
                self._features.searchsorted(range(len(self._cuts) + 1))
            )
        ]
        joint_histograms = _build_joint_histograms(pair_sums, spans)
        parent_ids = self._open
        self.grow(
            _cumulative_bin_sums(
                joint_histograms.diagonal(axis1=2, axis2=3)[:, ::2], spans
            )
        )
        if len(self._open):
            left_histograms = []
            for row, node in enumerate(self.nodes[node_id] for node_id in parent_ids):
                if node.left:
                    cut_index = self._cuts[node.feature].searchsorted(node.threshold)
                    left_histograms.append(
                        joint_histograms[:, row, spans[node.feature]][
                            :, : cut_index + 1
                        ].sum(axis=1)
                    )
            self.grow(_cumulative_bin_sums(np.stack(left_histograms, axis=1), spans))

    def _draw_features(self) -> np.ndarray:
        num_features = len(self._cuts)
        permutations = self._random.random((len(self._open), num_features)).argsort(
            axis=1
        )
        return permutations < math.ceil(self._settings.feature_share * num_features)

    def _leaf(self, weight: float, residual_sum: float) -> Node:
        return Node(
            weight,
            self._rate * self._slope * residual_sum / (weight or 1) / FIXED_POINT_SCALE,
        )


def _build_joint_histograms(
    pair_sums: np.ndarray, spans: Sequence[slice]
) -> np.ndarray:
    """Build a symmetric bin-by-bin matrix of sums for each node, with the marginal sums on the diagonal."""
    joint_histograms = np.zeros((*pair_sums.shape[:2], spans[-1].stop, spans[-1].stop))
    offset = 0
    for row_span, col_span in combinations(spans, 2):
        submatrix = joint_histograms[..., row_span, col_span]
        submatrix[...] = pair_sums[..., offset : offset + submatrix[0, 0].size].reshape(
            submatrix.shape
        )
        joint_histograms[..., col_span, row_span] = submatrix.swapaxes(2, 3)
        offset += submatrix[0, 0].size
    for span, next_span in pairwise([*spans, spans[0]]):
        bins = np.arange(span.start, span.stop)
        joint_histograms[..., bins, bins] = joint_histograms[..., span, next_span].sum(
            axis=3
        )
    return joint_histograms


def _cumulative_bin_sums(bin_sums: np.ndarray, spans: Sequence[slice]) -> np.ndarray:
    return np.concatenate(
        [bin_sums[..., span].cumsum(axis=2) for span in spans], axis=2
    )


def _iter_boosting_rounds(
    scored_blocks: RDD,
    cuts: Sequence[np.ndarray],
    candidates: Sequence[BoostingSettings],
) -> Iterator[list[_Tree]]:
    """Yield one tree per candidate each round. New trees are sent to the tasks until the cached scores include them."""
    shared_settings = candidates[0]
    widths = [len(thresholds) + 1 for thresholds in cuts]
    sampling_seeds = np.random.default_rng(shared_settings.seed % 2**64).integers(
        2**32, size=(shared_settings.trees, 2), dtype=np.uint32
    )
    cached_rdds = [scored_blocks.persist(_STORAGE_LEVEL)]
    pending_rounds = ()
    try:
        for round_index in range(shared_settings.trees):
            if len(pending_rounds) == _TREES_PER_UPDATE:
                scored_blocks, pending_rounds = (
                    scored_blocks.map(
                        partial(histograms.add_trees, rounds=pending_rounds)
                    ),
                    (),
                )
                cached_rdds.append(scored_blocks.persist(_STORAGE_LEVEL))
                if round_index % _TREES_PER_CHECKPOINT == _TREES_PER_UPDATE:
                    scored_blocks.checkpoint()
            if not pending_rounds:
                batch_seeds = sampling_seeds[
                    round_index : round_index + _TREES_PER_UPDATE
                ]
                batch_samples = scored_blocks.map(
                    partial(
                        histograms.draw_lines,
                        share=shared_settings.row_share,
                        scrambles=batch_seeds,
                    )
                )
                batch_samples = batch_samples.mapPartitions(
                    partial(histograms.merge_draws, block_runs=_BLOCK_RUNS)
                )
                cached_rdds.append(batch_samples.persist(_STORAGE_LEVEL))
            round_sample = batch_samples.map(
                partial(histograms.next_draw, rounds=pending_rounds)
            )
            cached_rdds.append(round_sample.persist(_STORAGE_LEVEL))
            trees = [_Tree(settings, round_index, cuts) for settings in candidates]
            _grow_levels(round_sample, trees, widths)
            pending_rounds += ([tree.splits() for tree in trees],)
            for rdd in cached_rdds:
                if rdd not in (scored_blocks, batch_samples):
                    rdd.unpersist()
            cached_rdds = [scored_blocks, batch_samples]
            yield trees
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _grow_levels(drawn: RDD, trees: Sequence[_Tree], widths: Sequence[int]) -> None:
    blocks = drawn.mapPartitions(histograms.freeze_imports)
    aggregation_depth = _get_aggregation_depth(drawn)
    # Pairwise histograms cost more to compute, which pays off only when a single tree is being grown.
    while len(trees) == 1 and len(node_ids := trees[0].wanted_in_pairs()):
        compute_sums = partial(
            histograms.pair_sums, tree=trees[0].splits(), nodes=node_ids, widths=widths
        )
        trees[0].grow_twice(
            blocks.map(compute_sums).treeReduce(np.add, aggregation_depth)
        )
    while any(map(len, node_ids_by_tree := [tree.wanted() for tree in trees])):
        compute_sums = partial(
            histograms.left_sums,
            trees=[tree.splits() for tree in trees],
            wanted=node_ids_by_tree,
            widths=widths,
        )
        left_sums = blocks.map(compute_sums).treeReduce(np.add, aggregation_depth)
        for tree, tree_sums in zip(
            trees,
            np.split(
                left_sums,
                np.cumsum([len(node_ids) for node_ids in node_ids_by_tree]),
                axis=1,
            ),
        ):
            tree.grow(tree_sums)
