"""Per-block histogram computations for gradient boosting. Results are additive across blocks.

Labels and predictions are fixed-point values in units of ``1 / FIXED_POINT_SCALE``. Their sums are exact up
to 2^53 units, so summation order can't affect tie-breaking between two splits.
"""

import gc
import math
import pickle
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIXED_POINT_SCALE = 2.0**22

_RUNS_PER_CELL = 2
_OBJECT_COUNT_THRESHOLD = 20_000


class ExampleBlock(NamedTuple):
    """Training examples with run-length encoded features.

    A run is a sequence of examples with identical features. Each run has a column in ``values`` and an
    offset in ``starts``; the other fields have one entry per example.
    """

    values: np.ndarray
    starts: np.ndarray
    keys: np.ndarray
    weights: np.ndarray
    totals: np.ndarray


class SampledSums(NamedTuple):
    """A block aggregated by run: the feature ``values``, and one row of subsample sums per tree.

    Label sums are stored as ``deviations`` from the run's rounded mean, which usually halves their size.
    """

    values: np.ndarray
    means: np.ndarray
    weights: np.ndarray
    deviations: np.ndarray


class Splits(NamedTuple):
    """A tree as per-node arrays. Bins above ``cut`` go to child ``left + 1``; a leaf's ``left`` points to itself."""

    depth: int
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray


def pack(
    batches: Iterable[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Pack examples into pickled blocks of about ``block_rows`` rows. Sorted input produces the fewest runs.

    Null ``features`` are forward-filled from the previous example.
    """
    chunks, row_count, values = [], 0, None
    for batch in filter(len, batches):
        features = batch["features"]
        valid_indices = np.flatnonzero(features.is_valid())
        flat_values = features.flatten().to_numpy()
        if not features[0].is_valid:
            if values is None:
                raise ValueError(
                    "The first example of a partition must have its features."
                )
            valid_indices = np.r_[0, valid_indices]
            flat_values = np.r_[values[-1], flat_values]
        values = flat_values.reshape(len(valid_indices), -1)
        changed = np.r_[True, (values[1:] != values[:-1]).any(axis=1)]
        keys, weights, labels = (
            batch[name].to_numpy() for name in ("key", "weight", "label")
        )
        weights = weights.astype(np.min_scalar_type(int(weights.max())))
        totals = np.rint(weights * labels * FIXED_POINT_SCALE)
        chunks.append(
            (
                values[changed],
                valid_indices[changed] + row_count,
                keys.astype(np.uint32),
                weights,
                totals,
            )
        )
        row_count += len(batch)
        if row_count >= block_rows:
            yield _serialize_block(chunks)
            chunks, row_count = [], 0
    if chunks:
        yield _serialize_block(chunks)


def _serialize_block(chunks: Sequence[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        {"block": [pickle.dumps([np.concatenate(column) for column in zip(*chunks)])]}
    )


def unpack(row: Sequence[bytes]) -> ExampleBlock:
    values, *rest = pickle.loads(row[0])
    block = ExampleBlock(values.T, *rest)
    if not np.isfinite(block.totals).all():
        raise ValueError("Trees can't be grown on labels that aren't finite.")
    return block


def block_weight(block: ExampleBlock) -> int:
    return int(block.weights.sum())


def cut_candidates(
    block: ExampleBlock, bins: int, share: float
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each feature's distinct values and a weighted sample of its values at rate ``share``.

    Distinct values are capped at ``bins + 1``, which is enough to tell whether they fit into ``bins``.
    """
    sample_counts = np.add.reduceat(
        (block.weights * share + block.keys / 2**32).astype(np.int64), block.starts
    )
    return [
        (np.unique(values)[: bins + 1], np.repeat(values, sample_counts))
        for values in block.values
    ]


def merge_candidates(
    some: list, others: list, bins: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    return [
        (np.union1d(a[0], b[0])[: bins + 1], np.concatenate([a[1], b[1]]))
        for a, b in zip(some, others)
    ]


def into_bins(
    block: ExampleBlock, cuts: Sequence[np.ndarray], models: int
) -> tuple[ExampleBlock, np.ndarray]:
    """Replace feature values with bin indices and initialise each model's per-run predictions to zero."""
    bins = [
        np.searchsorted(thresholds, values)
        for thresholds, values in zip(cuts, block.values)
    ]
    binned = block._replace(
        values=np.array(bins, np.min_scalar_type(max(map(len, cuts))))
    )
    return binned, np.zeros((models, len(block.starts)))


def add_trees(
    scored: tuple[ExampleBlock | SampledSums, np.ndarray],
    rounds: Sequence[Sequence[Splits]],
) -> tuple[ExampleBlock | SampledSums, np.ndarray]:
    """Update the predictions with the given boosting ``rounds``, each of which has one tree per model."""
    block, predictions = scored
    for trees in rounds:
        predictions = predictions + [
            tree.value.take(_assign_nodes(tree, block.values)) for tree in trees
        ]
    return block, predictions


def draw_lines(
    scored: tuple[ExampleBlock, np.ndarray], share: float, scrambles: np.ndarray
) -> tuple[SampledSums, np.ndarray]:
    """Bernoulli-sample the examples at rate ``share`` for each tree and aggregate them by run.

    ``scrambles`` holds one row of hash parameters per tree. Predictions are returned unchanged.
    """
    block, predictions = scored
    weights, totals = [], []
    for multiplier, offset in scrambles:
        is_sampled = block.keys * (multiplier | np.uint32(1)) + offset <= np.uint32(
            share * (2**32 - 1)
        )
        weights.append(
            np.add.reduceat(block.weights * is_sampled, block.starts, dtype=np.int64)
        )
        totals.append(np.add.reduceat(block.totals * is_sampled, block.starts))
    weights = np.array(weights, np.min_scalar_type(np.max(weights)))
    means = np.rint(np.sum(totals, axis=0) / weights.sum(axis=0).clip(min=1))
    return (
        SampledSums(
            block.values,
            _downcast_to_int32(means),
            weights,
            _downcast_to_int32(totals - weights * means),
        ),
        predictions,
    )


def _downcast_to_int32(values: np.ndarray) -> np.ndarray:
    return values.astype(np.int32) if np.abs(values).max() < 2**31 else values


def merge_draws(
    blocks: Iterable[tuple[SampledSums, np.ndarray]], block_runs: int
) -> Iterator[tuple[SampledSums, np.ndarray]]:
    """Merge sampled blocks to about ``block_runs`` runs each, since even a small block costs a full histogram."""
    chunks, run_count = [], 0
    for samples, predictions in blocks:
        chunks.append((*samples, predictions))
        run_count += len(samples.means)
        if run_count >= block_runs:
            yield _merge_sampled_sums(chunks)
            chunks, run_count = [], 0
    if chunks:
        yield _merge_sampled_sums(chunks)


def _merge_sampled_sums(chunks: Sequence[tuple]) -> tuple[SampledSums, np.ndarray]:
    *sample_fields, predictions = (
        np.concatenate(column, axis=-1) for column in zip(*chunks)
    )
    return SampledSums(*sample_fields), predictions


def next_draw(
    ahead: tuple[SampledSums, np.ndarray], rounds: Sequence[Sequence[Splits]]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the subsample following ``rounds``: each sampled run's bins, weight and per-model residual sums."""
    samples, predictions = add_trees(ahead, rounds)
    weights = samples.weights[len(rounds)]
    residuals = samples.deviations[len(rounds)] + weights * (
        samples.means - predictions
    )
    sampled_runs = np.flatnonzero(weights)
    return (
        samples.values.take(sampled_runs, axis=1),
        weights[sampled_runs],
        residuals.take(sampled_runs, axis=1),
    )


def freeze_imports(blocks: Iterator[tuple]) -> Iterator[tuple]:
    """Exclude the worker's imported modules from future garbage collections and return ``blocks`` unchanged.

    A worker runs GC after every task, and traversing its modules takes longer than aggregating a block.
    Frozen objects no longer count towards the threshold, so garbage from later tasks is still collected.
    """
    if len(gc.get_objects()) > _OBJECT_COUNT_THRESHOLD:
        gc.collect()
        gc.freeze()
    return blocks


def left_sums(
    drawn: tuple,
    trees: Sequence[Splits],
    wanted: Sequence[np.ndarray],
    widths: Sequence[int],
) -> np.ndarray:
    """Build cumulative weight and residual histograms for each feature, with one row per node in ``wanted``."""
    bins, weights, residuals = drawn
    sums = np.zeros((2, sum(map(len, wanted)), sum(widths)))
    sums_by_tree = np.split(sums, np.cumsum([len(nodes) for nodes in wanted]), axis=1)
    for tree, nodes, tree_residuals, tree_sums in zip(
        trees, wanted, residuals, sums_by_tree
    ):
        if not len(nodes):
            continue
        row_indices = np.full(len(tree.left), -1)
        row_indices[nodes] = np.arange(len(nodes))
        row_indices = row_indices.take(_assign_nodes(tree, bins))
        runs = np.flatnonzero(row_indices >= 0)
        row_indices = row_indices[runs]
        measures = (weights[runs].astype(float), tree_residuals[runs])
        start = 0
        for feature_bins, width in zip(bins, widths):
            cell_indices = row_indices * width + feature_bins[runs]
            for measure, measure_sums in zip(measures, tree_sums):
                histogram = np.bincount(cell_indices, measure, len(nodes) * width)
                measure_sums[:, start : start + width] = histogram.reshape(
                    -1, width
                ).cumsum(axis=1)
            start += width
    return sums


def pair_sums(
    drawn: tuple, tree: Splits, nodes: np.ndarray, widths: Sequence[int]
) -> np.ndarray:
    """Build a single model's joint weight and residual histograms for every feature pair, with one row per node."""
    bins, weights, (residuals,) = drawn
    row_count = len(nodes) + 1
    measures = (weights.astype(float), residuals)
    sums = {}
    bundles = _bundle_features(widths, len(weights) // (_RUNS_PER_CELL * row_count))
    sizes = {
        bundle: math.prod(widths[feature] for feature in bundle) for bundle in bundles
    }
    dtype = np.min_scalar_type(row_count * max(sizes.values()) ** 2)
    bundle_bins = {
        bundle: _joint_bins(bins, bundle, widths, dtype) for bundle in bundles
    }
    # Runs in finalised leaves map to an extra last row, which is discarded.
    row_indices = np.full(len(tree.left), len(nodes), dtype)
    row_indices[nodes] = np.arange(len(nodes))
    row_indices = row_indices.take(_assign_nodes(tree, bins))
    cell_indices = np.empty(len(weights), np.intp)
    for first, second in combinations(bundles, 2):
        cell_indices[:] = (
            bundle_bins[first] * sizes[second] + bundle_bins[second]
        ) * row_count + row_indices
        histograms = [
            np.bincount(cell_indices, measure, sizes[first] * sizes[second] * row_count)
            for measure in measures
        ]
        axes = {feature: axis for axis, feature in enumerate(first + second, 2)}
        joint_histogram = np.reshape(
            histograms, (2, *(widths[feature] for feature in axes), row_count)
        )
        for pair in set(combinations(sorted(axes), 2)) - sums.keys():
            marginal = np.einsum(
                joint_histogram, [0, *axes.values(), 1], [0, 1, *map(axes.get, pair)]
            )
            sums[pair] = marginal[:, :-1].reshape(2, len(nodes), -1)
    return np.concatenate([sums[pair] for pair in sorted(sums)], axis=2)


def _bundle_features(widths: Sequence[int], max_cells: int) -> list[tuple[int, ...]]:
    """Bundle low-cardinality features to save passes, as long as any two bundles' joint bins fit in ``max_cells``."""
    bundles = sorted((width, (feature,)) for feature, width in enumerate(widths))
    while len(bundles) > 2:
        (width, features), (other_width, other_features), *rest = bundles
        merged = sorted([(width * other_width, features + other_features), *rest])
        if merged[-1][0] * merged[-2][0] > max_cells:
            break
        bundles = merged
    return [features for _, features in bundles]


def _joint_bins(
    bins: np.ndarray, bundle: Sequence[int], widths: Sequence[int], kind: np.dtype
) -> np.ndarray:
    joint = bins[bundle[0]].astype(kind)
    for feature in bundle[1:]:
        joint = joint * widths[feature] + bins[feature]
    return joint


def _assign_nodes(tree: Splits, bins: np.ndarray) -> np.ndarray:
    run_count = bins.shape[1]
    # When node IDs fit in a byte, evaluating every split on whole columns is faster than traversing per run.
    if len(tree.left) <= 2**8:
        return np.broadcast_to(_assign_subtree_nodes(tree, 0, bins), run_count)
    runs = np.arange(run_count)
    nodes = np.zeros(run_count, np.intp)
    offsets = tree.feature * run_count
    for _ in range(tree.depth):
        nodes = tree.left[nodes] + (bins.take(offsets[nodes] + runs) > tree.cut[nodes])
    return nodes


def _assign_subtree_nodes(tree: Splits, node: int, bins: np.ndarray) -> np.ndarray:
    left = int(tree.left[node])
    if left == node:
        return np.uint8(node)
    left_leaves = _assign_subtree_nodes(tree, left, bins)
    right_leaves = _assign_subtree_nodes(tree, left + 1, bins)
    goes_right = bins[tree.feature[node]] > int(tree.cut[node])
    return left_leaves ^ (goes_right.view(np.uint8) * (left_leaves ^ right_leaves))
