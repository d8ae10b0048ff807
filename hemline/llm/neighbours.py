"""Approximate nearest neighbour search by Euclidean distance, using a forest of random-projection trees.

The trees are fitted on a bounded sample, and every vector is assigned to one leaf per tree. Adjacent
leaves form a cell, which is the unit of shuffling. A query selects leaves from a priority queue and is
routed once to each cell containing any of them, where the vectors in those leaves are ranked exactly.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemline.llm.projection_forest import ProjectionForest, grow_tree
from hemline.llm.sampling import sample_keys
from hemline.llm.tiles import block_count, group_into_tiles
from hemline.operators.joins import LookupTable
from hemline.runtime import materialize

_PAIRS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class ForestSettings:
    """Index size and memory settings.

    Tree depth targets ``leaf_rows`` rows per leaf, capped so that the forest fits in ``forest_bytes``. Trees
    are fitted on up to ``sample_bytes`` of vectors, selected by smallest id hash. Oversized leaves only
    affect run time: each task compares blocks of about ``block_rows`` rows, and no rows are dropped.
    """

    trees: int = 8
    leaf_rows: int = 64
    block_rows: int = 8192
    forest_bytes: int = 64 * 2**20
    sample_bytes: int = 32 * 2**20
    seed: int = 42


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return the valid rows of ``embeddings`` (``vec_id``, ``embedding``) as ``id`` and ``vector``.

    Drops null ids and vectors that are null, empty, all zeros, or contain a null or non-finite component.
    """
    vectors = embeddings.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )
    is_finite = F.forall(
        "vector", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return vectors.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


class NeighbourIndex:
    """An index of all valid vectors in ``embeddings`` (``vec_id``, ``embedding``), persisted to shared storage.

    Vectors that don't have the most common dimension can't be compared with the rest and are excluded.
    Rows with a duplicate id count as one, using their minimum distance. Other columns are ignored, and an
    empty index returns no results.
    """

    def __init__(
        self, embeddings: DataFrame, settings: ForestSettings = ForestSettings()
    ):
        self.settings = settings
        length_counts = (
            filter_valid_vectors(embeddings)
            .groupBy(F.size("vector").alias("length"))
            .count()
        )
        self.dimensions, num_rows = length_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        vectors = self._comparable(embeddings)
        self._forest = forest = embeddings.sparkSession.sparkContext.broadcast(
            self._grow(vectors, num_rows)
        )

        @F.arrow_udf("array<int>")
        def assign_leaves(batch: pa.Array) -> pa.Array:
            return pa.array(
                list(ProjectionForest(*forest.value).leaves_of(_to_matrix(batch)))
            )

        self.entries = materialize(
            vectors.withColumn("leaves", assign_leaves("vector")), as_table=True
        )

    def search(
        self, queries: DataFrame, k: int = 10, leaves: int | None = None
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each row in ``queries``.

        Returns ``query_id``, one-based ``rank``, ``vec_id`` and ``score``, the exact distance in double
        precision. Ties are broken by smaller id, and a query's own id is excluded. ``leaves`` is the number
        of leaves to probe per query, estimated by :meth:`leaves_for_recall` by default. More are probed if
        those contain fewer than ``k`` other rows.
        """
        leaf_budget = self.leaves_for_recall(queries, k) if leaves is None else leaves
        forest = self._forest
        block_rows = self.settings.block_rows
        leaf_sizes = self._leaf_sizes()
        leaves_per_tree = len(leaf_sizes) // self.settings.trees
        leaves_per_cell = min(
            leaves_per_tree,
            2 ** max(0, int(math.log2(block_rows / max(leaf_sizes.mean(), 1)))),
        )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, query in enumerate(_to_matrix(batch["vector"])):
                    selected = _select_leaves(
                        ProjectionForest(*forest.value).nearest_leaves(query),
                        leaf_budget,
                        leaf_sizes,
                        leaves_per_tree,
                        k,
                    )
                    cells, starts = np.unique(
                        selected // leaves_per_cell, return_index=True
                    )
                    leaf_lists = pa.ListArray.from_arrays(
                        np.append(starts, len(selected)), selected
                    )
                    replicated = batch.take(np.full(len(cells), row))
                    yield replicated.append_column(
                        "cell", pa.array(cells)
                    ).append_column("leaves", leaf_lists)

        targets = self.entries.select("id", "vector", F.explode("leaves").alias("leaf"))
        targets = targets.selectExpr(
            "id",
            "vector",
            f"int(leaf div {leaves_per_cell}) AS cell",
            "array(leaf) AS leaves",
        )
        valid_queries = self._comparable(queries)
        probe_schema = f"id long, vector {valid_queries.schema['vector'].dataType.simpleString()}, cell int, leaves array<int>"
        probes = materialize(
            valid_queries.mapInArrow(route_queries, probe_schema), as_table=True
        )

        def count_blocks(df: DataFrame, name: str) -> DataFrame:
            return df.groupBy("cell").agg(
                block_count(F.count("*"), block_rows).alias(name)
            )

        cells = LookupTable(
            count_blocks(probes, "probe_blocks").join(
                count_blocks(targets, "target_blocks"), "cell"
            ),
            ["cell"],
        )
        tiles = group_into_tiles(cells.join(probes), cells.join(targets), "cell", "id")
        return _rank_top_k(
            tiles.applyInArrow(lambda tile: _rerank(tile, k), _PAIRS_SCHEMA), k
        )

    def exact_search(
        self, queries: DataFrame, k: int = 10, sample: int = 100
    ) -> DataFrame:
        """Run a brute-force version of :meth:`search` on the ``sample`` queries with the smallest id hashes."""
        return self._brute_force(self._sample(self._comparable(queries), sample), k)

    def recall(
        self, queries: DataFrame, results: DataFrame, k: int = 10, sample: int = 100
    ) -> float:
        """Compute recall@k of ``results`` against exact search on a ``sample`` of the queries."""
        ground_truth = materialize(self.exact_search(queries, k, sample))
        num_missed = ground_truth.join(
            results, ["query_id", "vec_id"], "left_anti"
        ).count()
        return 1 - num_missed / max(ground_truth.count(), 1)

    def leaves_for_recall(
        self, queries: DataFrame, k: int = 10, recall: float = 0.97, sample: int = 100
    ) -> int:
        """Return the minimum number of leaves per query needed to reach ``recall`` on a ``sample`` of the queries.

        This is measured against brute-force search over all rows, because clustered vectors need only a few
        leaves while uniformly distributed ones need a large part of the index.
        """
        query_sample = self._sample(self._comparable(queries), sample)
        ground_truth = (
            self._brute_force(query_sample, k)
            .groupBy("vec_id")
            .agg(F.collect_list("query_id").alias("query_ids"))
        )
        neighbour_leaves = LookupTable(ground_truth, ["vec_id"]).join(
            self.entries.selectExpr("id AS vec_id", "leaves")
        )
        neighbour_leaves = neighbour_leaves.dropDuplicates(["vec_id"]).select(
            F.explode("query_ids"), "leaves"
        )
        vectors = dict(
            zip(query_sample["id"].to_pylist(), _to_matrix(query_sample["vector"]))
        )
        leaf_sets_by_query = {query_id: [] for query_id in vectors}
        for query_id, leaves in neighbour_leaves.collect():
            leaf_sets_by_query[query_id].append(set(leaves))
        leaves_needed = []
        for query_id, remaining in leaf_sets_by_query.items():
            for num_visited, leaf in enumerate(
                ProjectionForest(*self._forest.value).nearest_leaves(vectors[query_id]),
                1,
            ):
                leaves_needed += [
                    num_visited for leaf_set in remaining if leaf in leaf_set
                ]
                if not (
                    remaining := [
                        leaf_set for leaf_set in remaining if leaf not in leaf_set
                    ]
                ):
                    break
        return (
            int(np.quantile(leaves_needed, recall, method="higher"))
            if leaves_needed
            else self.settings.trees
        )

    def _comparable(self, embeddings: DataFrame) -> DataFrame:
        return filter_valid_vectors(embeddings).filter(
            F.size("vector") == self.dimensions
        )

    def _sample(self, vectors: DataFrame, num_rows: int) -> pa.Table:
        """Collect a sample of vectors. Ids are sampled first so that tasks only emit the selected vectors."""
        ids = sample_keys(vectors.select("id"), num_rows, self.settings.seed)
        return (
            vectors.join(F.broadcast(ids), "id", "left_semi")
            .dropDuplicates(["id"])
            .toArrow()
            .sort_by("id")
        )

    def _grow(self, vectors: DataFrame, num_rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Fit one tree per task and return the normals and thresholds of a :class:`ProjectionForest`."""
        spark = vectors.sparkSession
        settings = self.settings
        row_bytes = 8 * (self.dimensions + 1)
        max_nodes = max(1, settings.forest_bytes // (settings.trees * row_bytes))
        depth = min(
            math.ceil(math.log2(max(1, num_rows / settings.leaf_rows))),
            max_nodes.bit_length() - 1,
        )
        sample = _to_matrix(
            self._sample(vectors, settings.sample_bytes // row_bytes)["vector"]
        )
        broadcast_sample = spark.sparkContext.broadcast(
            sample.reshape(-1, self.dimensions)
        )

        def fit_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tree in (tree for batch in batches for tree in batch["id"].to_pylist()):
                normals, thresholds = grow_tree(
                    broadcast_sample.value,
                    depth,
                    np.random.default_rng([settings.seed, tree]),
                )
                yield pa.record_batch(
                    {"normals": [normals.ravel()], "thresholds": [thresholds]}
                )

        tree_ids = spark.range(settings.trees, numPartitions=settings.trees)
        trees = tree_ids.mapInArrow(
            fit_trees, "normals array<double>, thresholds array<double>"
        ).toArrow()
        broadcast_sample.unpersist()
        return _to_matrix(trees["normals"]).reshape(
            settings.trees, 2**depth, -1
        ), _to_matrix(trees["thresholds"])

    def _leaf_sizes(self) -> np.ndarray:
        """Collect the distinct id count of each leaf. The result is much smaller than the forest itself."""
        assignments = self.entries.select("id", F.explode("leaves").alias("leaf"))
        counts = (
            assignments.groupBy("leaf")
            .agg(F.count_distinct("id").alias("ids"))
            .toArrow()
        )
        sizes = np.zeros(self._forest.value[1].size, np.int64)
        sizes[counts["leaf"].to_numpy()] = counts["ids"].to_numpy()
        return sizes

    def _brute_force(self, queries: pa.Table, k: int) -> DataFrame:
        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_k_nearest(
                    queries, batch, repeat(np.ones(len(batch), bool)), k
                ).to_batches()

        return _rank_top_k(
            self.entries.select("id", "vector").mapInArrow(
                scan_partition, _PAIRS_SCHEMA
            ),
            k,
        )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def _select_leaves(
    queue: Iterator[int],
    leaf_budget: int,
    leaf_sizes: np.ndarray,
    leaves_per_tree: int,
    k: int,
) -> np.ndarray:
    """Select the first ``leaf_budget`` leaves, adding more until those from one tree contain over ``k`` ids.

    Returns the non-empty selected leaves in sorted order.
    """
    selected = list(islice(queue, max(leaf_budget, 1)))
    ids_per_tree = np.bincount(
        np.array(selected) // leaves_per_tree,
        leaf_sizes[selected],
        len(leaf_sizes) // leaves_per_tree,
    )
    while ids_per_tree.max() <= k and (leaf := next(queue, None)) is not None:
        selected.append(leaf)
        ids_per_tree[leaf // leaves_per_tree] += leaf_sizes[leaf]
    selected = np.sort(np.array(selected, np.int32))
    return selected[leaf_sizes[selected] > 0]


def _rerank(tile: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest neighbours within its selected leaves."""
    queries = tile.filter(pc.field("is_probe"))
    targets = tile.filter(~pc.field("is_probe"))
    target_leaves = pc.list_flatten(targets["leaves"]).to_numpy()
    return _find_k_nearest(
        queries,
        targets,
        (np.isin(target_leaves, leaves.values) for leaves in queries["leaves"]),
        k,
    )


def _find_k_nearest(
    queries: pa.Table,
    targets: pa.Table | pa.RecordBatch,
    wanted: Iterable[np.ndarray],
    k: int,
) -> pa.Table:
    """Return each query's ``k`` nearest distinct ids among the targets in its ``wanted`` mask, excluding its own."""
    results = {
        "query_id": [np.empty(0, np.int64)],
        "vec_id": [np.empty(0, np.int64)],
        "score": [np.empty(0)],
    }
    ids = targets["id"].to_numpy()
    vectors = _to_matrix(targets["vector"])
    for query_id, query, mask in zip(
        queries["id"].to_numpy(), _to_matrix(queries["vector"]), wanted
    ):
        rows = np.flatnonzero(mask & (ids != query_id))
        if not len(rows):
            continue
        diffs = vectors[rows]
        diffs -= query
        distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
        order = np.lexsort((ids[rows], distances))
        top_k = order[np.sort(np.unique(ids[rows][order], return_index=True)[1])[:k]]
        for name, values in zip(
            results, (np.full(len(top_k), query_id), ids[rows[top_k]], distances[top_k])
        ):
            results[name].append(values)
    return pa.table({name: np.concatenate(chunks) for name, chunks in results.items()})


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    """Deduplicate pairs and keep the top ``k`` per query. Spark applies the limit per task before the window shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    deduplicated = pairs.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    ranked = deduplicated.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)
