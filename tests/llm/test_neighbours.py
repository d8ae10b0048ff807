import math

import numpy as np
import pytest

from hemline.llm import queries
from hemline.llm.neighbours import ForestSettings, NeighbourIndex
from tests.compare import assert_same_rows
from tests.llm.samples import table, add_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_knn(
    vectors: np.ndarray, query_ids, k: int = 10
) -> dict[tuple[int, int], float]:
    ground_truth = {}
    for query_id in query_ids:
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        neighbour_ids = [
            id_
            for id_ in np.argsort(distances, kind="stable")[: k + 1]
            if id_ != query_id
        ][:k]
        ground_truth |= {(query_id, id_): distances[id_] for id_ in neighbour_ids}
    return ground_truth


def recall(results: list, ground_truth: dict) -> float:
    scores = {(row.query_id, row.vec_id): row.score for row in results}
    assert len(scores) == len(ground_truth)
    assert all(
        scores[pair] == pytest.approx(ground_truth[pair], rel=1e-12)
        for pair in scores.keys() & ground_truth.keys()
    )
    assert sorted(results) == sorted(
        results, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    return len(scores.keys() & ground_truth.keys()) / len(ground_truth)


def test_query_meets_target_recall_on_uniform_vectors(spark, data_folder):
    data_dir = str(data_folder / "sf0.1")
    rows = queries.read_table(spark, data_dir, "embeddings").orderBy("vec_id").collect()
    result_df = queries.nearest_neighbours(spark, data_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    ground_truth = brute_force_knn(
        np.array([row.embedding for row in rows]), range(0, len(rows), 100)
    )
    assert recall(result_df.collect(), ground_truth) >= 0.9


def test_clustered_vectors_meet_target_recall_with_few_leaves_beyond_tuning_sample(
    spark,
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(200, 24))[rng.integers(200, size=12_000)] + rng.normal(
        0, 0.2, (12_000, 24)
    )
    embeddings_df = table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    index = NeighbourIndex(embeddings_df, ForestSettings(block_rows=1000))
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    n_leaves = index.leaves_for_recall(queries_df)
    result_df = index.search(queries_df, leaves=n_leaves)
    assert n_leaves < 40
    measured_recall = recall(
        result_df.collect(), brute_force_knn(vectors.astype("f"), range(0, 12_000, 20))
    )
    assert (
        index.recall(queries_df, result_df, sample=600)
        == pytest.approx(measured_recall)
        and measured_recall >= 0.9
    )


def test_breaks_ties_by_smallest_id_when_duplicate_vectors_span_blocks(spark):
    vectors = np.random.default_rng(2).normal(size=(900, 4)).astype("f")
    vectors[::3] = vectors[0]
    embeddings_df = table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    result_df = NeighbourIndex(
        embeddings_df, ForestSettings(trees=2, block_rows=40)
    ).search(embeddings_df.filter("vec_id % 9 = 0"))
    assert recall(result_df.collect(), brute_force_knn(vectors, range(0, 900, 9))) == 1


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [4.0, 4.0]),
        (1, [4.0, 4.0]),
        (2, [1.0, 1.0]),
        (3, [1.0, -1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 0.0, 0.0],
    ]
    embeddings_df = add_conflicting_columns(
        table(
            spark,
            EMBEDDINGS_SCHEMA,
            [*valid_rows, *enumerate(invalid_vectors, 4), (None, [1.0, 0.0])],
        ),
        "id",
        "score",
    )
    result_df = NeighbourIndex(embeddings_df, ForestSettings(leaf_rows=1)).search(
        embeddings_df.filter("vec_id NOT IN (1, 2, 3)"), leaves=1
    )
    assert_same_rows(
        result_df.collect(), [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 1, 5.0)]
    )


@pytest.mark.parametrize("vectors", [[], [(0, [1.0, 2.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, vectors):
    embeddings_df = table(spark, EMBEDDINGS_SCHEMA, vectors)
    assert NeighbourIndex(embeddings_df).search(embeddings_df).collect() == []
