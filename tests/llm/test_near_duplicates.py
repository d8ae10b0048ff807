import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hemline.llm.minhash import MinHasher
from hemline.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from hemline.llm.stars import find_connected_components
from tests.compare import assert_same_rows
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    make_documents,
    table,
    add_conflicting_columns,
)


def smallest_reachable(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    while any(roots[src] != roots[dst] for src, dst in edges):
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def brute_force_clusters(texts: list[str], min_percent: int) -> list[tuple]:
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in map(str.split, texts)
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, left), (j, right) in pairs
        if 100 * len(left & right) >= min_percent * len(left | right)
    ]
    roots = smallest_reachable(range(len(shingle_sets)), edges)
    return [
        (id_, len(shingle_sets[id_]), root, id_ == root) for id_, root in roots.items()
    ]


def make_numbered_words(prefix: str, start: int, stop: int) -> list[str]:
    return [f"{prefix}{number}" for number in range(start, stop)]


def replace_random_words(
    words: list[str], n_edits: int, rng: random.Random
) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"edit{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


@pytest.mark.parametrize("block_shingles", [2**20, 12_000])
def test_groups_match_brute_force_near_threshold_across_block_sizes(
    spark, block_shingles
):
    rng = random.Random(7)
    chain = [make_numbered_words("c", start, start + 104) for start in range(0, 200, 7)]
    at_threshold, below_threshold = (
        [make_numbered_words(p, 0, 104), make_numbered_words(p, 0, stop)]
        for p, stop in (("i", 89), ("o", 88))
    )
    near_misses = [
        replace_random_words(make_numbered_words("m", 0, 120), 2, rng)
        for _ in range(50)
    ]
    near_duplicates = [
        replace_random_words(words, 1, rng) for words in near_misses[:20]
    ]
    shared_prefix_docs = [
        make_numbered_words("p", 0, 80)
        + make_numbered_words(f"u{suffix_len}-", 0, suffix_len)
        for suffix_len in range(40)
    ]
    short_docs = [["a"], ["a"], ["a", "b"], ["b", "a"], ["a"] * 5, ["a"] * 9, ["a"] * 4]
    texts = list(
        map(
            " ".join,
            chain
            + at_threshold
            + below_threshold
            + near_misses
            + near_duplicates
            + shared_prefix_docs
            + short_docs,
        )
    )
    texts += rng.choices(texts, k=30)
    rng.shuffle(texts)
    groups_df = group_near_duplicates(
        make_documents(spark, texts), MinHasher(min_percent=85), block_shingles
    )
    assert_same_rows(groups_df.collect(), brute_force_clusters(texts, 85))


def test_large_exact_and_near_duplicate_groups_each_form_one_component(spark):
    base_text, duplicate_text = (
        " ".join(make_numbered_words(prefix, 0, 60)) for prefix in "ab"
    )
    text_col = F.when(F.col("id") % 2 == 0, duplicate_text).otherwise(
        F.concat_ws(" ", F.lit(base_text), "id")
    )
    groups_df = group_near_duplicates(
        spark.range(40_000).select(F.col("id").alias("doc_id"), text_col.alias("text"))
    )
    assert_same_rows(
        groups_df.groupBy("component_id").count().collect(), [(0, 20_000), (1, 20_000)]
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = " ".join(make_numbered_words("w", 0, 300_000))
    retained_rows = [
        (1, "same text"),
        (3, None),
        (4, None),
        (5, " "),
        (6, " "),
        (None, "same text"),
        (7, long_text),
    ]
    duplicate_rows = [(1, "same text"), (2, "SAME\ttext"), (8, long_text + " more")]
    docs_df = add_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, retained_rows + duplicate_rows),
        "kept",
        "component_id",
    )
    expected_df = add_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, retained_rows), "kept", "component_id"
    )
    assert_same_rows(drop_near_duplicates(docs_df).collect(), expected_df.collect())


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_documents(spark, [])).collect() == []


def test_signature_agreement_estimates_jaccard_similarity():
    hasher = MinHasher()
    texts = [
        " ".join(make_numbered_words(f"{pair}-", start, start + 94))
        for pair in range(300)
        for start in (0, 10)
    ]
    signatures = hasher.signatures(hasher.shingle_sets(pa.array(texts)))
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx(
        np.sqrt(0.8 * 0.2 / signatures.shape[1]), rel=0.2
    )


def test_finds_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(40)] + [
        (2000, node) for node in range(1000, 1300)
    ]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)
    ]
    roots = smallest_reachable({node for edge in edges for node in edge}, edges)
    components_df = find_connected_components(
        table(
            spark,
            "one bigint, other bigint",
            [*edges, *edges[:9], (7, None), (9000, 9000)],
        )
    )
    assert dict(components_df.collect()) == {
        node: root for node, root in roots.items() if node != root
    }
