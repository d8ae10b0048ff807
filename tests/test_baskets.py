import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from hemline.operators import baskets
from hemline.operators.baskets import find_frequent_sku_pairs, sku_bundle_groups
from hemline.operators.components import connected_components
from hemline.runtime import create_local_dataframe
from tests.compare import assert_same_rows


def make_order_lines(spark, orders):
    rows = [
        {"order_id": f"order {number}", "sku": sku}
        for number, skus in enumerate(orders)
        for sku in skus
    ]
    incomplete_rows = [{"order_id": "order 0"}, {"sku": "s1"}, {"sku": "s2"}]
    return create_local_dataframe(
        spark, rows + incomplete_rows, "order_id string, sku string"
    )


def test_pairs_match_brute_force_with_bulk_orders_and_duplicates(spark):
    rng = random.Random(9)
    skus = [f"s{number}" for number in range(150)]
    orders = [rng.choices(skus, k=rng.choice([1, 1, 2, 3, 5])) for _ in range(400)]
    orders += [
        skus[:110],
        skus[60:],
        rng.sample(skus, 70),
        skus[:12],
        skus[:12],
        skus[:12],
        ["x", "y"],
        ["y", "x"],
    ]
    pair_counts = Counter(
        pair for order in orders for pair in combinations(sorted(set(order)), 2)
    )
    sku_counts = Counter(sku for order in orders for sku in set(order))
    pairs_df, total_orders = find_frequent_sku_pairs(
        make_order_lines(spark, orders), block_size=16
    )
    assert total_orders == len(orders)
    expected = [
        (a, b, count, sku_counts[a], sku_counts[b])
        for (a, b), count in pair_counts.items()
        if count > 1
    ]
    assert_same_rows(pairs_df.collect(), expected)


def test_large_order_is_counted_without_enumerating_its_pairs(spark):
    large_order_df = spark.range(200_000).select(
        F.lit("giant").alias("order_id"), F.concat(F.lit("s"), "id").alias("sku")
    )
    pairs_df, _ = find_frequent_sku_pairs(
        large_order_df.union(
            make_order_lines(spark, [["s5", "s7"], ["s8", "elsewhere"]])
        )
    )
    assert_same_rows(pairs_df.collect(), [("s5", "s7", 2, 2, 2)])


def test_single_occurrence_pairs_are_not_materialized(spark, monkeypatch):
    materialized_counts = []
    monkeypatch.setattr(
        baskets, "materialize", lambda df: materialized_counts.append(df.count()) or df
    )
    grid = [[f"s{row}-{column}" for column in range(30)] for row in range(30)]
    find_frequent_sku_pairs(make_order_lines(spark, [*grid, *zip(*grid)]))
    assert materialized_counts == [0]


def test_connected_components_of_chain_star_and_pair(spark):
    edges = (
        [(node, node + 1) for node in range(500)]
        + [(1000, node) for node in range(1001, 1200)]
        + [(7000, 7001)]
    )
    edges_df = create_local_dataframe(
        spark, [{"a": a, "b": b} for a, b in edges], "a int, b int"
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
    )
    assert_same_rows(
        components_df.drop("component").collect(),
        [(0, 500, 501), (1000, 1199, 200), (7000, 7001, 2)],
    )


def test_bundle_edge_requires_two_percent_confidence_in_both_directions(spark):
    orders = (
        [["a", "b"], ["b", "c"], ["c", "just"], ["c", "popular"]] * 2
        + [["just"]] * 98
        + [["popular"]] * 99
    )
    groups_df = sku_bundle_groups(make_order_lines(spark, orders))
    assert_same_rows(
        groups_df.collect(), [(sku, "a", 4) for sku in ("a", "b", "c", "just")]
    )
