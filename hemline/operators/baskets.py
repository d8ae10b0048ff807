"""Market basket analysis: frequently co-purchased SKU pairs and the bundle groups they form."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.operators.components import connected_components
from hemline.operators.joins import LookupTable
from hemline.runtime import materialize, materialize_with_metric

_BLOCK_SIZE = 256


def skus_bought_together(detail: DataFrame) -> DataFrame:
    """Return SKU pairs that share at least two orders. ``lift`` is the ratio of observed to expected co-occurrence."""
    pairs, total_orders = find_frequent_sku_pairs(detail)
    order_count_product = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("orders_together") * float(total_orders) / order_count_product
    return pairs.select("sku_a", "sku_b", "orders_together", lift.alias("lift"))


def sku_bundle_groups(detail: DataFrame, min_percent: int = 2) -> DataFrame:
    """Group SKUs into connected components of the co-purchase graph, each identified by its minimum SKU.

    Two SKUs have an edge if they share at least two orders, making up at least ``min_percent`` of each SKU's orders.
    """
    edges, _ = find_frequent_sku_pairs(detail, min_percent)
    members = connected_components(edges.select("sku_a", "sku_b")).withColumnRenamed(
        "node", "sku"
    )
    groups = members.groupBy("component").agg(
        F.min("sku").alias("group_sku"), F.count("*").alias("group_size")
    )
    return LookupTable(groups, ["component"]).join(members).drop("component")


def find_frequent_sku_pairs(
    detail: DataFrame, min_percent: int = 0, block_size: int = _BLOCK_SIZE
) -> tuple[DataFrame, int]:
    """Return the exact set of SKU pairs that share two or more orders, and the total number of orders.

    Each pair includes its shared order count and the order count of each SKU.

    Enumerating every pair in every order would be quadratic in the size of the largest order. This uses
    a prefix filter instead (Chaudhuri, Ganti and Kaushik, 2006): each SKU's largest order is excluded from
    the self-join. At most one of the orders that two SKUs share is excluded by either, so every qualifying
    pair still matches in another order, and the excluded one is then checked with a lookup. The largest
    order thus yields no candidates, and the second largest only pairs that are in the result. Only
    qualifying pairs are materialized.

    With ``min_percent``, the shared orders must also make up at least that percentage of each SKU's orders.
    Pairs whose order counts differ too much to qualify are pruned during the self-join.
    """
    items = detail.select("order_id", "sku").dropna().distinct()
    items, item_count = materialize_with_metric(items, F.count("*"), as_table=True)
    order_sizes = items.groupBy("order_id").agg(F.count("*").alias("order_size"))
    multi_sku_orders = LookupTable(
        order_sizes.filter(F.col("order_size") > 1), ["order_id"]
    )
    total_orders = item_count - (
        multi_sku_orders.table.agg(F.sum(F.col("order_size") - 1)).first()[0] or 0
    )

    basket_items = LookupTable(multi_sku_orders.join(items), ["order_id", "sku"])
    largest_orders = basket_items.table.groupBy("sku").agg(
        F.max(F.struct("order_size", "order_id")).alias("aside")
    )
    sku_stats = LookupTable(
        largest_orders.join(
            items.groupBy("sku").agg(F.count("*").alias("orders")), "sku"
        ),
        ["sku"],
    )
    prefix_items = sku_stats.join(basket_items.table).filter(
        F.col("order_id") != F.col("aside.order_id")
    )

    # Only the smaller of the two excluded orders can contain both SKUs, so look up the other SKU in it.
    a_is_smaller = F.col("aside_a") < F.col("aside_b")
    scaled_min_support = F.greatest("orders_a", "orders_b") * min_percent
    candidates = (
        _join_skus_within_orders(prefix_items, block_size)
        .filter(F.least("orders_a", "orders_b") * 100 >= scaled_min_support)
        .groupBy(
            *("sku_a", "sku_b", "orders_a", "orders_b"),
            F.least("aside_a", "aside_b")["order_id"].alias("order_id"),
            F.when(a_is_smaller, F.col("sku_b")).otherwise(F.col("sku_a")).alias("sku"),
        )
        .agg(F.count("*").alias("meetings"))
    )
    # Each (order_id, sku) is looked up at most once per other SKU in that order, so there are no hot join keys.
    orders_together = (
        F.col("meetings") + F.col("order_size").isNotNull().cast("int")
    ).alias("orders_together")
    pairs = (
        candidates.join(basket_items.table, ["order_id", "sku"], "left")
        .select("sku_a", "sku_b", orders_together, "orders_a", "orders_b")
        .filter(
            (F.col("orders_together") > 1)
            & (F.col("orders_together") * 100 >= scaled_min_support)
        )
    )
    return materialize(pairs), total_orders


def _join_skus_within_orders(prefix_items: DataFrame, block_size: int) -> DataFrame:
    """Self-join items to pair the SKUs in each order. Large orders are salted into blocks to avoid skew."""
    large_orders = (
        prefix_items.filter(F.col("order_size") > block_size)
        .groupBy("order_id")
        .agg(F.ceil(F.count("*") / block_size).alias("blocks"))
    )
    block_count = F.coalesce("blocks", F.lit(1))
    items_with_blocks = LookupTable(large_orders, ["order_id"]).join(
        prefix_items, "left"
    )

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return items_with_blocks.select(
            "order_id",
            *(
                F.col(name).alias(f"{name}_{suffix}")
                for name in ("sku", "aside", "orders")
            ),
            F.pmod(F.xxhash64("sku"), block_count).alias(f"block_{suffix}"),
            F.explode(F.sequence(F.lit(0), block_count - 1)).alias(
                f"block_{other_suffix}"
            ),
        )

    joined_df = build_join_side("a", "b").join(
        build_join_side("b", "a").hint("merge"), ["order_id", "block_a", "block_b"]
    )
    return joined_df.filter(F.col("sku_a") < F.col("sku_b"))
