import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from hemline.operators.joins import LookupTable, join_on_keys, salted_join
from hemline.operators.ranking import exact_medians, add_running_totals, add_row_number
from hemline.runtime import create_local_dataframe
from tests.compare import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 500)
    return spark.range(0, 6000, numPartitions=8).select(key.alias("key"))


@pytest.fixture
def names(spark):
    rows = [{"key": key, "name": f"key {key}"} for key in (None, *range(0, 600, 2))]
    return create_local_dataframe(spark, rows, "key bigint, name string")


def largest_partition_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(as_if_large, skewed, names, how):
    salted_df = LookupTable(names, ["key"]).join(skewed, how)
    unsalted_df = join_on_keys(skewed, names, ["key"], how)
    assert_same_rows(salted_df.collect(), unsalted_df.collect())


def test_salted_lookup_reduces_partition_skew(as_if_large, skewed, names):
    assert largest_partition_share(join_on_keys(skewed, names, ["key"], "left")) > 1 / 3
    assert (
        largest_partition_share(LookupTable(names, ["key"]).join(skewed, "left"))
        < 1 / 4
    )


def test_salting_is_skipped_without_hot_keys(spark, as_if_large, configure, names):
    configure({"spark.sql.shuffle.partitions": 8000})
    unique_keys_df = spark.range(20_000).toDF("key")
    assert (
        "_salt"
        not in salted_join(unique_keys_df, names, ["key"])
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )


def test_lookup_is_broadcast_only_within_size_limit(configure, skewed, names):
    def is_broadcast(df):
        return (
            "Broadcast"
            in LookupTable(df, ["key"])
            .join(skewed)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    configure(
        {
            "spark.hemline.broadcastBytes": 100_000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    assert is_broadcast(names)
    assert not is_broadcast(names.withColumn("name", F.repeat("name", 100)))


def test_running_totals_span_partitions_and_distribute_hot_key(spark, as_if_large):
    rng = random.Random(2)
    rows = [
        {
            "key": rng.choice([None, "hot", "hot", f"rare {rng.randrange(40)}"]),
            "step": step,
            "n": rng.randrange(9),
        }
        for step in range(2000)
    ]
    groups = defaultdict(list)
    for row in reversed(rows):
        groups[row["key"]].append(row)
    expected = [
        (*row.values(), running_total, sum(member["n"] for member in group))
        for group in groups.values()
        for row, running_total in zip(
            group, accumulate(member["n"] for member in group)
        )
    ]
    totals_df = add_running_totals(
        create_local_dataframe(spark, rows, "key string, step int, n int"),
        ["key"],
        [F.desc("step")],
        ["n"],
    )
    assert_same_rows(totals_df.collect(), expected)
    assert (
        totals_df.where("key = 'hot'")
        .select(F.spark_partition_id(), "n_so_far")
        .toPandas()
        .iloc[:, 0]
        .nunique()
        > 1
    )


def test_row_numbers_follow_sort_order_across_partitions(spark, as_if_large):
    numbered_df = add_row_number(spark.range(1000), F.desc("id"))
    assert_same_rows(
        numbered_df.collect(), [(value, 1000 - value) for value in range(1000)]
    )


def test_medians_are_exact_for_odd_and_even_counts(spark, as_if_large):
    rng = random.Random(4)
    groups = {
        size: [float(rng.randrange(3 * size)) for _ in range(size)]
        for size in (1, 2, 3, 4, 900, 1001)
    }
    rows = [
        {"key": key, "value": value, "n": count}
        for key, values in groups.items()
        for value, count in Counter(values).items()
    ]
    medians_df = exact_medians(
        create_local_dataframe(spark, rows, "key int, value double, n bigint"),
        ["key"],
        "value",
        "n",
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(values) for key, values in groups.items()
    }
