"""Top-N rankings, running totals and exact medians that avoid sorting a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemline.operators.joins import join_on_keys
from hemline.runtime import materialize_with_metric


def top_n(df: DataFrame, limit: int, *order: Column | str) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based ``position``. Each task emits only its local top rows."""
    top_rows = df.orderBy(*order).limit(limit)
    return top_rows.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: Sequence[str],
) -> DataFrame:
    """Add each group's inclusive running total, ``<measure>_so_far``, and its total, ``<measure>_in_all``.

    A window partitioned by group would process a large group in a single task. Instead, the rows are
    evenly range-partitioned, summed within each partition, and offset by the group's totals in the other
    partitions. ``keys`` and ``order`` together must uniquely identify a row, and measures must not be null.
    """
    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    partitioned, max_partition_id = materialize_with_metric(
        partitioned, F.max("_slice")
    )

    window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums, adjusted_sums = {}, {}
    for name in measures:
        sums[f"{name}_so_far"], sums[f"{name}_in_all"] = F.sum(name).over(
            running_frame
        ), F.sum(name).over(full_frame)
        adjusted_sums[f"{name}_so_far"] = F.expr(
            f"{name}_so_far + coalesce({name}_earlier, 0)"
        )
        adjusted_sums[f"{name}_in_all"] = F.expr(
            f"coalesce({name}_whole, {name}_in_all)"
        )
    # Use one task per range partition; hashing the partition IDs would assign several to the same task.
    totals = partitioned.repartitionById(
        (max_partition_id or 0) + 1, "_slice"
    ).withColumns(sums)
    if max_partition_id:
        # Only a partition's first and last groups can span partitions, so each has at most two offset rows.
        offsets = F.broadcast(_compute_slice_offsets(partitioned, keys, measures))
        totals = join_on_keys(totals, offsets, [*keys, "_slice"], "left").withColumns(
            adjusted_sums
        )
    return totals.select(*df.columns, *sums)


def _compute_slice_offsets(
    partitioned: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """For each partition of a multi-partition group, sum the measures over its preceding and all partitions."""
    group_window = Window.partitionBy(*keys)
    preceding_frame = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        partitioned.groupBy(*keys, "_slice")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *keys,
            "_slice",
            F.count("*").over(group_window).alias("_parts"),
            *(
                F.sum(name).over(preceding_frame).alias(f"{name}_earlier")
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_whole")
                for name in measures
            ),
        )
        .filter(F.col("_parts") > 1)
    )


def add_row_number(df: DataFrame, *order: Column | str) -> DataFrame:
    """Add a global 1-based row number, ``position``, without moving all rows to a single partition."""
    numbered = add_running_totals(df.withColumn("_one", F.lit(1)), [], order, ["_one"])
    return numbered.select(
        *df.columns, F.col("_one_so_far").cast("int").alias("position")
    )


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute the exact ``median`` per group from one row per distinct value, with its frequency in ``count_col``.

    Even-sized groups use the mean of the two middle values. ``extra_aggs`` are additional aggregates
    to compute over the input rows of each group.
    """
    twice_running_count = F.col(f"{count_col}_so_far") * 2
    total_count = F.col(f"{count_col}_in_all")
    lower = F.min(F.when(twice_running_count >= total_count, F.col(value_col)))
    upper = F.min(F.when(twice_running_count > total_count, F.col(value_col)))
    running_counts = add_running_totals(df, keys, [value_col], [count_col])
    return running_counts.groupBy(*keys).agg(
        *extra_aggs, ((lower + upper) / 2).alias("median")
    )
