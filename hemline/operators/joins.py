"""Null-safe joins that handle skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from hemline.runtime import PARTITIONS_SETTING, materialize_with_metric

BROADCAST_SETTING = "spark.hemline.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

_MIN_HOT_KEY_FRACTION = 1e-4
# Salt buckets are hashed to tasks, so smaller buckets reduce the skew caused by collisions.
_SALT_BUCKETS_PER_TASK = 4


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


class LookupTable:
    """A materialized table with one row per key, for use in many-to-one joins.

    If its estimated size is at most ``spark.hemline.broadcastBytes``, it is broadcast to avoid shuffling
    the other side. Larger tables fall back to :func:`salted_join`.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table, size_bytes = materialize_with_metric(
            table, F.sum(_estimate_row_bytes(table))
        )
        self._limit = int(
            table.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )
        self._size = size_bytes or 0

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join with ``df`` as the left side; ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if self._size <= self._limit:
            return join_on_keys(df, F.broadcast(self.table), self.keys, how)
        return salted_join(df, self.table, self.keys, how)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Join ``df`` to a ``table`` with one row per key, using a null-safe shuffle join that salts hot keys.

    A key with more rows than the average task gets a few salt buckets for each task it would fill. Its
    row in ``table`` is replicated once per bucket; without hot keys, nothing is replicated. The salt is
    derived from the partition ID and, for a finer distribution, the optional ``spread_by`` column.
    """
    key_hash = F.xxhash64(*keys)
    hot_key_tasks = _estimate_tasks_per_hot_key(df.select(key_hash.alias("key")))
    if not hot_key_tasks:
        return join_on_keys(df, table, keys, how)
    tasks_by_hash = F.expr(
        f"map({', '.join(f'{key}L, {num_tasks}' for key, num_tasks in hot_key_tasks.items())})"
    )
    num_buckets = F.when(
        key_hash.isin(*hot_key_tasks), tasks_by_hash[key_hash] * _SALT_BUCKETS_PER_TASK
    ).otherwise(1)
    # The partition ID distributes even identical rows and is stable across task retries.
    salt_base = F.spark_partition_id() + (
        F.pmod(F.hash(spread_by), num_buckets) if spread_by else 0
    )
    salted = df.withColumn("_salt", salt_base % num_buckets)
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return join_on_keys(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def _estimate_tasks_per_hot_key(key_hashes: DataFrame) -> dict[int, int]:
    """Map each hot ``key`` to the number of shuffle tasks it would fill. A frequent-items sketch finds candidates."""
    num_tasks = int(key_hashes.sparkSession.conf.get(PARTITIONS_SETTING))
    candidates = key_hashes.freqItems(
        ["key"], max(1 / num_tasks, _MIN_HOT_KEY_FRACTION)
    ).first()[0]
    if not candidates:
        return {}
    candidate_key = F.expr(
        f"IF(key IN ({', '.join(f'{key}L' for key in candidates)}), key, NULL)"
    )
    counts = dict(key_hashes.groupBy(candidate_key).count().collect())
    rows_per_task = math.ceil(sum(counts.values()) / num_tasks)
    return {
        key: math.ceil(n / rows_per_task)
        for key, n in counts.items()
        if key is not None and n > rows_per_task
    }


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate the size of a row in a broadcast hash table, in bytes."""
    size_exprs = [f"{32 + 16 * len(table.columns)}L"]
    for field in table.schema:
        if isinstance(field.dataType, StringType):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_exprs.append(f"coalesce(2 * octet_length(to_json(`{field.name}`)), 0)")
    return F.expr(" + ".join(size_exprs))
