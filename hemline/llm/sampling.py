"""Bounded sampling for fitting classifiers and indexes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_keys(df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Return up to ``size`` distinct rows with the smallest hashes. Scans ``df`` twice.

    A plain top-k would send ``size`` rows from every task to a single partition. To avoid that, an
    approximate distinct count sets a hash threshold that prefilters to about ``2 * size`` distinct rows.
    """
    row_hash = F.xxhash64(F.lit(seed), *df.columns)
    distinct_count = df.agg(F.approx_count_distinct(row_hash)).first()[0]
    within_threshold = row_hash / 2.0**64 + 0.5 <= (2 * size + 100) / max(
        distinct_count, 1
    )
    return (
        df.filter(within_threshold)
        .distinct()
        .orderBy(row_hash, *df.columns)
        .limit(size)
    )
