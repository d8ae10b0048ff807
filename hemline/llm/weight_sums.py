"""Sum word and n-gram weights for each text, using a weight table of any size.

A few hot keys make up most of any text and would skew a join, so a bounded set of them is broadcast
and summed during the scan. The remaining cold keys stay distributed. A bounded Bloom filter selects
the keys that may be among them, and only those are shuffled and joined. The texts are never shuffled.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.llm.batches import (
    Words,
    offsets,
    iter_text_slices,
    split_words,
    configure_arrow_batch_size,
)
from hemline.operators.joins import salted_join
from hemline.runtime import materialize

MAX_HOT_KEYS = 2**20

_MAX_BLOOM_WORDS = 2**22
_BLOOM_SHIFTS = (40, 46, 52, 58)

# Maps the words of a batch of texts to their concatenated 64-bit keys and the key count per text.
KeyExtractor = Callable[[Words], tuple[np.ndarray, np.ndarray]]


def sum_weights(
    documents: DataFrame,
    passthrough_cols: Sequence[str],
    weights_df: DataFrame,
    extract_keys: KeyExtractor,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Sum the weights of the keys found in each document's ``text``.

    Returns ``passthrough_cols``, ``n_words``, ``n_found`` (matched keys) and their ``total`` weight.

    ``weights_df`` has one row per ``key``, with its ``weight`` and a positive expected frequency, ``use``.
    At most ``max_hot_keys`` rows are broadcast; this limit does not affect the result.
    """
    configure_arrow_batch_size(documents.sparkSession)
    hot_table, cold_df, cold_count = split_hot_keys(weights_df, max_hot_keys)
    broadcast_lookup = documents.sparkSession.sparkContext.broadcast(
        (
            pd.Index(hot_table["key"].to_numpy()),
            hot_table["weight"].to_numpy(),
            _build_bloom_filter(cold_df, cold_count),
        )
    )

    @F.arrow_udf("n_words long, n_found long, total double, deferred array<long>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            text_slice for batch in batches for text_slice in iter_text_slices(batch)
        ):
            yield _sum_hot_key_weights(
                split_words(texts), extract_keys, *broadcast_lookup.value
            )

    # Materialize the row ids so that both uses below see the same values even if tasks are retried.
    hot_sums = documents.select(*passthrough_cols, scan("text").alias("sums"))
    hot_sums = materialize(
        hot_sums.select(
            *passthrough_cols, "sums.*", F.monotonically_increasing_id().alias("row")
        ),
        True,
    )
    cold_matches = salted_join(
        hot_sums.select("row", F.explode("deferred").alias("key")), cold_df, ["key"]
    )
    cold_sums = cold_matches.groupBy("row").agg(
        F.count("*").alias("more_found"), F.sum("weight").alias("more")
    )
    return hot_sums.join(cold_sums, "row", "left").selectExpr(
        *passthrough_cols,
        "n_words",
        "n_found + coalesce(more_found, 0) AS n_found",
        "total + coalesce(more, 0) AS total",
    )


def split_hot_keys(df: DataFrame, max_hot_keys: int) -> tuple[pa.Table, DataFrame, int]:
    """Return up to ``max_hot_keys`` rows with the highest ``use``, the other rows and their count, without a global sort."""
    # The key is a hash, so its top bits split ties into 64 buckets. A few thousand buckets allow a cutoff near any size.
    bucket = F.floor(F.log2("use") * 2) * 64 + F.shiftrightunsigned("key", 58)
    df = materialize(df.withColumn("use", bucket), as_table=True)
    bucket_counts = sorted(df.groupBy("use").count().collect(), reverse=True)
    num_hot_buckets = bisect_right(
        list(accumulate(count for _, count in bucket_counts)), max_hot_keys
    )
    is_hot = (
        F.col("use") >= bucket_counts[num_hot_buckets - 1].use
        if num_hot_buckets
        else F.lit(False)
    )
    cold_df = df.where(~is_hot).drop("use")
    return (
        df.where(is_hot).drop("use").toArrow(),
        cold_df,
        sum(count for _, count in bucket_counts[num_hot_buckets:]),
    )


def _build_bloom_filter(df: DataFrame, num_keys: int) -> np.ndarray:
    """Build a blocked Bloom filter: a key's low bits select a 64-bit word, and its high bits set four bits in it."""
    bloom_filter = np.zeros(
        min(2 ** (num_keys // 4).bit_length(), _MAX_BLOOM_WORDS), np.int64
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _BLOOM_SHIFTS
    )
    word_masks = (
        df.groupBy(F.expr(f"key & {len(bloom_filter) - 1} AS word"))
        .agg(F.expr(f"bit_or({mask_sql}) AS bits"))
        .toArrow()
    )
    bloom_filter[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return bloom_filter


def _might_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    filter_words = bloom_filter[keys & (len(bloom_filter) - 1)]
    all_bits_set = np.ones(len(keys), np.int64)
    for shift in _BLOOM_SHIFTS:
        all_bits_set &= filter_words >> (keys >> shift & 63)
    return all_bits_set.astype(bool)


def _sum_hot_key_weights(
    words: Words,
    extract_keys: KeyExtractor,
    hot_keys: pd.Index,
    weights: np.ndarray,
    bloom_filter: np.ndarray,
) -> pa.Array:
    keys, key_counts = extract_keys(words)
    keys = keys.view(np.int64)
    num_texts = len(key_counts)
    text_indices = np.repeat(np.arange(num_texts), key_counts)
    weight_indices = hot_keys.get_indexer(keys)
    hits = np.flatnonzero(weight_indices >= 0)
    misses = np.flatnonzero(weight_indices < 0)
    deferred = misses[_might_contain(bloom_filter, keys[misses])]
    columns = {
        "n_words": words.counts,
        "n_found": np.bincount(text_indices[hits], minlength=num_texts),
        "total": np.bincount(
            text_indices[hits], weights[weight_indices[hits]], num_texts
        ).astype(float),
        "deferred": pa.ListArray.from_arrays(
            offsets(np.bincount(text_indices[deferred], minlength=num_texts)),
            keys[deferred],
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
