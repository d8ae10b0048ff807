"""Interpolated modified Kneser-Ney word model (Chen and Goodman, 1998) with join-based training and scoring."""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.llm.batches import SEED, Words, ngram_hashes, offsets, concat_ranges
from hemline.llm.text import extract_words
from hemline.llm.weight_sums import MAX_HOT_KEYS, sum_weights
from hemline.operators.joins import salted_join
from hemline.runtime import materialize, materialize_with_metric

# Text boundary tokens. Each contains a space, so it cannot collide with a real word.
START, END = "<text start>", "<text end>"

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class KneserNeyModel:
    """Kneser-Ney model in additive form. ``weights`` has one row per hashed n-gram of up to ``order`` words.

    A text's log10 probability is ``unseen`` times its token count (words plus the end token), plus the
    weight of every n-gram it contains. Each weight combines the n-gram's gain over backing off with the
    backoff penalty it applies to the next word. Scoring therefore needs only one join and one sum,
    rather than a chain of lookups per word.
    """

    order: int
    unseen: float
    weights: DataFrame

    def score(
        self,
        documents: DataFrame,
        passthrough_cols: list[str],
        max_hot_keys: int = MAX_HOT_KEYS,
    ) -> DataFrame:
        """Score the ``text`` column of each row in ``documents``.

        Returns ``passthrough_cols``, ``n_words``, ``log10_probability`` and ``perplexity``. The end token
        is scored like a word, so a null or blank text gets the probability of the end token alone.
        """
        sums = sum_weights(
            documents,
            passthrough_cols,
            self.weights,
            partial(_ngram_keys, order=self.order),
            max_hot_keys,
        )
        n_tokens = F.col("n_words") + 1
        log10_prob = F.col("total") + n_tokens * self.unseen
        perplexity = F.pow(F.lit(10.0), -log10_prob / n_tokens)
        return sums.select(
            *passthrough_cols,
            "n_words",
            log10_prob.alias("log10_probability"),
            perplexity.alias("perplexity"),
        )


def train_kneser_ney(texts: DataFrame, order: int = 3) -> KneserNeyModel:
    """Fit a model on all rows of ``texts`` (``text``), splitting on ASCII whitespace and lower-casing A-Z.

    N-gram counts stay distributed, and skewed joins on frequent contexts and suffixes are split.
    Out-of-vocabulary words share the probability mass of one extra word. With no training data, every
    probability is 1.
    """
    padded_words = F.concat(
        F.array_repeat(F.lit(START), order - 1),
        extract_words("text"),
        F.array(F.lit(END)),
    )
    word_cols = [f"word{i}" for i in range(order)]
    shifted = [
        F.slice("all", i + 1, F.size("all") - order + 1).alias(name)
        for i, name in enumerate(word_cols)
    ]
    counts = texts.select(padded_words.alias("all")).select(
        F.inline(F.arrays_zip(*shifted))
    )

    # The highest order uses raw counts. Lower orders use continuation counts (distinct preceding words).
    counts_by_order = []
    for start in range(order):
        count_stats = F.array(
            F.count("*"),
            *(F.count_if(F.col("count") == count) for count in range(1, 5)),
        )
        counts, (n_distinct, *counts_of_counts) = materialize_with_metric(
            counts.groupBy(word_cols[start:]).count(), count_stats, as_table=True
        )
        hashes = {
            "key": _hash_ngram(word_cols[start:]),
            "context": _hash_ngram(word_cols[start:-1]),
            "suffix": _hash_ngram(word_cols[start + 1 :]),
        }
        counts_by_order.insert(
            0,
            counts.withColumns(
                hashes | {"discount": _estimate_discount(counts_of_counts)}
            ),
        )

    uniform_prob = 1 / (n_distinct + 1)
    lower_order_df = None
    weight_dfs = []
    context_aggs = F.sum("count").alias("total"), (
        F.sum("discount") / F.sum("count")
    ).alias("backoff")
    for length, counts in enumerate(counts_by_order, 1):
        if length == 1:
            total, backoff = (
                counts.agg(*context_aggs).first() if n_distinct else (1, 1.0)
            )
            unseen_log_prob = math.log10(backoff * uniform_prob)
            ngram_df = counts.withColumns(
                {
                    "total": F.lit(total),
                    "backoff": F.lit(backoff),
                    "lower": F.lit(uniform_prob),
                }
            )
        else:
            contexts = counts.groupBy("context").agg(*context_aggs)
            ngram_df = salted_join(counts, contexts, ["context"]).join(
                lower_order_df, "suffix"
            )
            weight_dfs.append(
                contexts.select(
                    F.col("context").alias("key"),
                    *_build_weight_columns("backoff", "total", length - 1),
                )
            )
        ngram_df = ngram_df.selectExpr(
            "key",
            "count",
            "(count - discount) / total AS own",
            "backoff * lower AS inherited",
        )
        ngram_df = materialize(ngram_df, as_table=True) if length < order else ngram_df
        lower_order_df = ngram_df.selectExpr(
            "key AS suffix", "own + inherited AS lower"
        )
        weight_dfs.append(
            ngram_df.select(
                "key", *_build_weight_columns("1 + own / inherited", "count", length)
            )
        )

    # Only lower-order n-grams also act as contexts, so only they have two weight terms to sum.
    grouped_weights = reduce(
        DataFrame.union, weight_dfs[:-1], weight_dfs[-1].limit(0)
    ).groupBy("key")
    return KneserNeyModel(
        order,
        unseen_log_prob,
        weight_dfs[-1].union(grouped_weights.agg(F.sum("weight"), F.max("use"))),
    )


def _estimate_discount(counts_of_counts: list[int]) -> Column:
    """Estimate the discount to subtract from ``count``, given the number of n-grams with each count from 1 to 4."""
    discounts = _FALLBACK_DISCOUNTS
    if all(counts_of_counts):
        base = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        estimates = [
            k - (k + 1) * base * counts_of_counts[k] / counts_of_counts[k - 1]
            for k in (1, 2, 3)
        ]
        discounts = estimates if min(estimates) > 0 else discounts
    return F.element_at(
        F.array(*map(F.lit, discounts)), F.least("count", F.lit(3)).cast("int")
    )


def _hash_ngram(word_cols: list[str]) -> Column:
    return F.xxhash64(*map(F.xxhash64, word_cols)) if word_cols else F.lit(0)


def _build_weight_columns(
    factor_expr: str, count_col: str, length: int
) -> tuple[Column, Column]:
    """Build the log10 ``weight`` column and the ``use`` column, which estimates lookup frequency.

    ``use`` favours shorter n-grams because, for the same training count, they occur more often in new text.
    """
    return F.log10(F.expr(factor_expr)).alias("weight"), (
        F.col(count_col) / 2**length
    ).alias("use")


def _ngram_keys(words: Words, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes and the number of hashes per text.

    Includes every n-gram ending at a text's last start token, any of its words, or its end token.
    """
    start_hash, end_hash = (
        xxhash.xxh64_intdigest(token.encode(), SEED) for token in (START, END)
    )
    bounds = offsets(order + words.counts + 1)
    tokens = np.full(bounds[-1], start_hash, np.uint64)
    tokens[concat_ranges(bounds[:-1] + order, words.counts)] = words.hashes()
    tokens[bounds[1:] - 1] = end_hash
    end_positions = concat_ranges(bounds[:-1] + order - 1, words.counts + 2)
    keys = [
        hashes[end_positions - context_length]
        for context_length, hashes in enumerate(ngram_hashes(tokens, order))
    ]
    return np.stack(keys, axis=1).ravel(), (words.counts + 2) * order
