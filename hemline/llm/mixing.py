"""Temperature-based source mixing, implemented with DataFrame functions only.

A source with a fraction ``p`` of all tokens gets a weight proportional to ``p ** exponent``: exponent 1
preserves the original proportions, and 0 weights all sources equally. Weights are converted to token
quotas, which are filled with blocks of documents in a new seeded random order for each epoch of a source.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from hemline.llm.columns import get_column_refs
from hemline.llm.text import word_count
from hemline.operators.joins import LookupTable, join_on_keys
from hemline.operators.ranking import add_running_totals
from hemline.runtime import materialize, materialize_with_metric

_BISECTION_STEPS_PER_JOB = 4
_BISECTION_JOBS = 5


@dataclass(frozen=True)
class MixSettings:
    """Targets and limits for source mixing.

    The exponent is lowered from 1 until the weights' entropy reaches ``target_entropy`` times that of
    uniform weights, or until a source would be read more than ``max_epochs`` times. ``budget_tokens`` is
    the size of the mixture. It defaults to the corpus token count and is capped at ``max_epochs`` times that.
    """

    target_entropy: float = 0.95
    max_epochs: float = 4.0
    budget_tokens: int | None = None
    block_tokens: int = 65_536
    seed: int = 42

    def __post_init__(self):
        if (
            not 0 <= self.target_entropy <= 1
            or self.max_epochs <= 0
            or self.block_tokens < 1
        ):
            raise ValueError(
                "The target entropy lies between 0 and 1; epochs and block size are positive."
            )


def mix_sources(
    documents: DataFrame,
    settings: MixSettings = MixSettings(),
    tokens: Column | None = None,
) -> DataFrame:
    """Build the training order, with one row each time a document (``doc_id``, ``source``, ``text``) is sampled.

    Returns ``doc_id``, ``source``, zero-based ``epoch``, ``n_tokens``, the sample's ``token_offset`` in the
    mixed stream, its source's ``weight`` and ``quota``, and the ``exponent``. Sources are interleaved evenly
    by block, and each is within half a document of its quota. ``tokens`` is the per-row token count
    expression and defaults to the word count. The text column is read once and never shuffled.

    Rows without tokens, including null texts, are skipped. Null is a valid source or id. Rows with the same
    source and id are sampled together as one document. Ties are broken by block and id, so the result is
    independent of partitioning. Other columns are ignored, and empty input produces empty output.
    """
    tokens = word_count("text") if tokens is None else tokens
    doc_sizes = documents.groupBy("source", "doc_id").agg(
        F.sum(tokens).alias("n_tokens")
    )
    doc_sizes = materialize(doc_sizes.filter("n_tokens > 0"), as_table=True)
    totals = doc_sizes.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
    source_weights = LookupTable(compute_source_weights(totals, settings), ["source"])

    seed = F.lit(settings.seed)
    block_id = F.pmod(
        F.xxhash64(seed, "doc_id"), F.ceil(F.col("tokens") / settings.block_tokens)
    )
    doc_blocks = source_weights.join(doc_sizes).select(
        "source", block_id.alias("block"), "doc_id", "n_tokens"
    )
    block_epochs = _permute_blocks(doc_blocks, source_weights, seed)

    block_window = Window.partitionBy("source", "block", "epoch").orderBy(
        F.xxhash64(seed, "epoch", "doc_id"), "doc_id"
    )
    samples = (
        join_on_keys(doc_blocks, block_epochs, ["source", "block"])
        .withColumn("before", F.sum("n_tokens").over(block_window) - F.col("n_tokens"))
        .filter("2 * (block_start + before) + n_tokens <= 2 * quota")
    )
    interleaved = _interleave_blocks(materialize(samples, as_table=True))
    return interleaved.select(
        "doc_id",
        "source",
        "epoch",
        "n_tokens",
        "token_offset",
        "weight",
        "quota",
        "exponent",
    )


def get_mixed_documents(
    documents: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the sampled rows with ``epoch``, ``n_tokens``, ``token_offset`` and ``weight`` added or replaced."""
    mix_columns = ["epoch", "n_tokens", "token_offset", "weight"]
    samples = mix_sources(documents, settings).groupBy("source", "doc_id")
    # A document is sampled at most once per epoch, which bounds the collected list.
    samples = LookupTable(
        samples.agg(F.collect_list(F.struct(*mix_columns)).alias("epoch")),
        ["source", "doc_id"],
    )
    base_docs = documents.drop(*mix_columns)
    return samples.join(base_docs).select(
        *get_column_refs(base_docs), F.inline("epoch")
    )


def compute_source_weights(
    totals: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``quota``. Expects one row per ``source`` with a positive ``tokens`` count."""
    stats_expr = F.struct(
        F.count("*").alias("sources"),
        F.sum("tokens").alias("tokens"),
        F.min("tokens").alias("least"),
    )
    totals, stats = materialize_with_metric(totals, stats_expr)
    exponent, norm, budget = 1.0, 1.0, 0
    if stats.sources:
        requested_tokens = (
            stats.tokens if settings.budget_tokens is None else settings.budget_tokens
        )
        budget = min(requested_tokens, math.floor(settings.max_epochs * stats.tokens))
        exponent, norm = _bisect_exponent(totals, stats, budget, settings)
    weight = F.pow("tokens", F.lit(exponent)) / norm
    quota = F.least(
        F.round(weight * budget).cast("long"),
        F.floor(F.col("tokens") * settings.max_epochs),
    )
    return totals.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "quota": quota}
    )


def _bisect_exponent(
    totals: DataFrame, stats: Row, budget: int, settings: MixSettings
) -> tuple[float, float]:
    """Find the exponent by bisection and return it with the sum of ``tokens ** exponent``.

    Entropy and the smallest source's epoch count both decrease as the exponent rises, so each crosses its
    threshold once. Source totals are never collected to the driver: one aggregation evaluates every
    possible midpoint of the next few bisection steps.
    """
    target = settings.target_entropy * math.log(stats.sources) - 1e-12

    def exceeds_max_epochs(exponent: float, norm: float) -> bool:
        return budget * stats.least ** (exponent - 1) / norm > settings.max_epochs * (
            1 + 1e-12
        )

    low, high, steps = 0.0, 1.0, 2**_BISECTION_STEPS_PER_JOB
    for _ in range(_BISECTION_JOBS):
        norms, entropies = _evaluate_exponents(
            totals, [low + (high - low) * step / steps for step in range(steps + 1)]
        )
        if high == 1 and entropies[high] >= target:
            return high, norms[high]
        for _ in range(_BISECTION_STEPS_PER_JOB):
            mid = (low + high) / 2
            should_increase = entropies[mid] >= target or exceeds_max_epochs(
                mid, norms[mid]
            )
            low, high = (mid, high) if should_increase else (low, mid)
    exponent = high if exceeds_max_epochs(low, norms[low]) else low
    return exponent, norms[exponent]


def _evaluate_exponents(
    totals: DataFrame, exponents: Sequence[float]
) -> tuple[dict[float, float], dict[float, float]]:
    """Return the sum of the raw weights and the entropy of the normalised weights, each keyed by exponent."""
    grid = totals.selectExpr(
        "tokens",
        f"explode(array({', '.join(f'{value}D' for value in exponents)})) AS exponent",
    )
    raw_weight = F.pow("tokens", "exponent")
    sums = (
        grid.groupBy("exponent")
        .agg(F.sum(raw_weight), F.sum(raw_weight * F.log(raw_weight)))
        .collect()
    )
    norms = {exponent: norm for exponent, norm, _ in sums}
    return norms, {
        exponent: math.log(norm) - weighted_logs / norm
        for exponent, norm, weighted_logs in sums
    }


def _permute_blocks(
    doc_blocks: DataFrame, source_weights: LookupTable, seed: Column
) -> DataFrame:
    """Permute blocks per source and epoch, keeping those whose token offset (``block_start``) is below the quota."""
    block_sizes = doc_blocks.groupBy("source", "block").agg(
        F.sum("n_tokens").alias("size")
    )
    epochs = F.sequence(F.lit(0), F.floor(F.col("quota") / F.col("tokens")).cast("int"))
    blocks = source_weights.join(block_sizes).withColumn("epoch", F.explode(epochs))
    sort_keys = ["epoch", F.xxhash64(seed, "source", "epoch", "block"), "block"]
    blocks = add_running_totals(blocks, ["source"], sort_keys, ["size"]).withColumn(
        "block_start", F.expr("size_so_far - size")
    )
    return blocks.filter("block_start < quota").drop(
        "tokens", "size", "size_so_far", "size_in_all"
    )


def _interleave_blocks(samples: DataFrame) -> DataFrame:
    """Add ``token_offset``, ordering all blocks by the fraction of their source's quota consumed."""
    keys = ["source", "block", "epoch"]
    progress = F.expr("(min(block_start) + sum(n_tokens) / 2) / min(quota)")
    blocks = samples.groupBy(*keys).agg(
        F.sum("n_tokens").alias("size"), progress.alias("progress")
    )
    blocks = add_running_totals(blocks, [], ["progress", *keys], ["size"])
    return join_on_keys(samples, blocks, keys).withColumn(
        "token_offset", F.expr("size_so_far - size + before")
    )
