"""Text scoring with a self-attention language model trained on the cluster, plus a unigram baseline.

Training uses local SGD with model averaging. It runs for one epoch, split into a few phases of increasing
size. In each phase, every task trains a replica of the network on its partition, and Spark averages the
replicas. Only the network, whose size is bounded by the tokenizer's vocabulary, and a bounded list of
frequent words are collected or broadcast.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.llm.attention import Adam, Network, Windows, build_context_windows
from hemline.llm.batches import (
    Words,
    as_bytes,
    iter_text_slices,
    split_words,
    configure_arrow_batch_size,
)
from hemline.llm.subwords import SubwordEncoder, read_ranks
from hemline.llm.weight_sums import split_hot_keys, sum_weights
from hemline.runtime import materialize

_SCORING_BATCH_WINDOWS = 2048
_AVERAGING_CHUNK_SIZE = 1024
_MAX_PENDING_WORDS = 2**20
_MIN_TRAINING_STEPS = 96
# Broadcast limits: the number of most frequent words (with counts), and the maximum subwords in a word's encoding.
_COMMON_WORDS, _FEW_SUBWORDS = 2**18, 16


@dataclass(frozen=True)
class AttentionSettings:
    """Network architecture and training hyperparameters.

    Each window contains ``context`` subwords. During scoring, ``overlap`` of them are repeated from the
    previous window as context. ``phases`` gives the cumulative fraction of training texts processed at
    each averaging step. ``step_windows`` is the mini-batch size, which is reduced when a task would
    otherwise run too few steps.
    """

    width: int = 16
    context: int = 16
    overlap: int = 4
    phases: tuple[float, ...] = (1 / 32, 1 / 4, 1.0)
    learning_rate: float = 0.02
    step_windows: int = 1024
    seed: int = 42

    def __post_init__(self):
        if not 0 <= self.overlap < self.context or self.phases[-1] != 1:
            raise ValueError(
                "The overlap is shorter than the context, and the last phase ends at 1."
            )


@dataclass(frozen=True)
class AttentionModel:
    """Language model over the subwords seen in training, a boundary token and one out-of-vocabulary token.

    ``tokens`` maps each subword id to the network's token id. Its last entry is the boundary token.
    """

    settings: AttentionSettings
    vocabulary: Broadcast
    tokens: np.ndarray
    network: Network

    def windows(
        self, batches: Iterator[pa.Array], overlap: int
    ) -> Iterator[tuple[Windows, np.ndarray]]:
        """Yield the context windows and per-text subword counts for each size-limited slice of texts."""
        encoder = SubwordEncoder(*self.vocabulary.value)
        for texts in (chunk for batch in batches for chunk in iter_text_slices(batch)):
            ids, counts = encoder.encode(split_words(texts))
            yield build_context_windows(
                self.tokens.take(ids),
                counts,
                self.tokens[-1],
                self.settings.context,
                overlap,
            ), counts

    def score(self, text: Column) -> Column:
        """Return a struct of ``n_subwords`` and ``score``, the log10 probability of the text and its end token."""
        # Subwords mapped to the same token split its probability evenly.
        log_subwords_per_token = np.log(
            np.bincount(self.tokens).clip(1), dtype=np.float32
        )

        @F.arrow_udf("n_subwords long, score double")
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for windows, counts in self.windows(batches, self.settings.overlap):
                text_log_probs = np.zeros(len(counts))
                for start in range(0, len(windows), _SCORING_BATCH_WINDOWS):
                    batch = windows[start : start + _SCORING_BATCH_WINDOWS]
                    token_log_probs = self.network.log_probabilities(
                        batch
                    ) - log_subwords_per_token.take(batch.targets)
                    text_log_probs += np.bincount(
                        batch.owners,
                        token_log_probs.sum(axis=1, dtype=float),
                        len(counts),
                    )
                yield pa.StructArray.from_arrays(
                    [counts, text_log_probs / np.log(10)], ["n_subwords", "score"]
                )

        return score_batches(text)


def score_documents(
    documents: DataFrame,
    held_out: Column,
    settings: AttentionSettings = AttentionSettings(),
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Train on the rows of ``documents`` (``doc_id``, ``text``) that are not ``held_out``, then score every row.

    Returns ``doc_id``, ``held_out``, the unigram baseline columns, and the attention model's ``score`` and
    ``n_subwords``. The baseline counts words plus one end token per text: ``n_tokens`` is the token count,
    ``n_known`` the number of those seen in training, ``train_tokens`` the total training token count, and
    ``base_score`` the log10 probability with add-one smoothing. Words are split on ASCII whitespace, with
    A-Z lower-cased. ``score`` depends on the seed and the input partitioning.

    A null text is treated as empty, so only its end token is scored. A null ``held_out`` is treated as
    false. Duplicate rows are trained on and scored once per occurrence. Other columns are ignored. With
    no training data, all subwords are equally likely.
    """
    texts = documents.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"
    )
    train_df = texts.filter("NOT held_out")
    counts = materialize(count_words(train_df), as_table=True)
    model = train_attention_model(train_df, counts, settings, vocabulary_path)

    is_end = F.col("word").isNull()
    n_train_tokens, vocab_size, n_end_tokens = (
        value or 0
        for value in counts.agg(
            F.sum("count"), F.count("*"), F.sum(F.when(is_end, F.col("count")))
        ).first()
    )
    weights = counts.filter(~is_end).selectExpr(
        "xxhash64(word) AS key", "log10(count + 1) AS weight", "count AS use"
    )
    scored_df = texts.withColumn("model", model.score(F.col("text")))
    sums = sum_weights(
        scored_df, ["doc_id", "held_out", "model"], weights, _word_keys, _COMMON_WORDS
    )
    return sums.selectExpr(
        "doc_id",
        "held_out",
        "n_words + 1 AS n_tokens",
        f"n_found + {int(n_end_tokens > 0)} AS n_known",
        f"{n_train_tokens}L AS train_tokens",
        f"total + log10({n_end_tokens + 1}L) - (n_words + 1) * log10({n_train_tokens + vocab_size + 1}L) AS base_score",
        "model.score",
        "model.n_subwords",
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Return ``word`` and ``count`` for the words in ``texts`` (``text``). A null word represents the end token."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return (
            sums.select(["word", "count_sum"])
            .rename_columns(["word", "count"])
            .to_batches()
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for chunk in (
            chunk for batch in batches for chunk in iter_text_slices(batch["text"])
        ):
            if sum(map(len, pending)) > _MAX_PENDING_WORDS:
                yield from merge_counts(pending)
                pending = []
            words, counts = (
                split_words(chunk)
                .spellings()
                .cast(pa.binary())
                .value_counts()
                .flatten()
            )
            end_counts = pa.table(
                {"word": pa.nulls(1, pa.binary()), "count": [len(chunk)]}
            )
            pending += [pa.table({"word": words, "count": counts}), end_counts]
        if pending:
            yield from merge_counts(pending)

    configure_arrow_batch_size(texts.sparkSession)
    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word binary, count long"
    )
    return partial_counts.groupBy(F.col("word").cast("string").alias("word")).agg(
        F.sum("count").alias("count")
    )


def train_attention_model(
    texts: DataFrame,
    word_counts: DataFrame,
    settings: AttentionSettings = AttentionSettings(),
    vocabulary_path: str | None = None,
) -> AttentionModel:
    """Train for one epoch on ``texts`` (``doc_id``, ``text``), initialising the network from their ``word_counts``."""
    ranks = read_ranks(vocabulary_path)
    counts, lexicon = _encode_word_counts(word_counts, ranks)
    seen_ids = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    token_ids = np.full(len(counts), len(seen_ids), np.int32)
    token_ids[seen_ids] = np.arange(len(seen_ids))
    token_counts = np.bincount(token_ids, counts).clip(1)
    network = Network.from_counts(
        token_counts, settings.width, settings.context, settings.seed
    )
    model = AttentionModel(
        settings,
        texts.sparkSession.sparkContext.broadcast((ranks, lexicon)),
        token_ids,
        network,
    )

    hash_fraction = (
        F.pmod(F.xxhash64(F.lit(settings.seed), "doc_id"), F.lit(2**20)) / 2**20
    )
    for start, end in pairwise((0, *settings.phases)):
        model = replace(
            model,
            network=_train_phase(
                model,
                texts.filter((hash_fraction >= start) & (hash_fraction < end)),
                start,
            ),
        )
    return model


def _word_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    return words.hashes(), words.counts


def _encode_word_counts(
    word_counts: DataFrame, ranks: dict[bytes, int]
) -> tuple[np.ndarray, pa.Table]:
    """Return counts per subword id, with the boundary token last, and a lexicon of the most frequent words."""

    @F.arrow_udf("array<int>")
    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = SubwordEncoder(ranks)
        yield from (encoder.spell(as_bytes(words)) for words in batches)

    ids = F.when(F.col("word").isNull(), F.lit([-1])).otherwise(encode_words("word"))
    encoded_df = word_counts.select(
        F.xxhash64("word").alias("key"), ids.alias("ids"), F.col("count").alias("use")
    )
    encoded_df = materialize(encoded_df, as_table=True)
    sums = (
        encoded_df.select(F.explode("ids").alias("id"), "use")
        .groupBy("id")
        .agg(F.sum("use").alias("use"))
        .toArrow()
    )
    counts = np.append(np.zeros(max(ranks.values()) + 1, np.int64), 1)
    counts[sums["id"].to_numpy()] = sums["use"].to_numpy()
    return (
        counts,
        split_hot_keys(
            encoded_df.filter(F.size("ids") <= _FEW_SUBWORDS), _COMMON_WORDS
        )[0],
    )


def _train_phase(model: AttentionModel, texts: DataFrame, progress: float) -> Network:
    """Train one replica per partition and return their average, weighted by the number of training windows."""
    settings = model.settings
    initial_weights = model.network.weights

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        optimizer = Adam(model.network)
        rng = np.random.default_rng(settings.seed)
        n_windows = 0
        for windows, _ in model.windows(
            (batch["text"] for batch in batches), overlap=0
        ):
            min_steps = min(len(windows) // 8, _MIN_TRAINING_STEPS - optimizer.steps)
            n_steps = max(math.ceil(len(windows) / settings.step_windows), min_steps)
            for batch_indices in np.array_split(rng.permutation(len(windows)), n_steps):
                optimizer.step(
                    windows[batch_indices], settings.learning_rate * (1 - progress)
                )
            n_windows += len(windows)
        if n_windows:
            flat_weights = np.concatenate(
                [array.ravel() for array in optimizer.network.weights.values()]
            )
            starts = range(0, len(flat_weights), _AVERAGING_CHUNK_SIZE)
            chunks = [
                flat_weights[start : start + _AVERAGING_CHUNK_SIZE].tobytes()
                for start in starts
            ]
            yield pa.record_batch(
                {
                    "start": starts,
                    "windows": [n_windows] * len(starts),
                    "values": chunks,
                }
            )

    def average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted_sums = defaultdict(float)
        window_counts = defaultdict(int)
        for row in (row for batch in batches for row in batch.to_pylist()):
            weighted_sums[row["start"]] += (
                np.frombuffer(row["values"], np.float32).astype(float) * row["windows"]
            )
            window_counts[row["start"]] += row["windows"]
        if weighted_sums:
            means = [
                (weighted_sums[start] / window_counts[start])
                .astype(np.float32)
                .tobytes()
                for start in weighted_sums
            ]
            yield pa.record_batch({"start": list(weighted_sums), "values": means})

    replicas = texts.select("text").mapInArrow(
        train_partition, "start long, windows long, values binary"
    )
    chunks = sorted(
        replicas.repartition("start")
        .mapInArrow(average_weights, "start long, values binary")
        .collect()
    )
    if not chunks:
        return model.network
    flat_weights = np.frombuffer(b"".join(chunk for _, chunk in chunks), np.float32)
    arrays = np.split(
        flat_weights, np.cumsum([array.size for array in initial_weights.values()])
    )
    weights = {
        name: array.reshape(initial_weights[name].shape)
        for name, array in zip(initial_weights, arrays)
    }
    return Network(weights, model.network.bounds)
