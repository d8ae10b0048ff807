import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hemline.llm import attention
from hemline.llm.attention import Network, build_context_windows
from hemline.llm.batches import split_words
from hemline.llm.language_model import (
    count_words,
    score_documents,
    train_attention_model,
)
from hemline.llm.subwords import SubwordEncoder, read_ranks
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_random_text,
    make_markov_text,
    table,
    add_conflicting_columns,
)

VOCAB_SIZE = 30


@pytest.fixture
def network():
    initial = Network.from_counts(np.arange(VOCAB_SIZE, 0, -1) ** 2, 6, 5, seed=1)
    rng = np.random.default_rng(1)
    return Network(
        {name: w + rng.normal(0, 0.4, w.shape) for name, w in initial.weights.items()},
        initial.bounds,
    )


def next_token_probabilities(network: Network, history: list[int]) -> np.ndarray:
    """Compute reference next-token probabilities for one position, without batching, masking or sorting."""

    def softmax(logits):
        return np.exp(logits) / np.exp(logits).sum()

    weights = network.weights
    embeddings = network.weights["embedding"][history].astype(float)
    attn_weights = softmax(
        embeddings @ (embeddings[-1] @ weights["query_key"])
        + weights["distance"][: len(embeddings)][::-1]
    )
    hidden = np.append(
        np.clip(
            embeddings[-1] + attn_weights @ embeddings @ weights["value_output"], -1, 1
        )[:-1],
        1,
    )
    logits_by_class = np.split(weights["token_output"] @ hidden, network.bounds[1:-1])
    return np.concatenate(
        [
            p * softmax(logits)
            for p, logits in zip(
                softmax(weights["class_output"] @ hidden), logits_by_class
            )
        ]
    )


def test_windows_score_each_token_and_end_marker_once():
    counts = np.array([0, 1, 2, 3, 7, 9])
    windows = build_context_windows(
        np.arange(1, counts.sum() + 1), counts, boundary=0, context=5, overlap=2
    )
    for doc_index, tokens in enumerate(
        np.split(np.arange(1, counts.sum() + 1), counts.cumsum()[:-1])
    ):
        doc_windows = windows[windows.owners == doc_index]
        assert doc_windows.targets[doc_windows.scored].tolist() == [*tokens, 0]
        assert set(doc_windows.inputs.ravel()) == {*tokens, 0}


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(2)
    windows = build_context_windows(
        rng.integers(VOCAB_SIZE, size=60), np.array([41, 0, 19]), 0, 5, 2
    )
    gradient = network.gradient(windows)
    for name, values in network.weights.items():
        delta = rng.normal(0, 1e-6, values.shape)
        log_prob_plus, log_prob_minus = (
            Network(network.weights | {name: values + step}, network.bounds)
            .log_probabilities(windows)
            .sum()
            for step in (delta, -delta)
        )
        assert (gradient[name] * delta).sum() == pytest.approx(
            (log_prob_minus - log_prob_plus) / 2 / windows.scored.sum(), rel=1e-4
        ), name


def test_scores_and_gradients_are_independent_of_block_size(network, monkeypatch):
    windows = build_context_windows(
        np.random.default_rng(3).integers(VOCAB_SIZE, size=200),
        np.array([150, 50]),
        0,
        5,
        2,
    )
    scores = network.log_probabilities(windows)
    gradient = network.gradient(windows)
    monkeypatch.setattr(attention, "_WINDOWS_IN_CACHE", 7)
    monkeypatch.setattr(attention, "_ODDS_IN_CACHE", 50)
    assert network.log_probabilities(windows) == pytest.approx(scores)
    for name, values in network.gradient(windows).items():
        assert values == pytest.approx(gradient[name]), name


def test_large_weights_do_not_overflow(network):
    scaled_network = Network(
        {name: (w * 300).astype(np.float32) for name, w in network.weights.items()},
        network.bounds,
    )
    windows = build_context_windows(
        np.arange(VOCAB_SIZE), np.array([VOCAB_SIZE]), 0, 5, 2
    )
    assert np.isfinite(scaled_network.log_probabilities(windows)).all()
    assert all(
        np.isfinite(values).all()
        for values in scaled_network.gradient(windows).values()
    )


def test_subwords_decode_to_lowercased_words():
    ranks = read_ranks()
    subword_by_rank = {rank: subword for subword, rank in ranks.items()}
    ids, counts = SubwordEncoder(ranks).encode(split_words(pa.array(EDGE_CASE_TEXTS)))
    decoded = [
        b"".join(map(subword_by_rank.get, token_ids))
        for token_ids in np.split(ids, counts.cumsum()[:-1])
    ]
    assert decoded == [
        b"".join(b" " + word for word in (text or "").encode().lower().split())
        for text in EDGE_CASE_TEXTS
    ]


def test_batched_scores_match_token_by_token_scoring(spark):
    train_df = make_documents(spark, [make_markov_text(60, seed) for seed in range(40)])
    model = train_attention_model(train_df, count_words(train_df))
    texts = [make_markov_text(45, 99), "unseen 🧵 words", ""]
    subwords_per_token = np.bincount(model.tokens)
    overlap = model.settings.overlap
    stride = model.settings.context - model.settings.overlap
    expected = []
    for text in texts:
        ids, _ = SubwordEncoder(read_ranks()).encode(split_words(pa.array([text])))
        padded = model.tokens[[-1] * (overlap + 1) + [*ids, -1]].tolist()
        total = 0.0
        for position, target in enumerate(padded[overlap + 1 :]):
            probs = next_token_probabilities(
                model.network,
                padded[position // stride * stride : position + overlap + 1],
            )
            assert probs.sum() == pytest.approx(1)
            total += math.log10(probs[target] / subwords_per_token[target])
        expected.append(total)
    scores = (
        make_documents(spark, texts)
        .orderBy("doc_id")
        .select(model.score(F.col("text"))["score"])
        .collect()
    )
    assert [score for (score,) in scores] == pytest.approx(expected, rel=1e-4)


def test_held_out_fluent_text_scores_above_unigram_baseline_and_random_text_below(
    spark,
):
    texts = [
        make_random_text(300, 0),
        *(make_markov_text(300, seed) for seed in range(400)),
    ]
    scores = collect_by_id(
        score_documents(make_documents(spark, texts), F.col("doc_id") < 2)
    )
    random_row = scores[0]
    fluent_row = scores[1]
    upper_bound = 300 * math.log10(1 / 3)
    assert upper_bound > fluent_row.score > (upper_bound + fluent_row.base_score) / 2
    assert random_row.score < random_row.base_score


def test_scores_edge_case_rows_without_training_data(spark):
    docs_df = table(
        spark, DOCUMENTS_SCHEMA, [(1, None), (1, None), (None, "so " * 200_000)]
    )
    scores = score_documents(
        add_conflicting_columns(docs_df, "held_out", "score", "model"), F.lit(True)
    ).collect()
    actual = sorted((row.n_tokens, row.n_known, row.base_score) for row in scores)
    assert actual == [(1, 0, 0), (1, 0, 0), (200_001, 0, 0)]
    assert all(-math.inf < row.score < 0 for row in scores)
    assert score_documents(make_documents(spark, []), F.lit(False)).collect() == []
