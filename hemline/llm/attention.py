"""A small causal self-attention network in NumPy, run by each task on a batch of context windows.

One head attends over token embeddings with a learned relative position bias, followed by a residual connection
and a hard tanh. With a single head, the query and key projections are fused into one matrix, as are the
value and output projections. The softmax is class-factored: it predicts a token class, then a token within it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from hemline.llm.batches import offsets, concat_ranges

Weights = dict[str, np.ndarray]

# Logits are clipped to this bound, so softmax needs no max-subtraction pass.
_MAX_EXPONENT = 40.0
# Batches are processed in blocks that fit in the CPU cache. Block sizes do not affect results.
_WINDOWS_IN_CACHE, _ODDS_IN_CACHE = 200, 60_000
_FIRST_DECAY, _SECOND_DECAY = 0.9, 0.99


@dataclass(frozen=True)
class Windows:
    """A batch of context windows, with one row of token ``inputs`` per window.

    The trailing columns predict ``targets``. ``scored`` is the loss mask, and ``owners`` holds source text indices.
    """

    inputs: np.ndarray
    targets: np.ndarray
    scored: np.ndarray
    owners: np.ndarray

    def __len__(self) -> int:
        return len(self.owners)

    def __getitem__(self, rows: slice | np.ndarray) -> "Windows":
        return Windows(
            self.inputs[rows], self.targets[rows], self.scored[rows], self.owners[rows]
        )

    def distances(self) -> np.ndarray:
        """Return the relative distance from each query position back to each input position."""
        positions = np.arange(self.inputs.shape[1])
        return positions[-self.targets.shape[1] :, None] - positions


def build_context_windows(
    tokens: np.ndarray, counts: np.ndarray, boundary: int, context: int, overlap: int
) -> Windows:
    """Build sliding windows of ``context`` inputs that score every token and end-of-text marker exactly once.

    The first ``overlap`` inputs of a window are context only. Each text is padded with ``boundary`` on both sides.
    """
    stride = context - overlap
    num_windows = counts // stride + 1
    text_offsets = offsets(overlap + 1 + num_windows * stride)
    padded = np.full(text_offsets[-1], boundary, np.int32)
    padded[concat_ranges(text_offsets[:-1] + overlap + 1, counts)] = tokens
    text_ids = np.repeat(np.arange(len(counts)), num_windows)
    starts = concat_ranges(np.zeros_like(num_windows), num_windows) * stride
    rows = np.lib.stride_tricks.sliding_window_view(padded, context + 1)[
        text_offsets[text_ids] + starts
    ]
    return Windows(
        rows[:, :-1],
        rows[:, overlap + 1 :],
        np.arange(stride) <= (counts[text_ids] - starts)[:, None],
        text_ids,
    )


class _Activations(NamedTuple):
    """Forward-pass activations for a block. Fields through ``attention`` are per window; the rest are per position."""

    inputs: np.ndarray
    seen: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    current: np.ndarray
    attended: np.ndarray
    hidden: np.ndarray


class _ClassOutput(NamedTuple):
    """Output layer values for the positions ``rows``, whose targets are among the ``tokens`` of class ``number``.

    ``odds`` holds exponentiated logits, with one column per position and one row per row of ``table``: first the
    classes (``of_classes``), then this class's tokens (``of_tokens``). ``picks`` holds the targets' flat indices
    into ``of_tokens``.
    """

    number: int
    tokens: slice
    rows: np.ndarray
    inputs: np.ndarray
    table: np.ndarray
    odds: np.ndarray
    of_classes: np.ndarray
    of_tokens: np.ndarray
    class_totals: np.ndarray
    token_totals: np.ndarray
    picks: np.ndarray


@dataclass(frozen=True)
class Network:
    """Model ``weights`` and token class ``bounds``. Token ids are assigned in descending order of frequency."""

    weights: Weights
    bounds: np.ndarray

    @staticmethod
    def from_counts(
        counts: np.ndarray, hidden_size: int, context: int, seed: int
    ) -> "Network":
        """Initialize a network to predict the unigram distribution. ``counts`` must be positive and descending."""
        # Balancing classes by the sum of sqrt(count) gives frequent tokens small classes and avoids very large ones.
        cum_sqrt = offsets(np.ceil(np.sqrt(counts)))
        bounds = np.unique(
            np.searchsorted(
                cum_sqrt,
                np.linspace(0, cum_sqrt[-1], round(len(counts) ** 0.5 / 1.5) + 1),
            )
        )
        rng = np.random.default_rng(seed)
        weights = {
            "embedding": rng.normal(0, 0.3, (len(counts), hidden_size)),
            "query_key": rng.normal(0, 0.3 / hidden_size, (hidden_size, hidden_size)),
            "value_output": rng.normal(0, 1 / hidden_size, (hidden_size, hidden_size)),
            "distance": -0.5 * np.arange(context),
            "class_output": np.zeros((len(bounds) - 1, hidden_size)),
            "token_output": np.zeros((len(counts), hidden_size)),
        }
        class_counts = np.add.reduceat(counts, bounds[:-1])
        weights["class_output"][:, -1] = np.log(class_counts / class_counts.mean())
        weights["token_output"][:, -1] = np.log(
            counts / np.repeat(class_counts / np.diff(bounds), np.diff(bounds))
        )
        return Network(
            {name: values.astype(np.float32) for name, values in weights.items()},
            bounds,
        )

    def log_probabilities(self, windows: Windows) -> np.ndarray:
        """Return the natural log probability of each scored target, and 0 at masked positions."""
        hidden = np.concatenate([block.hidden for block in self._attend(windows)])
        return (
            self._predict(hidden, windows.targets.ravel()).reshape(
                windows.targets.shape
            )
            * windows.scored
        )

    def gradient(self, windows: Windows) -> Weights:
        """Compute the gradient of the mean negative log-likelihood over the scored targets."""
        grads = {name: np.zeros_like(values) for name, values in self.weights.items()}
        blocks = list(self._attend(windows))
        d_hidden = self._predict_back(
            np.concatenate([block.hidden for block in blocks]), windows, grads
        )
        d_blocks = np.split(
            d_hidden, np.cumsum([len(block.hidden) for block in blocks])
        )
        d_biases = sum(
            self._attend_back(block, d_block, grads)
            for block, d_block in zip(blocks, d_blocks)
        )
        np.add.at(grads["distance"], windows.distances().clip(0), d_biases)
        return grads

    @cached_property
    def _classes(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.bounds) - 1, dtype=np.uint16), np.diff(self.bounds)
        )

    @cached_property
    def _embedding_cells(self) -> np.ndarray:
        return np.arange(self.weights["embedding"].size).reshape(
            self.weights["embedding"].shape
        )

    def _attend(self, windows: Windows) -> Iterator[_Activations]:
        weights = self.weights
        distances = windows.distances()
        # Causal mask: a negative distance indicates a future position.
        mask = np.where(distances >= 0, _clipped_exp(weights["distance"][distances]), 0)
        for start in range(0, len(windows), _WINDOWS_IN_CACHE):
            inputs = windows.inputs[start : start + _WINDOWS_IN_CACHE].astype(np.intp)
            embeddings = weights["embedding"].take(inputs, axis=0)
            keys = np.ascontiguousarray(embeddings.mT)
            query_inputs = embeddings[:, -len(mask) :].reshape(
                len(inputs) * len(mask), -1
            )
            queries = (query_inputs @ weights["query_key"]).reshape(
                len(inputs), len(mask), -1
            )
            attention = _clipped_exp(queries @ keys)
            attention *= mask
            attention /= _row_sums(attention)
            attn_output = (attention @ embeddings).reshape(query_inputs.shape)
            hidden = attn_output @ weights["value_output"]
            hidden += query_inputs
            hidden.clip(-1, 1, out=hidden)
            # The last unit is fixed at 1 to supply the output biases, so no gradient flows through it.
            hidden[:, -1] = 1
            yield _Activations(
                inputs,
                embeddings,
                keys,
                queries,
                attention,
                query_inputs,
                attn_output,
                hidden,
            )

    def _attend_back(
        self, block: _Activations, d_hidden: np.ndarray, grads: Weights
    ) -> np.ndarray:
        """Accumulate a block's gradients into ``grads`` and return the bias gradient for each pair of positions."""
        weights, (
            inputs,
            embeddings,
            keys,
            queries,
            attention,
            query_inputs,
            attn_output,
            hidden,
        ) = (self.weights, block)
        d_hidden *= np.abs(hidden) < 1
        grads["value_output"] += attn_output.T @ d_hidden

        d_attn_output = (d_hidden @ weights["value_output"].T.copy()).reshape(
            queries.shape
        )
        d_scores = d_attn_output @ keys
        d_scores -= _row_sums(d_scores * attention)
        d_scores *= attention
        d_queries = (d_scores @ embeddings).reshape(query_inputs.shape)
        grads["query_key"] += query_inputs.T @ d_queries

        d_hidden += d_queries @ weights["query_key"].T.copy()
        d_embeddings = attention.mT @ d_attn_output
        d_embeddings += d_scores.mT @ queries
        d_embeddings[:, -queries.shape[1] :] += d_hidden.reshape(queries.shape)
        flat_indices = self._embedding_cells.take(inputs, axis=0)
        np.add.at(
            grads["embedding"].reshape(-1), flat_indices.ravel(), d_embeddings.ravel()
        )
        return d_scores.sum(axis=0)

    def _predict(self, hidden: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the log probability of the target at each position."""
        probabilities = np.empty(len(targets))
        for block in self._output_odds(hidden, targets):
            class_probs = block.of_classes[block.number] / block.class_totals
            token_probs = block.of_tokens.take(block.picks) / block.token_totals
            probabilities[block.rows] = np.multiply(
                class_probs, token_probs, dtype=float
            )
        return np.log(probabilities)

    def _predict_back(
        self, hidden: np.ndarray, windows: Windows, grads: Weights
    ) -> np.ndarray:
        """Accumulate the output layer gradients into ``grads`` and return the gradient with respect to ``hidden``."""
        loss_weights = windows.scored.ravel() / hidden.dtype.type(
            np.count_nonzero(windows.scored)
        )
        d_sorted = np.empty_like(hidden)
        inverse_order = np.empty(len(hidden), np.intp)
        offset = 0
        for block in self._output_odds(hidden, windows.targets.ravel()):
            row_weights = loss_weights[block.rows]
            d_class_logits = block.of_classes
            d_token_logits = block.of_tokens
            d_class_logits[block.number] -= block.class_totals
            d_class_logits *= row_weights / block.class_totals
            d_token_logits.reshape(-1)[block.picks] -= block.token_totals
            d_token_logits *= row_weights / block.token_totals
            d_weights = block.odds @ block.inputs
            grads["class_output"] += d_weights[: len(d_class_logits)]
            grads["token_output"][block.tokens] += d_weights[len(d_class_logits) :]
            np.matmul(
                block.odds.T,
                block.table,
                out=d_sorted[offset : offset + len(row_weights)],
            )
            inverse_order[block.rows] = np.arange(offset, offset + len(row_weights))
            offset += len(row_weights)
        return d_sorted.take(inverse_order, axis=0)

    def _output_odds(
        self, hidden: np.ndarray, targets: np.ndarray
    ) -> Iterator[_ClassOutput]:
        """Yield factored softmax terms in blocks grouped by target class, using one matrix product per block."""
        class_output = self.weights["class_output"]
        token_output = self.weights["token_output"]
        classes = self._classes.take(targets)
        order = classes.argsort(kind="stable")
        class_starts = (
            classes[order]
            .searchsorted(np.arange(len(self.bounds), dtype=classes.dtype))
            .tolist()
        )
        index_in_class = (
            np.arange(len(token_output)) - self.bounds[self._classes]
        ).take(targets[order])
        positions = np.arange(len(order))
        ones = np.ones(len(token_output), hidden.dtype)
        # Hidden activations are in [-1, 1], so only large weights can push a logit out of bounds.
        l1_bounds = np.maximum.reduceat(
            np.einsum("ij->i", np.abs(token_output)), self.bounds[:-1]
        )
        in_bounds = (
            l1_bounds.clip(np.abs(class_output).sum(axis=1).max()) <= _MAX_EXPONENT
        )
        for class_id, (token_start, token_end) in enumerate(
            pairwise(self.bounds.tolist())
        ):
            tokens = slice(token_start, token_end)
            weights = np.concatenate([class_output, token_output[tokens]])
            block_size = max(_ODDS_IN_CACHE // len(weights), 1)
            for start in range(
                class_starts[class_id], class_starts[class_id + 1], block_size
            ):
                block = slice(
                    start, min(start + block_size, class_starts[class_id + 1])
                )
                inputs = hidden.take(order[block], axis=0)
                scores = weights @ inputs.T.copy()
                scores = (
                    np.exp(scores, out=scores)
                    if in_bounds[class_id]
                    else _clipped_exp(scores)
                )
                parts = scores[: len(class_output)], scores[len(class_output) :]
                totals = [ones[: len(part)].dot(part) for part in parts]
                target_idx = (
                    index_in_class[block] * len(inputs) + positions[: len(inputs)]
                )
                yield _ClassOutput(
                    class_id,
                    tokens,
                    order[block],
                    inputs,
                    weights,
                    scores,
                    *parts,
                    *totals,
                    target_idx,
                )


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates its own copy of a network."""

    def __init__(self, network: Network):
        self.network = Network(
            {name: values.copy() for name, values in network.weights.items()},
            network.bounds,
        )
        self.steps = 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in network.weights.items()
        }

    def step(self, windows: Windows, rate: float) -> None:
        grads = self.network.gradient(windows)
        self.steps += 1
        rate *= (1 - _SECOND_DECAY**self.steps) ** 0.5 / (1 - _FIRST_DECAY**self.steps)
        for name, values in self.network.weights.items():
            grad, (first_moment, second_moment) = grads[name], self._moments[name]
            # The epsilon terms stop the moments of long-unseen tokens from decaying into slow subnormal floats.
            first_moment += (1 - _FIRST_DECAY) * (grad - first_moment + 1e-20)
            second_moment += (1 - _SECOND_DECAY) * (grad * grad - second_moment + 1e-14)
            values -= rate * first_moment / np.sqrt(second_moment)


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits.clip(-_MAX_EXPONENT, _MAX_EXPONENT, out=logits), out=logits)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Return last-axis sums expanded to the input shape. For short rows, matmul is much faster than a broadcast sum."""
    length = values.shape[-1]
    return (
        values.reshape(-1, length) @ np.ones((length, length), values.dtype)
    ).reshape(values.shape)
