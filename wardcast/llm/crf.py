"""A linear-chain conditional random field (Lafferty et al., 2001) that tags words as inside or outside a span.

With two tags, the score of a tag sequence is the sum of the feature weights of the words tagged inside, plus one
transition weight per adjacent pair of inside words. Any other choice of transition weights only shifts the bias.

The model is trained on word-level tags. When these are latent, it is trained on whether each text contains a span.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np

from wardcast.llm.arrays import reduce_rows, splitmix64
from wardcast.llm.texts import WordSpans

SLOT_BITS = 21
PREFIX_BYTES = (2, 3, 4, 5)
SUFFIX_BYTES = 4
# The leading features (the word and its prefixes) capture a word's meaning regardless of inflection and context.
N_STEM_FEATURES = 1 + len(PREFIX_BYTES)

_MAX_SCORE = 50


@dataclass(frozen=True)
class Chains:
    """Word sequences for a batch of texts. `features` holds hashed weight indices, by feature type and word."""

    features: np.ndarray
    has_next: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: WordSpans) -> "Chains":
        has_next = np.diff(words.text, append=-1) == 0
        feature_values = (
            words.hashes,
            *(words.heads & (1 << 8 * n) - 1 for n in PREFIX_BYTES),
            words.tails & (1 << 8 * SUFFIX_BYTES) - 1,
            np.roll(words.hashes * has_next, 1),
            np.roll(words.hashes, -1) * has_next,
        )
        multipliers = (
            splitmix64(np.arange(1, len(feature_values) + 1, dtype=np.uint64)) | 1
        )
        slots = [
            (value + 1) * multiplier >> 64 - SLOT_BITS
            for value, multiplier in zip(feature_values, multipliers)
        ]
        return cls(np.array(slots, np.int32), has_next, words.bounds)


class TrainingBatch(NamedTuple):
    """Training texts with a hard or soft tag per word, and a flag per text for whether it contains a span."""

    chains: Chains
    tags: np.ndarray
    has_span: np.ndarray


@dataclass(frozen=True)
class LinearChainCRF:
    weights: np.ndarray
    bias: float
    transition: float

    def marginals(self, chains: Chains) -> np.ndarray:
        """Return the marginal probability that each word is inside a span."""
        scores = self.weights.take(chains.features).sum(axis=0, dtype=float) + self.bias
        return forward_backward(scores, self.transition, chains.has_next)[0]


def forward_backward(
    scores: np.ndarray, transition: float, has_next: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probabilities that each word is inside, and that both it and the next word in its text are."""
    odds = np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))
    coupling = np.where(has_next, math.exp(transition), 1)
    backward = _forward_messages(odds[::-1], np.roll(coupling, 1)[::-1])[::-1]
    forward = odds * _forward_messages(odds, coupling)
    next_backward = np.roll(odds * backward, -1)
    inside_odds = forward * backward
    pair_weight = coupling * forward * next_backward
    return inside_odds / (1 + inside_odds), has_next * pair_weight / (
        1 + forward + next_backward + pair_weight
    )


def log_likelihood_gradient(
    batch: TrainingBatch, scores: np.ndarray, transition: float, hidden: bool
) -> tuple[np.ndarray, float]:
    """Return the gradient of the log likelihood with respect to each word's score and the transition weight.

    Uses the likelihood of the batch's tags or, if `hidden`, of all tag sequences consistent with `has_span`.
    """
    chains = batch.chains
    p_inside, p_pair = forward_backward(scores, transition, chains.has_next)
    if not hidden:
        return (
            batch.tags - p_inside,
            (batch.tags * np.roll(batch.tags, -1) * chains.has_next - p_pair).sum(),
        )
    # The tags form a Markov chain, so P(no span) is the product over words of P(outside | next word is outside).
    p_next_outside = 1 - chains.has_next * np.roll(p_inside, -1)
    p_span_end = np.clip(
        (p_inside - p_pair) / np.maximum(p_next_outside, 1e-12), 0, 1 - 1e-12
    )
    p_any_span = -np.expm1(reduce_rows(np.log1p(-p_span_end), chains.bounds))
    p_any_span = np.maximum(
        p_any_span, reduce_rows(p_inside, chains.bounds, np.maximum)
    ).repeat(np.diff(chains.bounds))
    gradient_scale = batch.has_span.repeat(np.diff(chains.bounds)) / p_any_span - 1
    return p_inside * gradient_scale, p_pair @ gradient_scale


def train_crf(
    batches: Sequence[TrainingBatch],
    n_steps: int = 400,
    learning_rate: float = 0.5,
    hidden_passes: int = 0,
) -> LinearChainCRF:
    """Maximize the conditional likelihood of the tags with AdaGrad, cycling through all batches at least once.

    With `hidden_passes`, the tags are only a warm start: that many extra epochs re-estimate them from `has_span`.
    """
    n_inside = sum(batch.tags.sum() for batch in batches)
    n_words = sum(len(batch.tags) for batch in batches)
    weights, squared_gradients = np.zeros((2, (1 << SLOT_BITS) + 2), np.float32)
    if not n_inside:
        return LinearChainCRF(weights[:-2], -_MAX_SCORE, 0)
    # The last two weights are the bias and the transition.
    weights[-2] = math.log(n_inside / (n_words - n_inside + 1))
    indexed_batches = []
    for batch in batches:
        slots, inverse = np.unique(batch.chains.features, return_inverse=True)
        indexed_batches.append(
            (
                batch,
                np.append(slots, [-2, -1]),
                inverse.ravel().astype(np.min_scalar_type(len(slots))),
            )
        )
    n_steps = max(n_steps, len(indexed_batches))
    for step, (batch, slots, inverse) in enumerate(
        islice(cycle(indexed_batches), n_steps + hidden_passes * len(indexed_batches))
    ):
        scores = (
            weights.take(batch.chains.features).sum(axis=0, dtype=float) + weights[-2]
        )
        score_gradient, transition_gradient = log_likelihood_gradient(
            batch, scores, weights[-1], hidden=step >= n_steps
        )
        gradient = np.append(
            np.bincount(inverse, np.tile(score_gradient, len(batch.chains.features))),
            [score_gradient.sum(), transition_gradient],
        )
        squared_gradients[slots] += gradient**2
        weights[slots] += (
            learning_rate * gradient / np.sqrt(squared_gradients[slots] + 1)
        )
    return LinearChainCRF(weights[:-2], float(weights[-2]), float(weights[-1]))


def _forward_messages(odds: np.ndarray, coupling: np.ndarray) -> np.ndarray:
    """Return each word's forward message: the factor by which the preceding words scale its odds of being inside.

    Each step of the recursion is a 2 x 2 matrix. The chain is split into blocks, and a vectorized matrix product per
    block yields each block's incoming message. A second vectorized pass computes the messages within the blocks.
    """
    n = len(odds)
    block_size = math.isqrt(n // 16) + 1
    odds, coupling = (
        np.pad(values, (0, -n % block_size), constant_values=1)
        .reshape(-1, block_size)
        .T.copy()
        for values in (odds, coupling)
    )
    inside, outside = np.eye(2)[:, :, None].repeat(odds.shape[1], axis=2)
    for step_odds, step_coupling in zip(odds, coupling):
        inside = inside * step_odds
        inside, outside = step_coupling * inside + outside, inside + outside
        scale = outside[0] + outside[1]
        inside, outside = inside / scale, outside / scale
    block_messages = [1.0]
    for a, b, c, d in np.vstack([inside, outside]).T.tolist():
        block_messages.append(
            (a * block_messages[-1] + b) / (c * block_messages[-1] + d)
        )
    messages = [np.array(block_messages[:-1])]
    for step_odds, step_coupling in zip(odds[:-1], coupling):
        forward = step_odds * messages[-1]
        messages.append((1 + step_coupling * forward) / (1 + forward))
    return np.array(messages).T.ravel()[:n]
