"""A binary linear-chain conditional random field (CRF) over hashed features.

A tag sequence ``y`` has the score ``sum(u[t] * y[t]) + coupling * sum(y[t - 1] * y[t])``, where
``u[t]`` is the sum of token ``t``'s feature weights. Sequences are concatenated into one flat
array; ``linked[t]`` is true if token ``t`` follows token ``t - 1`` in the same sequence.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, cycle, islice
from typing import NamedTuple

import numpy as np

SLOT_BITS = 22


class TaggedBatch(NamedTuple):
    """Labelled tokens. ``slots`` has one row per feature type and one column per token."""

    slots: np.ndarray
    linked: np.ndarray
    tags: np.ndarray

    def slopes(self, scores: np.ndarray, coupling: float) -> tuple[np.ndarray, float]:
        """Return the gradients of the tags' log-likelihood w.r.t. token scores and coupling."""
        marginals, pair_marginals = forward_backward(scores, self.linked, coupling)
        observed_pairs = self.tags[:-1] & self.tags[1:] & self.linked[1:]
        return self.tags - marginals, observed_pairs.sum() - pair_marginals.sum()


class WeaklyLabeledBatch(NamedTuple):
    """Tokens with latent tags. ``flags[t]`` is true if token ``t``'s sequence contains tag 1."""

    slots: np.ndarray
    linked: np.ndarray
    flags: np.ndarray

    def slopes(self, scores: np.ndarray, coupling: float) -> tuple[np.ndarray, float]:
        """Return the gradients of the flags' log-likelihood w.r.t. token scores and coupling.

        A true flag excludes only the all-zero tagging, so conditioning on it divides the marginals
        by the probability of at least one positive tag. A false flag forces all tags to zero.
        """
        marginals, pair_marginals = forward_backward(scores, self.linked, coupling)
        positive_probs = any_positive_probability(scores, self.linked, coupling)
        grad_scales = self.flags / positive_probs[np.cumsum(~self.linked) - 1] - 1
        return marginals * grad_scales, (pair_marginals * grad_scales[1:]).sum()


@dataclass(frozen=True)
class ChainCrf:
    """A fitted CRF that stores only its non-negligible weights, by hash slot."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, slots: np.ndarray, linked: np.ndarray) -> np.ndarray:
        """Return each token's marginal probability of tag 1, given its whole sequence."""
        scores = self.bias + self._table.take(slots).sum(axis=0, dtype=np.float64)
        return forward_backward(scores, linked, self.coupling)[0]

    @cached_property
    def _table(self) -> np.ndarray:
        dense_weights = np.zeros(1 << SLOT_BITS, np.float32)
        dense_weights[self.slots] = self.weights
        return dense_weights

    def __reduce__(self):
        """Serialize the sparse weights only, so the cached dense table is not sent to tasks."""
        return ChainCrf, (self.slots, self.weights, self.bias, self.coupling)


def fit_crf(
    tagged_batches: Sequence[TaggedBatch],
    weak_batches: Sequence[WeaklyLabeledBatch] = (),
    epochs: int = 5,
    min_steps: int = 60,
    learning_rate: float = 0.5,
) -> ChainCrf:
    """Maximize the likelihood with mini-batch AdaGrad, on tagged and then weakly labelled data."""
    n_tokens = sum(len(b.tags) for b in tagged_batches)
    n_positive = sum(b.tags.sum() for b in tagged_batches)
    is_used = np.zeros(1 << SLOT_BITS, bool)
    for batch in chain(tagged_batches, weak_batches):
        is_used[batch.slots] = True
    slot_to_index = np.cumsum(is_used, dtype=np.int32) - 1
    # Parameter layout: one weight per used slot, then the bias and the coupling.
    weights = np.r_[
        np.zeros(is_used.sum()),
        np.log((n_positive + 0.01) / (n_tokens - n_positive + 1)),
        0.0,
    ]
    squared_grad_sum = np.ones_like(weights)
    phases = (
        islice(cycle(batches), max(min_steps, epochs * len(batches)))
        for batches in (tagged_batches, weak_batches)
    )
    for batch in chain.from_iterable(phases):
        indices = slot_to_index.take(batch.slots)
        scores = weights[-2] + weights.take(indices).sum(axis=0)
        score_grad, coupling_grad = batch.slopes(scores, weights[-1])
        gradient = np.bincount(
            indices.ravel(), np.tile(score_grad, len(indices)), len(weights)
        )
        gradient[-2:] = score_grad.sum(), coupling_grad
        squared_grad_sum += gradient**2
        weights += learning_rate * gradient / np.sqrt(squared_grad_sum)
    above_threshold = np.abs(weights[:-2]) > 0.01
    return ChainCrf(
        np.flatnonzero(is_used)[above_threshold].astype(np.int32),
        weights[:-2][above_threshold].astype(np.float32),
        *weights[-2:].tolist(),
    )


def forward_backward(
    scores: np.ndarray, linked: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probabilities of tag 1 per token and of tags (1, 1) per linked pair."""
    unary, pairwise = _potentials(scores, linked, coupling)
    forward = unary * _forward_messages(unary, pairwise)
    backward = unary * _forward_messages(unary[::-1], pairwise[::-1])[::-1]
    posterior = forward * backward / unary
    joint = pairwise * forward[:-1] * backward[1:]
    return posterior / (1 + posterior), linked[1:] * joint / (
        1 + forward[:-1] + backward[1:] + joint
    )


def any_positive_probability(
    scores: np.ndarray, linked: np.ndarray, coupling: float
) -> np.ndarray:
    """Return the probability that at least one token has tag 1, for each non-empty sequence."""
    unary, pairwise = _potentials(scores, linked, coupling)
    log_normalizers = np.bincount(
        np.cumsum(~linked) - 1, np.log1p(unary * _forward_messages(unary, pairwise))
    )
    return -np.expm1(-log_normalizers)


def _potentials(
    scores: np.ndarray, linked: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    return np.exp(np.clip(scores, -30, 30)), np.where(linked[1:], np.exp(coupling), 1.0)


def _forward_messages(unary: np.ndarray, pairwise: np.ndarray) -> np.ndarray:
    """Compute each token's forward message: the factor by which earlier tokens scale its odds.

    The recurrence is vectorized over all positions, then repeated wherever its input changed until
    convergence. A token's influence decays geometrically, so a few iterations suffice at any length.
    """
    messages = np.ones(len(unary))
    messages[1:] = (1 + pairwise * unary[:-1]) / (1 + unary[:-1])
    active = np.arange(1, len(unary) - 1)
    while len(active):
        odds = unary[active] * messages[active]
        updated = (1 + pairwise[active] * odds) / (1 + odds)
        changed = np.abs(updated - messages[active + 1]) > 1e-10 * updated
        messages[active + 1] = updated
        active = active[changed & (active + 2 < len(unary))] + 1
    return messages
