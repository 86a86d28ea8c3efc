"""A binary linear-chain conditional random field (CRF), vectorised over many sequences.

The score of a tag sequence is the sum of its positive tokens' emissions, plus one transition weight
per adjacent positive pair. With two tags, each forward or backward message is a scalar: the odds.
"""

from typing import NamedTuple

import numpy as np

_MAX_LOG_ODDS = 30.0


def _forward_messages(
    odds: np.ndarray, has_next: np.ndarray, coupling: float
) -> np.ndarray:
    """Compute each token's odds of a positive tag given the tokens up to and including it.

    Each vectorised pass updates only the tokens whose predecessor changed in the previous pass.
    This converges in a few passes regardless of sequence length.
    """
    messages = odds.copy()
    active = np.flatnonzero(has_next)
    while len(active):
        incoming, targets = messages[active], active + 1
        updated = odds[targets] * (1 + coupling * incoming) / (1 + incoming)
        changed = np.abs(updated - messages[targets]) > 1e-10 * (1 + updated)
        messages[targets] = updated
        active = targets[changed & has_next[targets]]
    return messages


def forward_backward(
    emissions: np.ndarray, bounds: np.ndarray, transition: float
) -> tuple[np.ndarray, float]:
    """Return each token's positive-tag marginal and the expected adjacent positive pair count."""
    odds = np.exp(np.clip(emissions, -_MAX_LOG_ODDS, _MAX_LOG_ODDS), dtype=np.float64)
    coupling = np.exp(transition)
    has_prev = np.ones(len(odds) + 1, bool)
    has_prev[bounds] = False
    forward = _forward_messages(odds, has_prev[1:], coupling)
    backward = _forward_messages(odds[::-1].copy(), has_prev[-2::-1].copy(), coupling)[
        ::-1
    ]
    pair_weights = coupling * forward[:-1] * backward[1:]
    pair_marginals = pair_weights / (1 + forward[:-1] + backward[1:] + pair_weights)
    return 1 / (1 + odds / (forward * backward)), pair_marginals[has_prev[1:-1]].sum()


class ChainCrf(NamedTuple):
    """A fitted CRF. ``weights`` align with the sorted ``features``; all other weights are zero."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    transition: float


def fit_chain_crf(
    features: np.ndarray,
    tags: np.ndarray,
    bounds: np.ndarray,
    l2: float,
    iterations: int = 60,
) -> ChainCrf:
    """Fit a CRF by maximising the L2-regularised log-likelihood with resilient propagation (Rprop).

    ``features`` has one row of feature ids per token.
    """
    feature_ids, feature_indices = np.unique(features, return_inverse=True)
    has_prev = np.ones(len(tags) + 1, bool)
    has_prev[bounds] = False
    observed_pairs = (tags[1:] & tags[:-1] & has_prev[1:-1]).sum()

    parameters = np.zeros(len(feature_ids) + 2)
    parameters[-2] = np.log((tags.sum() + 1) / (len(tags) + 100))
    step = np.full(len(parameters), 0.1)
    direction = np.zeros(len(parameters))
    for _ in range(iterations):
        emissions = parameters[feature_indices].sum(axis=1) + parameters[-2]
        marginals, expected_pairs = forward_backward(emissions, bounds, parameters[-1])
        errors = tags - marginals
        feature_grad = np.bincount(
            feature_indices.ravel(), np.repeat(errors, features.shape[1])
        )
        gradient = (
            np.append(feature_grad, [0, observed_pairs - expected_pairs])
            - l2 * parameters
        )
        gradient[-2] = errors.sum()
        sign_agreement = np.sign(gradient) * direction
        step = np.minimum(
            step * np.choose(sign_agreement.astype(int) + 1, [0.5, 1.0, 1.2]), 1.0
        )
        direction = np.sign(gradient) * (sign_agreement >= 0)
        parameters += step * direction
    return ChainCrf(feature_ids, parameters[:-2], *parameters[-2:])
