"""A linear-chain conditional random field (CRF) with two tags: inside and outside a span.

The score of a tag sequence is the sum of the emissions of its inside tokens, plus ``coupling`` for
each pair of adjacent inside tokens. Multiple sequences are concatenated into one array; ``linked``
indicates whether a token belongs to the same sequence as the previous token.
"""

from dataclasses import dataclass

import numpy as np

from shiftledger.llm.fitting import minimise_lbfgs

_MAX_SCORE = 30.0


@dataclass(frozen=True)
class Marginals:
    """Per-token probabilities that the token is inside, and that it and its predecessor both are."""

    inside: np.ndarray
    joined: np.ndarray
    log_partition: float


def forward_backward(
    emissions: np.ndarray, coupling: float, linked: np.ndarray
) -> Marginals:
    """Compute the exact marginals of all sequences."""
    if not len(emissions):
        return Marginals(emissions, emissions, 0.0)
    odds = np.exp(np.clip(emissions, -_MAX_SCORE, _MAX_SCORE))
    transition = np.where(
        linked, np.exp(np.clip(coupling, -_MAX_SCORE, _MAX_SCORE)), 1.0
    )
    forward = odds * _compute_messages(odds[:-1], transition[1:])
    posterior_odds = forward * _compute_messages(odds[:0:-1], transition[:0:-1])[::-1]
    inside = posterior_odds / (1 + posterior_odds)
    prev_inside_odds = np.concatenate([[0.0], forward[:-1]]) * transition * linked
    return Marginals(
        inside,
        inside * prev_inside_odds / (1 + prev_inside_odds),
        float(np.log1p(forward).sum()),
    )


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    linked: np.ndarray,
    lone_outside: int = 0,
    penalty: float = 0.3,
) -> tuple[np.ndarray, float, float]:
    """Fit feature weights, bias and coupling by maximising the L2-penalised conditional likelihood.

    ``features`` holds each token's feature ids, with 0 as padding. ``lone_outside`` is the number
    of additional tokens that are tagged outside and have no features or neighbours.
    """
    n_features = int(features.max(initial=0)) + 1
    token_idx, slot_idx = np.nonzero(features)
    feature_ids = features[token_idx, slot_idx]
    n_inside_pairs = (tags[1:] & tags[:-1] & linked[1:]).sum()

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, (coupling, bias) = parameters[:n_features], parameters[n_features:]
        emissions = bias + np.bincount(token_idx, weights[feature_ids], len(tags))
        emissions = np.clip(emissions, -_MAX_SCORE, _MAX_SCORE)
        marginals = forward_backward(emissions, coupling, linked)
        loss = (
            marginals.log_partition - emissions[tags].sum() - coupling * n_inside_pairs
        )
        isolated_token_loss = np.logaddexp(0, bias)
        residuals = marginals.inside - tags
        gradient = np.append(
            np.bincount(feature_ids, residuals[token_idx], n_features),
            [
                marginals.joined.sum() - n_inside_pairs,
                residuals.sum() + lone_outside * np.exp(bias - isolated_token_loss),
            ],
        )
        penalised = np.append(parameters[:-1], 0.0)
        loss += lone_outside * isolated_token_loss + penalty / 2 * penalised @ penalised
        return loss, gradient + penalty * penalised

    initial_params = np.zeros(n_features + 2)
    initial_params[-1] = np.log((tags.sum() + 1) / (len(tags) + lone_outside + 1))
    fitted = minimise_lbfgs(objective, initial_params, steps=80)
    return fitted[:n_features], float(fitted[-1]), float(fitted[-2])


def _compute_messages(odds: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Compute ``m[t + 1] = (transition[t] odds[t] m[t] + 1) / (odds[t] m[t] + 1)``, ``m[0] = 1``."""
    return np.concatenate(
        [[1.0], _scan_mobius_maps(transition * odds, np.ones(len(odds)), odds)]
    )


def _scan_mobius_maps(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Apply the maps ``x -> (a x + b) / (c x + 1)`` in order from ``x = 1``, returning each value.

    These maps are closed under composition. Composing adjacent pairs halves the sequence, so the
    prefix scan takes log n vectorised steps instead of n scalar steps.
    """
    if len(a) < 2:
        return (a + b) / (c + 1)
    first = slice(0, len(a) - 1, 2)
    second = slice(1, None, 2)
    even = slice(0, None, 2)
    scale = 1 / (c[second] * b[first] + 1)
    values = np.empty(len(a))
    values[second] = _scan_mobius_maps(
        (a[second] * a[first] + b[second] * c[first]) * scale,
        (a[second] * b[first] + b[second]) * scale,
        (c[second] * a[first] + c[first]) * scale,
    )
    previous = np.concatenate([[1.0], values[1:-1:2]])
    values[even] = (a[even] * previous + b[even]) / (c[even] * previous + 1)
    return values
