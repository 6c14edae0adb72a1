"""Estimate labeler reliability without ground truth (based on Dawid and Skene, 1979)."""

import numpy as np

from shiftledger.llm.fitting import sigmoid

# Prior probabilities that a labeler votes negative, abstains or votes positive (columns), for
# non-PII and PII spans (rows). The prior has the weight of twenty observed spans.
_PRIOR_VOTE_PROBS = np.array([[0.25, 0.70, 0.05], [0.02, 0.53, 0.45]])
_PRIOR_PSEUDO_COUNT = 20.0


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, known_labels: np.ndarray, steps: int = 500
) -> tuple[np.ndarray, np.ndarray]:
    """Run expectation-maximisation over distinct rows of votes (-1, 0 or 1) and their counts.

    ``known_labels`` is 0 or 1 for rows with a known class and NaN otherwise. Returns each row's
    posterior probability of being positive, and the vote probabilities indexed by labeler, class
    and vote + 1.
    """
    one_hot_votes = np.eye(3)[votes + 1]
    reliabilities = np.broadcast_to(_PRIOR_VOTE_PROBS, (votes.shape[1], 2, 3))
    prior_log_odds = 0.0
    posterior = np.zeros(len(votes))
    for _ in range(steps):
        log_likelihood_ratio = np.einsum(
            "rlv,lv->r",
            one_hot_votes,
            np.log(reliabilities[:, 1] / reliabilities[:, 0]),
        )
        prev_posterior = posterior
        posterior = np.where(
            np.isnan(known_labels),
            sigmoid(prior_log_odds + log_likelihood_ratio),
            known_labels,
        )

        class_counts = counts * np.stack([1 - posterior, posterior])
        vote_counts = (
            np.einsum("cr,rlv->lcv", class_counts, one_hot_votes)
            + _PRIOR_PSEUDO_COUNT * _PRIOR_VOTE_PROBS
        )
        reliabilities = vote_counts / vote_counts.sum(axis=2, keepdims=True)
        prior_log_odds = np.log(
            (class_counts[1].sum() + 1) / (class_counts[0].sum() + 1)
        )
        if np.allclose(posterior, prev_posterior, atol=1e-7, rtol=0):
            break
    return posterior, reliabilities
