"""Weak supervision: learn from labeler votes without ground truth (Ratner et al., 2016).

Both models are fitted on one row per distinct pattern and its count, aggregated by Spark over the
full dataset. Their input size therefore depends on the number of labelers, not on the corpus size.
"""

import numpy as np

# The prior accuracy of a labeler, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.8
PRIOR_VOTES = 20
# Labelers are assumed to beat chance, which makes the classes identifiable, and to be imperfect.
RELIABILITY_RANGE = 0.55, 0.99
_TOLERANCE = 1e-8
_MAX_ITERATIONS = 100_000


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy on the rows it votes on, using expectation-maximisation.

    ``votes`` has one column per labeler with values 1, -1 or 0 (abstain). Errors are assumed to be
    independent, so agreement indicates reliability. Rows with a single vote provide no evidence
    and are ignored.
    """
    overlap_counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(_MAX_ITERATIONS):
        p_positive = posterior(votes, reliabilities)[:, None]
        correct_votes = overlap_counts @ (
            (votes > 0) * p_positive + (votes < 0) * (1 - p_positive)
        )
        total_votes = overlap_counts @ (votes != 0)
        updated = (correct_votes + PRIOR_VOTES * PRIOR_RELIABILITY) / (
            total_votes + PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = np.clip(updated, *RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            return reliabilities
    raise ArithmeticError("The labelers' reliabilities did not converge.")


def posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the positive-class probability for each row of votes, assuming a uniform prior."""
    return _sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to soft targets, with a per-weight L2 penalty."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - targets * logits)
            + penalties @ weights**2 / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + penalties * weights
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + np.diag(penalties), gradient)
        while loss(weights - step) >= loss(weights):
            if np.abs(step).max() < _TOLERANCE:
                return weights
            step /= 2
        weights = weights - step
    raise ArithmeticError("The span classifier did not converge.")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
