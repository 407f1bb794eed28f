"""L1-regularized (lasso) logistic regression, fitted by proximal Newton steps over a growing active set of features."""

from __future__ import annotations

import numpy as np

NEWTON_STEPS = 60
SWEEPS = 40
NEW_INPUTS_PER_STEP = 4
TOLERANCE = 1e-7


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the mean log loss plus ``penalty`` times the weights' L1 norm.

    Args:
        features: Boolean matrix with one row per feature and one column per example.
        labels: 0 or 1 for each example; both classes must be present.
    """
    features = np.vstack([np.ones(len(labels), bool), features])
    penalties = np.r_[0.0, np.full(len(features) - 1, penalty)]
    weights = np.zeros(len(features))

    def compute_logits(candidate: np.ndarray) -> np.ndarray:
        return candidate[candidate != 0] @ features[candidate != 0]

    def compute_loss(candidate: np.ndarray) -> float:
        logits = compute_logits(candidate)
        return np.mean(np.logaddexp(0, logits) - labels * logits) + penalties @ np.abs(
            candidate
        )

    for _ in range(NEWTON_STEPS):
        probs = sigmoid(compute_logits(weights))
        gradient = np.einsum("ij,j->i", features, (probs - labels) / len(labels))
        kkt_violations = np.where(weights == 0, np.abs(gradient) - penalties, 0)
        top_violators = np.argsort(-kkt_violations, kind="stable")[:NEW_INPUTS_PER_STEP]
        active = np.unique(
            np.r_[
                0,
                np.flatnonzero(weights),
                top_violators[kkt_violations[top_violators] > 0],
            ]
        )
        active_features = features[active].astype(float)
        hessian = (
            (active_features * np.maximum(probs * (1 - probs), TOLERANCE))
            @ active_features.T
            / len(labels)
        )
        step = np.zeros_like(weights)
        step[active] = _coordinate_descent(
            hessian, gradient[active], weights[active], penalties[active]
        )

        loss_threshold = compute_loss(weights) - TOLERANCE
        candidates = (weights + step / 2**n_backtracks for n_backtracks in range(8))
        new_weights = next(
            (
                candidate
                for candidate in candidates
                if compute_loss(candidate) < loss_threshold
            ),
            None,
        )
        if new_weights is None:
            break
        weights = new_weights
    return float(weights[0]), weights[1:]


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Return the step that minimises the L1-penalised quadratic approximation of the loss."""
    step = np.zeros(len(weights))
    for _ in range(SWEEPS):
        for i, row in enumerate(hessian):
            unpenalised = weights[i] + step[i] - (gradient[i] + row @ step) / row[i]
            step[i] = (
                np.sign(unpenalised) * max(abs(unpenalised) - penalties[i] / row[i], 0)
                - weights[i]
            )
    return step
