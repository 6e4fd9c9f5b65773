"""Maximum-likelihood mixture weights, fitted by expectation-maximization (EM) with SQUAREM acceleration.

An EM step multiplies each weight by its update factor, the likelihood gradient. SQUAREM extrapolates from
two such steps (Varadhan and Roland 2008); the result is accepted if it fits at least as well as the EM step.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Lower bound on the weights, so that a weight can recover after an extrapolation overshoots.
_EPSILON = 1e-12
_MAX_STEP = 30

# Maps weights to their update factors and their contributions to the log-likelihood.
Evaluation = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def fit_mixtures(
    weights: np.ndarray, mixture_ids: np.ndarray, evaluate: Evaluation, tolerance: float
) -> np.ndarray:
    """Optimize the ``weights`` of independent mixtures, preserving each mixture's total weight.

    A mixture has converged only when all its update factors are at most ``1 + tolerance``. The likelihood
    is concave, so its mean log-likelihood is then within ``tolerance`` of the optimum.
    """

    def group_sum(values: np.ndarray) -> np.ndarray:
        return np.bincount(mixture_ids, values)[mixture_ids]

    def normalize(values: np.ndarray) -> np.ndarray:
        return np.maximum(values * target_totals / group_sum(values), _EPSILON)

    target_totals, max_alpha, (factors, _) = (
        group_sum(weights),
        np.ones(len(weights)),
        evaluate(weights),
    )
    while (active := group_sum(factors > 1 + tolerance) > 0).any():
        em_weights = normalize(weights * factors)
        em_factors, em_loglik = evaluate(em_weights)
        r = np.log(factors)
        v = np.log(em_factors / factors)
        alpha = np.clip(
            np.sqrt(group_sum(weights * r**2) / (group_sum(weights * v**2) + 1e-60)),
            1,
            max_alpha,
        )
        log_step = np.clip(2 * alpha * r + alpha**2 * v, -_MAX_STEP, _MAX_STEP)
        extrapolated = normalize(weights * np.exp(log_step))
        candidate = normalize(extrapolated * evaluate(extrapolated)[0])
        candidate_factors, candidate_loglik = evaluate(candidate)
        accepted = group_sum(candidate_loglik - em_loglik) >= 0
        weights = np.where(active, np.where(accepted, candidate, em_weights), weights)
        factors = np.where(
            active, np.where(accepted, candidate_factors, em_factors), factors
        )
        max_alpha = np.where(
            accepted, np.maximum(max_alpha, 4 * alpha), np.maximum(alpha / 4, 1)
        )
    return weights * factors
