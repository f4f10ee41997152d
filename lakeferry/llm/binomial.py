"""Exact confidence bounds for a binomial proportion."""

import numpy as np

_BISECTIONS = 50


def lower_tail(failures: int, trials: int, rate: float) -> float:
    """Return the binomial CDF: ``P(X <= failures)`` for ``X ~ Binomial(trials, rate)``."""
    if failures >= trials or rate <= 0:
        return 1.0
    if rate >= 1:
        return 0.0
    counts = np.arange(failures + 1)
    log_coeffs = np.concatenate(
        [[0.0], np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))]
    )
    log_pmf = log_coeffs + counts * np.log(rate) + (trials - counts) * np.log1p(-rate)
    return min(float(np.exp(log_pmf).sum()), 1.0)


def upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound at confidence level ``1 - alpha``."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTIONS):
        middle = (low + high) / 2
        within_bound = lower_tail(failures, trials, middle) > alpha
        low, high = (middle, high) if within_bound else (low, middle)
    return high
