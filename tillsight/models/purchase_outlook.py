"""Executor-side computation for `lifetimes`: the expected future purchases of an active customer."""

from __future__ import annotations

import numpy as np

_TOLERANCE = 1e-10


def expected_purchases(
    shape: np.ndarray, rate: np.ndarray, leave: float, stay: np.ndarray, days: float
) -> np.ndarray:
    """Return expected purchases within `days`, given a Gamma(shape, rate) purchase rate and Beta(leave, stay) dropout.

    The k-th purchase occurs if at least k arrivals fall within the horizon and the customer survives each earlier one.
    Summing these probabilities uses only positive terms, so it is stable where the hypergeometric formula overflows.
    """
    nbd_prob = days / (rate + days)
    log_pmf = shape * np.log1p(-nbd_prob)
    tail_prob = np.ones(len(shape))
    survival_prob = np.ones(len(shape))
    expected = np.zeros(len(shape))
    pending, k = np.arange(len(shape)), 0
    while len(pending):
        pmf = np.exp(log_pmf[pending])
        tail_prob[pending] -= pmf
        purchase_prob = tail_prob[pending] * survival_prob[pending]
        expected[pending] += purchase_prob
        pmf_ratio = nbd_prob[pending] * (shape[pending] + k) / (k + 1)
        log_pmf[pending] += np.log(pmf_ratio)
        survival_prob[pending] *= (stay[pending] + k) / (leave + stay[pending] + k)
        # The second condition stops iterating on rows whose remaining probability is only rounding error.
        pending = pending[(purchase_prob > _TOLERANCE) & ((pmf_ratio >= 1) | (pmf > 0))]
        k = k + 1
    return expected
