"""Maximum-likelihood estimation of a few positive parameters, with the log-likelihood aggregated in Spark."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

MAX_PASSES = 60

# Parameters are optimised in log space, and these settings are on that scale.
_FINITE_DIFFERENCE_STEP = 1e-3
_MAX_STEP_SIZE = 2.0
_FARTHEST_FROM_START = 12.0
_MIN_CURVATURE = 1e-7
_MIN_GAIN_PER_ROW = 1e-7


class ConvergenceError(RuntimeError):
    """Raised when a fit reaches the iteration limit without converging."""


class Fit(NamedTuple):
    """The final estimates, whether the optimiser converged, and the parameters that reached a search bound."""

    parameters: dict[str, float]
    settled: bool = True
    at_limit: tuple[str, ...] = ()


def _estimate_derivatives(
    evaluate: Callable[[np.ndarray], np.ndarray], centre: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the value, gradient and Hessian at `centre`, using central differences from one batched evaluation."""
    num_params = len(centre)
    basis = np.eye(num_params)
    pairs = list(combinations_with_replacement(range(num_params), 2))
    offsets = _FINITE_DIFFERENCE_STEP * np.array(
        [basis[i] if i == j else basis[i] + basis[j] for i, j in pairs]
    )
    values = evaluate(np.vstack([centre, centre + offsets, centre - offsets]))
    forward, backward = np.split(values[1:], 2)
    slope = dict(zip(pairs, (forward - backward) / (2 * _FINITE_DIFFERENCE_STEP)))
    curvature = dict(
        zip(pairs, (forward + backward - 2 * values[0]) / _FINITE_DIFFERENCE_STEP**2)
    )
    hessian = np.empty((num_params, num_params))
    for i, j in pairs:
        hessian[i, j] = hessian[j, i] = (
            curvature[i, i]
            if i == j
            else (curvature[i, j] - curvature[i, i] - curvature[j, j]) / 2
        )
    return values[0], np.array([slope[i, i] for i in range(num_params)]), hessian


def _newton_ascent_step(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Compute a clipped Newton step, modified to ascend even where the objective is not concave."""
    eigenvalues, eigenvectors = np.linalg.eigh(hessian)
    step_sizes = (
        eigenvectors.T @ gradient / np.maximum(np.abs(eigenvalues), _MIN_CURVATURE)
    )
    return eigenvectors @ np.clip(step_sizes, -_MAX_STEP_SIZE, _MAX_STEP_SIZE)


def maximise_likelihood(
    rows: DataFrame, log_likelihood: Column, start: Mapping[str, float]
) -> Fit:
    """Find the maximum-likelihood parameters, falling back to `start` if there are no rows.

    `rows` should be materialized and have a ``weight`` column. `log_likelihood` refers to the parameters as columns.
    Each iteration makes one pass over the rows and collects a few dozen values to the driver.
    """
    if rows.isEmpty():
        return Fit(dict(start))
    mean_log_likelihood = F.sum(col("weight") * log_likelihood) / F.sum("weight")

    def evaluate(points: np.ndarray) -> np.ndarray:
        point_index = explode(sequence(lit(0), lit(len(points) - 1)))
        parameters = {
            name: lit(values)[col("point")]
            for name, values in zip(start, np.exp(points).T)
        }
        means = (
            rows.withColumn("point", point_index)
            .withColumns(parameters)
            .groupBy("point")
            .agg(mean_log_likelihood)
        )
        return np.array([value for _, value in sorted(means.collect())], dtype=float)

    initial = log_params = np.log(list(start.values()))
    best_value, gradient, hessian = _estimate_derivatives(evaluate, log_params)
    step = _newton_ascent_step(gradient, hessian)
    converged = False
    for _ in range(MAX_PASSES):
        step = (
            np.clip(
                log_params + step,
                initial - _FARTHEST_FROM_START,
                initial + _FARTHEST_FROM_START,
            )
            - log_params
        )
        if converged := bool(gradient @ step < _MIN_GAIN_PER_ROW):
            break
        value, *derivatives = _estimate_derivatives(evaluate, log_params + step)
        if value > best_value:
            log_params, best_value, gradient = log_params + step, value, derivatives[0]
            step = _newton_ascent_step(*derivatives)
        else:
            step = step / 4
    at_limit = (
        name
        for name, delta in zip(start, log_params - initial)
        if abs(delta) > _FARTHEST_FROM_START - _FINITE_DIFFERENCE_STEP
    )
    return Fit(
        dict(zip(start, np.exp(log_params).tolist())), converged, tuple(at_limit)
    )
