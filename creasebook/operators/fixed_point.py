"""Solve ``value = step(value)`` for a DataFrame of unknowns in few passes over the data.

Plain fixed-point iteration converges slowly when the unknowns are tightly coupled, as ratings
within a league are. Anderson acceleration (Walker and Ni, 2011) instead continues from the linear
combination of recent proposals that minimises the residual. The history stays in the DataFrame;
only the residuals' few inner products are collected to the driver to compute the mixing weights.
"""

import logging
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from creasebook.sources.scratch import materialize

_log = logging.getLogger(__name__)


def solve(
    start: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    tolerance: float,
    history_size: int = 6,
    max_passes: int = 300,
) -> DataFrame:
    """Iterate on the ``value`` column of ``start`` until every row is within ``tolerance``.

    ``step`` returns its input with two more columns: ``proposal``, the next estimate, and
    ``error``, whose maximum bounds how far any ``value`` is from the solution.
    """
    empty_history = F.array().cast("array<double>")
    state = start.withColumns({"_proposals": empty_history, "_moves": empty_history})
    residuals = [
        F.coalesce(F.get("_moves", i), F.lit(0.0)) for i in range(history_size)
    ]
    upper_idx = np.triu_indices(history_size)
    products = {
        f"product_{i}_{j}": F.sum(residuals[i] * residuals[j])
        for i, j in zip(*upper_idx)
    }
    metric_exprs = [
        F.max("error").alias("error"),
        *(products[name].alias(name) for name in products),
    ]
    latest = {
        "_proposals": F.col("proposal"),
        "_moves": F.col("proposal") - F.col("value"),
    }
    history = {
        name: F.slice(F.array_prepend(name, entry), 1, history_size)
        for name, entry in latest.items()
    }

    num_usable = 0
    for iteration in range(1, max_passes + 1):
        observation = Observation()
        state = materialize(
            step(state).withColumns(history).observe(observation, *metric_exprs),
            "fixed-point",
        )
        metrics = observation.get
        error = metrics["error"]
        _log.debug("pass %d: error at most %s", iteration, error)
        if error is None or error <= tolerance:
            return state.withColumn("value", F.col("proposal")).select(*start.columns)

        num_usable = min(num_usable + 1, history_size)
        gram = np.zeros((history_size, history_size))
        gram[upper_idx] = gram.T[upper_idx] = [metrics[name] for name in products]
        weights, num_usable = _compute_mixing_weights(gram[:num_usable, :num_usable])
        terms = F.transform(
            F.lit(weights.tolist()), lambda w, i: w * F.col("_proposals")[i]
        )
        next_value = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
        state = state.withColumn("value", next_value).drop("proposal", "error")
    raise ArithmeticError(f"error still {error:.3g} after {max_passes} passes")


def _compute_mixing_weights(gram: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the proposal weights, newest first, and the number of history entries still usable."""
    count = len(gram)
    norms = np.sqrt(np.diag(gram))
    if norms[0] > 2 * norms.min():
        # The last step overshot: restart from the proposal with the smallest residual.
        return np.eye(count)[norms.argmin()], 0
    scaled_gram = gram / np.outer(norms, norms) + 1e-10 * np.eye(count)
    weights = np.linalg.solve(scaled_gram, 1 / norms) / norms
    return weights / weights.sum(), count
