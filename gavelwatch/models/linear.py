"""Weighted ridge logistic regression, solved to floating-point precision with Newton's method.

Each pass aggregates the loss, gradient and Hessian across the shards, and the fit converges in about eight passes.
MLlib's solver needs several times as many, stops short of the minimum, and exposes only its final coefficients.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gavelwatch.functions.arrow import to_matrix
from gavelwatch.functions.sql import array, double
from gavelwatch.models.passes import sharded

L2_PENALTY = 0.01

_MAX_ITERATIONS = 50
_MIN_SHARD_ROWS = 20_000

# Convergence is quadratic: after a step this small, the next would be on the order of its square.
_STEP_TOLERANCE = 1e-6


def fit_logistic_path(
    examples: DataFrame, id_col: str, *, standardise: bool = True
) -> list[np.ndarray]:
    """Fit on materialized ``(outcome, inputs, weight)`` rows and return the terms after each Newton step.

    The terms are the coefficients of the ``inputs``, followed by the unpenalised intercept. The last entry is
    the solution. ``standardise`` penalises each coefficient as if its input had unit standard deviation.
    ``id_col`` names a column that uniquely identifies each row.
    """
    row_count, n_terms = examples.selectExpr(
        "count(*)", "max(size(inputs)) + 1"
    ).collect()[0]
    if not row_count:
        raise ValueError("There are no sequences to train on")
    iterates, losses = [np.zeros(n_terms)], []
    train_df = examples.select(id_col, "outcome", "inputs", "weight")
    with sharded(train_df, id_col, row_count, _MIN_SHARD_ROWS) as shards:
        for _ in range(_MAX_ITERATIONS):
            terms, sums = iterates[-1], shards.total(_sum_derivatives, iterates[-1])
            loss, gradient, hessian = np.split(sums[1:] / sums[0], [1, 1 + n_terms])
            hessian = hessian.reshape(n_terms, n_terms)
            if not losses:
                penalty = L2_PENALTY * np.append(
                    (
                        _variances_from_hessian(hessian)
                        if standardise
                        else np.ones(n_terms - 1)
                    ),
                    0,
                )
            loss = loss[0] + penalty @ terms**2 / 2
            if losses and loss > losses[-1] + _STEP_TOLERANCE:
                iterates[-1] = (iterates[-2] + terms) / 2
                continue
            step = np.linalg.lstsq(
                hessian + np.diag(penalty), gradient + penalty * terms
            )[0]
            iterates.append(terms - step)
            losses.append(loss)
            # With a single class there is no minimum, so also stop when the loss approaches zero.
            if min(np.abs(step).max(), loss) < _STEP_TOLERANCE:
                return iterates[1:]
    raise ArithmeticError("The logistic regression did not converge")


def probability(terms: np.ndarray) -> str:
    """Build a SQL expression that computes the bot probability from ``terms`` and the ``inputs`` array column."""
    products = (
        f"{double(term)} * inputs[{index}]" for index, term in enumerate(terms[:-1])
    )
    return f"1 / (1 + exp(-({' + '.join([*products, double(terms[-1])])})))"


def score_per_epoch(examples: DataFrame, iterates: list[np.ndarray]) -> DataFrame:
    """Return one row per example and 1-based ``epoch``, replacing ``inputs`` with the bot probability as ``score``.

    The terms are passed as array data. Expanding ``probability`` for every epoch would generate a method
    too large for the JVM to compile.
    """
    epoch_structs = array(
        f"({epoch} AS epoch, {array(map(double, terms[:-1]))} AS slopes, {double(terms[-1])} AS intercept)"
        for epoch, terms in enumerate(iterates, start=1)
    )
    logit = "aggregate(zip_with(slopes, inputs, (slope, x) -> slope * x), 0D, (total, x) -> total + x) + intercept"
    return examples.selectExpr("*", f"inline({epoch_structs})").selectExpr(
        "* EXCEPT (inputs, slopes, intercept)", f"1 / (1 + exp(-({logit}))) AS score"
    )


def _sum_derivatives(
    batches: Iterator[pa.RecordBatch], terms: np.ndarray
) -> np.ndarray:
    """Return a shard's total weight and its weighted loss, gradient and Hessian, concatenated into one vector."""
    sums = np.zeros(2 + len(terms) + len(terms) ** 2)
    for batch in batches:
        x = np.column_stack(
            [to_matrix(batch["inputs"], len(terms) - 1), np.ones(len(batch))]
        )
        weights = batch["weight"].to_numpy()
        outcomes = batch["outcome"].to_numpy()
        logits = x @ terms
        p = np.exp(-np.logaddexp(0, -logits))
        loss = weights @ (np.logaddexp(0, logits) - outcomes * logits)
        hessian = (x.T * (weights * p * (1 - p))) @ x
        sums += np.concatenate(
            [[weights.sum(), loss], (weights * (p - outcomes)) @ x, hessian.ravel()]
        )
    return sums


def _variances_from_hessian(hessian_at_zero: np.ndarray) -> np.ndarray:
    """Return each input's variance, or 1 if it is constant. At zero, the Hessian is a quarter of the second moments."""
    mean_squares = 4 * hessian_at_zero.diagonal()[:-1]
    means = 4 * hessian_at_zero[-1, :-1]
    return np.where(
        mean_squares - means**2 > 1e-9 * (1 + mean_squares), mean_squares - means**2, 1
    )
