"""Anomaly scores based on the reconstruction error of a model trained on human bidding."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gavelwatch.functions.arrow import StepBatch
from gavelwatch.models.passes import compute_sequence_metrics, to_scaled_batch
from gavelwatch.operators.scaling import Scaler

# Latent dimension shared by all reconstruction models.
BOTTLENECK_DIM = 32

# Added to the element count to avoid division by zero, so a fully masked sequence has an error of 0.
MASK_EPSILON = 1e-8

# Number of sequences padded to full length at a time.
DENSE_CHUNK_SIZE = 16


def nonzero_step_mask(sequences: np.ndarray) -> np.ndarray:
    """Return a mask of scaled steps that are not all zero. Scaled padding is normally nonzero, so it is included."""
    return sequences.any(axis=2)


def compute_reconstruction_errors(
    sequences: DataFrame,
    scaler: Scaler,
    reconstruct: Callable[[np.ndarray], np.ndarray],
    n_steps: int,
) -> DataFrame:
    """Replace the ``steps`` column with two mean squared errors.

    ``score`` covers the steps selected by ``nonzero_step_mask`` and is the metric that thresholds
    are tuned on. ``real_error`` covers only the non-padding steps.
    """

    def compute_chunk_errors(chunk: StepBatch, padding: np.ndarray) -> np.ndarray:
        original = chunk.dense(n_steps, padding)
        residuals = reconstruct(original) - original
        step_errors = np.einsum("ijk,ijk->ij", residuals, residuals)
        masks = np.stack([nonzero_step_mask(original), chunk.real_mask(n_steps)])
        return (step_errors * masks).sum(axis=2) / (
            len(padding) * masks.sum(axis=2) + MASK_EPSILON
        )

    def compute_batch_errors(steps: pa.Array) -> tuple[np.ndarray, ...]:
        batch, padding = to_scaled_batch(steps, scaler)
        errors = np.hstack(
            [
                np.empty((2, 0)),
                *(
                    compute_chunk_errors(chunk, padding)
                    for chunk in batch.chunks(DENSE_CHUNK_SIZE)
                ),
            ]
        )
        # Matmul rounding depends on a row's position in the chunk, but bidders without bids must get identical scores.
        if len(empty_indices := np.flatnonzero(batch.lengths == 0)):
            errors[:, empty_indices] = compute_chunk_errors(
                batch.take(empty_indices[:1]), padding
            )
        return tuple(errors)

    return compute_sequence_metrics(
        sequences, compute_batch_errors, "score", "real_error"
    )
