"""The optimal linear autoencoder: the principal subspace of the scaled sequences (Baldi and Hornik, 1989).

MLlib's PCA would build and decompose the 4,000 x 4,000 covariance matrix in a single process. Block
Krylov iteration (Musco and Musco, 2015) only needs the product of that matrix with a few dozen
direction vectors, which tasks aggregate over their own partitions in a few passes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gavelwatch.config import AUTOENCODER, MAX_LEN, SEED
from gavelwatch.functions.arrow import StepBatch
from gavelwatch.models.layers import Tensors
from gavelwatch.models.passes import compute_sequence_metrics, to_scaled_batch, sharded
from gavelwatch.models.reconstruction import (
    BOTTLENECK_DIM,
    DENSE_CHUNK_SIZE,
    compute_reconstruction_errors,
)
from gavelwatch.operators.scaling import Scaler
from gavelwatch.operators.sequences import pack_steps
from gavelwatch.session import small_batches

# Fitting stops when a pass reduces the error by less than this fraction, or when no new directions remain.
TOLERANCE = 2e-3

_MIN_SHARD_ROWS = 256
_PRODUCT_CHUNK_SIZE = 128


@dataclass(frozen=True)
class Subspace:
    """A PCA model of flattened sequences: a ``mean`` vector and an orthonormal ``basis`` with one row per component."""

    model_type: ClassVar[str] = AUTOENCODER
    architecture: ClassVar[str] = "subspace"

    tensors: Tensors
    n_steps: int = MAX_LEN

    @classmethod
    def fit(
        cls,
        sequences: DataFrame,
        scaler: Scaler,
        rank: int = BOTTLENECK_DIM,
        n_steps: int = MAX_LEN,
    ) -> tuple["Subspace", list[float]]:
        """Fit to materialized sequences and return the model with the mean reconstruction error after each pass."""
        row_count = sequences.count()
        if not row_count:
            raise ValueError("There are no sequences to train on")
        n_dims = n_steps * len(scaler.features)
        krylov_basis = cov_products = np.empty((n_dims, 0))
        block = _orthonormalize_candidates(
            np.random.default_rng(SEED).normal(size=(n_dims, 2 * rank)), krylov_basis
        )
        errors: list[float] = []
        packed = pack_steps(
            sequences.select("bidder_id", "steps"), len(scaler.features)
        )
        with small_batches(sequences.sparkSession), sharded(
            packed, "bidder_id", row_count, _MIN_SHARD_ROWS
        ) as shards:
            while block.shape[1] and not _has_converged(errors):
                moments = shards.total(partial(_moments, scaler), block) / row_count
                mean_sq_norm, mean, product = (
                    moments[0],
                    moments[1 : n_dims + 1],
                    moments[n_dims + 1 :],
                )
                cov_product = product.reshape(block.shape) - np.outer(
                    mean, mean @ block
                )
                krylov_basis, cov_products = np.hstack(
                    [krylov_basis, block]
                ), np.hstack([cov_products, cov_product])
                eigenvalues, eigenvectors = np.linalg.eigh(
                    krylov_basis.T @ cov_products
                )
                errors.append(
                    max(
                        float(mean_sq_norm - mean @ mean - eigenvalues[-rank:].sum()),
                        0.0,
                    )
                    / n_dims
                )
                block = _orthonormalize_candidates(cov_product, krylov_basis)
        has_variance = eigenvalues[-rank:] > 1e-13 * mean_sq_norm
        basis = (krylov_basis @ eigenvectors[:, -rank:][:, has_variance]).T[::-1]
        return (
            cls(
                {
                    "mean": mean + np.tile(scaler.padding, n_steps),
                    "basis": basis.copy(),
                },
                n_steps,
            ),
            errors,
        )

    def score(self, sequences: DataFrame, scaler: Scaler) -> DataFrame:
        """Replace the ``steps`` column with ``score`` and ``real_error``."""
        mean = self.tensors["mean"]
        basis = self.tensors["basis"]

        def reconstruct(original: np.ndarray) -> np.ndarray:
            latent = (original.reshape(len(original), -1) - mean) @ basis.T
            return (latent @ basis + mean).reshape(original.shape)

        return compute_reconstruction_errors(
            sequences, scaler, reconstruct, self.n_steps
        )

    def distances(self, sequences: DataFrame, scaler: Scaler) -> DataFrame:
        """Replace the ``steps`` column with squared distances, averaged over the flattened elements.

        ``baseline_error`` is the distance to the mean sequence, and ``error`` is the distance to the subspace.
        """
        mean = self.tensors["mean"]
        basis = self.tensors["basis"]
        n_steps = self.n_steps

        def compute_distances(steps: pa.Array) -> tuple[np.ndarray, ...]:
            batch, padding = to_scaled_batch(steps, scaler)
            sq_distances = [np.empty((2, 0))]
            for chunk in batch.chunks(DENSE_CHUNK_SIZE):
                centred = chunk.dense(n_steps, padding).reshape(len(chunk), -1) - mean
                sq_norms = np.einsum("ij,ij->i", centred, centred)
                sq_distances.append(
                    [
                        sq_norms,
                        np.maximum(
                            sq_norms - np.square(centred @ basis.T).sum(axis=1), 0
                        ),
                    ]
                )
            return tuple(np.hstack(sq_distances) / len(mean))

        return compute_sequence_metrics(
            sequences, compute_distances, "baseline_error", "error"
        )


def _moments(
    scaler: Scaler, batches: Iterator[pa.RecordBatch], directions: np.ndarray
) -> np.ndarray:
    """Return the concatenated sums of y.y, y and y (y . directions) over a shard's flattened sequences y.

    Covariance is shift-invariant, so the data is scaled but not centred. Padding therefore stays zero,
    and each chunk of similar-length sequences is only multiplied up to its longest sequence.
    """
    sq_norm_sum = 0.0
    vector_sum = np.zeros(len(directions))
    product_sum = np.zeros(directions.shape)
    for record_batch in batches:
        batch = StepBatch.from_arrow(record_batch["steps"], len(scaler.features))
        for chunk in batch.take(np.argsort(batch.lengths, kind="stable")).chunks(
            _PRODUCT_CHUNK_SIZE
        ):
            vectors = (chunk.dense(chunk.lengths.max()) / scaler.scale).reshape(
                len(chunk), -1
            )
            n_cols = vectors.shape[1]
            sq_norm_sum += np.vdot(vectors, vectors)
            vector_sum[:n_cols] += vectors.sum(axis=0)
            product_sum[:n_cols] += vectors.T @ (vectors @ directions[:n_cols])
    return np.concatenate([[sq_norm_sum], vector_sum, product_sum.ravel()])


def _orthonormalize_candidates(candidates: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for the components of ``candidates`` that are orthogonal to ``basis``."""
    new_basis, singular_values, _ = np.linalg.svd(
        candidates - basis @ (basis.T @ candidates), full_matrices=False
    )
    new_basis = new_basis[:, singular_values > 1e-10 * np.linalg.norm(candidates)]
    return np.linalg.qr(new_basis - basis @ (basis.T @ new_basis))[0]


def _has_converged(errors: list[float]) -> bool:
    return len(errors) > 2 and errors[-2] - errors[-1] <= TOLERANCE * errors[-1]
