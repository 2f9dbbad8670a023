"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010), with LSH banding.

Two weighted sets produce the same sample with probability equal to their weighted Jaccard similarity.
Each sample needs three random numbers per element, which must be consistent across all sets. They are
looked up in seeded pools indexed by three disjoint bit ranges of the element's hash, which is many
times faster than generating them from the hash.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from gavelwatch.config import SEED
from gavelwatch.llm.shingles import mix64

_POOL_BITS = 13

# Number of elements processed per chunk, to bound memory usage for large sets.
_CHUNK_SIZE = 1024


@dataclass(frozen=True)
class WeightedMinHashSampler:
    """Computes weighted MinHash signatures of ``bands * rows`` samples."""

    bands: int
    rows: int

    @cached_property
    def _pools(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pools of r, log(c) and beta, with r, c ~ Gamma(2, 1) and beta uniform. Seeded to be identical in every task."""
        rng = np.random.default_rng(SEED)
        shape = (2**_POOL_BITS, self.bands * self.rows)
        r, c = rng.standard_gamma(2, (2, *shape), np.float32)
        return r, np.log(c), rng.random(shape, np.float32)

    def samples(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature: one hash per sample, combining the selected element and its quantized log weight."""
        hashes = hashes.view(np.uint64)
        log_weights = np.log(weights).astype(np.float32)
        sample_idx = np.arange(self.bands * self.rows)
        min_log_a = np.full(len(sample_idx), np.inf)
        signature = np.zeros(len(sample_idx), np.uint64)
        for start in range(0, len(hashes), _CHUNK_SIZE):
            chunk = hashes[start : start + _CHUNK_SIZE]
            r, log_c, beta = (
                pool[(chunk >> np.uint64(pool_idx * _POOL_BITS)) % np.uint64(len(pool))]
                for pool_idx, pool in enumerate(self._pools)
            )
            t = np.floor(log_weights[start : start + _CHUNK_SIZE, None] / r + beta)
            log_a = log_c - r * (t - beta + 1)
            min_idx = log_a.argmin(axis=0)
            candidates = mix64(chunk[min_idx]) + t[min_idx, sample_idx].astype(
                np.int64
            ).view(np.uint64)
            signature = np.where(
                log_a[min_idx, sample_idx] < min_log_a, candidates, signature
            )
            min_log_a = np.minimum(min_log_a, log_a[min_idx, sample_idx])
        return signature

    def band_keys(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band. Two sets share a key when all samples in that band match."""
        keys = np.arange(self.bands, dtype=np.uint64)
        for samples in self.samples(hashes, weights).reshape(self.bands, self.rows).T:
            keys = mix64(mix64(keys) + samples)
        return keys.view(np.int64)
