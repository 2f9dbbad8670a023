"""A metric index over sequences: pivot cells within length bands, pruned by the triangle inequality.

The *profile* of one feature over a sequence prefix is its mean and standard deviation, stored as a complex number.
Over m positions, the distance between two sequences is at least sqrt(m) times the distance between their profiles.
Each sequence is assigned to the cell of the pivot in its length band with the nearest profiles. Per feature, a cell
stores a *ring*: the minimum and maximum distance of its members to the pivot. For a query q, member x and pivot p,

    distance(q, x)^2  >=  m * sum over features of (|q - p| - |x - p|)^2  +  sum of squares of the longer one's tail

where neither sequence is padded in the first m positions and the tail is padding in the shorter one. A cell is pruned
when its rings and minimum tail put this bound beyond the query radius. At 1.5 kB per cell, the index stays under 26 MB.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavelwatch.config import MAX_LEN
from gavelwatch.functions.arrow import StepBatch, to_list_array, to_matrix
from gavelwatch.functions.distances import compute_z_order_keys
from gavelwatch.functions.sql import to_columns
from gavelwatch.sources.scratch import materialize

# One in this many sequences is sampled as a pivot. Smaller cells prune more, but are less efficient to compare.
CELL_ROWS = 16
MAX_PIVOTS = 16_384

# The minimum sequence length of each band, spaced about 6% apart.
BANDS = np.unique(np.rint(np.geomspace(1, MAX_LEN, 110)).astype(int))

# A cell stores rings for the prefixes of its own band and the next shorter ones. Beyond those, only the tail bound applies.
_NUM_RINGS = 6

# Maximum sequences per chunk, and maximum query-cell pairs checked against a band's rings at once.
_CHUNK_SIZE = 256
_CHUNK_PAIRS = 2**17

# Rounding tolerance. Standard deviations come from sums of squares, so are accurate to about 1e-8 of a sequence's norm.
_MARGIN = 1e-6


@dataclass(frozen=True)
class Profiles:
    """Prefix profiles (``heads``) and suffix sums of squares (``tails``) per sequence, split at the start of each band."""

    lengths: np.ndarray
    heads: np.ndarray
    tails: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, batch: StepBatch, weights: np.ndarray) -> "Profiles":
        scaled = batch.dense(MAX_LEN) * weights
        starts = np.append(0, BANDS[:-1])
        sums, squares = (
            np.add.reduceat(values, starts, axis=1).cumsum(axis=1)
            for values in (scaled, scaled**2)
        )
        means = sums / BANDS[:, None]
        squared_norms = squares.sum(axis=2)
        stddevs = np.sqrt(np.maximum(squares / BANDS[:, None] - means**2, 0))
        return cls(
            batch.lengths,
            means + 1j * stddevs,
            squared_norms[:, -1:] - squared_norms,
            np.sqrt(squared_norms[:, -1]),
        )

    @property
    def bands(self) -> np.ndarray:
        return np.searchsorted(BANDS, self.lengths, side="right") - 1

    def up_to(self, bands: np.ndarray) -> np.ndarray:
        """Return each sequence's profiles for the prefix ending at the start of its entry in ``bands``."""
        return self.heads[np.arange(len(bands)), np.maximum(bands, 0)]


@dataclass(frozen=True)
class Pivots:
    """Pivot ``profiles``, sorted by band. A pivot's index is its cell id."""

    profiles: np.ndarray
    bands: np.ndarray

    @classmethod
    def draw(
        cls,
        sequences: DataFrame,
        weights: np.ndarray,
        num_sequences: int,
        cell_rows: int,
    ) -> "Pivots":
        """Sample pivots by id hash. Each band also gets a pivot at the origin, so that it has at least one cell."""

        def compute_pivot_rows(batch: StepBatch) -> np.ndarray:
            profiles = Profiles.of(batch, weights)
            band_profiles = profiles.up_to(profiles.bands)
            return np.column_stack(
                [
                    profiles.bands,
                    compute_z_order_keys(batch, weights, 1),
                    band_profiles.view(np.float64),
                ]
            )

        stride = max(cell_rows, math.ceil(num_sequences / MAX_PIVOTS))
        sampled = sequences.filter(f"pmod(xxhash64(bidder_id), {stride}) = 0").select(
            _apply_per_sequence(compute_pivot_rows, weights)
        )
        zero_pivots = np.zeros((len(BANDS), 2 + 2 * len(weights)))
        zero_pivots[:, 0] = np.arange(len(BANDS))
        # Sorting a band's pivots along a space-filling curve keeps consecutive cells close together.
        rows = np.unique(
            np.vstack(
                [
                    zero_pivots,
                    to_matrix(
                        sampled.limit(MAX_PIVOTS).toArrow()[0], zero_pivots.shape[1]
                    ),
                ]
            ),
            axis=0,
        )
        return cls(rows[:, 2:].copy().view(np.complex128), rows[:, 0].astype(int))

    def nearest(self, profiles: Profiles) -> np.ndarray:
        """Return the cell id of the nearest pivot in each sequence's band."""
        bands = profiles.bands
        cells = np.empty(len(profiles.lengths), int)
        band_profiles = profiles.up_to(bands).view(np.float64)
        for band in np.unique(bands):
            start, stop = np.searchsorted(self.bands, [band, band + 1])
            pivots = self.profiles[start:stop].view(np.float64)
            distance_scores = (
                np.vecdot(pivots, pivots) - 2 * band_profiles[bands == band] @ pivots.T
            )
            cells[bands == band] = start + distance_scores.argmin(axis=1)
        return cells


@dataclass(frozen=True)
class PivotIndex:
    """Per-cell row counts (``sizes``), ring radii (``inner``, ``outer``) and minimum tail sums of squares (``tails``)."""

    weights: np.ndarray
    pivots: Pivots
    sizes: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    tails: np.ndarray

    def in_reach(self, batch: StepBatch, radii: np.ndarray) -> np.ndarray:
        """Return a query-by-cell mask of the cells that may contain a sequence within each query's radius."""
        queries = Profiles.of(batch, self.weights)
        squared_radii = np.square(radii + _MARGIN * (radii + queries.norms))
        bands = queries.bands
        end_bands = np.searchsorted(BANDS, queries.lengths)
        is_candidate = np.zeros((len(batch), len(self.sizes)), bool)
        for band in np.unique(self.pivots.bands[self.sizes > 0]):
            cells = np.flatnonzero((self.pivots.bands == band) & (self.sizes > 0))
            lower_bounds = (
                queries.tails[:, min(band + 1, len(BANDS) - 1), None]
                + self.tails[cells, end_bands[:, None]]
            )
            rows = np.flatnonzero(
                (lower_bounds.min(axis=1) <= squared_radii)
                & (bands > band - _NUM_RINGS)
            )
            prefix_bands = np.minimum(bands[rows], band)
            pivot_distances = np.abs(
                queries.heads[rows, prefix_bands, None] - self.pivots.profiles[cells]
            )
            inner, outer = (
                ring_radii[cells, band - prefix_bands[:, None]]
                for ring_radii in (self.inner, self.outer)
            )
            lower_bounds[rows] += BANDS[prefix_bands, None] * np.square(
                pivot_distances - np.clip(pivot_distances, inner, outer)
            ).sum(axis=2)
            is_candidate[:, cells] = lower_bounds <= squared_radii[:, None]
        return is_candidate

    def cells_in_reach(
        self, batch: StepBatch, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and cell ids of the pairs selected by ``in_reach``, in ascending order."""
        matches = [np.empty((0, 2), int)]
        chunk_size = min(
            _CHUNK_SIZE, _CHUNK_PAIRS // np.bincount(self.pivots.bands).max()
        )
        for start, chunk in zip(
            range(0, len(batch), chunk_size), batch.chunks(chunk_size), strict=True
        ):
            matches.append(
                np.argwhere(self.in_reach(chunk, radii[start : start + chunk_size]))
                + [start, 0]
            )
        return tuple(np.concatenate(matches).T)


def build_index(
    sequences: DataFrame,
    weights: np.ndarray,
    num_sequences: int,
    cell_rows: int = CELL_ROWS,
) -> tuple[PivotIndex, DataFrame]:
    """Index non-empty sequences. Return the index and the materialized sequences with their ``cell``."""
    pivots = Pivots.draw(sequences, weights, num_sequences, cell_rows)

    def assign_cells(batch: StepBatch) -> np.ndarray:
        profiles = Profiles.of(batch, weights)
        cells = pivots.nearest(profiles)
        radii = [
            np.abs(profiles.up_to(profiles.bands - offset) - pivots.profiles[cells])
            for offset in range(_NUM_RINGS)
        ]
        return np.column_stack([cells, *radii, -np.hstack(radii), profiles.tails])

    assigned = materialize(
        sequences.withColumn("place", _apply_per_sequence(assign_cells, weights))
    )
    cell_stats = (
        assigned.selectExpr(
            "int(place[0]) AS cell", "posexplode(place) AS (axis, value)"
        )
        .groupBy("cell", "axis")
        .agg(*to_columns("min(value) AS value", "count(*) AS size"))
        .groupBy("cell")
        .agg(
            *to_columns(
                "sort_array(collect_list(struct(axis, value))).value AS values",
                "max(size) AS size",
            )
        )
        .toArrow()
    )
    num_radii = _NUM_RINGS * len(weights)
    non_empty_cells = cell_stats["cell"].to_numpy()
    extents = np.full((len(pivots.bands), 1 + 2 * num_radii + len(BANDS)), np.inf)
    extents[non_empty_cells] = to_matrix(cell_stats["values"], extents.shape[1])
    sizes = np.bincount(
        non_empty_cells, cell_stats["size"].to_numpy(), len(extents)
    ).astype(np.int64)
    _, inner, negated_outer, tails = np.split(
        extents, [1, 1 + num_radii, 1 + 2 * num_radii], axis=1
    )
    rings = (
        radii.reshape(len(extents), _NUM_RINGS, -1) for radii in (inner, -negated_outer)
    )
    index = PivotIndex(weights, pivots, sizes, *rings, tails)
    return index, assigned.selectExpr("* EXCEPT (place)", "int(place[0]) AS cell")


def _apply_per_sequence(
    func: Callable[[StepBatch], np.ndarray], weights: np.ndarray
) -> Column:
    @F.arrow_udf("ARRAY<DOUBLE>")
    def apply_in_chunks(steps: pa.Array) -> pa.Array:
        return to_list_array(
            np.vstack(
                list(
                    map(
                        func,
                        StepBatch.from_arrow(steps, len(weights)).chunks(_CHUNK_SIZE),
                    )
                )
            )
        )

    return apply_in_chunks("steps")
