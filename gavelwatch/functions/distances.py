"""NumPy kernels that nearest-neighbour search tasks run on blocks of unscaled sequences.

The scaler's mean cancels out when two sequences are subtracted. A sequence can therefore be represented
as its unpadded steps multiplied by ``weights`` (the inverse scales), followed by zero padding.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gavelwatch.config import SEED
from gavelwatch.functions.arrow import SpilledChunks, StepBatch

# One extra step adds as much distance as a very different step, so length dominates the Z-order key.
_LENGTH_WEIGHT = 32
_CURVE_BITS = 9

# Limits on how many pairs or sequences are padded at a time, regardless of block size.
_CHUNK_SIZE = 64
_TILE_SIZE = 128
_PREFILTER_CHUNK_SIZE = 256
_PREFILTER_MAX_QUERIES = 768


def compute_z_order_keys(
    batch: StepBatch, weights: np.ndarray, curves: int
) -> np.ndarray:
    """Compute ``curves`` Z-order keys per sequence from its length and feature means, each on a shifted grid."""
    means = (
        np.add.reduceat(batch.steps, batch.offsets[:-1])
        * weights
        / batch.lengths[:, None]
    )
    # Exclude the means of time and time_diff, which say little about which sequences are close.
    coordinates = np.column_stack(
        [_LENGTH_WEIGHT * np.log(batch.lengths), means[:, 2:8]]
    )
    shifts = np.random.default_rng(SEED).uniform(1, 48, (curves, coordinates.shape[1]))
    grid_coords = np.clip(
        2 * (coordinates[:, None, :] + shifts), 0, 2**_CURVE_BITS - 1
    ).astype(np.int64)
    keys = np.zeros((len(batch), curves), np.int64)
    for bit in reversed(range(_CURVE_BITS)):
        for axis in range(grid_coords.shape[2]):
            keys = keys << 1 | (grid_coords[:, :, axis] >> bit) & 1
    return keys


def sketches(batch: StepBatch, weights: np.ndarray) -> pa.Array:
    """Quantize each sequence to one byte per value, prefixed by per-feature minima and scales and the L2 error."""
    encoded = []
    for row in range(len(batch)):
        values = batch[row] * weights
        minima = values.min(axis=0)
        scales = np.ptp(values, axis=0) / 255
        codes = np.rint((values - minima) / np.where(scales > 0, scales, 1)).astype(
            np.uint8
        )
        header = np.concatenate(
            [minima, scales, [np.linalg.norm(values - minima - codes * scales)]]
        )
        encoded.append(header.tobytes() + codes.tobytes())
    return pa.array(encoded, pa.binary())


def prefilter_by_radius(
    queries: pa.Table, candidates: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the queries and candidates in any pair whose sketches may be within the query's ``radius``.

    A query is compared only with candidates whose ``cell`` is in its ``cells``.
    """
    candidate_sketches = candidates["sketch"].combine_chunks()
    cells = candidates["cell"].to_numpy()
    query_mask = np.zeros(len(queries), bool)
    candidate_mask = np.zeros(len(candidate_sketches), bool)
    for start in range(0, len(queries), _PREFILTER_MAX_QUERIES):
        chunk = slice(start, start + _PREFILTER_MAX_QUERIES)
        query_mask[chunk], is_near = _prefilter_chunk(
            queries[chunk], candidate_sketches, cells, width
        )
        candidate_mask |= is_near
    return query_mask, candidate_mask


def _prefilter_chunk(
    queries: pa.Table, candidate_sketches: pa.Array, cells: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the ``prefilter_by_radius`` masks for a chunk of queries small enough to pad at once."""
    query_vecs, query_errors = _decode_sketches(queries["sketch"], width)
    # Scaling the norms down by this factor covers the worst-case float32 rounding error.
    shrink_factor = (
        1
        - 2
        * (max(query_vecs.shape[1], _max_cell_count(candidate_sketches, width)) + 8)
        * np.finfo(np.float32).eps
    )
    query_norms = shrink_factor * np.vecdot(query_vecs, query_vecs)
    radii = queries["radius"].to_numpy() + query_errors
    query_mask = np.zeros(len(query_vecs), bool)
    candidate_mask = np.zeros(len(candidate_sketches), bool)
    probed_cells = pc.list_flatten(queries["cells"]).to_numpy()
    end_offsets = np.cumsum(pc.list_value_length(queries["cells"]))
    for cell in np.unique(cells):
        query_rows = np.searchsorted(
            end_offsets, np.flatnonzero(probed_cells == cell), side="right"
        )
        if not len(query_rows):
            continue
        for candidate_rows in _split_into_tiles(
            np.flatnonzero(cells == cell), _PREFILTER_CHUNK_SIZE
        ):
            candidate_vecs, candidate_errors = _decode_sketches(
                candidate_sketches.take(candidate_rows), width
            )
            candidate_norms = shrink_factor * np.vecdot(candidate_vecs, candidate_vecs)
            common_dim = min(query_vecs.shape[1], candidate_vecs.shape[1])
            for rows in _split_into_tiles(query_rows, _PREFILTER_CHUNK_SIZE):
                lower_bounds = (
                    query_norms[rows, None]
                    + candidate_norms
                    - 2
                    * (query_vecs[rows, :common_dim] @ candidate_vecs[:, :common_dim].T)
                )
                is_near = lower_bounds <= np.square(
                    radii[rows, None] + candidate_errors
                )
                query_mask[rows] |= is_near.any(axis=1)
                candidate_mask[candidate_rows] |= is_near.any(axis=0)
    return query_mask, candidate_mask


def closest(
    queries: pa.Table, candidates: pa.Table, weights: np.ndarray, k: int
) -> pa.Table:
    """Return ``(bidder_id, neighbour_id, distance)`` for each query's ``k`` nearest candidates within its ``radius``.

    Candidates are shortlisted with a matrix product, allowing a margin for cancellation error. Distances are
    then recomputed from element-wise differences, so identical sequences tie exactly in every task.
    """
    if not len(queries) or not len(candidates):
        return _build_pair_table(queries, candidates, [])
    query_seqs, candidate_seqs = (
        _sequence_views(table["steps"], len(weights)) for table in (queries, candidates)
    )
    id_order = pc.sort_indices(candidates["bidder_id"]).to_numpy().astype(int)
    id_ranks = np.argsort(id_order)
    candidate_rows = _sort_by_length(
        candidate_seqs, _drop_excess_duplicates(candidate_seqs, id_order, k)
    )
    self_indices = (
        pc.index_in(queries["bidder_id"], candidates["bidder_id"])
        .fill_null(-1)
        .to_numpy()
    )
    squared_radii = np.square(queries["radius"].to_numpy())
    squared_weights = np.square(weights)
    candidate_norms = np.concatenate(
        [
            _squared_norms(_pad_sequences(candidate_seqs, tile), squared_weights)
            for tile in _split_into_tiles(candidate_rows, _TILE_SIZE)
        ]
    )
    kth = min(k, len(candidate_rows)) - 1

    matches = []
    for query_tile in _split_into_tiles(
        _sort_by_length(query_seqs, np.arange(len(query_seqs))), _TILE_SIZE
    ):
        padded = _pad_sequences(query_seqs, query_tile)
        query_norms, weighted = (
            _squared_norms(padded, squared_weights),
            padded * squared_weights,
        )
        products = np.hstack(
            [
                _inner_products(weighted, _pad_sequences(candidate_seqs, tile))
                for tile in _split_into_tiles(candidate_rows, _TILE_SIZE)
            ]
        )
        is_not_self = self_indices[query_tile, None] != candidate_rows
        estimates = np.where(
            is_not_self, query_norms[:, None] + candidate_norms - 2 * products, np.inf
        )
        cutoff = np.minimum(
            np.partition(estimates, kth, axis=1)[:, kth], squared_radii[query_tile]
        )
        margin = 1e-11 * (query_norms + candidate_norms.max())
        rows, positions = np.nonzero(
            is_not_self & (estimates <= (cutoff + margin)[:, None])
        )

        columns = candidate_rows[positions]
        distances = _compute_distances(
            query_seqs, query_tile[rows], candidate_seqs, columns, squared_weights
        )
        order = np.lexsort((id_ranks[columns], distances, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        matches.append((query_tile[rows[top_k]], columns[top_k], distances[top_k]))
    return _build_pair_table(queries, candidates, matches)


def find_nearest_in_chunks(
    queries: SpilledChunks, candidates: SpilledChunks, weights: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    """Run ``closest`` with one chunk of each side in memory, tightening each query's radius as neighbours are found."""
    for query_chunk in queries:
        best = _build_pair_table(query_chunk, query_chunk, [])
        for candidate_chunk in candidates:
            matches = closest(
                _tighten_radius(query_chunk, best, k), candidate_chunk, weights, k
            )
            best = _select_top_k(pa.concat_tables([best, matches]), k)
        yield from best.to_batches()


def _select_top_k(pairs: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest neighbours sorted by distance, breaking ties by lowest id."""
    sorted_pairs = pairs.sort_by(
        [(name, "ascending") for name in ("bidder_id", "distance", "neighbour_id")]
    )
    return sorted_pairs.filter(_neighbour_ranks(sorted_pairs) <= k)


def _neighbour_ranks(sorted_pairs: pa.Table) -> np.ndarray:
    return (
        np.arange(1, len(sorted_pairs) + 1)
        - pc.index_in(sorted_pairs["bidder_id"], sorted_pairs["bidder_id"]).to_numpy()
    )


def _tighten_radius(queries: pa.Table, best: pa.Table, k: int) -> pa.Table:
    """Cap each query's ``radius`` at the distance to its ``k``-th neighbour in ``best``, if it has one."""
    kth_pairs = best.filter(_neighbour_ranks(best) == k)
    kth_distances = kth_pairs["distance"].take(
        pc.index_in(queries["bidder_id"], kth_pairs["bidder_id"])
    )
    return queries.drop_columns("radius").append_column(
        "radius", pc.min_element_wise(queries["radius"], kth_distances)
    )


def _sequence_views(column: pa.ChunkedArray, width: int) -> list[np.ndarray]:
    """Return each sequence as a zero-copy view of its Arrow buffer."""
    batches = (StepBatch.from_arrow(chunk, width) for chunk in column.chunks)
    return [batch[row] for batch in batches for row in range(len(batch))]


def _sort_by_length(sequences: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    return rows[np.argsort([len(sequences[row]) for row in rows], kind="stable")]


def _split_into_tiles(rows: np.ndarray, size: int) -> list[np.ndarray]:
    return [rows[start : start + size] for start in range(0, len(rows), size)]


def _pad_sequences(
    sequences: list[np.ndarray], rows: np.ndarray, min_len: int = 0
) -> np.ndarray:
    selected = [sequences[row] for row in rows]
    padded = np.zeros(
        (len(selected), max(min_len, *map(len, selected)), selected[0].shape[1])
    )
    for index, steps in enumerate(selected):
        padded[index, : len(steps)] = steps
    return padded


def _squared_norms(padded: np.ndarray, squared_weights: np.ndarray) -> np.ndarray:
    return np.einsum("ijk,ijk->ik", padded, padded) @ squared_weights


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products of two tiles. Steps beyond the shorter padded length contribute zero."""
    common_len = min(left.shape[1], right.shape[1])
    return (
        left[:, :common_len].reshape(len(left), -1)
        @ right[:, :common_len].reshape(len(right), -1).T
    )


def _header_bytes(width: int) -> int:
    return 8 * (2 * width + 1)


def _max_cell_count(column: pa.Array | pa.ChunkedArray, width: int) -> int:
    return pc.max(pc.binary_length(column)).as_py() - _header_bytes(width)


def _decode_sketches(
    column: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Dequantize sketches into flat, zero-padded vectors and return them with each row's quantization error."""
    header_bytes = _header_bytes(width)
    vectors = np.zeros((len(column), _max_cell_count(column, width)), np.float32)
    errors = np.empty(len(column))
    for row, sketch in enumerate(column.to_pylist()):
        header = np.frombuffer(sketch[:header_bytes])
        codes = np.frombuffer(sketch, np.uint8, offset=header_bytes)
        vectors[row, : len(codes)] = (
            header[:width] + codes.reshape(-1, width) * header[width:-1]
        ).ravel()
        errors[row] = header[-1]
    return vectors, errors


def _drop_excess_duplicates(
    sequences: list[np.ndarray], id_order: np.ndarray, k: int
) -> np.ndarray:
    """Keep the first ``k + 1`` copies of each sequence in id order; later copies cannot be in any query's top k."""
    counts: Counter[bytes] = Counter()
    keep_mask = []
    for row in id_order:
        digest = hashlib.sha256(sequences[row].tobytes()).digest()
        counts[digest] += 1
        keep_mask.append(counts[digest] <= k + 1)
    return id_order[keep_mask]


def _compute_distances(
    left: list[np.ndarray],
    rows: np.ndarray,
    right: list[np.ndarray],
    columns: np.ndarray,
    squared_weights: np.ndarray,
) -> np.ndarray:
    distances = np.empty(len(rows))
    for start in range(0, len(rows), _CHUNK_SIZE):
        chunk = slice(start, start + _CHUNK_SIZE)
        differences = _pad_sequences(
            left, rows[chunk], max(len(right[column]) for column in columns[chunk])
        )
        differences -= _pad_sequences(right, columns[chunk], differences.shape[1])
        distances[chunk] = np.sqrt(
            (np.square(differences).sum(axis=1) * squared_weights).sum(axis=1)
        )
    return distances


def _build_pair_table(
    queries: pa.Table, candidates: pa.Table, matches: list[tuple[np.ndarray, ...]]
) -> pa.Table:
    empty_arrays = (np.empty(0, int), np.empty(0, int), np.empty(0))
    rows, columns, distances = map(
        np.concatenate, zip(empty_arrays, *matches, strict=True)
    )
    return pa.table(
        {
            "bidder_id": queries["bidder_id"].take(rows),
            "neighbour_id": candidates["bidder_id"].take(columns),
            "distance": distances,
        }
    )
