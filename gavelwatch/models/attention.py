"""Attention classifier: one Transformer encoder layer, mean pooling, and a small classification head.

    h = embed(x) + positional encoding
    u = norm1(h + attn_out(attention(qkv(h))))
    z = norm2(u + ff2(relu(ff1(u))))
    probability = sigmoid(head2(relu(head1(mean of z))))

Padding is not masked: every position attends to all positions. The weights are loaded from a checkpoint.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gavelwatch.config import CLASSIFIER, FEATURES, MAX_LEN
from gavelwatch.functions.arrow import StepBatch, to_list_array
from gavelwatch.models import layers
from gavelwatch.models.layers import Tensors, layer_norm, linear, mean_layer_norm
from gavelwatch.models.passes import compute_sequence_metrics, to_scaled_batch
from gavelwatch.operators.scaling import Scaler, scale_steps

WIDTH = 32
NUM_HEADS = 4
FEEDFORWARD_DIM = 2048

# The weight shape of each layer.
LAYER_SHAPES = {
    "embed": (WIDTH, len(FEATURES)),
    "qkv": (3 * WIDTH, WIDTH),
    "attn_out": (WIDTH, WIDTH),
    "norm1": (WIDTH,),
    "ff1": (FEEDFORWARD_DIM, WIDTH),
    "ff2": (WIDTH, FEEDFORWARD_DIM),
    "norm2": (WIDTH,),
    "head1": (16, WIDTH),
    "head2": (1, 16),
}

_HEAD_DIM = WIDTH // NUM_HEADS
_QUERY_SCALE = 1 / math.sqrt(_HEAD_DIM)

# Tile size (steps and hidden units) for the feed-forward layer, chosen to fit in the CPU cache.
_TILE_STEPS = 50
_TILE_UNITS = 256
_CACHE_LINE_BYTES = 64

# Batches with at least _GROUP_ROWS non-empty sequences run the feed-forward layer in groups of that size,
# in tiles of _GROUP_UNITS hidden units.
_GROUP_ROWS = 512
_GROUP_UNITS = 128


@dataclass(frozen=True)
class AttentionNetwork:
    """Transformer encoder that scores each sequence with its bot probability."""

    model_type: ClassVar[str] = CLASSIFIER
    architecture: ClassVar[str] = "attention"

    tensors: Tensors
    n_steps: int = MAX_LEN

    def __post_init__(self) -> None:
        layers.check_shapes(self.tensors, LAYER_SHAPES)

    def score(self, sequences: DataFrame, scaler: Scaler) -> DataFrame:
        """Score each sequence, replacing the ``steps`` column with ``score``."""

        def score_batch(steps: pa.Array) -> tuple[np.ndarray]:
            return (self.probabilities(*to_scaled_batch(steps, scaler)),)

        return compute_sequence_metrics(sequences, score_batch, "score")

    def embed_steps(self, steps: DataFrame, scaler: Scaler) -> DataFrame:
        """Return ``(bidder_id, pos, vector)`` rows with the encoder input for each step."""
        embedding = {
            name: self.tensors[name].astype(np.float64)
            for name in ("embed.weight", "embed.bias")
        }
        pos_encoding = positional_encoding(np.arange(self.n_steps))

        def embed_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                inputs = np.column_stack([batch[name].to_numpy() for name in FEATURES])
                vectors = (
                    linear(embedding, "embed", inputs)
                    + pos_encoding[batch["pos"].to_numpy() - 1]
                )
                yield batch.select(["bidder_id", "pos"]).append_column(
                    "vector", to_list_array(vectors)
                )

        scaled_df = scale_steps(steps.selectExpr("bidder_id", "pos", *FEATURES), scaler)
        return scaled_df.mapInArrow(
            embed_batches, "bidder_id STRING, pos INT, vector ARRAY<DOUBLE>"
        )

    def probabilities(self, batch: StepBatch, padding: np.ndarray) -> np.ndarray:
        """Return the exact bot probability for each scaled sequence."""
        encode = (
            self._in_groups
            if np.count_nonzero(batch.lengths) >= _GROUP_ROWS
            else self._one_by_one
        )
        pooled = np.empty((len(batch), WIDTH))
        for row_indices, residual_sums in encode(batch, padding):
            pooled[row_indices] = mean_layer_norm(
                self.tensors, "norm2", residual_sums.astype(np.float64, copy=False)
            )
        return layers.bot_probability(self.tensors, pooled)

    def _one_by_one(
        self, batch: StepBatch, padding: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and ``u + ff2(relu(ff1(u)))`` for each sequence from ``_attended``."""
        feed_forward = _tiled_feed_forward(self.tensors)
        return (
            (row_indices, u + feed_forward(u))
            for row_indices, u in self._attended(batch, padding)
        )

    def _in_groups(
        self, batch: StepBatch, padding: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the same results as ``_one_by_one``, but faster for large batches.

        The output buffer is reused, so each group overwrites the results of the previous one.
        """
        _, centers = next(self._attended(StepBatch.of([batch.steps[:0]]), padding))
        feed_forward = _CenteredFeedForward(self.tensors, centers)
        attention_outputs = self._attended(batch, padding)
        group_buffer = np.empty(
            (_GROUP_ROWS, *centers.shape), self.tensors["ff1.weight"].dtype
        )
        while True:
            group_indices = []
            for slot, (row_indices, u) in enumerate(
                islice(attention_outputs, _GROUP_ROWS)
            ):
                group_indices.append(row_indices)
                group_buffer[slot] = u
            if not group_indices:
                return
            for position in range(self.n_steps):
                feed_forward.add_to(
                    group_buffer[: len(group_indices), position], position
                )
            yield from zip(group_indices, group_buffer)

    def _attended(
        self, batch: StepBatch, padding: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the batch row indices and the attention block output ``u`` for each sequence.

        Padding-to-padding attention depends only on where the padding starts. It is by far the largest
        part for most bidders, so it is computed once per length. Lengths are processed in ascending order,
        so each sequence only needs to overwrite the previous one's real steps in the shared buffers.
        """
        tensors = self.tensors
        pos_encoding = positional_encoding(np.arange(self.n_steps))
        h = linear(tensors, "embed", padding) + pos_encoding
        q, k, v = _project_qkv(tensors, h)
        lengths = batch.lengths
        for length in np.unique(lengths):
            pad_to_pad = _partial_attention(q[:, length:], k[:, length:], v[:, length:])
            rows = np.flatnonzero(lengths == length)
            # Empty sequences are identical, so compute them only once.
            for row_indices in rows[:, None] if length else [rows]:
                h[:length] = (
                    linear(tensors, "embed", batch[row_indices[0]])
                    + pos_encoding[:length]
                )
                q[:, :length], k[:, :length], v[:, :length] = _project_qkv(
                    tensors, h[:length]
                )
                real_context = _merge_partial_attention(
                    _partial_attention(q[:, :length], k, v)
                )
                pad_context = _merge_partial_attention(
                    pad_to_pad,
                    _partial_attention(q[:, length:], k[:, :length], v[:, :length]),
                )
                context = _concat_heads(
                    np.concatenate([real_context, pad_context], axis=1)
                )
                yield row_indices, layer_norm(
                    tensors, "norm1", h + linear(tensors, "attn_out", context)
                )


class _CenteredFeedForward:
    """Computes ``ff2(relu(ff1(u)))``, at a lower cost the closer ``u`` is to its position's center.

    Most steps are padding and stay close to the center, which is ``u`` at that position for a bidder with no bids.
    As long as no ReLU unit changes state, the layer is one small affine map. A unit that changes state adds
    ``relu(a)`` to that map if it was inactive at the center, and ``relu(-a)`` if it was active. It can only change
    state if ``u`` is further from the center than the hyperplane where its pre-activation ``a`` is zero, so all
    other units can be skipped without affecting the result.
    """

    def __init__(self, tensors: Tensors, centers: np.ndarray) -> None:
        up_proj = np.column_stack([tensors["ff1.weight"], tensors["ff1.bias"]])
        down_proj = tensors["ff2.weight"].T
        preacts = linear(tensors, "ff1", centers)
        norms = np.linalg.norm(tensors["ff1.weight"], axis=1)
        is_active = preacts > 0
        margins = np.divide(
            np.abs(preacts), norms, out=np.full_like(preacts, np.inf), where=norms > 0
        )
        affine_maps = np.stack(
            [
                is_active @ (column[:, None] * down_proj)
                for column in up_proj.T.astype(np.float64)
            ],
            axis=1,
        )
        affine_maps[:, -1] += tensors["ff2.bias"]
        self._centres = centers.astype(up_proj.dtype)
        self._maps = affine_maps.astype(up_proj.dtype)

        # For each position, sort the units by margin (distance to their hyperplane) and keep each tile's minimum.
        units = np.argsort(margins, axis=1)
        self._margins = np.take_along_axis(margins, units[:, ::_GROUP_UNITS], axis=1)
        self._units = (
            units + FEEDFORWARD_DIM * np.take_along_axis(is_active, units, axis=1)
        ).reshape(len(units), -1, _GROUP_UNITS)
        self._widen = _aligned_copy(np.vstack([up_proj, -up_proj]))
        self._narrow = _aligned_copy(np.vstack([down_proj, down_proj]))
        self._room, self._zeros = _aligned_copy(
            np.zeros((2, _GROUP_ROWS, _GROUP_UNITS), up_proj.dtype)
        )

    def add_to(self, u: np.ndarray, position: int) -> None:
        """Add the layer's output in place to ``u``, which holds one row per sequence at ``position``."""
        offsets = u - self._centres[position]
        distances = np.sqrt(np.vecdot(offsets, offsets))
        order = np.argsort(-distances)
        inputs = np.ones((len(u), WIDTH + 1), u.dtype)
        inputs[:, :WIDTH] = u[order]
        outputs = inputs @ self._maps[position]
        rows_per_tile = np.searchsorted(-distances[order], -self._margins[position])
        for count, units in zip(
            rows_per_tile[rows_per_tile > 0].tolist(), self._units[position]
        ):
            hidden = np.matmul(
                inputs[:count],
                self._widen.take(units, axis=0).T,
                out=self._room[:count],
            )
            outputs[:count] += np.maximum(
                hidden, self._zeros[:count], out=hidden
            ) @ self._narrow.take(units, axis=0)
        u[order] = outputs + inputs[:, :WIDTH]


def positional_encoding(positions: np.ndarray) -> np.ndarray:
    """Return the sinusoidal encoding of zero-based positions (Vaswani et al., 2017)."""
    angles = positions[:, None] / 10_000 ** (np.arange(0, WIDTH, 2) / WIDTH)
    return np.stack([np.sin(angles), np.cos(angles)], axis=2).reshape(
        len(positions), WIDTH
    )


def _tiled_feed_forward(tensors: Tensors) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that computes ``ff2(relu(ff1(u)))`` in tiles, at the precision of the weights.

    This layer dominates the cost of scoring. Since relu(a + b) = max(a, -b) + b, the first bias is folded into the second.
    """
    up_proj = _aligned_copy(tensors["ff1.weight"].reshape(-1, _TILE_UNITS, WIDTH).mT)
    down_proj = _aligned_copy(tensors["ff2.weight"].T.reshape(-1, _TILE_UNITS, WIDTH))
    neg_bias = _aligned_copy(
        -tensors["ff1.bias"].reshape(-1, 1, _TILE_UNITS).repeat(_TILE_STEPS, axis=1)
    )
    folded_bias = linear(tensors, "ff2", tensors["ff1.bias"].astype(np.float64))
    buffer = _aligned_copy(neg_bias)

    def feed_forward(u: np.ndarray) -> np.ndarray:
        inputs, outputs = u.astype(up_proj.dtype), []
        for start in range(0, len(u), _TILE_STEPS):
            tile = inputs[start : start + _TILE_STEPS]
            hidden = np.matmul(tile, up_proj, out=buffer[:, : len(tile)])
            outputs.append(
                (
                    np.maximum(hidden, neg_bias[:, : len(tile)], out=hidden) @ down_proj
                ).sum(axis=0)
            )
        return np.concatenate(outputs) + folded_bias

    return feed_forward


def _aligned_copy(values: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy, so that SIMD loads do not cross cache lines."""
    buffer = np.empty(values.nbytes + _CACHE_LINE_BYTES, np.uint8)
    aligned = np.ndarray(
        values.shape, values.dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES
    )
    aligned[...] = values
    return aligned


def _reshape_to_heads(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        values.reshape(len(values), 3 * NUM_HEADS, _HEAD_DIM).swapaxes(0, 1)
    )


def _concat_heads(values: np.ndarray) -> np.ndarray:
    return values.swapaxes(0, 1).reshape(-1, WIDTH)


def _project_qkv(
    tensors: Tensors, h: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pre-scaled queries, the keys and the values, each of shape (heads, steps, head_dim)."""
    projected = linear(tensors, "qkv", h).astype(
        tensors["qkv.weight"].dtype, copy=False
    )
    q, k, v = np.split(_reshape_to_heads(projected), 3)
    return q * _QUERY_SCALE, k, v


def _partial_attention(
    q: np.ndarray, k: np.ndarray, v: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute unnormalised attention over a subset of keys: the weighted values, sum of weights and max score."""
    scores = k @ q.mT
    max_score = scores.max(axis=1, keepdims=True, initial=-np.inf)
    scores -= max_score
    np.exp(scores, out=scores)
    return scores.mT @ v, scores.sum(axis=1)[..., None], max_score.mT


def _merge_partial_attention(
    *parts: tuple[np.ndarray, np.ndarray, np.ndarray]
) -> np.ndarray:
    """Merge partial results over disjoint key sets into the attention output over all keys."""
    max_score = np.maximum.reduce([part_max for _, _, part_max in parts])
    values = weights = 0
    for part_values, part_weights, part_max in parts:
        factor = np.exp(part_max - max_score)
        values = values + factor * part_values
        weights = weights + factor * part_weights
    return values / weights
