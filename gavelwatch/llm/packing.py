"""Pack documents into training sequences using vector best-fit bin packing (Panigrahy et al., 2011).

A sequence has three capacities: tokens, document pieces, and attention cost, which is the sum of its
pieces' squared lengths when attention is masked to each piece. Pieces are hash-partitioned into shards
of a fixed size, so each shard has a representative length distribution and packing it independently wastes
less than one sequence. Within a shard, pieces are placed longest first into the sequence with the tightest fit.
"""

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavelwatch.llm.frames import materialize_large, sanitize_text
from gavelwatch.llm.vocabularies import Vocabulary
from gavelwatch.llm.words import (
    list_array,
    list_offsets,
    lengths_to_offsets,
    iter_text_blocks,
)
from gavelwatch.operators.ordering import add_row_numbers
from gavelwatch.operators.skew import lookup_join

SHARD_PIECES = 8192

_PIECE_KEY_COLUMNS = ("row.doc_id", "row.piece", "row.length")

# A capacity with half the utilization of the scarcest one gets a relative weight of 2 ** -_SCARCITY_EXPONENT.
_SCARCITY_EXPONENT = 16

# Maps (weights, residual capacity after placement, piece demand) to a cost per sequence. Lower is better.
FitCostFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def residual_norm(
    weights: np.ndarray, left: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Prefer the sequence whose residual capacity has the smallest weighted squared norm."""
    return weights @ left**2


def dot_product(
    weights: np.ndarray, left: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Prefer the sequence with the least residual capacity in the dimensions where the piece's demand is highest."""
    return (weights * demand) @ left


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits for one sequence. The attention limit defaults to the cost of one full-length piece."""

    tokens: int = 4096
    documents: int = 512
    attention: int | None = None

    def __post_init__(self):
        if self.limits.min() < 1:
            raise ValueError(f"Every capacity must be positive: {self}")

    @property
    def limits(self) -> np.ndarray:
        """The token, document and attention limits as a vector."""
        return np.array(
            [
                self.tokens,
                self.documents,
                self.tokens**2 if self.attention is None else self.attention,
            ]
        )

    @property
    def longest_piece(self) -> int:
        """The maximum number of tokens in one piece."""
        return min(self.tokens, math.isqrt(self.limits[2]))


def split_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: SequenceCapacity = SequenceCapacity(),
    *,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result only if it cannot fit in one sequence.

    Returns ``(doc_id, piece, start, length, ids_crc32, ids)``. The checksum covers the ids as little-endian
    32-bit integers. It is sufficient for a packing layout, which is much cheaper to compute without the ids.

    A null or empty text produces one piece containing only ``end_id``. Null ids and duplicate rows pass
    through, other columns are ignored, and empty input produces empty output.
    """
    base_schema = (
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.encoder()
        for block in iter_text_blocks(batches):
            pieces = _split_batch(
                block["doc_id"], encode(block["text"]), end_id, capacity.longest_piece
            )
            yield pieces if with_ids else pieces.drop_columns("ids")

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text())
    return texts.mapInArrow(
        tokenize_and_split,
        f"{base_schema}, ids ARRAY<INT>" if with_ids else base_schema,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    cost_fn: FitCostFn = residual_norm,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of ``(doc_id, piece, length)``, replacing those columns if present.

    Offsets are contiguous from 0 and no sequence exceeds any capacity. Pieces of equal length are placed
    in ``(doc_id, piece)`` order, nulls last, and ties between sequences go to the earliest opened, so the
    result does not depend on partitioning. Duplicate rows are all placed; the shard hash is salted with
    a copy number so that they distribute evenly. Other columns pass through, and empty input produces
    empty output.
    """
    unassigned = pieces.drop("sequence_id", "offset")
    rows = materialize_large(
        unassigned.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("serial")
        )
    )
    n_shards = max(1, math.ceil(rows.count() / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [
                ("length", "descending"),
                *((column, "ascending") for column in ("doc_id", "piece", "copy")),
            ]
        )
        sequence_ids, offsets = best_fit_decreasing(
            shard["length"].to_numpy(), capacity, cost_fn
        )
        base_id = shard["shard"][0].as_py() << 32
        return pa.table(
            {
                "row": shard["row"],
                "sequence_id": base_id + sequence_ids,
                "offset": offsets,
            }
        )

    return (
        _with_copy_numbers(rows)
        .selectExpr(
            f"pmod(xxhash64(key, copy), {n_shards}) AS shard",
            "copy",
            *_PIECE_KEY_COLUMNS,
            "row",
        )
        .groupBy("shard")
        .applyInArrow(
            pack_shard,
            rows.selectExpr(
                "row", "bigint(NULL) sequence_id", "bigint(NULL) offset"
            ).schema,
        )
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return ``(sequence_id, ids, doc_ids, offsets)``: each sequence's tokens, with each piece's document and start offset."""
    sorted_pieces_expr = "array_sort(collect_list(struct(offset, doc_id, ids)), (a, b) -> int(a.offset - b.offset))"
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.expr(sorted_pieces_expr).alias("pieces"))
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: SequenceCapacity, cost_fn: FitCostFn
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence id and offset of each piece. ``lengths`` must be sorted in descending order."""
    if not 1 <= lengths[-1] <= lengths[0] <= capacity.longest_piece:
        raise ValueError(f"Pieces must have 1 to {capacity.longest_piece} tokens")
    limits = capacity.limits
    demands = np.column_stack([lengths, np.ones_like(lengths), lengths**2]).astype(
        np.int64
    )
    usage = demands.sum(axis=0) / limits
    weights = (usage / usage.max()) ** _SCARCITY_EXPONENT

    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    n_open = 0
    for piece_idx, demand in enumerate(demands):
        candidates = np.flatnonzero(
            (remaining[:, :n_open] >= demand[:, None]).all(axis=0)
        )
        if len(candidates):
            residual = (remaining.take(candidates, axis=1) - demand[:, None]) / limits[
                :, None
            ]
            chosen = candidates[cost_fn(weights, residual, demand / limits).argmin()]
        else:
            chosen, n_open = n_open, n_open + 1
        sequence_ids[piece_idx], offsets[piece_idx] = (
            chosen,
            capacity.tokens - remaining[0, chosen],
        )
        remaining[:, chosen] -= demand
    return sequence_ids, offsets


def _with_copy_numbers(rows: DataFrame) -> DataFrame:
    """Add each piece's hash as ``key`` and a 1-based ``copy`` number. Only duplicate keys are sorted, by content hash."""
    keyed = rows.withColumn("key", F.xxhash64(*_PIECE_KEY_COLUMNS))
    duplicate_keys = materialize_large(
        keyed.groupBy("key").count().filter("count > 1").select("key")
    )
    duplicates = lookup_join(keyed, duplicate_keys, ["key"], "left_semi").selectExpr(
        "key", "serial", "xxhash64(string(row)) content"
    )
    copy_numbers = materialize_large(
        add_row_numbers(
            materialize_large(duplicates), ["key"], ["content", "serial"], "copy"
        ).select("serial", "copy")
    )
    return lookup_join(keyed, copy_numbers, ["serial"]).fillna(1, ["copy"])


def _split_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, end_id: int, max_length: int
) -> pa.RecordBatch:
    doc_offsets = list_offsets(encoded)
    ids = np.insert(encoded.flatten().to_numpy(), doc_offsets[1:], end_id)
    doc_lengths = np.diff(doc_offsets) + 1
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_ids)), piece_counts)
    piece_numbers = (
        np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
    )
    lengths = np.minimum(
        doc_lengths[doc_indices] - piece_numbers * max_length, max_length
    )
    offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_numbers.astype(np.int32),
            "start": piece_numbers * max_length,
            "length": lengths,
            "ids_crc32": [
                zlib.crc32(ids[start:stop].astype("<u4"))
                for start, stop in pairwise(offsets)
            ],
            "ids": list_array(offsets, ids),
        }
    )
