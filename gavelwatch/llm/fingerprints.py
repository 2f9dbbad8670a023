"""Homomorphic fingerprints of a text's multiset of paragraphs (Bellare and Micciancio, 1997).

Each paragraph (a non-empty line) is hashed to a wide vector, and the fingerprint is the lane-wise sum of
those vectors modulo 2**32. Fingerprints are therefore order-independent and can be updated incrementally:
adding or removing a paragraph adds or subtracts its vector, without reading the rest of the text.

The leading lanes are uniformly distributed and distinguish multisets. The remaining lanes are +1 or -1 per
paragraph, so their dot product estimates how many paragraphs two texts share (Alon, Matias and Szegedy, 1996).
"""

import hashlib
from collections import Counter
from collections.abc import Iterable
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavelwatch.llm.frames import sanitize_text
from gavelwatch.llm.words import list_array

UNIFORM_LANES = 64
SIGN_LANES = 128

_LANES = UNIFORM_LANES + SIGN_LANES
_LANE_DTYPE = np.dtype("<u4")
_UNIFORM_BYTES = UNIFORM_LANES * _LANE_DTYPE.itemsize

# Number of paragraphs hashed per chunk, to keep memory usage low on long texts.
_CHUNK_SIZE = 4096


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` for every row.

    Null, empty and newline-only texts have an all-zero fingerprint. Every occurrence of a repeated
    paragraph is counted, and long texts are not truncated. Null ids and duplicate rows are preserved,
    other columns are ignored, and empty input gives empty output.
    """
    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a text, serialized as little-endian lanes."""
    return update_fingerprint(F.lit(None).cast("binary"), F.lit(""), text)


def update_fingerprint(
    current: Column | str, removed: Column | str, added: Column | str
) -> Column:
    """Subtract the paragraphs of ``removed`` from a fingerprint and add those of ``added``.

    Null is treated as empty in every argument. Paragraphs present in both texts cancel out without
    being hashed, so the full old and new versions can be passed.
    """

    def apply_update(current: pa.Array, removed: pa.Array, added: pa.Array) -> pa.Array:
        return _serialize_vectors(
            _deserialize_fingerprints(current) + _compute_vector_deltas(removed, added)
        )

    return F.arrow_udf(apply_update, "BINARY")(
        current, sanitize_text(removed), sanitize_text(added)
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Dice coefficient (0 to 1) of two texts' paragraphs from their fingerprints.

    The result is exactly 1 for equal fingerprints; otherwise its standard error is at most 0.09.
    """

    def compute_dice(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            _estimate_dice(
                _deserialize_fingerprints(left), _deserialize_fingerprints(right)
            )
        )

    return F.arrow_udf(compute_dice, "DOUBLE")(left, right)


def compare_versions(*texts: Column | str) -> Column:
    """Return an array of each text's ``fingerprint`` and its similarity to the first text (``likeness``).

    Runs in a single pass. Later fingerprints are derived incrementally from the first, so only the
    paragraphs that differ are rehashed.
    """

    def compare(versions: pa.Array) -> pa.Array:
        first, *others = versions.flatten()
        baseline = _compute_vector_deltas(pa.repeat("", len(first)), first)
        vectors = np.stack(
            [
                baseline,
                *(baseline + _compute_vector_deltas(first, other) for other in others),
            ],
            axis=1,
        )
        fields = [
            _serialize_vectors(vectors.reshape(-1, _LANES)),
            _estimate_dice(vectors[:, :1], vectors).ravel(),
        ]
        comparisons = pa.StructArray.from_arrays(fields, ["fingerprint", "likeness"])
        return list_array(np.arange(len(first) + 1) * vectors.shape[1], comparisons)

    versions = F.struct(
        *(
            sanitize_text(text).alias(f"version_{index}")
            for index, text in enumerate(texts)
        )
    )
    return F.arrow_udf(compare, "ARRAY<STRUCT<fingerprint BINARY, likeness DOUBLE>>")(
        versions
    )


def _compute_vector_deltas(removed: pa.Array, added: pa.Array) -> np.ndarray:
    """For each row, return the sum of the added paragraphs' vectors minus the sum of the removed ones."""
    vectors = np.empty((len(added), _LANES), _LANE_DTYPE)
    for row, (old_text, new_text) in enumerate(
        zip(removed.cast(pa.binary()), added.cast(pa.binary()), strict=True)
    ):
        count_deltas = Counter(new_text.as_py().split(b"\n"))
        count_deltas.subtract(old_text.as_py().split(b"\n"))
        vectors[row] = _sum_vectors(
            (paragraph, count)
            for paragraph, count in count_deltas.items()
            if paragraph and count
        )
    return vectors


def _estimate_dice(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    a, b = (
        vectors[..., UNIFORM_LANES:].astype(np.int32).astype(float)
        for vectors in (left, right)
    )
    overlap = np.vecdot(a, b)
    total_size = np.vecdot(a, a) + np.vecdot(b, b)
    return np.divide(
        2 * overlap, total_size, out=np.ones_like(overlap), where=total_size > 0
    ).clip(0, 1)


def _serialize_vectors(vectors: np.ndarray) -> pa.Array:
    return pa.array(map(bytes, vectors), pa.binary())


def _deserialize_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    filled = fingerprints.fill_null(bytes(_LANES * _LANE_DTYPE.itemsize))
    return np.frombuffer(b"".join(filled.to_pylist()), _LANE_DTYPE).reshape(
        len(fingerprints), _LANES
    )


def _sum_vectors(paragraph_counts: Iterable[tuple[bytes, int]]) -> np.ndarray:
    total = np.zeros(_LANES, np.int64)
    for chunk in batched(paragraph_counts, _CHUNK_SIZE):
        digests = b"".join(
            hashlib.shake_128(text).digest(_UNIFORM_BYTES + SIGN_LANES // 8)
            for text, _ in chunk
        )
        digest_bytes = np.frombuffer(digests, np.uint8).reshape(len(chunk), -1)
        counts = np.array([count for _, count in chunk])
        total[:UNIFORM_LANES] += counts @ digest_bytes[:, :_UNIFORM_BYTES].view(
            _LANE_DTYPE
        )
        total[UNIFORM_LANES:] += (
            2 * counts @ np.unpackbits(digest_bytes[:, _UNIFORM_BYTES:], axis=1)
            - counts.sum()
        )
    return total.astype(_LANE_DTYPE)
