"""Dictionary-encoded words for processing blocks of texts within a task.

Most words in a block are duplicates, so operators run their expensive work once per distinct word
and map the results back to the texts with vectorized array operations.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

# Target number of text bytes that a task processes at a time. A single longer text is never split.
BLOCK_BYTES = 16 * 2**20

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 64

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_IS_SEPARATOR = ~_IS_ALPHANUMERIC & (np.arange(256) < 0x80)

# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_MAY_END_UNICODE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into evenly sized blocks of up to roughly ``block_bytes`` of ``text``, preserving row order."""
    for batch in batches:
        if batch.num_rows:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
            )
            boundaries = np.linspace(
                0,
                cumulative_bytes[-1],
                math.ceil(cumulative_bytes[-1] / block_bytes) + 1,
            )
            for start, stop in pairwise(
                np.unique(np.searchsorted(cumulative_bytes, boundaries, side="right"))
            ):
                yield batch.slice(start, stop - start)


def iter_numbered_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield each block from ``iter_text_blocks`` with the ID of its first row. Row IDs are unique within a stage."""
    first_row_id = TaskContext.get().partitionId() << 33
    for block in iter_text_blocks(batches, block_bytes):
        yield first_row_id, block
        first_row_id += block.num_rows


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts: the ``distinct`` words and, in ``codes``, each text's indices into them."""

    distinct: pa.Array
    codes: pa.ListArray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts where whitespace starts and where ASCII punctuation follows a letter or digit.

        The split is lossless: each word keeps its leading whitespace. No token of the supported tokenizers
        spans these boundaries, so each word can be tokenized independently.
        """
        data, offsets = byte_view(texts)
        is_boundary = np.append(_IS_SEPARATOR[data], True)
        positions = np.flatnonzero(is_boundary[:-1])
        is_boundary[positions] = _IS_ALPHANUMERIC[data[positions - 1]] | _IS_SPACE[
            data[positions]
        ] & ~may_follow_space(data, positions)
        return cls.cut(data, offsets, is_boundary)

    @classmethod
    def cut(
        cls, data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
    ) -> "Words":
        """Split a ``byte_view`` between texts and wherever ``is_boundary``, a mask of ``len(data) + 1`` entries, is true."""
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        return cls._encoded(words, np.searchsorted(word_offsets, offsets))

    @classmethod
    def _encoded(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary.cast(pa.string()), list_array(offsets, encoded.indices)
        )

    def expand(self, word_lists: pa.ListArray) -> pa.ListArray:
        """For each text, concatenate the lists of its words. ``word_lists`` has one list per distinct word."""
        return gather_lists(word_lists, self.codes)

    def split(self, splitter: Callable[[pa.Array], pa.ListArray]) -> "Words":
        """Replace each word with the subwords that ``splitter`` returns for it."""
        subword_lists = splitter(self.distinct)
        subwords = self._encoded(subword_lists.flatten(), list_offsets(subword_lists))
        return Words(subwords.distinct, self.expand(subwords.codes))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the words of each text. ``values`` has one entry per distinct word."""
        return segment_sums(
            values[self.codes.flatten().to_numpy()], list_offsets(self.codes)
        )


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null string or binary values, and the offsets of the values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def may_follow_space(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check whether each position in UTF-8 ``data`` follows whitespace. May return false positives."""
    prev_bytes = data[positions - 1]
    return (
        _IS_SPACE[prev_bytes]
        | (prev_bytes >= 0x80)
        & _MAY_END_UNICODE_SPACE[data.take(positions - 2, mode="clip")]
    )


def concat_segments(pieces: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the string or binary values in each segment into a single value."""
    return pc.binary_join(list_array(offsets, pieces), pa.scalar("", pieces.type))


def gather_lists(source_lists: pa.ListArray, indices: pa.ListArray) -> pa.ListArray:
    """For each row of ``indices``, concatenate the entries of ``source_lists`` at those indices."""
    gathered = source_lists.take(indices.flatten())
    return pa.ListArray.from_arrays(
        gathered.offsets.take(list_offsets(indices)), gathered.values
    )


def map_by_pattern(
    words: pa.Array,
    pattern: str,
    match_fn: Callable[[pa.Array], pa.Array],
    fallback_fn: Callable[[pa.Array], pa.Array],
) -> pa.Array:
    """Apply ``match_fn`` to words that fully match ``pattern`` and ``fallback_fn`` to the rest, preserving order."""
    matches = pc.match_substring_regex(words, f"^(?:{pattern})$").to_numpy(
        zero_copy_only=False
    )
    results = pa.concat_arrays(
        [match_fn(words.filter(matches)), fallback_fn(words.filter(~matches))]
    )
    return results.take(
        np.where(matches, np.cumsum(matches), matches.sum() + np.cumsum(~matches)) - 1
    )


def each_alone(values: pa.Array) -> pa.ListArray:
    """Wrap each value in a single-element list."""
    return list_array(np.arange(len(values) + 1), values)


def to_python_strings(words: pa.Array) -> np.ndarray:
    """Convert an Arrow array to Python strings; several times faster than ``to_pylist``."""
    return words.to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the row offsets of a list array within ``lists.flatten()``."""
    return lengths_to_offsets(lists.value_lengths().to_numpy())


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array with one segment of ``values`` per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty ones. The segments must cover all of ``values``."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums
