"""Convert batches of sequences between Arrow and NumPy inside a task, without per-row Python overhead."""

import os
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target size of a chunk read back from disk. Chunks grow a few rows at a time, regardless of the input batch size.
PORTION_BYTES = 8 * 2**20
_SLICE_ROWS = 32


@dataclass(frozen=True)
class StepBatch:
    """A ragged batch of sequences, stored as concatenated unpadded steps and each sequence's start offset."""

    steps: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(
        cls, sequences: pa.Array | pa.ChunkedArray, width: int
    ) -> "StepBatch":
        """From a column of type ARRAY<ARRAY<DOUBLE>>, or of ``packed`` sequences."""
        if sequences.type in (pa.binary(), pa.large_binary()):
            lengths = pc.binary_length(sequences).to_numpy() // (8 * width)
            values = _flatten_packed_values(sequences)
        else:
            lengths = pc.list_value_length(sequences).to_numpy()
            values = pc.list_flatten(sequences, recursive=True).to_numpy()
        return cls(values.reshape(-1, width), np.concatenate([[0], np.cumsum(lengths)]))

    @classmethod
    def of(cls, sequences: Sequence[np.ndarray]) -> "StepBatch":
        """Build a batch from one or more arrays of steps."""
        return cls(np.concatenate(sequences), np.cumsum([0, *map(len, sequences)]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.steps[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The unpadded length of each sequence."""
        return np.diff(self.offsets)

    def means(self) -> np.ndarray:
        """Return the per-feature means of each sequence, excluding padding; 0 for empty sequences."""
        sums = np.zeros((len(self), self.steps.shape[1]))
        is_non_empty = self.lengths > 0
        sums[is_non_empty] = np.add.reduceat(
            self.steps, self.offsets[:-1][is_non_empty]
        )
        return sums / np.maximum(self.lengths, 1)[:, None]

    def take(self, rows: np.ndarray) -> "StepBatch":
        """Return the sequences at the given indices."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        return StepBatch(
            self.steps[
                np.arange(offsets[-1])
                + np.repeat(self.offsets[rows] - offsets[:-1], lengths)
            ],
            offsets,
        )

    def chunks(self, size: int) -> Iterator["StepBatch"]:
        """Yield consecutive chunks of at most ``size`` sequences, to bound memory use when padding."""
        for start in range(0, len(self), size):
            offsets = self.offsets[start : start + size + 1]
            yield StepBatch(self.steps[offsets[0] : offsets[-1]], offsets - offsets[0])

    def real_mask(self, max_len: int) -> np.ndarray:
        """Return a boolean mask of shape (sequences, max_len) that is true for non-padding steps."""
        return np.arange(max_len) < self.lengths[:, None]

    def dense(self, max_len: int, padding: np.ndarray | float = 0.0) -> np.ndarray:
        """Return the padded sequences as an array of shape (sequences, max_len, features)."""
        padded = np.empty((len(self), max_len, self.steps.shape[1]), self.steps.dtype)
        padded[:] = padding
        padded[self.real_mask(max_len)] = self.steps
        return padded

    def packed(self) -> pa.Array:
        """Serialize each sequence to bytes. Adding zero normalizes -0 to 0, so equal sequences have equal bytes."""
        return pa.array(
            [(self[row] + 0.0).tobytes() for row in range(len(self))], pa.binary()
        )


@dataclass(frozen=True)
class SpilledChunks:
    """Rows spilled by ``set_aside``, read back as tables of about ``PORTION_BYTES``. Iterators are independent.

    If ``mask`` is set, only the rows it selects are returned.
    """

    pieces: pa.ipc.RecordBatchFileReader
    mask: Callable[[pa.RecordBatch], pa.Array] | None = None

    def __iter__(self) -> Iterator[pa.Table]:
        buffered, buffered_bytes = [], 0
        for batch in map(self.pieces.get_batch, range(self.pieces.num_record_batches)):
            buffered.append(batch.filter(self.mask(batch)) if self.mask else batch)
            buffered_bytes += buffered[-1].nbytes
            if buffered_bytes >= PORTION_BYTES:
                yield pa.Table.from_batches(buffered)
                buffered, buffered_bytes = [], 0
        if buffered:
            yield pa.Table.from_batches(buffered)


@contextmanager
def set_aside(group: Iterator[pa.RecordBatch]) -> Iterator[SpilledChunks]:
    """Spill one or more batches to an anonymous temp file on the executor's local disk so they can be re-read."""
    spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
    with tempfile.TemporaryFile(dir=spill_dir or None) as spill_file:
        batch = next(group)
        with pa.ipc.new_file(spill_file, batch.schema) as writer:
            while batch is not None:
                writer.write_table(pa.Table.from_batches([batch]), _SLICE_ROWS)
                batch = next(group, None)
        yield SpilledChunks(pa.ipc.open_file(spill_file))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix; the inverse of ``to_list_array``."""
    return pc.list_flatten(column).to_numpy().reshape(-1, width)


def _flatten_packed_values(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the values of packed sequences as one flat array. Zero-copy for non-chunked input."""
    if isinstance(column, pa.ChunkedArray):
        return np.concatenate(
            [np.empty(0), *map(_flatten_packed_values, column.chunks)]
        )
    _, offsets, data = column.buffers()
    if not len(column) or not data:
        return np.empty(0)
    starts = np.frombuffer(
        offsets, np.int32 if column.type == pa.binary() else np.int64
    )[column.offset :]
    return np.frombuffer(data, np.uint8)[starts[0] : starts[len(column)]].view(
        np.float64
    )
