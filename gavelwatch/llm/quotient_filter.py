"""Counting quotient filter (Pandey, Bender, Johnson and Patro, 2017) with bulk construction and merging.

The top bits of a 64-bit fingerprint (the quotient) select its home slot, and only the remainder is
stored. Remainders with the same quotient form a sorted run, shifted right by any preceding runs.
Two bit vectors record which quotients have a run and where runs end, so every fingerprint can be
recovered in ascending order. This allows filters of different sizes to be merged losslessly.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

_MAX_LOAD_FACTOR = 0.95


@dataclass(frozen=True)
class QuotientFilter:
    """A multiset of fingerprints. Each distinct fingerprint uses one slot, plus a counter slot if it is repeated."""

    quotient_bits: int
    slots: np.ndarray
    is_occupied: np.ndarray
    is_run_end: np.ndarray
    is_counter: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> "QuotientFilter":
        """Build a filter from unsigned 64-bit fingerprints."""
        return cls._laid_out(*np.unique(fingerprints, return_counts=True))

    @classmethod
    def merge(cls, filters: Iterable["QuotientFilter"]) -> "QuotientFilter":
        """Merge filters by summing their counts, sizing the result to fit."""
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.items() for qf in filters), strict=True)
        )
        # Each filter's fingerprints are already sorted, so a stable sort only has to merge those runs.
        order = np.argsort(fingerprints, kind="stable")
        group_starts = np.flatnonzero(_group_start_mask(fingerprints[order]))
        return cls._laid_out(
            fingerprints[order[group_starts]],
            np.add.reduceat(counts[order], group_starts),
        )

    @classmethod
    def _laid_out(
        cls, fingerprints: np.ndarray, counts: np.ndarray
    ) -> "QuotientFilter":
        has_counter = counts > 1
        widths = 1 + has_counter
        quotient_bits = max(
            1, math.ceil(widths.sum() / _MAX_LOAD_FACTOR) - 1
        ).bit_length()
        quotients, remainders = np.divmod(
            fingerprints, np.uint64(2 ** (64 - quotient_bits))
        )
        quotients = quotients.astype(np.int64)

        # Place each entry in its home slot or, on a collision, immediately after the previous entry.
        packed_offsets = np.cumsum(widths) - widths
        positions = np.maximum.accumulate(quotients - packed_offsets) + packed_offsets
        n_slots = (positions + widths).max(initial=2**quotient_bits)

        slots = np.zeros(n_slots, np.uint64)
        is_occupied, is_run_end, is_counter = np.zeros((3, n_slots), bool)
        slots[positions] = remainders
        slots[positions[has_counter] + 1] = counts[has_counter]
        is_counter[positions[has_counter] + 1] = True
        is_occupied[quotients] = True
        is_run_end[
            (positions + widths - 1)[np.roll(_group_start_mask(quotients), -1)]
        ] = True
        return cls(quotient_bits, slots, is_occupied, is_run_end, is_counter)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        run_indices, is_used = _runs(self.is_occupied, self.is_run_end)
        positions = np.flatnonzero(is_used & ~self.is_counter)
        quotients = np.flatnonzero(self.is_occupied)[run_indices[positions]].astype(
            np.uint64
        )
        counts = np.where(
            self.is_counter.take(positions + 1, mode="clip"),
            self.slots.take(positions + 1, mode="clip"),
            1,
        )
        return quotients << np.uint64(64 - self.quotient_bits) | self.slots[
            positions
        ], counts.astype(np.int64)

    def to_bytes(self) -> bytes:
        """Serialize as a header (quotient bits, slot count), the three bit vectors and the used slots."""
        header = np.array([self.quotient_bits, len(self.slots)], "<u4")
        bits = np.packbits([self.is_occupied, self.is_run_end, self.is_counter])
        _, is_used = _runs(self.is_occupied, self.is_run_end)
        return (
            header.tobytes()
            + bits.tobytes()
            + self.slots[is_used].astype("<u8").tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "QuotientFilter":
        """Deserialize a filter written by ``to_bytes``."""
        header = np.frombuffer(data, "<u4", 2)
        quotient_bits, n_slots = header.tolist()
        bits = np.frombuffer(data, np.uint8, math.ceil(3 * n_slots / 8), header.nbytes)
        is_occupied, is_run_end, is_counter = (
            np.unpackbits(bits, count=3 * n_slots).reshape(3, n_slots).astype(bool)
        )
        _, is_used = _runs(is_occupied, is_run_end)
        slots = np.zeros(n_slots, np.uint64)
        slots[is_used] = np.frombuffer(data, "<u8", offset=header.nbytes + bits.nbytes)
        return cls(quotient_bits, slots, is_occupied, is_run_end, is_counter)


def _group_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def _runs(
    is_occupied: np.ndarray, is_run_end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each slot, the number of runs that end before it and whether it belongs to a run."""
    runs_ended = np.cumsum(is_run_end) - is_run_end
    return runs_ended, np.cumsum(is_occupied) > runs_ended
