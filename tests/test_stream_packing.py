"""Arriving rows are packed for the state store in portions of bounded size."""

import json
from types import SimpleNamespace

import pyarrow as pa

from gavelwatch.streaming.state import pack_by_bidder
from tests.support import measure_peak_memory


def packed(table, combine):
    """What one task makes of a table, worked out in this process."""
    task = SimpleNamespace(
        mapInArrow=lambda function, _: pa.Table.from_batches(
            function(iter(table.to_batches(1000)))
        )
    )
    return pack_by_bidder(task, combine)


def test_a_portion_never_becomes_python_objects_as_a_whole():
    table = pa.table(
        {
            "bidder_id": [f"u{number % 700}" for number in range(200_000)],
            "time": range(200_000),
        }
    )
    result, peak = measure_peak_memory(lambda: packed(table, lambda portion: portion))
    unpacked = [
        (time, row["bidder_id"])
        for row in result.to_pylist()
        for (time,) in json.loads(row["rows"])
    ]
    assert sorted(unpacked) == [
        (number, f"u{number % 700}") for number in range(200_000)
    ]
    assert peak < 8 * 2**20 and len(result) < 750


def test_wide_rows_make_shorter_portions():
    portions = []

    def first_row(portion):
        portions.append((len(portion), portion.nbytes))
        return portion[:1]

    packed(
        pa.table({"bidder_id": ["u1"] * 40_000, "device": ["d" * 1000] * 40_000}),
        first_row,
    )
    counts, sizes = zip(*portions, strict=True)
    assert sum(counts) == 40_000 and max(sizes) < 20 * 2**20
