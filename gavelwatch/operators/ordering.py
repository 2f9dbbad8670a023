"""Skew-resistant row numbers, running totals and lags within groups of any size.

A window function sends a whole group to one task, and adaptive query execution cannot split it. This
module range-partitions each oversized group into slices, each ending at a sampled boundary row, and
runs the window per slice. The first row of a slice takes its lag values from the preceding boundary;
sums are corrected with a small table of per-slice offsets. The rows are still shuffled only once,
and input without oversized groups uses a plain window.

The input is read several times, so pass a table scan or a materialized result. Group keys and
ordering columns must not be null.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavelwatch.functions.sql import to_columns, comma_join
from gavelwatch.operators.skew import (
    SAMPLES_PER_SHARE,
    SkewReference,
    in_tasks,
    repeat_rows,
    sample_for_skew,
)

# A slice is a quarter of a task's share of rows, so two slices hashing to the same task do not cause skew.
_SAMPLES_PER_SLICE = SAMPLES_PER_SHARE // 4

_RUNNING_FRAME = "ROWS UNBOUNDED PRECEDING"
_FULL_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class _SliceBoundaries:
    """The boundary rows at which oversized groups are split. Their number is bounded by the sample size."""

    points: DataFrame
    most_per_group: int
    has_many_copies: bool


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add the 1-based row number within each group as the BIGINT column ``output_col``."""
    return _scan(
        df,
        keys,
        order_by,
        _find_slice_boundaries(df, keys, order_by),
        running={output_col: "1"},
    ).drop("slice")


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add the inclusive running sum ``COLUMN_so_far`` and the group total ``COLUMN_total`` for each column."""
    running = {f"{column}_so_far": column for column in columns}
    totals = {f"{column}_total": column for column in columns}
    return _scan(
        df,
        keys,
        order_by,
        _find_slice_boundaries(df, keys, order_by),
        running=running,
        totals=totals,
    ).drop("slice")


def add_lag_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    *,
    numbered: bool = False,
    like: SkewReference | None = None,
    tasks: int = 0,
) -> DataFrame:
    """Add ``previous_COLUMN`` with the preceding row's value, or null for the first row of a group.

    ``numbered`` adds the 1-based row number ``pos``, at the cost of an extra pass over oversized groups.
    Rows that tie on ``order_by`` must be exact duplicates; they get consecutive positions. ``like`` is an
    optional, cheaper table to sample slice boundaries from; ``df`` must consist of complete groups of
    that table. ``tasks`` can raise the number of shuffle partitions above the session default.

    The result is partitioned by the keys and its ``slice`` column, so an aggregation that groups by
    at least those columns needs no further shuffle.
    """
    boundaries = _find_slice_boundaries(
        df if like is None else like, keys, order_by, columns
    )
    if boundaries is None or not boundaries.has_many_copies:
        return _scan(
            df,
            keys,
            order_by,
            boundaries,
            running={"pos": "1"} if numbered else {},
            lagged=columns,
            tasks=tasks,
        )

    # A boundary cannot split duplicates, so collapse them into one row with a count and expand them afterwards.
    deduplicated = df.groupBy(*df.columns).agg(*to_columns("count(*) AS _copies"))
    running = {"pos": "_copies"} if numbered else {}
    windowed = _scan(
        deduplicated,
        keys,
        order_by,
        boundaries,
        running=running,
        lagged=columns,
        tasks=tasks,
    )
    return repeat_rows(windowed, "_copies", [*keys, *order_by]).selectExpr(
        *df.columns,
        *(["pos - _copies + copy_no AS pos"] if numbered else []),
        *(
            f"if(copy_no = 1, previous_{column}, {column}) AS previous_{column}"
            for column in columns
        ),
        "slice",
    )


def _find_slice_boundaries(
    source: SkewReference,
    keys: Sequence[str],
    order_by: Sequence[str],
    lagged: Sequence[str] = (),
) -> _SliceBoundaries | None:
    boundary_fields = comma_join([f"struct({comma_join(order_by)}) AS _point", *lagged])
    sample = sample_for_skew(
        source.transform(
            lambda df: df.selectExpr(*keys, f"struct({boundary_fields}) AS _cut")
        )
    )
    if sample is None:
        return None
    window = f"PARTITION BY {comma_join(keys)} ORDER BY _cut"
    boundary_table = (
        sample.selectExpr(
            "*",
            f"row_number() OVER ({window}) AS _place",
            f"count(*) OVER ({window} {_FULL_FRAME}) AS _size",
        )
        .filter(f"_size > {SAMPLES_PER_SHARE} AND _place % {_SAMPLES_PER_SLICE} = 0")
        .selectExpr("*", f"_cut <=> lag(_cut) OVER ({window}) AS _repeats")
        .groupBy(*keys)
        .agg(
            *to_columns(
                "sort_array(collect_list(_cut)) AS _cuts",
                "bool_or(_repeats) AS _repeats",
            )
        )
        .toArrow()
    )
    if not boundary_table.num_rows:
        return None
    return _SliceBoundaries(
        points=sample.sparkSession.createDataFrame(
            boundary_table.drop_columns("_repeats")
        ),
        most_per_group=pc.max(pc.list_value_length(boundary_table["_cuts"])).as_py(),
        has_many_copies=pc.any(boundary_table["_repeats"]).as_py(),
    )


def _with_slice_id(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    boundaries: _SliceBoundaries,
) -> DataFrame:
    """Add ``slice``, the number of boundaries before the row, using an unrolled binary search.

    Each step references the previous one three times. Catalyst would inline plain projections into
    each other, making planning time exponential, so each step is wrapped in a single-row generator.
    """
    sliced = df.join(F.broadcast(boundaries.points), list(keys), "left").selectExpr(
        "*", "0 AS slice"
    )
    for power in reversed(range(boundaries.most_per_group.bit_length())):
        stride = 2**power
        is_after_boundary = (
            f"get(_cuts, slice + {stride - 1})._point < struct({comma_join(order_by)})"
        )
        step_expr = f"if({is_after_boundary}, slice + {stride}, slice)"
        sliced = sliced.selectExpr(
            "* EXCEPT (slice)", f"explode(array({step_expr})) AS slice"
        )
    return sliced


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    boundaries: _SliceBoundaries | None,
    *,
    running: Mapping[str, str],
    totals: Mapping[str, str] | None = None,
    lagged: Sequence[str] = (),
    tasks: int = 0,
) -> DataFrame:
    """Add running sums, group totals, lag columns and ``slice``."""
    totals = totals or {}
    output_columns = [
        *df.columns,
        *running,
        *totals,
        *(f"previous_{column}" for column in lagged),
    ]

    def apply_window(source: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        window = (
            f"PARTITION BY {comma_join(partition_by)} ORDER BY {comma_join(order_by)}"
        )
        return in_tasks(source, tasks, *partition_by).selectExpr(
            "*",
            f"lag({order_by[0]}) OVER ({window}) IS NULL AS _is_first",
            *(
                f"sum({expr}) OVER ({window} {_RUNNING_FRAME}) AS {name}"
                for name, expr in running.items()
            ),
            *(
                f"sum({expr}) OVER ({window} {_FULL_FRAME}) AS {name}"
                for name, expr in totals.items()
            ),
            *(
                f"lag({column}) OVER ({window}) AS previous_{column}"
                for column in lagged
            ),
        )

    if boundaries is None:
        return apply_window(df, keys).selectExpr(*output_columns, "0 AS slice")

    sliced = _with_slice_id(df, keys, order_by, boundaries)
    windowed = apply_window(sliced.drop("_cuts"), [*keys, "slice"])
    if lagged:
        windowed = windowed.join(F.broadcast(boundaries.points), list(keys), "left")
    if running:
        offsets = _compute_slice_offsets(
            sliced.filter("_cuts IS NOT NULL"), keys, running, totals
        )
        windowed = windowed.join(F.broadcast(offsets), [*keys, "slice"], "left")
    corrected_exprs = {
        **{name: f"{name} + nvl(_before_{name}, 0)" for name in running},
        **{name: f"nvl(_all_{name}, {name})" for name in totals},
        **{
            f"previous_{name}": f"if(_is_first, get(_cuts, slice - 1).{name}, previous_{name})"
            for name in lagged
        },
    }
    return windowed.selectExpr(
        *(f"{corrected_exprs.get(name, name)} AS {name}" for name in output_columns),
        "slice",
    )


def _compute_slice_offsets(
    sliced: DataFrame,
    keys: Sequence[str],
    running: Mapping[str, str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Return one row per slice of an oversized group, with the sums over preceding slices and the group totals."""
    window = f"PARTITION BY {comma_join(keys)} ORDER BY slice"
    return (
        sliced.groupBy(*keys, "slice")
        .agg(
            *to_columns(
                *(
                    f"sum({expr}) AS {name}"
                    for name, expr in {**running, **totals}.items()
                )
            )
        )
        .selectExpr(
            *keys,
            "slice",
            *(
                f"sum({name}) OVER ({window} {_RUNNING_FRAME}) - {name} AS _before_{name}"
                for name in running
            ),
            *(
                f"sum({name}) OVER ({window} {_FULL_FRAME}) AS _all_{name}"
                for name in totals
            ),
        )
    )
