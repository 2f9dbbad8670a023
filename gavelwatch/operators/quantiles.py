"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module instead counts
each value, computes cumulative frequencies across tasks, and looks up the required ranks in those.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from gavelwatch.functions.sql import double, to_columns
from gavelwatch.operators.ordering import add_running_totals
from gavelwatch.sources.scratch import materialize


def rank_values(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    also_summed: Sequence[str] = (),
) -> DataFrame:
    """Add the running totals of ``frequency`` for ``quantile_expr``. A value's count may be split over a few rows."""
    return add_running_totals(
        materialize(counts), keys, [value_col], ["frequency", *also_summed]
    )


def quantile_expr(value_col: str, probability: float) -> str:
    """Return a SQL aggregate over ``rank_values`` output that interpolates linearly at 0-based position p(n - 1)."""
    position = f"{double(probability)} * (frequency_total - 1)"
    lower = f"double(min(if(frequency_so_far > floor({position}), {value_col}, NULL)))"
    upper = f"double(min(if(frequency_so_far > ceil({position}), {value_col}, NULL)))"
    fraction = f"max({position} - floor({position}))"
    return f"if(max(frequency_total) > 0, {lower} + {fraction} * ({upper} - {lower}), NULL)"


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per group, with a quantile column for each named probability. Values must not be null."""
    counts = df.groupBy(*keys, value_col).agg(*to_columns("count(*) AS frequency"))
    return (
        rank_values(counts, keys, value_col)
        .groupBy(*keys)
        .agg(
            *to_columns(
                *(
                    f"{quantile_expr(value_col, p)} AS {name}"
                    for name, p in probabilities.items()
                )
            )
        )
    )
