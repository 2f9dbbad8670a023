"""Single-pass estimates from mergeable sketches, for logs where exact reports are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gavelwatch.functions.bids import CLASS_NAME, UTC_DAY
from gavelwatch.functions.sql import (
    array,
    double,
    to_columns,
    comma_join,
    text,
    unpivot,
)
from gavelwatch.operators.features import add_history_features
from gavelwatch.operators.labels import attach_labels
from gavelwatch.operators.skew import coalesce_for_partial_agg
from gavelwatch.operators.validation import QUARTILES

# Quantile estimates have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
GAP_PERCENTS = (1, 10, 25, 50, 75, 90, 99)

# HyperLogLog sketches have 2^14 registers: 16 KB at most, for a standard error of 0.8%.
HLL_PRECISION = 14

# A frequent-items sketch of this size has a count error below 0.05% of the rows.
MAX_TRACKED_VALUES = 6_000

# Reporting threshold. Given that error, values in 0.5% of the rows always pass and those under 0.4% never do.
HEAVY_HITTER_SHARE = 0.0045

_MERGE_GROUPS = 64


def estimate_quartiles(
    df: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Return the exact count and range and the approximate quartiles of each numeric column."""
    probabilities = array(map(double, QUARTILES.values()))

    def summary_expr(column: str) -> str:
        value = f"double({column})"
        return f"""
            struct(
                {text(column)} AS column_name,
                count({value}) AS value_count,
                min({value}) AS minimum,
                percentile_approx({value}, {probabilities}, {QUANTILE_ACCURACY}) AS quartiles,
                max({value}) AS maximum)"""

    return (
        coalesce_for_partial_agg(df)
        .selectExpr(f"{array(map(summary_expr, columns))} AS summaries")
        .selectExpr("inline(summaries)")
        .selectExpr(
            f"{text(table_name)} AS table_name",
            "column_name",
            "value_count",
            "minimum",
            *(
                f"quartiles[{index}] AS {quartile}"
                for index, quartile in enumerate(QUARTILES)
            ),
            "maximum",
        )
    )


def estimate_gap_quantiles(
    bids: DataFrame, labels: DataFrame, percents: Sequence[int] = GAP_PERCENTS
) -> DataFrame:
    """Estimate per-class percentiles of the time gaps between a bidder's consecutive bids."""
    gaps = (
        add_history_features(bids)
        .filter("NOT is_first")
        .select("bidder_id", "time_diff")
    )
    probabilities = array(double(percent / 100) for percent in percents)
    stack_args = comma_join(
        f"{percent}, gaps[{index}]" for index, percent in enumerate(percents)
    )
    return (
        coalesce_for_partial_agg(attach_labels(gaps, labels, like=bids))
        .selectExpr(f"{CLASS_NAME} AS class_name", "time_diff")
        .groupBy("class_name")
        .agg(
            *to_columns(
                "count(*) AS gap_count",
                f"percentile_approx(time_diff, {probabilities}, {QUANTILE_ACCURACY}) AS gaps",
            )
        )
        .selectExpr("*", f"stack({len(percents)}, {stack_args}) AS (percent, gap)")
        .select("class_name", "percent", "gap_count", "gap")
    )


def estimate_distinct_per_bidder(bids: DataFrame) -> DataFrame:
    """Estimate the number of distinct devices, auctions, IP addresses and referrer URLs per bidder."""
    estimate_exprs = (
        f"hll_sketch_estimate({_distinct_sketch_expr(column)}) AS {column}s"
        for column in ("device", "auction", "ip", "url")
    )
    return bids.groupBy("bidder_id").agg(
        *to_columns("count(*) AS total_bids", *estimate_exprs)
    )


def build_daily_sketches(bids: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build one HyperLogLog ``sketch`` per UTC ``day`` and ``column_name``."""
    return (
        bids.selectExpr(f"{UTC_DAY} AS day", *columns)
        .groupBy("day")
        .agg(
            *to_columns(
                *(f"{_distinct_sketch_expr(column)} AS {column}" for column in columns)
            )
        )
        .selectExpr(
            "day", unpivot({column: column for column in columns}, value="sketch")
        )
    )


def estimate_cardinality(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts using only the output of ``build_daily_sketches``."""
    cumulative_window = "PARTITION BY column_name ORDER BY day ROWS UNBOUNDED PRECEDING"
    return sketches.selectExpr(
        "day",
        "column_name",
        "hll_sketch_estimate(sketch) AS day_distinct",
        f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({cumulative_window})) AS running_distinct",
    )


def estimate_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the values of each string column estimated to occur in at least ``min_share`` of the rows.

    Raw values are not shuffled. Sketches are merged in two stages, so no single task receives all of them.
    """
    max_items = int(1 / min_share) + 2
    sketch_exprs = (
        f"approx_top_k_accumulate({column}, {MAX_TRACKED_VALUES}) AS {column}"
        for column in columns
    )
    return (
        coalesce_for_partial_agg(df)
        .selectExpr(f"spark_partition_id() % {_MERGE_GROUPS} AS _group", *columns)
        .groupBy("_group")
        .agg(*to_columns("count(*) AS row_count", *sketch_exprs))
        .selectExpr(
            "row_count", unpivot({column: column for column in columns}, value="sketch")
        )
        .groupBy("column_name")
        .agg(
            *to_columns(
                "sum(row_count) AS row_count",
                f"approx_top_k_combine(sketch, {MAX_TRACKED_VALUES}) AS sketch",
            )
        )
        .selectExpr(
            "column_name",
            "row_count",
            f"inline(approx_top_k_estimate(sketch, {max_items}))",
        )
        .filter(f"item IS NOT NULL AND count >= {double(min_share)} * row_count")
        .selectExpr("column_name", "item AS value", "count AS estimated_rows")
    )


def _distinct_sketch_expr(column: str) -> str:
    """Return a HyperLogLog aggregate. Values are hashed first because the sketch ignores empty strings."""
    return f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {HLL_PRECISION})"
