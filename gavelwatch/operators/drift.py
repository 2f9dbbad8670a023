"""Distribution drift between old and new bids. Every function expects an ``is_new`` column."""

from pyspark.sql import DataFrame

from gavelwatch.functions.sql import to_columns, unpivot
from gavelwatch.operators.encoding import unpivot_categories
from gavelwatch.operators.features import add_history_features
from gavelwatch.operators.ordering import add_running_totals
from gavelwatch.sources.scratch import materialize

NUMERIC_DRIFT_FEATURES = ("time_diff", "same_auction_flag", "same_device_flag")

_OLD_NEW_COUNT_EXPRS = ("count_if(NOT is_new) AS old", "count_if(is_new) AS new")
_TOTAL_COUNT_EXPRS = ("sum(old) AS old_count", "sum(new) AS new_count")


def compute_category_drift(bids: DataFrame) -> DataFrame:
    """Compute the share of new bids with an unseen value and the total variation distance per categorical column."""
    old_count, new_count = bids.selectExpr(*_OLD_NEW_COUNT_EXPRS).first()
    return (
        unpivot_categories(bids, "is_new")
        .withColumnRenamed("column_name", "signal")
        .groupBy("signal", "value")
        .agg(*to_columns(*_OLD_NEW_COUNT_EXPRS))
        .selectExpr(
            "*",
            f"try_divide(old, {old_count}) AS old_share",
            f"try_divide(new, {new_count}) AS new_share",
        )
        .groupBy("signal")
        .agg(
            *to_columns(
                *_TOTAL_COUNT_EXPRS,
                "sum(new_share * int(old_share = 0)) AS unseen_share",
                "sum(abs(old_share - new_share)) / 2 AS distance",
            )
        )
    )


def compute_numeric_drift(bids: DataFrame) -> DataFrame:
    """Compute the old and new means and the Kolmogorov-Smirnov distance for ``time_diff`` and both repeat flags.

    Old and new bids are sorted together, so a late-arriving bid also changes the features of the old bid after it.
    """
    values = add_history_features(bids, carried=["is_new"]).selectExpr(
        "is_new",
        unpivot(
            {name: f"bigint({name})" for name in NUMERIC_DRIFT_FEATURES}, name="signal"
        ),
    )
    counts = materialize(
        values.groupBy("signal", "value").agg(*to_columns(*_OLD_NEW_COUNT_EXPRS))
    )
    mean_exprs = (
        f"try_divide(sum({cohort} * double(value)), sum({cohort})) AS {cohort}_mean"
        for cohort in ("old", "new")
    )
    ks_distance_expr = "max(abs(try_divide(old_so_far, old_total) - try_divide(new_so_far, new_total))) AS distance"
    cumulative = add_running_totals(counts, ["signal"], ["value"], ["old", "new"])
    return cumulative.groupBy("signal").agg(
        *to_columns(*_TOTAL_COUNT_EXPRS, *mean_exprs, ks_distance_expr)
    )
