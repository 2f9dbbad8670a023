"""Extract labelled bidders' earliest bids and summarise all bid histories in one ordered pass over the log."""

from pyspark.sql import DataFrame, Observation

from gavelwatch.config import BOT, FEATURES, HUMAN, MAX_LEN
from gavelwatch.functions.sql import to_columns, comma_join
from gavelwatch.operators.bidders import HISTORY_AGGREGATES, summarise_scopes
from gavelwatch.operators.features import add_history_features
from gavelwatch.operators.labels import attach_labels
from gavelwatch.operators.skew import SkewReference
from gavelwatch.sources.frames import create_small_dataframe
from gavelwatch.sources.scratch import materialize

# Metrics computed per slice of a bid history, mapped to the aggregate that merges them and their SQL type.
_OBSERVED_METRICS = {
    "bidders": ("sum", "BIGINT"),
    "bids": ("sum", "BIGINT"),
    "shortest": ("min", "BIGINT"),
    "longest": ("max", "BIGINT"),
    "span": ("sum", "DOUBLE"),
    "same_auctions": ("sum", "BIGINT"),
    "same_devices": ("sum", "BIGINT"),
}
_OUTCOME_BY_CLASS = {"bot": BOT, "human": HUMAN, "unlabelled": None}


def build_steps_with_history_summary(
    bids: DataFrame, labels: DataFrame, like: SkewReference
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized, unencoded steps of labelled bidders and the same summary as ``summarise_histories``.

    The summary includes rows that the label filter and length limit later drop. Its metrics are observed in the stage
    that writes the steps, because Spark counts each task of a result stage exactly once, even after executor loss.
    The input tables must have been read in an ``observing_session``.
    """
    step_expr = f"if(pos <= {MAX_LEN}, struct(int(pos) AS pos, bid_id, {comma_join(FEATURES)}), NULL)"
    history_slices = (
        add_history_features(
            bids, numbered=True, carried=["country", "merchandise"], like=like
        )
        .groupBy("bidder_id", "slice")
        .agg(
            *to_columns(
                "count_if(is_first) AS bidders",
                *HISTORY_AGGREGATES,
                f"collect_list({step_expr}) AS steps",
            )
        )
    )
    metric_exprs = (
        f"{agg_func}(if(outcome <=> {'NULL' if outcome is None else outcome}, {metric}, NULL)) AS {name}_{metric}"
        for name, outcome in _OUTCOME_BY_CLASS.items()
        for metric, (agg_func, _) in _OBSERVED_METRICS.items()
    )
    observation = Observation()
    observed = attach_labels(history_slices, labels, like=labels).observe(
        observation, *to_columns(*metric_exprs)
    )
    steps = materialize(
        observed.filter("outcome IS NOT NULL").selectExpr(
            "bidder_id", "outcome", "inline(steps)"
        )
    )

    metrics = observation.get
    class_rows = (
        [outcome, *(metrics.get(f"{name}_{metric}") for metric in _OBSERVED_METRICS)]
        for name, outcome in _OUTCOME_BY_CLASS.items()
    )
    schema = comma_join(
        [
            "outcome INT",
            *(
                f"{metric} {sql_type}"
                for metric, (_, sql_type) in _OBSERVED_METRICS.items()
            ),
        ]
    )
    return steps, summarise_scopes(
        create_small_dataframe(bids.sparkSession, class_rows, schema).filter("bids > 0")
    )
