"""Per-bid features: position in the bidder's history, time since the previous bid, and auction and device repeat flags."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gavelwatch.config import BID_ORDER, MAX_LEN
from gavelwatch.functions.sql import comma_join
from gavelwatch.operators.encoding import fill_missing
from gavelwatch.operators.ordering import add_lag_columns
from gavelwatch.operators.skew import SkewReference, coalesce_for_partial_agg

_HISTORY_WINDOW = f"PARTITION BY bidder_id ORDER BY {comma_join(BID_ORDER)}"
_LAG_COLUMNS = ("time", "auction", "device")
_LAG_FEATURE_EXPRS = (
    "nvl(time - previous_time, 0) AS time_diff",
    "int(auction <=> previous_auction) AS same_auction_flag",
    "int(device <=> previous_device) AS same_device_flag",
)


def add_history_features(
    bids: DataFrame,
    *,
    numbered: bool = False,
    carried: Sequence[str] = (),
    like: SkewReference | None = None,
) -> DataFrame:
    """Add ``time_diff``, both repeat flags and ``is_first`` to every bid, regardless of history length.

    ``numbered`` adds ``pos``. If ``bids`` covers a subset of bidders, ``like`` can give the full log for skew detection.
    The result is partitioned by ``bidder_id`` and ``slice``, and the ``carried`` columns are passed through.
    """
    projected = fill_missing(
        bids.selectExpr("bidder_id", "bid_id", *_LAG_COLUMNS, *carried)
    )
    skew_reference = None if like is None else like.transform(fill_missing)
    with_lags = add_lag_columns(
        projected,
        ["bidder_id"],
        BID_ORDER,
        _LAG_COLUMNS,
        numbered=numbered,
        like=skew_reference,
    )
    return with_lags.selectExpr(
        "*", *_LAG_FEATURE_EXPRS, "previous_time IS NULL AS is_first"
    )


def keep_earliest(bids: DataFrame, max_len: int = MAX_LEN) -> DataFrame:
    """Return each bidder's first ``max_len`` bids, with the row number in ``pos``.

    Filtering directly on the row number lets Spark push the window group limit below the shuffle, so
    no task emits more than ``max_len`` bids per bidder, even for hot keys.
    """
    threshold_conf = "spark.sql.optimizer.windowGroupLimitThreshold"
    if max_len <= int(bids.sparkSession.conf.get(threshold_conf)):
        numbered = coalesce_for_partial_agg(bids).selectExpr(
            "*", f"row_number() OVER ({_HISTORY_WINDOW}) AS pos"
        )
    else:
        numbered = add_lag_columns(bids, ["bidder_id"], BID_ORDER, [], numbered=True)
    return numbered.filter(f"pos <= {max_len}").selectExpr(
        *bids.columns, "int(pos) AS pos"
    )


def add_step_features(earliest_bids: DataFrame) -> DataFrame:
    """Add ``time_diff`` and the repeat flags to the output of ``keep_earliest``, reusing its shuffle.

    Features depend only on earlier bids, so truncating first does not affect them. Auctions and devices
    may be strings or integer codes, but must not be null.
    """
    window = "PARTITION BY bidder_id ORDER BY pos"
    lag_exprs = (
        f"lag({name}) OVER ({window}) AS previous_{name}" for name in _LAG_COLUMNS
    )
    return earliest_bids.selectExpr("*", *lag_exprs).selectExpr(
        *earliest_bids.columns, *_LAG_FEATURE_EXPRS
    )
