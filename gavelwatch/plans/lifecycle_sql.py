"""DuckDB reference SQL for the feature drift metrics in the delivery report, which do not need a model."""

from gavelwatch.plans.inputs_sql import fill_nulls_cte, build_history_cte

_ALL_BIDS = """(
    SELECT *, false AS is_new FROM bids
    UNION ALL SELECT DISTINCT *, true FROM new_bids WHERE bid_id NOT IN (SELECT bid_id FROM bids))"""


def _share_differences_sql(signal_columns: str) -> str:
    return f"""(
    SELECT *, old / sum(old) OVER (PARTITION BY signal) - new / sum(new) OVER (PARTITION BY signal) AS difference
    FROM (
        SELECT signal, value, count(*) FILTER (NOT is_new) AS old, count(*) FILTER (is_new) AS new
        FROM merged UNPIVOT (value FOR signal IN ({signal_columns})) GROUP BY ALL))"""


BID_DRIFT = f"""
WITH {fill_nulls_cte("both_sides", _ALL_BIDS)}, {build_history_cte("merged", "both_sides")}
SELECT signal, sum(old)::BIGINT AS old_count, sum(new)::BIGINT AS new_count, NULL AS old_mean, NULL AS new_mean,
    sum(if(old = 0, new, 0)) / sum(new) AS unseen_share, sum(abs(difference)) / 2 AS distance
FROM {_share_differences_sql("device, country, auction, merchandise")} GROUP BY signal
UNION ALL
SELECT signal, sum(old)::BIGINT, sum(new)::BIGINT, sum(old * value) / sum(old), sum(new * value) / sum(new),
    NULL, max(abs(cumulative))
FROM (
    SELECT *, sum(difference) OVER (PARTITION BY signal ORDER BY value) AS cumulative
    FROM {_share_differences_sql("time_diff, same_auction_flag, same_device_flag")})
GROUP BY signal
"""
