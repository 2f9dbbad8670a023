"""DuckDB reference SQL for the profiling jobs."""

from gavelwatch.config import CATEGORIES
from gavelwatch.plans.inputs_sql import (
    BID_COUNTS_CTE,
    HISTORY_CTE,
    LABELLED_CTE,
    LABELLED_STEPS_CTE,
    SCOPES_CTE,
    unpivot_categories_sql,
    unpivot_features_sql,
)

CATEGORY_CARDINALITY = f"""
WITH {LABELLED_CTE}, {SCOPES_CTE}, {HISTORY_CTE},
counted AS (
    SELECT scope, column_name, count(*) AS row_count, count(DISTINCT coalesce(value, 'nan')) AS distinct_values
    FROM {unpivot_categories_sql("filled", (*CATEGORIES, "ip", "url"))} JOIN scopes USING (bidder_id) GROUP BY ALL
)
SELECT scope, column_name, coalesce(row_count, 0) AS row_count, coalesce(distinct_values, 0) AS distinct_values
FROM (
    SELECT scope, unnest(['device', 'country', 'auction', 'merchandise', 'ip', 'url']) AS column_name
    FROM (VALUES ('all'), ('labelled')) t(scope)
) LEFT JOIN counted USING (scope, column_name)
"""

CLASS_BALANCE = f"""
WITH {LABELLED_CTE}, {BID_COUNTS_CTE},
classes AS (
    SELECT outcome, count(bidder_id) AS bidders, count(total_bids) AS sequences,
        coalesce(sum(total_bids), 0)::BIGINT AS bids
    FROM (VALUES (0), (1)) t(outcome) LEFT JOIN labelled USING (outcome) LEFT JOIN bid_counts USING (bidder_id)
    GROUP BY outcome
)
SELECT level, outcome, total, total / nullif(sum(total) OVER (PARTITION BY level), 0) AS share
FROM (UNPIVOT classes ON bidders, sequences, bids INTO NAME level VALUE total)
"""

GAP_STATS = f"""
WITH {LABELLED_CTE}, {SCOPES_CTE}, {HISTORY_CTE}
SELECT scope, count(*) AS bid_count, min(time_diff) AS min_gap, max(time_diff) AS max_gap, avg(time_diff) AS mean_gap
FROM history JOIN scopes USING (bidder_id) GROUP BY scope
"""

REPEAT_RATES = f"""
WITH {LABELLED_CTE}, {SCOPES_CTE}, {HISTORY_CTE}
SELECT scope, count(*) AS bid_count, avg(same_auction_flag) AS same_auction_rate,
    avg(same_device_flag) AS same_device_rate
FROM history JOIN scopes USING (bidder_id) GROUP BY scope
"""

SEQUENCE_LENGTH_STATS = f"""
WITH {LABELLED_CTE}, {SCOPES_CTE}, {BID_COUNTS_CTE}
SELECT scope, count(*) AS bidders, min(total_bids) AS min_bids, median(total_bids::DOUBLE) AS median_bids,
    avg(total_bids) AS mean_bids, max(total_bids) AS max_bids
FROM bid_counts JOIN scopes USING (bidder_id) GROUP BY scope
"""

TRUNCATION_COVERAGE = f"""
WITH {LABELLED_CTE}, {BID_COUNTS_CTE}
SELECT max_len, outcome, count(*) AS sequences, count(*) FILTER (n > max_len) AS truncated,
    sum(n)::BIGINT AS total_bids, sum(least(n, max_len))::BIGINT AS kept_bids,
    1 - sum(least(n, max_len)) / (count(*) * max_len) AS padding_share
FROM (
    SELECT outcome, total_bids AS n, unnest([50, 100, 250, 500, 1000]) AS max_len
    FROM bid_counts JOIN labelled USING (bidder_id)
) GROUP BY max_len, outcome
"""

HOUR_OF_DAY_PROFILE = f"""
WITH {LABELLED_CTE},
counted AS (
    SELECT CASE outcome WHEN 1 THEN 'bot' WHEN 0 THEN 'human' ELSE 'unlabelled' END AS class_name,
        hour(epoch_ms(time)) AS hour, count(*) AS n
    FROM bids LEFT JOIN labelled USING (bidder_id) GROUP BY ALL
)
SELECT class_name, hour::INT AS hour, coalesce(n, 0) AS bid_count,
    coalesce(n, 0) / sum(n) OVER (PARTITION BY class_name) AS share
FROM (SELECT class_name, unnest(range(24)) AS hour FROM (VALUES ('bot'), ('human'), ('unlabelled')) t(class_name))
LEFT JOIN counted USING (class_name, hour)
"""

BIDDER_PROFILE = f"""
WITH {LABELLED_CTE}
SELECT bidder_id, count(*) AS total_bids, avg(gap) AS mean_time_diff, count(DISTINCT device) AS unique_devices, outcome
FROM (SELECT *, coalesce(time - lag(time) OVER (PARTITION BY bidder_id ORDER BY time), 0) AS gap FROM bids)
LEFT JOIN labelled USING (bidder_id) GROUP BY bidder_id, outcome
"""

BIDDER_TIMING_STATS = f"""
WITH {LABELLED_CTE}, {HISTORY_CTE}
SELECT bidder_id, outcome, count(*) AS total_bids, median(time_diff::DOUBLE) FILTER (pos > 1) AS median_gap,
    stddev_pop(time_diff) FILTER (pos > 1) AS gap_std, avg(same_auction_flag) AS same_auction_rate,
    avg(same_device_flag) AS same_device_rate
FROM history JOIN labelled USING (bidder_id) GROUP BY bidder_id, outcome
"""

FEATURE_SEPARATION = f"""
WITH {LABELLED_STEPS_CTE}
SELECT *, (bot_mean - human_mean) / nullif(sqrt((bot_std ** 2 + human_std ** 2) / 2), 0) AS separation
FROM (
    SELECT feature, avg(cell) FILTER (outcome = 1) AS bot_mean, stddev_pop(cell) FILTER (outcome = 1) AS bot_std,
        avg(cell) FILTER (outcome = 0) AS human_mean, stddev_pop(cell) FILTER (outcome = 0) AS human_std
    FROM {unpivot_features_sql("labelled_steps")} JOIN labelled USING (bidder_id) WHERE is_real GROUP BY feature
)
"""

BOT_SHARE_PER_AUCTION = f"""
WITH {LABELLED_CTE}
SELECT auction, count(*) AS bid_count, count(DISTINCT bidder_id) AS bidders,
    count(*) FILTER (outcome = 1) AS bot_bids, count(*) FILTER (outcome = 0) AS human_bids,
    count(*) FILTER (outcome IS NULL) AS unlabelled_bids, count(*) FILTER (outcome = 1) / count(*) AS bot_share,
    list(bidder_id ORDER BY time, bid_id)[-1] AS last_bidder_id, list(outcome ORDER BY time, bid_id)[-1] AS last_outcome
FROM bids LEFT JOIN labelled USING (bidder_id) WHERE auction IS NOT NULL GROUP BY auction
"""

AUCTION_BID_VELOCITY = """
SELECT auction, bidder_id, count(*) AS bid_count, max(in_minute) AS peak_per_minute, count(delay) AS responses,
    avg(delay) AS mean_response_ms
FROM (
    SELECT auction, bidder_id,
        count(*) OVER (
            PARTITION BY auction, bidder_id ORDER BY time RANGE BETWEEN CURRENT ROW AND 59999 FOLLOWING) AS in_minute,
        if(bidder_id != lag(bidder_id) OVER w, time - lag(time) OVER w, NULL) AS delay
    FROM bids WHERE auction IS NOT NULL
    WINDOW w AS (PARTITION BY auction ORDER BY time, bid_id)
) GROUP BY auction, bidder_id
"""

IP_REUSE = """
SELECT bidder_id, count(DISTINCT ip) AS distinct_ips, count(DISTINCT ip) FILTER (users > 1) AS shared_ips,
    coalesce(max(users), 0) AS max_bidders_on_ip, count(*) FILTER (users > 1) / count(*) AS shared_bid_share
FROM bids LEFT JOIN (SELECT ip, count(DISTINCT bidder_id) AS users FROM bids GROUP BY ip) USING (ip)
GROUP BY bidder_id
"""

SHARED_IP_GROUPS = f"""
WITH RECURSIVE {LABELLED_CTE},
stars AS (SELECT DISTINCT bidder_id AS a, min(bidder_id) OVER (PARTITION BY ip) AS b FROM bids WHERE ip IS NOT NULL),
links AS (SELECT a, b FROM stars UNION SELECT b, a FROM stars),
reach(bidder_id, origin) AS (
    SELECT DISTINCT bidder_id, bidder_id FROM bids
    UNION
    SELECT b, origin FROM reach JOIN links ON a = bidder_id WHERE origin < b
)
SELECT bidder_id, group_id, count(*) OVER g AS group_size, count(*) FILTER (outcome = 1) OVER g AS known_bots,
    count(*) FILTER (outcome = 0) OVER g AS known_humans
FROM (SELECT bidder_id, min(origin) AS group_id FROM reach GROUP BY bidder_id) LEFT JOIN labelled USING (bidder_id)
WINDOW g AS (PARTITION BY group_id)
"""
