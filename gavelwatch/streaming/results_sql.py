"""DuckDB reference queries for the expected output of the streaming jobs after all input is processed."""

from gavelwatch.plans.ingestion_sql import BID_LINES_CTE
from gavelwatch.plans.inputs_sql import HISTORY_CTE, LABELLED_CTE

FILE_INGESTION_COUNTS = f"""
WITH {BID_LINES_CTE}
SELECT file_name, count(*) FILTER (is_accepted) AS accepted,
    count(*) FILTER (NOT is_accepted AND line != '') AS rejected, count(*) FILTER (line = '') AS skipped,
    min(try_cast(time AS BIGINT)) FILTER (is_accepted) AS min_time,
    max(try_cast(time AS BIGINT)) FILTER (is_accepted) AS max_time
FROM (SELECT DISTINCT file_name FROM csv_lines WHERE feed = 'bids') LEFT JOIN bid_lines USING (file_name)
GROUP BY file_name
"""

DAILY_VALIDATION_COUNTS = """
SELECT epoch_ms(time)::DATE AS day, count(*) AS row_count, count(*) - count(DISTINCT bids) AS duplicate_rows,
    count(*) - count(country) AS missing_country,
    9 * count(*) - count(bid_id) - count(bidder_id) - count(auction) - count(merchandise) - count(device)
        - count(time) - count(country) - count(ip) - count(url) AS missing_cells
FROM bids GROUP BY day
"""

BIDDER_PROFILES = """
SELECT bidder_id, count(*) AS total_bids, min(time) AS first_time, max(time) AS last_time,
    (max(time) - min(time)) / count(*) AS mean_time_diff, count(DISTINCT device) AS unique_devices
FROM bids GROUP BY bidder_id
"""

HOURLY_AUCTION_ACTIVITY = f"""
WITH {LABELLED_CTE}
SELECT auction, time // 3600000 * 3600000 AS hour_start, count(*) AS bid_count, count(DISTINCT bidder_id) AS bidders,
    count(*) FILTER (outcome = 1) AS bot_bids
FROM bids LEFT JOIN labelled USING (bidder_id) WHERE auction IS NOT NULL GROUP BY ALL
"""

BID_BURSTS = f"""
WITH {HISTORY_CTE}
SELECT bidder_id, min(time) AS start_time, max(time) AS end_time, count(*) AS bid_count,
    (max(time) - min(time)) / nullif(count(*) - 1, 0) AS mean_gap
FROM (SELECT *, count(*) FILTER (time_diff > 60000) OVER (PARTITION BY bidder_id ORDER BY pos) AS burst FROM history)
GROUP BY bidder_id, burst
"""

EARLIEST_STEPS = f"""
WITH {HISTORY_CTE}
SELECT bidder_id, pos::INT AS pos, bid_id, time, time_diff, same_auction_flag, same_device_flag
FROM history WHERE pos <= 500
"""
