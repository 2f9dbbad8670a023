"""DuckDB SQL reference queries for the sequence jobs."""

from gavelwatch.plans.inputs_sql import (
    HISTORY_CTE,
    LABELLED_CTE,
    LABELLED_STEPS_CTE,
    SCOPES_CTE,
    TRAINING_CODES_CTE,
    unpivot_categories_sql,
    encode_categories_sql,
    dictionary,
    padded_steps_cte,
    sequences,
)

LABELLED_BIDS = f"WITH {LABELLED_CTE} SELECT * FROM bids WHERE bidder_id IN (SELECT bidder_id FROM labelled)"

BIDS_WITH_LABELS = f"""
WITH {LABELLED_CTE}
SELECT bids.* REPLACE (coalesce(country, 'unknown') AS country), outcome
FROM bids LEFT JOIN labelled USING (bidder_id)
"""

CATEGORY_DICTIONARY = f"WITH {TRAINING_CODES_CTE} SELECT * FROM training_codes"

ENCODED_BIDS = f"""
WITH {TRAINING_CODES_CTE}
SELECT bid_id, bidder_id, device AS device_code, country AS country_code, auction AS auction_code,
    merchandise AS merchandise_code
FROM {encode_categories_sql("filled", "training_codes")}
"""

DICTIONARY_DRIFT = f"""
WITH {TRAINING_CODES_CTE}, {dictionary("scoring_codes", "filled")},
roster_values AS (
    SELECT column_name, value, count(*) AS uses FROM {unpivot_categories_sql("filled")}
    WHERE bidder_id IN (SELECT bidder_id FROM score_roster) GROUP BY ALL
)
SELECT column_name, value, t.code AS training_code, s.code AS scoring_code, coalesce(uses, 0) AS roster_bids
FROM scoring_codes s
LEFT JOIN training_codes t USING (column_name, value)
LEFT JOIN roster_values USING (column_name, value)
WHERE t.code IS DISTINCT FROM s.code
"""

BID_FEATURES = f"""
WITH {HISTORY_CTE}
SELECT bidder_id, pos, bid_id, time, time_diff, same_auction_flag, same_device_flag FROM history
"""

EARLIEST_BIDS = """
SELECT bidder_id, (row_number() OVER (PARTITION BY bidder_id ORDER BY time, bid_id))::INT AS pos,
    bid_id, time, auction, merchandise, device, country
FROM bids QUALIFY pos <= 500
"""

LABELLED_SEQUENCES = f"""
WITH {LABELLED_STEPS_CTE}
SELECT bidder_id, outcome, length, steps FROM {sequences("labelled_steps")} JOIN labelled USING (bidder_id)
"""

SEQUENCE_BUILD_REPORT = f"""
WITH {TRAINING_CODES_CTE}, {SCOPES_CTE},
histories AS (
    SELECT scope, count(DISTINCT bidder_id)::DOUBLE AS bidders, count(*)::DOUBLE AS bid_count,
        min(time_diff)::DOUBLE AS min_gap, max(time_diff)::DOUBLE AS max_gap, avg(time_diff) AS mean_gap,
        avg(same_auction_flag) AS same_auction_rate, avg(same_device_flag) AS same_device_rate
    FROM history JOIN scopes USING (bidder_id) GROUP BY scope
)
SELECT * FROM (UNPIVOT histories ON COLUMNS(* EXCLUDE (scope)) INTO NAME measure VALUE value)
UNION ALL
SELECT 'labelled', 'distinct_' || column_name, count(*) FROM training_codes GROUP BY column_name
"""

ROSTER_STEPS = f"""{dictionary("scoring_codes", "filled")},
{padded_steps_cte("roster_steps", "score_roster", "scoring_codes")}"""

ROSTER_SEQUENCES = f"""
WITH {HISTORY_CTE}, {ROSTER_STEPS}
SELECT bidder_id, length, steps FROM score_roster JOIN {sequences("roster_steps")} USING (bidder_id)
"""
