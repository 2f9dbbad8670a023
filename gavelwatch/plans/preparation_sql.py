"""DuckDB reference SQL for the preparation jobs that do not use random sampling."""

from gavelwatch.plans.inputs_sql import LABELLED_CTE, SCALED_STEPS_CTE, sequences

CLASS_WEIGHTS = f"""
WITH {LABELLED_CTE}
SELECT bidder_id, outcome, if(outcome = 1 AND humans > 0, humans / bots, 1)::DOUBLE AS weight
FROM (
    SELECT *, count(*) FILTER (outcome = 0) OVER () AS humans, count(*) FILTER (outcome = 1) OVER () AS bots
    FROM labelled WHERE bidder_id IN (SELECT bidder_id FROM bids)
)
"""

# Intentionally brute force: this is the ground truth that the pruned search must match.
BOT_NEIGHBOURS = f"""
WITH {SCALED_STEPS_CTE},
bots AS (
    SELECT bidder_id, flatten(steps) AS point
    FROM {sequences("scaled_steps")} JOIN labelled USING (bidder_id) WHERE outcome = 1
)
SELECT bidder_id, (row_number() OVER (PARTITION BY bidder_id ORDER BY distance, neighbour_id))::INT AS rank,
    neighbour_id, distance
FROM (
    SELECT a.bidder_id, b.bidder_id AS neighbour_id, list_distance(a.point, b.point) AS distance
    FROM bots a JOIN bots b ON a.bidder_id != b.bidder_id
) QUALIFY rank <= 5
"""
