"""DuckDB reference SQL for the maintenance jobs, written as full rebuilds."""

from gavelwatch.plans.inputs_sql import (
    LABELLED_STEPS_CTE,
    TRAINING_CODES_CTE,
    unpivot_categories_sql,
    fill_nulls_cte,
    build_history_cte,
    padded_steps_cte,
    sequences,
)

_EXTENDED_CODES = f"""
{fill_nulls_cte("added", "(SELECT DISTINCT * FROM new_bids WHERE bid_id NOT IN (SELECT bid_id FROM bids))")},
merged AS (SELECT * FROM (SELECT * FROM filled UNION ALL SELECT * FROM added) JOIN labelled USING (bidder_id)),
extended_codes AS (
    SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY is_new, value) - 1 AS code, is_new
    FROM (
        SELECT DISTINCT column_name, value, code IS NULL AS is_new
        FROM {unpivot_categories_sql("merged")} LEFT JOIN training_codes USING (column_name, value)
    )
)"""

EXTENDED_DICTIONARY = (
    f"WITH {TRAINING_CODES_CTE}, {_EXTENDED_CODES} SELECT * FROM extended_codes"
)

MERGED_SEQUENCES = f"""
WITH {LABELLED_STEPS_CTE}, {_EXTENDED_CODES}, {build_history_cte("merged_history", "merged")},
{padded_steps_cte("merged_steps", "merged", "extended_codes", "merged_history")}
SELECT bidder_id, outcome, later.length, later.steps,
    CASE WHEN earlier.steps IS NULL THEN 'inserted' WHEN earlier.steps != later.steps THEN 'updated'
        ELSE 'unchanged' END AS change
FROM {sequences("merged_steps")} later
JOIN labelled USING (bidder_id)
LEFT JOIN {sequences("labelled_steps")} earlier USING (bidder_id)
"""

MERGED_LABELS = """
WITH earlier AS (SELECT DISTINCT bidder_id, outcome::INT AS previous_outcome, true AS is_known FROM bidder_labels),
winners AS (
    SELECT * FROM label_updates
    QUALIFY row_number() OVER (PARTITION BY bidder_id ORDER BY reviewed_at DESC, update_id DESC) = 1
),
merged AS (
    SELECT bidder_id, if(update_id IS NULL, previous_outcome, outcome::INT) AS outcome, previous_outcome, update_id,
        is_known
    FROM earlier FULL JOIN winners USING (bidder_id)
)
SELECT * EXCLUDE (is_known),
    CASE WHEN is_known IS NULL THEN 'inserted' WHEN outcome IS DISTINCT FROM previous_outcome THEN 'updated'
        ELSE 'unchanged' END AS change
FROM merged
"""
