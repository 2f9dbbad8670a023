"""DuckDB reference SQL for the scaling jobs."""

from gavelwatch.config import FEATURES
from gavelwatch.plans.inputs_sql import (
    LABELLED_STEPS_CTE,
    SCALED_STEPS_CTE,
    unpivot_features_sql,
    padded_steps_cte,
    scaled,
    sequences,
)
from gavelwatch.plans.sequences_sql import ROSTER_STEPS

SCALER_STATISTICS = f"""
WITH {LABELLED_STEPS_CTE}
SELECT feature, feature_index, avg(cell) AS mean, coalesce(nullif(stddev_pop(cell), 0), 1) AS scale,
    avg(cell) FILTER (is_real) AS real_mean, coalesce(nullif(stddev_pop(cell) FILTER (is_real), 0), 1) AS real_scale
FROM {unpivot_features_sql("labelled_steps")} GROUP BY feature, feature_index
"""

SCALED_STEP_MATRIX = f"WITH {SCALED_STEPS_CTE} SELECT * FROM scaled_steps"

FLAT_SCALED_ROSTER = f"""
WITH {LABELLED_STEPS_CTE}, {padded_steps_cte("roster_steps", "score_roster", "training_codes")},
{scaled("scaled_roster", "roster_steps")}
SELECT bidder_id, length, flatten(steps) AS features FROM {sequences("scaled_roster")}
"""

_EMBEDDING_EXPR = " + ".join(
    f"w[8 * j + {index + 1}] * {feature}" for index, feature in enumerate(FEATURES)
)

POSITION_ENCODED_STEPS = f"""
WITH {SCALED_STEPS_CTE}
SELECT bidder_id, pos,
    list_transform(range(32), lambda j: {_EMBEDDING_EXPR} + b[j + 1]
        + if(j % 2 = 0, sin((pos - 1) / 10000 ** (j / 32)), cos((pos - 1) / 10000 ** ((j - 1) / 32)))) AS vector
FROM (
    SELECT *,
        (SELECT cells::DOUBLE[] FROM checkpoint_tensors WHERE tensor_name = 'embed.weight') AS w,
        (SELECT cells::DOUBLE[] FROM checkpoint_tensors WHERE tensor_name = 'embed.bias') AS b
    FROM scaled_steps WHERE is_real
)
"""

MEAN_POOLED_SEQUENCES = f"""
WITH {SCALED_STEPS_CTE}
SELECT bidder_id, outcome, count_if(is_real)::INT AS length,
    [{", ".join(f"avg({feature})" for feature in FEATURES)}] AS pooled,
    [{", ".join(f"avg({feature}) FILTER (is_real)" for feature in FEATURES)}] AS real_pooled
FROM scaled_steps JOIN labelled USING (bidder_id) GROUP BY bidder_id, outcome
"""

SCALING_CHECK = f"""
WITH {SCALED_STEPS_CTE}, {ROSTER_STEPS}, {scaled("scaled_roster", "roster_steps")},
both_sources AS (
    SELECT 'labelled' AS source, feature, cell FROM {unpivot_features_sql("scaled_steps")}
    UNION ALL SELECT 'roster', feature, cell FROM {unpivot_features_sql("scaled_roster")} JOIN score_roster USING (bidder_id)
)
SELECT source, coalesce(feature, 'all') AS feature, count(*) AS cell_count,
    if(abs(avg(cell)) <= 1e-7, 0, avg(cell)) AS mean, if(stddev_pop(cell) <= 1e-7, 0, stddev_pop(cell)) AS std
FROM both_sources GROUP BY source, ROLLUP (feature)
"""
