"""DuckDB common table expressions (CTEs) shared by the jobs' reference queries.

They favour readability over scalability: padding rows are generated explicitly and windows span entire groups.
"""

from gavelwatch.config import CATEGORIES, FEATURES

LABELLED_CTE = """
labelled AS (
    SELECT DISTINCT bidder_id, outcome::INT AS outcome FROM bidder_labels WHERE outcome IS NOT NULL
)"""

# Maps every bidder with bids to their reporting scopes, one row per bidder and scope.
SCOPES_CTE = """
scopes AS (
    SELECT DISTINCT bidder_id, 'all' AS scope FROM bids
    UNION ALL SELECT bidder_id, 'labelled' FROM labelled
    UNION ALL SELECT bidder_id, if(outcome = 1, 'bot', 'human') FROM labelled
)"""

BID_COUNTS_CTE = "bid_counts AS (SELECT bidder_id, count(*) AS total_bids FROM bids GROUP BY bidder_id)"

STEP_ARRAY_SQL = f"[{', '.join(FEATURES)}]"


def fill_nulls_cte(cte_name: str, source: str) -> str:
    """Build a CTE that fills null categorical values in ``source`` with placeholders."""
    return f"""
{cte_name} AS (
    SELECT * REPLACE (
        coalesce(country, 'unknown') AS country, coalesce(device, 'nan') AS device,
        coalesce(auction, 'nan') AS auction, coalesce(merchandise, 'nan') AS merchandise)
    FROM {source}
)"""


def unpivot_categories_sql(source: str, columns: tuple[str, ...] = CATEGORIES) -> str:
    """Build a subquery that unpivots ``source`` to one row per bid and categorical column."""
    selects = (
        f"SELECT bidder_id, '{column}' AS column_name, {column} AS value FROM {source}"
        for column in columns
    )
    return f"({' UNION ALL '.join(selects)})"


def dictionary(cte_name: str, source: str) -> str:
    """Build a CTE that assigns an integer code to each categorical value in the null-filled bids of ``source``."""
    return f"""
{cte_name} AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS code
    FROM (SELECT DISTINCT column_name, value FROM {unpivot_categories_sql(source)})
)"""


def build_history_cte(cte_name: str, source: str) -> str:
    """Build a CTE that adds position, time since the previous bid and repeat flags to the null-filled ``source``."""
    return f"""
{cte_name} AS (
    SELECT *,
        coalesce(time - lag(time) OVER w, 0) AS time_diff,
        coalesce(auction = lag(auction) OVER w, false)::INT AS same_auction_flag,
        coalesce(device = lag(device) OVER w, false)::INT AS same_device_flag
    FROM (SELECT *, row_number() OVER (PARTITION BY bidder_id ORDER BY time, bid_id) AS pos FROM {source})
    WINDOW w AS (PARTITION BY bidder_id ORDER BY pos)
)"""


def encode_categories_sql(source: str, dictionary_table: str) -> str:
    """Build a subquery that replaces the categorical values in ``source`` with their dictionary codes."""
    encoded_columns = ", ".join(
        f"coalesce({column}s.code, -1) AS {column}" for column in CATEGORIES
    )
    joins = " ".join(
        f"LEFT JOIN {dictionary_table} {column}s ON {column}s.column_name = '{column}' AND {column}s.value = b.{column}"
        for column in CATEGORIES
    )
    return f"(SELECT b.* REPLACE ({encoded_columns}) FROM {source} b {joins})"


def padded_steps_cte(
    cte_name: str, bidders_table: str, dictionary_table: str, source: str = "history"
) -> str:
    """Build a CTE with 500 steps per distinct bidder in ``bidders_table``, right-padded with zeros."""
    feature_columns = ", ".join(
        f"coalesce({feature}, 0)::DOUBLE AS {feature}" for feature in FEATURES
    )
    return f"""
{cte_name} AS (
    SELECT bidder_id, pos::INT AS pos, bid_id IS NOT NULL AS is_real, {feature_columns}
    FROM (SELECT bidder_id, unnest(range(1, 501)) AS pos FROM (SELECT DISTINCT bidder_id FROM {bidders_table}))
    LEFT JOIN {encode_categories_sql(source, dictionary_table)} USING (bidder_id, pos)
)"""


def sequences(steps: str) -> str:
    """Build a subquery that aggregates ``steps`` into one sequence per bidder."""
    return f"""(
    SELECT bidder_id, count_if(is_real)::INT AS length, list({STEP_ARRAY_SQL} ORDER BY pos) AS steps
    FROM {steps} GROUP BY bidder_id)"""


def scaled(cte_name: str, steps: str) -> str:
    """Build a CTE that standardises ``steps`` using the mean and standard deviation of all labelled steps."""
    scaled_columns = ", ".join(
        f"({feature} - (SELECT avg({feature}) FROM labelled_steps))"
        f" / (SELECT coalesce(nullif(stddev_pop({feature}), 0), 1) FROM labelled_steps) AS {feature}"
        for feature in FEATURES
    )
    return (
        f"{cte_name} AS (SELECT bidder_id, pos, is_real, {scaled_columns} FROM {steps})"
    )


def unpivot_features_sql(steps: str) -> str:
    """Build a subquery that unpivots ``steps`` to one row per step and feature."""
    selects = (
        f"SELECT bidder_id, is_real, '{feature}' AS feature, {index} AS feature_index, {feature} AS cell FROM {steps}"
        for index, feature in enumerate(FEATURES)
    )
    return f"({' UNION ALL '.join(selects)})"


HISTORY_CTE = (
    f"{fill_nulls_cte('filled', 'bids')}, {build_history_cte('history', 'filled')}"
)

TRAINING_CODES_CTE = f"""{LABELLED_CTE}, {HISTORY_CTE},
labelled_bids AS (SELECT * FROM filled JOIN labelled USING (bidder_id)),
{dictionary("training_codes", "labelled_bids")}"""

LABELLED_STEPS_CTE = f"{TRAINING_CODES_CTE}, {padded_steps_cte('labelled_steps', 'labelled_bids', 'training_codes')}"

SCALED_STEPS_CTE = f"{LABELLED_STEPS_CTE}, {scaled('scaled_steps', 'labelled_steps')}"
