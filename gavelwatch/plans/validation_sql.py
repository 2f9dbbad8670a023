"""DuckDB SQL reference queries for the validation jobs."""

from gavelwatch.sources.schemas import TABLE_COLUMNS


def _table_shape_sql(table: str) -> str:
    key = next(iter(TABLE_COLUMNS[table]))
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count, {len(TABLE_COLUMNS[table])} AS column_count,
    coalesce(list({key}::VARCHAR ORDER BY {key}), []) AS first_keys
FROM (SELECT {key} FROM {table} ORDER BY {key} LIMIT 5)"""


def _column_report_sql(table: str, column: str) -> str:
    data_type = TABLE_COLUMNS[table][column].lower()
    numeric_expr = (
        "NULL::DOUBLE"
        if data_type == "string"
        else f"nullif({column}::DOUBLE, 'NaN'::DOUBLE)"
    )
    null_check_column = column if data_type == "string" else "number"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows,
    count(*) - count({null_check_column}) AS missing_count,
    100 * (count(*) - count({null_check_column})) / nullif(count(*), 0) AS missing_percent,
    avg(number) AS mean, stddev_samp(number) AS std, min(number) AS minimum, quantile_cont(number, 0.25) AS q1,
    quantile_cont(number, 0.5) AS median, quantile_cont(number, 0.75) AS q3, max(number) AS maximum
FROM (SELECT *, {numeric_expr} AS number FROM {table})"""


TABLE_SHAPES = " UNION ALL ".join(
    map(_table_shape_sql, ("bids", "bidder_labels", "score_roster"))
)

VALIDATION_REPORT = " UNION ALL ".join(
    _column_report_sql(table, column)
    for table in ("bids", "bidder_labels")
    for column in TABLE_COLUMNS[table]
)

DUPLICATE_BIDS = """
SELECT min(bid_id) AS first_bid_id, bidder_id, time, count(*) AS row_count, count(DISTINCT bid_id) AS distinct_ids
FROM bids GROUP BY bidder_id, auction, merchandise, device, time, country, ip, url HAVING count(*) > 1
"""
