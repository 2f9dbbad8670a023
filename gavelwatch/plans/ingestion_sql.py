"""DuckDB SQL reference queries for the ingestion jobs."""

from gavelwatch.sources.schemas import TABLE_COLUMNS

_NULL_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')"


def _split_fields_sql(line_column: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line_column} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f))"""


def _text_columns_sql(feed: str, table: str) -> str:
    select_list = ", ".join(
        f"""if(fields[list_position(names, '{column}')] IN {_NULL_TOKENS},
               NULL, fields[list_position(names, '{column}')]) AS {column}"""
        for column in TABLE_COLUMNS[table]
    )
    return f"""(
    SELECT feed, file_name, line, line != header AND len(fields) <= len(names) AS is_well_formed, {select_list}
    FROM (SELECT *, {_split_fields_sql("line")} AS fields FROM csv_lines WHERE line_no > 1 AND feed = '{feed}')
    JOIN (SELECT file_name, line AS header, {_split_fields_sql("line")} AS names FROM csv_lines WHERE line_no = 1)
    USING (file_name))"""


def _is_integer_sql(column: str) -> str:
    return f"try_cast({column} AS BIGINT) IS NOT NULL AND regexp_full_match({column}, '-?[0-9]+')"


BID_LINES_CTE = f"""
bid_lines AS (
    SELECT *,
        is_well_formed AND bidder_id IS NOT NULL AND {_is_integer_sql("bid_id")} AND {_is_integer_sql("time")} AS is_accepted
    FROM {_text_columns_sql("bids", "bids")}
)"""

ACCEPTED_BIDS = f"""
WITH {BID_LINES_CTE}
SELECT file_name, bid_id::BIGINT AS bid_id, bidder_id, auction, merchandise, device, time::BIGINT AS time,
    country, ip, url
FROM bid_lines WHERE is_accepted
"""

ACCEPTED_BIDDERS = f"""
SELECT feed, file_name, bidder_id, payment_account, address, outcome::DOUBLE AS outcome
FROM {_text_columns_sql("labels", "bidder_labels")}
WHERE is_well_formed AND bidder_id IS NOT NULL AND coalesce(outcome, '0') IN ('0', '1', '0.0', '1.0')
UNION ALL
SELECT feed, file_name, bidder_id, payment_account, address, NULL
FROM {_text_columns_sql("roster", "score_roster")}
WHERE is_well_formed AND bidder_id IS NOT NULL
"""

CSV_PROFILES = f"""
WITH files AS (SELECT file_name, line AS header, {_split_fields_sql("line")} AS names FROM csv_lines WHERE line_no = 1),
named AS (SELECT file_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS place FROM files),
lines AS (
    SELECT file_name, line_no, {_split_fields_sql("line")} AS fields, line = header OR len({_split_fields_sql("line")}) > len(names) AS bad
    FROM csv_lines JOIN files USING (file_name) WHERE line_no > 1 AND line != ''
),
cells AS (
    SELECT file_name, line_no, place, if(fields[place] IN {_NULL_TOKENS}, NULL, fields[place]) AS cell,
        if(regexp_full_match(cell, '-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?') AND isfinite(try_cast(cell AS DOUBLE)),
           try_cast(cell AS DOUBLE), NULL) AS number
    FROM lines JOIN named USING (file_name) WHERE NOT bad
),
measured AS (
    SELECT file_name, place, column_name,
        CASE
            WHEN count(cell) > 0 AND count(cell) = count_if({_is_integer_sql("cell")}) THEN 'bigint'
            WHEN count(cell) > 0 AND count(cell) = count(number) THEN 'double'
            ELSE 'string'
        END AS data_type,
        count(line_no) AS row_count, count(line_no) - count(cell) AS missing_count, count(number) AS number_count,
        avg(number) AS mean, stddev_samp(centred) AS std, min(number) AS minimum, quantile_cont(number, 0.25) AS q1,
        median(number) AS median, quantile_cont(number, 0.75) AS q3, max(number) AS maximum
    FROM named LEFT JOIN (SELECT *, number - min(number) OVER (PARTITION BY file_name, place) AS centred FROM cells)
    USING (file_name, place) GROUP BY file_name, place, column_name
),
typed AS (
    SELECT file_name, list(
        (if(data_type = 'bigint', try_cast(cell AS BIGINT), NULL), number, if(data_type = 'string', cell, NULL))
        ORDER BY place) AS typed_row
    FROM cells JOIN measured USING (file_name, place) GROUP BY file_name, line_no
)
SELECT file_name, column_name, data_type, row_count,
    (SELECT count(*) FROM lines WHERE file_name = m.file_name AND bad) AS bad_lines,
    (SELECT count(*) - count(DISTINCT typed_row) FROM typed WHERE file_name = m.file_name) AS duplicate_rows,
    missing_count, 100 * missing_count / nullif(row_count, 0) AS missing_percent, number_count,
    mean, std, minimum, q1, median, q3, maximum
FROM measured AS m
"""
