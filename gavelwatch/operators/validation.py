"""Data-quality reports for any table. They profile the data and never reject or modify it."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from gavelwatch.functions.sql import (
    array,
    double,
    to_columns,
    identifier,
    comma_join,
    text,
    unpivot,
)
from gavelwatch.operators.quantiles import compute_exact_quantiles
from gavelwatch.operators.skew import lookup_join, coalesce_for_partial_agg
from gavelwatch.sources.frames import create_small_dataframe
from gavelwatch.sources.scratch import materialize

PREVIEW_ROWS = 5
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# A sketch's rank error is at most n / _SKETCH_ACCURACY. Brackets extend three times as far, so with at
# least _MIN_ROWS_FOR_BRACKETING values they always contain both values that a quartile lies between.
_SKETCH_ACCURACY = 2_000
_BRACKET_HALF_WIDTH = 3 / _SKETCH_ACCURACY
_MIN_ROWS_FOR_BRACKETING = 5 * _SKETCH_ACCURACY


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` rows, ordered by the first column."""
    return df.orderBy(identifier(df.columns[0])).limit(num_rows)


def describe_table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row with the table's row and column counts and the first-column values of its preview."""
    keys = df.selectExpr(f"{identifier(df.columns[0])} AS key")
    return (
        preview(keys)
        .selectExpr("key", "0L AS row_count")
        .unionByName(df.selectExpr("NULL AS key", "count(*) AS row_count"))
        .selectExpr(
            f"{text(table_name)} AS table_name",
            "sum(row_count) AS row_count",
            f"{len(df.columns)} AS column_count",
            "CAST(sort_array(collect_list(key)) AS ARRAY<STRING>) AS first_keys",
        )
    )


def count_distinct_rows(df: DataFrame) -> int:
    """Count distinct rows, treating nulls as equal.

    Only the first column and a 64-bit hash of all columns are shuffled. Two different rows would
    have to match on both to be counted as duplicates.
    """
    columns = [identifier(name) for name in df.columns]
    hash_args = comma_join(f"{column}, isnull({column})" for column in columns)
    return (
        df.selectExpr(f"{columns[0]} AS key", f"xxhash64({hash_args}) AS cells")
        .distinct()
        .count()
    )


def validate_table(df: DataFrame, table_name: str) -> DataFrame:
    """Profile each column: data type, missing values, the table's duplicate count and numeric statistics."""
    fields = df.schema.fields
    row_count, *column_stats = (
        coalesce_for_partial_agg(df)
        .selectExpr("count(*)", *map(_column_stats_expr, fields))
        .collect()[0]
    )
    profile_df = create_small_dataframe(
        df.sparkSession,
        [
            (
                field.name,
                field.dataType.simpleString(),
                row_count - stats.n,
                stats.mean,
                stats.std,
                stats.minimum,
                stats.maximum,
            )
            for field, stats in zip(fields, column_stats, strict=True)
        ],
        "column_name STRING, data_type STRING, missing_count BIGINT, "
        "mean DOUBLE, std DOUBLE, minimum DOUBLE, maximum DOUBLE",
    )
    numeric_exprs = {
        field.name: _clamp_to_brackets_expr(field, stats)
        for field, stats in zip(fields, column_stats, strict=True)
        if isinstance(field.dataType, NumericType)
    }
    if numeric_exprs:
        values_df = df.selectExpr(unpivot(numeric_exprs)).filter("value IS NOT NULL")
        profile_df = profile_df.join(
            compute_exact_quantiles(values_df, ["column_name"], "value", QUARTILES),
            "column_name",
            "left",
        )
    else:
        profile_df = profile_df.selectExpr(
            "*", *(f"double(NULL) AS {quartile}" for quartile in QUARTILES)
        )
    return profile_df.selectExpr(
        f"{text(table_name)} AS table_name",
        "column_name",
        "data_type",
        f"{row_count}L AS row_count",
        f"{row_count - count_distinct_rows(df)}L AS duplicate_rows",
        "missing_count",
        f"try_divide(100 * missing_count, {row_count}) AS missing_percent",
        "mean",
        "std",
        "minimum",
        *QUARTILES,
        "maximum",
    )


def find_duplicate_bids(bids: DataFrame) -> DataFrame:
    """Return the groups of two or more rows that are identical when ``bid_id`` is ignored.

    One distinct ID in a group indicates a duplicate delivery; several indicate a resubmitted bid.
    Hashes are counted first, so only the few rows that share a hash are grouped on all content columns.
    """
    content_columns = [name for name in bids.columns if name != "bid_id"]
    hashed_bids = bids.selectExpr(
        "*", f"xxhash64({comma_join(content_columns)}) AS _hash"
    )
    duplicate_hashes = materialize(
        hashed_bids.groupBy("_hash").count().filter("count > 1").drop("count")
    )
    return (
        lookup_join(hashed_bids, duplicate_hashes, ["_hash"], "left_semi")
        .groupBy(*content_columns)
        .agg(
            *to_columns(
                "min(bid_id) AS first_bid_id",
                "count(*) AS row_count",
                "count(DISTINCT bid_id) AS distinct_ids",
            )
        )
        .filter("row_count > 1")
        .select("first_bid_id", "bidder_id", "time", "row_count", "distinct_ids")
    )


def _as_double_expr(field: StructField) -> str:
    """Return an expression that casts a numeric column to DOUBLE and replaces NaN with null."""
    value = f"double({identifier(field.name)})"
    return (
        f"nanvl({value}, NULL)"
        if isinstance(field.dataType, (FloatType, DoubleType))
        else value
    )


def _column_stats_expr(field: StructField) -> str:
    if not isinstance(field.dataType, NumericType):
        null_stats = comma_join(
            f"double(NULL) AS {name}" for name in ("mean", "std", "minimum", "maximum")
        )
        return f"struct(count({identifier(field.name)}) AS n, {null_stats})"
    value = _as_double_expr(field)
    probabilities = array(
        double(p + offset)
        for p in QUARTILES.values()
        for offset in (-_BRACKET_HALF_WIDTH, _BRACKET_HALF_WIDTH)
    )
    return f"""
        struct(
            count({value}) AS n,
            avg({value}) AS mean,
            stddev_samp({value}) AS std,
            min({value}) AS minimum,
            max({value}) AS maximum,
            percentile_approx({value}, {probabilities}, {_SKETCH_ACCURACY}) AS brackets)"""


def _clamp_to_brackets_expr(field: StructField, stats: Row) -> str:
    """Return an expression that clamps every value outside the quartile brackets to a bracket boundary.

    This preserves the sort order and the quartiles, but only about 1% of the values stay
    distinct and need to be shuffled.
    """
    value = _as_double_expr(field)
    if stats.n < _MIN_ROWS_FOR_BRACKETING:
        return value
    bounds = [f"double('{bound!r}')" for bound in stats.brackets]
    cases = " ".join(
        f"WHEN {value} <= {high} THEN greatest({value}, {low})"
        for low, high in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return f"CASE {cases} WHEN {value} IS NOT NULL THEN {bounds[-1]} END"
