"""Data-quality profiling for CSV files with unknown schemas.

Spark infers one schema per read. This module profiles all files together, each against its own
header, by exploding cells into rows, so many small files cost no more than one file of the same total size.
"""

from pyspark.sql import DataFrame

from gavelwatch.functions.csv import parse_field, is_bigint, parse_double, split_fields
from gavelwatch.functions.sql import to_columns
from gavelwatch.operators.parsing import HEADER_NAMES_EXPR
from gavelwatch.operators.quantiles import compute_exact_quantiles
from gavelwatch.operators.skew import lookup_join
from gavelwatch.operators.validation import QUARTILES
from gavelwatch.sources.csv_files import RawFiles
from gavelwatch.sources.scratch import materialize

_COLUMN_KEYS = ["file_name", "position"]

_DATA_TYPE_EXPR = f"""
    CASE
        WHEN count(cell) = 0 OR count(number) < count(cell) THEN 'string'
        WHEN count_if({is_bigint("cell")}) = count(cell) THEN 'bigint'
        ELSE 'double'
    END AS data_type"""

# Normalise equivalent representations of a typed value, such as 7 and 007, or 0 and -0.0.
_CANONICAL_CELL_EXPR = """
    CASE type WHEN 'bigint' THEN string(bigint(cell)) WHEN 'double' THEN string(double(cell) + 0D) ELSE cell END"""


def profile_files(files: RawFiles) -> DataFrame:
    """Return one row per file and column: inferred type, missing values, the file's duplicate count and numeric statistics.

    Empty lines are skipped. Repeated headers and lines with more fields than the header count as ``bad_lines``.
    Statistics cover all numeric cells, even in a column inferred as 'string'.
    """
    headers = materialize(
        files.headers.selectExpr("*", f"{HEADER_NAMES_EXPR} AS names")
    )
    cells_expr = f"transform(transform(sequence(0, width - 1), at -> get(fields, at)), field -> {parse_field('field')})"
    parsed_lines = materialize(
        lookup_join(
            files.lines,
            headers.selectExpr("file_name", "header", "size(names) AS width"),
            ["file_name"],
            "inner",
        )
        .filter("line != '' OR line = header")
        .selectExpr("*", f"{split_fields('line')} AS fields")
        .selectExpr(
            "file_name",
            f"if(line = header OR size(fields) > width, NULL, {cells_expr}) AS cells",
        )
    )
    line_counts = parsed_lines.groupBy("file_name").agg(
        *to_columns("count(cells) row_count", "count_if(cells IS NULL) - 1 bad_lines")
    )

    values = parsed_lines.selectExpr(
        "file_name", "posexplode(cells) AS (position, cell)"
    )
    values = values.selectExpr("*", f"{parse_double('cell')} AS number")
    aggregates = {
        "mean": "avg",
        "minimum": "min",
        "maximum": "max",
        "number_count": "count",
    }
    stat_exprs = (
        f"{aggregate}(number) AS {name}" for name, aggregate in aggregates.items()
    )
    column_stats = materialize(
        values.groupBy(*_COLUMN_KEYS).agg(
            *to_columns(_DATA_TYPE_EXPR, "count(cell) AS filled", *stat_exprs)
        )
    )
    numeric_values = values.filter("number IS NOT NULL")
    quartiles = compute_exact_quantiles(
        numeric_values, _COLUMN_KEYS, "number", QUARTILES
    )
    # Subtract the mean first so the standard deviation stays precise for large, closely spaced values such as IDs.
    with_mean = lookup_join(
        numeric_values,
        column_stats.select(*_COLUMN_KEYS, "mean"),
        _COLUMN_KEYS,
        "inner",
    )
    dispersion = (
        with_mean.groupBy(*_COLUMN_KEYS)
        .agg(*to_columns("stddev_samp(number - mean) AS std"))
        .join(quartiles, _COLUMN_KEYS)
    )
    return (
        headers.selectExpr("file_name", "posexplode(names) AS (position, column_name)")
        .join(
            line_counts.join(
                _distinct_rows(parsed_lines, column_stats), "file_name", "left"
            ),
            "file_name",
        )
        .join(column_stats.join(dispersion, _COLUMN_KEYS, "left"), _COLUMN_KEYS, "left")
        .fillna(
            {"data_type": "string", "filled": 0, "number_count": 0, "distinct_rows": 0}
        )
        .selectExpr(
            "file_name",
            "column_name",
            "data_type",
            "row_count",
            "bad_lines",
            "row_count - distinct_rows AS duplicate_rows",
            "row_count - filled AS missing_count",
            "try_divide(100 * (row_count - filled), row_count) AS missing_percent",
            "number_count",
            "mean",
            "std",
            "minimum",
            *QUARTILES,
            "maximum",
        )
    )


def _distinct_rows(parsed_lines: DataFrame, column_stats: DataFrame) -> DataFrame:
    column_types = column_stats.groupBy("file_name").agg(
        *to_columns("sort_array(collect_list((position, data_type))).data_type types")
    )
    return (
        lookup_join(
            parsed_lines.filter("cells IS NOT NULL"),
            column_types,
            ["file_name"],
            "inner",
        )
        .selectExpr(
            "file_name",
            f"zip_with(cells, types, (cell, type) -> {_CANONICAL_CELL_EXPR})",
        )
        .distinct()
        .groupBy("file_name")
        .agg(*to_columns("count(*) AS distinct_rows"))
    )
