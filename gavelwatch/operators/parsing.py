"""Parse raw CSV lines into typed rows, using the header of each line's source file."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from gavelwatch.functions.csv import parse_field, is_bigint, split_fields, unquote_field
from gavelwatch.functions.sql import to_columns
from gavelwatch.operators.skew import lookup_join, repeat_rows
from gavelwatch.sources.csv_files import RawFiles
from gavelwatch.sources.schemas import TABLE_COLUMNS

# Rejection reasons shared by all feeds, mapped to their SQL conditions. The first match is recorded.
_COMMON_REJECTION_RULES = {
    "more fields than the header": "size(fields) > field_count",
    "bidder_id is missing": "bidder_id IS NULL",
}

HEADER_NAMES_EXPR = (
    f"transform({split_fields('header')}, name -> {unquote_field('name')})"
)

# Columns that record the parse result of a line that was not accepted.
PARSE_STATUS_COLUMNS = ("status", "reason", "line")

_RESERVED_COLUMNS = (
    *PARSE_STATUS_COLUMNS,
    "file_name",
    "header",
    "fields",
    "field_count",
    "table",
)


@dataclass(frozen=True)
class Feed:
    """A type of CSV input, with its target table and feed-specific rejection rules (``faults``).

    Columns that are not in the table schema are ignored, except ``extra_columns``, which are loaded as strings.
    """

    name: str
    table: str
    faults: dict[str, str]
    extra_columns: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        for name in self.extra_columns:
            if not (name.isascii() and name.isidentifier()) or name.lower() in (
                *_RESERVED_COLUMNS,
                *TABLE_COLUMNS[self.table],
            ):
                raise ValueError(f"{name!r} cannot be the name of an extra column")

    @property
    def columns(self) -> dict[str, str]:
        """The SQL type of each loaded column, by name."""
        return TABLE_COLUMNS[self.table] | dict.fromkeys(self.extra_columns, "STRING")

    def own_lines(self, lines: DataFrame) -> DataFrame:
        """Filter the ``csv_lines`` table to this feed's rows."""
        return lines.filter(f"feed = '{self.name}'")


BIDS_FEED = Feed(
    "bids",
    "bids",
    {
        f"{name} is not a 64-bit integer": f"NOT {is_bigint(name)}"
        for name in ("bid_id", "time")
    },
)
LABELS_FEED = Feed(
    "labels",
    "bidder_labels",
    {"outcome is not 0 or 1": "outcome NOT IN ('0', '1', '0.0', '1.0')"},
)
ROSTER_FEED = Feed("roster", "score_roster", {})


def parse_lines(files: RawFiles, feed: Feed) -> DataFrame:
    """Parse every line and assign it a ``status``: 'header', 'skipped', 'rejected' or 'accepted'.

    Accepted lines have the feed's typed columns; others keep their raw ``line``, and rejected ones
    get a ``reason``. Any line equal to its file's header counts as 'header'. A line whose file has
    no header in ``files`` cannot be parsed and raises an error.

    Column positions are resolved once per file and joined to its lines, whichever partition those are in.
    """
    columns = feed.columns
    file_layouts = files.headers.selectExpr(
        "*", f"{HEADER_NAMES_EXPR} AS names"
    ).selectExpr(
        "* EXCEPT (names)",
        "size(names) AS field_count",
        *(
            f"int(array_position(names, '{name}')) - 1 AS {name}_index"
            for name in columns
        ),
    )
    rejection_rules = {**_COMMON_REJECTION_RULES, **feed.faults}
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in rejection_rules.items()
    )
    status_expr = """
        CASE
            WHEN header IS NULL THEN raise_error(concat('Lines arrived without the header of their file: ', file_name))
            WHEN line = header THEN 'header'
            WHEN line = '' THEN 'skipped'
            WHEN reason IS NOT NULL THEN 'rejected'
            ELSE 'accepted'
        END"""
    return (
        lookup_join(files.lines, file_layouts, ["file_name"])
        .selectExpr("*", f"{split_fields('line')} AS fields")
        .selectExpr(
            "*", *(f"get(fields, {name}_index) AS {name}_field" for name in columns)
        )
        .selectExpr(
            "*", *(f"{parse_field(f'{name}_field')} AS {name}" for name in columns)
        )
        .selectExpr("*", f"CASE {when_clauses} END AS reason")
        .selectExpr("*", f"{status_expr} AS status")
        .selectExpr(
            "file_name",
            "status",
            *(
                f"CAST(if(status = 'accepted', {name}, NULL) AS {sql_type}) AS {name}"
                for name, sql_type in columns.items()
            ),
            "if(status = 'accepted', NULL, line) AS line",
            "if(status = 'rejected', reason, NULL) AS reason",
        )
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their file name and reason, including each file's repeated headers."""
    header_counts = (
        parsed.filter("status = 'header'")
        .groupBy("file_name", "line")
        .agg(*to_columns("count(*) - 1 AS repeats"))
    )
    repeated_headers = repeat_rows(
        header_counts.filter("repeats > 0"), "repeats", ["file_name"]
    )
    return (
        parsed.filter("status = 'rejected'")
        .select("file_name", "reason", "line")
        .union(repeated_headers.selectExpr("file_name", "'repeated header'", "line"))
    )


def summarise_parsed_files(parsed: DataFrame) -> DataFrame:
    """Count each file's lines by status, excluding its first header. For bids, also return the time range."""
    time_range_exprs = (
        ["min(time) AS min_time", "max(time) AS max_time"]
        if "time" in parsed.columns
        else []
    )
    return parsed.groupBy("file_name").agg(
        *to_columns(
            "count_if(status = 'accepted') AS accepted",
            "count_if(status IN ('rejected', 'header')) - 1 AS rejected",
            "count_if(status = 'skipped') AS skipped",
            *time_range_exprs,
        )
    )
