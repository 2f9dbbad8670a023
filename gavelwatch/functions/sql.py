"""Small helpers for composing Spark SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_columns(*expressions: str) -> list[Column]:
    """Convert SQL expression strings to Columns for use in ``agg``."""
    return [F.expr(expression) for expression in expressions]


def comma_join(expressions: Iterable[str]) -> str:
    """Join expressions with commas."""
    return ", ".join(expressions)


def array(expressions: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({comma_join(expressions)})"


def double(value: float) -> str:
    """Format an exact DOUBLE literal; a bare ``0.4`` would be parsed as a DECIMAL."""
    return f"({float(value)!r}D)"


def text(value: str) -> str:
    """Format an escaped SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def identifier(name: str) -> str:
    """Quote a column name with backticks so it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def unpivot(
    expressions: dict[str, str], name: str = "column_name", value: str = "value"
) -> str:
    """Build a ``stack`` expression that emits one (name, value) row per entry."""
    pairs = comma_join(
        f"{text(label)}, {expression}" for label, expression in expressions.items()
    )
    return f"stack({len(expressions)}, {pairs}) AS ({name}, {value})"
