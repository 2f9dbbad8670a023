"""SQL expressions for parsing CSV lines.

``from_csv`` requires one schema for all rows and does not expose a line's field count. Here each file
has its own header and lines with extra fields must be detected, so lines are split into arrays instead.
"""

from gavelwatch.functions.sql import comma_join, text

# Field values parsed as null. Matching is case-sensitive because `na` is a country code.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

# Matches a quoted or unquoted field and its comma. Possessive quantifiers avoid a stack overflow on long fields.
_FIELD_PATTERN = '("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_NUMBER_PATTERN = r"\A-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?\z"


def split_fields(line: str) -> str:
    """Split a line into fields, keeping their quotes. Lines without quotes skip the field regex."""
    return f"""
        if(contains({line}, '"'),
           regexp_extract_all(concat({line}, ','), {text(_FIELD_PATTERN)}, 1),
           split({line}, ','))"""


def unquote_field(field: str) -> str:
    """Strip a field's enclosing quotes and unescape its doubled quotes."""
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"""if(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def parse_field(field: str) -> str:
    """Return the unquoted field value, or null if it is one of ``NULL_MARKERS``."""
    null_values = [*NULL_MARKERS, *(f'"{marker}"' for marker in NULL_MARKERS)]
    return f"if({field} IN ({comma_join(map(text, null_values))}), NULL, {unquote_field(field)})"


def is_bigint(value: str) -> str:
    """Check that a string is digits with an optional minus sign and fits in a BIGINT; false for null."""
    return f"(try_cast({value} AS BIGINT) IS NOT NULL AND {value} RLIKE {text(_INTEGER_PATTERN)})"


def parse_double(value: str) -> str:
    """Parse a finite decimal number with an optional exponent as a DOUBLE; return null for anything else."""
    number = f"try_cast({value} AS DOUBLE)"
    return f"if({value} RLIKE {text(_NUMBER_PATTERN)} AND abs({number}) < double('inf'), {number}, NULL)"
