"""SQL expressions over bid columns and the bidder's ``outcome`` label."""

from gavelwatch.config import MISSING_CATEGORY, MISSING_COUNTRY

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# Date parts use integer arithmetic, so they do not depend on the session time zone.
UTC_DAY = f"date_from_unix_date(int(time DIV {DAY_MS}))"

CLASS_NAMES = ("bot", "human", "unlabelled")
CLASS_NAME = "CASE outcome WHEN 1 THEN 'bot' WHEN 0 THEN 'human' ELSE 'unlabelled' END"

# The overlapping reporting segments that a bidder belongs to.
SCOPES = """
    CASE outcome
        WHEN 1 THEN array('all', 'labelled', 'bot')
        WHEN 0 THEN array('all', 'labelled', 'human')
        ELSE array('all')
    END"""


def filled(column: str) -> str:
    """Replace nulls in a categorical column with its fill value."""
    fill_value = MISSING_COUNTRY if column == "country" else MISSING_CATEGORY
    return f"coalesce({column}, '{fill_value}')"


def utc_hour(time: str) -> str:
    """Extract the UTC hour (0 to 23) from a timestamp in epoch milliseconds."""
    return f"int(bigint({time}) DIV {HOUR_MS} % 24)"


def period_start(time: str, period_ms: int) -> str:
    """Round ``time`` down to a multiple of ``period_ms``."""
    return f"(({time}) - pmod({time}, {period_ms}))"
